"""Dedup operators against plain Python on generated tables with repeats and NULLs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.operators import dedup

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 4)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"])),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, float("nan")])),
    ),
    min_size=0,
    max_size=40,
)
SCHEMA = "k bigint, s string, x double, _ord bigint"


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_keep_first_and_whole_row_dedup(spark, rows):
    data = [r + (i,) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)

    first = {}
    for k, s, x, o in data:
        first.setdefault(k, (k, s, x, o))
    got = sorted(
        (tuple(_norm(v) for v in r) for r in dedup.dedup_keep_first(df, "k", "_ord").collect()), key=repr
    )
    assert got == sorted((tuple(_norm(v) for v in r) for r in first.values()), key=repr)

    seen = {}
    for k, s, x, o in data:
        seen.setdefault((k, s, _norm(x)), o)
    whole = dedup.dedup_rows(df, "_ord").collect()
    got_rows = sorted((repr((r["k"], r["s"], _norm(r["x"]), r["_ord"])) for r in whole))
    assert got_rows == sorted(repr((k, s, x, o)) for (k, s, x), o in seen.items())

    counts = {}
    for k, *_ in data:
        counts[k] = counts.get(k, 0) + 1
    numbered = dedup.duplicate_rows(df, "k", "_ord").collect()
    expected = []
    pos = {}
    for k, s, x, o in data:
        if counts[k] > 1:
            pos[k] = pos.get(k, 0) + 1
            expected.append((o, pos[k]))
    assert sorted((r["_ord"], r["occurrence"]) for r in numbered) == sorted(expected)
