"""Exact order statistics against a brute-force NumPy computation.

Small ``max_bracket_rows`` and low sketch accuracy force the approximate
brackets, the miss fallback and the histogram narrowing that large tables use.
"""

import math
import random

import numpy as np
import pytest

from tillroll.operators.quantiles import RankTarget, exact_quantiles, order_statistics

QS = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]


def _brute(values, q):
    v = np.sort(np.array(values, dtype=float))
    pos = q * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    for _ in range(3000):
        g = rnd.choice(["a", "a", "a", "b", None])
        kind = rnd.random()
        if kind < 0.3:
            x = 0.0  # one heavily repeated value
        elif kind < 0.35:
            x = None
        elif kind < 0.37:
            x = float("nan")
        elif kind < 0.4:
            x = rnd.uniform(1e6, 5e6)  # long tail
        else:
            x = round(rnd.uniform(0, 1000), 2)
        rows.append((g, x))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize(
    "max_rows,accuracy,use_percentile", [(1_000_000, 10_000, True), (1_000_000, 10_000, False), (50, 100, True), (7, 10, True)]
)
def test_grouped_quantiles_match_brute_force(spark, seed, max_rows, accuracy, use_percentile):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    got = exact_quantiles(
        df, "x", QS, by=["g"], accuracy=accuracy, max_bracket_rows=max_rows, use_percentile=use_percentile
    ).collect()
    by_group = {}
    for g, x in rows:
        if x is not None and not math.isnan(x):
            by_group.setdefault(g, []).append(x)
    assert len(got) == len(by_group) * len(QS)
    for r in got:
        expected = _brute(by_group[r["g"]], r["q"])
        assert math.isclose(r["value"], expected, rel_tol=1e-12, abs_tol=1e-9), (r, expected)


def test_rank_target_and_empty_input(spark):
    df = spark.createDataFrame([(float(i),) for i in range(100)], "x double")
    got = order_statistics(df, "x", [RankTarget(hint=0.1, kind="rank", param=9.0)], max_bracket_rows=5).collect()
    assert [r["value"] for r in got] == [9.0]
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]).collect() == []


def test_single_value_and_unknown_column(spark):
    df = spark.createDataFrame([(3.5,)], "x double")
    assert [r["value"] for r in exact_quantiles(df, "x", [0.99]).collect()] == [3.5]
    with pytest.raises(ValueError):
        exact_quantiles(df, "nope", [0.5])


def test_bracket_path_on_millions_of_values(spark):
    from pyspark.sql import functions as F

    # one hot group holding most rows, money-like values with many repeats
    df = spark.range(3_000_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 5).cast("string")).alias("g"),
        (((F.col("id") * 7919) % 1_000_003) / 100.0).alias("x"),
    )
    qs = [0.01, 0.5, 0.99]
    got = {
        (r["g"], r["q"]): r["value"]
        for r in exact_quantiles(df, "x", qs, by=["g"], max_bracket_rows=100_000).collect()
    }
    expected = df.groupBy("g").agg(F.percentile("x", F.array(*[F.lit(q) for q in qs])).alias("p")).collect()
    assert len(got) == len(expected) * len(qs)
    for r in expected:
        for q, v in zip(qs, r["p"]):
            assert math.isclose(got[(r["g"], q)], v, rel_tol=1e-12, abs_tol=1e-9)


def test_grouped_quantiles_without_broadcasts(spark):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    spark.conf.set("tillroll.broadcast.maxRows", "0")
    try:
        got = exact_quantiles(df, "x", [0.5, 0.99], by=["g"], max_bracket_rows=50, accuracy=100).collect()
    finally:
        spark.conf.unset("tillroll.broadcast.maxRows")
    by_group = {}
    for g, x in rows:
        if x is not None and not math.isnan(x):
            by_group.setdefault(g, []).append(x)
    for r in got:
        assert math.isclose(r["value"], _brute(by_group[r["g"]], r["q"]), rel_tol=1e-12, abs_tol=1e-9)
