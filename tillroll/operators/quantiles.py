"""Exact quantiles and order statistics that scale past one task.

Spark's exact ``percentile`` merges every distinct value of a group into one
task, which does not hold for a money column over billions of rows. Here the
value at a rank is found by narrowing a bracket around it:

1. One aggregate gives the count, minimum and maximum of every group. Groups of
   at most ``max_bracket_rows`` values need nothing more: their whole range is
   their bracket, and plain quantiles of such groups come from Spark's exact
   ``percentile``, which that bound keeps in check.
2. For larger groups, approximate quantiles (Greenwald-Khanna sketches merged
   map-side) place a bracket just below and above each target rank, and one
   counting pass gives the exact number of values below and inside it. A
   bracket that misses its ranks falls back to the group's whole range.
3. While a bracket still holds too many rows, a histogram pass over the rows
   inside it (equal-width bins with exact counts) narrows it. A bracket holding
   one distinct value is resolved at once, however many rows repeat it.
4. The rows left in each bracket are ranked with a window partitioned by
   bracket, so no task ever sorts more than ``max_bracket_rows`` rows.

Quantiles interpolate linearly at zero-based position ``q * (n - 1)`` of the
sorted values, the definition used by NumPy, pandas and DuckDB's
``quantile_cont``. NULL and NaN values are ignored.

Every pass reads the input again, so callers hand in a materialised DataFrame
(a checkpoint or a written table) when the input is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.staging import materialize

from tillroll.operators.joins import attach_small_table

DEFAULT_ACCURACY = 10_000
DEFAULT_MAX_BRACKET_ROWS = 1_000_000
HISTOGRAM_BINS = 1024
LOCAL_TABLE_ROWS = 10_000
_GROUP = "_qgrp"


@dataclass(frozen=True)
class RankTarget:
    """One order statistic to find in every group.

    ``hint`` is the fraction of the group expected below the target, used to
    place the approximate bracket. ``position`` maps the group count ``n`` to the
    zero-based fractional rank to read; the value there is interpolated between
    the neighbouring ranks.
    """

    hint: float
    kind: str  # "quantile" (position q*(n-1)) or "rank" (position k, zero-based)
    param: float

    def position(self, n: Column) -> Column:
        if self.kind == "quantile":
            return F.lit(self.param) * (n - F.lit(1)).cast("double")
        return F.lit(float(self.param))


def quantile_target(q: float) -> RankTarget:
    """Target for the linear-interpolation quantile q."""
    if not 0.0 <= q <= 1.0:
        raise ValueError(f"quantile must lie in [0, 1], got {q}")
    return RankTarget(hint=float(q), kind="quantile", param=float(q))


def _store(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate table.

    Up to ``LOCAL_TABLE_ROWS`` rows it becomes a local relation (no later job
    reads it again); larger tables are written under the checkpoint folder.
    """
    rows = df.limit(LOCAL_TABLE_ROWS + 1).collect()
    if len(rows) <= LOCAL_TABLE_ROWS:
        return df.sparkSession.createDataFrame(rows, df.schema)
    return materialize(df, "quantile-brackets")


def _prepare(df: DataFrame, value: str, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Value column as ``_x`` and the group columns packed into one struct key.

    Packing keeps NULL group values matchable in the internal joins, so a NULL
    group is a group like any other.
    """
    if value not in df.columns:
        raise ValueError(f"unknown column: {value}")
    for b in by:
        if b not in df.columns:
            raise ValueError(f"unknown column: {b}")
    group = F.struct(*[F.col(f"`{b}`") for b in by]) if by else F.struct(F.lit(0).alias("_all"))
    x = F.col(f"`{value}`").cast("double")
    data = df.select(group.alias(_GROUP), x.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    return data, [_GROUP]


def _targets_long(stats: DataFrame, keys: list[str], targets: Sequence[RankTarget]) -> DataFrame:
    """One row per (group, target): the ranks to read and the interpolation weight."""
    parts = []
    for i, t in enumerate(targets):
        pos = t.position(F.col("_n"))
        pos = F.least(F.greatest(pos, F.lit(0.0)), (F.col("_n") - 1).cast("double"))
        rlo = F.floor(pos).cast("bigint")
        parts.append(
            stats.select(
                *keys,
                F.lit(i).alias("_t"),
                F.col("_n"),
                rlo.alias("_rlo"),
                F.least(rlo + 1, F.col("_n") - 1).alias("_rhi"),
                (pos - rlo.cast("double")).alias("_frac"),
                F.col("_mn"),
                F.col("_mx"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_statistics(
    df: DataFrame,
    value: str,
    targets: Sequence[RankTarget],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = DEFAULT_MAX_BRACKET_ROWS,
    max_rounds: int = 64,
    use_percentile: bool = True,
) -> DataFrame:
    """Exact order statistics per group.

    Returns one row per (group, target index ``_t``) for groups with at least
    one value: the group columns, ``_t``, ``n`` (values in the group) and
    ``value``. Ranks beyond the group size are clamped to its last value.
    ``use_percentile`` answers plain quantiles of small groups with Spark's
    exact ``percentile`` (one aggregate, faster); False ranks them with a window.
    """
    if not targets:
        raise ValueError("no targets given")
    data, keys = _prepare(df, value, by)

    # Pass 1: size and range of every group.
    stats = _store(
        data.groupBy(*keys).agg(F.count("*").alias("_n"), F.min("_x").alias("_mn"), F.max("_x").alias("_mx"))
    )
    wanted = _targets_long(stats, keys, targets)
    full_range = wanted.select(
        *keys,
        "_t",
        "_n",
        "_rlo",
        "_rhi",
        "_frac",
        F.col("_mn").alias("_lo"),
        F.col("_mx").alias("_hi"),
        F.lit(0).cast("bigint").alias("_below"),
        F.col("_n").cast("bigint").alias("_inside"),
    )
    large = stats.where(F.col("_n") > F.lit(max_bracket_rows))
    group_cols = [F.col(f"{_GROUP}.`{b}`").alias(b) for b in by]
    small_everywhere = large.isEmpty()
    if small_everywhere and use_percentile and all(t.kind == "quantile" for t in targets):
        # Every group holds at most max_bracket_rows values, so Spark's exact
        # percentile (one value map per group) stays bounded: one aggregate.
        qs = F.array(*[F.lit(t.param) for t in targets])
        agg = data.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile("_x", qs).alias("_v"))
        exploded = agg.select(*keys, "n", F.posexplode("_v").alias("_t", "value"))
        return exploded.select(*group_cols, "_t", "n", "value")
    if small_everywhere:
        brackets = _store(full_range)
    else:
        brackets = _approximate_brackets(data, keys, targets, wanted, full_range, large, accuracy, max_bracket_rows)

        def is_open(b: DataFrame) -> Column:
            return (F.col("_inside") > F.lit(max_bracket_rows)) & (F.col("_lo") < F.col("_hi"))

        for _ in range(max_rounds):
            if brackets.where(is_open(brackets)).isEmpty():
                break
            brackets = _store(_narrow(data, brackets, keys, is_open(brackets)))

    # Final pass: rank the rows of each distinct bracket once and read the
    # target ranks. A bracket holding one distinct value needs no ranking.
    resolved = brackets.where(F.col("_lo") == F.col("_hi")).select(*keys, "_t", "_n", F.col("_lo").alias("value"))
    pending = brackets.where(F.col("_lo") < F.col("_hi"))
    distinct_brackets = pending.select(*keys, "_lo", "_hi", "_below").distinct()
    inside = attach_small_table(
        data, distinct_brackets, keys, condition=F.col("_x").between(F.col("_lo"), F.col("_hi"))
    )
    w = Window.partitionBy(*keys, "_lo", "_hi").orderBy("_x")
    ranked = inside.select(*keys, "_lo", "_hi", "_x", (F.col("_below") + F.row_number().over(w) - 1).alias("_rank"))
    needed = pending.select(*keys, "_lo", "_hi", "_t", "_n", "_rlo", "_rhi", "_frac")
    hits = ranked.join(needed, [*keys, "_lo", "_hi"]).where(
        (F.col("_rank") == F.col("_rlo")) | (F.col("_rank") == F.col("_rhi"))
    )
    picked = hits.groupBy(*keys, "_t", "_n", "_frac").agg(
        F.max(F.when(F.col("_rank") == F.col("_rlo"), F.col("_x"))).alias("_vlo"),
        F.max(F.when(F.col("_rank") == F.col("_rhi"), F.col("_x"))).alias("_vhi"),
    )
    interpolated = picked.select(
        *keys,
        "_t",
        "_n",
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias("value"),
    )
    out = resolved.unionByName(interpolated).withColumnRenamed("_n", "n")
    return out.select(*group_cols, "_t", "n", "value")


def _approximate_brackets(
    data: DataFrame,
    keys: list[str],
    targets: Sequence[RankTarget],
    wanted: DataFrame,
    full_range: DataFrame,
    large: DataFrame,
    accuracy: int,
    max_bracket_rows: int,
) -> DataFrame:
    """Brackets for the large groups from approximate quantiles, checked by an
    exact count; small groups keep their whole range."""
    margin = 3.0 / accuracy
    probs: list[float] = []
    for t in targets:
        probs += [max(0.0, t.hint - margin), min(1.0, t.hint + margin)]
    big = attach_small_table(data, large.select(*keys), keys)
    approx = _store(big.groupBy(*keys).agg(F.percentile_approx("_x", probs, accuracy).alias("_ap")))
    idx = (F.col("_t") * 2 + 1).cast("int")
    candidate = wanted.join(approx, keys).select(
        *keys,
        "_t",
        "_n",
        "_rlo",
        "_rhi",
        "_frac",
        "_mn",
        "_mx",
        F.element_at("_ap", idx).alias("_lo"),
        F.element_at("_ap", idx + 1).alias("_hi"),
    )
    candidate = _store(candidate)
    # Exact counts below and inside each candidate bracket, one pass.
    n_targets = len(targets)
    wide = candidate.groupBy(*keys).pivot("_t", list(range(n_targets))).agg(
        F.first("_lo").alias("lo"), F.first("_hi").alias("hi")
    )
    joined = attach_small_table(big, wide, keys)
    aggs = []
    for i in range(n_targets):
        lo, hi = F.col(f"{i}_lo"), F.col(f"{i}_hi")
        aggs += [
            F.sum(F.when(F.col("_x") < lo, 1).otherwise(0)).alias(f"_below{i}"),
            F.sum(F.when(F.col("_x").between(lo, hi), 1).otherwise(0)).alias(f"_inside{i}"),
        ]
    counts = joined.groupBy(*keys).agg(*aggs)
    stacked = counts.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_t"), F.col(f"_below{i}").alias("_cb"), F.col(f"_inside{i}").alias("_ci"))
                    for i in range(n_targets)
                ]
            )
        ).alias("_c"),
    ).select(*keys, "_c._t", "_c._cb", "_c._ci")
    checked = candidate.join(stacked, [*keys, "_t"], "left")
    below = F.coalesce(F.col("_cb"), F.lit(0)).cast("bigint")
    inside = F.coalesce(F.col("_ci"), F.lit(0)).cast("bigint")
    ok = (below <= F.col("_rlo")) & (F.col("_rhi") < below + inside)
    large_brackets = checked.select(
        *keys,
        "_t",
        "_n",
        "_rlo",
        "_rhi",
        "_frac",
        F.when(ok, F.col("_lo")).otherwise(F.col("_mn")).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.col("_mx")).alias("_hi"),
        F.when(ok, below).otherwise(F.lit(0).cast("bigint")).alias("_below"),
        F.when(ok, inside).otherwise(F.col("_n").cast("bigint")).alias("_inside"),
    )
    small_brackets = full_range.join(large.select(*keys), keys, "left_anti")
    return _store(small_brackets.unionByName(large_brackets))


def _narrow(data: DataFrame, brackets: DataFrame, keys: list[str], is_open: Column) -> DataFrame:
    """One histogram round: shrink every open bracket to the bins holding its ranks."""
    active = brackets.where(is_open)
    rows = attach_small_table(data, active, keys, condition=F.col("_x").between(F.col("_lo"), F.col("_hi")))
    width = F.col("_hi") - F.col("_lo")
    b = F.floor((F.col("_x") - F.col("_lo")) / width * F.lit(HISTOGRAM_BINS)).cast("int")
    rows = rows.withColumn("_bin", F.least(F.greatest(b, F.lit(0)), F.lit(HISTOGRAM_BINS - 1)))
    hist = rows.groupBy(*keys, "_t", "_bin").agg(
        F.count("*").alias("_c"), F.min("_x").alias("_bmn"), F.max("_x").alias("_bmx")
    )
    w = Window.partitionBy(*keys, "_t").orderBy("_bin")
    hist = hist.withColumn("_before", F.sum("_c").over(w) - F.col("_c"))
    hist = hist.join(active.select(*keys, "_t", "_below", "_rlo", "_rhi"), [*keys, "_t"])
    start = F.col("_below") + F.col("_before")
    end = start + F.col("_c")
    lo_bin = hist.where((start <= F.col("_rlo")) & (F.col("_rlo") < end)).select(
        *keys, "_t", F.col("_bin").alias("_b0"), F.col("_bmn").alias("_nlo"), start.alias("_nbelow")
    )
    hi_bin = hist.where((start <= F.col("_rhi")) & (F.col("_rhi") < end)).select(
        *keys, "_t", F.col("_bin").alias("_b1"), F.col("_bmx").alias("_nhi")
    )
    span = (
        hist.join(lo_bin, [*keys, "_t"])
        .join(hi_bin, [*keys, "_t"])
        .where(F.col("_bin").between(F.col("_b0"), F.col("_b1")))
        .groupBy(*keys, "_t")
        .agg(
            F.first("_nlo").alias("_nlo"),
            F.first("_nhi").alias("_nhi"),
            F.first("_nbelow").alias("_nbelow"),
            F.sum("_c").alias("_ninside"),
        )
    )
    updated = active.join(span, [*keys, "_t"], "left").select(
        *keys,
        "_t",
        "_n",
        "_rlo",
        "_rhi",
        "_frac",
        F.col("_nlo").alias("_lo"),
        F.col("_nhi").alias("_hi"),
        F.col("_nbelow").cast("bigint").alias("_below"),
        F.col("_ninside").cast("bigint").alias("_inside"),
    )
    return brackets.where(~is_open).unionByName(updated)


def exact_quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float],
    by: Sequence[str] = (),
    accuracy: int = DEFAULT_ACCURACY,
    max_bracket_rows: int = DEFAULT_MAX_BRACKET_ROWS,
    use_percentile: bool = True,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    Returns the group columns, ``q`` and ``value``; groups with no value are
    absent.
    """
    targets = [quantile_target(q) for q in qs]
    stats = order_statistics(df, value, targets, by, accuracy, max_bracket_rows, use_percentile=use_percentile)
    q_of_t = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), (F.col("_t") + 1).cast("int"))
    return stats.select(*by, q_of_t.alias("q"), "value")


def exact_quantile_values(df: DataFrame, value: str, qs: Sequence[float], **kwargs) -> list[float | None]:
    """Whole-table exact quantiles as Python floats; NULL when no value is present."""
    rows = exact_quantiles(df, value, qs, **kwargs).collect()
    found = {r["q"]: r["value"] for r in rows}
    return [found.get(float(q)) for q in qs]


def exact_median(df: DataFrame, value: str) -> float | None:
    """Exact median of ``value`` over the whole table."""
    return exact_quantile_values(df, value, [0.5])[0]
