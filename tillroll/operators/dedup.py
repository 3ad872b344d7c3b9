"""Deduplication by whole row or by key, with "first" meaning file order.

``dropDuplicates(keys)`` keeps an arbitrary row per key. Here "first" is
decided by an explicit order column (see ``tillroll.sources.feeds.ORDER``).
Keep-first is a ``row_number() == 1`` filter, which Spark plans as a partial
``WindowGroupLimit`` before the shuffle: each map task forwards at most one row
per key, so even a key holding a third of the table costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.staging import materialize

from tillroll.operators.columns import col, require_columns


def _keys(subset: Sequence[str] | str) -> list[str]:
    return [subset] if isinstance(subset, str) else list(subset)


def deal_by_key(df: DataFrame, key: str, rows_per_task: int) -> DataFrame:
    """``df`` dealt out by ``key`` to one task for each ``rows_per_task`` rows; fewer rows are dealt out as Spark sees fit.

    Grouping by the key needs no other shuffle then. For keys that hardly repeat this takes less memory than
    combining rows before the shuffle, where a task would hold all keys of the files that it reads.
    """
    tasks = df.count() // rows_per_task + 1
    return df.repartition(tasks, col(key)) if tasks > 1 else df.repartition(col(key))


def dedup_rows(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Remove whole-row duplicates (NULL equals NULL).

    With ``order_col`` the comparison ignores it and the earliest copy keeps its
    order value. Aggregation is partial on the map side, so repeated rows
    collapse before the shuffle.
    """
    data_cols = [c for c in df.columns if c != order_col]
    if order_col is None:
        return df.dropDuplicates()
    return df.groupBy(*[col(c) for c in data_cols]).agg(F.min(col(order_col)).alias(order_col))


def dedup_keep_first(df: DataFrame, subset: Sequence[str] | str, order_col: str) -> DataFrame:
    """Keep the first row in ``order_col`` order for each key."""
    keys = _keys(subset)
    require_columns(df, keys + [order_col])
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(order_col))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def position_within_key(
    df: DataFrame, subset: Sequence[str] | str, order_col: str, name: str = "occurrence"
) -> DataFrame:
    """Number the rows of each key from 1 in ``order_col`` order.

    Ordinary keys use a window partitioned by key. Keys that may carry a large
    share of the rows (found by a frequent-items sketch) are numbered without
    gathering them in one task: their rows are range-partitioned and sorted
    globally, each row gets its position within its sorted partition, and a
    small table of per-(partition, key) starts and counts carries the position
    across partition boundaries. ``order_col`` must be unique within a key.
    """
    from tillroll.operators.joins import _key_in, hot_keys
    keys = _keys(subset)
    require_columns(df, keys + [order_col])
    kcols = [col(k) for k in keys]
    hot = hot_keys(df, keys)
    w = Window.partitionBy(*kcols).orderBy(col(order_col))
    if not hot:
        return df.withColumn(name, F.row_number().over(w).cast("bigint"))
    is_hot = _key_in(keys, hot, df.schema)
    cold = df.where(~is_hot | is_hot.isNull()).withColumn(name, F.row_number().over(w).cast("bigint"))
    # The sorted positions must not change between the passes that read them,
    # so the sorted rows are stored once.
    ordered = (
        df.where(is_hot)
        .orderBy(*kcols, col(order_col))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    stored = materialize(ordered, "positions")
    spans = stored.groupBy("_part", *kcols).agg(F.min("_pos").alias("_start"), F.count("*").alias("_cnt"))
    before = Window.partitionBy(*kcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_carry", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    numbered = stored.join(spans, ["_part", *keys]).withColumn(
        name, (F.col("_pos") - F.col("_start") + F.col("_carry") + 1).cast("bigint")
    )
    return cold.unionByName(numbered.select(*df.columns, name))


def duplicate_rows(df: DataFrame, subset: Sequence[str] | str, order_col: str | None = None) -> DataFrame:
    """Every row whose key occurs more than once, all copies included; NULL
    keys are equal to each other.

    Key counts are aggregated map-side first; only keys that repeat are joined
    back. With ``order_col`` an ``occurrence`` column numbers the copies of each
    key in that order, starting at 1 (see ``position_within_key``).
    """
    keys = _keys(subset)
    require_columns(df, keys)
    repeated = (
        df.groupBy(*[col(k) for k in keys])
        .count()
        .where(F.col("count") > 1)
        .select(*[col(k).alias(f"_rk{i}") for i, k in enumerate(keys)])
    )
    # NULL keys count as equal, as in the grouping above.
    cond = None
    for i, k in enumerate(keys):
        c = df[f"`{k}`"].eqNullSafe(repeated[f"_rk{i}"])
        cond = c if cond is None else cond & c
    dups = df.join(repeated, cond, "left_semi")
    if order_col is None:
        return dups
    return position_within_key(dups, keys, order_col)


def duplicate_count(df: DataFrame, subset: Sequence[str] | str) -> int:
    """Rows beyond the first for each key."""
    keys = _keys(subset)
    require_columns(df, keys)
    row = df.groupBy(*[col(k) for k in keys]).count().agg(F.sum(F.col("count") - 1).alias("d")).head()
    return int(row["d"] or 0)
