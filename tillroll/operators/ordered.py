"""Running aggregates over a whole table in a given order.

A window ordered over the whole table has no partition key and would run in a
single task. Here the table is range-partitioned on the order column (balanced
by sampling), each partition computes its running value with a window over
its own rows, and a small table of per-partition totals carries the values of
all earlier partitions in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.staging import materialize

from tillroll.operators.columns import col, require_columns


def running_max_before(df: DataFrame, value: str, order_col: str, name: str = "running_max") -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows earlier in
    ``order_col`` order (NULL for the first row). ``order_col`` must be unique."""
    require_columns(df, [value, order_col])
    ordered = df.repartitionByRange(col(order_col)).withColumn("_part", F.spark_partition_id())
    # Partition numbers must stay fixed for the passes below: store the rows once.
    stored = materialize(ordered, "running")
    per_part = stored.groupBy("_part").agg(F.max(col(value)).alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_part.select("_part", F.max("_part_max").over(earlier).alias("_carry"))
    within = Window.partitionBy("_part").orderBy(col(order_col)).rowsBetween(Window.unboundedPreceding, -1)
    local = stored.withColumn("_local", F.max(col(value)).over(within))
    joined = local.join(F.broadcast(carry), "_part", "left")
    best = F.greatest(F.col("_local"), F.col("_carry"))
    return joined.withColumn(name, best).drop("_part", "_local", "_carry")


def running_totals(df: DataFrame, totals: Mapping[str, str], order_cols: Sequence[str]) -> DataFrame:
    """Add running sums over all rows up to and including each one in ascending order.

    ``totals`` maps each column to the name of its running sum. ``order_cols`` together must be unique.
    The columns should hold whole numbers or decimals, so that sums do not depend on how rows are dealt over tasks.
    """
    require_columns(df, [*totals, *order_cols])
    order = [col(c) for c in order_cols]
    stored = materialize(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "running-totals")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = stored.groupBy("_part").agg(*(F.sum(col(c)).alias(f"_{name}") for c, name in totals.items()))
    carry = sums.select("_part", *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in totals.values()))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = stored.withColumns({name: F.sum(col(c)).over(within) for c, name in totals.items()})
    carried = {name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0)) for name in totals.values()}
    return local.join(F.broadcast(carry), "_part").withColumns(carried).select(*df.columns, *totals.values())
