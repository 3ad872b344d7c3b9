"""Versions of records that arrive again and again in one feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.columns import col, require_columns
from tillroll.staging import materialize


def record_versions(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per version of each key's record, with ``version`` and ``is_current``.

    A row starts a version if any column differs from the key's row just before it in
    ``order_col`` order (NULL equals NULL); other rows add nothing. Versions count from 1 and a
    key's last one is current. ``order_col`` must be unique; it is left out of the result.

    The rows are dealt over tasks by ranges of (key, order), so one key with a large share of the
    rows spreads over many tasks. What crosses the border between two ranges, the row before it and
    the versions so far, comes from a table of a few rows per range.
    """
    require_columns(df, [key, order_col])
    columns = [c for c in df.columns if c != order_col]
    ranged = df.repartitionByRange(col(key), col(order_col)).withColumn("_part", F.spark_partition_id())
    rows = materialize(ranged.withColumn("_record", F.struct(*map(col, columns))), "history-ranges")

    ranges = Window.orderBy("_part")
    place = F.struct(col(key), col(order_col))
    edges = rows.groupBy("_part").agg(F.max_by("_record", place).alias("_last"))
    edges = edges.select("_part", F.lag("_last").over(ranges).alias("_border"))
    here = Window.partitionBy("_part", col(key)).orderBy(col(order_col))
    before = F.coalesce(
        F.lag("_record").over(here), F.when(F.col("_border")[key].eqNullSafe(col(key)), F.col("_border"))
    )
    joined = rows.join(F.broadcast(edges), "_part").withColumn("_before", before)
    changed = joined.filter(~F.col("_record").eqNullSafe(F.col("_before")))
    changes = materialize(changed.drop("_record", "_before"), "history-changes")

    # Only keys that some range shares with the one before it have versions in several ranges.
    shared = rows.select("_part", col(key)).join(F.broadcast(edges), "_part").filter(F.col("_border")[key].eqNullSafe(col(key)))
    continued = shared.select(col(key)).distinct()
    spans = changes.join(F.broadcast(continued), key, "left_semi").groupBy("_part", col(key)).agg(F.count("*").alias("_n"))
    others = Window.partitionBy(col(key)).orderBy("_part")
    spans = spans.select(
        "_part",
        col(key),
        F.sum("_n").over(others.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lead("_n").over(others).isNotNull().alias("_later"),
    )
    numbered = changes.withColumns(
        {"_number": F.row_number().over(here), "_end": F.lead(order_col).over(here).isNull()}
    ).join(F.broadcast(spans), ["_part", key], "left")
    return numbered.select(
        *map(col, columns),
        (F.col("_number") + F.coalesce("_earlier", F.lit(0))).cast("bigint").alias("version"),
        (F.col("_end") & ~F.coalesce("_later", F.lit(False))).alias("is_current"),
    )
