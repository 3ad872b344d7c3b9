"""Integrity checks: primary keys, foreign keys and non-empty results.

Checks return tables of violations, so a caller can report them, count them or
refuse to write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.columns import col, require_columns
from tillroll.operators.dedup import deal_by_key
from tillroll.operators.joins import lookup_join

# Keys that one task counts, which bounds its memory.
KEYS_PER_TASK = 1_000_000


class KeyViolation(ValueError):
    """A primary key repeats or is NULL."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys that repeat or are NULL, with their ``row_count``."""
    keys = df.select(col(key).alias(key))
    counts = deal_by_key(keys, key, KEYS_PER_TASK).groupBy(col(key)).agg(F.count("*").cast("bigint").alias("row_count"))
    return counts.where(col(key).isNull() | (F.col("row_count") > 1))


def primary_key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """One row per repeated key value, plus one row for NULL keys if any.

    Columns: table_name, key_value (BIGINT), row_count.
    """
    require_columns(df, [key])
    return repeated_keys(df, key).select(
        F.lit(table_name).alias("table_name"), col(key).cast("bigint").alias("key_value"), "row_count"
    )


def foreign_key_orphans(
    fact: DataFrame, id_col: str, fact_key: str, dim: DataFrame, dim_key: str, key_name: str | None = None
) -> DataFrame:
    """Fact rows whose non-NULL key matches no dimension row.

    Columns: the fact id, key_name, key_value. Repeated dimension keys only
    repeat matched rows, which are discarded, so the dimension needs no
    de-duplication; every unmatched fact row comes out once.
    """
    require_columns(fact, [id_col, fact_key])
    require_columns(dim, [dim_key])
    keys = dim.select(col(dim_key).alias("_dk"), F.lit(True).alias("_hit"))
    probe = fact.select(col(id_col).alias("_id"), col(fact_key).alias("_dk")).where(F.col("_dk").isNotNull())
    joined = lookup_join(probe, keys, "_dk", "left")
    return joined.where(F.col("_hit").isNull()).select(
        F.col("_id").alias(id_col),
        F.lit(key_name or fact_key).alias("key_name"),
        F.col("_dk").cast("bigint").alias("key_value"),
    )


def check_not_empty(df: DataFrame, what: str = "result") -> DataFrame:
    """Raise ValueError when ``df`` has no rows; otherwise return it."""
    if df.isEmpty():
        raise ValueError(f"{what} has no rows")
    return df
