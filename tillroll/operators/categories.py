"""Vocabulary mapping of free-text category columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import lookup, normalize_case
from tillroll.operators.columns import col, require_columns


def without_spaces_lower(c: Column) -> Column:
    """Lower case with every ASCII space removed (``Credit Card`` -> ``creditcard``)."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def map_categories(df: DataFrame, column: str, mapping: Mapping[str, str], default: str) -> DataFrame:
    """Trim and lower-case ``column``, then map it to a label; unmapped and
    missing values get ``default``. An absent column leaves the table as it is."""
    if column not in df.columns:
        return df
    label = F.coalesce(lookup(normalize_case(col(column)), mapping), F.lit(default))
    return df.withColumn(column, label)


def map_categories_or_drop(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Remove spaces and lower-case ``column``, map it to a label and drop rows
    whose value has no label. An absent column leaves the table as it is."""
    if column not in df.columns:
        return df
    label = lookup(without_spaces_lower(col(column)), mapping)
    return df.withColumn(column, label).where(col(column).isNotNull())


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort by several keys with their own directions ("asc" or "desc");
    NULL sorts lowest in both."""
    require_columns(df, [k for k, _ in keys])
    order = []
    for name, direction in keys:
        c = col(name)
        order.append(c.asc_nulls_first() if direction == "asc" else c.desc_nulls_last())
    return df.orderBy(*order)
