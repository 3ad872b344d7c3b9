"""Missing-value handling.

A raw text cell is *missing* when it is NULL or when its whole value equals one
of the tokens that spreadsheet and CSV exports write for "no value". Matching is
exact: no trimming and no case folding, so ``" NA"`` and whitespace-only text are
real values. Floating-point NaN counts as missing in numeric columns, because SQL
comparisons treat NaN as the largest number and would let it pass range filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell spellings of "no value" written by CSV and spreadsheet exports
# (the default NA strings of the pandas CSV reader), in sorted order.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

FLOATING = (T.DoubleType, T.FloatType)


def is_missing_text(c: Column) -> Column:
    """True when a text cell is NULL or a missing token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_missing(c: Column, data_type: T.DataType) -> Column:
    """True when a cell of the given type is missing (NULL, token or NaN)."""
    if isinstance(data_type, T.StringType):
        return is_missing_text(c)
    if isinstance(data_type, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_if_missing(c: Column, data_type: T.DataType) -> Column:
    """The cell, or NULL when it is missing."""
    return F.when(~is_missing(c, data_type), c)


def nulls_for_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn missing tokens in text columns, and NaN in floating columns, into NULL.

    Other columns pass through. Column names and order are kept.
    """
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if (wanted is None or field.name in wanted) and isinstance(
            field.dataType, (T.StringType, *FLOATING)
        ):
            out.append(null_if_missing(c, field.dataType).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)
