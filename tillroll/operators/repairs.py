"""Value repairs: fills, replacements and domain-specific fixes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.dates import DEFAULT_FALLBACK_FORMATS, parse_date
from tillroll.functions.numbers import is_infinite, to_numeric
from tillroll.operators.columns import col, require_columns
from tillroll.operators.quantiles import exact_median

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def fill_constant(df: DataFrame, value, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs (and NaN) in every column, or in ``columns``, with one value.

    Text columns get the value as text. Numeric columns get it as a number,
    widened to DOUBLE when the value has a fraction; a text value turns a
    numeric column into text. ``None`` changes nothing.
    """
    if value is None:
        return df
    targets = set(columns) if columns is not None else set(df.columns)
    if columns is not None:
        require_columns(df, columns)
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if f.name not in targets:
            out.append(c)
            continue
        dt = f.dataType
        if isinstance(dt, (T.FloatType, T.DoubleType)):
            c = F.when(~F.isnan(c), c)
        if isinstance(dt, T.StringType):
            out.append(F.coalesce(c, F.lit(str(value))).alias(f.name))
        elif isinstance(dt, _NUMERIC) and isinstance(value, (int, float)) and not isinstance(value, bool):
            if isinstance(dt, _INTEGRAL) and float(value) != int(value):
                out.append(F.coalesce(c.cast("double"), F.lit(float(value))).alias(f.name))
            else:
                out.append(F.coalesce(c, F.lit(value).cast(dt)).alias(f.name))
        elif isinstance(dt, _NUMERIC + (T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)):
            out.append(F.coalesce(c.cast("string"), F.lit(str(value))).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def fill_median(df: DataFrame, column: str) -> DataFrame:
    """Fill NULLs in ``column`` with the exact median of its present values."""
    require_columns(df, [column])
    m = exact_median(df, column)
    if m is None:
        return df
    c = col(column)
    return df.withColumn(column, F.coalesce(F.when(~F.isnan(c), c), F.lit(m).cast(df.schema[column].dataType)))


def mode_value(df: DataFrame, column: str):
    """Most frequent present value; ties go to the smallest. None if none present."""
    require_columns(df, [column])
    c = col(column)
    row = (
        df.where(c.isNotNull())
        .groupBy(c.alias("v"))
        .count()
        .orderBy(F.desc("count"), F.asc("v"))
        .limit(1)
        .head()
    )
    return None if row is None else row["v"]


def fill_mode(df: DataFrame, column: str) -> DataFrame:
    """Fill NULLs in ``column`` with its most frequent value (smallest on a tie)."""
    m = mode_value(df, column)
    if m is None:
        return df
    return df.withColumn(column, F.coalesce(col(column), F.lit(m).cast(df.schema[column].dataType)))


def empty_to_null(df: DataFrame) -> DataFrame:
    """Turn exactly ``""`` into NULL in text columns; whitespace-only text stays."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        out.append(F.nullif(c, F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return df.select(*out)


def replace_infinite(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace positive and negative infinity with ``value`` in floating columns."""
    out = []
    for f in df.schema.fields:
        c = col(f.name)
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            out.append(F.when(is_infinite(c), F.lit(value).cast(f.dataType)).otherwise(c).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def replace_values(df: DataFrame, column: str, mapping: Mapping) -> DataFrame:
    """Replace exact matches in ``column``; other values pass through."""
    require_columns(df, [column])
    c = col(column)
    expr = c
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)).otherwise(expr)
    return df.withColumn(column, expr)


def repair_zero_sale_discount(df: DataFrame, amount: str = "sale_amount", discount: str = "discount_percent") -> DataFrame:
    """Make amount and discount numeric; a zero amount gets a 100 percent discount.

    Only a missing discount or one under 100 is changed.
    """
    require_columns(df, [amount, discount])
    a = to_numeric(col(amount), df.schema[amount].dataType)
    d = to_numeric(col(discount), df.schema[discount].dataType)
    fix = (a == 0) & (d.isNull() | (d < 100))
    return df.withColumn(amount, a).withColumn(discount, F.when(fix, F.lit(100.0)).otherwise(d))


def default_invalid_dates(
    df: DataFrame,
    column: str,
    fixed_date: str = "2025-05-04",
    formats: Sequence[str] = DEFAULT_FALLBACK_FORMATS,
) -> DataFrame:
    """Replace missing or unreadable dates with ``fixed_date``; valid text stays."""
    require_columns(df, [column])
    c = col(column)
    return df.withColumn(column, F.when(parse_date(c, formats).isNull(), F.lit(fixed_date)).otherwise(c))


def parse_date_column(
    df: DataFrame,
    column: str,
    new_column: str | None = "parsed_date",
    formats: Sequence[str] = DEFAULT_FALLBACK_FORMATS,
) -> DataFrame:
    """Parse ``column`` into a DATE in ``new_column`` (or in place when None);
    unreadable values become NULL."""
    require_columns(df, [column])
    return df.withColumn(new_column or column, parse_date(col(column), formats))


def cast_column(df: DataFrame, column: str, data_type: str) -> DataFrame:
    """Strict cast: bad values raise (ANSI), a float to an integer truncates."""
    require_columns(df, [column])
    return df.withColumn(column, col(column).cast(data_type))


def to_nullable_int(df: DataFrame, column: str) -> DataFrame:
    """Make a key a nullable BIGINT: junk becomes NULL, a fraction raises."""
    require_columns(df, [column])
    x = to_numeric(col(column), df.schema[column].dataType)
    x = F.when(~F.isnan(x), x)
    whole = x.isNull() | (x == F.floor(x))
    checked = F.when(whole, x).otherwise(F.raise_error(F.lit(f"{column} holds a fraction")))
    return df.withColumn(column, checked.cast("bigint"))
