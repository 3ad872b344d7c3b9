"""Row filters: ranges, signs, quantile and sigma cuts, missing values.

Thresholds that depend on the whole table (a quantile, a mean and deviation)
are computed first and applied as literals, so the final filter is a plain
predicate that Spark can evaluate in the scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import to_numeric
from tillroll.operators.columns import col, require_columns
from tillroll.operators.quantiles import exact_quantile_values


def _non_nan(c):
    return F.when(~F.isnan(c), c)


def filter_range(df: DataFrame, column: str, min_val: float, max_val: float) -> DataFrame:
    """Replace ``column`` with its numeric form and keep ``min_val <= x <= max_val``.

    Missing and unparseable values are dropped.
    """
    require_columns(df, [column])
    dtype = df.schema[column].dataType
    x = _non_nan(to_numeric(col(column), dtype))
    return df.withColumn(column, x).where(col(column).between(F.lit(min_val), F.lit(max_val)))


def filter_non_negative(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with ``column >= 0``; NULL and NaN rows are dropped."""
    require_columns(df, [column])
    c = col(column)
    return df.where(c.isNotNull() & ~F.isnan(c.cast("double")) & (c >= 0))


def quantile_cap(
    df: DataFrame, column: str, q: float = 0.99, min_val: float = 0.0
) -> tuple[DataFrame, float | None]:
    """Keep ``min_val <= x <= p`` where p is the exact q-quantile of ``column``.

    The quantile is taken over all present values of the input, negatives
    included. Returns the filtered table and p. Pass a materialised input: the
    quantile reads it several times.
    """
    require_columns(df, [column])
    p = exact_quantile_values(df, column, [q])[0]
    c = col(column)
    if p is None:
        return df.where(F.lit(False)), None
    return df.where(c.isNotNull() & ~F.isnan(c.cast("double")) & c.between(F.lit(min_val), F.lit(p))), p


def filter_quantile_cap(df: DataFrame, column: str, q: float = 0.99, min_val: float = 0.0) -> DataFrame:
    """``quantile_cap`` without the cut value: keep ``min_val <= x <= p``."""
    return quantile_cap(df, column, q, min_val)[0]


def sigma_bounds(df: DataFrame, column: str, k: float = 3.0) -> tuple[float, float] | None:
    """Mean minus and plus ``k`` sample standard deviations; None below two values."""
    require_columns(df, [column])
    x = _non_nan(col(column).cast("double"))
    row = df.agg(F.avg(x).alias("m"), F.stddev_samp(x).alias("s")).head()
    if row is None or row["s"] is None:
        return None
    return row["m"] - k * row["s"], row["m"] + k * row["s"]


def filter_sigma(df: DataFrame, column: str, k: float = 3.0) -> DataFrame:
    """Keep rows within mean +- k sample deviations, inclusive, in one round.

    Rows with a NULL value are dropped, and so is everything when fewer than two
    values are present.
    """
    bounds = sigma_bounds(df, column, k)
    if bounds is None:
        return df.where(F.lit(False))
    lo, hi = bounds
    return df.where(col(column).between(F.lit(lo), F.lit(hi)))


def drop_missing(df: DataFrame, subset: Sequence[str] | str | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``subset``, or in any column."""
    if isinstance(subset, str):
        subset = [subset]
    if subset is not None:
        require_columns(df, subset)
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)
