"""Seeded synthetic columns and planted defects, for testing cleaning jobs at scale.

Every random value is a hash of (seed, purpose, row identity), never ``rand()``,
so the result does not depend on partitioning and reruns are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.seeded import uniform, uniform_choice, uniform_int
from tillroll.operators.columns import col
from tillroll.operators.quantiles import RankTarget, order_statistics


def _identity(identity: Sequence[str]) -> list[Column]:
    return [col(c) for c in identity]


def add_random_number(
    df: DataFrame,
    column: str,
    lo: float,
    hi: float,
    seed: int,
    identity: Sequence[str],
    decimals: int | None = None,
) -> DataFrame:
    """Uniform number in [lo, hi): whole numbers by default, else ``decimals`` places.

    Decimals are drawn as whole multiples of ``10**-decimals``.
    """
    ids = _identity(identity)
    if decimals is None:
        value = uniform_int(seed, column, ids, int(lo), int(hi)).cast("double")
    else:
        scale = 10**decimals
        whole = uniform_int(seed, column, ids, int(round(lo * scale)), int(round(hi * scale)))
        value = F.round(whole.cast("double") / F.lit(float(scale)), decimals)
    return df.withColumn(column, value)


def add_random_category(df: DataFrame, column: str, values: Sequence[str], seed: int, identity: Sequence[str]) -> DataFrame:
    """A label chosen uniformly from ``values``."""
    return df.withColumn(column, uniform_choice(seed, column, _identity(identity), values))


def exact_sample_flag(df: DataFrame, fraction: float, seed: int, purpose: str, identity: Sequence[str]) -> Column:
    """Column that is true on exactly ``round(fraction * n)`` rows.

    Rows are ranked by a seeded hash; the k-th smallest hash is found with the
    distributed order-statistic operator and used as a threshold, so no task
    sorts the whole table.
    """
    u = uniform(seed, purpose, _identity(identity))
    scored = df.select(u.alias("_u"))
    n = scored.count()
    k = int(round(fraction * n))
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    stat = order_statistics(scored, "_u", [RankTarget(hint=fraction, kind="rank", param=float(k - 1))]).head()
    return u <= F.lit(stat["value"])


def inject_nulls(
    df: DataFrame, column: str, fraction: float, seed: int, identity: Sequence[str], exact: bool = True
) -> DataFrame:
    """Blank ``column`` in a seeded sample of rows.

    ``exact`` blanks exactly ``round(fraction * n)`` rows; otherwise each row is
    blanked with probability ``fraction`` (one pass, no count).
    """
    if exact:
        flag = exact_sample_flag(df, fraction, seed, f"{column}:null", identity)
    else:
        flag = uniform(seed, f"{column}:null", _identity(identity)) < F.lit(fraction)
    return df.withColumn(column, F.when(flag, F.lit(None)).otherwise(col(column)))


def override_cells(df: DataFrame, column: str, where: Column, value) -> DataFrame:
    """Plant ``value`` in ``column`` on the rows matching ``where``."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, F.when(where, F.lit(value).cast(dtype)).otherwise(col(column)))


def randomize_dates(
    df: DataFrame, column: str, key: str, seed: int, start: str = "2025-01-01", days: int = 365
) -> DataFrame:
    """Replace each date with ``start`` plus a seeded whole number of days in [0, days)."""
    offset = uniform_int(seed, column, [col(key)], 0, days).cast("int")
    return df.withColumn(column, F.date_add(F.to_date(F.lit(start)), offset))
