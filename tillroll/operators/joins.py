"""Join strategies with checked sizes and skew handling.

* ``sized_broadcast`` broadcasts a side only after counting that it holds at
  most ``max_rows`` rows; otherwise the join is left to a shuffle.
* ``skew_split_join`` joins a large table to a table that is unique per key.
  Keys that carry a large share of the large table's rows (found in one bounded
  pass with Spark's frequent-items sketch) are joined against a broadcast of
  just their matching rows; all other keys take the ordinary shuffle join. No row
  is dropped or duplicated: the two parts partition the large table.
* ``lookup_join`` is the usual fact-to-dimension join: a checked broadcast when
  the dimension is small, one shuffle join otherwise. Adaptive execution splits the
  partitions of frequent and NULL keys there, so the fact is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000
HOT_KEY_SHARE = 0.01


def broadcast_limit(df: DataFrame) -> int:
    """Row limit for broadcasting, from ``tillroll.broadcast.maxRows`` if set."""
    try:
        v = df.sparkSession.conf.get("tillroll.broadcast.maxRows", None)
    except Exception:
        v = None
    return int(v) if v else BROADCAST_MAX_ROWS


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    An exact, distributed count: each task counts its rows and only the counts
    meet (a Parquet scan is counted from file metadata). A ``limit(n)`` check
    would instead funnel up to n rows per task into a single partition.
    """
    return df.count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``broadcast(df)`` when its row count is within the limit, else ``df``."""
    limit = broadcast_limit(df) if max_rows is None else max_rows
    return F.broadcast(df) if has_at_most(df, limit) else df


def hot_keys(df: DataFrame, keys: Sequence[str], share: float = HOT_KEY_SHARE) -> list[tuple]:
    """Key values that may carry more than ``share`` of the rows.

    Uses the frequent-items sketch (one distributed pass, memory bounded by
    ``1 / share`` candidates per task). False positives are possible and
    harmless; a key above the share is never missed.
    """
    packed = df.select(F.struct(*[F.col(f"`{k}`") for k in keys]).alias("_k")).where(
        F.col("_k").isNotNull()
    )
    row = packed.stat.freqItems(["_k"], support=max(share, 1e-4)).head()
    if row is None:
        return []
    out = []
    for item in row[0] or []:
        vals = tuple(item[k] for k in keys)
        if all(v is not None for v in vals):
            out.append(vals)
    return out


def _literal(value) -> Column:
    """Literal for a key value; struct values (Rows) become struct literals."""
    from pyspark.sql import Row

    if isinstance(value, Row):
        return F.struct(*[_literal(value[name]).alias(name) for name in value.__fields__])
    return F.lit(value)


def _key_in(keys: Sequence[str], values: list[tuple], schema=None) -> Column:
    """True where the key columns equal one of ``values``."""
    cols = [F.col(f"`{k}`") for k in keys]
    types = [schema[k].dataType if schema is not None else None for k in keys]

    def lit(v, t):
        c = _literal(v)
        return c.cast(t) if t is not None else c

    if len(keys) == 1:
        return cols[0].isin(*[lit(v[0], types[0]) for v in values])
    packed = F.struct(*cols)
    return packed.isin(*[F.struct(*[lit(x, t).alias(k) for x, t, k in zip(v, types, keys)]) for v in values])


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = condition
    for k in keys:
        cond = cond & (left[f"`{k}`"] == renamed[f"`_r_{k}`"])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def skew_split_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    share: float = HOT_KEY_SHARE,
) -> DataFrame:
    """Join ``big`` to ``small`` with hot keys of ``big`` routed to a broadcast.

    ``small`` must hold few rows per key (a dimension, or a per-group table);
    its rows for the hot keys are broadcast, so their size is bounded by the
    number of hot keys (at most ``1 / share``) times rows per key.
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_split_join supports inner and left joins")
    hot = hot_keys(big, keys, share)
    if not hot:
        return _join(big, small, keys, how, condition)
    is_hot = _key_in(keys, hot, big.schema)
    hot_part = _join(big.where(is_hot), F.broadcast(small.where(is_hot)), keys, how, condition)
    cold_part = _join(big.where(~is_hot | is_hot.isNull()), small.where(~is_hot), keys, how, condition)
    return hot_part.unionByName(cold_part)


def attach_small_table(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Join a usually small per-key table onto ``big``.

    Broadcasts ``small`` after a row-count check; beyond the limit the join is
    split by key heat so no hot key lands in a single shuffle partition.
    """
    limit = broadcast_limit(big) if max_rows is None else max_rows
    if has_at_most(small, limit):
        return _join(big, F.broadcast(small), keys, how, condition)
    return skew_split_join(big, small, keys, how, condition)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Fact-to-dimension join on one key that reads the fact once.

    ``dim`` must be unique on ``key``. For ``how='left'`` every fact row comes
    out once; for ``how='inner'`` unmatched and NULL-key facts are left out.
    """
    limit = broadcast_limit(fact) if max_rows is None else max_rows
    if has_at_most(dim, limit):
        return fact.join(F.broadcast(dim), key, how)
    return fact.join(dim, key, how)


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join of a fact to one dimension: NULL or unknown keys drop out."""
    return lookup_join(fact, dim, key, "inner")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Inner joins of a fact to several dimensions, one key each."""
    out = fact
    for dim, key in dims:
        out = join_dimension(out, dim, key)
    return out
