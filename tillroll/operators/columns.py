"""Column-level projections: naming, renaming, selecting and dropping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER_OR_DIGIT = tuple(ascii_lowercase + digits)
ENRICHMENT_SUFFIXES: tuple[str, ...] = ("_int", "_str", "_pct", "_units")


def col(name: str) -> Column:
    """Column by exact name, safe for names with dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ValueError naming every column of ``names`` that ``df`` lacks."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


def snake_case(name: str) -> str:
    """``CustomerID`` gives ``customer_id``: trim, ``_`` between a lowercase letter
    or digit and a capital, then lowercase. ``HTTPCode`` gives ``httpcode``."""
    out = ""
    for letter in name.strip():
        begins_word = letter in ascii_uppercase and out[-1:] in LOWER_OR_DIGIT
        out += f"_{letter}" if begins_word else letter
    return out.lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; two names that collide raise ValueError."""
    names = [snake_case(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return df.select(*[col(o).alias(n) for o, n in zip(df.columns, names)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str], strict: bool = True) -> DataFrame:
    """Rename columns; an unknown source name raises unless ``strict`` is False."""
    if strict:
        require_columns(df, mapping.keys())
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep exactly ``order``, in that order; unlisted columns are dropped."""
    require_columns(df, order)
    return df.select(*[col(c) for c in order])


def select_if_present(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Keep the expected columns that exist, in expected order."""
    return df.select(*[col(c) for c in expected if c in df.columns])


def drop_if_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the listed columns; absent ones are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def drop_by_suffix(df: DataFrame, suffixes: Sequence[str] = ENRICHMENT_SUFFIXES) -> DataFrame:
    """Drop columns whose names end in one of ``suffixes``."""
    return drop_if_present(df, [c for c in df.columns if c.endswith(tuple(suffixes))])
