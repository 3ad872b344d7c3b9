"""Number parsing and rounding expressions.

Text is parsed only after a pattern check: Spark's string-to-double cast also
accepts Java spellings such as ``1d`` or ``Infinity`` that are not numbers in a
sales feed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, ASCII digits, at most one dot, at least one digit.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Any text a double can be written as in a numeric column's text form.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def plain_decimal(c: Column) -> Column:
    """Parse text that is a plain decimal number; anything else gives NULL."""
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def to_numeric(c: Column, data_type=None) -> Column:
    """Coerce to double: numbers keep their value, text parses or becomes NULL."""
    from pyspark.sql import types as T

    if data_type is not None and not isinstance(data_type, T.StringType):
        return c.cast("double")
    return F.when(c.rlike(NUMERIC_TEXT), F.trim(c).try_cast("double"))


def strip_to_number(c: Column) -> Column:
    """Delete every character except ASCII digits and dots, then parse.

    The sign is lost (``-7.25`` gives 7.25); text with several dots, or nothing
    left, gives NULL.
    """
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    return F.when(digits.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"), digits.try_cast("double"))


def extract_first_decimal(c: Column) -> Column:
    """First ``digits.digits`` run after stripping all but digits and dots.

    ``$12.50`` gives 12.5, ``11.22.33`` gives 11.22; ``100`` and ``?`` give NULL.
    """
    digits = F.regexp_replace(c, r"[^0-9.]", "")
    found = F.regexp_extract(digits, r"([0-9]+\.[0-9]+)", 1)
    return F.when(found != "", found.try_cast("double"))


def truncate_toward_zero(c: Column) -> Column:
    """Drop the fractional part of a double, keeping it a double.

    ``x - x % 1`` is exact in IEEE arithmetic and, unlike a cast to BIGINT,
    cannot overflow for very large values.
    """
    return c - (c % F.lit(1.0))


def is_infinite(c: Column) -> Column:
    """True for positive or negative infinity."""
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))

