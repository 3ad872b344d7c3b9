"""Date parsing without format guessing.

ISO text (``yyyy-MM-dd``, optionally followed by a time) is tried first, then an
ordered list of further date patterns. Impossible dates such as ``2024-02-30``
give NULL. Parsing to a DATE never consults the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The time, if any, must exist: hours to 23, minutes and seconds to 59.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)
DEFAULT_FALLBACK_FORMATS: tuple[str, ...] = ("M/d/yyyy",)


def parse_date(c: Column, formats: Sequence[str] = DEFAULT_FALLBACK_FORMATS) -> Column:
    """DATE from ISO text with optional time, else from the given patterns."""
    iso = F.when(c.rlike(ISO_DATE_TIME), F.substring(c, 1, 10).try_cast("date"))
    tries = [iso] + [F.try_to_date(c, fmt) for fmt in formats]
    return F.coalesce(*tries)


def parse_iso_date(c: Column) -> Column:
    """DATE from ``yyyy-MM-dd`` text; anything else gives NULL."""
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date")
    )


def date_offset_iso(base: Column, days: Column) -> Column:
    """``base`` plus whole days, formatted ``yyyy-MM-dd``."""
    return F.date_format(F.date_add(base, days.cast("int")), "yyyy-MM-dd")
