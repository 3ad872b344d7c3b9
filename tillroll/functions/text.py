"""Text expressions: Unicode trimming, case normalisation, run-wise title case and
vocabulary lookups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match Unicode white space, so tabs and no-break spaces are trimmed
# too; Spark's trim() only removes the ASCII space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_case(c: Column, case: str = "lower") -> Column:
    """Trim, then lower- or upper-case. Any other ``case`` only trims."""
    t = trim_space(c)
    if case == "lower":
        return F.lower(t)
    if case == "upper":
        return F.upper(t)
    return t


# Control character used to mark where a letter run may start; it is not a
# letter, so case mapping leaves it alone.
_RUN_MARK = "\u0001"


def title_case_runs(c: Column) -> Column:
    """Capitalise every maximal run of letters: first letter upper, rest lower.

    Non-letters are kept and split runs, so ``south-west`` gives ``South-West``,
    ``o'neil`` gives ``O'Neil`` and ``3rd ave`` gives ``3Rd Ave``. Spark's
    ``initcap`` starts words only after spaces, so a marker and a space are put
    after every non-letter, ``initcap`` runs, and the marker-space pairs are
    removed again. All three steps are code-generated string expressions.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1" + _RUN_MARK + " ")
    return F.regexp_replace(F.initcap(spaced), _RUN_MARK + " ", "")


def lookup(c: Column, mapping: Mapping[str, str]) -> Column:
    """Label for a key through a literal map; NULL for unknown or NULL keys."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)
