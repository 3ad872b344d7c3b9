"""Seeded pseudo-random numbers that do not depend on partitioning.

``rand(seed)`` changes with the number and order of partitions. Here a number is
a hash of (seed, purpose, row identity), so a rerun on any cluster layout gives
the same values, and different purposes draw independent streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, identity: Sequence[Column]) -> Column:
    """Uniform DOUBLE in [0, 1) from seed, purpose and row identity columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *identity)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, purpose: str, identity: Sequence[Column], lo: int, hi: int) -> Column:
    """Uniform whole number in [lo, hi): the upper bound is excluded."""
    u = uniform(seed, purpose, identity)
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo))).cast("bigint")


def uniform_choice(seed: int, purpose: str, identity: Sequence[Column], values: Sequence) -> Column:
    """One of ``values``, each with the same chance."""
    u = uniform(seed, purpose, identity)
    idx = (F.floor(u * F.lit(len(values))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)
