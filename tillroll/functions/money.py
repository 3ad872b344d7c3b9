"""Money aggregates that do not depend on row order.

A double sum depends on the order in which partial sums meet, so two runs of the
same query can differ in the last bits. Summing a fixed-point decimal is exact
and order-free; the total is then rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(38,6)"


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a money column as DECIMAL(38,6)."""
    return F.sum(c.cast(SUM_TYPE))


def cents_total(c: Column) -> Column:
    """Sum of amounts rounded to two decimals, as DOUBLE. NULL for no rows."""
    return F.round(exact_sum(c), 2).cast("double")


def cents(c: Column) -> Column:
    """Round an already summed decimal to cents and return a DOUBLE."""
    return F.round(c, 2).cast("double")
