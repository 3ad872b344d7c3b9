"""Changes to a loaded warehouse: corrected sales and customers to forget.

Each change can be sent again without further effect, and a change that finds nothing to do writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.checks import KeyViolation
from tillroll.operators.joins import attach_small_table, lookup_join, sized_broadcast
from tillroll.sources.feeds import ORDER
from tillroll.sources.warehouse import CUSTOMER, SALE, Warehouse, conform
from tillroll.staging import materialize, staging_scope


def resent_sales(prepared_sales: DataFrame) -> DataFrame:
    """Prepared sales after the first of their transaction in file order, shaped like the sale table, with ``_ord``."""
    sent = prepared_sales.groupBy("transaction_id").agg(F.min(ORDER).alias("first"), F.count("*").alias("times"))
    again = lookup_join(prepared_sales, sent.filter("times > 1").drop("times"), "transaction_id", "inner")
    return again.filter(F.col(ORDER) > F.col("first")).drop("first", "payment_method").withColumnRenamed("transaction_id", "sale_id")


def apply_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Replace sales by their last correction in ``_ord`` order, add those that are new, and return the sale table.

    A correction replaces the whole row: columns that it lacks become NULL. Corrections without a
    sale_id raise ``KeyViolation`` and leave the table unchanged.
    """
    sale = warehouse.table(SALE)
    with staging_scope(warehouse.spark):
        row = F.struct(*(c for c in corrections.columns if c not in ("sale_id", ORDER)))
        last = corrections.groupBy("sale_id").agg(F.max_by(row, ORDER).alias("row")).select("sale_id", "row.*")
        last = materialize(conform(last, warehouse.schemas[SALE]), "corrections")
        if not last.filter("sale_id IS NULL").isEmpty():
            raise KeyViolation("corrections without a sale_id; nothing written")
        current = lookup_join(sale, last.select("sale_id"), "sale_id", "inner")
        changed = materialize(last.subtract(current.select(last.columns)), "changed-sales")
        if not changed.isEmpty():
            kept = sale.join(sized_broadcast(changed.select("sale_id")), "sale_id", "left_anti")
            warehouse.overwrite(SALE, kept.unionByName(changed))
    return warehouse.table(SALE)


def forget_inactive(warehouse: Warehouse, days: int = 365) -> DataFrame:
    """Remove customers whose last activity lies over ``days`` before the latest sale, and return the sale table.

    The last activity is the later of the join date and the latest sale; customers without either date
    stay. Those removed leave the customer table, and their sales keep everything but the customer_id.
    """
    sale, customer = warehouse.table(SALE), warehouse.table(CUSTOMER)
    with staging_scope(warehouse.spark):
        latest = F.lit(sale.agg(F.max("sale_date")).first()[0]).cast("date")
        dates = sale.groupBy("customer_id").agg(F.max("sale_date").alias("day"))
        dates = dates.unionByName(customer.select("customer_id", F.col("join_date").alias("day")))
        active = dates.filter("customer_id IS NOT NULL").groupBy("customer_id").agg(F.max("day").alias("day"))
        inactive = materialize(active.filter(F.col("day") < F.date_sub(latest, days)).select("customer_id"), "inactive-customers")
        if not inactive.isEmpty():
            # Customers first: after a stop in between, the dates of their sales still tell who is inactive.
            warehouse.overwrite(CUSTOMER, customer.join(sized_broadcast(inactive), "customer_id", "left_anti"))
            named = F.col("customer_id").isNotNull()
            marked = attach_small_table(sale.filter(named), inactive.withColumn("gone", F.lit(True)), ["customer_id"], "left")
            nameless = marked.withColumn("customer_id", F.when(F.col("gone").isNull(), F.col("customer_id"))).drop("gone")
            warehouse.overwrite(SALE, nameless.unionByName(sale.filter(~named)))
    return warehouse.table(SALE)
