"""Star warehouse loads.

``load_star_warehouse`` builds the five tables from the prepared feeds and the
two lookup dimensions, checks every primary key before writing anything,
then overwrites each table. Because every table is replaced, not appended to,
a rerun, or a restart after a stop between writes, leaves exactly one copy of
each row. The sale fact is written once, beside its table: the key check reads it
there, and it takes the table's place when all keys are right.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_iso_date
from tillroll.operators.checks import KeyViolation, primary_key_violations, repeated_keys
from tillroll.operators.columns import drop_if_present, rename_columns, select_if_present
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.synth import randomize_dates
from tillroll.plans.sales import RESENT
from tillroll.sources.feeds import ORDER, with_file_order
from tillroll.staging import materialize, scratch_path, staging_scope
from tillroll.sources.warehouse import (
    CAMPAIGN,
    CUSTOMER,
    PRODUCT,
    SALE,
    SALE_WITH_PAYMENT_SCHEMA,
    STAR_SCHEMAS,
    STORE,
    TABLES,
    Warehouse,
    conform,
)

log = logging.getLogger(__name__)


def with_order(df: DataFrame) -> DataFrame:
    """``df`` with ``_ord``: kept if present, else its own file order."""
    if ORDER in df.columns:
        return df
    return with_file_order(df)


def sale_fact(prepared_sales: DataFrame) -> DataFrame:
    """Sale fact: prepared sales, first row per transaction in raw file order,
    ``transaction_id`` renamed ``sale_id``, payment method dropped.

    Where the preparation has marked the rows of transactions that were sent again, only these are compared."""
    rows = with_order(prepared_sales)
    if RESENT in rows.columns:
        resent = dedup_keep_first(rows.where(RESENT), "transaction_id", ORDER)
        first = rows.where(~F.col(RESENT)).unionByName(resent)
    else:
        first = dedup_keep_first(rows, "transaction_id", ORDER)
    return conform(first.withColumnRenamed("transaction_id", "sale_id"), STAR_SCHEMAS[SALE], allow_extra=True)


def customer_dimension(prepared_customers: DataFrame) -> DataFrame:
    """Warehouse customers: join_date as a DATE (text that is not a date gives NULL)."""
    c = prepared_customers.withColumn("join_date", parse_iso_date(F.col("join_date")))
    return conform(c, STAR_SCHEMAS[CUSTOMER], allow_extra=True)


def product_dimension(prepared_products: DataFrame) -> DataFrame:
    """Warehouse products: the prepared product columns the star schema keeps."""
    return conform(prepared_products, STAR_SCHEMAS[PRODUCT], allow_extra=True)


@dataclass
class StarTables:
    """The five star tables as DataFrames, before they are written."""
    customer: DataFrame
    product: DataFrame
    store: DataFrame
    campaign: DataFrame
    sale: DataFrame
    extra: dict = field(default_factory=dict)

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            CUSTOMER: self.customer,
            PRODUCT: self.product,
            STORE: self.store,
            CAMPAIGN: self.campaign,
            SALE: self.sale,
        }


def build_star(
    prepared_customers: DataFrame,
    prepared_products: DataFrame,
    prepared_sales: DataFrame,
    stores: DataFrame,
    campaigns: DataFrame,
    randomize_sale_dates_seed: int | None = None,
) -> StarTables:
    """The five warehouse tables as DataFrames (nothing written)."""
    fact = sale_fact(prepared_sales)
    if randomize_sale_dates_seed is not None:
        fact = randomize_dates(fact, "sale_date", "sale_id", randomize_sale_dates_seed)
    return StarTables(
        customer=customer_dimension(prepared_customers),
        product=product_dimension(prepared_products),
        store=conform(stores, STAR_SCHEMAS[STORE]),
        campaign=conform(campaigns, STAR_SCHEMAS[CAMPAIGN]),
        sale=fact,
    )


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Repeated or NULL primary keys across the star tables."""
    out = None
    for name, df in tables.items():
        key = STAR_SCHEMAS[name].fields[0].name
        v = primary_key_violations(df, key, name)
        out = v if out is None else out.unionByName(v)
    return out


def load_star_warehouse(
    warehouse: Warehouse,
    prepared_customers: DataFrame,
    prepared_products: DataFrame,
    prepared_sales: DataFrame,
    stores: DataFrame,
    campaigns: DataFrame,
    randomize_sale_dates_seed: int | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Load the star warehouse and return the sale fact as written.

    Creates absent tables, checks every primary key of the five tables before
    any write (repeated customer ids are reported from that check) (raising ``KeyViolation`` and
    writing nothing on failure) and overwrites each table. ``stop_after`` ends
    the load right after writing the named table, to exercise restarts.
    """
    warehouse.create_tables()
    star = build_star(
        prepared_customers, prepared_products, prepared_sales, stores, campaigns, randomize_sale_dates_seed
    )
    with warehouse.replacement(SALE, star.sale) as (star.sale, publish_sale):
        tables = star.as_dict()
        writes = {name: partial(warehouse.overwrite, name, tables[name]) for name in TABLES} | {SALE: publish_sale}
        report = scratch_path(warehouse.spark, "key-violations")
        key_violations(tables).write.parquet(report)
        bad = warehouse.spark.read.parquet(report)
        counts = {r["table_name"]: r["count"] for r in bad.groupBy("table_name").count().collect()}
        if counts:
            log.warning("repeated customer ids before loading: %d", counts.get(CUSTOMER, 0))
            sample = [r.asDict() for r in bad.take(20)]
            raise KeyViolation(f"primary key violations, nothing written: {counts}, all listed in {report}: {sample}")
        if stop_after is None:
            # The five writes are independent: run them as concurrent jobs.
            with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
                for f in [pool.submit(writes[name]) for name in TABLES]:
                    f.result()
        else:
            for name in TABLES:
                writes[name]()
                if stop_after == name:
                    break
    return warehouse.table(SALE)


def append_batch(warehouse: Warehouse, batch: DataFrame, table: str = SALE, key: str = "sale_id") -> DataFrame:
    """Append new rows to a warehouse table and return the table.

    Raises ``KeyViolation``, leaving the table unchanged, if a key of the batch is NULL,
    repeated or already in the table; so a batch sent twice is refused. Columns are matched by
    name, and those the batch lacks are NULL. Rows already loaded are not rewritten.
    """
    with staging_scope(warehouse.spark):
        staged = materialize(batch, "batch")
        repeated = repeated_keys(staged, key).select(key)
        loaded = staged.select(key).join(warehouse.table(table).select(key), key, "left_semi")
        bad = [r[0] for r in repeated.unionByName(loaded).take(20)]
        if bad:
            raise KeyViolation(f"batch refused, nothing written: NULL, repeated or already loaded keys such as {bad}")
        if not staged.isEmpty():
            warehouse.append(table, staged)
    return warehouse.table(table)


def recreate_sale_table(warehouse: Warehouse, prepared_sales: DataFrame, table: str = SALE) -> DataFrame:
    """Replace the sale table with the nine-column schema keyed on transaction_id.

    Returns the repeated or NULL transaction ids with their row counts. When any
    exist the table is left as it was and ``KeyViolation`` is raised; otherwise
    the table holds exactly the prepared sales rows and the result is empty.
    """
    rows = conform(prepared_sales, SALE_WITH_PAYMENT_SCHEMA, allow_extra=True)
    bad = repeated_keys(rows, "transaction_id")
    if not bad.isEmpty():
        raise KeyViolation(f"transaction_id repeats or is NULL; {table} left unchanged")
    warehouse.recreate(table, SALE_WITH_PAYMENT_SCHEMA, rows)
    return bad


def transaction_id_repeats(prepared_sales: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one prepared row, with their counts."""
    return repeated_keys(prepared_sales, "transaction_id")


@dataclass(frozen=True)
class TableRule:
    """How one prepared file becomes one warehouse table."""

    rename: Mapping[str, str] = field(default_factory=dict)
    keep: Sequence[str] | None = None
    drop: Sequence[str] = ()


# Column rules of the mapped load: snake_case prepared files to plural tables.
MAPPED_RULES: dict[str, TableRule] = {
    "customers": TableRule(
        keep=("customer_id", "name", "region", "join_date", "loyalty_points", "engagement_style"),
    ),
    "products": TableRule(
        keep=("product_id", "product_name", "category", "unit_price", "stock_level", "supplier_tier"),
    ),
    "sales": TableRule(
        rename={"transaction_id": "sale_id", "sale_amount": "sales_amount", "sale_date": "date"},
        keep=(
            "sale_id",
            "date",
            "customer_id",
            "product_id",
            "store_id",
            "campaign_id",
            "sales_amount",
            "discount_percent",
            "payment_method",
        ),
        drop=(ORDER,),
    ),
}


def apply_rule(df: DataFrame, rule: TableRule) -> DataFrame:
    """Rename, drop, then keep columns as ``rule`` says; absent names are ignored."""
    out = rename_columns(df, rule.rename, strict=False)
    out = drop_if_present(out, list(rule.drop))
    if rule.keep is not None:
        out = select_if_present(out, list(rule.keep))
    return out


def load_mapped_tables(
    spark: SparkSession, root: str, sources: Mapping[str, DataFrame], rules: Mapping[str, TableRule] = MAPPED_RULES
) -> dict[str, DataFrame]:
    """Rebuild one table per source from its rename, keep and drop rules.

    Each table is replaced whole (drop and recreate), with no deduplication and
    no change of dates. Returns the tables as written.
    """
    store = Warehouse(spark, root, schemas={})
    out = {}
    for name, df in sources.items():
        shaped = apply_rule(df, rules.get(name, TableRule()))
        store.recreate(name, shaped.schema, shaped)
        out[name] = store.table(name)
    return out
