"""Ready-to-run jobs over a folder of raw tables.

Each public function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name (``customers_data.parquet``, ``sales_data.parquet``...; the feeds may
be headed CSV instead, ``sales_data.csv``), and returns a DataFrame. Jobs share their work per
session and state of the raw files: each feed is prepared once, the sale fact is built once
from the prepared sales, and the warehouse is loaded once. A report prepares only the
feeds that it reads. These tables and other outputs go under the session's checkpoint folder
(``spark.checkpoint.dir``), which must be on shared storage.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.missing import is_missing_text
from tillroll.functions.numbers import extract_first_decimal, plain_decimal, strip_to_number
from tillroll.functions.text import lookup, normalize_case, title_case_runs, trim_space
from tillroll.operators import checks, dedup, filters, profile, repairs
from tillroll.operators.history import record_versions
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.synth import randomize_dates
from tillroll.plans import customers as customer_plan
from tillroll.plans import analysis, baskets, enrichment, forecast, maintenance, reports
from tillroll.plans import products as product_plan
from tillroll.plans import sales as sales_plan
from tillroll.plans import warehouse_load
from tillroll.sources import csv as csv_io
from tillroll.staging import scratch_path
from tillroll.sources.feeds import (
    CAMPAIGNS,
    CUSTOMERS,
    KEYS,
    ORDER,
    PRODUCTS,
    RETURNS,
    SALES,
    SCHEMAS,
    SLIPS,
    STORES,
    dimension,
    feed,
    feed_format,
    feed_path,
    table_path,
)
from tillroll.sources.warehouse import CUSTOMER, SALE, Warehouse
from tillroll.streaming import ingest, refunds


@dataclass
class Build:
    """Locations of the prepared feeds and the warehouse loaded from them."""

    customers: str
    products: str
    sales: str
    warehouse: Warehouse


@dataclass
class PreparedFeed:
    """Locations of one feed's prepared rows and of the run's audit; for sales, of the rejected rows too."""

    rows: str
    audit: str
    rejects: str | None = None
    staged: DataFrame | None = None


_BUILDS: dict[tuple, Build] = {}
_FEEDS: dict[tuple, PreparedFeed] = {}
_FACTS: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()
_FACT_LOCK = threading.Lock()
_FEED_LOCKS = {name: threading.Lock() for name in (CUSTOMERS, PRODUCTS, SALES)}


def _version(spark: SparkSession, data_dir: str, *tables: str) -> tuple:
    """The session and the names, sizes and times of the tables' files; changes when a file does."""
    conf, jvm = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm
    files = []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(feed_path(spark, data_dir, table))
        found = path.getFileSystem(conf).listFiles(path, True)
        while found.hasNext():
            status = found.next()
            files.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return (spark.sparkContext.applicationId, *sorted(files))


def _prepared_feed(spark: SparkSession, data_dir: str, name: str) -> PreparedFeed:
    """Prepare one feed, once for each state of its files; reads no other table."""
    with _FEED_LOCKS[name]:
        key = _version(spark, data_dir, name)
        if key not in _FEEDS:
            prepare = _prepare_sales_feed if name == SALES else _prepare_dimension_feed
            _FEEDS[key] = prepare(spark, data_dir, name)
        return _FEEDS[key]


def _prepared_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[PreparedFeed]:
    """Several feeds, prepared as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return list(pool.map(lambda name: _prepared_feed(spark, data_dir, name), names))


def _prepare_dimension_feed(spark: SparkSession, data_dir: str, name: str) -> PreparedFeed:
    run = {CUSTOMERS: customer_plan.run_customer_preparation, PRODUCTS: product_plan.run_product_preparation}[name]
    root = scratch_path(spark, f"prepared-{name}")
    out = PreparedFeed(os.path.join(root, "rows"), os.path.join(root, "audit"))
    done = run(feed(spark, data_dir, name, snake_case=True))
    done.prepared(keep_order=True).write.parquet(out.rows, compression="zstd")
    done.audit.write.parquet(out.audit)
    return out


def _prepare_sales_feed(spark: SparkSession, data_dir: str, name: str) -> PreparedFeed:
    root = scratch_path(spark, f"prepared-{name}")
    done = sales_plan.run_sales_preparation(sales_plan.read_raw_sales(spark, feed_path(spark, data_dir, name)))
    if done.prepared.isEmpty():
        raise ValueError("sales preparation left no rows; nothing written")
    out = PreparedFeed(*(os.path.join(root, part) for part in ("rows", "audit", "rejects")), done.staged)
    tables = ((done.marked, out.rows), (done.audit, out.audit), (done.quarantine, out.rejects))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for written in [pool.submit(table.write.parquet, path, compression="zstd") for table, path in tables]:
            written.result()
    return out


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def build(spark: SparkSession, data_dir: str) -> Build:
    """Prepare the three feeds, as concurrent jobs, and load the warehouse; once per session and state of the files."""
    with _LOCK:
        key = _version(spark, data_dir, CUSTOMERS, PRODUCTS, SALES, STORES, CAMPAIGNS)
        if key not in _BUILDS:
            rows = [f.rows for f in _prepared_feeds(spark, data_dir, CUSTOMERS, PRODUCTS, SALES)]
            warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
            tables = [_read(spark, path) for path in rows]
            warehouse_load.load_star_warehouse(warehouse, *tables, _stores(spark, data_dir), _campaigns(spark, data_dir))
            _BUILDS[key] = Build(*rows, warehouse)
            _FACTS.setdefault(_version(spark, data_dir, SALES), warehouse)
        return _BUILDS[key]


def _fact(spark, data_dir) -> DataFrame:
    """The sale fact, built from the prepared sales alone."""
    with _FACT_LOCK:
        key = _version(spark, data_dir, SALES)
        if key not in _FACTS:
            warehouse = Warehouse(spark, scratch_path(spark, "sale-fact"))
            warehouse.overwrite(SALE, warehouse_load.sale_fact(_read(spark, _prepared_feed(spark, data_dir, SALES).rows)))
            _FACTS[key] = warehouse
        return _FACTS[key].table(SALE)


def _prepared_customers(spark, data_dir) -> DataFrame:
    return _read(spark, _prepared_feed(spark, data_dir, CUSTOMERS).rows).drop(ORDER)


def _prepared_products(spark, data_dir) -> DataFrame:
    return _read(spark, _prepared_feed(spark, data_dir, PRODUCTS).rows).drop(ORDER)


def _prepared_sales(spark, data_dir, keep_order: bool = False) -> DataFrame:
    df = _read(spark, _prepared_feed(spark, data_dir, SALES).rows).drop(sales_plan.RESENT)
    return df if keep_order else df.drop(ORDER)


def _stores(spark, data_dir) -> DataFrame:
    return dimension(spark, data_dir, STORES)


def _campaigns(spark, data_dir) -> DataFrame:
    return dimension(spark, data_dir, CAMPAIGNS)


def _raw(spark, data_dir, name, **kw) -> DataFrame:
    return feed(spark, data_dir, name, **kw)


def _raw_products_nulled(spark, data_dir) -> DataFrame:
    return feed(spark, data_dir, PRODUCTS, snake_case=True, with_order=False)


# ----------------------------------------------------------------- preparation


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run customer preparation into a fresh location and return its rows."""
    out = scratch_path(spark, "prepared-customers")
    return customer_plan.prepare_customers(spark, feed_path(spark, data_dir, CUSTOMERS), out)


def prepare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run product preparation into a fresh location and return its rows."""
    out = scratch_path(spark, "prepared-products")
    return product_plan.prepare_products(spark, feed_path(spark, data_dir, PRODUCTS), out)


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run sales preparation into a fresh location and return its rows."""
    out = scratch_path(spark, "prepared-sales")
    return sales_plan.prepare_sales(spark, feed_path(spark, data_dir, SALES), out)


def clean_product_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product value rules on the raw product feed: valid whole stock, four known tiers."""
    return product_plan.clean_product_values(_raw_products_nulled(spark, data_dir))


def quarantine_bad_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sale the sales preparation rejected, with the first rule it failed."""
    return _read(spark, _prepared_feed(spark, data_dir, SALES).rejects)


def sales_step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, removed, repaired and written at each step of the sales preparation run."""
    return _read(spark, _prepared_feed(spark, data_dir, SALES).audit)


def customer_preparation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped, filled and written by the customer preparation run."""
    return _read(spark, _prepared_feed(spark, data_dir, CUSTOMERS).audit)


def product_preparation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, dropped, filled, repaired and written by the product preparation run."""
    return _read(spark, _prepared_feed(spark, data_dir, PRODUCTS).audit)


def payment_method_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment spellings reaching the payment rule, their label and row counts."""
    staged = _prepared_feed(spark, data_dir, SALES).staged
    reached = staged.where(
        ~F.col("_missing") & F.col("_discount_ok") & ~F.coalesce(F.col("_reason") == sales_plan.BAD_AMOUNT, F.lit(False))
    )
    counts = reached.groupBy("payment_method").agg(F.count("*").cast("bigint").alias("rows"))
    return counts.select("payment_method", sales_plan.payment_label(F.col("payment_method")).alias("label"), "rows")


def preparation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and kept by each preparation, from the runs' own audits."""
    parts = []
    for name in (CUSTOMERS, PRODUCTS, SALES):
        steps = _read(spark, _prepared_feed(spark, data_dir, name).audit)
        parts.append(
            steps.agg(
                F.max(F.when(F.col("step") == "read", F.col("rows_affected"))).alias("raw_rows"),
                F.max(F.when(F.col("step") == "written", F.col("rows_affected"))).alias("prepared_rows"),
            ).select(F.lit(name).alias("table_name"), "raw_rows", "prepared_rows")
        )
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("kept_share", F.try_divide("prepared_rows", "raw_rows"))


# --------------------------------------------------------------- warehouse


def load_star_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale fact of the star warehouse loaded from the prepared feeds."""
    return build(spark, data_dir).warehouse.table(SALE)


def rerun_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load twice into one warehouse, the second run stopped after the product
    table and restarted, and return the row count each table holds."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse-rerun"))
    args = (
        *(_read(spark, _prepared_feed(spark, data_dir, name).rows) for name in (CUSTOMERS, PRODUCTS, SALES)),
        _stores(spark, data_dir),
        _campaigns(spark, data_dir),
    )
    warehouse_load.load_star_warehouse(wh, *args)
    warehouse_load.load_star_warehouse(wh, *args, stop_after="product")
    warehouse_load.load_star_warehouse(wh, *args)
    return wh.row_counts()


def recreate_sale_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids that repeat in the prepared sales; the nine-column table is
    recreated only when there are none."""
    prepared = _prepared_sales(spark, data_dir)
    bad = warehouse_load.transaction_id_repeats(prepared)
    if bad.isEmpty():
        wh = Warehouse(spark, scratch_path(spark, "warehouse-sale9"))
        warehouse_load.recreate_sale_table(wh, prepared)
    return bad


def load_mapped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild plural tables from the prepared files; one row per table written
    with its columns and row count."""
    names = {"customers": CUSTOMERS, "products": PRODUCTS, "sales": SALES}
    sources = {table: _read(spark, _prepared_feed(spark, data_dir, name).rows) for table, name in names.items()}
    tables = warehouse_load.load_mapped_tables(spark, scratch_path(spark, "warehouse-mapped"), sources)
    parts = [
        t.agg(F.count("*").cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(t.columns)).alias("columns"), "row_count"
        )
        for name, t in tables.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def export_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared customers written as a headed CSV folder and read back."""
    out = scratch_path(spark, "export-customers-csv")
    prepared = _prepared_customers(spark, data_dir)
    csv_io.csv_sink(prepared, out)
    return csv_io.csv_read_back(spark, out, prepared.schema)


def randomize_sale_dates(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each fact sale with a seeded demonstration date in 2025."""
    return randomize_dates(_fact(spark, data_dir), "sale_date", "sale_id", seed).select("sale_id", "sale_date")


# ------------------------------------------------------------------ reports


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per known store with its region, by region then total descending."""
    return reports.sales_by_store(_fact(spark, data_dir), _stores(spark, data_dir))


def sales_by_region_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per store region and campaign name."""
    return reports.sales_by_region_campaign(_fact(spark, data_dir), _stores(spark, data_dir), _campaigns(spark, data_dir))


def store_rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's rank and share of its region's total sales."""
    return reports.store_rank_within_region(sales_by_store(spark, data_dir))


def customer_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: sales, total, first and last sale, stores visited and region."""
    return reports.customer_sales_profile(_fact(spark, data_dir), _prepared_customers(spark, data_dir))


def sales_by_customer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers and total per prepared customer region."""
    return reports.sales_by_customer_region(_fact(spark, data_dir), _prepared_customers(spark, data_dir))


def sales_by_join_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, buyers and total per customer cohort (year joined)."""
    return reports.sales_by_join_year(_fact(spark, data_dir), _prepared_customers(spark, data_dir))


def sales_by_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, total and mean amount per prepared product category."""
    return reports.sales_by_product_category(_fact(spark, data_dir), _prepared_products(spark, data_dir))


def sales_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and total per standard payment method."""
    return reports.sales_by_payment_method(_prepared_sales(spark, data_dir, keep_order=True))


def monthly_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and total per store and calendar month."""
    return reports.monthly_sales_by_store(_fact(spark, data_dir))


def daily_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, distinct buyers and total per sale date."""
    return reports.daily_sales_totals(_fact(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred customers with the largest totals, ranked."""
    return reports.top_customers_by_sales(_fact(spark, data_dir), 100)


def top_products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the largest totals, ranked, with their names."""
    return reports.top_products_by_sales(_fact(spark, data_dir), _prepared_products(spark, data_dir), 20)


def campaign_sales_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, sales dated inside and outside its date window."""
    return reports.campaign_sales_in_window(_fact(spark, data_dir), _campaigns(spark, data_dir))


def discount_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum discount and full-discount sales per store."""
    return reports.discount_summary_by_store(_fact(spark, data_dir))


def sale_amount_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 99th percentile of sale amounts per store."""
    return reports.sale_amount_quantiles_by_store(_fact(spark, data_dir))


def approx_distinct_customers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact sales and estimated distinct buyers per store."""
    return reports.approx_distinct_customers_by_store(_fact(spark, data_dir))


def sales_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact sale with its customer, product, store and campaign attributes."""
    return reports.sales_wide_view(
        _fact(spark, data_dir),
        _prepared_customers(spark, data_dir),
        _prepared_products(spark, data_dir),
        _stores(spark, data_dir),
        _campaigns(spark, data_dir),
    )


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact sales whose customer, product, store or campaign has no dimension row."""
    fact = _fact(spark, data_dir)
    dims = [
        ("customer_id", _prepared_customers(spark, data_dir)),
        ("product_id", _prepared_products(spark, data_dir)),
        ("store_id", _stores(spark, data_dir)),
        ("campaign_id", _campaigns(spark, data_dir)),
    ]
    parts = [checks.foreign_key_orphans(fact, "sale_id", k, d, k) for k, d in dims]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_by_store_and_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and total per store and standard payment method."""
    return reports.sales_by_store_and_payment_method(_prepared_sales(spark, data_dir, keep_order=True), _stores(spark, data_dir))


def customer_first_purchase_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, sales and total per month of first purchase."""
    return reports.customer_first_purchase_cohort(_fact(spark, data_dir))


def late_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, sales dated more than a week before the latest date seen
    earlier in the feed's file order."""
    return reports.late_arriving_sales(_raw(spark, data_dir, SALES, snake_case=True, null_missing=False))


def unparsed_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present raw sale-date spellings that cannot be read (they fall back to the
    default date in preparation), with their row counts."""
    raw = _raw(spark, data_dir, SALES, with_order=False, null_missing=False)
    bad = raw.where(~is_missing_text(F.col("SaleDate")) & parse_date(F.col("SaleDate")).isNull())
    return bad.groupBy(F.col("SaleDate").alias("sale_date_text")).agg(F.count("*").cast("bigint").alias("rows"))


# ----------------------------------------------------------- sale amounts


def sale_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, minimum, maximum, mean and sample deviation of prepared sale amounts."""
    s = profile.numeric_summary(_prepared_sales(spark, data_dir), "sale_amount")
    return s.select(
        "n",
        F.col("min").alias("min_amount"),
        F.col("max").alias("max_amount"),
        F.col("mean").alias("mean_amount"),
        F.col("stddev").alias("stddev_amount"),
    )


SALE_AMOUNT_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of prepared sale amounts, the 99th percentile included."""
    got = exact_quantiles(_prepared_sales(spark, data_dir), "sale_amount", SALE_AMOUNT_QUANTILES)
    qs = spark.createDataFrame([(q,) for q in SALE_AMOUNT_QUANTILES], "q double")
    return qs.join(got, "q", "left").select("q", "value")


APPROX_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass approximate quantiles (rank error at most n / 10000)."""
    df = _prepared_sales(spark, data_dir)
    row = df.agg(F.percentile_approx("sale_amount", list(APPROX_QUANTILES), 10_000).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in APPROX_QUANTILES]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def extract_first_decimal_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw sale's amount text with its first digits-dot-digits number."""
    raw = _raw(spark, data_dir, SALES, with_order=False)
    return raw.select("TransactionID", "SaleAmount", extract_first_decimal(F.col("SaleAmount")).alias("amount"))


def normalize_payment_case(spark: SparkSession, data_dir: str, case: str = "lower") -> DataFrame:
    """Raw sales with the payment method trimmed and lower-cased."""
    raw = _raw(spark, data_dir, SALES, with_order=False)
    return raw.withColumn("PaymentMethod", normalize_case(F.col("PaymentMethod"), case))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of every column of the prepared sales."""
    return profile.describe_columns(_prepared_sales(spark, data_dir))


# --------------------------------------------------------------- products


def filter_stock_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products within three sample deviations of the mean stock level."""
    return filters.filter_sigma(_raw_products_nulled(spark, data_dir), "stock_level", 3.0)


def fill_stock_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products with missing stock filled by the median stock level."""
    return repairs.fill_median(_raw_products_nulled(spark, data_dir), "stock_level")


def fill_tier_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products with missing supplier tiers filled by the most frequent tier."""
    return repairs.fill_mode(_raw_products_nulled(spark, data_dir), "supplier_tier")


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct present product categories of the raw product feed."""
    return profile.distinct_values(_raw(spark, data_dir, PRODUCTS, with_order=False), "Category", name="category")


def mean_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and mean unit price per prepared category."""
    return _prepared_products(spark, data_dir).groupBy("category").agg(
        F.count("*").cast("bigint").alias("n"), F.avg("unit_price").alias("mean_price")
    )


def stock_by_supplier_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, total stock and mean price per prepared supplier tier."""
    return _prepared_products(spark, data_dir).groupBy("supplier_tier").agg(
        F.count("*").cast("bigint").alias("products"),
        F.sum("stock_level").cast("bigint").alias("total_stock"),
        F.avg("unit_price").alias("mean_price"),
    )


# -------------------------------------------------------------- customers


def scan_customers_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw customer feed, or an empty table when it cannot be read."""
    path = feed_path(spark, data_dir, CUSTOMERS)
    return csv_io.scan_lenient(spark, path, SCHEMAS[CUSTOMERS], feed_format(path))


def region_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per raw region spelling, most frequent first."""
    raw = _raw(spark, data_dir, CUSTOMERS, with_order=False, null_missing=False)
    return profile.value_counts(raw, "Region", name="region", count_name="n")


def loyalty_summary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and loyalty point statistics per prepared region."""
    return _prepared_customers(spark, data_dir).groupBy("region").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.avg("loyalty_points").alias("mean_points"),
        F.max("loyalty_points").cast("bigint").alias("max_points"),
        F.count_if(F.col("loyalty_points") == 0).cast("bigint").alias("zero_points"),
    )


def engagement_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per prepared region and engagement style."""
    counts = _prepared_customers(spark, data_dir).groupBy("region", "engagement_style").agg(
        F.count("*").cast("bigint").alias("customers")
    )
    return counts.withColumn("share", F.col("customers") / F.sum("customers").over(Window.partitionBy("region")))


def most_common_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region held by the most prepared customers."""
    return profile.most_common_value(_prepared_customers(spark, data_dir), "region")


def _spelling_report(raw: DataFrame, column: str, standard) -> DataFrame:
    """Rows per present raw spelling (exact text) with the value it becomes."""
    counts = raw.where(~is_missing_text(F.col(column))).groupBy(F.col(column).alias("spelling")).agg(
        F.count("*").cast("bigint").alias("rows")
    )
    return counts.select("spelling", standard(F.col("spelling")).alias("standard"), "rows")


def region_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw region spelling with its standard form (trimmed, letter runs
    capitalised) and the rows carrying it."""
    raw = _raw(spark, data_dir, CUSTOMERS, with_order=False, null_missing=False)
    return _spelling_report(raw, "Region", lambda c: title_case_runs(trim_space(c)))


def engagement_style_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw engagement style spelling with the label preparation gives it."""
    raw = _raw(spark, data_dir, CUSTOMERS, with_order=False, null_missing=False)
    return _spelling_report(
        raw,
        "EngagementStyle",
        lambda c: F.coalesce(
            lookup(normalize_case(c), customer_plan.ENGAGEMENT_STYLES), F.lit(customer_plan.UNKNOWN_STYLE)
        ),
    )


def supplier_tier_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw supplier tier spelling with the tier preparation gives it."""
    raw = _raw(spark, data_dir, PRODUCTS, with_order=False, null_missing=False)
    return _spelling_report(
        raw,
        "SupplierTier",
        lambda c: F.coalesce(lookup(normalize_case(c), product_plan.SUPPLIER_TIERS), F.lit(product_plan.DEFAULT_TIER)),
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row whose id repeats, numbered in file order."""
    raw = _raw(spark, data_dir, CUSTOMERS, null_missing=False)
    return dedup.duplicate_rows(raw, "CustomerID", ORDER).drop(ORDER)


# ----------------------------------------------------- raw feed profiles


def _raw_feeds(spark, data_dir, stored: bool = True) -> dict[str, DataFrame]:
    return {
        name: _raw(spark, data_dir, name, with_order=False, null_missing=not stored)
        for name in (CUSTOMERS, PRODUCTS, SALES)
    }


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and empty-text cells per column of the three raw feeds."""
    return profile.missing_counts(_raw_feeds(spark, data_dir))


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, type, present cells and rows per column of the three raw feeds."""
    return profile.column_info(_raw_feeds(spark, data_dir))


def head_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five raw sales in file order."""
    raw = _raw(spark, data_dir, SALES, null_missing=False)
    return profile.head_rows(raw, 5, ORDER)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or NULL primary keys in the raw feeds and dimensions."""
    tables = dict(_raw_feeds(spark, data_dir))
    tables[STORES] = _stores(spark, data_dir)
    tables[CAMPAIGNS] = _campaigns(spark, data_dir)
    parts = [checks.primary_key_violations(df, KEYS[name], name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, extra rows per key and extra identical rows per feed.

    One chain per feed: whole-row counts (combined map-side), then per key the
    rows and distinct rows it carries, then the totals.
    """
    parts = []
    for name, df in _raw_feeds(spark, data_dir).items():
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_c"))
        per_key = whole.groupBy(KEYS[name]).agg(F.sum("_c").alias("_rows"), F.count("*").alias("_distinct"))
        totals = per_key.agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.count("*").cast("bigint").alias("_keys"),
            F.sum("_distinct").cast("bigint").alias("_distinct"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("rows"), F.lit(0).cast("bigint")).alias("rows"),
                F.coalesce(F.col("rows") - F.col("_keys"), F.lit(0).cast("bigint")).alias("extra_key_rows"),
                F.coalesce(F.col("rows") - F.col("_distinct"), F.lit(0).cast("bigint")).alias("extra_identical_rows"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ------------------------------------------------------------ enrichment


def enrich_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The customer feed with seeded dirty loyalty points and engagement styles."""
    return enrichment.enrich_feed(spark, feed_path(spark, data_dir, CUSTOMERS), CUSTOMERS, seed)


def enrich_products(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The product feed with seeded dirty stock levels and supplier tiers."""
    return enrichment.enrich_feed(spark, feed_path(spark, data_dir, PRODUCTS), PRODUCTS, seed)


def enrich_sales(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """The sales feed with seeded dirty discounts and payment methods."""
    return enrichment.enrich_feed(spark, feed_path(spark, data_dir, SALES), SALES, seed)


def restore_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer feed's base columns, written to a new location."""
    return enrichment.restore_feed(spark, feed_path(spark, data_dir, CUSTOMERS), CUSTOMERS, scratch_path(spark, "restored-customers"))


def restore_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product feed's base columns, written to a new location."""
    return enrichment.restore_feed(spark, feed_path(spark, data_dir, PRODUCTS), PRODUCTS, scratch_path(spark, "restored-products"))


def restore_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales feed's base columns, written to a new location."""
    return enrichment.restore_feed(spark, feed_path(spark, data_dir, SALES), SALES, scratch_path(spark, "restored-sales"))


# -------------------------------------------------------------- streaming


def _ingest_paths(spark: SparkSession, data_dir: str) -> ingest.IngestPaths:
    root = scratch_path(spark, "stream-ingest")
    source, pattern = ingest.table_files(spark, table_path(data_dir, SALES))
    return ingest.IngestPaths(
        source=source,
        pattern=pattern,
        sale_table=os.path.join(root, "sale"),
        quarantine_table=os.path.join(root, "quarantine"),
        checkpoints=os.path.join(root, "checkpoints"),
        store_totals=os.path.join(root, "store_totals"),
    )


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale table after streaming the sales feed in: one row per transaction."""
    paths = _ingest_paths(spark, data_dir)
    ingest.run_ingest(spark, paths)
    return ingest.read_sale_table(spark, paths.sale_table)


def stream_sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals per store, kept up to date while the sales feed streams in."""
    paths = _ingest_paths(spark, data_dir)
    ingest.run_ingest(spark, paths, _stores(spark, data_dir))
    return spark.read.parquet(paths.store_totals)


def stream_refund_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund that takes its sale's refunds above the sale's amount, flagged while refunds stream in."""
    root = scratch_path(spark, "refund-alerts")
    source, pattern = ingest.table_files(spark, table_path(data_dir, RETURNS))
    paths = refunds.RefundPaths(source, *(os.path.join(root, part) for part in ("matched", "alerts", "checkpoints")), pattern=pattern)
    refunds.watch_refunds(spark, paths, _fact(spark, data_dir))
    return spark.read.parquet(paths.alerts)


# ------------------------------------------------------- warehouse for analysts

STYLE_AND_CATEGORY = """
SELECT c.engagement_style, p.category, COUNT(*) AS sales, SUM(s.sale_amount) AS total_sales
FROM sale s
JOIN customer c ON s.customer_id = c.customer_id
JOIN product p ON s.product_id = p.product_id
GROUP BY c.engagement_style, p.category
"""


def warehouse_sql(spark: SparkSession, data_dir: str, statement: str = STYLE_AND_CATEGORY) -> DataFrame:
    """The rows of any SELECT over the loaded warehouse tables."""
    return build(spark, data_dir).warehouse.sql(statement)


def append_sales_batch(spark: SparkSession, data_dir: str, since: str = "2025-07-01") -> DataFrame:
    """Append the sales from ``since`` on, as a new batch, to a warehouse that holds the earlier ones."""
    fact = _fact(spark, data_dir)
    loaded = F.coalesce(F.col("sale_date") < F.lit(since).cast("date"), F.lit(False))
    warehouse = Warehouse(spark, scratch_path(spark, "appended-warehouse"))
    warehouse.overwrite(SALE, fact.filter(loaded))
    return warehouse_load.append_batch(warehouse, fact.filter(~loaded))


def apply_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale table after the sales that were sent again have replaced their first versions."""
    warehouse = Warehouse(spark, scratch_path(spark, "corrected-warehouse"))
    warehouse.overwrite(SALE, warehouse_load.sale_fact(_read(spark, _prepared_feed(spark, data_dir, SALES).rows)))
    return maintenance.apply_corrections(warehouse, maintenance.resent_sales(_prepared_sales(spark, data_dir, keep_order=True)))


def forget_inactive_customers(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """The sale table without the ids of customers inactive for over ``days``, who leave the customer table."""
    warehouse = Warehouse(spark, scratch_path(spark, "forgetting-warehouse"))
    customers, sales = (_read(spark, done.rows) for done in _prepared_feeds(spark, data_dir, CUSTOMERS, SALES))
    warehouse.overwrite(SALE, warehouse_load.sale_fact(sales))
    warehouse.overwrite(CUSTOMER, warehouse_load.customer_dimension(customers))
    return maintenance.forget_inactive(warehouse, days)


def recoverable_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw amounts that preparation cannot read but that become numbers without their symbols."""
    raw = _raw(spark, data_dir, SALES, with_order=False)
    text = F.col("SaleAmount")
    unread = raw.filter(text.isNotNull() & plain_decimal(text).isNull())
    found = unread.select("TransactionID", "StoreID", "SaleAmount", strip_to_number(text).alias("amount"))
    return found.filter(F.col("amount").isNotNull())


def campaign_uplift_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily sales per campaign and store, inside the campaign's window against outside it."""
    return reports.campaign_uplift_by_store(_fact(spark, data_dir), _campaigns(spark, data_dir))


# ------------------------------------------------------------------ analyses


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by store region, product category and month in every combination, with all subtotals."""
    return analysis.sales_cube(_fact(spark, data_dir), _prepared_products(spark, data_dir), _stores(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each customer's record in the raw feed, the current one marked."""
    return record_versions(_raw(spark, data_dir, CUSTOMERS, snake_case=True), "customer_id", ORDER)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer buys."""
    return analysis.customer_rfm_scores(_fact(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their share of sales."""
    return analysis.product_abc_classes(_fact(spark, data_dir))


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse table of every day of the sales, with calendar fields and the campaigns running."""
    warehouse = Warehouse(spark, scratch_path(spark, "calendar-warehouse"))
    return analysis.load_date_dimension(warehouse, _fact(spark, data_dir), _campaigns(spark, data_dir))


def refunds_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, refunds and what remains per store; refunds that match no sale go to a table of their own."""
    unmatched = scratch_path(spark, "unmatched-refunds")
    return analysis.refunds_by_store(_fact(spark, data_dir), _raw(spark, data_dir, RETURNS, null_missing=False), unmatched)


def store_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales forecasts per store for the last four weeks on record, next to the actual sales."""
    return forecast.store_sales_forecast(_fact(spark, data_dir))


def sale_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-written sales whose amount is far from the product's unit price times the quantity."""
    slips = _raw(spark, data_dir, SLIPS, with_order=False, null_missing=False)
    return analysis.sale_price_check(slips, _raw(spark, data_dir, PRODUCTS, null_missing=False))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product the ten products whose buyers are most like its own."""
    return baskets.products_bought_together(_fact(spark, data_dir))
