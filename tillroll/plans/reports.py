"""Sales reports over the star warehouse.

Reports aggregate the sale fact by its own key first (a partial aggregate that
collapses hot keys such as the walk-in customer on the map side) and join the
per-key result to a dimension afterwards, so joins see one row per key. Money
totals are exact decimal sums rounded to cents (``tillroll.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_iso_date
from tillroll.functions.money import cents, cents_total, exact_sum
from tillroll.operators.dedup import dedup_keep_first
from tillroll.operators.joins import lookup_join, sized_broadcast
from tillroll.operators.quantiles import exact_quantiles
from tillroll.plans.warehouse_load import with_order
from tillroll.sources.feeds import ORDER


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    """Rows and exact amount per key combination of the fact."""
    return fact.groupBy(*keys).agg(
        F.count("*").cast("bigint").alias("_rows"), exact_sum(F.col("sale_amount")).alias("_amount")
    )


def sales_by_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Total sales per known store with its region; stores sharing a name stay
    apart. Ordered by region, then total descending."""
    per_store = _per_key(fact.where(F.col("store_id").isNotNull()), "store_id")
    joined = per_store.join(sized_broadcast(stores), "store_id", "inner")
    return joined.select(
        "region", "store_id", "store_name", cents(F.col("_amount")).alias("total_sales")
    ).orderBy(F.asc("region"), F.desc("total_sales"), F.asc("store_id"))


def sales_by_region_campaign(fact: DataFrame, stores: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Total sales per store region and campaign name (campaign dates ignored)."""
    per_pair = _per_key(
        fact.where(F.col("store_id").isNotNull() & F.col("campaign_id").isNotNull()), "store_id", "campaign_id"
    )
    joined = per_pair.join(sized_broadcast(stores.select("store_id", "region")), "store_id").join(
        sized_broadcast(campaigns.select("campaign_id", "campaign_name")), "campaign_id"
    )
    return joined.groupBy("region", "campaign_name").agg(cents(F.sum("_amount")).alias("total_sales"))


def store_rank_within_region(by_store: DataFrame) -> DataFrame:
    """Rank of each store within its region by total (ties share a rank) and its
    share of the region's total (NULL if that is 0). Input: the rows of ``sales_by_store``."""
    w = Window.partitionBy("region")
    return by_store.select(
        "region",
        "store_id",
        "total_sales",
        F.rank().over(w.orderBy(F.desc("total_sales"))).cast("bigint").alias("rank"),
        F.try_divide("total_sales", F.sum("total_sales").over(w)).alias("share"),
    )


def customer_sales_profile(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: sales, total, first and last sale date, stores visited and
    the prepared region (NULL when the customer was not prepared)."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").cast("bigint").alias("sales"),
            cents_total(F.col("sale_amount")).alias("total_sales"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
            F.countDistinct("store_id").cast("bigint").alias("stores"),
        )
    )
    joined = lookup_join(per_customer, customers.select("customer_id", "region"), "customer_id", "left")
    return joined.select("customer_id", "region", "sales", "total_sales", "first_sale", "last_sale", "stores")


def sales_by_customer_region(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, buyers and total per prepared customer region (matched facts only)."""
    per_customer = _per_key(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    joined = lookup_join(per_customer, customers.select("customer_id", "region"), "customer_id", "inner")
    return joined.groupBy("region").agg(
        F.sum("_rows").cast("bigint").alias("sales"),
        F.count("*").cast("bigint").alias("customers"),
        cents(F.sum("_amount")).alias("total_sales"),
    )


def sales_by_join_year(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per cohort: the year the customer joined (NULL for unreadable dates)."""
    per_customer = _per_key(fact.where(F.col("customer_id").isNotNull()), "customer_id")
    cohorts = customers.select(
        "customer_id", F.year(parse_iso_date(F.col("join_date").cast("string"))).cast("bigint").alias("join_year")
    )
    joined = lookup_join(per_customer, cohorts, "customer_id", "inner")
    return joined.groupBy("join_year").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.sum("_rows").cast("bigint").alias("sales"),
        cents(F.sum("_amount")).alias("total_sales"),
    )


def sales_by_product_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales count, total and mean amount per prepared product category."""
    per_product = _per_key(fact.where(F.col("product_id").isNotNull()), "product_id")
    joined = lookup_join(per_product, products.select("product_id", "category"), "product_id", "inner")
    agg = joined.groupBy("category").agg(
        F.sum("_rows").cast("bigint").alias("sales"), F.sum("_amount").alias("_amount")
    )
    return agg.select(
        "category",
        "sales",
        cents(F.col("_amount")).alias("total_sales"),
        (F.col("_amount").cast("double") / F.col("sales")).alias("avg_sale"),
    )


def first_sale_rows(prepared_sales: DataFrame) -> DataFrame:
    """Prepared sales, first row per transaction in raw file order."""
    return dedup_keep_first(with_order(prepared_sales), "transaction_id", ORDER).drop(ORDER)


def sales_by_payment_method(prepared_sales: DataFrame) -> DataFrame:
    """Sales and total per standard payment method, over the rows behind the fact."""
    rows = first_sale_rows(prepared_sales)
    return rows.groupBy("payment_method").agg(
        F.count("*").cast("bigint").alias("sales"), cents_total(F.col("sale_amount")).alias("total_sales")
    )


def monthly_sales_by_store(fact: DataFrame) -> DataFrame:
    """Sales and total per store (NULL and unknown stores included) and month."""
    return fact.groupBy("store_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").cast("bigint").alias("sales"), cents_total(F.col("sale_amount")).alias("total_sales")
    )


def daily_sales_totals(fact: DataFrame) -> DataFrame:
    """Sales, distinct buyers and total per sale date."""
    return fact.groupBy("sale_date").agg(
        F.count("*").cast("bigint").alias("sales"),
        F.countDistinct("customer_id").cast("bigint").alias("customers"),
        cents_total(F.col("sale_amount")).alias("total_sales"),
    )


def _top(per_key: DataFrame, key: str, k: int) -> DataFrame:
    ordered = per_key.orderBy(F.desc("total_sales"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("total_sales"), F.asc(key))
    return ordered.withColumn("rank", F.row_number().over(w).cast("bigint"))


def top_customers_by_sales(fact: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the largest totals, ties to the smaller id, ranked 1..k."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").cast("bigint").alias("sales"), cents_total(F.col("sale_amount")).alias("total_sales"))
    )
    return _top(per_customer, "customer_id", k).select("rank", "customer_id", "sales", "total_sales")


def top_products_by_sales(fact: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the largest totals, with their prepared names."""
    per_product = (
        fact.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("*").cast("bigint").alias("sales"), cents_total(F.col("sale_amount")).alias("total_sales"))
    )
    top = _top(per_product, "product_id", k)
    names = products.select("product_id", "product_name")
    joined = top.join(names, "product_id", "left")
    return joined.select("rank", "product_id", "product_name", "sales", "total_sales").orderBy("rank")


def campaign_sales_in_window(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign, sales dated inside its window (both ends included) and outside."""
    per_day = _per_key(fact.where(F.col("campaign_id").isNotNull()), "campaign_id", "sale_date")
    joined = per_day.join(sized_broadcast(campaigns), "campaign_id", "inner")
    inside = F.col("sale_date").between(F.col("start_date"), F.col("end_date"))
    zero = F.lit(0).cast("decimal(38,6)")
    agg = joined.groupBy("campaign_id", "campaign_name").agg(
        F.sum(F.when(inside, F.col("_rows")).otherwise(0)).cast("bigint").alias("sales_inside"),
        F.sum(F.when(inside, F.col("_amount")).otherwise(zero)).alias("_in"),
        F.sum(F.when(~inside, F.col("_rows")).otherwise(0)).cast("bigint").alias("sales_outside"),
        F.sum(F.when(~inside, F.col("_amount")).otherwise(zero)).alias("_out"),
    )
    return agg.select(
        "campaign_id",
        "campaign_name",
        "sales_inside",
        cents(F.col("_in")).alias("total_inside"),
        "sales_outside",
        cents(F.col("_out")).alias("total_outside"),
    )


def discount_summary_by_store(fact: DataFrame) -> DataFrame:
    """Mean and maximum discount and full-discount sales per store."""
    return fact.groupBy("store_id").agg(
        F.count("*").cast("bigint").alias("sales"),
        F.avg("discount_percent").alias("mean_discount"),
        F.max("discount_percent").alias("max_discount"),
        F.count_if(F.col("discount_percent") == 100.0).cast("bigint").alias("full_discount_sales"),
    )


def sale_amount_quantiles_by_store(fact: DataFrame) -> DataFrame:
    """Rows, exact median and 99th percentile of the amount per store."""
    q = exact_quantiles(fact, "sale_amount", [0.5, 0.99], by=["store_id"])
    wide = q.groupBy("store_id").agg(
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median_amount"),
        F.max(F.when(F.col("q") == 0.99, F.col("value"))).alias("p99_amount"),
    )
    counts = fact.groupBy("store_id").agg(F.count("*").cast("bigint").alias("sales"))
    joined = counts.join(wide, counts["store_id"].eqNullSafe(wide["store_id"]), "left").drop(wide["store_id"])
    return joined.select("store_id", "sales", "median_amount", "p99_amount")


def approx_distinct_customers_by_store(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct buyers per store."""
    return fact.groupBy("store_id").agg(
        F.count("*").cast("bigint").alias("sales"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"),
    )


def sales_wide_view(
    fact: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Every fact row with customer, product, store and campaign attributes.

    Small dimensions are broadcast after a size check; large ones use the skew
    split, so the walk-in customer's rows do not land in one task.
    """
    c = customers.select("customer_id", F.col("region").alias("customer_region"), "engagement_style")
    p = products.select("product_id", "product_name", "category")
    s = stores.select("store_id", "store_name", F.col("region").alias("store_region"))
    k = campaigns.select("campaign_id", "campaign_name")
    out = lookup_join(fact, c, "customer_id")
    out = lookup_join(out, p, "product_id")
    out = lookup_join(out, s, "store_id")
    out = lookup_join(out, k, "campaign_id")
    return out.select(
        "sale_id",
        "sale_date",
        "sale_amount",
        "discount_percent",
        "customer_id",
        "customer_region",
        "engagement_style",
        "product_id",
        "product_name",
        "category",
        "store_id",
        "store_name",
        "store_region",
        "campaign_id",
        "campaign_name",
    )


def sales_by_store_and_payment_method(prepared_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales and total per store and standard payment method, over the rows
    behind the fact; unknown stores keep NULL name and region."""
    rows = first_sale_rows(prepared_sales)
    per = rows.groupBy("store_id", "payment_method").agg(
        F.count("*").cast("bigint").alias("sales"), exact_sum(F.col("sale_amount")).alias("_amount")
    )
    joined = lookup_join(per, stores.select("store_id", "store_name", "region"), "store_id", "left")
    return joined.select(
        "store_id", "store_name", "region", "payment_method", "sales", cents(F.col("_amount")).alias("total_sales")
    )


def customer_first_purchase_cohort(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first sale: how many, their
    sales and total over the whole fact."""
    per_customer = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("sale_date").alias("_first"),
            F.count("*").alias("_rows"),
            exact_sum(F.col("sale_amount")).alias("_amount"),
        )
    )
    return per_customer.groupBy(F.trunc("_first", "month").alias("cohort_month")).agg(
        F.count("*").cast("bigint").alias("customers"),
        F.sum("_rows").cast("bigint").alias("sales"),
        cents(F.sum("_amount")).alias("total_sales"),
    )


LATE_DAYS = 7


def late_arriving_sales(raw_sales: DataFrame, days: int = LATE_DAYS) -> DataFrame:
    """Per store, the sales that arrived late: dated more than ``days`` days
    before the latest sale date seen earlier in the feed's file order.

    Input: raw sales with snake_case names and ``_ord``; rows whose date cannot
    be read are left out. Columns: store_id, sales (rows with a readable date),
    late_sales, late_share and max_days_late (NULL when none is late).
    """
    from tillroll.functions.dates import parse_date
    from tillroll.functions.missing import is_missing_text
    from tillroll.operators.ordered import running_max_before

    dated = raw_sales.select(
        "store_id", ORDER, F.when(~is_missing_text(F.col("sale_date")), parse_date(F.col("sale_date"))).alias("_d")
    ).where(F.col("_d").isNotNull())
    marked = running_max_before(dated, "_d", ORDER, "_seen")
    behind = F.datediff(F.col("_seen"), F.col("_d"))
    late = F.col("_seen").isNotNull() & (behind > F.lit(days))
    per_store = marked.groupBy("store_id").agg(
        F.count("*").cast("bigint").alias("sales"),
        F.count_if(late).cast("bigint").alias("late_sales"),
        F.max(F.when(late, behind)).cast("bigint").alias("max_days_late"),
    )
    return per_store.select(
        "store_id", "sales", "late_sales", (F.col("late_sales") / F.col("sales")).alias("late_share"), "max_days_late"
    )


def campaign_uplift_by_store(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Mean daily sales of each store inside and outside each campaign's window.

    The period is that of the whole fact; days without sales count as 0. A window's sales are
    the difference of the store's running totals at its two ends, so days never meet all campaigns.
    """
    by_day = Window.partitionBy("store_id").orderBy("sale_date")
    daily = (
        fact.filter(F.col("store_id").isNotNull() & F.col("sale_date").isNotNull())
        .groupBy("store_id", "sale_date")
        .agg(F.sum(F.col("sale_amount").cast("decimal(20,6)")).alias("amount"))
    )
    period = fact.agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
    begin, end = F.greatest("start_date", "first_day"), F.least("end_date", "last_day")
    windows = campaigns.join(period, F.lit(True)).select(
        "campaign_id",
        "campaign_name",
        F.date_sub(begin, 1).alias("before"),
        end.alias("end"),
        F.greatest(F.datediff(end, begin) + 1, F.lit(0)).cast("bigint").alias("inside_days"),
        (F.datediff("last_day", "first_day") + 1).cast("bigint").alias("days"),
    )
    # A total holds until the day before the store's next sales.
    until = F.coalesce(F.date_sub(F.lead("sale_date").over(by_day), 1), F.col("last_day"))
    totals = (
        daily.join(period, F.lit(True))
        .select("store_id", "sale_date", F.sum(F.coalesce("amount", F.lit(0))).over(by_day).alias("total"), until.alias("until"))
        .select("store_id", "total", F.explode(F.sequence("sale_date", "until")).alias("day"))
    )
    at_end = totals.withColumnsRenamed({"day": "end", "total": "total_at_end"})
    at_begin = totals.withColumnsRenamed({"day": "before", "total": "total_before"})
    within = F.when(F.col("inside_days") > 0, F.coalesce("total_at_end", F.lit(0)) - F.coalesce("total_before", F.lit(0))).otherwise(0)
    # Each store has a row for each campaign, which is the size of the report.
    stores = daily.groupBy("store_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("total"))
    sums = (
        stores.join(windows, F.lit(True))
        .join(at_end, ["store_id", "end"], "left")
        .join(at_begin, ["store_id", "before"], "left")
        .withColumn("within", within)
        .withColumn("without", F.col("total") - F.col("within"))
        .withColumn("outside_days", F.col("days") - F.col("inside_days"))
    )
    means = sums.select(
        "campaign_id",
        "campaign_name",
        "store_id",
        "inside_days",
        "outside_days",
        F.try_divide(F.col("within").cast("double"), F.col("inside_days")).alias("mean_inside"),
        F.try_divide(F.col("without").cast("double"), F.col("outside_days")).alias("mean_outside"),
    )
    return means.withColumn("uplift", F.try_divide("mean_inside", "mean_outside"))
