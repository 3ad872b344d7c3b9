"""End-to-end behaviour: restarts, reruns, key checks, seeded enrichment."""

import glob
import math
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tillroll import jobs
from tillroll.plans import warehouse_load
from tillroll.sources.feeds import CAMPAIGNS, CUSTOMERS, SALES, STORES, dimension, table_path
from tillroll.sources.warehouse import SALE, TABLES, Warehouse


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _split_sales(src: str, folder: str, parts: int) -> list[str]:
    """Cut the sales table into consecutive files whose names keep its order."""
    table = pq.read_table(src)
    step = math.ceil(table.num_rows / parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"sales_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def _load_args(spark, sf):
    b = jobs.build(spark, sf)
    return (
        spark.read.parquet(b.customers),
        spark.read.parquet(b.products),
        spark.read.parquet(b.sales),
        dimension(spark, sf, STORES),
        dimension(spark, sf, CAMPAIGNS),
    )


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.table(t).collect()) for t in TABLES}


def test_warehouse_reload_and_restart_leave_one_copy(spark, sf, scratch):
    args = _load_args(spark, sf)
    once = Warehouse(spark, os.path.join(scratch, "once"))
    warehouse_load.load_star_warehouse(once, *args)
    expected = _snapshot(once)
    again = Warehouse(spark, os.path.join(scratch, "again"))
    warehouse_load.load_star_warehouse(again, *args)
    warehouse_load.load_star_warehouse(again, *args, stop_after="store")
    warehouse_load.load_star_warehouse(again, *args)
    assert _snapshot(again) == expected
    assert len(expected[SALE]) == len({r[0] for r in expected[SALE]})


def test_key_violation_blocks_every_write(spark, sf, scratch):
    customers, products, sales, stores, campaigns = _load_args(spark, sf)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    broken_stores = stores.unionByName(stores.limit(1))  # one store id twice
    with pytest.raises(warehouse_load.KeyViolation):
        warehouse_load.load_star_warehouse(wh, customers, products, sales, broken_stores, campaigns)
    assert all(wh.table(t).count() == 0 for t in TABLES)


def test_recreate_sale_table_keeps_old_table_on_violation(spark, sf, scratch):
    b = jobs.build(spark, sf)
    prepared = spark.read.parquet(b.sales)
    wh = Warehouse(spark, os.path.join(scratch, "wh9"))
    unique = warehouse_load.sale_fact(prepared).withColumnRenamed("sale_id", "transaction_id")
    assert warehouse_load.recreate_sale_table(wh, unique).isEmpty()
    before = wh.table(SALE).count()
    assert before == unique.count()
    with pytest.raises(warehouse_load.KeyViolation):
        warehouse_load.recreate_sale_table(wh, prepared)
    assert wh.table(SALE).count() == before


def test_randomized_dates_spread_over_the_year(spark):
    from tillroll.operators.synth import randomize_dates

    facts = spark.range(200_000).select(F.col("id").alias("sale_id"), F.current_date().alias("sale_date"))
    dated = randomize_dates(facts, "sale_date", "sale_id", seed=3)
    months = dict(dated.groupBy(F.month("sale_date")).count().collect())
    assert set(months) == set(range(1, 13))
    days = {1: 31, 2: 28, 3: 31, 4: 30, 5: 31, 6: 30, 7: 31, 8: 31, 9: 30, 10: 31, 11: 30, 12: 31}
    for m, c in months.items():
        assert abs(c / 200_000 - days[m] / 365) <= 0.01
    assert dated.agg(F.min("sale_date"), F.max("sale_date")).first()[0].year == 2025
    again = dict(randomize_dates(facts.repartition(7), "sale_date", "sale_id", seed=3).select("sale_id", "sale_date").collect())
    assert again == dict(dated.select("sale_id", "sale_date").collect())


def test_approximate_jobs_within_their_error(spark, sf):
    approx = {r["q"]: r["value"] for r in jobs.approx_sale_amount_quantiles(spark, sf).collect()}
    amounts = sorted(r[0] for r in jobs.prepare_sales(spark, sf).select("sale_amount").collect())
    n = len(amounts)
    for q, v in approx.items():
        assert v in amounts
        lo = amounts.index(v) + 1
        hi = n - amounts[::-1].index(v)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
    fact = jobs.load_star_warehouse(spark, sf)
    exact = dict(fact.groupBy("store_id").agg(F.countDistinct("customer_id")).collect())
    for r in jobs.approx_distinct_customers_by_store(spark, sf).collect():
        e = exact[r["store_id"]]
        assert abs(r["customers"] - e) <= 0.05 * max(e, 1)


def test_randomize_sale_dates_query(spark, sf):
    dated = jobs.randomize_sale_dates(spark, sf)
    fact = jobs.load_star_warehouse(spark, sf)
    assert dated.count() == fact.count() == dated.select("sale_id").distinct().count()
    years = {r[0] for r in dated.select(F.year("sale_date")).distinct().collect()}
    assert years == {2025}


def test_load_mapped_tables_follows_its_rules(spark, sf):
    summary = {r["table_name"]: r for r in jobs.load_mapped_tables(spark, sf).collect()}
    b = jobs.build(spark, sf)
    assert summary["sales"]["columns"].startswith("sale_id, date, customer_id")
    assert "sales_amount" in summary["sales"]["columns"] and "_ord" not in summary["sales"]["columns"]
    assert summary["sales"]["row_count"] == spark.read.parquet(b.sales).count()
    assert summary["customers"]["row_count"] == spark.read.parquet(b.customers).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_laws_hold(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    b = jobs.build(spark, d)
    sales = {r["step"]: r["rows_affected"] for r in jobs.sales_step_audit(spark, d).collect()}
    dropped = sum(v for k, v in sales.items() if k.endswith("_dropped"))
    assert sales["read"] - dropped == sales["written"] == spark.read.parquet(b.sales).count()
    assert sales["read"] == spark.read.parquet(table_path(d, SALES)).count()
    quarantined = jobs.quarantine_bad_sales(spark, d).count()
    assert quarantined + sales["written"] == sales["read"]
    cust = {r["step"]: r["rows_affected"] for r in jobs.customer_preparation_audit(spark, d).collect()}
    assert cust["read"] - cust["duplicates_dropped"] - cust["points_dropped"] == cust["written"]
    assert cust["written"] == spark.read.parquet(b.customers).count()
    prod = {r["step"]: r["rows_affected"] for r in jobs.product_preparation_audit(spark, d).collect()}
    assert prod["read"] - prod["duplicates_dropped"] - prod["stock_dropped"] == prod["written"]
    assert prod["written"] == spark.read.parquet(b.products).count()


def test_warehouse_tables_in_the_catalog(spark, sf, scratch):
    args = _load_args(spark, sf)
    wh = Warehouse(spark, os.path.join(scratch, "cat"))
    warehouse_load.load_star_warehouse(wh, *args)
    names = wh.register_catalog_tables("retail_test")
    assert "retail_test.sale" in names
    total = spark.sql(
        "SELECT s.region, round(sum(f.sale_amount), 2) AS t FROM retail_test.sale f "
        "JOIN retail_test.store s ON f.store_id = s.store_id GROUP BY s.region"
    ).collect()
    views = wh.sql("SELECT count(*) AS n FROM sale").first()["n"]
    assert views == wh.table(SALE).count() and len(total) > 0
    assert wh.register_catalog_tables("retail_test") == names


def test_create_tables_never_touches_existing_tables(spark, sf, scratch):
    spark.conf.set("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    wh = Warehouse(spark, os.path.join(scratch, "nomarkers"))
    try:
        created = wh.create_tables()
        assert set(created) == set(TABLES)
        wh.seed("store", [(1, "Made-up Store", "North")])  # made-up store row for the test
        assert wh.create_tables() == []
        assert wh.table("store").count() == 1
    finally:
        spark.conf.unset("spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_payment_case_normalisation_is_idempotent(spark, sf):
    from tillroll.functions.text import normalize_case

    once = jobs.normalize_payment_case(spark, sf)
    twice = once.withColumn("PaymentMethod", normalize_case(F.col("PaymentMethod")))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
