"""Plans that hold for large inputs: one scan, early combining, running totals, sound file order."""

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators import checks
from tillroll.plans import reports
from tillroll.plans import sales as sales_plan
from tillroll.plans.sales import RESENT, distinct_rows, run_sales_preparation
from tillroll.plans.warehouse_load import load_star_warehouse, sale_fact
from tillroll.sources.csv import csv_sink
from tillroll.sources.feeds import CUSTOMERS, ORDER, RETURNS, SALES, STORES, feed, read_feed, table_path
from tillroll.sources.warehouse import Warehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_with_large_dimension_scans_the_fact_once(spark, data_root, scratch):
    sf = os.path.join(data_root, "sf0.001")
    fact = os.path.join(scratch, "fact_rows")
    feed(spark, sf, SALES, snake_case=True).drop(ORDER).write.parquet(fact)
    customers = feed(spark, sf, CUSTOMERS, snake_case=True).dropDuplicates(["customer_id"]).select("customer_id", "region")
    sales = spark.read.parquet(fact)
    spark.conf.set("tillroll.broadcast.maxRows", "1")
    try:
        joined = reports.lookup_join(sales, customers, "customer_id", "left")
        scans = [line for line in _plan(joined).splitlines() if "FileScan" in line]
        assert len(scans) == 2 and sum("transaction_id" in line for line in scans) == 1
        assert joined.count() == sales.count()
    finally:
        spark.conf.unset("tillroll.broadcast.maxRows")


def test_repeated_sale_is_combined_and_every_copy_quarantined(spark, data_root):
    raw = feed(spark, os.path.join(data_root, "sf0.001"), SALES, snake_case=True, null_missing=False)
    one = raw.where("transaction_id is not null").limit(1).drop(ORDER)
    many = one.join(spark.range(1_000_000).withColumnRenamed("id", ORDER))
    run = run_sales_preparation(many)
    assert run.staged.count() == 1
    reasons = {r["reason"]: r["count"] for r in run.quarantine.groupBy("reason").count().collect()}
    assert sum(reasons.values()) + run.prepared.count() == 1_000_000


def test_files_of_one_name_in_two_folders_keep_their_order(spark, data_root, scratch):
    source = table_path(os.path.join(data_root, "sf0.001"), CUSTOMERS)
    for day in ("day=1 a", "day=2+b%"):
        os.makedirs(os.path.join(scratch, "in", day))
        shutil.copy(source, os.path.join(scratch, "in", day, "part-0.parquet"))
    rows = read_feed(spark, os.path.join(scratch, "in"), CUSTOMERS)
    assert rows.where(F.col(ORDER).isNull()).count() == 0
    assert rows.select(ORDER).distinct().count() == rows.count()


@pytest.mark.parametrize("job", ["stream_refund_alerts", "stream_sales_by_store", "stream_sales_ingest"])
def test_tables_of_several_files_stream_in_file_order(spark, data_root, scratch, job):
    sf = os.path.join(data_root, "sf0.001")
    shutil.copy(table_path(sf, STORES), scratch)
    for name in (SALES, RETURNS):
        os.makedirs(table_path(scratch, name))
        rows = pq.read_table(table_path(sf, name))
        for i in range(5):
            part = os.path.join(table_path(scratch, name), f"part-{i}.parquet")
            pq.write_table(rows.slice(i * (len(rows) // 5), len(rows) // 5 if i < 4 else None), part)
            os.utime(part, (1_700_000_000 - i * 60,) * 2)  # the last part was written first
    got, want = (getattr(jobs, job)(spark, folder) for folder in (scratch, sf))
    assert want.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_copies_of_a_sale_meet_before_they_are_combined(spark, data_root):
    raw = feed(spark, os.path.join(data_root, "sf0.001"), SALES, snake_case=True, null_missing=False)
    copied = raw.unionByName(raw.withColumn(ORDER, F.col(ORDER) + 10**6))
    # One exchange deals out the plain rows; only those of frequent transactions are combined on both sides of one.
    exchanges = [line for line in _plan(distinct_rows(copied)).splitlines() if "Exchange hashpartitioning(transaction_id" in line]
    assert ["REPARTITION_BY_COL" in line for line in exchanges] == [True, False]
    assert distinct_rows(copied).agg(F.sum("_copies"), F.max(ORDER)).first() == (copied.count(), raw.agg(F.max(ORDER)).first()[0])


def _raw_sales(spark, data_root):
    return feed(spark, os.path.join(data_root, "sf0.001"), SALES, snake_case=True, null_missing=False)


def test_more_sales_are_compared_by_more_tasks(spark, data_root, monkeypatch):
    raw = _raw_sales(spark, data_root)
    want = distinct_rows(raw)
    monkeypatch.setattr(sales_plan, "ROWS_PER_TASK", 100)
    got = distinct_rows(raw)
    assert "Exchange hashpartitioning(transaction_id" in _plan(got) and f", {raw.count() // 100 + 1})" in _plan(got)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_more_keys_are_counted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(checks, "KEYS_PER_TASK", 100)
    keys = spark.range(1000).selectExpr("nullif(id, 7) AS id").union(spark.range(3))
    found = checks.repeated_keys(keys, "id")
    assert ", 11)" in _plan(found)
    assert {tuple(r) for r in found.collect()} == {(None, 1), (0, 2), (1, 2), (2, 2)}


def test_sale_fact_compares_only_sales_that_were_sent_again(spark, data_root):
    run = run_sales_preparation(_raw_sales(spark, data_root))
    alone = run.marked.where(~F.col(RESENT))
    assert alone.count() == alone.select("transaction_id").distinct().count() > 0.9 * run.prepared.count()
    got, want = sale_fact(run.marked), sale_fact(run.prepared)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_sale_fact_is_written_once_and_removed_if_a_key_is_wrong(spark, data_root, scratch):
    build = jobs.build(spark, os.path.join(data_root, "sf0.001"))
    customers, products, sales = (spark.read.parquet(path) for path in (build.customers, build.products, build.sales))
    stores, campaigns = build.warehouse.table("store"), build.warehouse.table("campaign")
    warehouse = Warehouse(spark, scratch)
    with pytest.raises(checks.KeyViolation):
        load_star_warehouse(warehouse, customers, products, sales, stores.union(stores), campaigns)
    assert warehouse.table("sale").isEmpty() and not glob.glob(os.path.join(scratch, "_next-*"))


@pytest.mark.parametrize("job", ["forget_inactive_customers", "apply_sales_corrections"])
def test_changed_warehouse_gets_its_sales_straight_from_the_preparation(spark, data_root, scratch, monkeypatch, job):
    for name in (CUSTOMERS, SALES):
        shutil.copy(table_path(os.path.join(data_root, "sf0.001"), name), scratch)
    written = []
    overwrite = Warehouse.overwrite
    monkeypatch.setattr(Warehouse, "overwrite", lambda self, table, df: written.append(table) or overwrite(self, table, df))
    assert getattr(jobs, job)(spark, scratch).count() > 0
    assert written.count("sale") == 2  # as loaded and as changed
