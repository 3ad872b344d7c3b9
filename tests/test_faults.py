"""Cases that once gave wrong or partial answers."""

import glob
import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.dates import parse_date
from tillroll.functions.numbers import plain_decimal
from tillroll.plans import warehouse_load
from tillroll.plans.customers import prepare_customers_frame
from tillroll.sources import csv as csv_io
from tillroll.sources.feeds import CUSTOMERS, ORDER, SCHEMAS
from tillroll.sources.warehouse import SALE, Warehouse


def test_damaged_table_gives_no_rows(spark, data_root, scratch):
    path = os.path.join(scratch, "customers")
    good = spark.read.parquet(os.path.join(data_root, "sf0.001", "customers_data.parquet"))
    good.repartition(3).write.parquet(path)
    assert csv_io.scan_lenient(spark, path, SCHEMAS[CUSTOMERS]).count() == good.count()
    damaged = sorted(glob.glob(f"{path}/*.parquet"))[1]
    data = bytearray(open(damaged, "rb").read())
    data[4 : len(data) // 2] = bytes(len(data) // 2 - 4)  # overwritten on purpose
    open(damaged, "wb").write(data)
    os.remove(f"{path}/.{os.path.basename(damaged)}.crc")
    found = csv_io.scan_lenient(spark, path, SCHEMAS[CUSTOMERS])
    assert found.count() == 0 and found.columns == good.columns
    assert csv_io.scan_lenient(spark, path + "-absent", SCHEMAS[CUSTOMERS]).count() == 0


def test_numbers_and_dates_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("12.5\n", "2024-01-02T99:99:99"), ("12.5", "2024-01-02T23:59:59")], "a string, d string")
    bad, good = df.select(plain_decimal(F.col("a")), parse_date(F.col("d"))).collect()
    assert tuple(bad) == (None, None) and good[0] == 12.5 and str(good[1]) == "2024-01-02"


def test_region_that_becomes_missing_is_filled(spark):
    rows = [(1, " none", 5.0, 0), (2, "   ", 6.0, 1), (3, " east", 7.0, 2)]
    raw = spark.createDataFrame(rows, f"customer_id long, region string, loyalty_points double, {ORDER} long")
    raw = raw.withColumns({"name": F.lit("x"), "join_date": F.lit("2024-01-01"), "engagement_style": F.lit("Mobile")})
    found = {r.customer_id: r.region for r in prepare_customers_frame(raw).collect()}
    assert found.get(1, "0") == "0" and found.get(2, "0") == "0" and "None" not in found.values()


def test_batches_are_refused_whole(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    warehouse.create_tables()
    batch = spark.createDataFrame([(2.5, 1), (3.5, 2)], "sale_amount double, sale_id long")
    assert warehouse_load.append_batch(warehouse, batch).count() == 2
    for bad in (batch, batch.withColumn("sale_id", F.lit(9)), batch.withColumn("sale_id", F.lit(None).cast("long"))):
        with pytest.raises(warehouse_load.KeyViolation):
            warehouse_load.append_batch(warehouse, bad)
    assert warehouse_load.append_batch(warehouse, batch.limit(0)).count() == 2


def test_added_reports(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fact = jobs.build(spark, data_dir).warehouse.table(SALE)
    assert jobs.append_sales_batch(spark, data_dir).exceptAll(fact).isEmpty()
    assert jobs.append_sales_batch(spark, data_dir).count() == fact.count()
    sales = duckdb.sql(f"SELECT * FROM '{data_dir}/sales_data.parquet'").df()
    text = sales["SaleAmount"].dropna()
    digits = text.str.replace(r"[^0-9.]", "", regex=True)
    want = (~text.str.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)") & digits.str.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+")).sum()
    missing_like = text.isin(["-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"]).sum()
    assert jobs.recoverable_sale_amounts(spark, data_dir).count() == want - missing_like
    assert jobs.warehouse_sql(spark, data_dir, "SELECT count(*) FROM sale").first()[0] == fact.count()
    uplift = jobs.campaign_uplift_by_store(spark, data_dir).collect()
    assert len(uplift) == 12 * fact.select("store_id").filter("store_id IS NOT NULL").distinct().count()
    one = next(r for r in uplift if r.inside_days and r.outside_days)
    total = fact.filter(F.col("store_id") == one.store_id).agg(F.sum("sale_amount")).first()[0]
    assert one.mean_inside * one.inside_days + one.mean_outside * one.outside_days == pytest.approx(total)


def test_customer_reports_need_only_their_feed_and_follow_it(spark, data_root, scratch):
    for folder in ("sf0.001", "sf0.01"):
        source = os.path.join(data_root, folder, "customers_data.parquet")
        shutil.copyfile(source, os.path.join(scratch, "customers_data.parquet"))
        read = jobs.customer_preparation_audit(spark, scratch).filter("step = 'read'").first()
        assert read.rows_affected == spark.read.parquet(source).count()
    assert jobs.most_common_region(spark, scratch).count() == 1
