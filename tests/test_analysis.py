"""The laws of the analyses, on rows built here."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.history import record_versions
from tillroll.plans import forecast, reports
from tillroll.plans.products import clean_product_values
from tillroll.sources import csv
from tillroll.sources.csv import csv_scan
from tillroll.sources.feeds import ORDER
from tillroll.sources.warehouse import STAR_SCHEMAS, SALE
from tillroll.staging import staging_scope

FACT = STAR_SCHEMAS[SALE]


def fact_of(spark, rows):
    """Sales from (sale_id, customer_id, product_id, store_id, amount, date)."""
    return spark.createDataFrame([(i, c, p, s, 0, a, d, 0.0) for i, c, p, s, a, d in rows], FACT)


def test_versions_of_one_key_that_fills_several_ranges(spark):
    values = ["a", "a", None, None, "b", "a", "a"] * 300
    rows = [(1, v, i) for i, v in enumerate(values)] + [(2, "x", 5000), (2, "x", 5001), (3, None, 5002)]
    df = spark.createDataFrame(rows, f"k long, v string, {ORDER} long").repartition(7)
    found = record_versions(df, "k", ORDER).collect()
    own = sorted((r.version, r.v, r.is_current) for r in found if r.k == 1)
    want = [v for i, v in enumerate(values) if i == 0 or v != values[i - 1]]
    assert [v for _, v, _ in own] == want and [n for n, _, _ in own] == list(range(1, len(want) + 1))
    assert [n for n, _, current in own if current] == [len(want)]
    assert sorted((r.k, r.version, r.is_current) for r in found if r.k > 1) == [(2, 1, True), (3, 1, True)]
    assert record_versions(df.limit(0), "k", ORDER).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_stays_within_its_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = jobs.store_sales_forecast(spark, data_dir).toPandas()
    fact = jobs.load_star_warehouse(spark, data_dir).select("store_id", "sale_date", "sale_amount").toPandas().dropna()
    begin = min(got["sale_date"])
    before = fact[(fact["sale_date"] < begin) & (fact["sale_date"] >= begin - timedelta(days=28))]
    plain = got["store_id"].map(before.groupby("store_id")["sale_amount"].sum() / 28).fillna(0)
    assert (got["forecast"] - got["actual"]).abs().sum() <= 1.05 * (plain - got["actual"]).abs().sum()
    assert (got["forecast"] >= 0).all() and len(got) == 28 * got["store_id"].nunique()


def test_forecast_ignores_the_test_days(spark):
    day = date(2025, 1, 1)
    rows = [(i, 1, 1, 401, float(1 + i % 7), day + timedelta(days=i)) for i in range(200)]
    fact = fact_of(spark, [*rows, (500, 1, 1, 402, 9.0, day + timedelta(days=190))])
    changed = fact.withColumn("sale_amount", F.when(F.col("sale_date") >= day + timedelta(days=172), 1e6).otherwise(F.col("sale_amount")))
    first, second = ({(r.store_id, r.sale_date): r.forecast for r in forecast.store_sales_forecast(f).collect()} for f in (fact, changed))
    assert first == second and {s for s, _ in first} == {401}
    weekly = {r.sale_date: r for r in forecast.store_sales_forecast(fact).collect()}
    assert all(abs(r.forecast - r.actual) < 0.2 for r in weekly.values())


def test_totals_of_zero_and_infinite_stock(spark):
    stores = spark.createDataFrame([("East", 1, 0.0), ("East", 2, 0.0), ("West", 3, 5.0)], "region string, store_id long, total_sales double")
    shares = {r.store_id: (r["rank"], r.share) for r in reports.store_rank_within_region(stores).collect()}
    assert shares == {1: (1, None), 2: (1, None), 3: (1, 1.0)}
    stock = spark.createDataFrame([(float("inf"),), (float("nan"),), (None,), (-1.0,), (2.7,)], "stock_level double")
    assert [r.stock_level for r in clean_product_values(stock).collect()] == [2]


def test_large_csv_is_read_in_blocks(spark, scratch):
    texts = ['plain', 'a "quoted" word', "two\nlines", '"\n\n"', " padded ", "", None, "comma, here", "x" * 300, "r\r\nn"]
    rows = [(i, texts[i % len(texts)]) for i in range(500)]

    def field(text):
        if text is None:
            return ""
        return '"' + text.replace('"', '""') + '"' if text == "" or set(text) & set('",\n\r') else text

    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", newline="") as out:
        out.write("id,text\n" + "\n".join(f"{i},{field(t)}" for i, t in rows) + "\n\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        schema = spark.createDataFrame([], "id long, text string").schema
        assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 20
        found = csv_scan(spark, path, schema, null_missing=False).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r[ORDER], r.id, r.text) for r in found) == [(i, i, t) for i, t in rows]


@pytest.mark.parametrize("broken", [(), (150, 151, 290)])
def test_only_csv_lines_near_line_breaks_are_sorted(spark, scratch, monkeypatch, broken):
    monkeypatch.setattr(csv, "PIECE_BITS", 3)
    rows = [(i, "two\nlines" if i in broken else f"text {i}") for i in range(400)]
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", newline="") as out:
        out.write("id,text\n" + "".join(f'{i},"{t}"\n' for i, t in rows))
    schema = spark.createDataFrame([], "id long, text string").schema
    with staging_scope(spark) as stored:
        found = csv_scan(spark, path, schema, null_missing=False).collect()
        moved = sum(spark.read.parquet(folder).count() for folder in stored if "csv-lines" in folder)
    assert sorted((r[ORDER], r.id, r.text) for r in found) == [(i, i, t) for i, t in rows]
    assert moved <= 16 * len(broken)


def test_campaign_uplift_equals_sums_over_days(spark):
    def day(n):
        return date(2024, 3, 1) + timedelta(days=n)

    sales = [(1, day(0), 10.0), (1, day(0), 2.5), (1, day(4), 7.0), (1, day(9), 1.0), (2, day(3), 4.0), (2, day(5), None)]
    sales += [(499, day(6), 0.0), (None, day(12), 3.0), (3, None, 8.0)]
    windows = {1: (-5, 3), 2: (4, 4), 3: (5, 8), 4: (0, 12), 5: (20, 30), 6: (7, 2), 7: (-9, -1), 8: (9, 40)}
    fact = spark.createDataFrame(sales, "store_id long, sale_date date, sale_amount double")
    campaigns = spark.createDataFrame(
        [(c, "Spring", day(a), day(b)) for c, (a, b) in windows.items()],
        "campaign_id long, campaign_name string, start_date date, end_date date",
    )
    want = {}
    for campaign, (first, last) in windows.items():
        inside = {day(n) for n in range(13) if first <= n <= last}
        for store in (1, 2, 499):
            own = [(d, a or 0) for s, d, a in sales if s == store]
            mean_in = sum(a for d, a in own if d in inside) / len(inside) if inside else None
            mean_out = sum(a for d, a in own if d not in inside) / (13 - len(inside)) if len(inside) < 13 else None
            uplift = mean_in / mean_out if mean_in is not None and mean_out else None
            want[campaign, store] = (len(inside), 13 - len(inside), mean_in, mean_out, uplift)
    rows = reports.campaign_uplift_by_store(fact, campaigns).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert tuple(r[3:]) == pytest.approx(want[r.campaign_id, r.store_id])
