"""Remaining operators on small literal tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import date_offset_iso
from tillroll.operators import categories, filters, joins, profile, repairs


def test_numeric_summary_of_scores(spark):
    scores = [11.25, -6.0, 0.5, 19.75, 8.0]
    df = spark.createDataFrame([(s,) for s in scores], "score double")
    r = profile.numeric_summary(df, "score").first()
    mean = sum(scores) / len(scores)
    std = math.sqrt(sum((s - mean) ** 2 for s in scores) / (len(scores) - 1))
    assert r["n"] == 5 and r["min"] == -6.0 and r["max"] == 19.75
    assert math.isclose(r["mean"], mean) and math.isclose(r["stddev"], std)
    one = profile.numeric_summary(df.limit(1), "score").first()
    assert one["n"] == 1 and one["stddev"] is None


def test_group_mean_value_counts_and_mode(spark):
    # made-up penguin-like measurements for the test
    df = spark.createDataFrame(
        [("Adelie", 38.0), ("Adelie", 40.0), ("Gentoo", 47.0), (None, 50.0), ("Gentoo", None)], "species string, bill double"
    )
    means = {r[0]: r[1] for r in profile.group_mean(df, "species", "bill").collect()}
    assert means["Adelie"] == 39.0 and means["Gentoo"] == 47.0
    counts = profile.value_counts(df, "species").collect()
    assert [(r[0], r[1]) for r in counts] == [("Adelie", 2), ("Gentoo", 2)]
    assert profile.most_common_value(df, "species").first()[0] == "Adelie"
    assert profile.distinct_values(df, "species").count() == 2
    assert profile.distinct_values(df, "species", dropna=False).count() == 3


def test_sort_rows_directions_and_nulls(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", None), ("a", 5.0), (None, 2.0)], "r string, t double")
    got = [tuple(r) for r in categories.sort_rows(df, [("r", "asc"), ("t", "desc")]).collect()]
    assert got == [(None, 2.0), ("a", 5.0), ("a", None), ("b", 1.0)]


def test_map_categories_and_drop(spark):
    df = spark.createDataFrame([("Credit Card",), ("paypal ",), ("Bitcoin",), (None,)], "p string")
    mapping = {"creditcard": "Credit Card", "paypal": "PayPal"}
    kept = [r[0] for r in categories.map_categories_or_drop(df, "p", mapping).collect()]
    assert kept == ["Credit Card", "PayPal"]
    styles = spark.createDataFrame([(" Mobile ",), ("KIOSK",), ("phone",), (None,)], "s string")
    got = [r[0] for r in categories.map_categories(styles, "s", {"mobile": "Mobile", "kiosk": "InStore"}, "Unknown").collect()]
    assert got == ["Mobile", "InStore", "Unknown", "Unknown"]
    assert categories.map_categories(styles, "absent", {}, "x").columns == ["s"]


def test_value_repairs(spark):
    df = spark.createDataFrame([("Unknown", -1.0, "2024-01-05"), ("Basic", float("nan"), "bad"), ("x", 3.0, None)],
                               "t string, s double, d string")
    assert [r[0] for r in repairs.replace_values(df, "t", {"Unknown": "Standard"}).collect()] == ["Standard", "Basic", "x"]
    assert [r["s"] for r in filters.filter_non_negative(df, "s").collect()] == [3.0]
    parsed = repairs.parse_date_column(df, "d").collect()
    assert [r["parsed_date"] for r in parsed] == [dt.date(2024, 1, 5), None, None]
    defaulted = repairs.default_invalid_dates(df, "d").collect()
    assert [r["d"] for r in defaulted] == ["2024-01-05", "2025-05-04", "2025-05-04"]


def test_nullable_int_and_date_offset(spark):
    ok = spark.createDataFrame([("4.0",), ("junk",), (None,), ("12",)], "c string")
    assert [r[0] for r in repairs.to_nullable_int(ok, "c").collect()] == [4, None, None, 12]
    bad = spark.createDataFrame([("4.5",)], "c string")
    with pytest.raises(Exception):
        repairs.to_nullable_int(bad, "c").collect()
    days = spark.createDataFrame([(0,), (364,)], "n int")
    got = [r[0] for r in days.select(date_offset_iso(F.to_date(F.lit("2025-01-01")), F.col("n"))).collect()]
    assert got == ["2025-01-01", "2025-12-31"]


def test_join_star_drops_unknown_keys(spark):
    fact = spark.createDataFrame([(1, 401, 0), (2, 499, 0), (3, 401, None)], "sale_id bigint, store_id bigint, campaign_id bigint")
    stores = spark.createDataFrame([(401, "East")], "store_id bigint, region string")
    campaigns = spark.createDataFrame([(0, "Always")], "campaign_id bigint, campaign_name string")
    got = joins.join_star(fact, [(stores, "store_id"), (campaigns, "campaign_id")]).collect()
    assert [(r["sale_id"], r["region"], r["campaign_name"]) for r in got] == [(1, "East", "Always")]
