"""Operators on small literal tables, including odd rows."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_date
from tillroll.functions.missing import nulls_for_missing
from tillroll.functions.numbers import extract_first_decimal, plain_decimal, strip_to_number, truncate_toward_zero
from tillroll.functions.text import normalize_case, title_case_runs, trim_space
from tillroll.operators import checks, columns, dedup, filters, profile, repairs
from tillroll.sources import csv as csv_io

# made-up harbour berths for the test: two spellings of one boat, a repeated row, an empty berth
BERTHS = [("Heron", 7.5, 3), ("heron ", 7.5, 3), ("Tern", 12.25, 41), ("Tern", 12.25, 41), (None, None, 58)]


@pytest.fixture()
def berths(spark):
    return spark.createDataFrame(BERTHS, "Boat string, Metres double, Berth bigint")


def test_snake_case_names_and_collisions(spark):
    assert columns.snake_case("CustomerID") == "customer_id"
    assert columns.snake_case("HTTPCode") == "httpcode"
    assert columns.snake_case(" JoinDate ") == "join_date"
    df = spark.createDataFrame([(1, 2)], "CustomerID int, customer_id int")
    with pytest.raises(ValueError):
        columns.snake_case_columns(df)


def test_rename_select_and_unknown_columns(berths):
    assert columns.rename_columns(berths, {"Boat": "Vessel"}).columns == ["Vessel", "Metres", "Berth"]
    assert columns.select_columns(berths, ["Berth", "Boat"]).columns == ["Berth", "Boat"]
    with pytest.raises(ValueError):
        columns.rename_columns(berths, {"Mast": "x"})
    with pytest.raises(ValueError):
        columns.select_columns(berths, ["Mast"])
    assert columns.select_if_present(berths, ["Berth", "Mast"]).columns == ["Berth"]
    assert columns.drop_if_present(berths, ["Metres", "Mast"]).columns == ["Boat", "Berth"]


def test_case_and_spaces_decide_what_is_a_repeat(berths):
    assert dedup.dedup_rows(berths).count() == 4
    lowered = berths.withColumn("Boat", normalize_case(F.col("Boat"), "lower"))
    assert dedup.dedup_rows(lowered).count() == 3
    upper = berths.withColumn("Boat", normalize_case(F.col("Boat"), "upper"))
    assert {r.Boat for r in upper.collect()} == {"HERON", "TERN", None}


def test_fill_constant_across_types(berths):
    named = repairs.fill_constant(berths, "free").where("Berth = 58").first()
    assert named.Boat == "free"
    assert repairs.fill_constant(berths, 0).where("Berth = 58").first().Metres == 0
    assert repairs.fill_constant(berths, None).collect() == berths.collect()


def test_drop_missing_and_range(berths):
    assert filters.drop_missing(berths).count() == 4
    assert {r.Berth for r in filters.filter_range(berths, "Berth", 3, 41).collect()} == {3, 41}
    with pytest.raises(ValueError):
        filters.filter_range(berths, "Mast", 0, 1)


def test_cast_and_unknown(berths):
    assert dict(repairs.cast_column(berths, "Berth", "double").dtypes)["Berth"] == "double"
    with pytest.raises(ValueError):
        repairs.cast_column(berths, "Mast", "double")


def test_profiles_are_not_empty(berths):
    tables = {"berths": berths}
    info = profile.column_info(tables).collect()
    assert [r["column_name"] for r in info] == ["Boat", "Metres", "Berth"]
    assert {r["data_type"] for r in info} == {"STRING", "DOUBLE", "BIGINT"}
    assert profile.describe_columns(berths).count() > 0


def test_title_case_runs(spark):
    df = spark.createDataFrame(
        [("south-west",), ("SOUTH WEST",), ("o'neil",), ("3rd ave",), ("",), (None,), ("éLAN",)], "s string"
    )
    got = [r[0] for r in df.select(title_case_runs(F.col("s"))).collect()]
    assert got == ["South-West", "South West", "O'Neil", "3Rd Ave", "", None, "Élan"]


def test_trim_unicode_space(spark):
    df = spark.createDataFrame([("  east\t",), ("a b",), ("   ",)], "s string")
    assert [r[0] for r in df.select(trim_space(F.col("s"))).collect()] == ["east", "a b", ""]


def test_missing_tokens_and_nan(spark):
    df = spark.createDataFrame(
        [("NA", float("nan")), (" NA", 1.0), ("", 2.0), ("n/a", None), ("x", float("inf"))], "t string, d double"
    )
    got = nulls_for_missing(df).collect()
    assert [r["t"] for r in got] == [None, " NA", None, None, "x"]
    assert got[0]["d"] is None and got[4]["d"] == float("inf")


def test_number_parsing(spark):
    vals = ["123.45", "-7.25", "$12.50", "12.34.77", "1d", "?", "12.", ".5", "100", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(
        plain_decimal(F.col("s")).alias("p"),
        strip_to_number(F.col("s")).alias("st"),
        extract_first_decimal(F.col("s")).alias("e"),
    ).collect()
    assert [r["p"] for r in rows] == [123.45, -7.25, None, None, None, None, 12.0, 0.5, 100.0, None]
    assert [r["st"] for r in rows] == [123.45, 7.25, 12.5, None, 1.0, None, 12.0, 0.5, 100.0, None]
    assert [r["e"] for r in rows] == [123.45, 7.25, 12.5, 12.34, None, None, None, None, None, None]


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (1e25,), (0.5,)], "x double")
    got = [r[0] for r in df.select(truncate_toward_zero(F.col("x"))).collect()]
    assert got == [2.0, -2.0, 1e25, 0.0]


def test_parse_date(spark):
    import datetime as dt

    vals = ["2024-01-03", "2024-01-03T00:00:00", "1/5/2024", "10/10/2024", "2024-02-30", "2025-13-01", "yesterday", None]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(parse_date(F.col("s"))).collect()]
    assert got == [dt.date(2024, 1, 3), dt.date(2024, 1, 3), dt.date(2024, 1, 5), dt.date(2024, 10, 10), None, None, None, None]


def test_repairs(spark):
    df = spark.createDataFrame([("0", 20.0), ("0.00", None), ("5", 10.0), ("0", 100.0)], "a string, d double")
    got = repairs.repair_zero_sale_discount(df, "a", "d").collect()
    assert [r["d"] for r in got] == [100.0, 100.0, 10.0, 100.0]
    inf = spark.createDataFrame([(float("inf"),), (float("-inf"),), (1.5,)], "x double")
    assert [r[0] for r in repairs.replace_infinite(inf).collect()] == [0.0, 0.0, 1.5]
    e = spark.createDataFrame([("",), (" ",), ("a",)], "s string")
    assert [r[0] for r in repairs.empty_to_null(e).collect()] == [None, " ", "a"]


def test_fill_median_mode_and_sigma(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (None, None), (10.0, "b"), (3.0, "a")], "x double, t string"
    )
    assert [r["x"] for r in repairs.fill_median(df, "x").collect()] == [1.0, 2.0, 2.5, 10.0, 3.0]
    # tie between 'a' and 'b': the smaller wins
    assert [r["t"] for r in repairs.fill_mode(df, "t").collect()][2] == "a"
    one = spark.createDataFrame([(1.0,)], "x double")
    assert filters.filter_sigma(one, "x").count() == 0
    assert filters.filter_sigma(df, "x").count() == 4


def test_quantile_cap_keeps_inclusive_range(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 10, -5]], "x double")
    capped, p = filters.quantile_cap(df, "x", 0.99, 0.0)
    assert math.isclose(p, 9.72)
    assert sorted(r[0] for r in capped.collect()) == [1.0, 2.0, 3.0]


def test_keep_first_and_duplicates(spark):
    rows = [(1, "a", 0), (2, "b", 1), (1, "c", 2), (1, "a", 3), (3, None, 4)]
    df = spark.createDataFrame(rows, "k int, v string, _ord bigint")
    first = {r["k"]: r["v"] for r in dedup.dedup_keep_first(df, "k", "_ord").collect()}
    assert first == {1: "a", 2: "b", 3: None}
    dups = dedup.duplicate_rows(df, "k", "_ord").orderBy("_ord").collect()
    assert [(r["k"], r["occurrence"]) for r in dups] == [(1, 1), (1, 2), (1, 3)]
    assert dedup.duplicate_count(df, "k") == 2
    whole = dedup.dedup_rows(df.drop("_ord"))
    assert whole.count() == 4


def test_primary_and_foreign_keys(spark):
    dim = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    bad = {(r["key_value"], r["row_count"]) for r in checks.primary_key_violations(dim, "id", "t").collect()}
    assert bad == {(2, 2), (None, 1)}
    fact = spark.createDataFrame([(10, 1), (11, 3), (12, None)], "sale_id bigint, id bigint")
    orphans = checks.foreign_key_orphans(fact, "sale_id", "id", dim, "id").collect()
    assert [(r["sale_id"], r["key_value"]) for r in orphans] == [(11, 3)]
    with pytest.raises(ValueError):
        checks.check_not_empty(fact.where("false"))


def test_csv_round_trip_keeps_padding_quotes_and_nulls(spark, scratch):
    # made-up customers with awkward text for the CSV writer
    rows = [(1, " padded ", 'say "hi"', "a,b"), (2, "line\nbreak", None, ""), (3, "plain", "x", "y")]
    df = spark.createDataFrame(rows, "id bigint, a string, b string, c string")
    out = os.path.join(scratch, "csv")
    csv_io.csv_sink(df, out)
    back = csv_io.csv_read_back(spark, out, df.schema).orderBy("id").collect()
    assert [tuple(r) for r in back] == rows


def test_csv_sink_fails_on_unwritable_folder(spark, scratch):
    df = spark.createDataFrame([(1,)], "id bigint")
    blocker = os.path.join(scratch, "file")
    with open(blocker, "w") as fh:
        fh.write("x")
    with pytest.raises(Exception):
        csv_io.csv_sink(df, os.path.join(blocker, "sub"))


def test_lenient_scan(spark, scratch):
    from tillroll.sources.feeds import CUSTOMERS, SCHEMAS

    missing = csv_io.scan_lenient(spark, os.path.join(scratch, "absent.parquet"), SCHEMAS[CUSTOMERS])
    assert missing.count() == 0 and missing.schema == SCHEMAS[CUSTOMERS]
    junk = os.path.join(scratch, "junk.parquet")
    with open(junk, "wb") as fh:
        fh.write(b"not parquet at all")  # made-up corrupt file for the test
    bad = csv_io.scan_lenient(spark, junk, SCHEMAS[CUSTOMERS])
    assert bad.count() == 0 and bad.columns == [f.name for f in SCHEMAS[CUSTOMERS].fields]


def _title_runs_python(s):
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def test_title_case_matches_python_on_random_text(spark):
    import random

    rnd = random.Random(11)
    alphabet = list("abcXYZ") + ["é", "Ø", "ü", "Å"] + list("09 -'.,\t") + ["\u0001", " "]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case_runs(F.col("s"))).collect()]
    assert got == [_title_runs_python(t) for t in texts]


def test_positions_within_hot_keys_match_a_window(spark):
    from pyspark.sql import Window

    # key 7 holds most rows, spread over several partitions
    rows = [(7 if i % 4 else i % 50, (i * 7919) % 100_003) for i in range(20_000)]
    df = spark.createDataFrame(rows, "k bigint, o bigint").repartition(6)
    got = dedup.position_within_key(df, "k", "o")
    expected = df.withColumn("occurrence", F.row_number().over(Window.partitionBy("k").orderBy("o")).cast("bigint"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_sales_rows_equal_up_to_signed_zero_are_one_row(spark):
    from tillroll.plans.sales import run_sales_preparation

    # made-up sales rows: the same sale twice, once with a discount of -0.0
    base = (1, "2024-01-01", 10, 20, 401, 0.0, "10.00", 0.0, "CreditCard")
    rows = [base + (i,) for i in range(2)]
    rows[1] = rows[1][:7] + (-0.0,) + rows[1][8:]
    schema = (
        "transaction_id bigint, sale_date string, customer_id bigint, product_id bigint, store_id bigint, "
        "campaign_id double, sale_amount string, discount_percent double, payment_method string, _ord bigint"
    )
    df = spark.createDataFrame(rows, schema).repartition(2, "_ord")
    audit = {r["step"]: r["rows_affected"] for r in run_sales_preparation(df).audit.collect()}
    assert audit["duplicates_dropped"] == 1 and audit["written"] == 1


def test_running_max_before_matches_python(spark):
    import random

    from tillroll.operators.ordered import running_max_before

    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(5000)]
    df = spark.createDataFrame(rows, "o bigint, v bigint").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {r["o"]: r["m"] for r in running_max_before(df, "v", "o", "m").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    best = None
    for o, v in rows:
        assert got[o] == best
        if v is not None:
            best = v if best is None else max(best, v)
