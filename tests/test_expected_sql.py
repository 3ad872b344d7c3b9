"""Every job with a determined answer matches the DuckDB SQL of its expected result."""

import os

import pytest

from tests.compare import assert_same_rows, duck_rows
from tillroll import jobs
from tillroll.plans.expected_sql import EXPECTED_SQL

NAMES = sorted(EXPECTED_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, data_dir)
    got = df.collect()
    cols, expected = duck_rows(EXPECTED_SQL[name], data_dir)
    assert_same_rows(got, df.columns, cols, expected)


@pytest.mark.parametrize(
    "name",
    ["sales_wide_view", "orphan_sales", "customer_sales_profile", "sales_by_customer_region", "sales_by_store"],
)
def test_join_reports_without_broadcasts(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.01")
    spark.conf.set("tillroll.broadcast.maxRows", "0")
    try:
        df = getattr(jobs, name)(spark, data_dir)
        got = df.collect()
    finally:
        spark.conf.unset("tillroll.broadcast.maxRows")
    cols, expected = duck_rows(EXPECTED_SQL[name], data_dir)
    assert_same_rows(got, df.columns, cols, expected)
