"""Plan shape: native expressions only, partial limits before shuffles, pruned
scans, checked broadcasts, and results that do not depend on partitioning."""

import os

import pytest

from tillroll import jobs
from tillroll.operators.dedup import dedup_keep_first
from tillroll.sources.feeds import CUSTOMERS, ORDER, feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_store",
        "customer_sales_profile",
        "sales_wide_view",
        "orphan_sales",
        "sales_by_product_category",
        "describe_columns",
        "missing_counts",
        "duplicate_key_counts",
        "normalize_payment_case",
        "clean_product_values",
    ],
)
def test_no_python_in_plans(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_keep_first_limits_before_the_shuffle(spark, sf):
    raw = feed(spark, sf, CUSTOMERS, snake_case=True)
    df = dedup_keep_first(raw, "customer_id", ORDER)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "Partial" in physical


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scans_read_only_needed_columns(spark, sf):
    plan = _formatted(jobs.sales_by_store(spark, sf))
    assert "ReadSchema: struct<store_id:bigint,sale_amount:double>" in plan
    assert "PushedFilters: [IsNotNull(store_id)]" in plan


def test_store_dimension_is_broadcast(spark, sf):
    plan = jobs.sales_by_store(spark, sf)._jdf.queryExecution().sparkPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_results_do_not_depend_on_partitions(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    from tillroll.plans.customers import prepare_customers_frame

    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            raw = feed(spark, sf, CUSTOMERS, snake_case=True).repartition(parts)
            return sorted(tuple(r) for r in prepare_customers_frame(raw).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    assert run(1) == run(16)
