"""Changes to a loaded warehouse, refund alerts and companion products, on rows built here."""

import os
import random
from collections import defaultdict
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.test_analysis import fact_of
from tillroll.operators.checks import KeyViolation
from tillroll.plans import baskets, maintenance
from tillroll.sources.feeds import ORDER
from tillroll.sources.warehouse import CUSTOMER, SALE, STAR_SCHEMAS, Warehouse

DAY = date(2025, 6, 30)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def files_of(warehouse, table):
    return sorted(os.listdir(warehouse.path(table)))


@pytest.fixture()
def warehouse(spark, scratch):
    found = Warehouse(spark, os.path.join(scratch, "warehouse"))
    found.overwrite(SALE, fact_of(spark, [(1, 1, 10, 401, 5.0, DAY), (2, None, 10, None, 6.0, DAY), (3, 1, 11, 402, 7.0, None)]))
    return found


def test_last_correction_replaces_the_whole_sale(spark, warehouse):
    corrections = spark.createDataFrame(
        [(2, 9.0, 50), (2, 8.0, 70), (2, 7.0, 60), (9, 1.5, 10)], f"sale_id long, sale_amount double, {ORDER} long"
    )
    after = rows_of(maintenance.apply_corrections(warehouse, corrections))
    assert [(r[0], r[2], r[5]) for r in after] == [(1, 10, 5.0), (2, None, 8.0), (3, 11, 7.0), (9, None, 1.5)]
    files = files_of(warehouse, SALE)
    assert rows_of(maintenance.apply_corrections(warehouse, corrections)) == after
    assert rows_of(maintenance.apply_corrections(warehouse, corrections.limit(0))) == after
    with pytest.raises(KeyViolation):
        maintenance.apply_corrections(warehouse, corrections.withColumn("sale_id", F.lit(None).cast("long")))
    assert files_of(warehouse, SALE) == files  # nothing to change, nothing written


def test_stopped_overwrite_leaves_the_old_rows(spark, warehouse):
    before = rows_of(warehouse.table(SALE))
    failing = warehouse.table(SALE).withColumn("sale_amount", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.overwrite(SALE, failing)
    assert rows_of(warehouse.table(SALE)) == before
    warehouse.overwrite(SALE, warehouse.table(SALE).filter("sale_id = 1"))
    assert [r[0] for r in rows_of(warehouse.table(SALE))] == [1]
    kept = [name for name in os.listdir(warehouse.root) if name.startswith("_former")]
    assert kept and all(spark.read.parquet(os.path.join(warehouse.root, name)).isEmpty() for name in kept)


@pytest.mark.parametrize("max_rows", [None, "0"])
def test_inactive_customers_are_forgotten_once(spark, scratch, max_rows):
    def ago(days):
        return DAY - timedelta(days=days)

    sales = [(1, 1, 10, 401, 1.0, DAY), (2, 2, 10, 401, 2.0, ago(365)), (3, 3, 10, 401, 4.0, ago(366)), (4, 4, 10, 401, 8.0, ago(400)), (5, None, 10, 401, 16.0, ago(900)), (6, 7, 10, 401, 32.0, None)]
    joined = {1: ago(2000), 3: None, 4: ago(10), 5: ago(500), 6: None}
    warehouse = Warehouse(spark, os.path.join(scratch, "warehouse"))
    warehouse.overwrite(SALE, fact_of(spark, sales))
    people = [(c, "East", day, 1, "Mobile") for c, day in joined.items()]
    warehouse.overwrite(CUSTOMER, spark.createDataFrame(people, STAR_SCHEMAS[CUSTOMER]))
    if max_rows:
        spark.conf.set("tillroll.broadcast.maxRows", max_rows)
    try:
        after = rows_of(maintenance.forget_inactive(warehouse))
        files = files_of(warehouse, SALE)
        assert rows_of(maintenance.forget_inactive(warehouse)) == after and files_of(warehouse, SALE) == files
    finally:
        spark.conf.unset("tillroll.broadcast.maxRows")
    assert [r[1] for r in after] == [1, 2, None, 4, None, 7]
    assert [r[2:6] for r in after] == [(10, 401, 0, s[4]) for s in sales]
    assert sorted(r.customer_id for r in warehouse.table(CUSTOMER).collect()) == [1, 4, 6]
    empty = Warehouse(spark, os.path.join(scratch, "empty"))
    empty.create_tables()
    assert maintenance.forget_inactive(empty).count() == 0


@pytest.mark.parametrize("size, per_table", [(1000, 10**6), (7, 50)])
def test_companions_match_brute_force(spark, size, per_table):
    chance = random.Random(5)
    rows = [(chance.randrange(25), chance.randrange(40) ** 2) for _ in range(300)] + [(3, p**2) for p in range(40)]
    rows += [(baskets.GUEST, 1), (baskets.GUEST, 4), (None, 1), (1, None), (500, 99999)]
    fact = fact_of(spark, [(i, c, p, 401, 1.0, DAY) for i, (c, p) in enumerate(rows)])
    buyers = defaultdict(set)
    for c, p in rows:
        if c not in (None, baskets.GUEST) and p is not None:
            buyers[p].add(c)
    expected = []
    for p, own in buyers.items():
        near = [(-Fraction(len(own & theirs) ** 2, len(own) * len(theirs)), q, len(own & theirs)) for q, theirs in buyers.items() if q != p and own & theirs]
        expected += [(p, q, rank, common) for rank, (_, q, common) in enumerate(sorted(near)[:10], 1)]
    found = baskets.products_bought_together(fact, size=size, per_table=per_table)
    assert sorted(tuple(r)[:4] for r in found.collect()) == sorted(expected)
    assert baskets.products_bought_together(fact.limit(0)).count() == 0
