"""Join strategies give the same rows whichever path they take."""

from pyspark.sql import functions as F

from tillroll.operators.joins import attach_small_table, hot_keys, lookup_join, skew_split_join


def _fact(spark):
    # key 1 carries most rows (a hot key); some keys are NULL or unknown
    rows = [(i, 1 if i % 3 else (i % 7 if i % 5 else None)) for i in range(3000)]
    return spark.createDataFrame(rows, "id bigint, k bigint")


def _dim(spark):
    return spark.createDataFrame([(k, f"name{k}") for k in range(6)], "k bigint, name string")


def test_hot_keys_finds_the_heavy_key(spark):
    assert (1,) in hot_keys(_fact(spark), ["k"], share=0.2)


def test_lookup_join_paths_agree(spark):
    fact, dim = _fact(spark), _dim(spark)
    expected = sorted(tuple(r) for r in fact.join(dim, "k", "left").select("id", "k", "name").collect())
    for limit in (1_000_000, 0):
        got = lookup_join(fact, dim, "k", "left", max_rows=limit).select("id", "k", "name")
        assert sorted(tuple(r) for r in got.collect()) == expected
    inner = sorted(tuple(r) for r in fact.join(dim, "k").select("id", "k", "name").collect())
    got = lookup_join(fact, dim, "k", "inner", max_rows=0).select("id", "k", "name")
    assert sorted(tuple(r) for r in got.collect()) == inner


def test_skew_split_with_condition(spark):
    fact, dim = _fact(spark), _dim(spark)
    cond = F.col("id") % 2 == 0
    got = skew_split_join(fact, dim, ["k"], "inner", condition=cond, share=0.2)
    expected = fact.join(dim, "k").where("id % 2 = 0")
    assert sorted(tuple(r) for r in got.select("id", "k", "name").collect()) == sorted(
        tuple(r) for r in expected.select("id", "k", "name").collect()
    )
    forced = attach_small_table(fact, dim, ["k"], max_rows=0)
    assert forced.count() == fact.join(dim, "k").count()


def test_skew_split_on_two_keys_with_nulls(spark):
    rows = [(i, 1 if i % 4 else None, "a" if i % 3 else "b") for i in range(2000)]
    fact = spark.createDataFrame(rows, "id bigint, k1 bigint, k2 string")
    dim = spark.createDataFrame([(1, "a", "x"), (1, "b", "y"), (2, "a", "z")], "k1 bigint, k2 string, name string")
    got = skew_split_join(fact, dim, ["k1", "k2"], "left", share=0.2)
    expected = fact.join(dim, ["k1", "k2"], "left")
    cols = ["id", "k1", "k2", "name"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(
        tuple(r) for r in expected.select(*cols).collect()
    )
