"""Products that the same customers buy.

Counting common buyers by pairing all products of a customer would grow with the square of what one
customer buys. Products are dealt over blocks instead, and a customer's products of one block travel as
one array. A pair of blocks has a table of counts of fixed size, to which each customer adds in place,
so rows leave a task only once per pair of products, already summed over its customers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered import running_totals
from tillroll.staging import materialize

#: The account that stands for all guests without one of their own.
GUEST = 100000
#: Products in a block: a table of counts takes 8 bytes times its square.
BLOCK = 1000
#: Customers' purchases, in rows, for which a pair of blocks gets one more table of counts.
PURCHASES_PER_TABLE = 5_000_000


def common_buyers(parts: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Count the customers of each pair of products, in blocks of ``size``.

    Rows of one pair of blocks and share must follow each other.
    """
    current, counts = None, None

    def counted() -> pd.DataFrame:
        if current[0] == current[1]:
            counts[np.tril_indices(len(counts))] = 0  # each pair once, and no product with itself
        one, other = np.nonzero(counts)
        return pd.DataFrame({"one": current[0] * size + one, "other": current[1] * size + other, "common": counts[one, other]})

    for part in parts:
        for key, rows in part.groupby(["block", "other_block", "share"], sort=False):
            if key != current:
                if current is not None:
                    yield counted()
                current, counts = key, np.zeros((size, size), np.int64)
            for places, other_places in zip(rows["places"], rows["other_places"]):
                counts[places[:, None], other_places] += 1
    if current is not None:
        yield counted()


def products_bought_together(
    fact: DataFrame, companions: int = 10, guest: int = GUEST, size: int = BLOCK, per_table: int = PURCHASES_PER_TABLE
) -> DataFrame:
    """For each product the ``companions`` products with the most similar buyers, ranked from 1.

    Similarity is the number of common buyers over the square root of the product of both numbers of
    buyers; ties go to the smaller id. Sales of the ``guest`` account and those without a customer or
    product don't count, nor does how often a customer buys a product.
    """
    known = fact.filter(F.col("product_id").isNotNull() & (F.col("customer_id") != guest))
    bought = materialize(known.select("customer_id", "product_id").distinct(), "purchases")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"), F.lit(1).alias("one"))
    numbered = running_totals(buyers, {"one": "number"}, ["product_id"])
    products = materialize(numbered.select("product_id", "buyers", (F.col("number") - 1).cast("long").alias("number")), "numbered-products")
    shares = 1 + bought.count() // per_table

    placed = lookup_join(bought, products.select("product_id", "number"), "product_id", "inner")
    block = F.floor(F.col("number") / size).cast("long").alias("block")
    baskets = placed.groupBy("customer_id", block).agg(F.collect_list((F.col("number") % size).cast("int")).alias("places"))
    baskets = materialize(baskets, "baskets")
    others = baskets.select("customer_id", F.col("block").alias("other_block"), F.col("places").alias("other_places"))
    share = F.pmod(F.xxhash64("customer_id"), F.lit(shares)).alias("share")
    key = ["block", "other_block", "share"]
    met = baskets.join(others, "customer_id").filter("block <= other_block").select(*key[:2], share, "places", "other_places")
    dealt = met.repartition(*key).sortWithinPartitions(*key)
    pairs = dealt.mapInPandas(lambda parts: common_buyers(parts, size), "one long, other long, common long").groupBy("one", "other").agg(F.sum("common").alias("common"))

    both = F.array(F.struct(F.col("one").alias("number"), F.col("other").alias("companion")), F.struct(F.col("other").alias("number"), F.col("one").alias("companion")))
    sides = pairs.select(F.inline(both), "common")
    companion = products.select(F.col("number").alias("companion"), F.col("product_id").alias("companion_id"), F.col("buyers").alias("companion_buyers"))
    known_pairs = lookup_join(lookup_join(sides, companion, "companion", "inner"), products, "number", "inner")
    # Among one product's companions, this exact quotient orders them as the similarity does.
    nearness = (F.col("common") * F.col("common")).cast("decimal(28,10)") / F.col("companion_buyers").cast("decimal(10,0)")
    nearest = Window.partitionBy("product_id").orderBy(F.desc("nearness"), "companion_id")
    ranked = known_pairs.withColumn("nearness", nearness).withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= companions)
    similarity = F.col("common") / F.sqrt(F.col("buyers").cast("double") * F.col("companion_buyers"))
    return ranked.select(
        "product_id", "companion_id", F.col("rank").cast("bigint").alias("rank"), F.col("common").alias("common_buyers"), similarity.alias("similarity")
    )
