"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.staging import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``, the root being the smallest node of its component.

    Each step hangs the larger neighbours of a node under its smallest neighbour, then
    the smaller ones, which flattens the graph to stars in about as many steps as the logarithm
    of its size. Every step is stored, so a lost executor never repeats earlier ones.
    """
    edges = materialize(links.select("a", "b").filter("a <> b").distinct(), "component-links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = materialize(large.distinct(), "component-large")
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
        least = down.groupBy("a").agg(F.min("b").alias("root"))
        small = down.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        after = materialize(small.filter("a <> b").distinct(), "component-small")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = after.select("b").distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                roots.select(F.col("b").alias("node"), F.col("b").alias("root"))
            )
        edges = after
