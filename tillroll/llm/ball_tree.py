"""Exact top-k search by inner product with ball trees.

The vectors are dealt over shards. Each shard is searched through a ball tree: a
node whose best possible inner product with a query is below the query's current k-th
score is skipped. Every query first searches one shard; the k-th score found there is
the starting bound in all the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.staging import materialize

LEAF_ROWS = 256
#: Rows of a shard, and queries that search it together: both bound a task's memory.
SHARD_ROWS = 65_536
QUERY_ROWS = 16_384
#: Fewest shards, so that small tables still use many cores.
MIN_SHARDS = 24

NO_SCORE = np.iinfo(np.int64).min
HITS = "query_id long, vec_id long, score long"


@dataclass
class Node:
    """A ball around some rows; leaves have no children."""

    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: tuple[Node, Node] | None = None


def build_tree(points: np.ndarray, rows: np.ndarray | None = None, leaf_rows: int = LEAF_ROWS) -> Node:
    """Split rows at the median along the line between two distant ones, down to leaves."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    center = own.mean(axis=0)
    away = np.linalg.norm(own - center, axis=1)
    node = Node(rows, center, float(away.max()))
    if len(rows) > leaf_rows and node.radius > 0:
        far = own[away.argmax()]
        other = own[np.linalg.norm(own - far, axis=1).argmax()]
        order = np.argsort(own @ (other - far), kind="stable")
        half = len(rows) // 2
        node.children = (
            build_tree(points, rows[order[:half]], leaf_rows),
            build_tree(points, rows[order[half:]], leaf_rows),
        )
    return node


class Search:
    """Branch and bound for a block of queries; ties go to the smaller id."""

    def __init__(self, points, ids, queries, query_ids, floors, k):
        self.points, self.ids, self.queries, self.query_ids = points, ids, queries, query_ids
        self.floors, self.norms = floors.astype(np.float64), np.linalg.norm(queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE, dtype=np.int64)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max, dtype=np.int64)

    def bound(self, node: Node, active: np.ndarray) -> np.ndarray:
        top = self.queries[active] @ node.center + self.norms[active] * node.radius
        return top + 1e-9 * np.abs(top) + 1e-3  # above any rounding of the bound itself

    def visit(self, node: Node, active: np.ndarray) -> None:
        active = active[self.bound(node, active) >= np.maximum(self.scores[active, -1], self.floors[active])]
        if not len(active):
            return
        if node.children is None:
            self.scan(node.rows, active)
            return
        left, right = node.children
        left_first = self.bound(left, active) >= self.bound(right, active)
        self.visit(left, active[left_first])
        self.visit(right, active)
        self.visit(left, active[~left_first])

    def scan(self, rows: np.ndarray, active: np.ndarray) -> None:
        for part in np.array_split(rows, max(1, len(rows) // (4 * LEAF_ROWS))):  # equal vectors share one large leaf
            scores = np.rint(self.queries[active] @ self.points[part].T).astype(np.int64)
            scores[self.query_ids[active][:, None] == self.ids[part][None, :]] = NO_SCORE
            better = scores.max(axis=1) >= self.scores[active, -1]
            mine, scores = active[better], scores[better]
            scores = np.hstack([self.scores[mine], scores])
            ids = np.hstack([self.found[mine], np.broadcast_to(self.ids[part], (len(mine), len(part)))])
            best = np.lexsort((ids, -scores.astype(np.float64)), axis=1)[:, : self.scores.shape[1]]
            self.scores[mine] = np.take_along_axis(scores, best, axis=1)
            self.found[mine] = np.take_along_axis(ids, best, axis=1)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _search_shard(k: int):
    def run(shard: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(shard["vector"].str.len().max(), queries["q_vector"].str.len().max())
        search = Search(
            _matrix(shard["vector"], width),
            shard["vec_id"].to_numpy(np.int64),
            _matrix(queries["q_vector"], width),
            queries["q_vec_id"].to_numpy(np.int64),
            queries["q_least"].to_numpy(np.int64),
            k,
        )
        search.visit(build_tree(search.points), np.arange(len(queries)))
        real = search.scores != NO_SCORE
        row = np.nonzero(real)[0]
        return pd.DataFrame(
            {"query_id": search.query_ids[row], "vec_id": search.found[real], "score": search.scores[real]}
        )

    return run


def integer_vector(vector: Column, scale: int = 1024) -> Column:
    """Each component x as ``floor(scale * x)``, held in a double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def usable(vector: Column) -> Column:
    """Whether a vector exists and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _ceil_div(rows: int, size: int) -> int:
    return -(-rows // size)


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query row, the k other rows with the largest integer inner products.

    ``vectors`` has ``(vec_id, vector)``, ``vector`` holding whole numbers as doubles; the
    rows where ``is_query`` holds are the queries. Returns ``(query_id, rank, vec_id,
    score)``. A row is no candidate for queries with its own id. Equal scores go to the
    smaller id, queries with fewer than k candidates return them all, and shorter vectors
    count as padded with zeros. Rows whose id is NULL take no part.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull()).select("vec_id", "vector", is_query.alias("asks"))
    sizes = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards = max(MIN_SHARDS, _ceil_div(sizes[0], SHARD_ROWS))
    blocks = max(1, _ceil_div(sizes[1], QUERY_ROWS))
    spread = rows.withColumns(
        {
            "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"),
            "block": F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"),
        }
    )
    stored = spread.select("shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "vector")
    asking = spread.filter("asks").drop("asks")

    def search(queries: DataFrame) -> DataFrame:
        asked = queries.toDF(*[f"q_{c}" for c in queries.columns])
        pairs = stored.groupBy("shard", "block").cogroup(asked.groupBy("q_shard", "q_block"))
        return pairs.applyInPandas(_search_shard(k), HITS)

    home = materialize(search(asking.withColumn("least", F.lit(NO_SCORE))), "top-k-home")
    bounds = home.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(F.lit(NO_SCORE)).alias("least")
    )
    others = (
        asking.join(bounds, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .filter(F.col("other") != F.col("shard"))
        .select(F.col("other").alias("shard"), "block", "vec_id", "vector", F.coalesce("least", F.lit(NO_SCORE)).alias("least"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.unionByName(search(others))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
