"""Approximate nearest neighbours by multiprobe hashing with Gaussian (2-stable) projections.

Several tables deal the vectors over cells: a cell is the whole part of a few random projections.
One more component gives all vectors the same length, so that the largest inner product is the
smallest distance. How far a projection moves between two vectors is normally distributed with their distance,
which gives the chance that a neighbour lies in any cell. A query first searches its own cells. With the distance of the
k-th vector found there, it visits further cells from the likeliest on until
they hold the k-th neighbour with the wanted probability. The candidates of all tables are merged and ranked by
their exact inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.shingles import mix
from tillroll.operators.joins import sized_broadcast
from tillroll.staging import materialize

TABLES = 2
#: Probability that the visited cells of all tables together hold a query's k-th neighbour.
SUCCESS = 0.97
#: Vectors of a typical cell, and the most vectors or queries of a cell that one task compares.
CELL_ROWS, TASK_ROWS = 2048, 8192
#: Width of a cell as a multiple of the projections' spread. About ``WAYS`` cells per projection are in use then.
WIDTH, WAYS = 1.5, 3
HITS = "query_a long, query_b long, vec_id long, score double"


@dataclass
class Index:
    """The random projections of all tables."""

    planes: np.ndarray  # tables x projections x components
    shifts: np.ndarray
    width: float
    radius: float

    @classmethod
    def fit(cls, rows: int, components: int, radius: float, seed: int = 11) -> Index:
        """Projections for ``rows`` vectors of at most length ``radius``; more rows give finer cells."""
        count = max(0, round(log(max(rows, 1) / CELL_ROWS, WAYS))) if rows > CELL_ROWS else 0
        rng = np.random.default_rng(seed)
        planes = rng.standard_normal((TABLES, count, components + 1))
        return cls(planes, rng.random((TABLES, count)), WIDTH * radius, radius)

    def places(self, points: np.ndarray) -> np.ndarray:
        """Each point's projections in units of cells: points x tables x projections."""
        return np.einsum("tpc,nc->ntp", self.planes, points) / self.width + self.shifts

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.radius**2 - (vectors**2).sum(axis=1, keepdims=True)
        return np.hstack([vectors, np.sqrt(np.maximum(rest, 0))])

    def asking(self, vectors: np.ndarray) -> np.ndarray:
        """Queries, stretched to the common length."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.hstack([vectors * (self.radius / length), np.zeros_like(length)])


def cell_names(codes: np.ndarray) -> np.ndarray:
    """One number for the whole parts of a table's projections (last axis)."""
    name = np.full(codes.shape[:-1], 7, np.uint64)
    for column in range(codes.shape[-1]):
        name = mix(name * np.uint64(0x9E3779B97F4A7C15) + codes[..., column].astype(np.int64).view(np.uint64))
    return name.view(np.int64)


def likely_cells(place: np.ndarray, distance: float, wanted: float) -> Iterator[tuple[int, ...]]:
    """Cells by falling chance to hold a point at ``distance`` (in cells), until their chances sum to ``wanted``."""
    options = []
    for x in place:
        steps = np.arange(int(np.floor(x - 4 * distance)), int(np.floor(x + 4 * distance)) + 2)
        below = np.array([erf((s - x) / (distance * sqrt(2))) for s in steps])
        chance = np.maximum(np.diff(below) / 2, 1e-300)
        order = np.argsort(-chance, kind="stable")
        options.append((steps[:-1][order].tolist(), np.log(chance[order]).tolist()))
    # Best-first search over combinations; each is reached once, by raising one choice at or after the last raised.
    heap = [(-sum(logs[0] for _, logs in options), (0,) * len(options), 0)]
    total = 0.0
    while heap and total < wanted:
        cost, chosen, last = heapq.heappop(heap)
        total += np.exp(-cost)
        yield tuple(steps[i] for (steps, _), i in zip(options, chosen, strict=True))
        for at in range(last, len(options)):
            logs, i = options[at][1], chosen[at]
            if i + 1 < len(logs):
                heapq.heappush(heap, (cost + logs[i] - logs[i + 1], (*chosen[:at], i + 1, *chosen[at + 1 :]), at))


def _matrix(vectors: pd.Series, components: int) -> np.ndarray:
    out = np.zeros((len(vectors), components))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _dealt(index: Index, components: int):
    """Each vector's cell in every table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = cell_names(np.floor(index.places(index.lifted(_matrix(batch["vector"], components)))))
            for table in range(TABLES):
                yield batch.assign(table=table, cell=names[:, table])

    return run


def _probed(index: Index, components: int):
    """The cells that each query visits: its own without a ``least`` score, further ones with it."""
    wanted = 1 - (1 - SUCCESS) ** (1 / TABLES)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = _matrix(batch["vector"], components)
            places = index.places(index.asking(vectors))
            if batch["first"].iloc[0]:
                own = cell_names(np.floor(places))
                for table in range(TABLES):
                    yield batch.assign(table=table, cell=own[:, table])
                continue
            cosine = np.nan_to_num(batch["least"].to_numpy(float) / np.linalg.norm(vectors, axis=1) / index.radius, nan=-1.0)
            distances = np.sqrt(np.maximum(2 - 2 * cosine, 1e-6)) * index.radius / index.width
            for table in range(TABLES):
                visited = [list(likely_cells(p, d, wanted)) for p, d in zip(places[:, table], distances, strict=True)]
                counts = [len(v) for v in visited]
                codes = np.array([c for v in visited for c in v]).reshape(sum(counts), -1)
                rows = batch.loc[batch.index.repeat(counts)].assign(table=table, cell=cell_names(codes))
                home = cell_names(np.floor(places[:, table]))
                yield rows[rows["cell"].to_numpy() != np.repeat(home, counts)]

    return run


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Products summed from the first component to the last, so that equal vectors score equally."""
    out = np.zeros(len(vectors))
    for column, weight in enumerate(query):
        out += vectors[:, column] * weight
    return out


def _compare(k: int, components: int):
    """The k best ids of a cell for each of its queries."""

    def run(cell: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if cell.empty or queries.empty:
            return pd.DataFrame({"query_a": [], "query_b": [], "vec_id": [], "score": []}).astype({"query_a": "int64", "query_b": "int64", "vec_id": "int64"})
        vectors, asked = _matrix(cell["vector"], components), _matrix(queries["q_vector"], components)
        ids = cell["ids"].to_numpy()
        least = np.nan_to_num(queries["q_least"].to_numpy(float), nan=-np.inf)
        found = []
        for begin in range(0, len(asked), 512):
            rough = asked[begin : begin + 512] @ vectors.T
            kth = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(rough), -np.inf)
            for i, scores in enumerate(rough, begin):
                query = asked[i]
                margin = 1e-12 * components * (np.abs(query).max() * np.abs(scores).max() + 1)  # above the rounding of rough scores
                near = np.flatnonzero(scores >= max(kth[i - begin], least[i]) - margin)
                exact = np.repeat(inner_products(vectors[near], query), [len(ids[j]) for j in near])
                own = np.concatenate([ids[j] for j in near]) if len(near) else np.empty(0, np.int64)
                best = np.lexsort((own, -exact))[:k]
                found.append((i, own[best], exact[best]))
        row = np.repeat([i for i, _, _ in found], [len(own) for _, own, _ in found]).astype(int)
        return pd.DataFrame(
            {
                "query_a": queries["q_name_a"].to_numpy()[row],
                "query_b": queries["q_name_b"].to_numpy()[row],
                "vec_id": np.concatenate([own for _, own, _ in found]).astype(np.int64),
                "score": np.concatenate([exact for _, _, exact in found]),
            }
        )

    return run


def _search(stored: DataFrame, visits: DataFrame, k: int, components: int) -> DataFrame:
    """Compare the visiting queries with the cells' vectors. Large cells, and those that many queries visit, are split."""
    cell = ["table", "cell"]
    sizes = stored.groupBy(*cell).agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("parts"))
    asked = visits.groupBy(*cell).agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("blocks"))
    sizes = sized_broadcast(materialize(sizes.join(asked, cell), "cell-sizes"))

    def split(rows: DataFrame, own: str, own_count: str, other: str, other_count: str) -> DataFrame:
        dealt = rows.join(sizes, cell).withColumn(own, F.pmod(F.col("name_b"), F.col(own_count)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_count) - 1))).drop("parts", "blocks")

    vectors = split(stored, "part", "parts", "block", "blocks")
    queries = split(visits, "block", "blocks", "part", "parts")
    queries = queries.toDF(*[f"q_{c}" for c in queries.columns])
    keys = [*cell, "part", "block"]
    pairs = vectors.groupBy(*keys).cogroup(queries.groupBy(*[f"q_{c}" for c in keys]))
    return pairs.applyInPandas(_compare(k, components), HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    """Each query's k best ids, found in whatever table."""
    query = ["query_a", "query_b"]
    once = hits.groupBy(*query, "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return once.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def usable(vector: Column) -> Column:
    """Whether a vector exists, has only finite components and not only zeros."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """For each query row, about the k other rows with the largest inner products, found by hashing.

    ``vectors`` has ``(vec_id, vector)``; the rows where ``is_query`` holds are the queries. Returns ``(query_id, rank,
    vec_id, score)``; scores are exact. Equal scores go to the smaller id, and queries with
    fewer than k candidates return them all. NULL vectors, zero vectors and those with components that are NULL or not
    finite take no part, nor do rows without an id; shorter vectors count as padded with zeros. A row is no
    candidate for queries with its own id; repeated rows count once. An empty table gives no rows.

    Equal vectors are searched as one, with the k + 1 smallest of their ids, as no query can return more of them.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select(
        "vec_id", "vector", is_query.alias("asks"), F.xxhash64("vector").alias("name_a"), F.xxhash64(F.lit(1), "vector").alias("name_b")
    )
    name = ["name_a", "name_b"]
    first = Window.partitionBy(*name).orderBy("vec_id")
    ids = rows.select("vec_id", "vector", *name).withColumn("place", F.dense_rank().over(first)).filter(F.col("place") <= k + 1)
    groups = ids.groupBy(*name).agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids"))
    groups = materialize(groups, "distinct-vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    count, components, radius = groups.agg(F.count("*"), F.max(F.size("vector")), F.max(length)).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = Index.fit(count, components, radius)

    kind = dict(groups.dtypes)["vector"]
    cells = f"name_a long, name_b long, vector {kind}, ids array<long>, table int, cell long"
    stored = materialize(groups.mapInPandas(_dealt(index, components), cells), "vector-cells")
    queries = rows.filter("asks").select("vec_id", *name).distinct()
    asking = groups.drop("ids").join(queries.select(*name).distinct(), name, "left_semi")
    probes = f"name_a long, name_b long, vector {kind}, least double, first boolean, table int, cell long"

    def visits(asking: DataFrame, first: bool) -> DataFrame:
        rows = asking.select(*name, "vector", "least", F.lit(first).alias("first"))
        return materialize(rows.mapInPandas(_probed(index, components), probes), "cell-visits")

    home = materialize(_search(stored, visits(asking.withColumn("least", F.lit(None).cast("double")), True), k + 1, components), "home-hits")
    bounds = _best(home, k + 1).groupBy("query_a", "query_b").agg(F.when(F.count("*") > k, F.min("score")).alias("least"))
    bounds = bounds.toDF(*name, "least")
    further = _search(stored, visits(asking.join(bounds, name, "left"), False), k + 1, components)
    best = _best(home.unionByName(further), k + 1)
    ranked = F.array_sort(F.collect_list(F.struct("place", "vec_id", "score")))
    answers = best.groupBy("query_a", "query_b").agg(ranked.alias("hits")).toDF(*name, "hits")
    others = F.filter("hits", lambda hit: hit["vec_id"] != F.col("query_id"))
    return (
        queries.withColumnRenamed("vec_id", "query_id")
        .join(sized_broadcast(materialize(answers, "answers")), name)
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )
