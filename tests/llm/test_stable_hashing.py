"""Approximate neighbours against all inner products."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import stable_hashing
from tillroll.llm.queries import neighbour_vectors

SCHEMA = "vec_id long, vector array<float>"


def plain(rows, asks, k):
    """All inner products; equal scores by id."""
    use = {i: np.array(v, np.float32).astype(float) for i, v in rows if v is not None and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for q in filter(asks, use):
        scores = [(-sum(a * b for a, b in zip(use[q], v, strict=True)), i) for i, v in use.items() if i != q]
        out[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect()):
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


def test_small_tables_are_searched_whole(spark):
    rng = np.random.default_rng(1)
    same = rng.standard_normal(4).tolist()
    rows = [(i, rng.standard_normal(4).tolist()) for i in range(60)] + [(i, same) for i in range(100, 140)]
    odd = [(200, None), (201, [0.0] * 4), (202, [1.0, float("nan"), 0.0, 0.0]), (203, [float("inf"), 0.0, 0.0, 0.0]), (204, [1.0, None, 2.0, 3.0])]
    df = spark.createDataFrame([*rows, *rows[:3], *odd, (None, same)], SCHEMA).withColumn("score", F.lit("other"))
    got = found(stable_hashing.nearest(df, F.col("vec_id") % 5 == 0, 20))
    assert got == plain(rows, lambda i: i % 5 == 0, 20)
    few = df.filter("vec_id < 4")
    assert {len(hits) for hits in found(stable_hashing.nearest(few, F.lit(True), 20)).values()} == {3}
    assert stable_hashing.nearest(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 3)])
def test_most_neighbours_are_found_in_many_cells(spark, monkeypatch, lengths):
    monkeypatch.setattr(stable_hashing, "CELL_ROWS", 64)
    monkeypatch.setattr(stable_hashing, "TASK_ROWS", 100)
    rng = np.random.default_rng(3)
    points = rng.standard_normal((40, 1, 16)) * 3 + rng.standard_normal((40, 75, 16))
    points = points.reshape(-1, 16) / np.linalg.norm(points, axis=2).reshape(-1, 1) * rng.uniform(*lengths, (3000, 1))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    got = found(stable_hashing.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 20))
    want = plain(rows, lambda i: i % 50 == 0, 20)
    shares = [len({i for _, i, _ in got[q]} & {i for _, i, _ in hits}) / 20 for q, hits in want.items()]
    assert len(got) == 60 and np.mean(shares) >= 0.95


def test_recall_on_embeddings(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = found(neighbour_vectors(spark, data_dir))
    table = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")).collect()
    want = plain([(r.vec_id, r.embedding) for r in table], lambda i: i % 20 == 0, 20)
    assert np.mean([len({h[1] for h in got[q]} & {h[1] for h in hits}) / 20 for q, hits in want.items()]) >= 0.9


def test_likely_cells_come_in_order_and_once():
    place = np.array([0.1, 2.5, -1.9])
    cells = list(stable_hashing.likely_cells(place, 0.8, 0.95))
    assert len(cells) == len(set(cells)) and cells[0] == (0, 2, -2)
    moved = np.floor(place + 0.8 * np.random.default_rng(0).standard_normal((20_000, 3))).astype(int)
    share = np.mean([tuple(m) in set(cells) for m in moved[:2000].tolist()])
    assert share == pytest.approx(0.95, abs=0.03)
