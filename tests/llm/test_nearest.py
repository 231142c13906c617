"""Recall of the approximate search against all distances."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from giftgrid.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(vectors: np.ndarray, query: int, k: int) -> list[int]:
    score = vectors @ vectors[query] / np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors[query])
    order = np.lexsort((np.arange(len(vectors)), -score))
    return [i for i in order.tolist() if i != query][:k]


def test_recall(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 48))
    vectors = (centres[rng.integers(0, 8, 3000)] + rng.standard_normal((3000, 48))).astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    rows = nearest_neighbours(df, F.col("vec_id") % 50 == 0, rows_per_task=100).collect()
    found = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 3000, 50))
    hits = sum(len(set(found[q]) & set(exact(vectors, q, 5))) for q in found)
    assert hits >= 0.9 * 5 * len(found)


def test_recall_without_clusters(spark):
    vectors = np.random.default_rng(3).standard_normal((2000, 64)).astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(vectors)], SCHEMA)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(df, F.col("vec_id") % 50 == 0).collect()}
    hits = sum((q, i) in found for q in range(0, 2000, 50) for i in exact(vectors, q, 5))
    assert hits >= 0.9 * 5 * 40


def test_copies_and_odd_vectors(spark):
    rows = [(i, [1.0, 2.0], "") for i in range(0, 100, 10)] + [(3, [2.0, -1.0], "")]
    rows += [(50_001, None, ""), (50_050, [0.0, 0.0], ""), (50_100, [float("nan"), 1.0], ""), (50_150, [None, 1.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = nearest_neighbours(df, F.col("vec_id") % 50 == 0, rows_per_task=3).collect()
    found = {(r.query_id, r["rank"]): r.vec_id for r in out}
    assert [found[0, k] for k in range(1, 6)] == [10, 20, 30, 40, 50]
    assert [found[50, k] for k in range(1, 6)] == [0, 10, 20, 30, 40]
    assert len(out) == 10
    few = nearest_neighbours(df.where("vec_id < 20"), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id) for r in few) == [(1, 10), (2, 3)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
