"""Recall and exact order against brute force, on vectors that the test builds."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenline.llm import neighbours
from screenline.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute(rows, k):
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    for i in np.flatnonzero(ids % 20 == 0):
        score = np.einsum("ij,j->i", x, x[i])
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        yield ids[i], [(int(ids[j]), score[j]) for j in order]


def test_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 900)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 24))
    x = centres[rng.integers(0, 8, 3000)] + 1.2 * rng.normal(size=(3000, 24))
    x[1000:1400] = x[1000]
    rows = [(int(i), [float(a) for a in v]) for i, v in enumerate(x.astype(np.float32))]
    odd = [(9000, None), (9020, []), (9040, [0.0] * 24), (9060, [float("nan")] * 24), (9080, [None] * 24), (None, rows[0][1])]
    docs = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], SCHEMA)
    got = {}
    for r in neighbours.nearest(docs, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = dict(brute(rows, 20))
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 20 for q in want]) > 0.9
    assert [i for i, _ in got[1020]] == [i for i, _ in want[1020]] == [i for i in range(1000, 1021) if i != 1020]
    assert all(v == sorted(v, key=lambda p: (-p[1], p[0])) for v in got.values())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd", "sf0.1"])
def test_recall_on_landed_vectors(spark, folder):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "embeddings").select("vec_id", "embedding")
    rows = {r.vec_id: r.embedding for r in docs.collect() if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and any(r.embedding)}
    want, got = dict(brute(sorted(rows.items()), 20)), defaultdict(set)
    for r in neighbours.nearest(docs, F.col("vec_id") % 20 == 0).collect():
        got[r.query_id].add(r.vec_id)
    assert np.mean([len(got[q] & {i for i, _ in want[q]}) / 20 for q in want]) > 0.95


def test_few_vectors(spark):
    docs = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [2.0, 0.0], ""), (2, [-1.0, 1.0], ""), (3, [1.0], "")], SCHEMA)
    got = neighbours.nearest(docs, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2.0), (2, -1.0)]
    assert neighbours.nearest(docs.limit(0), F.lit(True)).collect() == []
