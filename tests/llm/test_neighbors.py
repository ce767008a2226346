"""Nearest neighbours: recall and exact scores against brute force."""
import numpy as np

from pyspark.sql import functions as F

from roadpulse.llm import neighbors


def brute_force(rows, queries, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float64)
    out = {}
    for q in queries:
        score = x @ x[ids == q][0]
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def test_recall_and_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SHARD", 1500)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(10, 32))
    x = (centers[rng.integers(0, 10, 4000)] + rng.normal(size=(4000, 32)) * 0.8) * rng.uniform(0.5, 2, (4000, 1))
    x[100:160] = x[100]  # more copies than results are asked for
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(x)]
    odd = [(9000, None), (9020, []), (9040, [0.0] * 32), (9060, [float("nan")] * 32), (9080, [None] * 32), (9100, [1.0, 2.0])]
    frame = spark.createDataFrame([(*r, 7) for r in rows + odd], "vec_id long, embedding array<float>, rank int")
    found = {}
    for r in neighbors.nearest(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, range(0, 4000, 20), 20)
    assert set(found) == set(want)
    hits = [len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want]
    assert np.mean(hits) > 0.95
    for q, got in found.items():
        assert len(got) == 20 and got == sorted(got, key=lambda p: (-p[1], p[0]))
        np.testing.assert_allclose([s for _, s in got], [float(np.dot(np.float64(rows[i][1]), rows[q][1])) for i, _ in got])
    assert [i for i, _ in found[100]] == list(range(101, 121)) or found[100][0][1] > np.dot(x[100], x[100]) * 0.999


def test_few_and_no_vectors(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.5, 9.0])], "vec_id long, embedding array<float>")
    got = neighbors.nearest(three, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 1.0), (2, 0.5)]
    assert neighbors.nearest(three.limit(0), F.col("vec_id") == 0).count() == 0
