"""Near-duplicate vectors against exact comparison of all pairs."""
import numpy as np
import pytest

from roadpulse.llm import vectors


def plain(rows, threshold=0.95):
    good = {k: np.asarray(v, float) for k, v in rows
            if v and None not in v and np.isfinite(np.asarray(v, float)).all() and np.any(v)}
    links = {k: set() for k, _ in rows}
    for a in good:
        for b in good:
            if a < b and len(good[a]) == len(good[b]):
                if good[a] @ good[b] / np.linalg.norm(good[a]) / np.linalg.norm(good[b]) >= threshold:
                    links[a].add(b)
                    links[b].add(a)
    root = {}
    for k in sorted(links):
        todo = [k]
        while todo:
            if (n := todo.pop()) not in root:
                root[n] = k
                todo += links[n]
    return {k: (len(links[k]), root[k], root[k] == k) for k in links}


@pytest.mark.parametrize("slices", [20, 2048])
def test_links_equal_all_pairs(spark, monkeypatch, slices):
    monkeypatch.setattr(vectors, "SLICE", slices)
    monkeypatch.setattr(vectors, "EXPECTED", 100)
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 48))
    near = [base[k % 12] + rng.normal(size=48) * rng.uniform(0.02, 0.3) for k in range(200)]
    rows = [v.astype(np.float32).tolist() for v in [*base, *near, base[0], base[0], base[1] * 3]]
    rows += [None, [], [0.0] * 48, [None] + [1.0] * 47, [float("nan")] * 48, [float("inf")] * 48, [1.0, 2.0], [1.0, 2.1]]
    rows = list(enumerate(rows, 5))
    frame = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, n_links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vectors.near_duplicates(frame).collect()}
    assert got == plain(rows)
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


def test_no_pair_just_above_the_threshold_is_missed(spark):
    rng = np.random.default_rng(3)
    a, noise = rng.normal(size=(2, 8000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(1, keepdims=True) * a
    b = 0.9501 * a + np.sqrt(1 - 0.9501 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([a, b]).tolist()))
    found = vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.where("n_links = 1 and component_id = vec_id % 8000").count() == 16000


def test_estimates_are_unbiased_within_their_bounds():
    rng = np.random.default_rng(9)
    a, noise = rng.normal(size=(2, 4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    noise -= (noise * a).sum(1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95 ** 2) * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    codes, factors = vectors.encode(a)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimate = (signs * (b @ vectors.rotation(64).T)).sum(1) / 8 / factors
    assert abs(estimate.mean() - 0.95) < 0.002
    assert all(vectors.possible(codes[k:k + 1], factors[k:k + 1], b[k:k + 1], 0.95)[0, 0] for k in range(1000))
