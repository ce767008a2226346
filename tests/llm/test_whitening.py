"""Whitened embeddings against a plain eigendecomposition of the covariance."""
import math

import numpy as np
import pytest

from roadpulse.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"
ODD = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 0.0]]


def check(spark, vectors, width, components=8):
    """Compare with numpy; vectors may be shorter than ``width``. Returns the result by component."""
    rows = [(k, v, "x") for k, v in enumerate(vectors)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7), components).toPandas()
    fit = {k: v for k, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array([[math.floor(1024 * float(np.float32(c))) + 100_000 for c in [*v, *[0.0] * (width - len(v))]] for v in fit.values()])
    n, centred = len(x), x - x.mean(0)
    values = np.linalg.eigvalsh(centred.T @ centred / n)[::-1]
    count = min(components, int((values > values[0] * 1e-12).sum()))
    assert sorted(zip(got.vec_id, got.component)) == [(k, c + 1) for k in fit for c in range(count)]
    exact = {k: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for k, row in zip(fit, x)}
    assert (got.deviation == got.vec_id.map(exact)).all() and (got.n == n).all()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(table.T @ table / n - np.eye(count)).max() < 1e-9 and got.identity_error.max() < 1e-9
    for c in range(count):
        explained = got.explained[got.component == c + 1]
        assert explained.nunique() == 1 and math.isclose(explained.iloc[0], values[c] / values.sum(), rel_tol=1e-9)
        direction = centred.T @ table[:, c] / n / math.sqrt(values[c])  # the component that gave these columns
        assert math.isclose(np.linalg.norm(direction), 1, rel_tol=1e-9)
        assert np.abs(centred.T @ (centred @ direction) / n - values[c] * direction).max() < 1e-9 * values[0]
    return got


def test_whitening_equals_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)  # several levels of merged factors
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 5).tolist()
    check(spark, [*vectors, *vectors[:40], *ODD], 12)


@pytest.mark.parametrize("vectors, width", [
    (np.kron(np.eye(5), np.ones((3, 1))).tolist(), 5),  # equal variances
    ((np.arange(40.0)[:, None] * [1, 2, 0, -1]).tolist(), 4),  # a single direction, one constant dimension
    ([[1.0], [1.0, 2.0], [0.5, 0.25, 3.0], []], 3)])
def test_degenerate_tables(spark, vectors, width):
    check(spark, vectors, width)


def test_nothing_to_whiten(spark):
    for vectors in ([], ODD, [[1.0, 2.0]] * 3):
        frame = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], SCHEMA)
        assert whitening.whiten(frame).collect() == []


def test_singular_values_and_directions():
    rng = np.random.default_rng(4)
    for a in (rng.normal(size=(90, 40)), rng.normal(size=(60, 20)) * 10.0 ** -np.arange(20), np.zeros((5, 5)),
              rng.normal(size=(50, 4)) @ rng.normal(size=(4, 30))):
        width = a.shape[1]
        r = np.linalg.qr(np.vstack([a, np.zeros((width, width))]), mode="r")
        diagonal, above, w = whitening.bidiagonal(r)
        values = whitening.squared_singular_values(diagonal, above)
        assert np.allclose(values, np.linalg.eigvalsh(a.T @ a)[::-1], atol=1e-12 * max(values[0], 1))
        if values[0]:
            z = w @ whitening.directions(diagonal, above, values[:4])
            assert np.abs(a.T @ (a @ z) - z * values[:4]).max() < 1e-12 * values[0]
