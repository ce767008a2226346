"""Whitening of embeddings: directions of falling variance, each scaled to variance one.

Every partition reduces its centred rows to a small triangular factor by QR, and
factors are stacked and reduced again until one is left, so covariances are never
formed and no task holds more than a block of rows.  The last factor R (as wide
as a vector) is made bidiagonal by Householder reflections.  The dqds iteration
finds its singular values to high relative accuracy, and twisted factorisations
give the directions that belong to the largest of them.

Components are fixed-point numbers, x = floor(1024 c) + 100000, so sums over all
rows are exact.  Vectors that are null or hold a null, NaN or infinite component
are left out; repeated vectors count as often as they occur.  Shorter vectors are
filled up with zeros.  Directions without variance can't be scaled and are left
out, so a table with fewer than two different vectors gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts
from roadpulse.llm.components import saved

COMPONENTS = 8
FAN_IN = 64
TINY = np.finfo(float).tiny
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double")


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    whole = lambda c: F.coalesce((F.abs(c) < float("inf")) & ~F.isnan(c), F.lit(False))
    return vector.isNotNull() & F.forall(vector, whole)


def fixed_point(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, one row each, shorter ones filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.full((len(column), width), 100_000, np.int64)
    out[np.arange(width) < sizes[:, None]] = np.floor(values * 1024).astype(np.int64) + 100_000
    return out


# ------------------------------------------------------ singular values and directions

def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction R = U B W': B's diagonal, its superdiagonal, and W."""
    a, n = r.copy(), len(r)
    w = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x / (np.abs(x).max() or 1.0)
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        return v / (np.linalg.norm(v) or 1.0)

    for k in range(n):
        v = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 1:
            v = reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step with a shift; None if the shift is above the least value."""
    new_q, new_e, d = [], [], q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        pivot = d + off
        ratio = q[k + 1] / pivot if pivot > TINY else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift if pivot > TINY else q[k + 1] - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Eigenvalues of B'B, largest first: dqds steps split off the least one again and again."""
    found, eps = [], np.finfo(float).eps
    blocks = [(list(diagonal ** 2), list(above ** 2), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        while len(q) > 1:
            if q[0] < q[-1]:  # small values converge at the end
                q, e = q[::-1], e[::-1]
            cut = next((k for k in reversed(range(len(e))) if e[k] <= eps ** 2 * (total + q[k + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], total))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The trace of the inverse bounds the least value from below; the last pivot is often closer.
            inverse, b = 0.0, 0.0
            for k, pivot in enumerate(q):
                b = ((b * e[k - 1] if k else 0.0) + 1) / max(pivot, TINY)
                inverse += b
            step = None
            for shift in (q[-1] - 2 * (q[-1] * e[-1]) ** 0.5, (1 - 4 * eps) / inverse, 0.0):
                if shift >= 0 and (step := dqds(q, e, shift)):
                    break
            (q, e), total = step, total + shift
        found.append(q[0] + total)
    return np.sort(found)[::-1]


def twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Top-down and bottom-up factors of B'B - value, and the pivot where both meet in each row."""
    n, d, l = len(diagonal), diagonal ** 2, above / diagonal[:-1]
    least = np.finfo(float).eps ** 2 * d.max()
    safe = lambda x: x if abs(x) > least else least
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0], p[-1] = -value, d[-1] - value
    for k in range(n - 1):
        down[k] = d[k] * l[k] / safe(s[k] + d[k])
        s[k + 1] = down[k] * l[k] * s[k] - value
    for k in reversed(range(n - 1)):
        ratio = d[k] / safe(d[k] * l[k] ** 2 + p[k + 1])
        up[k], p[k] = l[k] * ratio, p[k + 1] * ratio - value
    return down, up, s + p + value


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B in columns.

    The factors are twisted where their pivot is least.  Equal values share that
    place, so one that only repeats an earlier direction moves on to the next.
    """
    scale = np.abs(diagonal).max()
    diagonal = np.where(np.abs(diagonal) < 1e-20 * scale, 1e-20 * scale, diagonal)
    found = np.zeros((len(diagonal), len(values)))
    for j, value in enumerate(values):
        down, up, pivots = twisted(diagonal, above, value)
        best = 0.0
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(len(diagonal))
            z[twist] = 1.0
            for k in reversed(range(twist)):
                z[k] = -down[k] * z[k + 1]
            for k in range(twist, len(z) - 1):
                z[k + 1] = -up[k] * z[k]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= found[:, :j] @ (found[:, :j].T @ z)
            size = np.linalg.norm(z)
            if size > best:
                best, found[:, j] = size, z / size
            if best > 0.5:
                break
    return found


# ------------------------------------------------------------------ fitting on Spark

@dataclass
class Whitening:
    """Row count and sums of the fitted vectors, their directions in columns and the variances along them."""
    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, column: pa.Array) -> np.ndarray:
        """n times each vector's distance from the mean, in whole numbers."""
        return self.n * fixed_point(column, len(self.sums)) - self.sums

    def whitened(self, column: pa.Array) -> np.ndarray:
        return self.centred(column) / self.n @ self.directions / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of all usable vectors, or None if there are none."""
    column = vectors.where(usable(F.col("embedding"))).select("embedding")
    width = column.agg(F.max(F.size("embedding"))).first()[0]
    if not width:
        return None

    def totals(batches):
        n, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, sums = n + len(batch), sums + fixed_point(batch["embedding"], width).sum(0)
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "n": np.full(width, n), "total": sums})

    rows = (column.mapInArrow(totals, "place long, n long, total long").groupBy("place")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect())
    model = Whitening(rows[0].n, np.array([r.total for r in rows]), np.eye(width), np.ones(width), np.ones(width))

    def factor(blocks) -> np.ndarray:
        r = np.zeros((0, width))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        return np.vstack([r, np.zeros((width - len(r), width))])

    def first_factors(batches):
        from pyspark import TaskContext

        r = factor(model.centred(batch["embedding"]) / model.n for batch in batches)
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "r": [r.ravel()]})

    def merged(group: pa.Table) -> pa.Table:
        ordered = group.sort_by("part")
        r = factor(np.array(r.as_py()).reshape(width, width) for r in ordered["r"])
        return pa.table({"part": [ordered["part"][0].as_py() // FAN_IN], "r": [r.ravel()]})

    schema = "part long, r array<double>"
    factors = saved(column.mapInArrow(first_factors, schema), "whitening-factors")
    while factors.count() > 1:
        factors = saved(factors.groupBy(F.floor(F.col("part") / FAN_IN)).applyInArrow(merged, schema), "whitening-factors")
    diagonal, above, w = bidiagonal(np.array(factors.first().r).reshape(width, width))
    values = squared_singular_values(diagonal, above)
    kept = values[:components][values[:components] > values[0] * 1e-24] if values[0] > 0 else values[:0]
    return Whitening(model.n, model.sums, w @ directions(diagonal, above, kept) if len(kept) else w[:, :0],
                     kept / model.n, kept / (values.sum() or 1.0))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance minus the identity."""
    k = len(model.variances)

    def moments(batches):
        total = np.zeros((k + 1, k))
        for batch in batches:
            y = model.whitened(batch["embedding"])
            total += np.vstack([y.T @ y, y.sum(0)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "total": total.ravel()})

    sums = (vectors.where(usable(F.col("embedding"))).select("embedding").mapInArrow(moments, "place long, total double")
            .groupBy("place").agg(F.sum("total")).orderBy("place").collect())
    square, mean = np.split(np.array([r[1] for r in sums]).reshape(k + 1, k) / model.n, [k])
    return float(np.abs(square - mean.T @ mean - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every usable vector along the first ``components`` directions, one row each.

    ``deviation`` is the sum over the dimensions of (n x - S)^2 with S the sum of
    all x; it is exact as long as it fits a long.  ``explained`` is a direction's
    share of the whole variance, and ``identity_error`` tells how far the whitened
    vectors' covariance is from the identity.
    """
    model = fit(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], f"{RESULT}, identity_error double")
    k = len(model.variances)

    def rows(batches):
        for batch in batches:
            n = len(batch)
            yield pa.RecordBatch.from_pydict({
                "vec_id": np.repeat(batch["vec_id"].to_numpy(zero_copy_only=False), k),
                "component": np.tile(np.arange(1, k + 1, dtype=np.int32), n),
                "n": np.full(n * k, model.n),
                "deviation": np.repeat((model.centred(batch["embedding"]) ** 2).sum(1), k),
                "whitened": model.whitened(batch["embedding"]).ravel(),
                "explained": np.tile(model.explained, n)})

    return (vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding")
            .mapInArrow(rows, RESULT).withColumn("identity_error", F.lit(identity_error(vectors, model))))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings along their eight directions of largest variance."""
    return whiten(texts.table(spark, root, "embeddings"))
