"""Near-duplicate embeddings by binary codes, with exact checks where the codes leave doubt.

Equal vectors are merged first.  The others are hashed into buckets by the signs
of random projections, in as many tables as it takes to bring nearly every pair
at the threshold together once; only vectors that meet are compared.  There, a
vector's code is the signs of its randomly rotated coordinates.  Its product
with another rotated vector, divided by the stored correction factor, is an
unbiased estimate of the cosine whose error is bounded with known confidence.
Pairs that can't reach the threshold within that bound are dropped, all others
are computed exactly in double precision.

Crowded buckets are cut into slices that are compared two by two, so no task
holds more than two slices, and only sums and one link per vector leave a task.

Null, empty and zero vectors and those with null or non-finite components link
with nothing.  Vectors of different lengths aren't compared.  Rows with equal
vec_id count as one vector in ``component_id``.
"""

from __future__ import annotations

from functools import lru_cache
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts
from roadpulse.llm.components import components, saved

COSINE = 0.95
MISSED = 1e-6  # chance that a pair exactly at the threshold never shares a bucket
CONFIDENCE = 5.0  # standard deviations
SLICE = 2048
EXPECTED = 256  # vectors in a bucket


def usable(vector: Column) -> Column:
    """Has components, all of them finite and one at least not zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


@lru_cache(8)
def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


@lru_cache(8)
def projections(size: int, count: int, seed: int = 6) -> np.ndarray:
    """Random directions, at right angles within each run of ``size``."""
    return np.concatenate([rotation(size, seed + k) for k in range(-(-count // size))])[:count]


def unit_rows(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(places, unit vectors) of a list column, for each length of vector."""
    sizes = column.value_lengths().to_numpy()
    out = []
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        x = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        x /= np.abs(x).max(1, keepdims=True)  # keeps squares within range
        out.append((at, x / np.linalg.norm(x, axis=1, keepdims=True)))
    return out


def encode(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and correction factors of unit vectors."""
    rotated = units @ rotation(units.shape[1]).T
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / np.sqrt(units.shape[1])


def buckets(bits: int, tables: int) -> Column:
    """A vector's bucket in every table."""
    @F.arrow_udf("array<int>")
    def place(column: pa.Array) -> pa.Array:
        out = np.zeros((len(column), tables), np.int32)
        for at, units in unit_rows(column):
            signs = units @ projections(units.shape[1], bits * tables).T > 0
            out[at] = signs.reshape(-1, tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * tables, out.ravel())

    return place(F.col("embedding"))


def possible(codes: np.ndarray, factors: np.ndarray, units: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs (coded, given) whose cosine may reach the threshold, judged by the codes alone."""
    size = units.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimate = signs @ (units @ rotation(size).T).T.astype(np.float32) / np.sqrt(size)
    spread = np.sqrt(np.maximum(1 - factors ** 2, 0) * (1 - threshold ** 2) / max(size - 1, 1))
    return estimate >= (factors * threshold - CONFIDENCE * spread - 1e-6)[:, None]


def compare(left: slice, right: slice, units: np.ndarray, codes: np.ndarray, factors: np.ndarray,
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs between two runs of rows; each pair once."""
    a, b = np.nonzero(possible(codes[left], factors[left], units[right], threshold))
    a, b = a + left.start, b + right.start
    a, b = (a[a < b], b[a < b]) if left == right else (a, b)
    exact = [np.einsum("ij,ij->i", units[a[k:k + 20_000]], units[b[k:k + 20_000]]) for k in range(0, len(a), 20_000)]
    linked = np.concatenate([np.zeros(0), *exact]) >= threshold
    return a[linked], b[linked]


def least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that links lead to."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(vectors: DataFrame, threshold: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector."""
    rows = vectors.select("vec_id", "embedding")
    classes = saved(rows.where(usable(F.col("embedding"))).groupBy("embedding")
                    .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    bits = max(1, ceil(log2(max(classes.count(), 1) / EXPECTED)))
    agree = (1 - acos(threshold) / pi) ** bits
    tables = ceil(log(MISSED) / log(1 - agree))

    keyed = saved(classes.withColumn("buckets", buckets(bits, tables)), "vector-buckets")
    placed = keyed.select("*", F.posexplode("buckets").alias("table", "bucket"), F.size("embedding").alias("size"))
    key = ["size", "table", "bucket"]
    crowded = placed.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > SLICE)
    slices = F.coalesce(F.ceil(F.col("n") / SLICE), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), slices).cast("int")
    met = (placed.join(crowded, key, "left").withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
           .select(*key, F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own",
                   "id", "copies", "buckets", "embedding"))

    def link(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("own")
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        tables_ = np.array(group["buckets"].to_pylist())
        units = unit_rows(group["embedding"].combine_chunks())[0][1]
        codes, factors = encode(units)
        cut = int(np.searchsorted(group["own"].to_numpy(), group["j"][0].as_py()))
        first, second = (slice(0, cut), slice(cut, len(ids))) if cut else (slice(0, len(ids)),) * 2
        a, b = compare(first, second, units, codes, factors, threshold)
        # A pair may meet in several tables; the first of them counts it.
        new = (tables_[a] == tables_[b]).argmax(1) == group["table"][0].as_py() if len(a) else np.zeros(0, bool)
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = np.flatnonzero(links)
        root = least_linked(len(ids), a, b)
        return pa.table({"a": ids[some], "b": ids[root[some]], "links": links[some].astype(np.int64)})

    found = saved(met.groupBy(*key, "i", "j").applyInArrow(link, "a long, b long, links long"), "vector-links")
    direct = found.groupBy("a").agg(F.sum("links").alias("links"))
    known = (classes.join(direct, F.col("id") == F.col("a"), "left").drop("a")
             .join(components(found.select("a", "b")), F.col("id") == F.col("node"), "left"))
    return (rows.join(known, "embedding", "left")
            .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                    F.coalesce("root", "id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings, at a cosine of 0.95."""
    return near_duplicates(texts.table(spark, root, "embeddings"))
