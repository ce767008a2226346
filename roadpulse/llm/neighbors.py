"""Approximate nearest neighbours by largest inner product, over pruned graphs.

Equal vectors are merged, then dealt into shards of bounded size.  Each shard
becomes a directed graph: a vector's neighbours are proposed by a greedy search
of the graph so far and pruned so that none is much closer to a kept neighbour
than to the vector itself, which keeps edges in many directions.  A query walks
every shard's graph with a beam of the best vectors seen, and the shards' results
are merged.  Searches of many queries advance together, in array operations.

For the graph's distances every vector gets one more component that brings all
to the same length; the nearest vector is then the one with the largest product.
Scores are exact, in double precision.

Null, empty and zero vectors and those with null or non-finite components take
no part.  Vectors are only compared with those of the same length; a query with
fewer candidates than asked for gets them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import texts
from roadpulse.llm.components import saved
from roadpulse.llm.vectors import usable

SHARD = 8192  # vectors in a graph, about
DEGREE = 32
BEAM = 128
STEP = 8  # vectors of the beam that are followed at once
RELAXED = 1.2  # how much farther a pruned neighbour may be than its way round
TOGETHER = 256  # searches that advance together


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int,
                step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` points by inner product that a walk from ``entry`` meets: (numbers, products).

    Missing edges and missing results are -1.
    """
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for missing edges
    seen[:, -1] = True
    seen[:, entry] = True
    best = np.tile(entry.astype(np.int64), (n, 1))
    score = queries @ points[entry].T
    followed = np.zeros(best.shape, bool)
    while True:
        open_ = np.where(followed | (best < 0), -np.inf, score)
        take = np.argpartition(-open_, min(step, open_.shape[1]) - 1, axis=1)[:, :step]
        if not np.isfinite(open_[rows, take]).any():
            return best, score
        live = np.isfinite(open_[rows, take])
        followed[rows, take] = True
        near = np.where(live[:, :, None], edges[best[rows, take]], -1).reshape(n, -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near = np.where(seen[rows, near], -1, near)
        seen[rows, near] = True
        product = np.where(near < 0, -np.inf, np.einsum("qd,qrd->qr", queries, points[near]))
        best, score = np.hstack([best, near]), np.hstack([score, product])
        followed = np.hstack([followed, np.zeros(near.shape, bool)])
        if best.shape[1] > beam:
            keep = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            best, score, followed = best[rows, keep], score[rows, keep], followed[rows, keep]
            best[~np.isfinite(score)] = -1


def prune(points: np.ndarray, owners: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """Diverse neighbours of the owners among their candidates; -1 where there are fewer."""
    rows = np.arange(len(owners))
    vectors = points[candidates]
    square = np.einsum("bcd,bcd->bc", vectors, vectors)
    away = square + (points[owners] ** 2).sum(1)[:, None] - 2 * np.einsum("bcd,bd->bc", vectors, points[owners])
    away = np.where((candidates < 0) | (candidates == owners[:, None]), np.inf, np.maximum(away, 0))
    between = np.maximum(square[:, :, None] + square[:, None] - 2 * vectors @ vectors.transpose(0, 2, 1), 0)
    kept = np.full((len(owners), degree), -1)
    open_ = away.copy()
    for k in range(degree):
        nearest = open_.argmin(1)
        some = np.isfinite(open_[rows, nearest])
        if not some.any():
            break
        kept[some, k] = candidates[rows, nearest][some]
        open_[relaxed ** 2 * between[rows, nearest] <= away] = np.inf
        open_[rows, nearest] = np.inf
    return kept


def level(points: np.ndarray) -> np.ndarray:
    """Add the component that gives all points the length of the longest."""
    square = (points ** 2).sum(1)
    return np.column_stack([points, np.sqrt(np.maximum(square.max(initial=0) - square, 0))])


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = 64, relaxed: float = RELAXED,
                seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(edges, entry points) of a shard.  Points enter in batches that double up to ``TOGETHER``."""
    n = len(points)
    points = level(points).astype(np.float32)
    edges = np.full((n, degree), -1)
    order = np.random.default_rng(seed).permutation(n)
    entry = order[:8]
    start = min(n, degree)
    edges[order[:start]] = prune(points, order[:start], np.tile(order[:start], (start, 1)), degree, relaxed)
    while start < n:
        new = order[start:start + min(start, TOGETHER)]
        near, _ = beam_search(points, edges, points[new], entry, beam)
        edges[new] = prune(points, new, near, degree, relaxed)
        # Let the neighbours lead back; those with too many edges are pruned again.
        source, target = np.repeat(new, degree), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        owners, first, count = np.unique(target, return_index=True, return_counts=True)
        more = np.full((len(owners), int(count.max(initial=0))), -1)
        more[np.repeat(np.arange(len(owners)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        both = np.hstack([edges[owners], more])
        room = (both >= 0).sum(1) <= degree
        packed = np.take_along_axis(both, np.argsort(both < 0, axis=1, kind="stable"), 1)
        edges[owners[room]] = packed[room, :degree]
        full = np.flatnonzero(~room)
        for k in range(0, len(full), TOGETHER):
            part = full[k:k + TOGETHER]
            width = int((packed[part] >= 0).sum(1).max())
            edges[owners[part]] = prune(points, owners[part], packed[part, :width], degree, relaxed)
        start += len(new)
    return edges, entry


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


INDEX = "size int, shard int, vectors binary, edges binary, entry array<int>, ids array<array<long>>"


def build_index(vectors: DataFrame, k: int) -> DataFrame:
    """One row per shard: its distinct vectors, their edges, and the smallest k+1 ids of each vector."""
    # No query needs more than k+1 of a vector's ids: its own and k others.
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    classes = saved(vectors.withColumn("place", place).where(F.col("place") <= k + 1)
                    .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    size = F.size("embedding").alias("size")
    counts = classes.groupBy(size).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = (classes.select("*", size).join(counts, "size")
             .select("size", F.pmod(F.xxhash64("ids"), "shards").cast("int").alias("shard"), "embedding", "ids"))

    def build(group: pa.Table) -> pa.Table:
        points = matrix(group["embedding"])
        edges, entry = build_graph(points)
        return pa.table({"size": group["size"][:1], "shard": group["shard"][:1],
                         "vectors": pa.array([points.tobytes()], pa.binary()),
                         "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary()),
                         "entry": pa.array([entry.tolist()], pa.list_(pa.int32())),
                         "ids": pa.array([group["ids"].to_pylist()], pa.list_(pa.list_(pa.int64())))})

    # A partition for every shard: small shards joined in one task would be built one after the other.
    shards = counts.agg(F.sum("shards")).first()[0] or 1
    return saved(dealt.repartition(shards, "size", "shard").groupBy("size", "shard").applyInArrow(build, INDEX),
                 "vector-index")


def search(index: DataFrame, queries: DataFrame, k: int, block: int = 2048) -> DataFrame:
    """The k nearest vectors of each query but itself: query_id, rank, vec_id, score.

    Queries are cut into blocks of bounded size, and every block visits every shard.
    """
    blocks = max(1, -(-queries.count() // block))
    shards = index.groupBy("size").agg(F.collect_set("shard").alias("shards"))
    visits = (queries.select("vec_id", "embedding", F.size("embedding").alias("size"))
              .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).join(shards, "size")
              .select("size", F.explode("shards").alias("shard"), "block", "vec_id", "embedding"))
    hosts = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["size", "shard", "block"]

    def walk(asked: pa.Table, shard: pa.Table) -> pa.Table:
        names, answers = asked["vec_id"].to_pylist(), []
        if len(shard) and len(asked):
            row, wanted = shard.to_pylist()[0], matrix(asked["embedding"])
            points = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
            edges = np.frombuffer(row["edges"], np.int32).reshape(len(points), -1)
            small, entry = points.astype(np.float32), np.array(row["entry"])
            for at in range(0, len(wanted), TOGETHER):
                part = wanted[at:at + TOGETHER]
                near, _ = beam_search(small, edges, part.astype(np.float32), entry, max(BEAM, 2 * k))
                exact = np.where(near < 0, -np.inf, np.einsum("qd,qrd->qr", part, points[near]))
                for name, found, score in zip(names[at:at + TOGETHER], near, exact):
                    best = np.argsort(-score, kind="stable")[:k + 1]
                    best = np.flatnonzero(score >= score[best[-1]])  # with all that tie
                    options = sorted((-score[j], i) for j in best if found[j] >= 0 for i in row["ids"][found[j]] if i != name)
                    answers += [(name, i, -s) for s, i in options[:k]]
        q, v, s = zip(*answers) if answers else ((), (), ())
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()),
                         "score": pa.array(s, pa.float64())})

    found = (visits.groupBy(key).cogroup(hosts.groupBy(key))
             .applyInArrow(walk, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest neighbours of the vectors that ``is_query`` marks, among all others."""
    rows = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    return search(build_index(rows, k), rows.where(is_query), k)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by vec_id."""
    return nearest(texts.table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
