"""Near-duplicate texts by SimHash fingerprints within a small bit distance.

A fingerprint's bits are the majority votes of the hashes of its word shingles.
Equal fingerprints are merged first.  Every fingerprint is then placed on a grid
by the bit counts of its sixteen 4-bit segments: fingerprints that differ in at
most two bits are at most two steps apart there, so they share a cell when both
also visit the cells one step away.  Fingerprints that meet are compared bit by
bit.  In a crowded cell, where comparing all would grow with the square of its
size, fingerprints are matched through the values one bit away from them, which
two fingerprints share exactly if they differ in at most two bits.

Null and empty texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadpulse.llm import texts
from roadpulse.llm.components import components, saved

SHINGLE = 3
BITS = 2  # fingerprints link at up to this many differing bits; the grid steps rely on it
CROWDED = 64  # fingerprints in a cell that are still compared one by one
SEED = 42


def fingerprints(column: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """Signed 64-bit fingerprint of each whole text."""
    hashes, counts = [], []
    for text in column.cast(pa.large_binary()).fill_null(b"").to_pylist():
        words = text.lower().split()  # bytes: folds A-Z only and splits at ASCII white space
        joined, n = b" ".join(words), max(len(words) - shingle + 1, min(len(words), 1))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.append(0, ends)[:n].tolist()
        pieces = map(joined.__getitem__, map(slice, starts, (ends[-n:] - 1).tolist())) if n else ()
        hashes.append(np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, n))
        counts.append(n)
    size = np.array(counts, np.int64)
    out = np.zeros(len(size), np.int64)
    some = np.flatnonzero(size)
    if len(some):
        bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8)).reshape(-1, 64)
        votes = np.add.reduceat(bits, (np.cumsum(size) - size)[some], axis=0, dtype=np.int32)
        out[some] = np.packbits(votes * 2 > size[some, None], axis=1).view(">i8")[:, 0]
    return out


def fingerprint_column(text: str = "text", shingle: int = SHINGLE) -> Column:
    @F.arrow_udf("long")
    def fingerprint(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64),
                                        *(fingerprints(p, shingle) for p in texts.pieces(column))]))

    return fingerprint(F.col(text))


def segment_counts(bits: Column) -> Column:
    """Bit counts of the sixteen 4-bit segments, each in its segment's place."""
    return sum(F.shiftrightunsigned(bits, k).bitwiseAND(F.lit(0x1111111111111111)) for k in range(4))


def cells(counts: Column) -> Column:
    """The grid cell itself and those one step away along one segment."""
    steps = [F.lit(1 << (4 * k)) for k in range(16)]
    at = [F.shiftrightunsigned(counts, 4 * k).bitwiseAND(F.lit(15)) for k in range(16)]
    around = [F.when(n < 4, counts + s) for n, s in zip(at, steps)] + [F.when(n > 0, counts - s) for n, s in zip(at, steps)]
    return F.array_compact(F.array(counts, *around))


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits, from distinct values of ``bits``."""
    placed = (prints.select("bits", F.explode(cells(segment_counts(F.col("bits")))).alias("cell"))
              .withColumn("n", F.count("*").over(Window.partitionBy("cell"))).where("n > 1"))
    met = saved(placed, "cells")
    near = lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= BITS
    members = met.where(F.col("n") <= CROWDED).groupBy("cell").agg(F.collect_list("bits").alias("all"))
    few = (members.select("all", F.explode("all").alias("a"))
           .select("a", F.explode(F.filter("all", lambda b: (b > F.col("a")) & near(F.col("a"), b))).alias("b")))
    one_off = F.array(F.col("bits"), *(F.col("bits").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(64)))
    crowd = met.where(F.col("n") > CROWDED).select("bits").distinct().select("bits", F.explode(one_off).alias("between"))
    least = F.min("bits").over(Window.partitionBy("between"))
    many = crowd.select(F.col("bits").alias("a"), least.alias("b")).where("a <> b")
    return few.union(many).distinct()


def grouped(prints: DataFrame, order: str) -> DataFrame:
    """Distinct ``bits`` with the least value of ``order`` (first) and the fingerprint that stands for their group (root)."""
    classes = prints.groupBy("bits").agg(F.min(order).alias("first"))
    roots = components(links(classes.select("bits"))).withColumnRenamed("node", "bits")
    return classes.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))


def representatives(docs: DataFrame, order: Column) -> DataFrame:
    """The least value of ``order`` (first) in each group of near-duplicates."""
    prints = saved(docs.select(order.alias("order"), fingerprint_column().alias("bits")), "fingerprints")
    return grouped(prints, "order").groupBy("root").agg(F.min("first").alias("first")).select("first")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id, fingerprint (hex) and component_id, the smallest doc_id that links lead to."""
    prints = saved(docs.select("doc_id", fingerprint_column(shingle=shingle).alias("bits")), "fingerprints")
    classes = grouped(prints, "doc_id")
    least = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(classes.join(least, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(texts.table(spark, root, "documents"))
