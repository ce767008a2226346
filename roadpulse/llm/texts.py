"""Helpers shared by the text operators: UTF-8 buffers, word hashes and labelled samples.

Texts reach Python as Arrow columns.  The helpers work on the column's bytes
directly, so a batch costs a few vectorised passes and no Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: ASCII letters in lower case and the bytes of non-ASCII letters; 0 for everything else.
LETTERS = np.zeros(256, np.uint8)
LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1]
LETTERS[0x80:] = np.arange(0x80, 0x100)

_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the n+1 offsets of its values; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(at):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(column: pa.Array, limit: int = 1 << 20):
    """Cut a column into slices of about ``limit`` bytes (one value at least), to bound memory."""
    sizes = np.cumsum(np.diff(utf8(column)[1]))
    start = 0
    while start < len(column):
        base = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, base + limit, "right")))
        yield column.slice(start, end - start)
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every run of letters: (64-bit hashes, byte lengths, n+1 word offsets of the texts)."""
    letter = LETTERS[data]
    inside = letter > 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]  # a word never crosses from one text into the next
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    at = np.flatnonzero(inside)
    word = np.searchsorted(at, starts)
    lengths = np.diff(np.append(word, len(at)))
    place = np.arange(len(at)) - np.repeat(word, lengths)
    hashes = np.add.reduceat(letter[at] * _POWERS[place & 63], word)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32)), lengths, np.searchsorted(starts, offsets)


def fold(key: str, folds: int, held: int) -> Column:
    """True for rows of the held-out fold: CRC-32 of the key as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == held, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 7,
                    keep: list[str] = []) -> DataFrame:
    """Text and label of at most ``per_class`` rows of each class, chosen by a seeded hash.

    ``labels`` holds doc_id, the label column and those to ``keep``; null labels are left out.
    Counts of 4,096 hash ranges tell how far to go in each class, so that hardly
    more rows than needed are ranked.  The chosen ids, bounded by ``per_class``
    times the number of classes, are then matched with the texts.
    """
    place = F.xxhash64("doc_id", F.lit(seed))
    rows = labels.select("doc_id", label, *keep, F.shiftright(place, 52).alias("_range")).where(F.col(label).isNotNull())
    up_to = F.sum("count").over(Window.partitionBy(label).orderBy("_range"))
    last = (rows.groupBy(label, "_range").count().withColumn("before", up_to - F.col("count"))
            .where(F.col("before") < per_class).groupBy(label).agg(F.max("_range").alias("_last")))
    order = Window.partitionBy(label).orderBy(place, "doc_id")
    chosen = (rows.join(F.broadcast(last), label).where("_range <= _last")
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_class)
              .select("doc_id", label, *keep))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", label, *keep)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")
