"""Token files: ids in document order, Huffman-coded in independent blocks.

``write_tokens`` encodes texts, counts every id over the whole corpus and gives
each a canonical Huffman code of bounded length.  Documents are written in
ascending id order, in blocks of about a quarter of a million ids.  A block is
one row of a Parquet folder and can be read without the others: it holds its
bit stream and, every 512 ids, the bit offset at which decoding may start.  The
code lengths, from which the codes follow, lie beside the blocks.

``read_tokens`` decodes many of those starting points at once, each step taking
one table lookup per starting point.

Null and empty texts hold the end id only.  Documents with a null id come
first; equal ids stay next to each other in no particular order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.llm import bpe, texts
from roadpulse.session import fresh_path

LONGEST = 18  # bits of a code at most; also the index of the decoding table
EVERY = 512  # ids between two checkpoints
BLOCK = 1 << 18  # ids in a block, about
PART = 1 << 23  # ids in a file, about

BLOCKS = ("part int, block int, before long, doc_id array<long>, n_tokens array<long>, "
          "stream binary, checkpoints array<long>")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 for ids that don't occur."""
    present = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(present) < 2:
        lengths[present] = 1
        return lengths
    if len(present) > 1 << longest:
        raise ValueError(f"{len(present)} ids don't fit into codes of {longest} bits")
    order = present[np.argsort(counts[present], kind="stable")]
    weights = counts[order].astype(np.int64)
    packages, leaves = np.zeros(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        rank = np.argsort(merged, kind="stable")
        leaves.append(np.append(0, np.cumsum(rank < len(weights))))
        merged = merged[rank][:len(rank) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    taken = 2 * len(present) - 2
    for level in reversed(leaves):
        lengths[order[:level[taken]]] += 1
        taken = 2 * (taken - level[taken])
    return lengths


class Codebook:
    """Canonical codes: shorter ones first, equal lengths in order of their ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        share = np.uint64(1) << (np.uint64(LONGEST) - self.lengths[order])
        first = np.cumsum(share) - share
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = first >> (np.uint64(LONGEST) - self.lengths[order])
        table = np.repeat(order, share.astype(np.int64))  # the id that each run of bits begins with
        self.ids = np.append(table, np.zeros((1 << LONGEST) - len(table), np.int64)).astype(np.uint32)
        self.steps = self.lengths[self.ids].astype(np.int64)

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bit streams of sequences given by their end places.

        Returns the 32-bit words of all streams, the n+1 word offsets of the
        streams, and the bit offset of every id within its stream.
        """
        starts = np.append(0, ends[:-1])
        size = self.lengths[ids].astype(np.int64)
        total = np.append(0, np.cumsum(size))
        words = np.append(0, np.cumsum((total[ends] - total[starts] + 31) // 32))
        within = total[:-1] - np.repeat(total[starts], ends - starts)
        place = within + np.repeat(words[:-1] * 32, ends - starts)
        out = np.zeros(words[-1] + 1, np.uint64)
        if len(ids):
            shifted = self.codes[ids] << (64 - size - (place & 31)).astype(np.uint64)
            word = place >> 5
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            out[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
            out[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return out[:-1].astype(">u4"), words, within

    def decode(self, stream: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids read from bit offsets ``starts``, so many from each, in order."""
        out = np.zeros(int(sizes.sum()), np.uint32)
        order = np.argsort(-sizes, kind="stable")
        at, to = starts[order].copy(), (np.cumsum(sizes) - sizes)[order]
        left = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")
        words = np.append(stream.astype(np.uint64), np.zeros(2, np.uint64))
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        for step, n in enumerate(left):  # the first n sequences still have ids to read
            here = at[:n]
            bits = (pairs[here >> 5] << (here & 31).astype(np.uint64)) >> np.uint64(64 - LONGEST)
            out[to[:n] + step] = self.ids[bits]
            here += self.steps[bits]
        return out


def _binary(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Numbers stored as bytes, and the n+1 offsets of the rows."""
    data, offsets = texts.utf8(column)
    return np.frombuffer(data.tobytes(), kind), offsets // np.dtype(kind).itemsize


def id_bytes(path: str, end: int) -> Column:
    """Little-endian 32-bit ids of the text column, with the end id."""
    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        rows = []
        for part in texts.pieces(column):
            ids, size = bpe.encoder(path).encode(part)
            ids = np.insert(ids, np.cumsum(size), end).astype("<u4").tobytes()
            at = np.append(0, np.cumsum(size + 1)) * 4
            rows += [ids[a:b] for a, b in zip(at[:-1], at[1:])]
        return pa.array(rows, pa.binary())

    return encode(F.col("text"))


def count_ids(encoded: DataFrame) -> np.ndarray:
    """How often each id occurs; one row per id and task is all that is moved."""
    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_binary(batch.column(0), "<u4")[0], minlength=len(total))
            found[:len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"id": ids, "n": total[ids]})

    rows = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end: int) -> None:
    """Encode the texts and write blocks and code lengths below ``path``."""
    spark = docs.sparkSession
    saved = fresh_path(spark, "token-ids")
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), id_bytes(vocabulary, end).alias("ids"))
     .write.option("compression", "zstd").parquet(saved))
    encoded = spark.read.parquet(saved)
    counts = count_ids(encoded)
    lengths = code_lengths(counts)
    (spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int")
     .coalesce(1).write.parquet(f"{path}/lengths"))
    book = spark.sparkContext.broadcast(lengths)

    # Ranges of about equally many documents, found from the ids alone; a range becomes a file.
    parts = max(1, -(-int(counts.sum()) // PART))
    shares = [k / parts for k in range(1, parts)]
    found = encoded.select(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    cuts = np.array(sorted(set(found or [])), np.int64)

    def compress(batches):
        codes = Codebook(book.value)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids, offsets = _binary(part.column(1), "<u4")
                words, at, within = codes.encode(ids, offsets[1:])
                marks = [within[a:b:EVERY].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
                keys = part.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "part": np.searchsorted(cuts, keys).astype(np.int32),
                    "doc_id": part.column(0), "n": np.diff(offsets),
                    "stream": pa.array([words[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                    "marks": pa.array(marks, pa.list_(pa.int64()))})

    rows = encoded.mapInArrow(compress, "part int, doc_id long, n long, stream binary, marks array<long>")
    (rows.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions("part", "doc_id")
     .mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks"))


def blocks(batches):
    """Join consecutive documents of one part into blocks."""
    rows, size, before, number, part = [], 0, 0, 0, None

    def block():
        streams = [stream for _, _, stream, _ in rows]
        bits = np.cumsum([0, *(len(s) * 8 for s in streams)])
        return pa.RecordBatch.from_pylist([{
            "part": part, "block": number, "before": before, "doc_id": [d for d, *_ in rows],
            "n_tokens": [n for _, n, *_ in rows], "stream": b"".join(streams),
            "checkpoints": [int(m + b) for (*_, marks), b in zip(rows, bits) for m in marks]}],
            schema=pa.schema([("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
                              ("doc_id", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
                              ("stream", pa.binary()), ("checkpoints", pa.list_(pa.int64()))]))

    for batch in batches:
        for p, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and (size >= BLOCK or p != part):
                yield block()
                before, number = (before + size, number + 1) if p == part else (0, 0)
                rows, size = [], 0
            part = p
            rows.append(row)
            size += row[1]
    if rows:
        yield block()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token folder: doc_id, start, n_tokens, ids (little-endian 32-bit numbers).

    ``start`` is the number of ids in all documents before.
    """
    rows = spark.read.schema("id long, length int").parquet(f"{path}/lengths").toArrow()
    lengths = np.zeros(max(rows["id"].to_pylist(), default=0) + 1, np.int64)
    lengths[rows["id"].to_numpy()] = rows["length"].to_numpy()
    book = spark.sparkContext.broadcast(lengths)

    def decode(batches):
        codes = Codebook(book.value)
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["n_tokens"], np.int64)
                runs = -(-sizes // EVERY)
                pieces = np.full(int(runs.sum()), EVERY)
                pieces[np.cumsum(runs) - 1] = sizes - (runs - 1) * EVERY
                ids = codes.decode(np.frombuffer(row["stream"], ">u4"), np.array(row["checkpoints"], np.int64), pieces)
                raw, at = ids.astype("<u4").tobytes(), np.append(0, np.cumsum(sizes))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_id"], pa.int64()),
                    "start": at[:-1] + row["before"], "n_tokens": sizes,
                    "ids": pa.array([raw[4 * a:4 * b] for a, b in zip(at[:-1], at[1:])], pa.binary())})

    stored = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per file, of several million ids each: how many ids the files before it hold.
    sizes = stored.groupBy("part").agg(
        F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size"))
    first = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("first"))
    placed = (stored.join(F.broadcast(first), "part").withColumn("before", F.col("before") + F.col("first"))
              .select("before", "doc_id", "n_tokens", "stream", "checkpoints"))
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: doc_id, start, n_tokens, ids_crc32."""
    path = fresh_path(spark, "token-files")
    write_tokens(texts.table(spark, root, "documents"), path, bpe.default_vocabulary(), end=2)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
