"""Token files: exact round trips and optimal, bounded code lengths."""
import heapq
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from roadpulse.llm import bpe, tokenfiles


def huffman_cost(counts):
    heap = [c for c in counts if c]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_bounded():
    rng = np.random.default_rng(1)
    for n in (2, 3, 17, 1000):
        counts = rng.integers(0, 1000, n) + 1
        lengths = tokenfiles.code_lengths(counts)
        assert (lengths * counts).sum() == huffman_cost(counts.tolist())
    steep = np.array([1 << k for k in range(40)])
    lengths = tokenfiles.code_lengths(steep, 8)
    assert lengths.max() == 8 and (2.0 ** -lengths).sum() == 1
    assert tokenfiles.code_lengths(np.array([0, 5, 0])).tolist() == [0, 1, 0]


def test_bits_round_trip():
    rng = np.random.default_rng(2)
    ids = np.minimum(rng.geometric(0.02, 5000), 900)
    ends = np.array([0, 1, 700, 700, 5000])
    book = tokenfiles.Codebook(tokenfiles.code_lengths(np.bincount(ids)))
    words, at, within = book.encode(ids, ends)
    for a, b, w in zip(np.append(0, ends[:-1]), ends, at):
        got = book.decode(words[w:], within[a:b:512], np.diff(np.append(np.arange(0, b - a, 512), b - a)))
        assert (got == ids[a:b]).all()


def test_written_files_return_every_id(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "PART", 4000)
    rng = random.Random(4)
    words = ["alpha", "beta", "gamma", "delta", "Été", "x" * 50]
    rows = [(k * 7 % 501, " ".join(rng.choices(words, k=rng.choice([0, 3, 40]))), 1) for k in range(501)]
    rows[3], rows[4] = (rows[3][0], None, 1), (rows[4][0], "word " * 9000, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    tokenfiles.write_tokens(docs, str(tmp_path / "out"), bpe.default_vocabulary(), 2)
    got = sorted(tokenfiles.read_tokens(spark, str(tmp_path / "out")).collect())
    assert spark.read.parquet(str(tmp_path / "out" / "blocks")).select("part").distinct().count() > 1
    library, start = Tokenizer.from_file(bpe.default_vocabulary()), 0
    for (doc_id, text, _), row in zip(sorted(rows, key=lambda r: r[0]), got, strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert zlib.crc32(row.ids) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    tokenfiles.write_tokens(docs, str(tmp_path / "none"), bpe.default_vocabulary(), 2)
    assert tokenfiles.read_tokens(spark, str(tmp_path / "none")).count() == 0
