"""Quality rules against a plain count of words, lines and n-grams."""
import math
import random
import re
from collections import Counter

import xxhash

from roadpulse.llm import relevance

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Texts made up for the test.
ODD = [None, "", " \n\t", "one", "a\x0bb\x1fc d", "a b a b a b a", "x x x x", "** $ a\n** $ a\n\n \n** $ a ", "é😀 é😀\r\né😀 é😀", "<|>" * 9]


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(runs)
    covered = {k + i for k, run in enumerate(runs) if often[run] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def plain_bins(text):
    runs = re.findall(r"[^\W_]+|(?:[^\w \t\n\x0b\f\r]|_)+", text or "")
    number = lambda word, seed: xxhash.xxh64_intdigest(word.encode(), seed)
    first = [number(w, 42) for w in runs]
    pairs = [number(w, h) for w, h in zip(runs[1:], first)]
    return [(h - (h >> 63 << 64)) % relevance.BINS for h in first + pairs]


def corpus(spark, texts):
    return spark.createDataFrame([(k, t, "x", -1) for k, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")


def test_documents_equal_plain_counts(spark):
    rng = random.Random(8)
    vocabulary = ["ka", "lo", "mi", "tu", "re", "so", "|", "no##", "Da."]
    texts = ODD + [" ".join(rng.choices(vocabulary, k=rng.choice([5, 60, 300]))) + rng.choice(["", "\n", "\nka lo\nka lo"]) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(200_000)) + " w0 w1 w2"]  # a very long text
    trusted = set(range(10, 40))
    docs = corpus(spark, texts)
    table = relevance.ratios(docs, docs.where("doc_id between 10 and 39"))
    raw, target = Counter(range(relevance.BINS)), Counter(range(relevance.BINS))
    for k, text in enumerate(texts):
        raw.update(plain_bins(text))
        target.update(plain_bins(text) if k in trusted else [])
    want = [math.log(target[b] / target.total() * raw.total() / raw[b]) for b in range(relevance.BINS)]
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(table, want))
    got = {r.doc_id: r for r in relevance.judge(docs, table, 0.0).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        r, counts, bins = got[k], plain_counts(text), plain_bins(text)
        assert tuple(r[c] for c in relevance.COUNTS) == counts, text
        assert math.isclose(r.score, sum(want[b] for b in bins) / max(len(bins), 1), abs_tol=1e-9)
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert r.kept == (not r.base_failed and r.score >= 0)


def test_junk_goes_and_prose_stays(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["ta", "ko", "mi", "ru", "sen"], k=rng.randint(1, 3)))
    prose = [". ".join(" ".join(word() for _ in range(9)) for _ in range(12)) for _ in range(200)]
    junk = [" ".join(word() + "$$$" for _ in range(100)) for _ in range(40)]
    docs = corpus(spark, prose + junk)
    table = relevance.ratios(docs, docs.where("doc_id < 60"))
    assert {r.doc_id for r in relevance.judge(docs, table).where("kept").collect()} == set(range(200))


def test_without_documents_or_trusted_ones(spark):
    docs = corpus(spark, ["a b"] * 3)
    assert set(relevance.ratios(docs, docs.limit(0))) == {0.0}
    assert relevance.judge(docs.limit(0), relevance.ratios(docs.limit(0), docs)).collect() == []
    same_id = relevance.judge(docs.selectExpr("1L doc_id", "text"), [0.0] * relevance.BINS)
    assert [r.n_words for r in same_id.collect()] == [2, 2, 2]
