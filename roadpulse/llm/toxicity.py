"""Toxicity as a small convolutional network over hashed words.

Words hash to buckets; the buckets seen in training have embeddings, all others
count as zero.  Filters one, two and three words wide slide over the whole
text, each keeps its strongest response, and a logistic layer weighs them.  One
cruel phrase therefore counts the same in a short and in a very long text.

How strong a response must be differs between languages, so training finds a
threshold for each and shifts the scores until every threshold lies at 0.5.
A text's language is guessed from its letters alone.  Nulls, empty texts and
texts without words respond to nothing.  Without labelled rows scores are 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts

BUCKETS = 1 << 22
WIDTHS = (1, 2, 3)
TOXIC_SCORE = 0.5


@dataclass
class ToxicityModel:
    buckets: np.ndarray  # sorted; embedding k+1 belongs to bucket k, embedding 0 to all others
    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width, dimensions, filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    profiles: np.ndarray  # log shares of byte values, one row per language
    thresholds: np.ndarray

    def __post_init__(self):
        self.tables = self.index = None

    def logits(self, hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Response of the network to texts given as word hashes and n+1 offsets."""
        if self.tables is None:  # made once in each worker: a filter's response to every embedding
            self.tables = [[self.embeddings @ part for part in f] for f in self.filters]
            self.index = bucket_index(self.buckets)
        n, pad = len(words) - 1, max(WIDTHS) - 1
        count = np.diff(words)
        real = np.arange(len(hashes)) + np.repeat(np.arange(n) * pad, count)
        ids = np.zeros(len(hashes) + n * pad, np.int32)
        ids[real] = self.index[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)]
        some = np.flatnonzero(count)
        pooled = np.zeros((n, len(self.bias)), np.float32)
        for k, parts in enumerate(self.tables):
            if len(some):
                response = sum(table[ids[real + j]] for j, table in enumerate(parts))
                width = response.shape[1]
                pooled[some, k * width:(k + 1) * width] = np.maximum.reduceat(response, words[:-1][some])
        hidden = np.maximum(pooled + self.bias, 0) * (count > 0)[:, None]
        return hidden @ self.weights + self.offset

    def score(self, column: pa.Array) -> np.ndarray:
        data, offsets = texts.utf8(column)
        hashes, _, words = texts.word_hashes(data, offsets)
        language = (letter_counts(data, offsets) @ self.profiles.T).argmax(1)
        return 1 / (1 + np.exp(-np.clip(self.logits(hashes, words) - self.thresholds[language], -50, 50)))


def bucket_index(buckets: np.ndarray) -> np.ndarray:
    """Embedding number of every bucket, 0 for those without one."""
    index = np.zeros(BUCKETS, np.int32)
    index[buckets] = np.arange(1, len(buckets) + 1)
    return index


def letter_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each letter byte occurs in each text."""
    n = len(offsets) - 1
    of = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(of * 256 + texts.LETTERS[data], minlength=n * 256).reshape(n, 256)
    counts[:, 0] = 0
    return counts


def fit(docs: list[np.ndarray], y: np.ndarray, letters: np.ndarray, langs: np.ndarray, dimensions: int = 8,
        filters: int = 8, epochs: int = 6, rate: float = 0.05, seed: int = 11) -> ToxicityModel:
    """Train on texts given as bucket numbers of their words.

    The first embedding dimension starts as the word's smoothed log-odds of
    occurring in toxic texts, so that pooling looks at telling words from the
    first step on.  A quarter of the texts is kept for the thresholds.
    """
    rng = np.random.default_rng(seed)
    tune = rng.random(len(docs)) < 0.25
    distinct = [np.unique(d) for d, t in zip(docs, tune) if not t]
    toxic = [d for d, label in zip(distinct, y[~tune]) if label]
    clean = [d for d, label in zip(distinct, y[~tune]) if not label]
    buckets, df = np.unique(np.concatenate([np.zeros(0, np.int64), *distinct]), return_counts=True)
    buckets = buckets[df >= 3]
    index = bucket_index(buckets)
    inside = lambda ds: np.bincount(index[np.concatenate([np.zeros(0, np.int64), *ds])],
                                    minlength=len(buckets) + 1)[1:]
    odds = np.log((inside(toxic) + 5) / (inside(clean) + 5) * (len(clean) + 5) / (len(toxic) + 5))
    E = rng.normal(0, 0.05, (len(buckets) + 1, dimensions))
    E[0], E[1:, 0] = 0, odds
    W = [rng.normal(0, 0.1, (w, dimensions, filters)) for w in WIDTHS]
    for f in W:
        f[:, 0, :] += 1 / len(f)
    size = filters * len(WIDTHS)
    bias, weights, offset = np.full(size, -0.5), np.full(size, 2 / size), -2.0
    ids = [index[d] for d in docs]
    learn = np.flatnonzero(~tune & np.array([len(d) > 0 for d in docs], bool))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for i in rng.permutation(learn):
            seq = np.append(ids[i], np.zeros(max(WIDTHS) - 1, np.int64))
            x, n = E[seq], len(ids[i])
            responses = [sum(x[j:n + j] @ part for j, part in enumerate(f)) for f in W]
            best = [r.argmax(0) for r in responses]
            hidden = np.maximum(np.concatenate([r.max(0) for r in responses]) + bias, 0)
            error = y[i] - 1 / (1 + np.exp(-np.clip(hidden @ weights + offset, -50, 50)))
            back = error * weights * (hidden > 0)
            weights += step * error * hidden / size
            offset += step * error
            bias += step * back
            for k, f in enumerate(W):
                part = back[k * filters:(k + 1) * filters]
                for j in range(len(f)):
                    at = seq[best[k] + j]
                    grown = step * (f[j] * part).T
                    f[j] += step * (E[at] * part[:, None]).T
                    np.add.at(E, at, grown)
            E[0] = 0
    names = sorted({lang for lang in langs if lang is not None})
    counts = np.array([letters[langs == lang].sum(0) for lang in names] or [np.zeros(256)]) + 1.0
    model = ToxicityModel(buckets, E.astype(np.float32), [f.astype(np.float32) for f in W], bias, weights,
                          float(offset), np.log(counts / counts.sum(1, keepdims=True)), np.zeros(len(counts)))
    sizes = np.array([len(d) for d in docs])
    logits = model.logits(np.concatenate([np.zeros(0, np.int64), *docs]).astype(np.uint64), np.append(0, np.cumsum(sizes)))
    shared = best_threshold(logits[tune], y[tune], 0.0)
    for k, lang in enumerate(names):
        own = tune & (langs == lang)
        model.thresholds[k] = best_threshold(logits[own], y[own], shared)
    if not names:
        model.thresholds[:] = shared
    model.tables = model.index = None  # workers make their own
    return model


def best_threshold(logits: np.ndarray, y: np.ndarray, otherwise: float) -> float:
    """The cut with the best F1 score, midway between its neighbours; ``otherwise`` with under 10 of a class."""
    if min((y == 1).sum(), (y == 0).sum()) < 10:
        return otherwise
    order = np.argsort(-logits)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    k = int(f1.argmax())
    return float((logits[order[k]] + logits[order[min(k + 1, len(y) - 1)]]) / 2)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 2500) -> ToxicityModel | None:
    """Fit on at most ``per_class`` labelled texts of each class; None if a class is missing."""
    marked = labels.select("doc_id", "toxic").join(docs.select("doc_id", "lang"), "doc_id")
    sample = texts.labelled_sample(docs, marked, "toxic", per_class, keep=["lang"])

    @F.arrow_udf("struct<words:array<int>,letters:array<int>>")
    def read(column: pa.Array) -> pa.Array:
        data, offsets = texts.utf8(column)
        hashes, _, words = texts.word_hashes(data, offsets)
        letters = letter_counts(data, offsets).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(words.astype(np.int32), (hashes & np.uint64(BUCKETS - 1)).astype(np.int32)),
             pa.ListArray.from_arrays(np.arange(len(column) + 1, dtype=np.int32) * 256, letters.ravel())],
            ["words", "letters"])

    rows = sample.select(read("text").alias("x"), "toxic", "lang").select("x.*", "toxic", "lang").toArrow()
    y = np.array(rows["toxic"].to_pylist(), float)
    if len(np.unique(y)) < 2:
        return None
    docs_words = [np.asarray(w.values, np.int64) for w in rows["words"]]
    letters = np.array(rows["letters"].to_pylist(), float)
    return fit(docs_words, y, letters, np.array(rows["lang"].to_pylist(), object))


def score_column(spark: SparkSession, model: ToxicityModel | None, text: str = "text") -> Column:
    """Toxicity score of a text column, from 0 to 1."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(shared.value.score(p) for p in texts.pieces(column))]))

    return score(F.col(text))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5).

    Rows whose CRC-32 of the id is divisible by 5 are held out of training.
    """
    docs, labels = texts.table(spark, root, "documents"), texts.table(spark, root, "labels")
    held_out = texts.fold("doc_id", 5, 0)
    model = train(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_column(spark, model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int")))
