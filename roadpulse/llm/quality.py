"""Text quality as a generalised additive model with pairwise interactions.

Each text becomes a dozen shape features (shares of character classes, word
lengths, repetition).  Training boosts shallow trees on one feature at a time,
in cycles, so that the trees of a feature add up to one lookup table over its
bins; tables over pairs of features then take what the single ones left.  A
score is a sum of table entries, so anyone can read why a text was marked down.

Nulls and empty texts have the features of an empty text and are scored like
any other.  Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts

FEATURES = ["log_words", "lower", "upper", "digit", "space", "stop", "symbol", "non_ascii",
            "word_length", "distinct_words", "top_word", "distinct_pairs", "newline"]
PASS_SCORE = 0.3

_CLASS = np.full(256, 5, np.int64)  # symbols
_CLASS[ord("a"):ord("z") + 1] = 0
_CLASS[ord("A"):ord("Z") + 1] = 1
_CLASS[ord("0"):ord("9") + 1] = 2
_CLASS[[9, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = 4
_CLASS[0x80:] = 6
_CLASS[10] = 7


def features(column: pa.Array) -> np.ndarray:
    """The features of each whole text, one row each."""
    data, offsets = texts.utf8(column)
    n = len(column)
    hashes, lengths, words = texts.word_hashes(data, offsets)
    size, count = np.diff(offsets), np.diff(words)
    of = np.repeat(np.arange(n), size)
    shares = np.bincount(of * 8 + _CLASS[data], minlength=n * 8).reshape(n, 8) / np.maximum(size, 1)[:, None]
    of = np.repeat(np.arange(n, dtype=np.uint64), count)
    top = np.uint64(40)
    distinct, most = runs((of << top) | (hashes >> np.uint64(24)), count)
    after = np.append(hashes[1:], hashes[:1])
    pairs, _ = runs((of << top) | ((hashes * np.uint64(31) + after) >> np.uint64(24)), count)
    total = np.append(0, np.cumsum(lengths))
    mean = (total[words[1:]] - total[words[:-1]]) / np.maximum(count, 1)
    per_word = 1 / np.maximum(count, 1)
    return np.column_stack([np.log1p(count), shares[:, :7], mean, distinct * per_word, most * per_word,
                            pairs * per_word, shares[:, 7]])


def runs(keys: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the most frequent key's count in each text; keys start with the text's number."""
    distinct, most = np.zeros(len(count)), np.zeros(len(count))
    if len(keys):
        keys = np.sort(keys)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        owner = (keys[first] >> np.uint64(40)).astype(np.int64)
        length = np.diff(np.append(first, len(keys)))
        distinct = np.bincount(owner, minlength=len(count)).astype(float)
        np.maximum.at(most, owner, length)
    return distinct, most


@dataclass
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1: lookups of every feature's bin, summed."""
        bins = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.edges)]
        total = np.full(len(x), self.base)
        for k, b in enumerate(bins):
            total += self.tables[k][b]
        for (i, j), t in zip(self.pairs, self.pair_tables):
            total += t[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def shallow_tree(g: np.ndarray, h: np.ndarray, depth: int, ridge: float = 1.0) -> np.ndarray:
    """Step values per bin of the best tree of ``depth`` levels on histograms of gradients and weights."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = left_g ** 2 / (left_h + ridge) + (g.sum() - left_g) ** 2 / (h.sum() - left_h + ridge)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g.sum() ** 2 / (h.sum() + ridge) + 1e-9:
            return np.concatenate([shallow_tree(g[:cut], h[:cut], depth - 1, ridge),
                                   shallow_tree(g[cut:], h[cut:], depth - 1, ridge)])
    return np.full(len(g), g.sum() / (h.sum() + ridge))


def quadrants(g: np.ndarray, h: np.ndarray, ridge: float = 1.0) -> tuple[float, np.ndarray]:
    """Gain and values of the best split of a two-feature grid into four rectangles."""
    cg, ch = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)
    corner = lambda c: (c[:-1, :-1], c[:-1, -1:] - c[:-1, :-1], c[-1:, :-1] - c[:-1, :-1],
                        c[-1, -1] - c[:-1, -1:] - c[-1:, :-1] + c[:-1, :-1])
    parts = [(a, b) for a, b in zip(corner(cg), corner(ch))]
    gain = sum(a ** 2 / (b + ridge) for a, b in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [a[i, j] / (b[i, j] + ridge) for a, b in parts]
    table = np.empty(g.shape)
    table[:i + 1, :j + 1], table[:i + 1, j + 1:], table[i + 1:, :j + 1], table[i + 1:, j + 1:] = values
    return float(gain[i, j]), table


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, cycles: int = 60, rate: float = 0.2,
        interactions: int = 6) -> AdditiveModel:
    """Boost every feature in turn, ``cycles`` times, then the strongest pairs of features."""
    if len(np.unique(y)) < 2:
        constant = 0.0 if not len(y) else 6.0 * (2 * float(y[0]) - 1)
        return AdditiveModel(constant, [np.zeros(0)] * x.shape[1], np.zeros((x.shape[1], bins)))
    edges = [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]
    at = np.array([np.searchsorted(e, column, "right") for e, column in zip(edges, x.T)])
    mean = y.mean()
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, np.zeros((x.shape[1], bins)))
    total = np.full(len(y), model.base)

    def gradients():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(cycles):
        for k, b in enumerate(at):
            g, h = gradients()
            step = rate * shallow_tree(np.bincount(b, g, bins), np.bincount(b, h, bins), 2)
            model.tables[k] += step
            total += step[b]
    grid = lambda i, j, v: np.bincount(at[i] * bins + at[j], v, bins * bins).reshape(bins, bins)
    g, h = gradients()
    gains = {(i, j): quadrants(grid(i, j, g), grid(i, j, h))[0] for i, j in combinations(range(len(at)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:interactions]
    model.pair_tables = [np.zeros((bins, bins)) for _ in model.pairs]
    for _ in range(cycles // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            g, h = gradients()
            step = rate * quadrants(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total += step[at[i], at[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> AdditiveModel:
    """Fit on at most ``per_class`` labelled texts of each quality class."""
    sample = texts.labelled_sample(docs, labels, "quality", per_class)
    rows = sample.select(feature_column().alias("x"), "quality").toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(FEATURES))
    return fit(x, rows["quality"].to_numpy(float))


def feature_column(text: str = "text") -> Column:
    """The features of a text column as an array."""
    @F.arrow_udf("array<double>")
    def measure(column: pa.Array) -> pa.Array:
        x = np.concatenate([np.zeros((0, len(FEATURES))), *map(features, texts.pieces(column))])
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(FEATURES), x.ravel())

    return measure(F.col(text))


def score_column(model: AdditiveModel, text: str = "text") -> Column:
    """Quality score of a text column, from 0 to 1."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.score(features(p)) for p in texts.pieces(column))]))

    return score(F.col(text))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3).

    Rows whose CRC-32 of the id is divisible by 5 are held out of training.
    """
    docs, labels = texts.table(spark, root, "documents"), texts.table(spark, root, "labels")
    held_out = texts.fold("doc_id", 5, 0)
    model = train(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score_column(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int")))
