"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts, up to three bytes deep, with the
counts of what followed.  The cost of a byte is its code length in the deepest
context that was seen; a byte new to a context pays an escape and is coded in
the next shorter one, without the bytes that the longer context already rules
out.  The statistics are frozen after training, so a text's exact code length is a
sum of lookups.  A language stores every sequence and context that its texts hold,
and nothing for those that they don't.  The language with the shortest code wins.

Nulls, empty texts and texts without a letter are ``und`` with score 0; of
languages with equal code lengths the first by name wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts

DEPTH = 3
UNDETERMINED = "und"

#: Bytes as they are counted: no upper case, one digit, one white space. 0 stands before a text.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[ord("A"):ord("Z") + 1] += 32
FOLDED[ord("0"):ord("9") + 1] = ord("0")
FOLDED[:33] = 32


def codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text as one number, the byte itself lowest."""
    plain = FOLDED[data]
    starts, out = offsets[:-1][offsets[:-1] < offsets[1:]], plain.copy()
    for back in range(1, DEPTH + 1):
        shifted = np.zeros_like(plain)
        shifted[back:] = plain[:-back]
        for k in range(back):  # positions too near to the start of their text
            near = starts + k
            shifted[near[near < len(plain)]] = 0
        out |= shifted << np.uint32(8 * back)
    return out


def found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted table that holds at least one, and which of them are there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class ContextTree:
    """One language's contexts: every byte sequence that was seen has its cost, every context its escape.

    In a context with n bytes seen, d of them distinct, a byte seen c times has the
    probability c/(n+d).  The escape d/(n+d) is shared out among the bytes that are new
    to the context, as the next shorter context has them.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        single = np.bincount(grams & 255, counts, 256)
        seen = single > 0
        total = single.sum() + seen.sum()
        self.base = -np.log2(np.where(seen, single, seen.sum() / max((~seen).sum(), 1)) / total)
        self.levels: list[tuple] = []
        for depth in range(1, DEPTH + 1):
            keys, place = np.unique(grams & np.uint32(256 ** (depth + 1) - 1), return_inverse=True)
            n = np.bincount(place, counts)
            contexts, of = np.unique(keys >> np.uint32(8), return_inverse=True)
            distinct = np.bincount(of)
            total = np.bincount(of, n) + distinct
            known = np.bincount(of, np.exp2(-self.bits(keys)))  # what the shorter context gives to bytes seen here
            escape = -np.log2(distinct / total / np.maximum(1 - known, 1e-12))
            self.levels.append((keys, -np.log2(n / total[of]), contexts, escape))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Exact code length of each number's lowest byte after the others."""
        out, left = np.zeros(len(grams)), np.arange(len(grams))
        for depth in range(len(self.levels), 0, -1):
            keys, bits, contexts, escape = self.levels[depth - 1]
            now = grams[left] & np.uint32(256 ** (depth + 1) - 1)
            at, known = found(keys, now)
            out[left[known]] += bits[at[known]]
            left, now = left[~known], now[~known]
            at, known = found(contexts, now >> np.uint32(8))
            out[left[known]] += escape[at[known]]
        out[left] += self.base[grams[left] & 255]
        return out


@dataclass
class LanguageModel:
    languages: list[str]
    trees: list[ContextTree]

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        lengths = np.zeros((len(offsets) - 1, len(self.languages)))
        full = np.flatnonzero(offsets[1:] > offsets[:-1])
        if len(full):
            distinct, at = np.unique(codes(data, offsets), return_inverse=True)
            for k, tree in enumerate(self.trees):
                lengths[full, k] = np.add.reduceat(tree.bits(distinct)[at], offsets[full])
        return lengths

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language index (-1 if none was learned) and its share of the languages' probabilities."""
        if not self.languages:
            return np.full(len(column), -1), np.zeros(len(column))
        lengths = self.code_lengths(*texts.utf8(column))
        longer = lengths - lengths.min(1, keepdims=True)
        return lengths.argmin(1), 1 / np.exp2(-np.minimum(longer, 1000)).sum(1)


def train(docs: DataFrame, per_language: int = 2000) -> LanguageModel:
    """Count byte contexts in up to ``per_language`` whole texts of each value of ``lang``."""
    sample = texts.labelled_sample(docs, docs, "lang", per_language)

    def count(batches):
        for batch in batches:
            column, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                grams, n = np.unique(codes(*texts.utf8(column.filter(pa.array(langs == lang)))), return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()),
                                                  "gram": grams.astype(np.int64), "n": n.astype(np.int64)})

    rows = (sample.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    parts = [rows[rows["lang"] == lang] for lang in languages]
    return LanguageModel(languages, [ContextTree(r["gram"].to_numpy(np.uint32), r["n"].to_numpy(float)) for r in parts])


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """struct(lang_pred, score) of a text column.  The model grows with the contexts of the sampled texts only."""
    shared = spark.sparkContext.broadcast(model)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identify(column: pa.Array) -> pa.Array:
        parts = [shared.value.predict(part) for part in texts.pieces(column)]
        best = np.concatenate([b for b, _ in parts]) if parts else np.zeros(0, np.int64)
        score = np.concatenate([s for _, s in parts]) if parts else np.zeros(0)
        return pa.StructArray.from_arrays([names.take(pa.array(best % len(names))), pa.array(score)],
                                          ["lang_pred", "score"])

    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), identify(F.col(text))).otherwise(undetermined)


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score.

    Rows whose CRC-32 of the id leaves 2 modulo 4 are held out of training.
    """
    docs = texts.table(spark, root, "documents")
    held_out = texts.fold("doc_id", 4, 2)
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_column(spark, model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
