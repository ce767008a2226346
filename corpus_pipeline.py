"""From raw documents to training ids: five stages, each written before the next reads it.

Language identification drops texts in no language, the quality model drops
junk, near-duplicates shrink to one document each, sources are mixed to their
target weights, and what remains is encoded.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, language, mixing, quality, simhash, texts
from roadpulse.llm.components import saved


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages learned from ``lang``."""
    found = language.language_column(spark, language.train(docs))
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, trained on the labelled ones, lets pass."""
    model = quality.train(docs, texts.table(spark, sf_dir, "labels"))
    return docs.where(quality.score_column(model) >= quality.PASS_SCORE)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates; one without an id only if none has one.

    Ids may be missing or repeated, so two hashes of the whole row tell documents
    apart.  They also decide between documents of a group that share an id.
    """
    row = [*docs.columns, *(F.col(name).isNull() for name in docs.columns)]
    keys = {"_a": F.xxhash64(*row), "_b": F.xxhash64(F.lit(1), *row)}
    keyed = docs.withColumns(keys)
    first = simhash.representatives(keyed, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *keys))
    kept = first.select(*(f"first.{key}" for key in keys))
    return keyed.join(kept, [*keys], "left_semi").dropDuplicates([*keys]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the corpus mix takes them."""
    return mixing.mixed(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training ids of every document, checked by decoding: doc_id, n_tokens and digests of ids and text."""
    return bpe.round_trip(docs, bpe.default_vocabulary())


STAGES = [("language", in_a_language), ("quality", good_quality), ("near_duplicates", without_near_duplicates),
          ("mix", mixed_sources), ("encode", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = texts.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
