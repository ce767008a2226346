"""Quality rules: fixed limits on shape and repetition, then a likelihood ratio of hashed n-grams.

Texts are cut into runs of letters and digits and runs of other signs.  Single
runs and pairs of neighbours are hashed into a fixed number of bins.  Two
multinomials over the bins, one of trusted documents (a sample of at most
``TRUSTED``) and one of the whole raw corpus, give every bin a log-likelihood ratio; a document's score is the mean
over its n-grams.  A document is kept if it passes the fixed limits and its score
reaches ``LEAST_SCORE``, the same for every document.

All of it runs as DataFrame functions.  N-grams are added up map-side, into at
most ``BINS`` rows for the model and into one row per document for the scores.

Null texts count as empty; like all texts under 50 words they fail the fixed
limits, and texts without n-grams score 0.  Without trusted documents every
ratio is 0.  Rows that share a doc_id are judged one by one.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts

BINS = 1 << 14
LEAST_SCORE = -0.5
SPACE = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 50
TRUSTED = 20_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def single(value: Column, name: str) -> Column:
    """``value`` as a column of its own: a generator keeps it from being computed anew for every use."""
    return F.explode(F.array(value)).alias(name)


def size(items) -> Column:
    return F.size(items).cast("long")


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Replace ``words`` by n_repeat_words: how many lie in a run of three words that the text holds twice or more."""
    others = [c for c in rows.columns if c != "words"]
    item = lambda name, k: F.get(F.col(name), k)
    runs = F.transform(F.slice("words", 3, F.greatest(F.size("words") - 2, F.lit(0))),
                       lambda w, k: F.xxhash64(item("words", k), item("words", k + 1), w))
    # Most texts repeat no run, which takes no sorting to see.
    some = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = F.sort_array(F.transform("runs", lambda r, k: F.struct(r.alias("run"), k.alias("at"))))
    beside = lambda r, k, step: F.coalesce(item("ordered", k + step)["run"] == r["run"], F.lit(False))
    again = F.filter("ordered", lambda r, k: beside(r, k, -1) | beside(r, k, 1))
    # From its first word on, a run covers three words or those up to the next run.
    covers = F.transform("places", lambda p, k: F.least(F.coalesce(item("places", k + 1) - p, F.lit(3)), F.lit(3)))
    return (rows.select(*others, single(runs, "runs"))
            .select(*others, single(F.when(some, ordered).otherwise(F.array().cast("array<struct<run:bigint,at:int>>")), "ordered"))
            .select(*others, single(F.sort_array(F.transform(again, lambda r: r["at"])), "places"))
            .select(*others, F.aggregate(covers, F.lit(0), lambda total, n: total + n).cast("long").alias("n_repeat_words")))


def repeated_lines(text: str) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return F.transform(F.array(lines), lambda all_: size(all_) - size(F.array_distinct(all_)))[0]


def n_grams(rows: DataFrame) -> DataFrame:
    """One row per run of letters or other signs in ``text``: its own bin and that with the next run (null at the end).

    The other columns stay.  A text without any gives one row of nulls.
    """
    others = [c for c in rows.columns if c != "text"]
    runs = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    bin_of = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(BINS)).cast("int")
    return (rows.select(*others, single(runs, "_runs"))
            .select(*others, F.explode_outer(F.arrays_zip(F.col("_runs").alias("a"), F.slice("_runs", 2, 2 ** 31 - 1).alias("b")))
                    .alias("_pair"))
            .select(*others, F.when(F.col("_pair.a").isNotNull(), bin_of("_pair.a")).alias("one"),
                    F.when(F.col("_pair.b").isNotNull(), bin_of("_pair.a", "_pair.b")).alias("two")))


def bin_counts(docs: DataFrame) -> dict[int, int]:
    """How many n-grams of all texts fall into each bin; bins without any are left out."""
    return {r.bin: r["count"] for r in n_grams(docs.select("text")).select(F.explode(F.array("one", "two")).alias("bin"))
            .where("bin is not null").groupBy("bin").count().collect()}


def ratios(docs: DataFrame, trusted: DataFrame, smoothing: float = 1.0) -> list[float]:
    """Log-likelihood ratio of every bin, texts of ``trusted`` to those of the raw corpus ``docs``."""
    target, raw = bin_counts(trusted), bin_counts(docs)
    if not target:
        return [0.0] * BINS
    scale = log((sum(raw.values()) + smoothing * BINS) / (sum(target.values()) + smoothing * BINS))
    return [log((target.get(b, 0) + smoothing) / (raw.get(b, 0) + smoothing)) + scale for b in range(BINS)]


def judge(docs: DataFrame, ratio: list[float], least_score: float = LEAST_SCORE) -> DataFrame:
    """doc_id, the fixed limits' counts, base_failed, kept and score of every document."""
    words = F.filter(F.split("text", SPACE), lambda w: w != "")
    counted = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .select("doc_id", "text", single(words, "words"))
               .select("text", F.monotonically_increasing_id().alias("row"), "doc_id", size("words").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       repeated_lines("text").alias("n_dup_lines"), "words"))
    table = F.split(F.lit(",".join(map(repr, ratio))), ",").cast("array<double>")  # one constant of the plan
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    total, n = F.sum(F.get(table, F.col("one")) + F.coalesce(F.get(table, F.col("two")), F.lit(0.0))), F.count("one") + F.count("two")
    # Single numbers, as a struct would turn the hash aggregation into a sort of all n-grams.
    return (n_grams(with_repeated_words(counted)).groupBy("row").agg(*(F.any_value(c).alias(c) for c in ["doc_id", *COUNTS]),
                                                F.when(n > 0, total / n).otherwise(0.0).alias("score"))
            .withColumn("base_failed", failed)
            .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("score") >= least_score)).alias("kept"), "score"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents against at most ``TRUSTED`` of those labelled as good."""
    docs, labels = texts.table(spark, root, "documents"), texts.table(spark, root, "labels")
    return judge(docs, ratios(docs, texts.labelled_sample(docs, labels.where("quality = 1"), "quality", TRUSTED)))
