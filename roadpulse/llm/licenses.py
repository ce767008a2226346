"""Licence notices in texts, found by comparing runs of word pairs with known passages.

A text is normalised as a whole (lower case, runs of letters and digits), so line
breaks, comment signs and the words around a notice don't matter.  For each known
passage, a run goes from one of its word pairs to another.  With c of the
passage's k distinct pairs in the run and g other pairs between them, the run's
Dice coefficient is 2c / (c + g + k).  Runs that reach the threshold compete: the
one with the most shared pairs, less those that only one side has, is kept, and
all that overlap it are left out.

Whole texts are skipped unless they hold one of a few words that cover so many of
each passage's pairs that too few are left without them.  Each text is judged
within its own row by DataFrame functions, so nothing is shuffled.

Nulls, empty texts and texts of one word have no pairs and match nothing.  Of
passages that fit equally well, the first licence by name wins.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from math import ceil
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import texts
from roadpulse.llm.notices import TEMPLATES

MATCH = 0.8

#: Words that much ordinary text holds, also within other words; no anchor if there is another choice.
COMMON = set("a all an and any are as at be by do each for free from has in is it its mit nc nd nor of on one or s sa so "
             "that the this to under v was with you 0 1 2 3 4".split())


def word_pairs(notice: str) -> list[str]:
    """Distinct pairs of neighbouring words of a known passage."""
    words = re.findall(r"[^\W_]+", notice.lower())
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def words(text: Column) -> Column:
    """Words of the whole text, each with its line (from 0)."""
    of = lambda line: F.filter(F.split(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, k: F.transform(
        of(line), lambda w: F.struct(w.alias("word"), k.alias("line")))))


def anchors(known: list[list[str]], match: float) -> list[str]:
    """Words of which every run that reaches the threshold with any passage holds at least one.

    A match shares at least match/(2-match) of a passage's pairs, so it can't
    avoid the words if the pairs without them are fewer than that.
    """
    chosen: list[str] = []
    spare = lambda pairs: sum(not set(p.split()) & set(chosen) for p in pairs) - ceil(len(pairs) * match / (2 - match) - 1e-9)
    while short := [pairs for pairs in known if pairs and spare(pairs) >= 0]:
        covers = Counter(w for pairs in short for p in pairs for w in set(p.split()) if w not in chosen)
        chosen.append(max(sorted(covers), key=lambda w: (w not in COMMON, covers[w] * len(w) ** 2)))
    return chosen


def once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.transform(F.array(value), use)[0]


def runs(hits: Column, passage: Column, match: float) -> Column:
    """For each place where a passage's pairs set in, the best run from there, if it reaches the threshold."""
    size = passage["size"]
    spare = F.floor(size * (2 / match - 2) + 1e-9).cast("int")  # more other pairs than this rule out a match
    least = F.ceil(size * match / (2 - match) - 1e-9)

    def judged(own: Column) -> Column:
        edge = lambda k, step: F.coalesce(F.get(own, k + step)["at"] != F.get(own, k)["at"] + step, F.lit(True))
        places = F.sequence(F.lit(0), F.size(own) - 1)
        # A run gains by every further pair of the passage, so it starts and ends where a stretch of them does.
        starts, ends = F.filter(places, lambda k: edge(k, -1)), F.filter(places, lambda k: edge(k, 1))

        def run(i: Column, j: Column) -> Column:
            first, last = F.get(own, i), F.get(own, j)
            other = last["at"] - first["at"] - (j - i)
            shared = F.size(F.array_distinct(F.transform(F.slice(own, i + 1, j - i + 1), lambda h: h["pair"])))
            shared = F.when((other <= spare) & (j - i + 1 >= least), shared).otherwise(0)
            return once(shared, lambda c: F.struct(
                (other + size - 2 * c).alias("cost"), (-2 * c / (c + other + size)).alias("dice"),
                passage["license"].alias("license"), first["at"].alias("start"), last["at"].alias("end"),
                first["line"].alias("line")))

        best = lambda i, k, ends: F.array_min(F.filter(
            F.transform(F.slice(ends, k + 1, spare + 1), lambda j: run(i, j)), lambda r: r["dice"] <= -match + 1e-12))
        return once(ends, lambda e: F.array_compact(F.transform(starts, lambda i, k: best(i, k, e))))

    own = F.filter(hits, lambda h: F.array_contains(passage["pairs"], h["pair"]))
    return once(own, lambda o: F.when(F.size(o) >= least, judged(o)))


def apart(found: Column) -> Column:
    """Runs from the best down, without those that overlap a better one."""
    overlap = lambda a, b: (a["start"] <= b["end"]) & (b["start"] <= a["end"])
    return F.aggregate(F.array_sort(found), F.filter(found, lambda r: F.lit(False)), lambda kept, r: F.when(
        F.exists(kept, lambda k: overlap(k, r)), kept).otherwise(F.concat(kept, F.array(r))))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, match: float = MATCH) -> DataFrame:
    """doc_id, line on which it starts (from 0), license and dice of every licence notice."""
    known = [(license, pairs) for license, notice in templates if (pairs := word_pairs(notice))]
    passages = F.array(*[F.struct(F.lit(license).alias("license"), F.lit(len(pairs)).alias("size"),
                                  F.array(*map(F.lit, pairs)).alias("pairs")) for license, pairs in known])
    all_pairs = sorted({p for _, pairs in known for p in pairs})
    chosen = anchors([pairs for _, pairs in known], match)
    mentions = F.exists(F.array(F.lower("text")), lambda t: reduce(or_, [F.contains(t, F.lit(w)) for w in chosen]))
    pair = lambda w, k: F.struct(k.alias("at"), w["line"].alias("line"),
                                 F.concat_ws(" ", w["word"], F.get(F.col("words"), k + 1)["word"]).alias("pair"))
    # Exploding a single value keeps it from being computed anew for every use.
    return (docs.where(mentions).select("doc_id", F.explode(F.array(words(F.col("text")))).alias("words"))
            .select("doc_id", F.explode(F.array(F.filter(F.transform("words", pair), lambda h: h["pair"].isin(all_pairs))))
                    .alias("hits"))
            .select("doc_id", F.explode(F.array(F.flatten(F.array_compact(
                F.transform(passages, lambda p: runs(F.col("hits"), p, match)))))).alias("found"))
            .select("doc_id", F.explode(apart(F.col("found"))).alias("run"))
            .select("doc_id", "run.line", "run.license", (-F.col("run.dice")).alias("dice")))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(texts.table(spark, root, "documents"))
