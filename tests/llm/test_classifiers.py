"""Language, quality and toxicity: held-out accuracy on texts made up for the test."""
import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import language, quality, texts, toxicity

SYLLABLES = {"aa": ["ta", "ko", "mi", "ru", "sen"], "bb": ["sch", "ein", "ung", "ver", "lich"], "cc": ["ção", "es", "que", "lh", "ou"]}
ODD = [None, "", " \n", "123 ...", "a", "😀😀", "日本語", "É", "x" * 200_000]


def word(rng, lang):
    return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up prose; junk is shouted or repeated, and "toxic" texts hold an invented insult."""
    rng = random.Random(6)
    rows = []
    for k in range(900):
        lang, junk, toxic = rng.choice(list(SYLLABLES)), rng.random() < 0.3, rng.random() < 0.3
        words = [word(rng, lang) for _ in range(rng.randint(20, 120))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["zorkface", "blimwit"])
        text = " ".join(words)
        if junk:
            text = text.upper() + "!!" if k % 2 else " ".join([words[0]] * 50 + words)
        rows.append((k, text, lang, int(not junk), int(toxic), 0.5))
    rows += [(1000 + k, t, None, None, None, None) for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int, toxic int, score double").cache()


def scored(corpus, column, label, held):
    got = corpus.where(held).select("doc_id", label, column.alias("found")).collect()
    return [(r[label], r.found) for r in got if r[label] is not None], {r.doc_id: r.found for r in got}


def test_language(spark, corpus):
    held = texts.fold("doc_id", 4, 2)
    model = language.train(corpus.where(~held))
    pairs, _ = scored(corpus, language.language_column(spark, model), "lang", held)
    assert np.mean([lang == found.lang_pred for lang, found in pairs]) > 0.98
    _, all_ = scored(corpus, language.language_column(spark, model), "lang", F.lit(True))
    assert [all_[1000 + k].lang_pred == "und" for k in range(len(ODD))] == [True] * 4 + [False, True, False, False, False]
    assert all(0 <= f.score <= 1 for f in all_.values())
    none = language.train(corpus.limit(0))
    assert {r[0].lang_pred for r in corpus.select(language.language_column(spark, none)).collect()} == {"und"}


def plain_code_length(training, text):
    """Bits of a text by a recursive coder over the folded bytes of the training texts."""
    fold = lambda t: [0] * 3 + [int(language.FOLDED[c]) for c in t.encode()]
    seen = {}
    for t in map(fold, training):
        for k in range(3, len(t)):
            for depth in range(4):
                seen.setdefault(tuple(t[k - depth:k]), Counter())[t[k]] += 1

    @cache
    def probability(context, byte):
        if context is None:
            return 1 / 256
        shorter = context[1:] if context else None
        counts = seen.get(context)
        if not counts:
            return probability(shorter, byte)
        total = counts.total() + len(counts)
        if byte in counts:
            return counts[byte] / total
        left = sum(probability(shorter, b) for b in range(256) if b not in counts)
        return len(counts) / total * probability(shorter, byte) / left

    t = fold(text)
    return -sum(math.log2(probability(tuple(t[k - 3:k]), t[k])) for k in range(3, len(t)))


def test_code_lengths_equal_a_plain_coder_in_any_script(spark):
    # Syllables strung together for the test.
    scripts = {"el": "αβ γδε ζη. ", "ru": "где жзи лмн, ", "ja": "かき くけこ さし。", "en": "ab cde Fg 12 ", "he": "אב גדה "}
    rng = random.Random(3)
    said = {lang: ["".join(rng.choices(letters, k=60)) for _ in range(4)] for lang, letters in scripts.items()}
    model = language.train(spark.createDataFrame([(k * 10 + i, t, lang) for k, (lang, own) in enumerate(said.items())
                                                  for i, t in enumerate(own)], "doc_id long, text string, lang string"))
    tests = [own[0][:30] for own in said.values()] + ["new: ζかж é", "", "a"]
    want = [[plain_code_length(said[lang], t) for lang in model.languages] for t in tests]
    np.testing.assert_allclose(model.code_lengths(*texts.utf8(pa.array(tests))), want, rtol=1e-9)


def test_quality(corpus):
    held = texts.fold("doc_id", 5, 0)
    model = quality.train(corpus, corpus.where(~held).select("doc_id", "quality"))
    pairs, _ = scored(corpus, quality.score_column(model), "quality", held)
    assert np.mean([(s >= quality.PASS_SCORE) == bool(y) for y, s in pairs]) > 0.95
    _, all_ = scored(corpus, quality.score_column(model), "quality", F.lit(True))
    assert len(all_) == 909 and all(0 <= s <= 1 for s in all_.values())
    assert quality.train(corpus, corpus.limit(0).select("doc_id", "quality")).score(np.zeros((1, 13))) == 0.5


def test_toxicity(spark, corpus):
    held = texts.fold("doc_id", 5, 0)
    model = toxicity.train(corpus, corpus.where(~held))  # labels may have columns of documents, like lang
    pairs, _ = scored(corpus, toxicity.score_column(spark, model), "toxic", held)
    assert np.mean([(s >= toxicity.TOXIC_SCORE) == bool(y) for y, s in pairs]) > 0.95
    _, all_ = scored(corpus, toxicity.score_column(spark, model), "toxic", F.lit(True))
    assert len(all_) == 909 and all(0 <= s <= 1 for s in all_.values())
    assert toxicity.train(corpus, corpus.limit(0).select("doc_id", "toxic")) is None


def test_words_do_not_cross_texts():
    data, offsets = texts.utf8(pa.array(["ab", "cd ef", None, "", "É1g"]))
    hashes, lengths, words = texts.word_hashes(data, offsets)
    assert words.tolist() == [0, 1, 3, 3, 3, 5] and lengths.tolist() == [2, 2, 2, 2, 1]
    assert hashes[0] == texts.word_hashes(*texts.utf8(pa.array(["AB"])))[0][0]


def test_samples_are_bounded_in_each_class(spark, corpus):
    labels = corpus.select("doc_id", "lang")
    sample = texts.labelled_sample(corpus, labels, "lang", 50)
    assert {r.lang: r["count"] for r in sample.groupBy("lang").count().collect()} == dict.fromkeys(SYLLABLES, 50)
    again = texts.labelled_sample(corpus.repartition(9), labels.repartition(3), "lang", 50)
    assert sample.exceptAll(again).count() == 0
    assert texts.labelled_sample(corpus, labels, "lang", 10_000).count() == 900
