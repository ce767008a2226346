"""Mixing: budgets by hand, prefixes against sorting each source."""
import random
from collections import defaultdict

import pytest

from roadpulse.llm import mixing
from roadpulse.llm.mixing import Mix


def test_siblings_take_a_shortage_before_other_branches():
    tokens = {("web", "en", "a"): 10, ("web", "en", "b"): 1000, ("web", "de", "c"): 1000, ("books", "en", "d"): 1000}
    got = mixing.budgets(tokens, Mix(share=400 / 3010, epochs=1))
    assert got[("web", "en", "a")] == 10
    assert got[("web", "en", "b")] == pytest.approx(90)
    assert got[("web", "de", "c")] == pytest.approx(100) and got[("books", "en", "d")] == pytest.approx(200)


def test_ancestors_take_what_siblings_cannot():
    tokens = {("web", "en", "a"): 10, ("web", "en", "b"): 10, ("web", "de", "c"): 1000, ("books", "en", "d"): 1000}
    got = mixing.budgets(tokens, Mix(weights={("books",): 0.0}, share=400 / 2020, epochs=2))
    assert got == pytest.approx({("web", "en", "a"): 20, ("web", "en", "b"): 20, ("web", "de", "c"): 360, ("books", "en", "d"): 0})


def test_prefixes_fill_the_budgets(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(["w"] * rng.randint(0, 30)), rng.choice(["en", "de", None]), rng.choice(["x", "x", "x", "y"]), 0)
            for k in range(3000)] + [(3000, None, "en", "x", 0), (3000, "a b", "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies int")
    mix = Mix(domains={"y": "books"}, weights={("books",): 3.0}, epochs=3)
    held, taken, largest = defaultdict(int), defaultdict(int), 30
    for r in mixing.copies(docs, mix).collect():
        leaf, n = (r._mix.domain, r.lang or "", r.source), len((r.text or "").split())
        held[leaf] += n
        taken[leaf] += n * r._mix.copies
        assert 0 <= r._mix.copies <= 3
    for leaf, budget in mixing.budgets(held, mix).items():
        assert budget - largest <= taken[leaf] <= budget + 1e-6, leaf
    out = mixing.mixed(docs, mix)
    assert out.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in out.collect()) == sum(taken.values())
    again = mixing.mixed(docs.repartition(7), mix)
    assert again.exceptAll(out).count() == out.exceptAll(again).count() == 0


def test_every_document_is_taken_once_where_weights_equal_sizes(spark):
    sizes = {"a": 10, "b": 70, "c": 30}
    rows = [(k, "one two three", "en", source) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mix = Mix(weights={("web", "en", source): n / 110 for source, n in sizes.items()})
    assert [r._mix.copies for r in mixing.copies(docs, mix).collect()] == [1] * 110


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert mixing.mixed(empty).count() == 0
