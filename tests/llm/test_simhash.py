"""SimHash groups against all-pairs comparison."""
import random

import pytest
import xxhash

from roadpulse.llm import simhash
from roadpulse.llm.components import components


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def plain_groups(prints, distance=2):
    root = {k: k for k in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= distance:
                low, high = sorted((root[a], root[b]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("crowded", [1, 64])
def test_groups_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(300)]
    texts = [None, "", " \n", "one", "One two", "one two", "É one two"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        texts.append(" ".join(base))
        for _ in range(6):  # near copies: a few words exchanged
            copy = list(base)
            for _ in range(rng.randint(1, 3)):
                copy[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(k + 10, t, "0") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: plain_fingerprint(t) for k, t, _ in rows}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{v:016x}" for k, v in prints.items()}
    assert {k: r.component_id for k, r in got.items()} == plain_groups(prints)
    assert len(set(plain_groups(prints).values())) < len(set(prints.values()))


def test_every_pair_within_two_bits_meets(spark, monkeypatch):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(40)] + [0, (1 << 64) - 1]
    values = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in base for _ in range(10)} | set(base)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    for crowded in (2, 1000):
        monkeypatch.setattr(simhash, "CROWDED", crowded)
        found = components(simhash.links(spark.createDataFrame(signed, "bits long"))).collect()
        want = plain_groups({v[0]: v[0] & (1 << 64) - 1 for v in signed})
        assert {r.node: r.root for r in found} == {k: r for k, r in want.items() if list(want.values()).count(r) > 1}


def test_components_of_a_chain_and_of_nothing(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(7, 7), (100, 90), (None, 3)], "a long, b long")
    assert {r.node: r.root for r in components(chain).collect()} == {**dict.fromkeys(range(51), 0), 90: 90, 100: 90}
    assert components(chain.limit(0)).count() == 0
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
