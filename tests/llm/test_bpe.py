"""Encoding and decoding against the tokenizers library itself."""
import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadpulse.llm import bpe


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.default_vocabulary())


def odd_texts():
    rng = random.Random(5)
    letters = "aaabcdeeeinorstthhe'"
    long = ["".join(rng.choice(letters) for _ in range(n)) for n in (5000, 12345)]
    return [None, "", " ", "Hello, World's end.\n\tDon't!", "é É ÀÉ 日本語 😀😀 don'ts 3.14", "a b c \x1c d",
            "x" * 9000, "'" * 5001 + "s", "é" * 5000, "😀" * 3000, "ab" * 4000 + "<|endoftext|>" + "the" * 3000,
            "<|startoftext|>a <|endoftext|>", "Up<|ENDOFTEXT|>, <|EndOfText|> Down<|endoftext|>.",
            "…!?" * 2000, "İI ΣΑΣ ǅ", *long, *long]


def test_ids_and_text_equal_the_library(spark, library):
    rows = [(k, t, "x") for k, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = {r.doc_id: r for r in bpe.decode_documents(
        bpe.encode_documents(docs, bpe.default_vocabulary()), bpe.default_vocabulary()).collect()}
    assert len(got) == len(rows)
    for k, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[k].ids == ids, k
        assert got[k].decoded == library.decode(ids, skip_special_tokens=False), k


def test_tree_with_tiny_leaves_equals_encoding_at_once(library):
    rng = random.Random(3)
    for leaf in (7, 50, 333):
        tree = bpe.TreeEncoder(library, leaf)
        for alphabet in ("ab", "thequickbrown", "a'st.!", "éüa日", "aA"):
            text = "".join(rng.choice(alphabet) for _ in range(1500))
            assert tree.encode(text) == library.encode(text, add_special_tokens=False).ids, (leaf, alphabet)


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "One two, three.")], "doc_id long, text string")
    row = bpe.round_trip(docs, bpe.default_vocabulary()).first()
    ids = library.encode("One two, three.", add_special_tokens=False).ids
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert bpe.round_trip(docs.limit(0), bpe.default_vocabulary()).count() == 0


def test_texts_are_encoded_and_decoded_a_slice_at_a_time(spark, library):
    rows = [(k, t) for k, t in enumerate(odd_texts() * 3)]
    got = {r.doc_id: r for r in bpe.encode_and_check(
        spark.createDataFrame(rows, "doc_id long, text string"), bpe.default_vocabulary()).collect()}
    assert len(got) == len(rows)
    for k, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[k].ids, got[k].decoded) == (ids, library.decode(ids, skip_special_tokens=False)), k
    plan = bpe.round_trip(spark.createDataFrame(rows, "doc_id long, text string"), bpe.default_vocabulary())._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "ArrowEvalPython" not in plan


def test_words_are_encoded_once_whatever_marks_follow(library):
    encoder = bpe.WordEncoder(bpe.default_vocabulary())
    texts = ["Größe größe!! GRÖSSE### größe,%%% don't. it's", "größe", None, " \t", "!größe$ a.b'll:", "ß"]
    ids, sizes = encoder.encode(pa.array(texts))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == sum(want, [])
    assert {w for w in encoder.number if w.startswith("größe".encode())} == {"größe".encode()}


def test_letters_with_combining_marks_keep_their_case(library):
    texts = ["H̱ ẖ J̌ T̈a W̊", "Ét Ẹ́ ̱", "H", "̱H×Þ÷"]
    ids, _ = bpe.WordEncoder(bpe.default_vocabulary()).encode(pa.array(texts))
    assert ids.tolist() == sum((library.encode(t, add_special_tokens=False).ids for t in texts), [])
