"""Encoding and decoding with a byte-pair vocabulary, as the tokenizers library does.

Texts are cut at white space, which the vocabulary drops, and every distinct
word is encoded once per worker.  A long text without white space is encoded as
a tree: its pieces are encoded side by side, then joined two by two.  At each
join a window around the cut is encoded again and grown until it agrees, token
by token, with both sides; then the tokens before, inside and after the window
fit together to what encoding the whole at once would give.

Null and empty texts have no ids.  Decoding gives what the library's ``decode``
gives with special tokens kept: ids joined without white space are not restored.
"""

from __future__ import annotations

import os
import re
import string
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from roadpulse.llm import texts

VOCABULARY = "word_bpe_49k.json"
LEAF = 1024  # characters that are encoded at once
SYNC = 3  # consecutive tokens that must agree


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TreeEncoder:
    """Encodes one long piece of text by halves."""

    def __init__(self, tokenizer: Tokenizer, leaf: int = LEAF):
        self.tokenizer, self.leaf = tokenizer, leaf

    def encode(self, text: str) -> list[int]:
        starts = range(0, max(len(text), 1), self.leaf)
        parts = [(a, min(a + self.leaf, len(text))) for a in starts]
        found = self._tokens([text[a:b] for a, b in parts], [a for a, _ in parts])
        nodes = [(a, b, tokens) for (a, b), tokens in zip(parts, found)]
        while len(nodes) > 1:
            pairs = list(zip(nodes[::2], nodes[1::2]))
            rest = nodes[len(pairs) * 2:]
            nodes = [(left[0], right[1], tokens)
                     for (left, right), tokens in zip(pairs, self._join(text, pairs))] + rest
        return [token[0] for token in nodes[0][2]]

    def _tokens(self, pieces: list[str], starts: list[int]) -> list[list[tuple[int, int, int]]]:
        """(id, begin, end) of every token, by place in the whole text."""
        return [[(i, a + at, b + at) for i, (a, b) in zip(e.ids, e.offsets)]
                for e, at in zip(self.tokenizer.encode_batch(pieces, add_special_tokens=False), starts)]

    def _join(self, text: str, pairs: list) -> list:
        joined, open_, width = [None] * len(pairs), list(range(len(pairs))), 64
        while open_:
            spans = [(max(pairs[k][0][0], pairs[k][0][1] - width), min(pairs[k][1][1], pairs[k][0][1] + width))
                     for k in open_]
            windows = self._tokens([text[a:b] for a, b in spans], [a for a, _ in spans])
            left_over = []
            for k, (a, b), window in zip(open_, spans, windows):
                (first, cut, left), (_, last, right) = pairs[k]
                before = (0, 0) if a == first else agreement(left, window, a, cut)
                after = (len(right), len(window)) if b == last else agreement(right, window, cut, b)
                if before and after and before[1] <= after[1]:
                    joined[k] = left[:before[0]] + window[before[1]:after[1]] + right[after[0]:]
                else:
                    left_over.append(k)
            open_, width = left_over, width * 2
        return joined


def agreement(side: list, window: list, begin: int, end: int) -> tuple[int, int] | None:
    """Places in both token lists, between two positions, from which SYNC tokens are the same."""
    place = {token: k for k, token in enumerate(side) if begin <= token[1] and token[2] <= end}
    # Tokens that are parts of one character share its position and can't be told apart.
    whole = lambda k: (window[k][1] < window[k][2] and (k == 0 or window[k - 1][2] <= window[k][1])
                       and (k + 1 == len(window) or window[k][2] <= window[k + 1][1]))
    same = [(place[window[k]], k) for k in range(len(window) - SYNC + 1) if window[k] in place
            and all(whole(k + j) and place.get(window[k + j]) == place[window[k]] + j for j in range(SYNC))]
    if not same:
        return None
    at = same[len(same) // 2]
    return at[0] + 1, at[1] + 1


#: Lower-case words of Latin letters in UTF-8: a to z, ß to ÿ without the division sign.
LATIN_WORD = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")
#: After a letter these begin a piece of their own; an apostrophe may go with the letters behind it.
STOPS = string.punctuation.replace("'", "")


def _among(*spans: tuple[int, int], without: int | None = None) -> np.ndarray:
    """For every byte whether it lies in one of the spans."""
    table = np.zeros(256, bool)
    for first, last in spans:
        table[first:last + 1] = True
    if without is not None:
        table[without] = False
    return table


SPACE = _among((9, 13), (32, 32))
CAPITAL, SMALL = _among((ord("A"), ord("Z"))), _among((ord("a"), ord("z")))
#: Second bytes of À to Þ and of ß to ÿ; the first one is always 0xC3.
ACCENTED_CAPITAL, ACCENTED_SMALL = _among((0x80, 0x9E), without=0x97), _among((0x9F, 0xBF), without=0xB7)


def _letters(data: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Where letters of one byte, or of 0xC3 and a second byte, end."""
    found = one[data]
    found[1:] |= (data[:-1] == 0xC3) & two[data[1:]]
    return found


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with Latin letters in lower case, but for those with a combining mark, which may fit one case only."""
    capital = _letters(data, CAPITAL, ACCENTED_CAPITAL)
    capital[:-1] &= (data[1:] & 0xFE) != 0xCC  # U+0300 to U+036F and a few more
    return data + (capital.view(np.uint8) << 5)


def cut_words(data: np.ndarray, offsets: np.ndarray, stops: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words of texts that lie end to end, and the n+1 offsets of the texts in them.

    Words end at white space, at the end of a text, and between a small Latin letter and one of the ``stops``.
    """
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (_letters(data, SMALL, ACCENTED_SMALL)[:-1] & stops[data[1:]])
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    ends = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    return words, np.searchsorted(starts, offsets)


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the others from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in own]
    return {b: 256 + k for k, b in enumerate(others)}


class WordEncoder:
    """Encodes columns of texts; remembers up to about ``cached`` distinct words."""

    def __init__(self, path: str, cached: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        one = lambda s: self.tokenizer.encode(s, add_special_tokens=False).ids
        if one("One two.") != one("one") + one("two") + one("."):
            raise ValueError("the vocabulary keeps white space or capitals; texts can't be cut into words")
        self.marks = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stops = np.zeros(256, bool)
        self.stops[[ord(m) for m in STOPS if one(f"one{m}{m}") == one("one") + one(m + m)]] = True
        self.letters = byte_letters()
        self.plain = all(one(w) == self._word(w.encode()) for w in ("wonder", "größe", "señoría", "ÿà"))
        self.tree, self.cached = TreeEncoder(self.tokenizer), cached
        self.forget()

    def forget(self):
        self.number, self.used = {}, 0
        self.start, self.size = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self.ids = np.zeros(1 << 18, np.int32)

    def _word(self, word: bytes) -> list[int]:
        """Ids of a lower-case word of Latin letters, straight from the vocabulary's merges."""
        spelled = word.decode("latin-1") if word.isascii() else word.decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def learn(self, words: list[bytes]) -> None:
        """Encode words that are new and remember their ids."""
        plain = [w for w in words if self.plain and len(w) <= LEAF and LATIN_WORD.fullmatch(w)]
        ids = list(map(self._word, plain))
        rest = set(words).difference(plain)
        long = [w for w in rest if len(w) > 4 * LEAF]
        others = list(rest.difference(long))
        ids += [self.tree.encode(w.decode()) for w in long]
        ids += [e.ids for e in self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)]
        n = len(self.number)
        size = np.fromiter(map(len, ids), np.int32, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum()))
        while n + len(ids) > len(self.start):
            self.start, self.size = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size))
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.start[n:n + len(ids)] = self.used + np.cumsum(size) - size
        self.size[n:n + len(ids)] = size
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.number.update(zip(chain(plain, long, others), range(n, n + len(ids))))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has."""
        if len(self.number) > self.cached:
            self.forget()
        data, offsets = texts.utf8(column)
        lowered = lower_case(data)
        raw = lowered.tobytes()
        if any(mark in raw for mark in self.marks):  # special tokens count whole and in their own spelling only
            words, at = cut_words(data, offsets, np.zeros(256, bool))
        else:
            words, at = cut_words(lowered, offsets, self.stops)
        found = words.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        number = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int32, len(distinct))
        new = np.flatnonzero(number < 0).tolist()
        if new:
            self.learn([distinct[k] for k in new])
            number[new] = [self.number[distinct[k]] for k in new]
        number = number[found.indices.to_numpy()]
        size = self.size[number]
        ends = np.append(0, np.cumsum(size))
        place = np.repeat(self.start[number] - ends[:-1], size)
        place += np.arange(len(place))
        return self.ids[place], np.diff(ends[at])


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder of a vocabulary, with the words it has met."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def ids_of(path: str, column: pa.Array) -> pa.Array:
    """Ids of every text of an Arrow column."""
    found = [encoder(path).encode(part) for part in texts.pieces(column)]
    ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in found)])
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(size for _, size in found)]))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))


@cache
def token_strings(path: str) -> pa.Array:
    """The string of every token, by id."""
    tokenizer = encoder(path).tokenizer
    return pa.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], pa.string())


def text_of(path: str, column: pa.Array) -> pa.Array:
    """The text that the ids of every row of an Arrow column stand for."""
    tokenizer = encoder(path).tokenizer
    if tokenizer.decoder is not None:
        return pa.array(tokenizer.decode_batch(column.to_pylist(), skip_special_tokens=False), pa.string())
    # Without a decoder the library joins the tokens' strings with blanks.
    at = column.offsets.to_numpy().astype(np.int64)
    parts, start = [], 0
    while start < len(column):  # about a million ids at a time, one text at least
        end = max(start + 1, int(np.searchsorted(at, at[start] + (1 << 20), "right")) - 1)
        words = token_strings(path).take(column.values.slice(at[start], at[end] - at[start]))
        lists = pa.ListArray.from_arrays(pa.array(at[start:end + 1] - at[start], pa.int32()), words)
        parts.append(pc.binary_join(lists, " "))
        start = end
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def encode_column(path: str, text: str = "text") -> Column:
    """Ids of a text column as array<int>."""
    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return ids_of(path, column)

    return encode(F.col(text))


def decode_column(path: str, ids: str = "ids") -> Column:
    """Text of an id column."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return text_of(path, column)

    return decode(F.col(ids))


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ids of every document."""
    return docs.select("doc_id", encode_column(path).alias("ids"))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """The encoded rows with the text that their ids stand for."""
    return encoded.withColumn("decoded", decode_column(path))


def encode_and_check(docs: DataFrame, path: str) -> DataFrame:
    """doc_id, ids and the decoded text of every document.

    Texts are encoded once and decoded right away, a slice at a time, so that a task
    never holds the ids and decoded texts of all the rows that Spark hands it at once.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def both(batches):
        for batch in batches:
            start = 0
            for part in texts.pieces(batch["text"]):
                ids = ids_of(path, part)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(start, len(part)), ids, text_of(path, ids)], schema.names)
                start += len(part)

    return docs.select("doc_id", "text").mapInArrow(both, schema)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Ids and decoded text of every document, as digests: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    both = encode_and_check(docs, path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of every document through the public word vocabulary."""
    return round_trip(texts.table(spark, root, "documents"), default_vocabulary())
