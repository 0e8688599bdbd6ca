"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct words of many documents are encoded together. An index maps each
mergeable pair of symbols to all places where it stands; ranks are applied in
ascending order, each at every place at once, and only the lists of the pairs
next to a merge change. Every merge makes a new symbol that no earlier rank
can use, so this gives each word the tokens it would get on its own, and a
word of any length costs about its length.

Rows: NULL and empty texts have no tokens and decode to the empty text; rows
with equal ids or texts are encoded one by one; other columns are ignored.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.text import text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
# how byte-level BPE vocabularies of this family split text into words
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = re.compile(r"(?= \S)")
BLANK_AFTER_SPACE = re.compile(r" (?!\S)")
KNOWN_PIECES = 400_000
TOGETHER = 20_000
WORD_END = b"\xff"
NEVER_IN_UTF8 = WORD_END
_GONE, _BREAK = -2, -1


def printable_bytes() -> dict[str, int]:
    """The characters by which the vocabulary file writes the 256 byte values.

    Printable Latin-1 characters stand for themselves; the other bytes follow
    in order from code point 256.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in plain)
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encoder and decoder for one vocabulary, with the pieces of text seen lately."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        to_byte = printable_bytes()
        vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in vocabulary.items():
            self.token_bytes[number] = bytes(to_byte[c] for c in token)
        for token, number in self.special.items():
            self.token_bytes[number] = token.encode()
        self.byte_ids = np.full(256, _BREAK, np.int64)
        for c, b in to_byte.items():
            if b not in NEVER_IN_UTF8:
                self.byte_ids[b] = vocabulary[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.made = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.rank_of = {a << 32 | b: rank for rank, (a, b, _) in enumerate(self.made)}
        size = int(self.byte_ids.max()) + 2  # the last row and column are the break's
        self.byte_ranks = np.full((size, size), -1, np.int32)
        for rank, (a, b, _) in enumerate(self.made):
            if a < size - 1 and b < size - 1:
                self.byte_ranks[a, b] = rank
        self.forget()

    def forget(self) -> None:
        """Drop the ids kept for words and for pieces of text, with and without a space before them."""
        self.words = {token: int(number).to_bytes(4, "little") for token, number in self.special.items()}
        self.known: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}

    def tokens_of(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces of text as little-endian 32-bit integers."""
        find = regex.compile(WORDS).findall
        split = [[piece] if piece in self.special else find(piece) for piece in pieces]
        fresh = list(set().union(*split).difference(self.words))
        self.words.update(zip(fresh, self.merge_words(fresh)))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def merge_words(self, words: list[str]) -> Iterator[bytes]:
        """Token ids of words, encoded together."""
        for first in range(0, len(words), TOGETHER):
            data = np.frombuffer(b"".join(w.encode() + WORD_END for w in words[first:first + TOGETHER]), np.uint8)
            ends = np.flatnonzero(data == WORD_END[0])
            symbols = self._merge_all(self.byte_ids[data])
            kept = symbols >= 0
            ids = symbols[kept].astype("<u4").tobytes()
            start = 0
            for end in (np.cumsum(kept)[ends] * 4).tolist():
                yield ids[start:end]
                start = end

    def _merge_all(self, initial: np.ndarray) -> np.ndarray:
        """Apply every rank, lowest first, at all its places."""
        places: list[list[int]] = [[] for _ in self.made]
        ranks = self.byte_ranks[initial[:-1], initial[1:]]
        at = np.flatnonzero(ranks >= 0)
        order = at[np.argsort(ranks[at], kind="stable")]
        found, first = np.unique(ranks[order], return_index=True)
        for rank, some in zip(found.tolist(), np.split(order, first[1:])):
            places[rank] = some.tolist()
        symbols = initial.tolist()
        following = list(range(1, len(symbols) + 1))
        previous = list(range(-1, len(symbols) - 1))
        rank_of = self.rank_of.get
        for (left, right, made), some in zip(self.made, places):
            if left == right:
                some.sort()  # of overlapping pairs the first one merges
            for at in some:
                other = following[at]
                if symbols[at] != left or symbols[other] != right:
                    continue
                symbols[at] = made
                symbols[other] = _GONE
                after = following[at] = following[other]
                previous[after] = at
                if (rank := rank_of(made << 32 | symbols[after])) is not None:
                    places[rank].append(at)
                before = previous[at]
                if (rank := rank_of(symbols[before] << 32 | made)) is not None:
                    places[rank].append(before)
            some.clear()
        return np.array(symbols, np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit integers."""
        if len(self.spaced) + len(self.known) > KNOWN_PIECES:
            self.forget()
        split = [self._pieces(text) for text in texts]
        known, spaced = self.known, self.spaced
        fresh = list(set().union(*(pieces for pieces, _ in split)).difference(known))
        known.update(zip(fresh, self.tokens_of(fresh)))
        fresh = list(set().union(*(rest for _, rest in split)).difference(spaced))
        spaced.update(zip(fresh, self.tokens_of([" " + piece for piece in fresh])))
        return [b"".join([*map(known.__getitem__, pieces), *map(spaced.__getitem__, rest)])
                for pieces, rest in split]

    def _pieces(self, text: str) -> tuple[list[str], list[str]]:
        """Cut a text before spaces that start a word; the pieces repeat often.

        Words never reach across such a cut. The second list holds the pieces
        that follow a space, without it.
        """
        if any(token in text for token in self.special):
            parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
            return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else CUT.split(part))], []
        if BLANK_AFTER_SPACE.search(text):
            return CUT.split(text), []
        first, *rest = text.split(" ")
        return [first], rest

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, tokens)).decode("utf-8", "replace")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; by default the 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(frame: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text and the text they decode to.

    Returns ``key``, ``token_ids`` (binary, little-endian unsigned 32-bit
    integers) and ``decoded``. ``definition`` is the vocabulary file's text;
    its size does not depend on the data, so it is broadcast.
    """
    codec = frame.sparkSession.sparkContext.broadcast(Codec(definition))
    rows = frame.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids = codec.value.encode(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(ids, pa.binary()), pa.array(map(codec.value.decode, ids), pa.string())],
                ["key", "token_ids", "decoded"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(encode, f"key {kind}, token_ids binary, decoded string").withColumnRenamed("key", key)


def run_token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count and digests of its tokens and of their decoded text."""
    encoded = encode_texts(spark.read.parquet(f"{source_dir}/documents.parquet"), read_vocabulary())
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
