"""How text quality filters overlap, and what each removes in every order.

One pass over a text's UTF-8 bytes feeds a table-driven transducer. Two tables
hold all rules: one gives each byte its class (word byte, capital, start of a
code point, symbol), the other says which pairs of classes start or end a word.
The state after a byte is its class, so whole slices of texts run at once. The
word spans go into a hash table that compares bytes before it calls two words
equal, which gives the number of distinct words.

Each document then is one set of failed filters. Counts by set are all that the
report needs, so its 120 orders never touch the documents again.

Results: a NULL text is empty and fails the length filter; a text is a repeat
if a smaller id has the same text anywhere in the table, so rows repeated with
their id are no repeats of each other; a NULL id is neither smaller than others
nor a repeat. Texts of any length are read whole. A part without documents has
no rows, so an empty table gives an empty report.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.store import Scratch
from martforge.llm.text import ASCII_SPACE, hash_spans, text_bytes, text_slices

FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

WORD, CAPITAL, POINT, SYMBOL = 1, 2, 4, 8


def _byte_table() -> np.ndarray:
    """The class of every byte: bits for word bytes, capitals, code point starts and symbols."""
    byte = np.arange(256)
    table = np.where(np.isin(byte, list(ASCII_SPACE)), 0, WORD)
    table[65:91] |= CAPITAL
    table[(byte & 0xC0) != 0x80] |= POINT
    table[list(SYMBOLS)] |= SYMBOL
    return table.astype(np.uint8)


def _transition_table() -> np.ndarray:
    """For the classes before and after a step: 1 if a word starts there, 2 if one ended."""
    inside = (np.arange(16) & WORD) > 0
    return (inside[None, :] & ~inside[:, None]) + 2 * (inside[:, None] & ~inside[None, :]).astype(np.uint8)


_CLASSES, _STEPS = _byte_table(), _transition_table()


class WordTable:
    """Open-addressed hash table of word spans; equal hashes only count after a comparison of bytes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, owners: np.ndarray):
        self.eight = np.ndarray((len(data) - 7,), "<u8", data.data, 0, (1,))
        self.starts, self.lengths, self.owners = starts, lengths, owners
        self.hashes = hash_spans(data, starts, lengths) + owners.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def first_uses(self) -> np.ndarray:
        """Marks one span for each distinct word of each owner."""
        size = 1 << max(4, int(2 * len(self.starts)).bit_length())
        slots = np.full(size, -1, np.int64)
        marked = np.zeros(len(self.starts), bool)
        waiting = np.arange(len(self.starts))
        place = (self.hashes >> np.uint64(20)).astype(np.int64) & (size - 1)
        while len(waiting):
            free = slots[place] < 0
            slots[place[free]] = waiting[free]  # of several that want a slot, one gets it
            holder = slots[place]
            marked[waiting[holder == waiting]] = True
            ahead = ~self._equal(waiting, holder)
            waiting, place = waiting[ahead], (place[ahead] + 1) & (size - 1)
        return marked

    def _equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        same = (self.lengths[one] == self.lengths[other]) & (self.owners[one] == self.owners[other])
        at = 0
        left = np.flatnonzero(same & (one != other))
        while len(left):
            rest = self.lengths[one[left]] - at
            shift = (8 * (8 - np.minimum(rest, 8))).astype(np.uint64)
            differ = (self.eight[self.starts[one[left]] + at] ^ self.eight[self.starts[other[left]] + at]) << shift != 0
            same[left[differ]] = False
            left = left[~differ & (rest > 8)]
            at += 8
        return same


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """Words, distinct words, capitals, code points and symbols of each text."""
    data, offsets = text_bytes(column)
    texts = len(offsets) - 1
    # a zero class between texts ends each text's last word
    gaps = np.arange(texts + 1)
    spread = np.zeros(offsets[-1] + texts + 1, np.uint8)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    spread[np.arange(offsets[-1]) + owner + 1] = _CLASSES[data[:offsets[-1]]]
    steps = _STEPS[spread[:-1], spread[1:]]
    bounds = offsets + gaps

    def counted(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))

    begun = np.flatnonzero(steps == 1)
    ended = np.flatnonzero(steps == 2)
    owners = np.searchsorted(bounds, begun, "right") - 1
    first_uses = WordTable(data, begun - owners, ended - begun, owners).first_uses()
    classes = spread[1:]
    return {
        "words": np.bincount(owners, minlength=texts),
        "distinct_words": np.bincount(owners[first_uses], minlength=texts),
        "capitals": counted(classes & CAPITAL),
        "code_points": counted(classes & POINT),
        "symbols": counted(classes & SYMBOL),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        kept = {name: part.column(name) for name in ("doc_id", "part", "text_digest")}
        yield pa.RecordBatch.from_pydict(kept | measure_texts(part.column("text")))


def failed_filters(documents: DataFrame) -> DataFrame:
    """Each document's ``doc_id``, ``part`` (its source) and ``failed``: a bit for each filter, A lowest.

    A: fewer than 50 words. B: fewer than 65% of the words are distinct.
    C: over 5% of the code points are capitals A-Z. D: any of ``#$%&*|``.
    E: the same text as a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    measured = documents.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("text_digest"), text.alias("text"),
    ).mapInArrow(
        _measured, "doc_id long, part string, text_digest binary, words long, distinct_words long, capitals long, "
                   "code_points long, symbols long")
    failures = [
        F.col("words") < LEAST_WORDS,
        100 * F.col("distinct_words") < LEAST_DISTINCT_PERCENT * F.col("words"),
        100 * F.col("capitals") > MOST_CAPITALS_PERCENT * F.col("code_points"),
        F.col("symbols") > 0,
    ]
    own = sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(failures)), F.lit(0))
    rows = Scratch(documents.sparkSession, "filters").store(
        measured.select("doc_id", "part", "text_digest", own.alias("own")))
    # joined by id and digest, so that a text with very many copies is no hot key
    firsts = rows.where("doc_id is not null").groupBy("text_digest").agg(
        F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeat = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return rows.join(firsts, ["doc_id", "text_digest"], "left").select(
        "doc_id", "part", (F.col("own") + repeat.cast("int") * (1 << FILTERS.index("E"))).alias("failed"))


def _steps() -> list[tuple[str, int, int, int]]:
    """Every order of the filters and its steps: the order, the step, its filter's bit and the bits before it."""
    found = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            found.append((order, step, bit, before))
            before |= bit
    return found


def interaction_report(failed: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes at every step of every order, for each part.

    ``failed`` comes from :func:`failed_filters`. ``labels`` marks some
    documents as good (``quality`` 1) or ``toxic`` (1); a document is marked if
    any of its labels is.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    sets = failed.join(marks, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # at most 32 sets a part; a fixed list of 600 steps is laid beside each
    steps = F.from_json(F.lit(_as_json(_steps())), "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    laid = sets.withColumn("at", F.explode(steps)).select("part", "failed", "documents", "good", "bad", "at.*")
    fails, gone = F.col("failed").bitwiseAND(F.col("bit")) > 0, F.col("failed").bitwiseAND(F.col("before")) > 0

    def total(condition: Column, amount: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(amount)).otherwise(0))

    report = laid.groupBy("part", "filter_order", "step", "bit").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "bad").alias("toxic_lost"))
    shares = laid.groupBy("part", "bit").agg(total(fails & ~gone).alias("shapley"))
    return report.join(shares, ["part", "bit"]).drop("bit")


def _as_json(steps: list[tuple[str, int, int, int]]) -> str:
    return "[" + ",".join(
        f'{{"filter_order":"{order}","step":{step},"bit":{bit},"before":{before}}}'
        for order, step, bit, before in steps) + "]"


def run_filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report for all documents, by source."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return interaction_report(failed_filters(documents), spark.read.parquet(f"{source_dir}/labels.parquet"))
