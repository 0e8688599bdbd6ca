"""Benchmark passages in documents, found by Wu-Manber multi-pattern search over words.

A pattern is a run of ten consecutive words of a benchmark item. A table says
for each pair of words how far a search may jump: to where that pair could end
next in any pattern. Where the jump is zero, the words before are looked up
among the patterns by their hash and then compared one by one. Most words of a
clean document are never looked at.

All documents of a slice are searched side by side: each stretch of text has
its own position, and numpy moves all of them in one step.

Results: NULL, empty and wordless texts have no words and no hits; an item
with fewer than ten words is one pattern; an item without words is none; equal
items each count; repeated documents are searched one by one. Items without an
id mark words but are not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.text import byte_classes, gram_hashes, mix, text_slices, word_hashes

WINDOW_WORDS = 10
ITEM_BYTES_AT_ONCE = 16 << 20
STRETCH = 256
# between words: everything in ASCII but digits and letters
BETWEEN_WORDS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Patterns:
    """Windows of one length with their jump table."""

    length: int
    jumps: np.ndarray  # by the low bits of a word pair's hash
    hashes: np.ndarray  # of whole windows, sorted, each once
    words: np.ndarray  # the windows' words, in that order
    first_item: np.ndarray  # where each window's items start in ``items``
    items: np.ndarray


def _pair_hashes(words: np.ndarray, ends: np.ndarray, pair: int) -> np.ndarray:
    return words[ends] if pair == 1 else mix(words[ends] + words[ends - 1] * np.uint64(0x9E3779B97F4A7C15))


def compile_patterns(texts: list[str | None], window: int = WINDOW_WORDS) -> list[Patterns]:
    """Search tables for the items' windows, one for each window length that occurs."""
    words, first = word_hashes(pa.array(texts, pa.string()), byte_classes(BETWEEN_WORDS))
    by_length: dict[int, list[tuple[int, int]]] = {}
    for item, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        length = min(window, end - start)
        if length:
            by_length.setdefault(length, []).extend((at, item) for at in range(start, end - length + 1))
    tables = []
    for length, windows in by_length.items():
        starts, items = np.array(windows).T
        hashes = gram_hashes(words, length)[starts]
        order = np.lexsort((items, hashes))
        unique, at = np.unique(hashes[order], return_index=True)
        pair = min(2, length)
        bits = max(16, int(np.ceil(np.log2(len(starts) * length))) + 3)
        jumps = np.full(1 << bits, length - pair + 1, np.int8 if length < 128 else np.int32)
        for behind in range(length - pair + 1):
            found = _pair_hashes(words, starts + length - 1 - behind, pair) & np.uint64(len(jumps) - 1)
            jumps[found] = np.minimum(jumps[found], behind)
        tables.append(Patterns(
            length, jumps, unique, words[starts[order][at][:, None] + np.arange(length)],
            np.append(at, len(order)), items[order]))
    return tables


def search(words: np.ndarray, first: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """Where windows end in the texts, and which windows they are."""
    length, pair = patterns.length, min(2, patterns.length)
    mask = np.uint64(len(patterns.jumps) - 1)
    begin, stop = first[:-1] + length - 1, first[1:]
    stretches = np.maximum(0, -(-(stop - begin) // STRETCH))
    nth = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
    at = np.repeat(begin, stretches) + nth * STRETCH
    until = np.minimum(at + STRETCH, np.repeat(stop, stretches))
    ends, windows = [], []
    while len(at):
        jump = patterns.jumps[_pair_hashes(words, at, pair) & mask]
        maybe = at[jump == 0]
        if len(maybe):
            seen = words[maybe[:, None] + np.arange(1 - length, 1)]
            whole = np.full(len(maybe), length, np.uint64)
            for k in range(length):
                whole = whole * np.uint64(0xD6E8FEB86659FD93) + seen[:, k]
            place = np.minimum(np.searchsorted(patterns.hashes, mix(whole)), len(patterns.hashes) - 1)
            same = (patterns.words[place] == seen).all(axis=1)
            ends.append(maybe[same])
            windows.append(place[same])
        at = at + np.maximum(jump, 1)
        going = at < until
        at, until = at[going], until[going]
    if not ends:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(ends), np.concatenate(windows)


def _spans(words: np.ndarray, first: np.ndarray, tables: list[Patterns]) -> tuple[list[list[dict]], list[list[int]]]:
    """For each text its runs of hit words, by position in the text, and its items."""
    edge = np.zeros(len(words) + 1, np.int64)
    items: list[set[int]] = [set() for _ in first[1:]]
    for patterns in tables:
        ends, windows = search(words, first, patterns)
        np.add.at(edge, ends - patterns.length + 1, 1)
        np.add.at(edge, ends + 1, -1)
        texts = np.searchsorted(first, ends, "right") - 1
        for text, window in np.unique(np.stack([texts, windows]), axis=1).T.tolist():
            items[text].update(patterns.items[patterns.first_item[window]:patterns.first_item[window + 1]].tolist())
    hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
    # a run also ends where its text does
    starts = np.flatnonzero(hit[1:-1] & (~hit[:-2] | np.isin(np.arange(len(words)), first)))
    ends = np.flatnonzero(hit[1:-1] & (~hit[2:] | np.isin(np.arange(1, len(words) + 1), first))) + 1
    spans: list[list[dict]] = [[] for _ in items]
    for text, start, end in zip((np.searchsorted(first, starts, "right") - 1).tolist(), starts.tolist(), ends.tolist()):
        spans[text].append({"start": start - int(first[text]), "end": end - int(first[text])})
    return spans, [sorted(found) for found in items]


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def mark_benchmark_words(frame: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each document that lie in a benchmark item's window.

    Returns ``key``, ``n_words``, ``hits`` (runs of word positions, end
    exclusive; runs found with different tables may overlap) and ``items``
    (ids as strings, sorted). The benchmark is broadcast in parts of bounded
    size, and a larger one is searched for part by part.
    """
    spark = frame.sparkSession
    wanted = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES_AT_ONCE + 1
    kind = frame.schema[key].dataType.simpleString()
    rows = frame.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"))

    def searcher(part: int):
        some = wanted.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        tables = spark.sparkContext.broadcast((compile_patterns([r.text for r in some], window), [r.item for r in some]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            patterns, names = tables.value
            for batch in text_slices(batches):
                words, first = word_hashes(batch.column("text"), byte_classes(BETWEEN_WORDS))
                spans, items = _spans(words, first, patterns)
                spans = [a + b for a, b in zip(batch.column("hits").to_pylist(), spans)]
                named = [sorted({*a, *(names[i] for i in b if names[i] is not None)})
                         for a, b in zip(batch.column("items").to_pylist(), items)]
                last = part == parts - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), pa.nulls(len(batch), pa.string()) if last else batch.column("text"),
                     pa.array(np.diff(first), pa.int64()), pa.array(spans, pa.list_(_SPAN)),
                     pa.array(named, pa.list_(pa.string()))],
                    ["key", "text", "n_words", "hits", "items"])
        return scan

    for part in range(parts):
        rows = rows.mapInArrow(
            searcher(part), f"key {kind}, text string, n_words long, hits array<struct<start: long, end: long>>, "
                            "items array<string>")
    return rows.select(F.col("key").alias(key), "n_words", "hits", "items")


def covered(spans: Column) -> Column:
    """Number of positions in a list of spans that may overlap."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("until"), F.lit(0).cast("long").alias("total")),
        lambda seen, span: F.struct(
            F.greatest(seen.until, span.end).alias("until"),
            (seen.total + F.greatest(span.end - F.greatest(seen.until, span.start), F.lit(0).cast("long")))
            .alias("total")),
        lambda seen: seen.total)


def run_contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words and benchmark words, with the number and a digest of the items found."""
    marked = mark_benchmark_words(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return marked.withColumn("n_hit", covered(F.col("hits"))).select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark window; needs unique ``doc_id`` values."""
    marked = mark_benchmark_words(documents, benchmark).where(F.size("hits") > 0)
    return documents.join(marked.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
