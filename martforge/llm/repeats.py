"""Removal of byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of 400 bytes that also starts anywhere
else. That asks for equal neighbours among all suffixes of the corpus, ordered
by their first 400 bytes. Two properties keep the ordering local:

* Every 400-byte string has a key, the smallest hash of its 200-byte parts.
  Equal strings have equal keys, and only keys that occur twice matter.
* Stretches of text with such keys are sent to the key's hash range. A task
  orders the suffixes of its range by prefix polynomial hashes, compares equal
  neighbours byte by byte, and returns the repeated stretches.

A key that very many places share would overload its range. Its strings are
spread one by one, by two hashes of the whole string, and counted by Spark.
Strings with equal hashes are then compared byte by byte, too.

Results: NULL and empty texts have no bytes; texts below 400 bytes lose
nothing; repeated rows need distinct keys, or they count as one text; what is
left of a text may end inside a character and is therefore binary; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.store import Scratch
from martforge.llm.text import minimizers, mix, sliding, text_bytes, text_slices

LENGTH = 400
KEY_LENGTH = 200
BLOCK = 1 << 18
RANGES_PER_PARTITION = 8
CROWDED = 100_000  # places of one key
BROADCAST_VALUES = 4_000_000  # a joined side with fewer numbers than this is broadcast
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[0] = 1
    return np.cumprod(values)


def string_hashes(data: np.ndarray, starts: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """Hashes of the strings of one length at the given ascending places, from prefix hashes.

    The prefixes are those of one block at a time, which bounds the memory.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))
    powers, inverse = _powers(base, BLOCK + length), _powers(pow(base, -1, 1 << 64), BLOCK)
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
    for block, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        if low < high:
            part = data[block * BLOCK:(block + 1) * BLOCK + length]
            prefix = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(values[part] * powers[:len(part)], out=prefix[1:])
            at = starts[low:high] - block * BLOCK
            hashes[low:high] = mix((prefix[at + length] - prefix[at]) * inverse[at])
    return hashes


def part_hashes(text: np.ndarray) -> np.ndarray:
    return string_hashes(text, np.arange(len(text) - KEY_LENGTH + 1), KEY_LENGTH)


def _long_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch, int]]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        keys = batch.column("key").to_pylist()
        for i in np.flatnonzero(np.diff(offsets) >= LENGTH).tolist():
            yield keys[i], data[offsets[i]:offsets[i + 1]], batch, i


def _string_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of each text's strings and the number of places that have them."""
    for key, text, _, _ in _long_texts(batches):
        parts = part_hashes(text)
        found, counts = np.unique(parts[minimizers(parts, LENGTH - KEY_LENGTH + 1)], return_counts=True)
        yield pa.RecordBatch.from_pydict({
            "part": found.view(np.int64), "key": np.full(len(found), key), "places": counts})


def _stretches(text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings share a wanted key: keys, first starts, last starts."""
    keys = sliding(np.minimum, part_hashes(text), LENGTH - KEY_LENGTH + 1)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    last = np.append(first[1:], len(keys)) - 1
    kept = np.isin(keys[first], wanted)
    return keys[first][kept], first[kept], last[kept]


def _deal(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Stretches of text by hash range, packed for many texts at a time."""
    held: dict[int, tuple[list, list]] = {}
    size = 0

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "range": pa.array(held, pa.int32()),
            "places": [np.array(places, np.int64).tobytes() for places, _ in held.values()],
            "bytes": [pa.compress(b"".join(texts), "zstd", asbytes=True) for _, texts in held.values()]})

    for key, text, batch, i in _long_texts(batches):
        wanted = np.array(batch.column("parts")[i].as_py() or [], np.int64).view(np.uint64)
        parts, firsts, lasts = _stretches(text, wanted)
        dealt = (mix(parts) >> np.uint64(48)).astype(np.int64) * ranges >> 16  # keys themselves are mostly small
        for at, part, first, last in zip(
                dealt.tolist(), parts.view(np.int64).tolist(), firsts.tolist(), lasts.tolist()):
            places, texts = held.setdefault(at, ([], []))
            places.append((key, first, last + LENGTH - first, part))
            texts.append(text[first:last + LENGTH].tobytes())
            size += last + LENGTH - first
        if size > 32 << 20:
            yield packed()
            held, size = {}, 0
    if held:
        yield packed()


def _common(hashes: np.ndarray, inverse: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Common extensions of suffixes at ``a`` and ``b``, by binary search over prefix hashes."""
    low, high = np.zeros(len(a), np.int64), limit.copy()
    before_a, before_b, scale_a, scale_b = hashes[a], hashes[b], inverse[a], inverse[b]
    for _ in range(int(limit.max(initial=0)).bit_length()):
        middle = (low + high + 1) >> 1
        same = (hashes[a + middle] - before_a) * scale_a == (hashes[b + middle] - before_b) * scale_b
        low, high = np.where(same, middle, low), np.where(same, high, np.maximum(middle - 1, low))
    return low


def _ordered(data: np.ndarray, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray,
             common: np.ndarray) -> np.ndarray:
    """Whether each suffix at ``a`` comes before or with the one at ``b``, which it equals for ``common`` bytes."""
    last = len(data) - 1
    less = data[np.minimum(a + common, last)] < data[np.minimum(b + common, last)]
    return (common == size_a) | (common < size_b) & less


def _common_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Common extensions found by comparing the bytes themselves."""
    width = int(limit.max(initial=0)) + 1
    windows = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
    found = np.empty(len(a), np.int64)
    for low in range(0, len(a), 1 << 14):
        part = slice(low, low + (1 << 14))
        differ = windows[a[part]] != windows[b[part]]
        differ[:, -1] = True
        found[part] = differ.argmax(axis=1)
    return np.minimum(found, limit)


def suffix_order(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes ``data[at:at + size]``, and the bytes that each shares with the one before it.

    A mergesort: every pass places the suffixes of the right-hand runs among
    those of the left-hand runs. Two suffixes are compared by their common
    extension. In the end all neighbours are compared byte by byte; if a hash
    collision misplaced one, the suffixes are sorted by their bytes instead.
    """
    room = 1 << len(data).bit_length()
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASES[0]))
    hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers(_BASES[0], room)[:len(data)], out=hashes[1:])
    inverse = _powers(pow(_BASES[0], -1, 1 << 64), room)

    order, place, width = np.arange(len(at)), np.arange(len(at)), 1
    while width < len(at):
        from_right = place // width % 2 == 1
        right = np.flatnonzero(from_right)
        begin = right // (2 * width) * (2 * width)
        moved = order[right]
        a, size_a = at[moved], size[moved]
        low, high = begin.copy(), begin + width
        for _ in range(width.bit_length()):
            middle = np.minimum((low + high) >> 1, begin + width - 1)
            left = order[middle]
            b, size_b = at[left], size[left]
            common = _common(hashes, inverse, b, a, np.minimum(size_a, size_b))
            before = _ordered(data, b, a, size_b, size_a, common) & (low < high)
            low, high = np.where(before, middle + 1, low), np.where(before, high, np.minimum(middle, high))
        to = low + right - begin - width
        free = np.ones(len(at), bool)
        free[to] = False
        merged = np.empty_like(order)
        merged[to], merged[free] = moved, order[~from_right]
        order, width = merged, 2 * width

    def neighbours() -> tuple[np.ndarray, np.ndarray]:
        a, b, size_a, size_b = at[order[:-1]], at[order[1:]], size[order[:-1]], size[order[1:]]
        common = _common_bytes(data, a, b, np.minimum(size_a, size_b))
        return common, _ordered(data, a, b, size_a, size_b, common)

    common, right_order = neighbours()
    if not right_order.all():
        order = np.array(sorted(range(len(at)), key=lambda i: data[at[i]:at[i] + size[i]].tobytes()))
        common, _ = neighbours()
    return order, np.append(0, common)


def repeated_strings(data: np.ndarray, anchors: np.ndarray, before: np.ndarray, after: np.ndarray,
                     nearest: np.ndarray) -> np.ndarray:
    """Starts of strings that occur at two places or more.

    Anchor ``i`` belongs to the strings that start ``nearest[i]`` to
    ``before[i]`` bytes before it, and ``after[i]`` bytes of text follow it.
    Equal strings have their anchors at equal distances. So a string is named
    by what precedes its anchor and by what follows it, and both names come
    from the order of the suffixes there, read backwards and forwards.
    """
    forward, shared_after = suffix_order(data, anchors, np.minimum(after, LENGTH))
    backward, shared_before = suffix_order(data[::-1].copy(), len(data) - anchors, before)
    found = []
    following, preceding = np.empty(len(anchors), np.int64), np.empty(len(anchors), np.int64)
    for distance in range(int(nearest.min(initial=0)), int(before.max(initial=-1)) + 1):
        following[forward] = np.cumsum(shared_after < LENGTH - distance)
        preceding[backward] = np.cumsum(shared_before < distance)
        here = np.flatnonzero((nearest <= distance) & (distance <= before))
        names = following[here] * (len(anchors) + 1) + preceding[here]
        order = np.argsort(names)
        same = names[order[1:]] == names[order[:-1]]
        repeated = np.append(same, False) | np.append(False, same)
        found.append(anchors[here[order[repeated[:len(order)]]]] - distance)
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _compare(rows: pa.Table) -> pa.Table:
    """Repeated stretches among the texts of one hash range."""
    lists = [np.frombuffer(p, np.int64).reshape(-1, 4) for p in rows.column("places").to_pylist()]
    data = np.frombuffer(b"".join(
        pa.decompress(b, int(places[:, 2].sum()), "zstd", asbytes=True)
        for b, places in zip(rows.column("bytes").to_pylist(), lists)), np.uint8)
    key, first, size, part = np.concatenate(lists).T
    ends = np.cumsum(size)
    begins = ends - size

    # a string's anchor is the first place in it that has the stretch's key
    anchors = np.flatnonzero(part_hashes(data).view(np.int64) == np.repeat(part, size)[:len(data) - KEY_LENGTH + 1])
    owner = np.searchsorted(ends, anchors, "right")
    inside = anchors + KEY_LENGTH <= ends[owner]
    anchors, owner = anchors[inside], owner[inside]
    previous = np.append(-1, anchors[:-1])
    before = anchors - np.maximum(begins[owner], np.maximum(previous + 1, anchors - (LENGTH - KEY_LENGTH)))
    nearest = np.maximum(0, anchors + LENGTH - ends[owner])
    used = nearest <= before
    starts = repeated_strings(
        data, anchors[used], before[used], (ends[owner] - anchors)[used], nearest[used])

    owner = np.searchsorted(ends, starts, "right")
    new = np.ones(len(starts), bool)
    new[1:] = (starts[1:] != starts[:-1] + 1) | (owner[1:] != owner[:-1])
    run = np.flatnonzero(new)
    last = np.append(run[1:], len(starts))[:len(run)] - 1
    owner = owner[run]
    shift = first[owner] - begins[owner]
    return pa.table({"key": key[owner], "start": starts[run] + shift, "end": starts[last] + shift + LENGTH})


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string with a crowded key, by two hashes."""
    for key, text, batch, i in _long_texts(batches):
        wanted = np.array(batch.column("crowded")[i].as_py() or [], np.int64).view(np.uint64)
        _, first, last = _stretches(text, wanted)
        if len(first):
            starts = np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)])
            one, two = (string_hashes(text, starts, LENGTH, base).view(np.int64) for base in _BASES)
            yield pa.RecordBatch.from_pydict({"one": one, "two": two, "key": np.full(len(starts), key), "start": starts})


def _cut(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """The claimed strings themselves; without ``every``, equal ones of a slice only once."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        claims = batch.column("claims")
        one, two, start = (pc.struct_field(claims.flatten(), name).to_numpy() for name in ("one", "two", "start"))
        owner = np.repeat(np.arange(batch.num_rows), pc.list_value_length(claims).to_numpy())
        at = offsets[owner] + start
        order = np.lexsort((two, one))
        if not every:
            here, there = order[1:], order[:-1]
            new = np.ones(len(order), bool)
            same = np.flatnonzero((one[here] == one[there]) & (two[here] == two[there]))
            new[same + 1] = _common_bytes(
                data, at[here[same]], at[there[same]], np.full(len(same), LENGTH)) < LENGTH
            order = order[new]
        keys = batch.column("key").to_numpy()[owner]
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
        for low in range(0, len(order), 1 << 14):
            rows = order[low:low + (1 << 14)]
            ends = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(LENGTH)
            strings = pa.Array.from_buffers(
                pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(windows[at[rows]])])
            yield pa.RecordBatch.from_pydict(
                {"one": one[rows], "two": two[rows], "key": keys[rows], "start": start[rows], "string": strings})


def confirmed(texts: DataFrame, claims: DataFrame, scratch: Scratch) -> DataFrame:
    """The places in ``claims`` whose string another of them has.

    ``claims`` (``one``, ``two``, ``key``, ``start``) are strings that share
    both hashes with another. Each task sends one copy of a string; only where
    copies with equal hashes differ are all places counted by their bytes.
    """
    columns = "one long, two long, key long, start long, string binary"

    def strings(of: DataFrame, every: bool) -> DataFrame:
        lists = of.groupBy("key").agg(F.collect_list(F.struct("one", "two", "start")).alias("claims"))
        return texts.join(lists, "key").mapInArrow(lambda rows: _cut(rows, every), columns)

    confused = scratch.store(
        strings(claims, every=False).groupBy("one", "two")
        .agg(F.min("string").alias("least"), F.max("string").alias("most"))
        .where("least != most").select("one", "two"))
    if confused.isEmpty():
        return claims
    alone = (
        strings(claims.join(confused, ["one", "two"], "left_semi"), every=True)
        .groupBy("string").agg(F.count("*").alias("places"), F.min("key").alias("key"), F.min("start").alias("start"))
        .where("places = 1"))
    return claims.join(alone, ["key", "start"], "left_anti")


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        removed, runs, kept = [], [], []
        for start, end, spans in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("spans").to_pylist()):
            text = data[start:end]
            edge = np.zeros(len(text) + 1, np.int64)
            for span in spans or []:
                edge[span["start"]] += 1
                edge[span["end"]] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            removed.append(int(gone.sum()))
            runs.append(int((gone & ~np.concatenate([[False], gone[:-1]])[:len(gone)]).sum()))
            kept.append(text[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()),
             pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["key", "n_bytes", "n_removed", "n_spans", "kept"])


def _beside(texts: DataFrame, lists: DataFrame, values: int, how: str) -> DataFrame:
    """Join lists of numbers to their texts, without moving the texts if the lists are small."""
    return texts.join(F.broadcast(lists) if values <= BROADCAST_VALUES else lists, "key", how)


def remove_repeats(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of every text without its repeated strings.

    Returns ``key`` (an integer), ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs) and ``kept`` (binary).
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "repeats")
    ranges = min(1 << 16, RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))
    texts = frame.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    parts = scratch.store(texts.mapInArrow(_string_keys, "part long, key long, places long"))
    repeated = parts.groupBy("part").agg(F.sum("places").alias("total")).where("total > 1")
    wanted = scratch.store(
        parts.join(repeated, "part").groupBy("key").agg(
            F.collect_list(F.when(F.col("total") <= CROWDED, F.col("part"))).alias("parts"),
            F.collect_list(F.when(F.col("total") > CROWDED, F.col("part"))).alias("crowded")))
    scratch.drop(parts)
    values, crowded = wanted.agg(
        F.coalesce(F.sum(F.size("parts") + F.size("crowded")), F.lit(0)),
        F.coalesce(F.sum(F.size("crowded")), F.lit(0))).first()

    found = _beside(texts, wanted, values, "inner")
    spans = (
        found.mapInArrow(lambda rows: _deal(rows, ranges), "range int, places binary, bytes binary")
        .groupBy("range").applyInArrow(_compare, "key long, start long, end long"))
    if crowded:
        strings = scratch.store(found.mapInArrow(_spread, "one long, two long, key long, start long"))
        # stored, so that Spark can split the join where very many places have one string
        twice = scratch.store(strings.groupBy("one", "two").agg(F.count("*").alias("places")).where("places > 1"))
        claims = scratch.store(strings.join(twice, ["one", "two"], "left_semi"))
        spans = spans.union(confirmed(texts, claims, scratch)
                            .select("key", "start", (F.col("start") + LENGTH).alias("end")))
    gone = scratch.store(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    values = gone.agg(F.coalesce(2 * F.sum(F.size("spans")), F.lit(0))).first()[0]
    return _beside(texts, gone, values, "left").mapInArrow(
        _remove, "key long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)


def run_documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, removed bytes and a digest of the bytes that stay."""
    left = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
