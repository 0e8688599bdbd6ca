"""Helpers for Arrow text columns inside tasks: bounded slices, raw bytes, word hashes.

Texts are read as the UTF-8 bytes that Arrow already holds, so words can be
found and hashed with numpy for many documents at once. All functions work on
whole texts; slices only bound how many documents are handled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PAD = 8

ASCII_SPACE = b" \t\n\v\f\r"


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``max_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; NULL is empty.

    The bytes are followed by eight zero bytes that belong to no text.
    """
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.zeros(offsets[-1] - offsets[0] + _PAD, np.uint8)
    if len(data) > _PAD:
        data[:-_PAD] = np.frombuffer(filled.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def byte_classes(separators: bytes) -> np.ndarray:
    """Table of bytes: A-Z mapped to a-z, separators to zero."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 1  # NUL is a word byte unless it is listed as a separator
    table[list(separators)] = 0
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a multiply-xorshift finaliser)."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(32)
    return values


def word_hashes(column: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of every word in a column of texts, in order, and each text's first word.

    ``table`` comes from :func:`byte_classes`. The second array has one more
    entry than there are texts, so text ``i`` owns words ``first[i]:first[i+1]``.
    """
    data, offsets = text_bytes(column)
    data = table[data]
    data[-_PAD:] = 0
    inside = data != 0
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1]] = False  # a word ends with its text
    starts = np.flatnonzero(inside & ~before)
    # a word also ends where the next text starts with a word byte
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[offsets[1:] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, offsets)
    return hash_spans(data, starts, ends - starts), first


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span eight bytes at a time."""
    eight = np.ndarray((len(data) - 7,), "<u8", data.data, 0, (1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    hashes = mix(lengths.astype(np.uint64) + np.uint64(0x51ED27))
    hashes = mix(hashes ^ (eight[starts] & masks[np.minimum(lengths, 8)]))
    at = 8
    left = np.flatnonzero(lengths > at)
    while len(left):
        part = eight[starts[left] + at] & masks[np.minimum(lengths[left] - at, 8)]
        hashes[left] = mix(hashes[left] * np.uint64(0x9E3779B97F4A7C15) + part)
        at += 8
        left = left[lengths[left] > at]
    return hashes


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; empty when there are fewer."""
    count = max(0, len(words) - size + 1)
    grams = np.full(count, size, np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0xD6E8FEB86659FD93) + words[k:k + count]
    return mix(grams)


def sliding(choose: np.ufunc, values: np.ndarray, window: int) -> np.ndarray:
    """Smallest (``np.minimum``) or largest (``np.maximum``) value of every window."""
    size = 1
    while 2 * size <= window:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = window - size
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places whose hash is the smallest of some window of ``window`` places.

    Every window has one, and equal stretches choose the same places. A row
    shorter than a window counts as one window.
    """
    window = min(window, len(hashes))
    if not window:
        return np.zeros(0, np.int64)
    edge = np.zeros(window - 1, np.uint64)
    smallest = np.concatenate([edge, sliding(np.minimum, hashes, window), edge])
    return np.flatnonzero(hashes == sliding(np.maximum, smallest, window))


def grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal keys, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in key)))
        start = 0
        for i, now in enumerate(keys):
            if now != last:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, last = [], i, now
        if len(keys) > start:
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
