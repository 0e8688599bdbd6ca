"""Passages that documents share word for word or nearly so, by collinear chaining.

Seeds are runs of five words, chosen so that every longer stretch has some
and equal stretches have the same ones. Each seed is matched with its first
occurrence in the corpus, so a passage that a third of all documents share
gives one match for each of them and never a pair for every two. A passage may
be made of pieces that first occurred apart from each other. Where a document
passes from one piece to the next, the two seeds at the joint are therefore
also matched as a pair, with the first document that has the same joint.

The matches between two documents are chained: a chain moves forward in both,
gains from each seed and pays for the words it skips. A Fenwick tree over the
places in the first document finds the best chain to extend. The words around
and between the seeds of a chain are then aligned, which gives the passage its
exact ends and the number of its equal words.

A passage is found if one of its seeds is free of changed words. That is
certain where 16 words in a row are equal; of passages of 60 words with every
eighth or tenth word changed, or a tenth of them at random, at least nine in
ten are found.

Results: NULL and empty texts, and texts without a passage of the least
length, have no rows; texts of any length are read whole; documents with equal
ids count as one document; repeats inside one document are not reported; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.store import Scratch
from martforge.llm.text import ASCII_SPACE, byte_classes, gram_hashes, minimizers, text_slices, word_hashes

SEED_WORDS = 5
SEED_WINDOW = 12
LEAST_WORDS = 50
LEAST_EQUAL = 0.8
GAP_COST = 0.12  # for each skipped word in either document
MARGIN = LEAST_WORDS + SEED_WORDS  # words read beyond the outer seeds of a chain, which may be a passage's only ones
MISMATCH, GIVE_UP = 2, 6  # while a passage is extended: cost of a differing word, and the loss that ends it


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, first = word_hashes(batch.column("text"), byte_classes(ASCII_SPACE))
        grams = gram_hashes(words, SEED_WORDS)
        places = [minimizers(grams[a:max(a, b - SEED_WORDS + 1)], SEED_WINDOW)
                  for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        counts = [len(p) for p in places]
        flat = np.concatenate(places)
        yield pa.RecordBatch.from_pydict({
            "seed": grams[flat + np.repeat(first[:-1], counts)].view(np.int64),
            "doc": np.repeat(batch.column("key").to_numpy(), counts), "at": flat.astype(np.int32)})


def best_chains(here: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Split matches, sorted by their place here, into chains; best chains first.

    Each match can follow any earlier one that lies before it in both texts.
    """
    rank = np.unique(there, return_inverse=True)[1] + 1
    size = int(rank.max())
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    scores, previous = [], []
    for i, (x, y, r) in enumerate(zip(here.tolist(), there.tolist(), rank.tolist())):
        best, node = (-np.inf, -1), r - 1
        while node:
            best = max(best, tree[node])
            node &= node - 1
        gain = best[0] - GAP_COST * (x + y)
        scores.append(SEED_WORDS + max(0.0, gain))
        previous.append(best[1] if gain > 0 else -1)
        entry, node = (scores[-1] + GAP_COST * (x + y), i), r
        while node <= size:
            tree[node] = max(tree[node], entry)
            node += node & -node
    chains, used = [], [False] * len(scores)
    for i in sorted(range(len(scores)), key=lambda i: -scores[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _whole_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Matches as columns, cut between two pairs of documents; equal matches are left out."""
    held = np.zeros((4, 0), np.int64)
    for batch in batches:
        rows = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in ("doc", "other", "at", "other_at")])
        rows = np.concatenate([held, rows], axis=1)
        rows = rows[:, np.append(True, (np.diff(rows) != 0).any(axis=0))[:rows.shape[1]]]
        changes = np.flatnonzero((np.diff(rows[:2]) != 0).any(axis=0))
        last = int(changes[-1]) + 1 if len(changes) else 0
        yield rows[:, :last]
        held = rows[:, last:]
    yield held


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of every two documents that share seeds, with the places of their seeds."""
    for rows in _whole_pairs(batches):
        if not rows.size:
            continue
        begin = np.flatnonzero(np.append(True, (np.diff(rows[:2]) != 0).any(axis=0)))
        end = np.append(begin[1:], rows.shape[1])
        found = list(begin[end - begin == 1, None])  # a single match is a chain
        for a, b in zip(begin[end - begin > 1].tolist(), end[end - begin > 1].tolist()):
            found += [a + chain for chain in best_chains(rows[2, a:b], rows[3, a:b])]
        first, last = np.array([c[0] for c in found]), np.array([c[-1] for c in found])
        places = rows[2:].astype("<i4")
        yield pa.RecordBatch.from_arrays([
            pa.array(rows[0, first]), pa.array(rows[1, first]),
            *(pa.array(column.astype(np.int32)) for column in (
                np.maximum(0, rows[2, first] - MARGIN), rows[2, last] + SEED_WORDS + MARGIN,
                np.maximum(0, rows[3, first] - MARGIN), rows[3, last] + SEED_WORDS + MARGIN)),
            pa.array([places[:, c].tobytes() for c in found], pa.binary())], schema=_CHAINS)


_CHAINS = pa.schema([
    ("doc", pa.int64()), ("other", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
    ("other_start", pa.int32()), ("other_end", pa.int32()), ("seeds", pa.binary())])
_CHAINS_SQL = "doc long, other long, start int, end int, other_start int, other_end int, seeds binary"


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the wanted stretches of each document."""
    for batch in text_slices(batches):
        words, first = word_hashes(batch.column("text"), byte_classes(ASCII_SPACE))
        short = words.astype(np.uint32)
        for doc, begin, end, stretches in zip(
                batch.column("doc").to_pylist(), first[:-1].tolist(), first[1:].tolist(),
                batch.column("stretches").to_pylist()):
            yield pa.RecordBatch.from_pydict({
                "doc": [doc] * len(stretches),
                "start": pa.array([s["start"] for s in stretches], pa.int32()),
                "end": pa.array([s["end"] for s in stretches], pa.int32()),
                "words": [short[begin + s["start"]:min(end, begin + s["end"])].tobytes() for s in stretches]})


def _integers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 32-bit integers of all rows of a binary column, and where each row starts."""
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1] // 4
    return np.frombuffer(data, "<u4", count=int(starts[-1])), starts.astype(np.int64)


def _extend(here: np.ndarray, there: np.ndarray, x: np.ndarray, y: np.ndarray, room: np.ndarray,
            step: int) -> tuple[np.ndarray, np.ndarray]:
    """For many rows at once: how far words stay alike from places x and y on, and how many are equal."""
    far = np.arange(max(1, int(room.max(initial=0))))
    valid = far < room[:, None]
    ahead = np.where(valid, far, 0) * step
    reach = len(here) - 1, len(there) - 1  # rows without room point at any word
    same = valid & (here[np.clip(x[:, None] + ahead, 0, reach[0])] == there[np.clip(y[:, None] + ahead, 0, reach[1])])
    gain = np.cumsum(np.where(same, 1, np.where(valid, -MISMATCH, 0)), axis=1)
    given_up = np.maximum.accumulate(np.maximum.accumulate(np.maximum(gain, 0), axis=1) - gain > GIVE_UP, axis=1)
    gain = np.where(given_up, 0, gain)
    size = np.where(gain.max(axis=1) > 0, gain.argmax(axis=1) + 1, 0)
    return size, (same & (far < size[:, None])).sum(axis=1)


def _equal_between(here: np.ndarray, there: np.ndarray, x: np.ndarray, y: np.ndarray) -> int:
    """Equal words between the seeds of a chain; those between two seeds are compared from both sides."""
    equal = 0
    for a, b, c, d in zip(x[:-1].tolist(), x[1:].tolist(), y[:-1].tolist(), y[1:].tolist()):
        if b - a == d - c:
            equal += int((here[a:b] == there[c:d]).sum())
        else:
            size = min(b - a, d - c)
            differ = np.flatnonzero(here[a:a + size] != there[c:c + size])
            lead = int(differ[0]) if len(differ) else size
            differ = np.flatnonzero(here[b - size:b][::-1] != there[d - size:d][::-1])
            equal += min(size, lead + (int(differ[0]) if len(differ) else size))
    return equal


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ends of each chain's passage in both texts and its equal words, if it is long and alike enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        (here, begin), (there, other_begin) = _integers(batch.column("words")), _integers(batch.column("other_words"))
        places, cuts = _integers(batch.column("seeds"))
        count = np.diff(cuts) // 2  # a chain holds its places here, then those there
        start, other_start = (batch.column(name).to_numpy().astype(np.int64) for name in ("start", "other_start"))
        places = places.astype(np.int64)
        move, other_move = begin[:-1] - start, other_begin[:-1] - other_start  # from a place in the text to one here
        x, last_x = places[cuts[:-1]] + move, places[cuts[:-1] + count - 1] + move
        y, last_y = places[cuts[:-1] + count] + other_move, places[cuts[1:] - 1] + other_move
        before, equal = _extend(here, there, x - 1, y - 1, np.minimum(x - begin[:-1], y - other_begin[:-1]), -1)
        after, more = _extend(here, there, last_x, last_y, np.minimum(begin[1:] - last_x, other_begin[1:] - last_y), 1)
        equal = equal + more
        long = last_x + after - x + before >= LEAST_WORDS
        for i in np.flatnonzero(long & (count > 1)).tolist():
            seeds = places[cuts[i]:cuts[i + 1]].reshape(2, -1)
            equal[i] += _equal_between(here, there, seeds[0] + move[i], seeds[1] + other_move[i])
        found = {
            "start_word": x - before - move, "end_word": last_x + after - move,
            "other_start_word": y - before - other_move, "other_end_word": last_y + after - other_move,
            "equal_words": equal}
        size = np.maximum(found["end_word"] - found["start_word"], found["other_end_word"] - found["other_start_word"])
        kept = long & (equal >= LEAST_EQUAL * size)
        found |= {name: batch.column(name).to_numpy() for name in ("doc", "other")}
        yield pa.RecordBatch.from_pydict({name: found[name][kept] for name in _FOUND})


_FOUND = ["doc", "start_word", "end_word", "other", "other_start_word", "other_end_word", "equal_words"]


def _joint_matches(repeated: DataFrame, scratch: Scratch) -> DataFrame:
    """Matches at joints: neighbouring seeds whose first occurrences are not neighbours.

    ``repeated`` has every seed that occurs in several documents, with its own
    and its first place. A joint is matched with the first document that has it.
    """
    in_text = Window.partitionBy("doc").orderBy("at", "seed")
    step = F.col("next.at") - F.col("at")
    follows = (F.col("next.other") == F.col("other")) & (F.col("next.other_at") - F.col("other_at") == step)
    joints = scratch.store(
        repeated.withColumn("next", F.lead(F.struct("seed", "at", "other", "other_at")).over(in_text))
        .where((step <= SEED_WORDS + SEED_WINDOW) & ~follows)
        .select(F.xxhash64("seed", "next.seed", step).alias("joint"), "doc", "at", F.col("next.at").alias("next_at")))
    first = scratch.store(
        joints.groupBy("joint").agg(F.min(F.struct("doc", "at", "next_at")).alias("first"), F.max("doc").alias("last"))
        .where("first.doc != last").select("joint", "first"))
    ends = F.explode(F.array(
        F.struct(F.col("at"), F.col("first.at").alias("other_at")),
        F.struct(F.col("next_at").alias("at"), F.col("first.next_at").alias("other_at"))))
    return joints.join(first, "joint").where("doc != first.doc").select(
        "doc", F.col("first.doc").alias("other"), ends.alias("end")).select("doc", "other", "end.*")


def shared_passages(frame: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Passages of 50 words or more that a document shares with one before it.

    Returns ``key`` and ``other_`` + ``key`` (integers), the passage's words in
    both (from zero, end exclusive) and ``equal_words``. The first document
    with a passage stands in the rows of all others.
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "shared-passages")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = frame.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    seeds = scratch.store(texts.mapInArrow(_seeds, "seed long, doc long, at int"))
    # stored, so that the join below has its own shuffle and Spark can split a seed that very many texts hold
    first = scratch.store(
        seeds.groupBy("seed").agg(F.min(F.struct("doc", "at")).alias("first"), F.max("doc").alias("last"))
        .where("first.doc != last").select("seed", F.col("first.doc").alias("other"), F.col("first.at").alias("other_at"))
    )
    repeated = scratch.store(seeds.join(first, "seed"))
    scratch.drop(seeds)
    matches = repeated.where("doc != other").select("doc", "other", "at", "other_at")
    chains = scratch.store(
        matches.union(_joint_matches(repeated, scratch)).repartition(partitions, "doc", "other")
        .sortWithinPartitions("doc", "other", "at", "other_at")
        .mapInArrow(_chain, _CHAINS_SQL))
    scratch.drop(repeated)

    # a document has no more stretches than it has seeds, however many others share them
    stretches = (
        chains.select("doc", "start", "end")
        .union(chains.select("other", "other_start", "other_end")).distinct()
        .groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("stretches"))
    )
    words = scratch.store(
        texts.withColumnRenamed("key", "doc").join(stretches, "doc")
        .mapInArrow(_cut_words, "doc long, start int, end int, words binary"))
    others = words.toDF("other", "other_start", "other_end", "other_words")
    found = (
        chains.join(words, ["doc", "start", "end"]).join(others, ["other", "other_start", "other_end"])
        .mapInArrow(_align, ", ".join(f"{name} long" for name in _FOUND)).distinct()
    )
    return found.withColumnsRenamed({"doc": key, "other": f"other_{key}"})


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones."""
    return shared_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
