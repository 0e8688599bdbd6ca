"""Join of documents whose word n-gram sets are alike, by blocked sparse products.

The overlap of two documents is an entry of the product of the document by
n-gram matrix with its transpose. Three bounds that follow from the sizes of
the sets keep that product small, and none of them loses a pair:

* a document can only reach the similarity if enough of its n-grams occur in
  other documents, so first every n-gram is looked up in its own hash range
  and documents with too many n-grams of their own are set aside;
* two similar documents share one of their rarest shared n-grams, so these
  tie documents into families, and only families are multiplied;
* inside a block of the product, rows without enough overlapping n-grams and
  pairs below the overlap that their sizes call for are discarded.

Documents with the same set are one row of the matrix. A family larger than a
block is multiplied in pairs of blocks by different tasks, which return the
components they find and never the pairs.

Results: documents with NULL, empty or blank text have an empty set and are
linked with nothing; documents with fewer words than an n-gram have one n-gram
of all their words; repeated rows of one id count as one document if their
texts agree. Columns other than the key and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.store import Scratch
from martforge.llm.text import ASCII_SPACE, byte_classes, gram_hashes, grouped, mix, text_slices, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_ROWS = 1024
BLOCK_COLUMNS = 4096
RANGES_PER_PARTITION = 4
_LOW_48 = np.uint64((1 << 48) - 1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words."""
    words, first = word_hashes(texts, byte_classes(ASCII_SPACE))
    grams = gram_hashes(words, size)
    sets = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - start >= size:
            sets.append(np.unique(grams[start:end - size + 1]))
        else:
            sets.append(gram_hashes(words[start:end], end - start) if end > start else words[:0])
    return sets


def needed_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Least overlap a set of this size has with any set similar to it."""
    return -(-size * percent // 100)


def _incidence(batches: Iterator[pa.RecordBatch], ranges: int, size: int) -> Iterator[pa.RecordBatch]:
    """The matrix in pieces: one row for each slice of documents and range of n-gram hashes.

    One row of each slice also carries its documents' ids, set sizes and set digests.
    """
    part = TaskContext.get().partitionId()
    for number, rows in enumerate(text_slices(batches)):
        sets = shingle_sets(rows.column("text"), size)
        sizes = np.array([len(s) for s in sets], np.int64)
        flat = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), sizes)
        digest = np.zeros((2, len(sets)), np.uint64)
        np.add.at(digest[0], owner, mix(flat))
        np.add.at(digest[1], owner, mix(flat ^ np.uint64(0x5DEECE66D)))
        at = ((flat >> np.uint64(48)).astype(np.int64) * ranges >> 16).astype(np.uint16)
        order = np.argsort(at, kind="stable")
        low = np.ascontiguousarray((flat[order] & _LOW_48).astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :6]
        owner = owner[order]
        cuts = np.searchsorted(at[order], np.arange(ranges + 1))
        piece = part << 32 | number
        found = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
        columns = {
            "range": [*found, number % ranges],
            "piece": [piece] * (len(found) + 1),
            "grams": [*(low[cuts[r]:cuts[r + 1]].tobytes() for r in found), None],
            "owners": [*(np.bincount(owner[cuts[r]:cuts[r + 1]], minlength=len(sets)).astype("<u4").tobytes()
                         for r in found), None],
            "documents": [None] * len(found) + [
                np.stack([rows.column("key").to_numpy().astype(np.int64), sizes, *digest.view(np.int64)]).tobytes()],
        }
        yield pa.RecordBatch.from_pydict(columns, schema=_PIECES)


_PIECES = pa.schema([("range", pa.int32()), ("piece", pa.int64()), ("grams", pa.binary()),
                     ("owners", pa.binary()), ("documents", pa.binary())])
_PIECES_SQL = "range int, piece long, grams binary, owners binary, documents binary"


def _shared_grams(rows: pa.Table) -> pa.Table:
    """For one hash range: keep the n-grams that two documents or more have, with their counts."""
    columns = rows.to_pydict()
    held = [i for i, grams in enumerate(columns["grams"]) if grams is not None]
    padded = []
    for i in held:
        six = np.frombuffer(columns["grams"][i], np.uint8).reshape(-1, 6)
        eight = np.zeros((len(six), 8), np.uint8)
        eight[:, :6] = six
        padded.append(eight.view("<u8").ravel())
    if padded:
        _, which, counts = np.unique(np.concatenate(padded), return_inverse=True, return_counts=True)
        counts = counts[which]
        start = 0
        for i, grams in zip(held, padded):
            count = counts[start:start + len(grams)]
            start += len(grams)
            shared = count > 1
            runs = np.frombuffer(columns["owners"][i], "<u4")
            owner = np.repeat(np.arange(len(runs)), runs)[shared]
            high = np.uint64(columns["range"][i]) << np.uint64(48)
            columns["grams"][i] = np.stack([grams[shared] | high, count[shared].astype(np.uint64)]).tobytes()
            columns["owners"][i] = np.bincount(owner, minlength=len(runs)).astype("<u4").tobytes()
    return pa.Table.from_pydict(columns, schema=_PIECES)


def _candidates(rows: pa.Table, percent: int) -> pa.Table:
    """For one slice of documents: their sizes, and the shared n-grams of those that may be linked."""
    columns = rows.to_pydict()
    ids, sizes, digest_a, digest_b = np.frombuffer(
        next(d for d in columns["documents"] if d is not None), np.int64).reshape(4, -1)
    grams, counts, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for packed, runs in zip(columns["grams"], columns["owners"]):
        if packed is not None:
            pair = np.frombuffer(packed, np.uint64).reshape(2, -1)
            grams.append(pair[0])
            counts.append(pair[1])
            owners.append(np.repeat(np.arange(len(ids)), np.frombuffer(runs, "<u4")))
    grams, counts, owners = map(np.concatenate, (grams, counts, owners))
    order = np.lexsort((grams, counts, owners))
    cuts = np.searchsorted(owners[order], np.arange(len(ids) + 1))
    # of n n-grams, n - needed + 1 must include a shared one; the unshared ones count as the rarest
    links = np.diff(cuts) - needed_overlap(sizes, percent) + 1
    shared = [grams[order[cuts[i]:cuts[i + 1]]] if links[i] > 0 and sizes[i] else None for i in range(len(ids))]
    return pa.table({
        "key": ids, "size": sizes, "digest_a": digest_a, "digest_b": digest_b,
        "links": pa.array(np.maximum(links, 0), pa.int32()),
        "shared": pa.array([None if s is None else s.tobytes() for s in shared], pa.binary()),
    })


def _first_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rarest shared n-grams of each candidate, by which similar ones find each other."""
    for batch in batches:
        links = batch.column("links").to_numpy()
        grams = [np.frombuffer(s, np.int64)[:n] for s, n in zip(batch.column("shared").to_pylist(), links)]
        if grams:
            yield pa.RecordBatch.from_pydict(
                {"gram": np.concatenate(grams), "node": np.repeat(batch.column("node").to_numpy(), links)})


def similar_pairs(sets: list[np.ndarray], sizes: np.ndarray, percent: int,
                  left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which of the ``left`` rows (down) are similar to which of the ``right`` rows (across).

    The overlaps are summed over blocks of columns of the sparse matrix.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = counts[column] > 1
    able = np.bincount(owner[kept], minlength=len(sets)) >= needed_overlap(sizes, percent)
    left, right = left[able[left]], right[able[right]]
    kept &= able[owner]
    owner = owner[kept]
    _, column = np.unique(column[kept], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + BLOCK_COLUMNS)))
        block = np.zeros((len(sets), BLOCK_COLUMNS), np.float32)
        block[owner[part], column[part] - start] = 1
        overlap += block[left] @ block[right].T
    together = sizes[left][:, None] + sizes[right][None, :] - overlap
    down, across = np.nonzero(100 * overlap.astype(np.float64) >= percent * together)
    return np.stack([left[down], right[across]])


def _forest(pairs: np.ndarray, count: int) -> np.ndarray:
    """Smallest row that each of ``count`` rows can reach through the pairs."""
    lowest = np.arange(count)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, pairs[0], lowest[pairs[1]])
        np.minimum.at(lowest, pairs[1], lowest[pairs[0]])
        lowest = lowest[lowest]
        if (before == lowest).all():
            return lowest


def _multiply(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links found in each tile of a family's product, as a forest."""
    for tile in grouped(batches, ["family", "low", "high"]):
        if tile.num_rows < 2:
            continue
        nodes = tile.column("node").to_numpy()
        order = np.argsort(nodes)
        nodes, block = nodes[order], tile.column("block").to_numpy()[order]
        shared = tile.column("shared").to_pylist()
        sets = [np.frombuffer(shared[i], np.uint64) for i in order]
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        pairs = similar_pairs(sets, tile.column("size").to_numpy()[order], percent,
                              np.flatnonzero(block == low), np.flatnonzero(block == high))
        lowest = _forest(pairs, len(nodes))
        linked = np.flatnonzero(lowest != np.arange(len(nodes)))
        yield pa.RecordBatch.from_pydict({"a": nodes[linked], "b": nodes[lowest[linked]]})


def similar_documents(frame: DataFrame, key: str = "doc_id", text: str = "text",
                      words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Returns ``key`` (an integer), ``n_shingles`` and ``component_id``, the
    smallest key that can be reached through links, a document's own included.
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "similar-documents")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(1 << 16, RANGES_PER_PARTITION * partitions)

    texts = frame.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    shared = (
        texts.mapInArrow(lambda rows: _incidence(rows, ranges, words), _PIECES_SQL)
        .groupBy("range").applyInArrow(_shared_grams, _PIECES_SQL)
    )
    documents = scratch.store(shared.groupBy("piece").applyInArrow(
        lambda rows: _candidates(rows, percent),
        "key long, size long, digest_a long, digest_b long, links int, shared binary"))

    # documents with one set are one node, named after the smallest id
    digest = ["digest_a", "digest_b", "size"]
    nodes = documents.where("shared is not null").groupBy(digest).agg(F.min("key").alias("node"))
    rows = scratch.store(
        documents.where("shared is not null").join(nodes.withColumnRenamed("node", "key"), [*digest, "key"], "left_semi")
        .select(F.col("key").alias("node"), "size", "links", "shared"))

    grams = scratch.store(rows.mapInArrow(_first_grams, "gram long, node long"))
    first = grams.groupBy("gram").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b != last")
    families = connected_components(grams.join(first, "gram").select(F.col("node").alias("a"), "b"), scratch)

    # a family's own smallest node carries no label
    labels = families.union(families.select(F.col("component").alias("node"), "component").distinct())
    blocks = (
        labels.join(labels.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")),
                    "component")
        .select("node", F.col("component").alias("family"), "blocks",
                F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    )
    tiles = (
        rows.join(blocks, "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "node", "size", "shared")
        .repartition(partitions, "family", "low", "high").sortWithinPartitions("family", "low", "high")
    )
    links = connected_components(tiles.mapInArrow(lambda rows: _multiply(rows, percent), "a long, b long"), scratch)

    # stored, so that Spark can split the join below where very many documents have one set
    members = scratch.store(
        nodes.join(links, "node", "left")
        .select(*digest, F.coalesce("component", "node").alias("component_id")))
    return (
        documents.select("key", *digest).join(members, digest, "left")
        .select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                F.when(F.col("size") > 0, F.col("component_id")).alias("component_id"))
        .withColumn("component_id", F.coalesce("component_id", key))
    )


def run_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
