"""Groups of near-identical vectors, found with a product-quantised index.

Identical vectors of a label are first taken together as one class. The classes
go to the inverted list of their nearest coarse centre, and what remains of
each vector is stored as one code byte for every subspace. A vector then meets
its own list and those whose border it is close to (the probes). In a list,
table lookups of subspace distances, lowered by the known error of the code,
rule out nearly all others, and the cosine of the rest is computed exactly.

A pair at the least cosine is at most ``r`` apart on the unit sphere. If it is
split by the border between two lists, its part across the border is at most
``r``, and about ``r / sqrt(width)`` for a difference in no special direction.
Probes reach ``REACH`` times that far, and never farther than ``r``: with up to
16 components no link is lost, and with more only links whose difference points
straight at a border.

Centres and codes are fitted on at most ``SAMPLE`` classes spread by a hash;
every vector is indexed. Lists are split into chunks of bounded size, so
crowded ones (many near copies) are shared by many tasks. Tasks report link
counts and one tie to a group for each vector, never all pairs.

Results: only vectors with the same label link, and NULL labels link with
nothing. Nor do vectors that are NULL, empty, zero or hold NULL or non-finite
components. Shorter vectors count as filled up with zeros. Repeated ids are
separate vectors in the counts; a NULL id is counted but is never a group's id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.components import connected_components
from martforge.llm.nearest import matrix
from martforge.llm.store import Scratch
from martforge.llm.text import grouped

LEAST_COSINE = 0.98
SAMPLE = 16_384
LIST_SIZE = 1_000  # vectors wanted in a list of the most frequent label
MOST_LISTS = 4_096
CHUNK = 4_096  # indexed vectors compared in one task
REACH = 4.0
SUBSPACES = 8
CODEWORDS = 256
PAIRS_AT_ONCE = 1 << 18
_INDEX = ("label string, list int, home boolean, id long, copies long, vector array<double>, "
          "code binary, error double")


def unit_rows(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one; scaled first, so that extreme components don't overflow."""
    rows = matrix(column, width)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def _squares(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two small blocks."""
    return (one ** 2).sum(1)[:, None] - 2 * one @ other.T + (other ** 2).sum(1)[None, :]


def _cluster(rows: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Centres by Lloyd's rounds from evenly spaced rows; centres without rows stay."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        nearest = np.concatenate([_squares(rows[i:i + 1024], centres).argmin(1) for i in range(0, len(rows), 1024)])
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _spread(rows: np.ndarray) -> np.ndarray:
    """Rows without a near copy before them; many copies would draw many centres to one place."""
    small, alone = rows.astype(np.float32), []
    for start in range(0, len(rows), 512):
        near = small[start:start + 512] @ small[:start + 512].T > 0.9
        alone.append(near.argmax(axis=1) == start + np.arange(len(near)))  # the first near row is the row itself
    return rows[np.concatenate(alone)]


class ProductQuantiser:
    """Coarse centres, and codewords for the residuals in each subspace."""

    def __init__(self, sample: np.ndarray, lists: int):
        sample = _spread(sample)
        self.centres = _cluster(sample, lists)
        self.width = sample.shape[1]
        self.cuts = np.linspace(0, self.width, min(SUBSPACES, self.width) + 1).astype(int)
        residuals = sample - self.centres[_squares(sample, self.centres).argmin(1)]
        self.words = [_cluster(residuals[:, a:b], CODEWORDS) for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code byte for every subspace, and how far the coded vector is from the true one."""
        parts = [_squares(residuals[:, a:b], words) for a, b, words in zip(self.cuts, self.cuts[1:], self.words)]
        codes = np.stack([part.argmin(1) for part in parts], axis=1).astype(np.uint8)
        return codes, np.sqrt(np.maximum(sum(part.min(1) for part in parts), 0))

    def probes(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own list, and pairs of rows and other lists whose border is within reach."""
        away = _squares(rows, self.centres)
        home = away.argmin(1)
        margin = away - away[np.arange(len(rows)), home][:, None]
        apart = np.sqrt(np.maximum(_squares(self.centres[home], self.centres), 0))
        row, other = np.nonzero(margin <= 2 * reach * apart)
        earlier = other < home[row]  # the lower of two lists compares the pair
        return home, row[earlier], other[earlier]

    def coded_distances(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from exact residuals to coded ones, by table lookup."""
        total = np.zeros((len(residuals), len(codes)))
        for k, words in enumerate(self.words):
            table = _squares(residuals[:, self.cuts[k]:self.cuts[k + 1]], words)
            total += table[:, codes[:, k]]
        return np.sqrt(np.maximum(total, 0))


def _indexed(batches: Iterator[pa.RecordBatch], index: ProductQuantiser, reach: float) -> Iterator[pa.RecordBatch]:
    """Rows for a vector's own list, with its code, and for every list that it probes."""
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            part = batch.slice(start, 1024)
            rows = unit_rows(part.column("vector"), index.width)
            home, row, other = index.probes(rows, reach)
            codes, errors = index.encode(rows - index.centres[home])
            every = np.concatenate([np.arange(len(rows)), row])
            code = pa.array([c.tobytes() for c in codes] + [None] * len(row), pa.binary())
            taken = part.take(pa.array(every))
            yield pa.RecordBatch.from_pydict({
                "label": taken.column("label"), "list": np.concatenate([home, other]).astype(np.int32),
                "home": np.arange(len(every)) < len(rows), "id": taken.column("id"), "copies": taken.column("copies"),
                "vector": taken.column("vector"), "code": code, "error": np.concatenate([errors, np.zeros(len(row))])})


class _Chunk:
    """One chunk of a list: the indexed vectors, their link counts and their groups so far."""

    def __init__(self, members: pa.Table, index: ProductQuantiser, least: float):
        self.index, self.least = index, least
        self.ids, self.copies, self.rows = self._read(members)
        self.centre = index.centres[members.column("list")[0].as_py()]
        codes = members.column("code").to_pylist()
        self.codes = np.frombuffer(b"".join(codes), np.uint8).reshape(len(codes), -1)
        self.errors = members.column("error").to_numpy()
        self.links = np.zeros(len(self.ids), np.int64)
        self.group = np.arange(len(self.ids))

    def _read(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = table.column("vector").combine_chunks()
        vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
        return table.column("id").to_numpy(), table.column("copies").to_numpy(), unit_rows(vectors, self.index.width)

    def compare_members(self) -> None:
        for start, row, member in self._pairs(self.rows, among_members=True):
            row = row + start
            np.add.at(self.links, row, self.copies[member])
            np.add.at(self.links, member, self.copies[row])
            self.group = _merged(self.group, row, member)

    def compare(self, visitors: pa.Table) -> pa.RecordBatch:
        """Links and a tie for every visitor; the members' counts and groups are kept here."""
        ids, copies, rows = self._read(visitors)
        links, size = np.zeros(len(ids), np.int64), len(self.ids)
        group = np.concatenate([self.group, size + np.arange(len(ids))])
        for start, row, member in self._pairs(rows):
            row = row + start
            np.add.at(links, row, self.copies[member])
            np.add.at(self.links, member, copies[row])
            group = _merged(group, size + row, member)
        self.group = group[:size]
        ties = np.where(group[size:] < size, self.ids[np.minimum(group[size:], size - 1)], ids)
        return pa.RecordBatch.from_pydict({"id": ids, "tie": ties, "links": links})

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": self.ids, "tie": self.ids[self.group], "links": self.links})

    def _pairs(self, rows: np.ndarray, among_members: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Pairs of linked rows and members, a block of rows at a time."""
        farthest = np.sqrt(2 - 2 * self.least) + self.errors + 1e-6
        height = max(1, PAIRS_AT_ONCE // len(self.ids))
        for start in range(0, len(rows), height):
            block = rows[start:start + height]
            near = self.index.coded_distances(block - self.centre, self.codes) <= farthest
            if among_members:
                near &= np.arange(len(self.ids)) > start + np.arange(len(block))[:, None]
            row, member = np.nonzero(near)
            linked = np.einsum("ij,ij->i", block[row], self.rows[member]) >= self.least
            yield start, row[linked], member[linked]


def _merged(group: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Groups (named by their first place) after joining pairs of places."""
    while True:
        a, b = group[one], group[other]
        apart = a != b
        if not apart.any():
            return group
        one, other, a, b = one[apart], other[apart], a[apart], b[apart]
        group = group.copy()
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _compared(batches: Iterator[pa.RecordBatch], index: ProductQuantiser, least: float) -> Iterator[pa.RecordBatch]:
    """Chunks arrive one after the other, each with its members before its visitors."""
    chunk, current = None, None
    for table in grouped(batches, ["label", "list", "chunk", "visits", "part"]):
        key = tuple(table.column(name)[0].as_py() for name in ("label", "list", "chunk"))
        if table.column("visits")[0].as_py():
            if key == current:
                yield chunk.compare(table)
            continue  # nobody lives in the chunk
        if chunk:
            yield chunk.result()
        chunk, current = _Chunk(table, index, least), key
        chunk.compare_members()
    if chunk:
        yield chunk.result()


def _fit(classes: DataFrame, width: int) -> ProductQuantiser:
    """An index whose lists suit the most frequent label."""
    sizes = classes.groupBy("label").count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()
    share = F.lit(int(min(1.0, 1.2 * SAMPLE / sizes["all"]) * (1 << 30)))
    spread = classes.where(F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) < share)
    sample = spread.select("vector").limit(SAMPLE).toArrow().combine_chunks().column("vector").chunk(0)
    return ProductQuantiser(unit_rows(sample, width), min(MOST_LISTS, sizes["largest"] // LIST_SIZE + 1))


def _placed(indexed: DataFrame) -> DataFrame:
    """Give every vector its place in its list's chunks.

    It lives in one chunk of its own list and visits the chunks before that
    one; in other lists it visits all chunks. ``part`` bounds the visitors that
    are compared together.
    """
    chunks = indexed.where("home").groupBy("label", "list").agg(
        F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    own = F.when(F.col("home"), F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")).otherwise(-1)
    last = F.when(F.col("home"), F.col("own")).otherwise(F.col("chunks") - 1)
    return (
        indexed.join(chunks, ["label", "list"]).withColumn("own", own)
        .withColumn("chunk", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("visits", F.col("chunk") != F.col("own"))
        .withColumn("part", F.when(F.col("visits"), F.pmod(F.hash("id"), 8 * F.col("chunks"))).otherwise(0))
        .drop("own", "chunks", "home")
    )


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Links and groups of vectors with a label in common and at least this cosine.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Returns for every
    row ``vec_id``, ``n_links`` (other vectors linked with it directly),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``kept`` (whether it is that one).
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "near-vectors")
    usable = F.expr(
        "label is not null and exists(vector, x -> x != 0) and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).withColumn("digest", F.when(usable, F.sha2(F.to_json("vector"), 256)))
    classes = scratch.store(rows.where("digest is not null").groupBy("label", "digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("vector").alias("vector"),
    ).withColumn("id", F.monotonically_increasing_id()))
    alone = rows.where("digest is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if classes.isEmpty():
        return alone

    width = classes.agg(F.max(F.size("vector"))).first()[0]
    index = spark.sparkContext.broadcast(_fit(classes, width))  # its size has a fixed bound
    distance = (2 - 2 * least_cosine) ** 0.5
    reach = min(distance, REACH * distance / width ** 0.5)
    indexed = scratch.store(classes.select("label", "id", "copies", "vector").mapInArrow(
        lambda batches: _indexed(batches, index.value, reach), _INDEX))
    chunk = ["label", "list", "chunk"]
    found = scratch.store(
        _placed(indexed).repartition(*chunk).sortWithinPartitions(*chunk, "visits", "part")
        .mapInArrow(lambda batches: _compared(batches, index.value, least_cosine), "id long, tie long, links long"))

    groups = connected_components(found.select(F.col("id").alias("a"), F.col("tie").alias("b")), scratch)
    grouped_classes = classes.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "label", "digest", "first_id", "copies", F.coalesce("component", "id").alias("component"))
    smallest = grouped_classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = scratch.store(grouped_classes.join(smallest, "component").join(links, "id").select(
        "label", "digest", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"))
    return rows.select("vec_id", "label", "digest").join(known, ["label", "digest"]).select(
        "vec_id", "n_links", "component_id", F.equal_null("vec_id", "component_id").alias("kept")).union(alone)


def run_embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near copies among all embeddings."""
    return near_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
