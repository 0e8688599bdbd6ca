"""Exact best matches of query vectors by inner product, with a three-phase threshold.

Every task scores its own vectors on the first half of their components.

1. It completes the scores of the vectors that lead by that half and reports
   the best scores for each query. The k-th best reported score of all tasks
   is a safe cutoff, since at least k vectors reach it.
2. The cutoffs are broadcast. A task now completes only those scores that can
   still reach the cutoff, because the rest of a score is at most the product
   of the lengths of the two second halves. It returns at most its k best.
3. The few entries that all tasks return for a query are ranked.

Queries are a stated set that meets all vectors; they are taken in blocks of
bounded size, so neither a broadcast nor a task's memory grows with the data.

Results: components must be whole numbers held as doubles, so that scores are
exact; shorter vectors count as filled up with zeros; NULL vectors and vectors
with a NULL component take no part; equal scores go to the smaller id; a query
never matches rows with its own id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.store import Scratch

QUERIES_AT_ONCE = 4096
VECTORS_AT_ONCE = 1024
PAIRS_AT_ONCE = 1 << 18
LEVELS = 64  # whole steps for a component of one


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.repeat(np.arange(len(column)), sizes)
    found = np.zeros((len(column), width))
    found[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return found


def _halves(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray,
            ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of vectors: their ids, the vectors, and their first-half scores for each query."""
    half = queries.shape[1] // 2
    for batch in batches:
        for start in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(start, VECTORS_AT_ONCE)
            vectors, names = matrix(part.column("vector"), queries.shape[1]), part.column("id").to_numpy()
            scores = queries[:, :half] @ vectors[:, :half].T
            scores[ids[:, None] == names[None, :]] = -np.inf
            yield names, vectors, scores


def _complete(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray, down: np.ndarray,
              across: np.ndarray) -> np.ndarray:
    """Whole scores of chosen pairs."""
    half = queries.shape[1] // 2
    found = scores[down, across]
    for start in range(0, len(down), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        found[part] += np.einsum("ij,ij->i", queries[down[part], half:], vectors[across[part], half:])
    return found


def _leading_scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray,
                    k: int) -> Iterator[pa.RecordBatch]:
    """First phase: the best whole scores among vectors that lead by their first half."""
    best = np.full((len(ids), k), -np.inf)
    for _, vectors, scores in _halves(batches, ids, queries):
        width = min(k, scores.shape[1])
        lead = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        down = np.repeat(np.arange(len(ids)), width)
        whole = _complete(scores, queries, vectors, down, lead.ravel()).reshape(len(ids), width)
        best = -np.partition(-np.concatenate([best, whole], axis=1), k - 1, axis=1)[:, :k]
    query, place = np.nonzero(np.isfinite(best))
    yield pa.RecordBatch.from_pydict({"query_id": ids[query], "score": best[query, place]})


def _sufficient_entries(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray,
                        cutoffs: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Second phase: entries at or above the cutoffs, the k best of this task for each query."""
    half = queries.shape[1] // 2
    lengths = np.sqrt((queries[:, half:] ** 2).sum(axis=1))
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    for names, vectors, scores in _halves(batches, ids, queries):
        most = scores + lengths[:, None] * np.sqrt((vectors[:, half:] ** 2).sum(axis=1))[None, :]
        down, across = np.nonzero((most >= cutoffs[:, None] - 1e-6 * np.abs(cutoffs[:, None]) - 1) & np.isfinite(scores))
        whole = _complete(scores, queries, vectors, down, across)
        kept = whole >= cutoffs[down]
        held = [np.concatenate(pair) for pair in zip(held, (down[kept], names[across[kept]], whole[kept]))]
        order = np.lexsort((held[1], -held[2], held[0]))
        query = held[0][order]
        turn = np.arange(len(query)) - np.searchsorted(query, query)
        held = [column[order[turn < k]] for column in held]
    yield pa.RecordBatch.from_pydict(
        {"query_id": ids[held[0]], "vec_id": held[1], "score": held[2].astype(np.int64)})


def best_matches(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id",
                 vector: str = "vector") -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; fewer
    than ``k`` rows for a query if there are not so many other vectors.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "best-matches")

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        return rows.where("id is not null and vector is not null and forall(vector, x -> x is not null)")

    rows, wanted = usable(vectors), usable(queries)
    width = max(2, rows.union(wanted).agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = wanted.count() // QUERIES_AT_ONCE + 1
    found = []
    for block in range(blocks):
        some = wanted.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).dropDuplicates(["id"]).toArrow()
        if not some.num_rows:
            continue
        some = some.combine_chunks()
        ids = some.column("id").to_numpy()
        shared = spark.sparkContext.broadcast((ids, matrix(some.column("vector").chunk(0), width)))
        leading = rows.mapInArrow(lambda b, s=shared: _leading_scores(b, *s.value, k), "query_id long, score double")
        ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"))))
        cutoff = {r.query_id: r.score for r in ranked.where(F.col("rank") == k).collect()}
        cutoffs = spark.sparkContext.broadcast(np.array([cutoff.get(i, -np.inf) for i in ids.tolist()]))
        found.append(scratch.store(rows.mapInArrow(
            lambda b, s=shared, c=cutoffs: _sufficient_entries(b, *s.value, c.value, k),
            "query_id long, vec_id long, score long")))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_embedding_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on whole-number components."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = embeddings.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(LEVELS * x.cast("double")).cast("double")).alias("vector"))
    return best_matches(whole, whole.where(F.col("vec_id") % 20 == 0), 20)
