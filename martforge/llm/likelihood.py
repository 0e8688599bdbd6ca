"""Log-probability of texts under a hashed maximum-entropy language model.

The model splits the probability of a word in two. A softmax over word classes
sees the words before through hashed features: the previous word, the one
before it (a skip feature), and both together. Inside its class a word has its
relative frequency in the whole corpus. Frequent words share classes of about
equal weight; all rare words are one class.

Word counts cover every training text. Words that make up more than a fixed
share of the corpus are few at any size and are broadcast; the counts of rare
words are joined to the texts that hold them. The class weights are trained on
every training text too: each task takes gradient steps over its part of the
texts, and the changes are merged in blocks of weights. A weight's change counts
by how often the task saw its feature, so a context that only one part of the
corpus has is learned in full.

Results: NULL and empty texts hold only the end of the text; texts with the
same key are scored as one; without training texts every word is equally new
and scores are those of the smoothing alone; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.store import Scratch
from martforge.llm.text import ASCII_SPACE, byte_classes, mix, text_slices, word_hashes

END = np.uint64(0x454E44)  # stands for the end of a text among the word hashes
ADDED = 0.1  # to every count
FREQUENT_SHARE = 2_000_000  # a word is frequent above one in so many tokens, so there are fewer frequent words
CLASSES = 32
BUCKET_BITS = 14
TASK_TOKENS = 4_000_000  # a training task has about this many at least, so that changes stay small beside the texts
BLOCK_ROWS = 256  # of weights that are merged together
ROUNDS = 4
STEP = 0.3
TOGETHER = 16_384


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's first token."""
    words, first = word_hashes(texts, byte_classes(ASCII_SPACE))
    return np.insert(words, first[1:], END), first + np.arange(len(first))


@dataclass
class Vocabulary:
    """Frequent words by hash, and totals of the training texts."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    total: int
    distinct: int
    class_total: np.ndarray
    class_words: np.ndarray

    def find(self, words: np.ndarray) -> np.ndarray:
        """Number of each word among the frequent ones, from 1; zero for rare words."""
        if not len(self.words):
            return np.zeros(len(words), np.int64)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place + 1, 0)


def build_vocabulary(words: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> Vocabulary:
    """Put frequent words into classes of about equal weight, most frequent first; class 0 is for rare words."""
    order = np.lexsort((words, -counts))
    before = np.cumsum(counts[order]) - counts[order]
    classes = np.empty(len(words), np.int64)
    classes[order] = 1 + before * (CLASSES - 1) // max(1, counts.sum())
    by_hash = np.argsort(words)
    class_total = np.bincount(classes, counts, CLASSES)
    class_words = np.bincount(classes, minlength=CLASSES)
    class_total[0], class_words[0] = total - counts.sum(), distinct - len(words) + 1  # and one for all new words
    return Vocabulary(words[by_hash], counts[by_hash], classes[by_hash], total, distinct, class_total, class_words)


def context_features(known: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three hashed features of each token: previous word, the one before, and both."""
    place = np.arange(len(known)) - np.repeat(first[:-1], np.diff(first))
    one, two = np.zeros((2, len(known)), np.uint64)
    one[1:], two[2:] = known[:-1] + 1, known[:-2] + 1
    one[place < 1] = 0
    two[place < 2] = 0
    kinds = np.stack([one * np.uint64(4) + np.uint64(1), two * np.uint64(4) + np.uint64(2),
                      ((one << np.uint64(31)) ^ two) * np.uint64(4) + np.uint64(3)])
    return (mix(kinds) >> np.uint64(64 - BUCKET_BITS)).astype(np.intp)


def class_log_odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class for each token."""
    scores = weights.take(features[0], axis=0)
    scores += weights.take(features[1], axis=0)
    scores += weights.take(features[2], axis=0)
    scores += weights[-1]
    scores -= scores.max(axis=1, keepdims=True)
    scores -= np.log(np.exp(scores) @ np.ones((scores.shape[1], 1), scores.dtype))
    return scores


def gradient_steps(features: np.ndarray, classes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights after one pass over the tokens with steps that shrink for often seen features."""
    weights, squares = weights.copy(), np.full_like(weights, 1e-2)
    by_class, slope, step = np.empty(weights.shape[::-1], weights.dtype), np.empty_like(weights), np.empty_like(weights)
    for start in range(0, len(classes), TOGETHER):
        part = features[:, start:start + TOGETHER]
        wanted = classes[start:start + TOGETHER]
        error = class_log_odds(part, weights)
        np.exp(error, out=error)
        error[np.arange(len(wanted)), wanted] -= 1
        kinds = part.ravel()
        for number, column in enumerate(np.ascontiguousarray(error.T, np.float64)):
            by_class[number] = np.bincount(kinds, np.tile(column, len(part)), len(weights))
        slope[:] = by_class.T
        slope[-1] = error.sum(axis=0)
        slope /= len(wanted) ** 0.5
        squares += np.multiply(slope, slope, out=step)
        np.sqrt(squares, out=step)
        np.divide(slope, step, out=step)
        step *= STEP
        weights -= step
    return weights


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean change of every block of weights, by how often each task saw the features."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, seen, change in zip(*(batch.column(name).to_pylist() for name in ("block", "seen", "change"))):
            times = np.frombuffer(seen, np.int64)
            moved = np.frombuffer(change, np.float32).reshape(-1, CLASSES) * times[:, None].astype(np.float64)
            before = sums.get(block, (0, 0))
            sums[block] = before[0] + times, before[1] + moved
    for block, (times, moved) in sums.items():
        mean = (moved / np.maximum(times, 1)[:, None]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "change": [mean.tobytes()]})


def train_classes(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Merge the changes that the tasks make, for a few rounds. The last row of weights is for no feature."""
    context = texts.sparkSession.sparkContext
    texts = texts.coalesce(max(context.defaultParallelism, vocabulary.total // TASK_TOKENS))
    weights = np.zeros(((1 << BUCKET_BITS) + 1, CLASSES), np.float32)
    for _ in range(ROUNDS):
        shared = context.broadcast((vocabulary, weights))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words_of, start = shared.value
            now, seen = start, np.zeros(len(start), np.int64)
            for batch in text_slices(batches):
                words, first = tokens(batch.column("text"))
                known = words_of.find(words)
                features = context_features(known, first)
                now = gradient_steps(features, np.concatenate([[0], words_of.classes])[known], now)
                seen += np.bincount(features.ravel(), minlength=len(seen))
                seen[-1] += len(words)
            for at in range(0, len(start) if seen[-1] else 0, BLOCK_ROWS):
                part = slice(at, at + BLOCK_ROWS)
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([at // BLOCK_ROWS], pa.int32()), "seen": [seen[part].tobytes()],
                    "change": [(now[part] - start[part]).tobytes()]})

        changes = (
            texts.mapInArrow(train, "block int, seen binary, change binary").repartition("block")
            .mapInArrow(_merge, "block int, change binary").collect())
        weights = weights.copy()
        for row in changes:
            part = slice(row.block * BLOCK_ROWS, (row.block + 1) * BLOCK_ROWS)
            weights[part] += np.frombuffer(row.change, np.float32).reshape(-1, CLASSES)
        shared.unpersist()
    return weights


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, max_bytes=32 << 20):
        words, counts = np.unique(tokens(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": words.view(np.int64), "n": counts})


def _score(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each text's sums over frequent words, and its rare words with their number."""
    v = vocabulary
    classes = np.concatenate([[0], v.classes])
    counts = np.concatenate([[0], v.counts])
    base = np.log10((counts + ADDED) / (v.total + ADDED * (v.distinct + 1)))
    inside = np.log10((counts + ADDED) / (v.class_total + ADDED * v.class_words)[classes])
    base[0] = inside[0] = 0  # added once the counts of rare words are known
    for batch in text_slices(batches, max_bytes=1 << 20):
        words, first = tokens(batch.column("text"))
        known = v.find(words)
        features = context_features(known, first)
        score = inside[known]
        for start in range(0, len(words), TOGETHER):
            part = slice(start, start + TOGETHER)
            odds = class_log_odds(features[:, part], weights)
            score[part] += odds[np.arange(len(odds)), classes[known[part]]] / np.log(10)
        keys = batch.column("key").to_numpy()
        rare = np.flatnonzero(known == 0)
        owner = np.searchsorted(first, rare, "right") - 1
        order = np.lexsort((words[rare], owner))
        owner, found = owner[order], words[rare][order]
        new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])])[:len(found)])
        times = np.diff(np.append(new, len(found)))
        zeros = np.zeros(len(new))
        # a text's own row goes with a word that no text holds, so that these rows spread
        yield pa.RecordBatch.from_pydict({
            "key": np.concatenate([keys, keys[owner[new]]]),
            "word": np.concatenate([mix(keys.astype(np.uint64)), found[new]]).view(np.int64),
            "rare": np.concatenate([np.zeros(len(keys), np.int64), times]),
            "n_tokens": np.concatenate([np.diff(first), np.zeros(len(new), np.int64)]),
            "n_known": np.concatenate([np.add.reduceat((known > 0).astype(np.int64), first[:-1]), np.zeros(len(new), np.int64)]),
            "base_score": np.concatenate([np.add.reduceat(base[known], first[:-1]), zeros]),
            "score": np.concatenate([np.add.reduceat(score, first[:-1]), zeros]),
        })


def score_texts(frame: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of the training texts.

    Returns ``key`` (an integer), ``n_tokens``, ``n_known`` (tokens that occur
    in training), ``train_tokens``, ``base_score`` (log10 by smoothed word
    frequency alone) and ``score`` (log10 by the model).
    """
    spark = frame.sparkSession
    scratch = Scratch(spark, "likelihood")
    learned = training.select(F.col(text).alias("text"))
    counts = scratch.store(learned.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * FREQUENT_SHARE > total).toPandas()
    vocabulary = build_vocabulary(
        frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), total, distinct)

    model = spark.sparkContext.broadcast((vocabulary, train_classes(learned, vocabulary)))

    parts = frame.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(
        lambda rows: _score(rows, *model.value),
        "key long, word long, rare long, n_tokens long, n_known long, base_score double, score double")
    rare_total = float(vocabulary.class_total[0] + ADDED * vocabulary.class_words[0])
    n = F.coalesce("n", F.lit(0))
    return (
        parts.join(counts, "word", "left")
        .groupBy("key").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(n > 0, F.col("rare")).otherwise(0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum(F.col("base_score") + F.col("rare") * F.log10((n + ADDED) / (total + ADDED * (distinct + 1))))
            .alias("base_score"),
            F.sum(F.col("score") + F.col("rare") * F.log10((n + ADDED) / rare_total)).alias("score"))
        .withColumnRenamed("key", key)
    )


def run_document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document; one in ten is held out of training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = score_texts(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
