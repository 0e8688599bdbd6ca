"""Language identification by prediction by partial matching (PPM).

For each language a context tree over bytes holds how often each byte followed
each context of up to three bytes in sample texts. A byte that never followed
the longest known context costs an escape and is then predicted from the next
shorter one, down to even odds for all 256 bytes. The statistics stay frozen
while texts are scored, so the code length of every byte in every context is
computed once, and scoring a text only adds up looked-up lengths. A text goes
to the language that encodes it in the fewest bits.

Results: texts that are NULL or have no letter are ``und`` with score 0, as is
every text when nothing could be learned; ties go to the first language by
name; repeated rows are scored one by one; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.text import text_bytes, text_slices

ORDER = 3
UNKNOWN = "und"
# The models are fitted on this many different texts of each language at most. The
# sample is spread evenly by a hash of the text; longer texts than this give an excerpt.
SAMPLE_TEXTS = 500
SAMPLE_TEXT_BYTES = 32_000
EXCERPT = rf"(?s)\p{{L}}.{{0,{SAMPLE_TEXT_BYTES // 4 - 1}}}"  # from the first letter on; a character has four bytes at most


@dataclass
class ContextTrees:
    """Code lengths of all languages over one tree of contexts."""

    languages: list[str]
    symbols: np.ndarray  # a number for each byte in the samples, zero for all others
    longer: list[np.ndarray]  # by order: context x earlier symbol -> context
    bits: np.ndarray  # context x symbol x language


def fit_languages(samples: dict[str, list[bytes]], order: int = ORDER) -> ContextTrees:
    """Count contexts in sample texts and turn the counts into code lengths."""
    languages = sorted(samples)
    texts = [np.frombuffer(b"\n".join(samples[name]), np.uint8) for name in languages]
    used = np.unique(np.concatenate(texts))
    symbols = np.zeros(256, np.uint8)
    symbols[used] = np.arange(1, len(used) + 1)
    texts = [symbols[text].astype(np.int64) for text in texts]
    width = len(used) + 1

    context = [np.zeros(len(text), np.int64) for text in texts]
    parents, first = np.zeros(1, np.int64), 0  # of the contexts of the present order
    bits = np.full((1, width, len(languages)), 8.0)
    longer = []
    for depth in range(order + 1):
        lengths = np.empty((len(parents), width, len(languages)))
        for at, text in enumerate(texts):
            full = context[at] >= first
            seen = np.zeros((len(parents), width))
            np.add.at(seen, (context[at][full] - first, text[full]), 1)
            total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
            escape = -np.log2(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1))
            coded = -np.log2(np.where(seen > 0, seen / np.maximum(total + kinds, 1), 1))
            lengths[:, :, at] = np.where(seen > 0, coded, escape + bits[parents, :, at])
        bits = np.concatenate([bits, lengths]) if depth else lengths
        if depth == order:
            break
        # contexts one byte longer that occur in any sample
        before = [np.concatenate([np.zeros(depth + 1, np.int64), text[:len(text) - depth - 1]]) for text in texts]
        pairs = np.unique(np.concatenate(
            [(c * width + b)[(c >= first) & (b > 0)] for c, b in zip(context, before)]))
        table = np.repeat(np.arange(len(bits), dtype=np.int32)[:, None], width, axis=1)
        table[pairs // width, pairs % width] = np.arange(len(bits), len(bits) + len(pairs))
        longer.append(table)
        context = [table[c, b].astype(np.int64) for c, b in zip(context, before)]
        parents, first = pairs // width, len(bits)
    return ContextTrees(languages, symbols, longer, bits.astype(np.float32))


def code_lengths(texts: pa.Array, trees: ContextTrees) -> np.ndarray:
    """Bits that each language (across) needs for each text (down)."""
    data, offsets = text_bytes(texts)
    data = trees.symbols[data[:offsets[-1]]]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    context = np.zeros(len(data), np.int32)
    for depth, table in enumerate(trees.longer, 1):
        before = np.zeros_like(data)
        before[depth:] = data[:-depth]
        before[place < depth] = 0  # nothing comes before a text
        context = table[context, before]
    total = np.zeros((len(texts), len(trees.languages)))
    filled = np.flatnonzero(np.diff(offsets))
    if len(filled):
        total[filled] = np.add.reduceat(trees.bits[context, data], offsets[filled], axis=0, dtype=np.float64)
    return total


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", order: int = ORDER,
                    sample_texts: int = SAMPLE_TEXTS) -> ContextTrees | None:
    """Fit the models on a bounded sample of texts with a known language; None if there are none."""
    whole = F.octet_length(text) <= SAMPLE_TEXT_BYTES
    rows = (
        labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
        .select(F.col(lang).alias("lang"), F.when(whole, F.col(text)).otherwise(F.regexp_extract(text, EXCERPT, 0)).alias("text"))
        .withColumn("hash", F.xxhash64("text"))
    )
    counts = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")).collect()
    if not counts:
        return None
    # the hash leaves about twice the sample of each language, however many texts and copies there are
    share = F.create_map([F.lit(x) for r in counts for x in (r["lang"], 2.0 * sample_texts / r["texts"] * (1 << 30))])
    by_turn = Window.partitionBy("lang").orderBy("turn", "text")
    sample = (
        rows.select("lang", "text", F.pmod("hash", F.lit(1 << 30)).alias("turn"))
        .where(F.col("turn") < share[F.col("lang")]).distinct()
        .withColumn("turn", F.row_number().over(by_turn)).where(F.col("turn") <= sample_texts)
    )
    samples: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", "turn").toLocalIterator():
        samples.setdefault(row.lang, []).append(row.text.encode())
    return fit_languages(samples, order) if samples else None


def predict_language(frame: DataFrame, trees: ContextTrees | None, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Language of every text: ``key``, ``lang_pred`` and ``score``.

    The score is the probability of the language among the known ones, if each
    is as likely before the text is read.
    """
    kind = frame.schema[key].dataType.simpleString()
    rows = frame.select(F.col(key).alias("key"), F.col(text).alias("text"),
                        F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    model = frame.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            letters = part.column("letters").to_numpy(zero_copy_only=False)
            names = np.full(len(letters), UNKNOWN, object)
            scores = np.zeros(len(letters))
            if model.value and letters.any():
                bits = code_lengths(part.column("text"), model.value)
                best = bits.argmin(axis=1)
                odds = np.exp2(-np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)).sum(axis=1)
                names[letters] = np.array(model.value.languages, object)[best[letters]]
                scores[letters] = 1 / odds[letters]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(names, pa.string()), pa.array(scores)], ["key", "lang_pred", "score"])

    return rows.mapInArrow(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = predict_language(documents, learn_languages(documents.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
