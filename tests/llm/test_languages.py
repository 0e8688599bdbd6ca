import math
import os
from collections import Counter

import pyarrow as pa
import pytest

from martforge.llm import languages
from tests.llm.helpers import documents


def slow_code_length(sample: bytes, text: bytes, order: int) -> float:
    """PPM with escapes, one byte at a time."""
    counts: dict[bytes, Counter] = {}
    for i in range(len(sample)):
        for size in range(min(i, order) + 1):
            counts.setdefault(sample[i - size:i], Counter())[sample[i]] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        size = min(i, order)
        while size and text[i - size:i] not in counts:
            size -= 1
        while True:
            seen = counts[text[i - size:i]]
            total = sum(seen.values()) + len(seen)
            if byte in seen:
                bits -= math.log2(seen[byte] / total)
                break
            bits -= math.log2(len(seen) / total)
            if not size:
                bits += 8
                break
            size -= 1
    return bits


def test_code_lengths_equal_a_slow_model():
    sample = b"the cat sat on the mat and the rat ran at the cat that sat"
    trees = languages.fit_languages({"en": [sample]})
    texts = ["the cat", "at", "", "xyz the \x00", "t", "that rat ran"]
    found = languages.code_lengths(pa.array([*texts, None]), trees)[:, 0]
    expected = [slow_code_length(sample, t.encode(), 3) for t in texts] + [0]
    assert found == pytest.approx(expected, abs=1e-3)


def test_held_out_accuracy(spark):
    found = languages.run_document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    truth = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = found.where("held_out").join(truth.select("doc_id", "lang"), "doc_id").where("lang_pred != 'und'").collect()
    assert len(rows) > 150
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_copies_unusable_and_long_texts_leave_every_language_its_sample(spark):
    # made-up texts
    copies = ["abc", "def", "ghi"] * 300 + [None, "12"] * 300
    rows = [("copies", text) for text in copies] + [("long", "1" * 40_000 + "\nxyz" * 10_000)]
    trees = languages.learn_languages(spark.createDataFrame(rows, "lang string, text string"), sample_texts=3)
    assert trees.languages == ["copies", "long"]
    assert all(trees.symbols[list(b"abcdefghixyz")])


def test_odd_texts_and_no_samples(spark):
    frame = documents(spark, {1: None, 2: "", 3: "12 34 !?", 4: "hello there", 5: "hello there"}).selectExpr(
        "*", "1 as key", "'x' as lang_pred", "true as letters")
    trees = languages.fit_languages({"en": [b"hello there, you there"], "xx": [b"zzz qqq"]})
    rows = {r.doc_id: r.lang_pred for r in languages.predict_language(frame, trees).collect()}
    assert rows == {1: "und", 2: "und", 3: "und", 4: "en", 5: "en"}
    assert languages.learn_languages(frame) is None
    assert {r.lang_pred for r in languages.predict_language(frame, None).collect()} == {"und"}
    assert languages.predict_language(frame.limit(0), trees).count() == 0
