import math
import os
import random
import re
from collections import Counter

import pytest

from martforge.llm import likelihood
from tests.llm.helpers import documents


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


@pytest.mark.parametrize("share", [likelihood.FREQUENT_SHARE, 40])
def test_counts_and_base_scores_equal_a_loop(spark, monkeypatch, share):
    monkeypatch.setattr(likelihood, "FREQUENT_SHARE", share)
    rng = random.Random(1)
    texts = {0: None, 1: "", 2: "The the\x00 new"} | {
        i: " ".join(rng.choices("The of and été B c d e f g".split() + [str(i)], k=rng.randint(0, 60))) for i in range(3, 40)}
    frame = documents(spark, texts).selectExpr("*", "1 as key", "2 as word")
    training = {i: t for i, t in texts.items() if i % 3}
    counts = Counter(w for t in training.values() for w in words_of(t))
    total = sum(counts.values())
    rows = likelihood.score_texts(frame, frame.where("doc_id % 3 != 0")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = words_of(texts[row.doc_id])
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(expected)
        assert row.score < 0


def test_held_out_texts_are_likelier_than_by_word_frequency(spark):
    rows = likelihood.run_document_likelihoods(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    held_out = rows.where("held_out").selectExpr("sum(score)", "sum(base_score)", "sum(n_tokens)").first()
    assert held_out[0] > held_out[1] + 0.05 * held_out[2]


def test_contexts_are_learned_from_every_text(spark):
    # made-up texts: only the long one tells which word follows which
    long = "left right " * 9_000
    training = documents(spark, {1: long} | {i: random.Random(i).choice(["up", "down"]) for i in range(2, 400)})
    row = likelihood.score_texts(documents(spark, {0: "left right " * 50}), training).first()
    assert row.score > row.base_score + 0.15 * row.n_tokens


def test_no_training_texts_and_no_texts(spark):
    frame = documents(spark, {1: "a b"})
    assert likelihood.score_texts(frame, frame.limit(0)).first().train_tokens == 0
    assert likelihood.score_texts(frame.limit(0), frame).count() == 0
