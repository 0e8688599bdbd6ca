import random

import numpy as np

from martforge.llm import passages
from tests.llm.helpers import documents


def made_up_words(rng, count):
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(count)]


def test_finds_exact_and_edited_passages_and_nothing_else(spark):
    rng = random.Random(9)
    exact, edited, short = made_up_words(rng, 51), made_up_words(rng, 120), made_up_words(rng, 40)
    changed = [*edited[:30], "other", *edited[31:70], *edited[72:]]
    around = lambda middle: " ".join([*made_up_words(rng, rng.randint(0, 90)), *middle, *made_up_words(rng, 70)])
    texts = {1: around(exact), 2: around(exact), 3: around(edited), 4: around(changed), 5: around(short),
             6: around(short), 7: around([]), 8: None, 9: "", 10: "a b c", 20: around(exact)}
    frame = documents(spark, texts).selectExpr("*", "1 as key", "2 as doc")
    rows = passages.shared_passages(frame.union(frame.where("doc_id < 3"))).collect()
    found = {(r.doc_id, r.other_doc_id): r for r in rows}
    assert len(found) == len(rows)
    assert set(found) == {(2, 1), (20, 1), (4, 3)}
    for (doc, other), passage in ((2, 1), exact), ((20, 1), exact):
        row = found[doc, other]
        assert texts[doc].split()[row.start_word:row.end_word] == passage
        assert texts[other].split()[row.other_start_word:row.other_end_word] == passage
        assert row.equal_words == 51
    row = found[4, 3]
    assert texts[4].split()[row.start_word:row.end_word] == changed and row.equal_words >= 110


def test_finds_edited_passages(spark):
    """Nine of ten passages of 60 words with a tenth of their words changed, against all pairs of texts."""
    rng = random.Random(4)
    texts, expected = {}, set()
    for i in range(0, 240, 2):
        middle = made_up_words(rng, 60)
        copy = ["changed" if (k % (8 + i % 3) == 7 if i % 4 else rng.random() < 0.1) else w for k, w in enumerate(middle)]
        texts[i] = " ".join(made_up_words(rng, 40) + middle + made_up_words(rng, 40))
        texts[i + 1] = " ".join(made_up_words(rng, 30) + copy + made_up_words(rng, 50))
    words = {i: text.split() for i, text in texts.items()}
    for one in texts:
        for other in range(one):
            for shift in (10, -10, 0):  # where a passage can lie in both
                here, there = words[one][max(0, -shift):], words[other][max(0, shift):]
                same = np.array([a == b for a, b in zip(here, there)])
                spans = np.lib.stride_tricks.sliding_window_view(same, 50).sum(axis=1)
                if spans.max() >= 0.8 * 50:
                    expected.add((one, other))
    found = {(r.doc_id, r.other_doc_id) for r in passages.shared_passages(documents(spark, texts)).collect()}
    assert len(expected) >= 110 and found <= expected
    assert len(found) >= 0.9 * len(expected)


def test_finds_passages_made_of_known_pieces(spark):
    """Two documents share 60 words whose parts all occurred before, apart from each other."""
    rng = random.Random(6)
    around = lambda middle: " ".join([*made_up_words(rng, 40), *middle, *made_up_words(rng, 40)])
    texts, expected = {}, set()
    for start in range(0, 200, 5):
        pieces = [made_up_words(rng, 30), made_up_words(rng, 30)]
        texts |= {start + k: around(pieces[k]) for k in range(2)}
        texts[start + 2] = around([*pieces[1], *made_up_words(rng, 60), *pieces[0]])  # both, but not in this order
        texts |= {start + k: around(pieces[0] + pieces[1]) for k in (3, 4)}
        expected.add((start + 4, start + 3))
    rows = passages.shared_passages(documents(spark, texts)).collect()
    assert {(r.doc_id, r.other_doc_id) for r in rows} == expected
    assert all(r.equal_words == r.end_word - r.start_word == 60 for r in rows)


def test_chains_equal_all_ways_to_chain():
    rng = np.random.default_rng(0)
    for _ in range(30):
        here = np.sort(rng.choice(200, 12, replace=False))
        there = rng.choice(200, 12, replace=False)
        best = [0.0] * 12
        for i in range(12):
            best[i] = passages.SEED_WORDS + max(
                [0.0, *(best[j] - passages.GAP_COST * (here[i] - here[j] + there[i] - there[j])
                        for j in range(i) if there[j] < there[i])])
        chain = passages.best_chains(here, there)[0]
        steps = np.diff(here[chain]) + np.diff(there[chain])
        score = passages.SEED_WORDS * len(chain) - passages.GAP_COST * steps.sum()
        assert abs(score - max(best)) < 1e-9
        assert (np.diff(there[chain]) > 0).all()


def test_no_rows(spark):
    assert passages.shared_passages(documents(spark, {1: "a"}).limit(0)).count() == 0
