import os
import random

import numpy as np
import pytest

from martforge.llm import repeats
from martforge.llm.store import Scratch
from tests.llm.helpers import documents


def brute_force(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, bytes]]:
    data = {key: (text or "").encode() for key, text in texts.items()}
    counts: dict[bytes, int] = {}
    for text in data.values():
        for i in range(len(text) - length + 1):
            counts[text[i:i + length]] = counts.get(text[i:i + length], 0) + 1
    found = {}
    for key, text in data.items():
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        found[key] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return found


@pytest.mark.parametrize("crowded", [100_000, 4])
@pytest.mark.parametrize("broadcast", [4_000_000, 0])
def test_equals_brute_force(spark, monkeypatch, crowded, broadcast):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(repeats, "BROADCAST_VALUES", broadcast)
    rng = random.Random(8)
    say = lambda n: "".join(rng.choices("abcdefgé ", k=n))
    passages = [say(n) for n in (330, 380, 400, 420, 900)]
    texts = {0: None, 1: "", 2: "x" * 399, 3: "y" * 400, 4: "z" * 401, 5: "ab" * 700, 6: "abc" * 150}
    for i in range(10, 60):
        text = "".join(say(rng.choice([0, 30, 500])) + rng.choice(passages) for _ in range(rng.randint(0, 3)))
        texts[i] = text
        if rng.random() < 0.3 and text:
            at = rng.randrange(len(text))
            texts[i + 100] = text[:at] + "#" + text[at + 1:]
    found = repeats.remove_repeats(documents(spark, texts).selectExpr("*", "1 as key", "2 as start")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_force(texts, 400)


def test_hashes_do_not_depend_on_the_place(monkeypatch):
    rng = np.random.default_rng(1)
    data = np.tile(rng.integers(0, 256, 500, dtype=np.uint8), 5)
    starts = np.arange(len(data) - repeats.LENGTH + 1)
    whole = repeats.string_hashes(data, starts, repeats.LENGTH)
    monkeypatch.setattr(repeats, "BLOCK", 64)
    assert (repeats.string_hashes(data, starts, repeats.LENGTH) == whole).all()
    assert (whole[:500] == whole[500:1000]).all() and len(np.unique(whole)) == 500


@pytest.mark.parametrize("collide", [False, True])
def test_suffixes_are_in_the_order_of_their_bytes(monkeypatch, collide):
    if collide:  # every byte has one hash, so strings of one length can't be told apart by hashes
        monkeypatch.setattr(repeats, "mix", lambda values: np.ones(len(values), np.uint64))
    rng = np.random.default_rng(2)
    for count in (0, 1, 2, 3, 50, 300):
        data = rng.integers(97, 99, 400, dtype=np.uint8)
        data[200:] = data[:200]
        at = rng.integers(0, 390, count)
        size = np.minimum(rng.integers(0, 250, count), len(data) - at)
        order, common = repeats.suffix_order(data, at, size)
        suffixes = [data[at[i]:at[i] + size[i]].tobytes() for i in order.tolist()]
        assert suffixes == sorted(suffixes) and len(set(order.tolist())) == count
        assert common[1:].tolist() == [len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])]


def test_claimed_strings_are_compared_by_their_bytes(spark):
    a, b, c = ("".join(random.Random(seed).choices("xyzé", k=repeats.LENGTH)) for seed in range(3))
    texts = documents(spark, {1: a + b, 2: b + a, 3: c + "é", 4: a}).selectExpr("doc_id as key", "text")
    size = {text: len(text.encode()) for text in (a, b)}
    places = [(1, 0), (2, size[b]), (4, 0), (1, size[a]), (2, 0), (3, 0)]
    claims = lambda hashes: spark.createDataFrame(
        [(h, 0, *place) for h, place in zip(hashes, places)], "one long, two long, key long, start long")
    found = lambda hashes: sorted(
        (r.key, r.start) for r in repeats.confirmed(texts, claims(hashes), Scratch(spark, "claims")).collect())
    assert found([7, 7, 7, 8, 8]) == sorted(places[:5])
    assert found([7, 7, 7, 7, 7, 7]) == sorted(places[:5])  # three strings with one hash; the last occurs once


def test_no_rows(spark):
    assert repeats.remove_repeats(documents(spark, {1: "a"}).limit(0)).count() == 0
