import random
import re

from martforge.llm import jaccard
from tests.llm.helpers import documents


def brute_force(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)] if len(words) > 4 else [tuple(words)] * bool(words)
        sets[key] = set(runs)
    lowest = {key: key for key in texts}

    def root(key):
        while lowest[key] != key:
            key = lowest[key]
        return key

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                lowest[high] = low
    return {key: (len(sets[key]), root(key)) for key in keys}


def made_up_texts(rng: random.Random) -> dict[int, str | None]:
    """Copies with a few changed words, chains of them, and passages that unlike texts share."""
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(30))
    texts: list[str | None] = [None, "", " \n\t ", "One", "one", "one two", "ONE  two", "\x00 \x00", "a b c d e"]
    for _ in range(25):
        words = [word() for _ in range(rng.choice([4, 6, 12, 40, 120]))]
        if rng.random() < 0.4:
            words[2:2] = passage.split()
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = word()
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 5)
    texts = made_up_texts(random.Random(3))
    found = jaccard.similar_documents(documents(spark, texts).selectExpr("*", "1 as key", "2 as size")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(texts)


def test_empty_table_and_repeated_rows(spark):
    frame = documents(spark, {5: "a b c d e f g", 2: "a b c d e f g"})
    assert jaccard.similar_documents(frame.limit(0)).count() == 0
    found = jaccard.similar_documents(frame.union(frame)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(2, 2), (2, 2), (5, 2), (5, 2)]
