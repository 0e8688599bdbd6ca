import random
import re

from martforge.llm import contamination
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        wanted = words_of(item_text)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_equals_brute_force_in_one_and_in_several_parts(spark, monkeypatch):
    rng = random.Random(5)
    say = lambda n: rng.choice([" ", ", ", "-", "\n"]).join(rng.choices(["a", "B", "c1", "é", "中", "dd"], k=n))
    items = [(i, say(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)] + [
        (None, say(12)), (50, None), (51, " .. "), (52, say(25)), (52, say(25))]
    items[0] = (0, "rare")
    texts = {0: None, 1: "", 2: "?!", 3: "rare", 4: "Rare rare"}
    for i in range(5, 60):
        parts = [say(rng.choice([0, 3, 20, 700]))]
        for _ in range(rng.choice([0, 1, 2])):
            wanted = (rng.choice(items)[1] or "").upper().split(" ")
            parts += [" ".join(wanted[rng.randrange(3):]), say(4)]
        texts[i] = " ".join(parts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (1 << 20, 100):
        monkeypatch.setattr(contamination, "ITEM_BYTES_AT_ONCE", at_once)
        found = contamination.mark_benchmark_words(documents(spark, texts).selectExpr("*", "1 as items"), benchmark)
        found = found.withColumn("n_hit", contamination.covered(found.hits)).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {
            i: brute_force(t, items) for i, t in texts.items()}


def test_empty_tables_and_filter(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    frame = documents(spark, {1: f"Well, {passage}.", 2: "clean text", 3: None})
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert contamination.mark_benchmark_words(frame.limit(0), benchmark).count() == 0
    assert contamination.drop_contaminated(frame, benchmark.limit(0)).count() == 3
    kept = contamination.drop_contaminated(frame, benchmark)
    assert kept.columns == frame.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
