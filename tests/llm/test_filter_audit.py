import os
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from martforge.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, words int, part int"


def plain_report(documents: list[tuple], labels: dict) -> set[tuple]:
    """The report from the plain rules, one document at a time."""
    failed = []
    for doc_id, text, source in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        if len(words) < 50:
            fails.add("A")
        if 100 * len(set(words)) < 65 * len(words):
            fails.add("B")
        if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text):
            fails.add("C")
        if re.search(r"[#$%&*|]", text):
            fails.add("D")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in documents):
            fails.add("E")
        failed.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    found = set()
    for part in {f[0] for f in failed}:
        rows, removed_by, steps = [f for f in failed if f[0] == part], Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                removed_by[letter] += len(gone)
                steps.append((
                    part, "".join(order), step, len(left), len(gone),
                    sum(letter in r[1] for r in rows) - len(gone), sum(r[1] == {letter} for r in rows),
                    sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone)))
        found |= {(*s, removed_by[s[1][s[2] - 1]]) for s in steps}
    return found


def rows(report):
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
               "toxic_lost", "shapley"]
    return [tuple(r) for r in report.select(columns).collect()]


def test_equals_the_plain_rules(spark):
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", long, long, long.upper(), long + " #", "a " * 80, "É" * 30 + "A", "\x00 \x1f x y", long + "\n",
             "Ünï cödé \U0001f600 " * 40, "ab " * 50_000, long + " ABC", "  " + long + " $"]
    documents = [(i, texts[i * 5 % len(texts)], [None, "", "a", "b"][i % 4 if i % 3 else 2]) for i in range(70)]
    documents += [documents[2], documents[2], (None, long, "a"), (None, None, None)]  # repeated rows, NULL ids
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 70, 3)} | {1: (None, None), 500: (1, 1)}
    found = rows(filter_audit.interaction_report(
        filter_audit.failed_filters(spark.createDataFrame([(*d, 1, 2) for d in documents], SCHEMA).repartition(5)),
        spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")))
    assert len(found) == len(set(found)) == 3 * 600
    assert set(found) == plain_report(documents, labels)


def test_words_with_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "hash_spans", lambda data, starts, lengths: starts.astype("u8") * 0)
    texts = ["one two one twofold twofolded twofolds two", "one", None, "one one", "longer-than-8a longer-than-8b"]
    assert filter_audit.measure_texts(pa.array(texts))["distinct_words"].tolist() == [5, 1, 0, 1, 2]


def test_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    documents = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{source}/documents.parquet").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    assert set(rows(filter_audit.run_filter_interactions(spark, source))) == plain_report(documents, labels)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert rows(filter_audit.interaction_report(filter_audit.failed_filters(empty), labels)) == []
