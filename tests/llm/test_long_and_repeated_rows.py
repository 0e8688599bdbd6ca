"""Very long texts, rows repeated with their id, and extra columns with clashing names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from martforge.llm import contamination, jaccard, likelihood, passages, personal_data, repeats
from tests.llm.helpers import documents

# made up for the test, contact data included
PASSAGE = "one two three four five six seven eight nine ten eleven"
LONG = " ".join("".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(150_000))
TEXTS = {1: LONG, 2: f"{LONG} {PASSAGE}", 3: "write to ann@example.com", 4: None, 5: "", 6: f"{LONG} ann@example.com"}


@pytest.fixture(scope="module")
def frame(spark):
    rows = documents(spark, TEXTS)
    clashing = {name: F.lit("x") for name in ("key", "id", "doc", "part", "spans", "hits", "component_id", "score", "at")}
    return rows.union(rows.where("doc_id in (2, 3, 4)")).withColumns(clashing).repartition(3)


def by_id(rows, *columns):
    """Each id's values, which repeated rows must share."""
    found = {}
    for row in rows.collect():
        values = tuple(row[c] for c in columns)
        assert found.setdefault(row["doc_id"], values) == values
    assert set(found) == set(TEXTS)
    return found


def test_groups(frame):
    found = by_id(jaccard.similar_documents(frame), "n_shingles", "component_id")
    assert {i: v[1] for i, v in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1}
    assert found[1][0] == 149_996 and found[4][0] == found[5][0] == 0 and found[3][0] == 1


def test_benchmark_words(spark, frame):
    items = spark.createDataFrame([("a", PASSAGE), ("b", None), ("c", "")], "item_id string, text string")
    found = by_id(contamination.mark_benchmark_words(frame, items).withColumn("n_hit", contamination.covered(F.col("hits"))),
                  "n_words", "n_hit")
    assert found == {1: (150_000, 0), 2: (150_011, 11), 3: (3 + 2, 0), 4: (0, 0), 5: (0, 0), 6: (150_003, 0)}


def test_personal_data(frame):
    found = by_id(personal_data.find_personal_data(frame, None), "spans")
    (span,) = found[6][0]
    assert LONG and (span.kind, span.start, span.end) == ("email", len(LONG) + 1, len(TEXTS[6]))
    assert len(found[3][0]) == 1 and not any(found[i][0] for i in (1, 2, 4, 5))


def test_passages(frame):
    rows = passages.shared_passages(frame).collect()
    assert {(r.doc_id, r.other_doc_id, r.start_word, r.end_word, r.equal_words) for r in rows} == {
        (2, 1, 0, 150_000, 150_000), (6, 1, 0, 150_000, 150_000)}


def test_scores(frame):
    found = by_id(likelihood.score_texts(frame, frame), "n_tokens", "n_known")
    # rows with one id are scored as one text
    assert {i: v[0] for i, v in found.items()} == {1: 150_001, 2: 2 * 150_012, 3: 2 * 4, 4: 2, 5: 1, 6: 150_002}
    assert all(tokens == known for tokens, known in found.values())


def test_repeated_strings(frame):
    found = by_id(repeats.remove_repeats(frame.where("doc_id != 2").union(frame.where("doc_id = 2").limit(1))),
                  "n_bytes", "n_removed", "n_spans")
    size = len(LONG)
    assert found == {1: (size, size, 1), 2: (len(TEXTS[2]), size + 1, 1), 3: (24, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0),
                     6: (len(TEXTS[6]), size + 1, 1)}


def test_pipeline(spark, frame, tmp_path):
    """Rows repeated with their id stay or go together; an empty table gives no tokens."""
    items = spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    for name, rows in (("all", frame.withColumn("lang", F.lit("en"))), ("none", frame.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    kept = [r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/all").collect()]
    assert sorted(kept) == [1, 3, 3]
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
