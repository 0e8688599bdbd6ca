import math
import os

import numpy as np
import pytest

from martforge.llm import nearest


def brute_force(vectors: dict[int, list[float]], queries: list[int], k: int) -> set[tuple]:
    found = set()
    for query in queries:
        scores = sorted(
            (-sum(int(a) * int(b) for a, b in zip(vectors[query], vector)), other)
            for other, vector in vectors.items() if other != query)
        found |= {(query, rank, other, -score) for rank, (score, other) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("at_once", [4096, 7])
def test_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(nearest, "QUERIES_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-20, 20, 6).astype(float).tolist() for i in range(300)}
    vectors |= {i: [5.0, 5.0, 5.0, 5.0, 5.0, 5.0] for i in range(300, 500)}  # many ties
    vectors |= {500: [0.0] * 6, 501: [9.0, 9.0], 502: []}
    rows = [*vectors.items(), (600, None), (601, [1.0, None])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 as id", "2 as rank")
    found = nearest.best_matches(frame.repartition(5), frame.where("vec_id % 20 = 0"), 7).collect()
    assert {tuple(r) for r in found} == brute_force(vectors, [i for i in vectors if i % 20 == 0], 7)
    assert len(found) == 7 * 26


def test_embeddings(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding]
               for r in spark.read.parquet(f"{source}/embeddings.parquet").collect()}
    found = {tuple(r) for r in nearest.run_embedding_matches(spark, source).collect()}
    assert found == brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest.best_matches(frame, frame.where("vec_id = 1"), 20).collect()] == [(1, 1, 2, 2)]
    assert nearest.best_matches(frame.limit(0), frame.limit(0), 20).count() == 0
