import numpy as np
import pytest

from martforge.llm import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, links int, list string"


def brute_force(rows: list[tuple], least: float = 0.98) -> set[tuple]:
    """Links by cosine in double precision, and the smallest id that links lead to."""
    def usable(vector, label):
        return label is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector)

    names = [r[0] for r in rows]
    links = {i: [] for i in range(len(rows))}
    width = max(len(r[1] or []) for r in rows)
    for label in {r[2] for r in rows}:
        of = [i for i, r in enumerate(rows) if r[2] == label and usable(r[1], r[2])]
        if not of:
            continue
        units = np.array([np.pad(np.array(rows[i][1], "f4").astype("f8"), (0, width - len(rows[i][1]))) for i in of])
        units /= np.linalg.norm(units, axis=1, keepdims=True)
        for a, b in zip(*np.nonzero(units @ units.T >= least)):
            if a != b:
                links[of[a]].append(of[b])
    found = set()
    for start in links:
        seen, ahead = {start}, [start]
        while ahead:
            for other in links[ahead.pop()]:
                if other not in seen:
                    seen.add(other)
                    ahead.append(other)
        lowest = min(names[i] for i in seen)
        found.add((names[start], len(links[start]), lowest, lowest == names[start]))
    return found


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("list_size, chunk", [(1000, 4096), (20, 7)])
def test_equals_brute_force(spark, monkeypatch, list_size, chunk):
    monkeypatch.setattr(near_vectors, "LIST_SIZE", list_size)
    monkeypatch.setattr(near_vectors, "CHUNK", chunk)
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(60, 12))
    rows = []
    for i in range(400):  # groups from one to many, chained loosely enough that some members are no direct links
        near = centres[int(60 * rng.random() ** 3)] + rng.normal(size=12) * rng.choice([0.02, 0.12, 0.2])
        rows.append((1000 - i, (near * 10.0 ** rng.integers(-3, 4)).tolist(), [1, 1, 2, None][i % 4]))
    rows += [(2000 + i, rows[i % 3][1], 1) for i in range(30)]  # exact copies
    rows += [(3000, None, 1), (3001, [], 1), (3002, [0.0] * 12, 1), (3003, [1.0, None], 1), (3004, [float("nan")], 1),
             (3005, [float("inf"), 1.0], 1), (3006, [1.0, 0.0], 2), (3007, [2.0], 2)]
    found = [tuple(r) for r in near_vectors.near_vectors(frame(spark, rows)).collect()]
    assert len(found) == len(rows)
    assert set(found) == brute_force(rows)


def test_wide_vectors_keep_their_links_across_lists(spark, monkeypatch):
    """With many components and lists, at least nine of ten links are found, and none is invented."""
    monkeypatch.setattr(near_vectors, "LIST_SIZE", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(500, 64))
    rows = [(i, (centres[i % 500] + rng.normal(size=64) * 0.12).tolist(), 1) for i in range(1500)]
    found = {r.vec_id: r.n_links for r in near_vectors.near_vectors(frame(spark, rows)).collect()}
    true = {r[0]: r[1] for r in brute_force(rows)}
    assert sum(true.values()) > 1000 and all(found[i] <= true[i] for i in true)
    assert sum(found.values()) >= 0.9 * sum(true.values())


def test_unusable_and_no_vectors(spark):
    rows = [(1, None, 1), (2, [1.0], None)]
    found = near_vectors.near_vectors(frame(spark, rows)).collect()
    assert {tuple(r) for r in found} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert near_vectors.near_vectors(frame(spark, rows).limit(0)).count() == 0
