import hashlib

import pytest
from pyspark.sql import functions as F

from martforge.llm import manifest

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: dict, text: str | None) -> str:
    values = [None if v is None else str(v) for v in [*(row[f] for f in FIELDS[:-1]), text]]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node and, for every first node, the digests before and after it on each level."""
    paths = [[] for _ in nodes]
    held = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for below in held[i]:
                    paths[below].append(("".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])))
        held = [[below for i in run for below in held[i]] for run in runs]
        nodes = [sha("".join(nodes[run[0]:run[-1] + 1])) for run in runs]
    return nodes[0], paths


def expected(rows: list[dict]) -> set[tuple]:
    sources = sorted({r["source"] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r["source"] == s), key=lambda r: (r["doc_id"], leaf(r, r["text"])))
               for s in sources}
    lower = {s: climb([leaf(r, r["text"]) for r in members[s]]) for s in sources}
    root, upper = climb([lower[s][0] for s in sources])
    found = set()
    for place, source in enumerate(sources):
        for row, path in zip(members[source], lower[source][1]):
            path = path + upper[place]
            folded = leaf(row, row["received_text"])
            for before, after in path:
                folded = sha(before + folded + after)
            found.add((row["doc_id"], leaf(row, row["text"]), lower[source][0], root,
                       sha("".join(b + a for b, a in path)), folded, folded == root))
    return found


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, root int"


def frame(spark, rows):
    return spark.createDataFrame([(*(r[f] for f in FIELDS), r["received_text"], 7) for r in rows], SCHEMA)


@pytest.mark.parametrize("levels", [1, 5])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "STRETCH", 3 ** levels)
    rows = []
    for source, size in {None: 5, "": 1, "a": 82, "B": 27, "é": 2, "a b": 9, "z": 28}.items():
        for _ in range(size):
            i = (len(rows) * 37) % 1009 - 50
            text = [None, "", f"line {i}\nnext\n", "ünï\n", "x" * 100_000][i % 5]
            received = text if text is None or i % 2 else text.replace("\n", "")
            rows.append({"doc_id": i, "source": source, "lang": [None, "en"][i % 2], "n_chars": [None, i][i % 3 > 0],
                         "text": text, "received_text": received})
    rows += [rows[3], rows[40]]  # repeated rows
    found = manifest.verify_received_texts(frame(spark, rows).repartition(5)).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)
    assert {r.verified for r in found} == {True, False}


def test_one_row_and_no_rows(spark):
    row = {"doc_id": 1, "source": None, "lang": None, "n_chars": None, "text": None, "received_text": None}
    (only,) = manifest.verify_received_texts(frame(spark, [row])).collect()
    assert only.root == only.subroot == only.leaf == only.folded_root and only.proof_sha256 == sha("")
    assert manifest.verify_received_texts(frame(spark, [row]).where(F.lit(False))).count() == 0
