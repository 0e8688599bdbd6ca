import hashlib
import os
import random
import re
from collections import Counter

from martforge.llm import personal_data as pii
from tests.llm.helpers import documents

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The patterns as they are written, with their checks."""
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                "card": 16 <= len(digits) <= 19 and pii.passes_luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((kind, *match.span()))
    return found


def test_pattern_spans_equal_the_plain_patterns():
    # made-up contact data, cards and addresses, many of them malformed
    rng = random.Random(11)
    parts = ["a", "b.c", "@", "@x", ".com", ".", "-", " ", "+", "+1 (708) 555-0134", "4111 1111 1111 1111",
             "5500005555555559", "10.0.0.255", "256.1.1.1", "007", "1", "é", "_", "(", "0", "12", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_document_digests(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = pii.run_document_spans(spark, source).collect()
    assert len(rows) == len(texts) and sum(r.n_credential for r in rows) > 0
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        written = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert row.spans.split(",")[:len(written)] == written
        counts = Counter(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in pii.PATTERN_KINDS] == [counts[kind] for kind in pii.PATTERN_KINDS]


def test_long_runs_take_linear_time():
    for text in ("9" * 200_000, "a" * 200_000, "a@" * 100_000, "1." * 100_000, "+1" * 100_000, "a1" * 100_000,
                 "password=" * 50_000, "token" * 50_000, "secret: '" * 50_000):
        pii.pattern_spans(text)
        list(pii.credential_candidates(text))


# made-up credentials and made-up strings that are none
SECRETS = ['password={}', 'token = "{}"', 'secret: {}']
HARMLESS = ["chapter-{}", "section/{}", "page-number-{}"]


def test_learned_credentials(spark):
    rng = random.Random(2)
    texts, truth = {1: None, 2: "", 3: "mail bob@example.com"}, {1: 0, 2: 0, 3: 0}
    for i in range(10, 210):
        secret = i % 2 == 0
        value = "".join(rng.choices("0123456789abcdef", k=24)) if secret else str(rng.randrange(1000))
        texts[i] = "words before " + rng.choice(SECRETS if secret else HARMLESS).format(value) + " words after"
        truth[i] = int(secret)
    frame = documents(spark, texts).selectExpr("*", "1 as key", "2 as spans")
    model = pii.learn_credentials(frame)
    found = {r.doc_id: r.spans for r in pii.find_personal_data(frame, model).collect()}
    assert {i: sum(s.kind == pii.CREDENTIAL for s in spans) for i, spans in found.items()} == truth
    assert [tuple(s) for s in found[3]] == [("email", 5, 20)]
    masked = pii.mask_personal_data(frame, model)
    assert masked.columns == frame.columns
    rows = {r.doc_id: r.text for r in masked.collect()}
    assert rows[1] is None and rows[2] == "" and rows[3] == "mail <email>" and "<credential>" in rows[10]


def test_assigned_passwords_of_any_length(spark):
    # made-up passwords, and made-up sentences that hold none
    rng = random.Random(3)
    passwords = ['password = "hunter2"', "password: CorrectHorseBattery", "pwd='x9!'", "API_KEY=k-77", 'secret: "two words 8"']
    texts = {i: f"note {text} end" for i, text in enumerate(passwords)}
    harmless = ["the password is kept elsewhere", "a token of thanks", "see chapter-number-12", "time: 12:30"]
    texts |= {10 + i: text for i, text in enumerate(harmless)}
    for i in range(100, 300):
        value = "".join(rng.choices("0123456789abcdef", k=24))
        texts[i] = f"token={value}" if i % 2 else f"see section/{rng.randrange(1000)} there"
    frame = documents(spark, texts)
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(frame, pii.learn_credentials(frame)).collect()}
    assert [masked[i] for i in range(len(passwords))] == [
        'note password = "<credential>" end', "note password: <credential> end", "note pwd='<credential>' end",
        "note API_KEY=<credential> end", 'note secret: "<credential>" end']
    assert [masked[10 + i] for i in range(len(harmless))] == harmless


def test_no_rows_and_no_candidates(spark):
    frame = documents(spark, {1: "nothing here"})
    assert pii.learn_credentials(frame) is None
    assert pii.learn_credentials(frame.limit(0)) is None
    assert pii.find_personal_data(frame, None).first().spans == []
    assert pii.find_personal_data(frame.limit(0), None).count() == 0


def test_overlapping_spans_are_masked_once():
    assert pii.masked("abcdef", [("card", 1, 4), ("phone", 0, 3), ("ip", 5, 6)]) == "<phone>e<ip>"
