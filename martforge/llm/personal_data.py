"""Personal data and credentials in texts, by patterns and weak supervision.

Emails, IP addresses, payment cards and phone numbers follow fixed patterns
and checks. Credentials have no single pattern: any long run of letters and
digits may be one, and so may whatever is assigned to a word such as
"password". Three labelers vote on each such run: a shape labeler (regular
expressions), a gazetteer of words that introduce credentials, and a context
labeler for how the run is embedded. Nobody labels data by hand; expectation
maximisation over the counts of all vote patterns in the corpus estimates how
reliable each labeler is, and a logistic classifier trained on the resulting
probabilities decides on each span by its features.

Results: NULL and empty texts hold nothing; spans count code points, end
exclusive; spans of different kinds may overlap; repeated rows are searched
one by one; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.text import text_slices

PATTERN_KINDS = ("email", "ip", "card", "phone")
CREDENTIAL = "credential"
KINDS = (*PATTERN_KINDS, CREDENTIAL)

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# a match always starts where a run of digits starts
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

RUN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{12,}+")
SHAPES = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|[0-9a-f]{16,}|[0-9A-F]{16,}")
WORDY = re.compile(r"[A-Za-z]+[-_/]?[0-9]{1,4}|[0-9]{1,4}[-_/]?[A-Za-z]+")
PLAIN_WORD = re.compile(r"[A-Za-z]?[a-z]*[.!?]?")
_WORDS = (r"(?:password|passwd|pwd|passphrase|secret|token|api[_ -]?key|access[_ -]?key|private[_ -]?key|auth|bearer"
          r"|credential)s?")
INTRODUCTIONS = re.compile(_WORDS + r"[\"']?\s*[=:]?\s*[\"']?$", re.IGNORECASE)
VALUE = re.compile(r"[=:][ \t]{0,4}(?:\"([^\"\n]+)\"|'([^'\n]+)'|([^\s\"',;<>]+))")
SIGN = re.compile(r"[=:]")
ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
CONTEXT_CHARS = 32
ROUNDS = 100


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Emails, IP addresses, cards and phone numbers, by kind and start."""
    spans = []
    done = 0
    for domain in DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            spans.append(("email", start, domain.end()))
            done = domain.end()
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            spans.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def assigned_values(text: str) -> list[tuple[int, int]]:
    """What follows a word such as "password" and a sign of assignment."""
    values, done = [], 0
    for sign in SIGN.finditer(text):
        at = sign.start()
        if at >= done and INTRODUCTIONS.search(text[max(0, at - CONTEXT_CHARS):at]):
            match = VALUE.match(text, at)
            if match:
                values.append(match.span(match.lastindex))
                done = match.end()
    return values


def candidate_places(text: str) -> list[tuple[int, int]]:
    """Values assigned to a word such as "password", and long runs with both letters and digits elsewhere."""
    values = assigned_values(text)
    places, at = [], 0
    for match in RUN.finditer(text):
        while at < len(values) and values[at][1] <= match.start():
            at += 1
        inside = at < len(values) and values[at][0] < match.end()
        if not inside and any(map(match[0].__contains__, "0123456789")) and any(map(str.isalpha, match[0])):
            places.append(match.span())
    return sorted(values + places)


def credential_candidates(text: str) -> Iterator[tuple[int, int, tuple[int, ...], tuple[int, ...]]]:
    """Possible credentials with their votes (1 yes, -1 no, 0 none) and features."""
    for start, end in candidate_places(text):
        run = text[start:end]
        digits = sum(map(run.count, "0123456789"))
        before = text[max(0, start - CONTEXT_CHARS):start]
        introduced, assigned = bool(INTRODUCTIONS.search(before)), bool(ASSIGNED.search(before))
        shaped, plain = bool(SHAPES.fullmatch(run)), bool(PLAIN_WORD.fullmatch(run))
        votes = (
            1 if shaped else -1 if plain or len(run) >= 12 and WORDY.fullmatch(run) else 0,
            1 if introduced else 0,
            1 if assigned else -1 if "/" in run or before[-1:] in ("/", ".", "@") else 0,
        )
        features = (
            1, shaped, introduced, assigned, before[-1:] in ("'", '"'), len(run) >= 16, len(run) >= 32,
            4 * digits >= len(run), 2 * digits >= len(run), run.lower() != run != run.upper(), "/" in run, plain,
        )
        yield start, end, votes, tuple(map(int, features))


@dataclass
class CredentialModel:
    """What the votes of a corpus have taught."""

    share: float  # of candidates that are credentials
    reliability: np.ndarray  # labeler x (credential or not) x vote (-1, 0, 1)
    weights: np.ndarray  # of the features

    def accepts(self, features: tuple[int, ...]) -> bool:
        return float(np.dot(self.weights, features)) > 0


def fit_votes(votes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Expectation maximisation: prior, reliabilities, and the probability of each vote pattern."""
    belief = np.clip(0.5 + 0.3 * votes.sum(axis=1), 0.05, 0.95)
    for _ in range(ROUNDS):
        share = float(np.clip((belief * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        table = np.empty((votes.shape[1], 2, 3))
        for side, weight in enumerate(((1 - belief) * counts, belief * counts)):
            for vote in (-1, 0, 1):
                table[:, side, vote + 1] = (weight[:, None] * (votes == vote)).sum(axis=0) + 0.1
        table /= table.sum(axis=2, keepdims=True)
        odds = np.log([1 - share, share]) + np.log(
            table[np.arange(votes.shape[1])[None, :], :, votes + 1]).sum(axis=1)
        belief = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -50, 50)))
    return share, table, belief


def fit_classifier(features: np.ndarray, belief: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression on uncertain labels by Newton steps with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        expected = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (counts * (belief - expected)) - 0.1 * weights
        bend = (features * (counts * expected * (1 - expected))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return weights


def learn_credentials(frame: DataFrame, text: str = "text") -> CredentialModel | None:
    """Count the votes on every candidate of a corpus and learn from the counts; None without candidates.

    Votes and features take few values, so the counts are a small table however large the corpus is.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = [(v, f) for t in batch.column("text").to_pylist() for *_, v, f in credential_candidates(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v for v, _ in found], pa.list_(pa.int32())),
                 pa.array([f for _, f in found], pa.list_(pa.int32()))], ["votes", "features"])

    rows = (
        frame.select(F.col(text).alias("text")).where(F.col("text").isNotNull())
        .mapInArrow(count, "votes array<int>, features array<int>")
        .groupBy("votes", "features").count().orderBy("votes", "features").collect()
    )
    if not rows:
        return None
    votes, features = np.array([r.votes for r in rows]), np.array([r.features for r in rows], float)
    counts = np.array([r["count"] for r in rows], float)
    share, reliability, belief = fit_votes(votes, counts)
    return CredentialModel(share, reliability, fit_classifier(features, belief, counts))


def all_spans(text: str, model: CredentialModel | None) -> list[tuple[str, int, int]]:
    found = pattern_spans(text)
    if model:
        found += [(CREDENTIAL, start, end) for start, end, _, features in credential_candidates(text)
                  if model.accepts(features)]
    return found


def find_personal_data(frame: DataFrame, model: CredentialModel | None, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Spans of every text: ``key`` and ``spans`` (kind, start, end) in the order of ``KINDS``."""
    kind = frame.schema[key].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in all_spans(t or "", model)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, pa.list_(span))], ["key", "spans"])

    return frame.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        find, f"key {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("key", key)


def masked(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def mask_personal_data(frame: DataFrame, model: CredentialModel | None, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data and credentials masked in the text."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            texts = [t and masked(t, all_spans(t, model)) for t in batch.column(text).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(texts, pa.string()))

    return frame.mapInArrow(mask, frame.schema)


def joined(spans: Column) -> Column:
    """Spans written as ``kind:start:end`` and joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def run_document_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = find_personal_data(documents, learn_credentials(documents))
    *counts, credentials = (
        F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in KINDS)
    by_pattern = F.filter("spans", lambda s: s.kind != CREDENTIAL)
    return found.select(
        "doc_id", *counts, F.sha2(joined(by_pattern).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), credentials)
