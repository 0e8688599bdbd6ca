"""Chat text from conversation turns, with turns repaired at the least cost.

A legal chat may open with a system turn and then alternates between user and
assistant, starting with the user. Turns that break this are repaired: a turn
can be merged with the one before, be given another role, or get an empty turn
put before it. Dynamic programming over the states of this small automaton
finds the cheapest repair of the whole conversation; equal costs are settled
in a fixed order.

Conversations are cut into segments of turns. For each segment a table says
what it costs to get from any state to any other. Chaining these tables gives
every segment the states at its ends, and the segments can then be repaired on
their own. So a conversation of any length is never in one task as a whole.

Results: one row for each turn; the rows of a conversation, joined in order,
are its chat. Roles count without case and blanks, other names for the roles
are known, and a missing or unknown role takes whatever fits. NULL texts are
empty. Repeated turns are kept and ordered by role and text. A turn with a NULL
conversation key belongs to no other turn: it is repaired and closed as a chat
of its own, so any number of them spread over all tasks. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.store import Scratch
from martforge.llm.text import grouped

SEGMENT_TURNS = 4096
START, SYSTEM, USER, ASSISTANT = STATES = range(4)  # the last turn's role
NAMES = ("", "system", "user", "assistant")
ROLES = {
    "system": SYSTEM, "developer": SYSTEM,
    "user": USER, "human": USER, "prompter": USER,
    "assistant": ASSISTANT, "gpt": ASSISTANT, "bot": ASSISTANT, "model": ASSISTANT,
}
MERGE_COST, UNKNOWN_COST, RELABEL_COST, INSERT_COST = 2, 1, 3, 5
FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
NEVER = 1 << 60


def _moves() -> dict[tuple[int, int], tuple[int, int | None, bool]]:
    """Cheapest way to put a turn of one role after another: cost, inserted role, merged."""
    moves = {}
    for state in STATES:
        for role in (SYSTEM, USER, ASSISTANT):
            ways = [(0, None, False)] if role in FOLLOWS[state] else []
            if role == state:
                ways.append((MERGE_COST, None, True))
            ways += [(INSERT_COST, between, False) for between in FOLLOWS[state] if role in FOLLOWS[between]]
            if ways:
                moves[state, role] = min(ways, key=lambda way: way[0])
    return moves


MOVES = _moves()


def role_of(name: str | None) -> int:
    return ROLES.get((name or "").strip().lower(), START)


def label_cost(given: int, role: int) -> int:
    return 0 if given == role else UNKNOWN_COST if given == START else RELABEL_COST


def _costs(roles: Sequence[int], start: int) -> list[list[tuple[int, int]]]:
    """For each turn and state after it: the least cost from ``start`` and the state before."""
    now = [0 if state == start else NEVER for state in STATES]
    table = []
    for given in roles:
        row = [(NEVER, START)] * len(STATES)
        for (state, role), (cost, _, _) in MOVES.items():
            row[role] = min(row[role], (min(NEVER, now[state] + cost + label_cost(given, role)), state))
        table.append(row)
        now = [cost for cost, _ in row]
    return table


def repair(roles: Sequence[int], start: int = START, end: int | None = None) -> list[tuple[int, int | None, bool]]:
    """Role, inserted role and merge of every turn in the cheapest repair between two states."""
    table = _costs(roles, start)
    state = min(STATES, key=lambda s: table[-1][s]) if end is None else end
    states = [state]
    for row in reversed(table):
        state = row[state][1]
        states.append(state)
    states.reverse()
    return [(after, *MOVES[before, after][1:]) for before, after in zip(states, states[1:])]


def _segment_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in grouped(batches, ["conv", "segment"]):
        roles = [role_of(name) for name in segment.column("role").to_pylist()]
        costs = [[cost for cost, _ in _costs(roles, start)[-1]] for start in STATES]
        yield pa.RecordBatch.from_arrays(
            [segment.column("conv").combine_chunks().slice(0, 1), segment.column("segment").combine_chunks().slice(0, 1),
             pa.array([sum(costs, [])], pa.list_(pa.int64()))], ["conv", "segment", "costs"])


def _segment_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """States at the ends of every segment in the cheapest way through the conversation."""
    for conversation in grouped(batches, ["conv"]):
        now, came = [0, NEVER, NEVER, NEVER], []
        for flat in conversation.column("costs").to_pylist():
            steps = [min((min(NEVER, now[a] + flat[4 * a + b]), a) for a in STATES) for b in STATES]
            now = [cost for cost, _ in steps]
            came.append([state for _, state in steps])
        states = [min(STATES, key=lambda s: now[s])]
        for step in reversed(came):
            states.append(step[states[-1]])
        states.reverse()
        last = [False] * (len(came) - 1) + [True]
        yield pa.RecordBatch.from_arrays(
            [conversation.column("conv").combine_chunks(), conversation.column("segment").combine_chunks(),
             pa.array(states[:-1], pa.int32()), pa.array(states[1:], pa.int32()), pa.array(last)],
            ["conv", "segment", "before", "after", "last"])


def _single_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Render every row as a whole conversation."""
    for batch in batches:
        steps = [repair([role_of(name)])[0] for name in batch.column("role").to_pylist()]
        inserted = [between and NAMES[between] for _, between, _ in steps]
        chats = [(f"<|{between}|>\n<|end|>\n" if between else "") + f"<|{NAMES[role]}|>\n{text or ''}<|end|>\n"
                 for (role, *_), between, text in zip(steps, inserted, batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("segment"), pa.array([0] * len(steps), pa.int64()), batch.column("turn"),
             pa.array([NAMES[role] for role, *_ in steps], pa.string()), pa.array([False] * len(steps), pa.bool_()),
             pa.array(inserted, pa.string()), pa.array(chats, pa.string())], _RENDERED)


_RENDERED = ["conv", "segment", "place", "turn", "role", "merged", "inserted", "chat"]


def _render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment in grouped(batches, ["conv", "segment"]):
        before, after, last = (segment.column(name)[0].as_py() for name in ("before", "after", "last"))
        turns = repair([role_of(name) for name in segment.column("role").to_pylist()], before, after)
        pieces = []
        for i, ((role, inserted, merged), text) in enumerate(zip(turns, segment.column("text").to_pylist())):
            opened = "\n" if merged else f"<|{NAMES[role]}|>\n"
            if inserted is not None:
                opened = f"<|{NAMES[inserted]}|>\n<|end|>\n" + opened
            if not merged and (i or before != START):
                opened = "<|end|>\n" + opened
            pieces.append(opened + (text or "") + ("<|end|>\n" if last and i == len(turns) - 1 else ""))
        yield pa.RecordBatch.from_arrays(
            [segment.column("conv").combine_chunks(), segment.column("segment").combine_chunks(),
             pa.array(range(len(turns)), pa.int64()), segment.column("turn").combine_chunks(),
             pa.array([NAMES[role] for role, *_ in turns]), pa.array([merged for *_, merged in turns]),
             pa.array([inserted and NAMES[inserted] for _, inserted, _ in turns], pa.string()), pa.array(pieces)],
            _RENDERED)


def format_chats(frame: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Repaired and rendered turns.

    Returns ``key``, ``segment`` and ``place`` (the order of the rows within a
    conversation), ``turn``, the repaired ``role``, whether the turn was
    ``merged`` with the one before, the role of an empty turn ``inserted``
    before it, and its part of the ``chat``.
    """
    scratch = Scratch(frame.sparkSession, "chats")
    turns = frame.select(
        F.col(key).alias("conv"), F.coalesce(F.floor(F.col(turn) / SEGMENT_TURNS), F.lit(-1 << 62)).alias("segment"),
        F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    kind = turns.schema["conv"].dataType.simpleString()
    rendered = (f"conv {kind}, segment long, place long, turn long, role string, merged boolean, "
                "inserted string, chat string")
    rows = turns.where("conv is not null")
    order = ["conv", "segment", "turn", "role", "text"]

    costs = (
        rows.repartition("conv", "segment").sortWithinPartitions(*order)
        .mapInArrow(_segment_costs, f"conv {kind}, segment long, costs array<long>"))
    ends = scratch.store(
        costs.repartition("conv").sortWithinPartitions("conv", "segment")
        .mapInArrow(_segment_ends, f"conv {kind}, segment long, before int, after int, last boolean"))
    return (
        rows.join(ends, ["conv", "segment"]).repartition("conv", "segment").sortWithinPartitions(*order)
        .mapInArrow(_render, rendered)
        .union(turns.where("conv is null").mapInArrow(_single_turns, rendered))
        .withColumnRenamed("conv", key)
    )


def run_formatted_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation as legal chat text, turn by turn."""
    return format_chats(spark.read.parquet(f"{source_dir}/conversations.parquet"))
