import itertools
import os
import random
import re

import pytest

from martforge.llm import chat

LEGAL = re.compile(r"(<system>)?(<user><assistant>)*(<user>)?")


def turns_of(rows):
    joined = "".join(r.chat for r in sorted(rows, key=lambda r: (r.segment, r.place)))
    found = re.findall(r"<\|(system|user|assistant)\|>\n(.*?)<\|end\|>\n", joined, re.S)
    assert "".join(f"<|{role}|>\n{text}<|end|>\n" for role, text in found) == joined
    assert LEGAL.fullmatch("".join(f"<{role}>" for role, _ in found))
    return found


def cheapest(roles):
    """Least cost over all roles and all ways to place each turn."""
    best = chat.NEVER
    for labels in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, state = sum(map(chat.label_cost, roles, labels)), chat.START
        for label in labels:
            ways = [0] * (label in chat.FOLLOWS[state]) + [chat.MERGE_COST] * (label == state) + [
                chat.INSERT_COST for between in chat.FOLLOWS[state] if label in chat.FOLLOWS[between]]
            cost, state = cost + min(ways, default=chat.NEVER), label
        best = min(best, cost)
    return best


def test_repair_is_the_cheapest():
    for size in range(1, 6):
        for roles in itertools.product(range(4), repeat=size):
            steps, state, cost = chat.repair(roles), chat.START, 0
            for given, (role, inserted, merged) in zip(roles, steps):
                cost += chat.label_cost(given, role) + chat.MERGE_COST * merged + chat.INSERT_COST * (inserted is not None)
                state = role
            assert cost == cheapest(roles), roles


@pytest.mark.parametrize("segment", [4096, 3])
def test_every_text_is_kept_in_order(spark, monkeypatch, segment):
    # made-up conversations with missing, unknown and misplaced roles
    monkeypatch.setattr(chat, "SEGMENT_TURNS", segment)
    rng = random.Random(6)
    names = ["user", "assistant", "User ", "gpt", "system", None, "??", "human"]
    rows = [(conv, turn, rng.choice(names), f"t{conv}.{turn}") for conv in range(40) for turn in range(rng.randint(1, 20))]
    rows += [(100, 0, "user", None), (101, None, "assistant", "x"), (102, 1, "user", "a"), (102, 1, "user", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as conv")
    found = {}
    for row in chat.format_chats(frame).collect():
        found.setdefault(row.conv_id, []).append(row)
    assert len(found) == 43
    for conv, some in found.items():
        texts = [t or "" for c, _, _, t in rows if c == conv]
        assert [t for _, joined in turns_of(some) for t in joined.split("\n") if t] == [t for t in texts if t]
        roles = [chat.role_of(r) for c, _, r, _ in rows if c == conv]
        assert sum(
            chat.MERGE_COST * r.merged + chat.INSERT_COST * (r.inserted is not None)
            + chat.label_cost(given, chat.NAMES.index(r.role))
            for given, r in zip(roles, sorted(some, key=lambda r: (r.segment, r.place)))) == min(
                cost for cost, _ in chat._costs(roles, chat.START)[-1])


def test_turns_without_a_conversation_are_chats_of_their_own(spark):
    # made-up turns
    rows = [(None, 0, "user", "a"), (None, 0, "user", "a"), (None, 1, "assistant", "b"), (None, None, None, None),
            (7, 0, "user", "c"), (7, 1, "assistant", "d")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    alone = [r for r in found if r.conv_id is None]
    assert len(found) == len(rows)
    assert sorted(text for r in alone for _, text in turns_of([r])) == ["", "a", "a", "b"]
    assert [text for _, text in turns_of([r for r in found if r.conv_id == 7])] == ["c", "d"]


def test_stored_conversations(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = chat.run_formatted_conversations(spark, source).collect()
    assert len(rows) == spark.read.parquet(f"{source}/conversations.parquet").count()
    assert chat.format_chats(spark.read.parquet(f"{source}/conversations.parquet").limit(0)).count() == 0
