"""The prefix trie against one built from nested dictionaries."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ridelake.llm import prefix_trie

SCHEMA = "conv_id long, place long, role string, text string, key string, shard string"


def expected(rows) -> set[tuple]:
    conversations: dict = {}
    for conv_id, place, role, text, *_ in rows:
        if conv_id is not None:
            conversations.setdefault(conv_id, [])
            if place is not None:
                conversations[conv_id].append((place, role or "", text or ""))
    members: dict = {}
    for conv_id, turns in conversations.items():
        said = tuple(t[1:] for t in sorted(turns))
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(conv_id)
        members.setdefault(("ends", said), []).append(conv_id)
    nodes = sorted((k for k in members if k[:1] != ("ends",)), key=len, reverse=True)
    below = {k: [0, 0, 0] for k in nodes}
    found = set()
    for node in nodes:
        children, leaves, saved = below[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves, saved = leaves + (not children), saved + (len(members[node]) - 1) * words
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + leaves, up[2] + saved
        ends = ",".join(map(str, sorted(members.get(("ends", node), []))))
        parent = min(members[node[:-1]]) if node else None
        row = (min(members[node]), len(node), parent, len(members[node]), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        found.add(row)
    return found


def conversations(seed: int, n: int, depth: int) -> list[tuple]:
    """Made-up chats over few different turns, so that many openings are shared."""
    draw = random.Random(seed)
    rows = []
    for conv_id in range(n):
        # A third of all conversations begin alike, and some are copies.
        said = ["hello there"] * 5 if draw.random() < 0.3 else []
        said += [draw.choice(["yes", "no  no", "why is\nthat", "", None]) for _ in range(draw.randrange(depth))]
        rows += [(conv_id, i, draw.choice(["user", None]) if i > 6 else "user", text) for i, text in enumerate(said)] or [(conv_id, None, None, None)]
    return rows


@pytest.mark.parametrize("shard_turns", [10, 400, 10**6])
def test_nodes_equal_nested_dictionaries(spark, shard_turns):
    rows = conversations(1, 300, 7) + [(9000, i, "user", f"turn {i}") for i in range(150)] + [(9001, i, "user", f"turn {i}") for i in range(140)]
    rows += [(-5, None, None, None), (-4097, 1, "user", "yes"), (None, 1, "user", "lost"), (2**40, 1, "user", "long " * 50_000), (7, 99, "user", "x"), (7, 99, "user", "x")]
    turns = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(4)
    got = prefix_trie.prefix_nodes(turns, shard_turns)
    assert got.columns == prefix_trie.RESULT
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_no_conversation_has_no_node(spark):
    assert prefix_trie.prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_conversation_without_turns_is_the_root(spark):
    rows = prefix_trie.prefix_nodes(spark.createDataFrame([(4, None, None, None, "", "")], SCHEMA)).collect()
    assert [tuple(r)[:7] for r in rows] == [(4, 0, None, 1, 0, 1, 0)]


def test_double_array_finds_what_it_holds_and_nothing_else():
    draw = random.Random(2)
    held = sorted({tuple(draw.randrange(40) for _ in range(draw.randrange(6))) for _ in range(500)})
    trie = prefix_trie.DoubleArray([list(s) for s in held])
    openings = {s[:d] for s in held for d in range(len(s) + 1)}
    assert len(trie.order) == len(set(trie.order)) == len(openings)
    nodes = {s: list(trie.walk(list(s)))[-1] for s in openings}
    assert len(set(nodes.values())) == len(openings)
    for _ in range(2000):
        other = [draw.randrange(45) for _ in range(draw.randrange(1, 6))]
        reached = len(list(trie.walk(other))) - 1
        assert tuple(other[:reached]) in openings and (reached == len(other) or tuple(other[: reached + 1]) not in openings)


def test_turns_are_numbered_by_turn_then_role_then_text(spark):
    # Made-up turns.
    rows = [(1, 2, "user", "b"), (1, None, "user", "z"), (1, 2, "user", "a"), (1, 2, None, "c"), (2, 5, "user", "only")]
    numbered = prefix_trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert [tuple(r) for r in numbered.orderBy("conv_id", "place").collect()] == [
        (1, 1, "user", "z"), (1, 2, None, "c"), (1, 3, "user", "a"), (1, 4, "user", "b"), (2, 1, "user", "only"),
    ]
