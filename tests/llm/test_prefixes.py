"""The trie of conversation beginnings against one built turn by turn."""

from __future__ import annotations

import hashlib
import random

from moodscope.llm.prefixes import numbered_turns, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    children: dict[tuple, int] = {}
    leaves, saved = dict.fromkeys(nodes, 0), dict.fromkeys(nodes, 0)
    for path in nodes:
        if path:
            children[path[:-1]] = children.get(path[:-1], 0) + 1
    for path, members in nodes.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(members) - 1) * len(path[-1][1].encode()) if path else 0
    rows = set()
    for path, members in nodes.items():
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(path))
        parent = nodes[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((members[0], len(path), parent, len(members), children.get(path, 0), leaves[path], saved[path], digest))
    return rows


def check(spark, conversations):
    # Made-up chat turns for the test; turn numbers have gaps.
    rows = [(c, 3 * i - 2, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(spark, spark.createDataFrame(rows, TURNS), ids).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)


def test_random_conversations(spark):
    rng = random.Random(7)
    conversations = {}
    for conv in range(3, 200, 2):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "nö"])) for _ in range(rng.randint(0, 5))]
        conversations[conv] = turns
    # One beginning that half of all conversations share.
    for conv in range(1000, 1100):
        conversations[conv] = [("system", "hello")] * (1 + conv % 3) + [("user", str(conv))] * (conv % 2)
    check(spark, conversations)


def test_long_conversations(spark):
    """Deep enough for three levels of bands, and for several blocks of turns."""
    talk = [("user", f"turn {i}") for i in range(1100)]
    conversations = {1: talk[:600], 2: talk, 5: talk[:64], 6: talk[:65] + [("user", "else")] * 70, 7: talk[:8], 8: [], 11: talk}
    check(spark, conversations)


def test_nulls_ties_and_empty_tables(spark):
    # Made-up chat turns for the test.
    rows = [(1, 2, "user", "c"), (1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (None, 1, "user", "x")]
    conversations = spark.createDataFrame(rows, TURNS)
    turns = numbered_turns(conversations.where("conv_id IS NOT NULL")).orderBy("position").collect()
    assert [tuple(r) for r in turns] == [(1, 1, "", ""), (1, 2, "user", "b"), (1, 3, "user", "b"), (1, 4, "user", "c")]
    assert {(r.conv_id, r.depth) for r in prefix_trie(spark, conversations).collect()} == {(1, d) for d in range(5)}
    assert prefix_trie(spark, conversations.limit(0)).count() == 0
