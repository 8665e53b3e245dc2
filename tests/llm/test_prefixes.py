"""The trie of conversations against a plain one.  All conversations are made up."""

from __future__ import annotations

import hashlib
import random

from zonecast.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, result = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        result.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(result, key=lambda r: r[:2])


def found(trie) -> list[tuple]:
    return sorted((tuple(r) for r in trie.collect()), key=lambda r: r[:2])


def test_conversations_of_many_blocks(spark):
    draw = random.Random(3)
    shared = [("user", draw.choice("abc") * draw.randint(0, 5)) for _ in range(40)]
    conversations = {0: [], 5: [], -3: shared[:8], 1000: shared}
    for conv_id in range(10, 60):
        kept = draw.choice([0, 1, 7, 8, 9, 16, 17, 30])
        conversations[conv_id] = shared[:kept] + [("assistant", draw.choice("xy")) for _ in range(draw.choice([0, 0, 1, 9]))]
    rows = [(c, turn, *pair) for c, turns in conversations.items() for turn, pair in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 5, None]], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS id", "1 AS block", "2 AS length")
    assert found(prefixes.prefix_trie(turns, ids)) == plain(conversations)


def test_one_text_said_by_very_many(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "IDS", 7)  # several pieces for each list of ids
    conversations = {c: [("user", "hello")] * (1 + (c % 50 == 0)) for c in range(300)}
    rows = [(c, turn, *pair) for c, turns in conversations.items() for turn, pair in enumerate(turns)]
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, 0, None, "a"), (1, None, "user", None), (2, None, "user", ""), (2, 5, "", "a"), (2, 5, "", "a"), (None, 0, "user", "a"), (3, 0, "user", "é" * 50_000)]
    expected = plain({1: [("user", ""), ("", "a")], 2: [("user", ""), ("", "a"), ("", "a")], 3: [("user", "é" * 50_000)]})
    assert found(prefixes.prefix_trie(spark.createDataFrame(rows, SCHEMA))) == expected
    assert found(prefixes.prefix_trie(spark.createDataFrame([], SCHEMA))) == []
