"""The prefix trie against a dictionary of all openings, on made-up conversations."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from cadence.llm import conversation_trie

CONVERSATION = "conv_id long, turns array<struct<role: string, text: string>>, depth string, range string"


def made_up_conversations() -> list[tuple]:
    draw = random.Random(11)
    rows = [(i, [(draw.choice(["user", "bot", None]), draw.choice(["hi", "hö", "", None, "a:b"])) for _ in range(draw.randint(0, 5))]) for i in range(150)]
    rows += [(200 + i, [("user", "same"), ("bot", "answer")]) for i in range(200)]
    rows += [(900, None), (901, []), (902, [("user", "deep")] * 60), (903, [("user", "deep")] * 60), (1, [("user", "again")]), (1, [("user", "again")]), (None, [("user", "lost")])]
    return [(conv_id, turns, "x", "x") for conv_id, turns in rows]


def openings(rows: list[tuple]) -> list[tuple]:
    paths = [(conv_id, tuple((r or "", t or "") for r, t in turns or ())) for conv_id, turns, *_ in rows if conv_id is not None]
    members = collections.defaultdict(list)
    for conv_id, path in paths:
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path) == depth))
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (min(own)[0], len(node), min(members[node[:-1]])[0] if node else -1, len(own), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c, ends in sorted(own) if ends).encode()).hexdigest())
        for node, own in members.items()
    )


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_nodes_equal_a_dictionary_of_openings(spark, monkeypatch, ranges):
    monkeypatch.setattr(conversation_trie, "IDS_PER_ROW", 16)
    rows = made_up_conversations()
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for key, value in zip(before, (ranges, "false"), strict=True):
            spark.conf.set(key, value)
        found = conversation_trie.conversation_trie(spark.createDataFrame(rows, CONVERSATION)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(tuple(-1 if v is None else v for v in row) for row in found) == openings(rows)


def test_no_conversation_gives_no_node(spark):
    assert conversation_trie.conversation_trie(spark.createDataFrame([], CONVERSATION)).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "bot", "b"), (1, None, None, None), (1, 1, "user", "z"), (1, 1, "user", "a")]
    found = conversation_trie.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert [tuple(t) for t in found.turns] == [("", ""), ("user", "a"), ("user", "z"), ("bot", "b")]
