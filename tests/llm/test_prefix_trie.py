"""The tree of shared first turns against one built in plain dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from trackhop.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, key string, shard int"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations):
    members = defaultdict(list)
    for c, turns, *_ in conversations:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((c, len(turns)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    rows, below = [], {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        under = [below[c] for c in children[node]]
        below[node] = (sum(leaves for leaves, _ in under) or 1, own + sum(saved for _, saved in under))
        ends = ",".join(str(c) for c, n in sorted(members[node]) if n == len(node))
        parent = min(members[node[:-1]])[0] if node else None
        rows.append((min(members[node])[0], len(node), parent, len(members[node]), len(children[node]), *below[node], sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: (r[0], r[1]))


def found(spark, conversations):
    made = spark.createDataFrame([(c, t, "clash", 0) for c, t, *_ in conversations], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie.prefix_trie(made).select(COLUMNS).collect()), key=lambda r: (r[0], r[1]))


def made_up(rng, n, longest, words):
    """Conversations made up for the test, a third of them equal."""
    same = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    some = lambda: [(rng.choice(["user", "assistant", None]), rng.choice(words)) for _ in range(rng.randrange(longest))]
    return [(i * 7 % 1009, same if rng.random() < 0.33 else some()) for i in range(n)]


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_equals_plain_tree(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rng = random.Random(partitions)
        for longest, words in ((4, ["a", "", None]), (9, ["a", "bc"]), (7, ["né", "x y", "", "long " * 50])):
            conversations = made_up(rng, 200, longest, words)
            assert found(spark, conversations) == plain(conversations)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("width", [1, 3, 64])
def test_sorts_in_blocks_of_turns(monkeypatch, width):
    monkeypatch.setattr(prefix_trie, "WIDTH", width)
    rng = random.Random(width)
    turns = [tuple(rng.choices([1, 2], k=rng.randrange(9))) for _ in range(300)]
    ids = np.array(rng.sample(range(999), 300))
    order, shared = prefix_trie.sort_turns(np.array(sum(turns, ())), np.cumsum([0, *map(len, turns)]), ids)
    assert order.tolist() == sorted(range(300), key=lambda i: (turns[i], ids[i]))
    for a, b, n in zip(order, order[1:], shared[1:]):
        assert turns[a][:n] == turns[b][:n] and turns[a][: n + 1] != turns[b][: n + 1] or turns[a] == turns[b] and n == len(turns[a])


def test_long_empty_and_missing(spark):
    long = [("user", str(i % 3)) for i in range(300)]
    conversations = [(1, long), (2, long[:128]), (3, long[:129]), (4, []), (5, None), (6, long), (-7, [("a:", "b"), ("a", ":b")]), (8, [("a", ":b")]), (8, [("a", ":b")])]
    assert found(spark, conversations) == plain(conversations)
    assert found(spark, [(5, None)]) == plain([(5, None)])
    assert found(spark, [(None, long)]) == [] == found(spark, [])
