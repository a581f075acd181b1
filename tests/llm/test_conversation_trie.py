"""Shared beginnings of made-up conversations against sets of members built one beginning at a time."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tidemark.llm import conversation_trie
from tidemark.llm.conversation_trie import RadixNode, conversation_paths, place, prefix_nodes

COLUMNS = "conv_id long, turn long, role string, text string, path int, words string"


def plain_nodes(conversations):
    """The expected rows; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + (len(members[node]) - 1) * words)
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]), *totals[node],
         sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest())
        for node, ids in members.items())


def made_up(seed, n, kinds):
    rng = random.Random(seed)
    turns = [(rng.choice(["user", "assistant", ""]), rng.choice(["", " ", "one", "two words", "é b\nc"]) + str(i % 7)) for i in range(kinds)]
    found = {}
    for conv_id in range(n):
        old = rng.choice(list(found.values())) if found and rng.random() < 0.7 else []
        found[conv_id * 3] = old[:rng.randrange(len(old) + 1)] + [rng.choice(turns) for _ in range(rng.randrange(1 if not old else 0, 5))]
    return {k: v for k, v in found.items() if v}


def rows_of(conversations):
    rows = [(c, None if not i else i * 10, role or None, text, 1, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("turns_per_tree", [5, 60, 10_000])
def test_nodes_equal_plain_ones(spark, monkeypatch, turns_per_tree):
    monkeypatch.setattr(conversation_trie, "TREE_TURNS", turns_per_tree)
    monkeypatch.setattr(conversation_trie, "ENDS_TOGETHER", 3)
    conversations = made_up(turns_per_tree, 90, 300)
    conversations |= {1000 + i: conversations[3] for i in range(40)} | {2000: [("user", "deep")] * 70, 2001: [("user", "deep")] * 64}
    found = prefix_nodes(conversation_paths(spark.createDataFrame(rows_of(conversations), COLUMNS)))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(plain_nodes(conversations), key=lambda r: r[:2])


def test_conversations_without_turns_belong_to_the_root(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "TREE_TURNS", 2)
    paths = conversation_paths(spark.createDataFrame([(7, 1, "user", "a b", 1, "x"), (8, 1, "user", "a b", 1, "x")], COLUMNS))
    turnless = spark.createDataFrame([(i, b"", []) for i in (3, 4, 9)], paths.schema)
    found = prefix_nodes(paths.unionByName(turnless)).collect()
    assert sorted(map(tuple, found)) == sorted(plain_nodes({7: [("user", "a b")], 8: [("user", "a b")], 3: [], 4: [], 9: []}))
    assert sorted(map(tuple, prefix_nodes(turnless).collect())) == plain_nodes({3: [], 4: [], 9: []})
    assert prefix_nodes(turnless.limit(0)).collect() == []


def test_tree_keeps_keys_apart_in_every_layout():
    rng = random.Random(2)
    keys = {bytes([a]) * n for a in range(256) for n in (1, 2)} | {rng.randbytes(rng.randrange(12)) for _ in range(2000)} | {bytes([7, a]) for a in range(30)}
    root, keys = RadixNode(b""), sorted(keys, key=lambda k: rng.random())
    for key in keys:
        place(root, key).ends.append(key)
    assert all(place(root, key).ends == [key] for key in keys)

    def walked(node):
        return node.ends + [key for child in node.children for key in walked(child)]

    assert walked(root) == sorted(keys)
