"""The trie of shared beginnings against a direct construction. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from eventmart.llm import prefix_trie
from eventmart.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def direct(conversations):
    """Every beginning with its conversations, by listing them all."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def leaves(node):
        return sum(map(leaves, children[node])) if node in children else 1

    def saved(node):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return own + sum(map(saved, children.get(node, [])))

    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(own), len(node), above, len(own), len(children.get(node, [])), leaves(node), saved(node), digest))
    return sorted(rows, key=str)


def conversations(n, seed=2):
    rng = random.Random(seed)
    out = {}
    for c in rng.sample(range(10 * n), n):
        source = out[rng.choice(list(out))] if out and rng.random() < 0.8 else []
        own = [(rng.choice(["user", "tool", ""]), rng.choice(["hi", "ü", "漢字", "", str(c)])) for _ in range(rng.randrange(4))]
        out[c] = source[: rng.randrange(9)] + own
    return out


@pytest.mark.parametrize("block", [1, 2, 7, 100_000])
def test_nodes_match_a_direct_construction(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    monkeypatch.setattr(prefix_trie, "ID_RANGE", 50)
    given = conversations(150)
    given |= {5_000 + i: [("user", "same"), ("tool", "copy")] for i in range(120)}
    given |= {6_000: [("user", "same")] + [("tool", str(i % 3)) for i in range(60)], 6_001: []}
    rows = [(c, i, role or None, text or None, "x") for c, turns in given.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in given], "conv_id long")
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA).repartition(4), ids).collect()
    assert sorted(map(tuple, got), key=str) == direct(given)


def test_order_repeats_and_empty_table(spark):
    rows = [(1, 2, "a", "second", "x"), (1, None, "a", "first", "x"), (1, 2, "a", "second", "x"), (2, 0, "a", "first", "x")]
    got = prefix_nodes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == direct({1: [("a", "first"), ("a", "second"), ("a", "second")], 2: [("a", "first")]})
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).collect() == []
