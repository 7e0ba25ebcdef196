"""The trie of conversation prefixes equals one built prefix by prefix."""

import hashlib
import random
from collections import defaultdict

import pytest

from ridewise.llm import prefix_trie
from ridewise.llm.prefix_trie import PrefixTree, median_first, trie_nodes, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, shard string, path string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
           "ends_sha256"]


def expected(conversations):
    """Nodes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) if below else 1
        saved[node] = sum(saved[c] for c in below) + (
            (len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(",".join(
                       map(str, sorted(i for i in ids if len(conversations[i]) == len(node)))).encode()).hexdigest())
                  for node, ids in members.items())


def rows(conversations):
    return [(conv_id, turn, role, text, "extra", "extra") for conv_id, turns in conversations.items()
            for turn, (role, text) in enumerate(turns)]


def found(nodes):
    assert nodes.columns == COLUMNS
    return sorted(map(tuple, nodes.collect()))


@pytest.mark.parametrize("shard_turns", [250_000, 150, 7])
def test_equals_brute_force(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(prefix_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "ID_BLOCK", 16)
    rng = random.Random(4)
    # Made-up turns: few different ones, so that many conversations start alike.
    conversations = {i: [(rng.choice(["user", "tool"]), rng.choice(["", "a", "bé", "long one"]))
                         for _ in range(rng.randrange(1, 7))] for i in range(150)}
    conversations |= {i: [("user", "same"), ("user", "ending")] for i in range(200, 300)}
    conversations |= {400: [("user", "x")] * 3000}
    nodes = trie_nodes(turn_sequences(spark.createDataFrame(rows(conversations), SCHEMA)))
    assert found(nodes) == expected(conversations)


def test_order_nulls_and_repeated_rows(spark):
    table = [(1, 2, "user", "c", "", ""), (1, None, "user", "a", "", ""), (1, 1, None, None, "", ""),
             (2, 5, "user", "a", "", ""), (2, 6, "", "", "", ""), (3, 1, "user", "a", "", ""),
             (3, 1, "user", "a", "", ""), (None, 1, "user", "a", "", "")]
    a, empty, c = ("user", "a"), ("", ""), ("user", "c")
    nodes = trie_nodes(turn_sequences(spark.createDataFrame(table, SCHEMA)))
    assert found(nodes) == expected({1: [a, empty, c], 2: [a, empty], 3: [a, a]})


def test_conversations_without_turns(spark):
    sequences = spark.createDataFrame([(7, []), (3, [])], f"conv_id long, turns {prefix_trie._TURNS}")
    assert found(trie_nodes(sequences)) == expected({7: [], 3: []})


def test_empty_table(spark):
    assert trie_nodes(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0


def test_median_insertion_keeps_search_trees_shallow():
    assert sorted(median_first(1000)) == list(range(1000))
    tree = PrefixTree()
    for i in median_first(1000):
        tree.insert([i], [1])
    heights = {tree.down[0]: 1}
    for node in range(1, len(tree.code)):
        for child in (tree.low[node], tree.high[node]):
            if child:
                heights[child] = heights[node] + 1
    assert max(heights.values()) == 10
