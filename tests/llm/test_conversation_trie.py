"""The conversation trie and subtree sums against plain Python. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from gridspill.llm import contraction, conversation_trie


def test_subtree_sums_equal_a_walk_over_the_tree(spark):
    draw, parents = random.Random(3), {0: None, 1: 0, 900: None}
    for node in range(2, 120):
        parents[node] = node - 1  # a long chain
    for node in range(120, 400):
        parents[node] = draw.choice([5, draw.randrange(node), node - 1])  # a broad node, random ones, more chains
    depth, sums = {}, {}
    for node, up in parents.items():
        depth[node] = 0 if up is None else depth[up] + 1
    for node in parents:
        at = node
        while at is not None:
            sums[at] = sums.get(at, 0) + node % 7
            at = parents[at]
    tree = spark.createDataFrame([(n, p, depth[n], n % 7) for n, p in parents.items()],
                                 "node long, parent long, depth long, value long")
    found = {r.node: r.value for r in contraction.subtree_sums(tree, ["value"]).collect()}
    assert found == sums


SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected_nodes(table):
    talks = {}
    for c, turn, role, text, *_ in table:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, turns in talks.items():
        path = tuple(t[2:] for t in sorted(turns))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((c, d == len(path)))
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c, end in convs if end))
        rows.append((min(c for c, _ in convs), len(node), min(c for c, _ in members[node[:-1]]) if node else None,
                     len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves), saved,
                     hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(rows, key=str)


@pytest.mark.parametrize("piece", [3, 1024])
def test_trie_equals_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_trie, "PIECE_TURNS", piece)
    monkeypatch.setattr(conversation_trie, "ID_RANGE", 4)
    draw = random.Random(11)
    table = [(c, t, draw.choice(["user", "user", None]), draw.choice(["hé", "b", "", None]), "x")
             for c in range(-3, 40) for t in range(draw.randrange(1, 6))]
    table += [(50, t, "user", "hé", "x") for t in range(30)] + [(51, t, "user", "hé", "x") for t in range(25)]
    table += [(60, None, "user", "b", "x"), (60, 0, "user", "hé", "x"), (None, 0, "user", "hé", "x")]
    trie = conversation_trie.conversation_trie(spark.createDataFrame(table, SCHEMA))
    nodes = trie.nodes.join(conversation_trie.digest_ends(trie.ends), ["a", "b"], "left").drop("a", "b")
    assert sorted((tuple(r) for r in nodes.collect()), key=str) == expected_nodes(table)


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.conversation_trie(empty).nodes.count() == 0
