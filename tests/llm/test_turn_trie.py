"""The conversation trie against a plain one built from lists of turns. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from spokes.llm.turn_trie import RadixNode, prefix_trie


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    below = {}
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = (sum(below[c][0] for c in children[node]) or 1, saved + sum(below[c][1] for c in children[node]))
    rows = []
    for node, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(ids), len(node), parent, len(ids), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_trie_equals_a_plain_one_for_any_batch_size(spark, batch):
    rng = random.Random(batch)
    said = [("user", "hi"), ("user", None), (None, "hi"), ("bot", "é" * 9), ("bot", "")]
    talks = {i: [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(300)}
    talks |= {i: [("user", "same start"), ("bot", f"answer {i % 120}")] for i in range(300, 700)}  # one opening has most conversations and many children
    rows = [(i, turn if turn else None, role, text) for i, turns in talks.items() for turn, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "nobody's"))
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "'clash' AS node", "1 AS depth")
    everyone = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sorted((tuple(r) for r in prefix_trie(turns, everyone).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found == plain_trie({i: tuple((role or "", text or "") for role, text in turns) for i, turns in talks.items()})


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_radix_nodes_find_every_child_in_each_layout():
    node, labels = RadixNode(0, 0), random.Random(1).sample(range(256), 256)
    for n, label in enumerate(labels, 1):
        node.put(label, RadixNode(label, n))
        assert all(node.below[node.place(b)].end == b for b in labels[:n])
        assert all(node.place(b) == -1 for b in labels[n:])
