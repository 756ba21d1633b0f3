"""The trie of conversations against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest

from viralytics.llm.turn_trie import coded_conversations, prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for opening in members:
        if opening:
            children[opening[:-1]] += 1
    for opening, convs in members.items():
        for depth in range(len(opening) + 1):
            leaves[opening[:depth]] += children[opening] == 0
            saved[opening[:depth]] += (len(convs) - 1) * len(opening[-1][1].encode()) if opening else 0
    found = []
    for opening, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(opening))
        parent = min(members[opening[:-1]]) if opening else None
        found.append((min(convs), len(opening), parent, len(convs), children[opening], leaves[opening],
                      saved[opening], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture
def tiny_shards(spark):
    """Three conversations a shard, so that most openings lie in several shards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "3")
    yield
    spark.conf.set(name, before)


def _trie(spark, rows):
    found = prefix_trie(coded_conversations(spark.createDataFrame(rows, SCHEMA)))
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                             "saved_tokens", "ends_sha256"]
    return sorted(map(tuple, found.collect()), key=str)


def test_trie_over_many_shards(spark, tiny_shards):
    pick = random.Random(5)
    talks = {c * 7 - 20: [(pick.choice("ab"), pick.choice(["x", "yé", ""])) for _ in range(pick.randrange(1, 6))]
             for c in range(60)}
    # A third of all conversations are the same.
    talks |= {c: [("a", "x"), ("b", "yé"), ("a", "x")] for c in range(1000, 1030)}
    rows = [(c, t, *turn, 0) for c, turns in talks.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    assert _trie(spark, rows) == plain_trie(talks)


def test_missing_values_repeats_and_no_rows(spark):
    rows = [(1, 0, "a", "x", 0), (1, None, None, None, 0), (2, 0, "", "", 0), (2, 0, "", "", 0), (None, 0, "a", "x", 0)]
    talks = {1: [("", ""), ("a", "x")], 2: [("", ""), ("", "")]}
    assert _trie(spark, rows) == plain_trie(talks)
    assert _trie(spark, []) == []


def test_conversation_without_turns_belongs_to_the_root(spark):
    coded = coded_conversations(spark.createDataFrame([(1, 0, "a", "x", 0), (2, 0, "a", "x", 0)], SCHEMA))
    emptied = coded.selectExpr("conv_id", "if(conv_id = 2, slice(turns, 1, 0), turns) as turns")
    assert sorted(map(tuple, prefix_trie(emptied).collect()), key=str) == plain_trie({1: [("a", "x")], 2: []})
