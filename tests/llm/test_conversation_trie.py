"""The conversation trie against plain Python on turns made up for these tests."""

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from frostline.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(sequences):
    """Every contract column from {conv_id: [(role, text), ...]}."""
    members = collections.defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        parents = {m[:-1] for m in members if m}
        ends = ",".join(str(i) for i in sorted(ids) if len(sequences[i]) == len(node))
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        rows.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                  sum(len(m) == len(node) + 1 for m in below), sum(m not in parents for m in below), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("block_turns", [1, 7, 100_000])
def test_trie_matches_all_prefixes(spark, block_turns):
    rng = random.Random(5)
    sequences = {i: [(rng.choice("ab"), rng.choice(["", "x", "long é text"])) for _ in range(rng.choice([1, 2, 3, 4, 9]))]
                 for i in range(150)}
    sequences |= {i: [("a", "first")] + sequences[i - 150][:2] for i in range(150, 250)}  # a very common first turn
    sequences |= {i: [("a", "copy"), ("b", "copy")] for i in range(300, 400)} | {500: [], 501: []}
    rows = [(i, n, *turn) for i, turns in sequences.items() for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("marks", "n", "node", "parent", "depth")})
    ids = spark.createDataFrame([(i,) for i in sequences], "conv_id long")
    assert rows_of(conversation_trie(turns.repartition(5), ids, block_turns)) == plain_trie(sequences)


def test_odd_rows_have_a_defined_place(spark):
    rows = [(1, None, None, "a"), (1, 0, "", None), (1, 0, "", None), (None, 0, "u", "lost"), (2, 5, "", "a"),
            (3, 0, "u", "long " * 50_000)]
    want = {1: [("", "a"), ("", ""), ("", "")], 2: [("", "a")], 3: [("u", "long " * 50_000)]}
    assert rows_of(conversation_trie(spark.createDataFrame(rows, SCHEMA))) == plain_trie(want)


def test_only_conversations_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).count() == 0
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert rows_of(conversation_trie(none, ids)) == plain_trie({3: [], 4: []})
