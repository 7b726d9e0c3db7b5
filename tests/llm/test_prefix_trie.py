"""The burst trie against a trie kept in a dictionary."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fieldmart.llm.prefix_trie import prefix_trie


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        childless = [p for p in below if not any(len(q) > len(p) and q[: len(p)] == p for q in below)]
        ends = sorted(i for i in ids if len(talks[i]) == len(prefix))
        rows.append(
            (min(ids), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(ids),
             sum(len(p) == len(prefix) + 1 for p in below), len(childless),
             sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
             sha256(",".join(map(str, ends)).encode()).hexdigest())
        )
    return sorted(rows, key=str)


@pytest.mark.parametrize("most", [1, 2, 5, 10_000])
def test_nodes_equal_those_of_a_plain_trie(spark, most):
    # Turns made up for the test.
    random.seed(4)
    said = [("user", "hi"), ("assistant", "hello to you"), ("user", ""), ("assistant", "hi"), ("", "one\ttwo  three")]
    talks = {i: [random.choice(said) for _ in range(random.choice([0, 1, 2, 2, 3, 6]))] for i in range(60)}
    talks |= {i: talks[7] for i in range(100, 140)}
    talks[200] = [said[0]] * 40
    rows = [(i, n or None, role or None, text or None) for i, turns in talks.items() for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("depth", F.lit("deep")).withColumn("head", F.lit(1))
    everyone = spark.createDataFrame([(i,) for i in talks] + [(None,)], "conv_id long")
    nodes = [tuple(r) for r in prefix_trie(turns, everyone, most).collect()]
    assert sorted(nodes, key=str) == brute_force(talks)


def test_no_conversations_and_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(turns).count() == 0
    everyone = spark.createDataFrame([(3,), (2,)], "conv_id long")
    (root,) = prefix_trie(turns, everyone).collect()
    assert tuple(root) == (2, 0, None, 2, 0, 1, 0, sha256(b"2,3").hexdigest())
