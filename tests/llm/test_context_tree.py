"""Scores against a context tree kept in dictionaries and updated bit by bit."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fieldmart.llm import context_tree
from fieldmart.llm.context_tree import DEPTH


def bits_of(text: str):
    """Every binary decision of a text: the contexts by depth, the bits so far, the bit."""
    data = b"\xff" * DEPTH + text.lower().encode() + b"\xff"
    for at in range(DEPTH, len(data)):
        so_far = 1
        for level in range(7, -1, -1):
            bit = data[at] >> level & 1
            yield [data[at - depth : at] for depth in range(DEPTH + 1)], so_far, bit
            so_far = 2 * so_far + bit


def brute_force(training: list[str], text: str) -> float:
    counts: dict = {}
    for trained in training:
        for contexts, so_far, bit in bits_of(trained):
            for context in contexts:
                counts.setdefault((context, so_far), [0, 0])[bit] += 1
    own = {key: sum(math.lgamma(n + 0.5) for n in pair) - math.lgamma(sum(pair) + 1) - math.log(math.pi)
           for key, pair in counts.items()}
    below: dict = Counter()
    mixed = {}
    for (context, so_far) in sorted(counts, key=lambda key: -len(key[0])):
        key = (context, so_far)
        mixed[key] = own[key] if len(context) == DEPTH else math.log((math.exp(own[key]) + math.exp(below[key])) / 2)
        if context:
            below[context[1:], so_far] += mixed[key]
    total = 0.0
    for contexts, so_far, bit in bits_of(text):
        seen = [(c, so_far) for c in contexts if (c, so_far) in counts]
        chance = 0.5
        for key in reversed(seen):
            estimate = (counts[key][bit] + 0.5) / (sum(counts[key]) + 1)
            weight = 1.0 if key == seen[-1] else math.exp(own[key] - math.log(2) - mixed[key])
            chance = weight * estimate + (1 - weight) * chance
        total += math.log10(chance)
    return total


def test_scores_equal_a_plain_context_tree(spark):
    random.seed(5)
    texts = [" ".join(random.choices(["owl", "Owls", "jay", "été", "a"], k=random.randint(1, 9))) for _ in range(12)]
    texts += ["", None, "\n\t ", texts[0], "zebra owl"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, gram string")
    held_out = F.col("doc_id") % 4 == 0
    training = [t or "" for i, t in enumerate(texts) if i % 4]
    words = Counter(w for t in training for w in (*t.lower().split(), ""))
    size = sum(words.values())
    for block_bytes in (40, 1 << 20):
        rows = context_tree.score(docs, held_out, block_bytes).collect()
        assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
        for r in rows:
            tokens = [*(texts[r.doc_id] or "").lower().split(), ""]
            base = sum(math.log10((words[w] + 1) / (size + len(words) + 1)) for w in tokens)
            assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 4 == 0, len(tokens), size)
            assert r.n_known == sum(words[w] > 0 for w in tokens)
            assert math.isclose(r.base_score, base, abs_tol=1e-9)
            assert math.isclose(r.score, brute_force(training, texts[r.doc_id] or ""), rel_tol=1e-6)


def test_without_training_texts_and_without_texts(spark):
    docs = spark.createDataFrame([(None, "owl"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in context_tree.score(docs, F.lit(True)).collect()}
    assert math.isclose(rows[None].score, -4 * 8 * math.log10(2)) and rows[None].base_score == 0
    assert rows[2].n_tokens == 1 and rows[2].n_known == rows[2].train_tokens == 0
    assert context_tree.score(docs.where("false"), F.lit(False)).count() == 0


def test_weighting_a_shard_takes_little_memory_for_each_gram():
    # Random bytes share few contexts, so there are about as many nodes as decisions.
    grams = np.unique(np.random.default_rng(5).integers(0, 1 << 48, 100_000))
    counts = pa.table({"gram": grams, "n": np.ones(len(grams), np.int64)})
    tracemalloc.start()
    context_tree._shard_summary(counts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 600 * len(grams)
