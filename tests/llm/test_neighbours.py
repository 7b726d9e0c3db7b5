"""Nearest neighbours of small tables: every candidate is there, in the order of brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fieldmart.llm.neighbours import nearest


@pytest.mark.parametrize("size", [1, 2, 8, 11, 20, 21, 50])
def test_all_candidates_are_found_up_to_k(spark, size):
    random.seed(size)
    # Few distinct coordinates, so that many distances are equal.
    vectors = {i: [float(random.randint(-1, 1)) for _ in range(5)] + [1.0] for i in range(size)}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    rows = nearest(frame, F.col("vec_id") % 3 == 0).collect()
    for query in range(0, size, 3):
        found = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == query)
        distance = {i: math.dist(vectors[query], v) for i, v in vectors.items() if i != query}
        assert [r[0] for r in found] == list(range(1, min(10, size - 1) + 1))
        assert all(math.isclose(score, distance[i]) for _, i, score in found)
        assert [i for _, i, _ in found] == sorted((i for _, i, _ in found), key=lambda i: (round(distance[i], 9), i))
        if size <= 21:
            assert [i for _, i, _ in found] == sorted(distance, key=lambda i: (round(distance[i], 9), i))[:10]
