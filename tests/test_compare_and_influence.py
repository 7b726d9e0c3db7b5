"""Row-by-row comparison of two loads, and influence scores, on made-up rows."""

from __future__ import annotations

import numpy as np

from fieldmart.operators.graph import influence
from fieldmart.plans.loading import compare_loads
from fieldmart.plans.social import reply_influence
from fieldmart.sources.tables import TableStore


def test_rows_match_by_value_and_one_to_one(spark):
    a = spark.createDataFrame(
        [("5", 1.0, "x"), ("5", 1.0, "x"), ("5", 1.0, "x"), (None, 1.5, "x"), ("05", 2.0, "x"), ("7", None, "X")],
        "a string, b double, c string")
    b = spark.createDataFrame(
        [(5, "1", "x"), (5, "1", "x"), (None, "1.5", "x"), (5, "2", "x"), (7, None, "x")], "k bigint, l string, m string")
    none = a.limit(0)
    store = TableStore(spark, database="compared")
    rows = {r.table_name: tuple(r)[1:] for r in compare_loads(store, {"t": (a, b), "empty": (none, none)}).collect()}
    assert rows == {"t": (6, 5, 2, 4, 3), "empty": (0, 0, 0, 0, 0)}
    left = store.table("load_differences").groupBy("route").sum("n_rows").collect()
    assert sorted(map(tuple, left)) == [("a", 4), ("b", 3)]


def test_influence_solves_its_equation(spark):
    chance = np.random.default_rng(3)
    links = {(int(a), int(b)): int(w) for a, b, w in chance.integers([0, 0, 1], [30, 40, 5], (90, 3)) if a != b}
    moved = np.zeros((40, 40))
    for (source, target), weight in links.items():
        moved[target, source] = weight
    sent = moved.sum(axis=0)
    moved = np.where(sent > 0, moved / np.where(sent > 0, sent, 1), 1 / 40)
    expected = np.linalg.solve(np.eye(40) - 0.85 * moved, np.full(40, 0.15 / 40))
    scores = influence(
        spark.range(40), spark.createDataFrame([(*k, w) for k, w in links.items()], "source long, target long, weight long"))
    found = {r.id: r.influence for r in scores.collect()}
    assert np.allclose([found[i] for i in range(40)], expected, rtol=0, atol=1e-9)


def test_replies_to_oneself_and_to_missing_posts_do_not_count(spark):
    posts = [(1, 10, None), (2, 20, 1), (2, 20, 1), (3, 20, 1), (4, 30, 99), (5, 10, 1)]
    toots = spark.createDataFrame(posts, "toot_id long, account_id long, in_reply_to_id long")
    found = {r.account_id: r for r in reply_influence(toots).collect()}
    assert {k: (r.n_replies, r.n_repliers) for k, r in found.items()} == {10: (2, 1), 20: (0, 0), 30: (0, 0)}
    assert abs(sum(r.influence for r in found.values()) - 1) < 1e-12
    assert found[20].influence == found[30].influence < found[10].influence
    assert reply_influence(toots.limit(0)).collect() == []
