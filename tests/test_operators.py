"""Operators checked against brute-force Python on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import lenient_bool, lenient_int, label_numeric_code, label_text_code
from fieldmart.functions.hashtags import hashtags
from fieldmart.operators.graph import connected_components, follow_to_root
from fieldmart.operators.ranking import top_k, top_n_per_group
from fieldmart.operators.search import search_rows
from fieldmart.operators.union import union_by_position


def test_lenient_int_reads_text_like_the_model(spark):
    values = ["3", "3.0", "2.5", "-2.5", "1e2", "NA", "", " 4", "12 ", "2147483648", None, "X"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(lenient_int("v")).collect()]
    assert got == [3, 3, 3, -3, 100, None, None, 4, 12, None, None, None]


def test_lenient_bool_and_labels(spark):
    flags = ["1", "yes", "TRUE", "0", "2", "NA", " true", "F", None, ""]
    df = spark.createDataFrame([(v,) for v in flags], "v string")
    got = [r[0] for r in df.select(lenient_bool("v")).collect()]
    assert got == [True, True, True, False, None, None, None, False, None, None]
    codes = spark.createDataFrame([(v,) for v in ["1", "1.0", "4.000", "1.4", "5001", "NA", None]], "v string")
    labels = [r[0] for r in codes.select(label_numeric_code("v")).collect()]
    assert labels == ["a. <5,000", "a. <5,000", "d. >100,000", None, None, None, None]
    areas = spark.createDataFrame([(v,) for v in ["1.01", "1.010", "375.01", None]], "v string")
    assert [r[0] for r in areas.select(label_text_code("v")).collect()] == [
        "b. 1 - 100 sq. m", None, "d. >375 sq. m", None,
    ]


def test_hashtags_follow_the_tag_rule(spark):
    texts = ["a #Owl #owl, b#no", "#Vogelzählung und #野鳥!", "C# and mid#word http://x.org/#frag",
             "# space #123 #a_b", "line\n#Break", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hashtags("t")).collect()]
    assert got == [["owl", "owl"], ["vogelzählung", "野鳥"], [], ["123", "a_b"], ["break"], []]


def test_union_by_position_reconciles_types(spark):
    a = spark.createDataFrame([(1, True, 1.5)], "x bigint, f boolean, d double")
    b = spark.createDataFrame([("NA", 2, 3)], "X string, g bigint, e bigint")
    out = union_by_position([a, b])
    assert out.columns == ["x", "f", "d"]
    assert dict(out.dtypes) == {"x": "string", "f": "bigint", "d": "double"}
    assert sorted(out.collect(), key=str) == sorted(
        [("1", 1, 1.5), ("NA", 2, 3.0)], key=str
    )
    with pytest.raises(ValueError):
        union_by_position([a, spark.createDataFrame([(1,)], "x bigint")])


def test_top_k_and_top_n_break_ties_by_order(spark):
    df = spark.createDataFrame(
        [("r1", "a", 5), ("r1", "b", 5), ("r1", "c", 1), ("r2", "a", None), ("r2", "b", 2)],
        "g string, k string, v bigint",
    )
    top = top_k(df, [F.col("v").desc_nulls_last(), F.col("k").asc_nulls_last()], 2).collect()
    assert [(r.g, r.k) for r in top] == [("r1", "a"), ("r1", "b")]
    per = top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last(), F.col("k").asc()], 1).collect()
    assert sorted((r.g, r.k, r.rank) for r in per) == [("r1", "a", 1), ("r2", "b", 1)]


def test_search_rows(spark):
    df = spark.createDataFrame(
        [("Blue JAY", dt.date(2020, 1, 5), 12), (None, None, None), ("Quail", dt.date(2021, 3, 1), 7)],
        "name string, d date, n int",
    )
    assert search_rows(df, "jay").count() == 1
    assert search_rows(df, "2020-01").count() == 1
    assert search_rows(df, "7", ["n"]).count() == 1
    assert search_rows(df, "").count() == 3


def _sessions_brute(events, gap):
    out = []
    by_user = {}
    for u, ts in events:
        by_user.setdefault(u, []).append(ts)
    for u, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n, num = 1, 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                out.append((u, num, start, prev, n))
                num, start, n = num + 1, t, 0
            prev = t
            n += 1
        out.append((u, num, start, prev, n))
    return sorted(out)


def _roots_brute(nodes):
    parent = dict(nodes)
    out = {}
    for v in parent:
        seen, cur, d = {v}, v, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                out[v] = (cur, d)
                break
            if p in seen:
                out[v] = (None, None)
                break
            seen.add(p)
            cur, d = p, d + 1
    return out


def test_follow_to_root_with_chains_missing_parents_and_cycles(spark):
    nodes = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7)]
    nodes += [(100 + i, 100 + i - 1 if i else None) for i in range(40)]
    df = spark.createDataFrame(nodes, "id bigint, parent bigint")
    got = {r.id: (r.root, r.depth) for r in follow_to_root(df).collect()}
    assert got == _roots_brute(nodes)


def test_connected_components_matches_union_find(spark):
    rng = random.Random(11)
    nodes = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)]
    edges += [(i, i + 1) for i in range(150, 199)]
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(members[find(v)]) for v in nodes}
    got = connected_components(
        spark.createDataFrame([(v,) for v in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
    )
    assert {r.node: r.component for r in got.collect()} == expected
