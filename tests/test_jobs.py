"""Jobs without reference SQL: bounds, brute force and batch-versus-stream equality."""

from __future__ import annotations

import datetime as dt
import math
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from fieldmart.plans import  models, reports, site_clusters, social, tickets
from fieldmart.plans.corrections import merge_corrections, with_entry_order
from fieldmart.plans.validity_model import train_and_score
from fieldmart.sources.tables import TableStore
from tests.conftest import assert_same_rows, spark_rows, tables_dir

SCALE = "sf0.01"


def _within(estimate, exact):
    return abs(estimate - exact) <= (0.05 * exact if exact >= 1000 else 50)


def test_approx_top_hashtags_bounds(spark):
    toots = spark.read.parquet(os.path.join(tables_dir(SCALE), "toots.parquet"))
    exact = {r.hashtag: r["count"] for r in reports.top_toots(toots).collect()}
    total = sum(exact.values())
    got = {r.hashtag: r["count"] for r in social.approx_top_hashtags(toots).collect()}
    for tag, c in exact.items():
        if c >= 0.01 * total:
            assert tag in got
        if c < 0.005 * total:
            assert tag not in got
    assert all(abs(got[t] - exact[t]) <= 0.001 * total for t in got)


def _clusters_by_brute_force(pos: dict, d_km: float) -> dict:
    """Cluster id and size of every site, comparing every pair of placed sites."""
    ids = sorted(pos)
    parent = {i: i for i in ids}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    def dist(a, b):
        (la1, lo1), (la2, lo2) = a, b
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        return 2 * site_clusters.EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))

    placed = [i for i in ids if pos[i][0] is not None]
    for x in range(len(placed)):
        for y in range(x + 1, len(placed)):
            if dist(pos[placed[x]], pos[placed[y]]) <= d_km:
                ra, rb = find(placed[x]), find(placed[y])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    return {i: (min(members[find(i)]), len(members[find(i)])) for i in ids}


@pytest.mark.parametrize("max_pairs", [1024, 1])
def test_site_clusters_match_brute_force(spark, max_pairs):
    birds = models.read_birds(spark, tables_dir(SCALE))
    pos = {r.loc_id: (r.lat, r.lon) for r in site_clusters.site_positions(birds).collect()}
    got = site_clusters.site_proximity_clusters(birds, max_pairs=max_pairs)
    assert {r.loc_id: (r.cluster_id, r.cluster_size) for r in got.collect()} == _clusters_by_brute_force(pos, 1.0)


def test_site_clusters_split_crowded_cells(spark):
    # Made-up sites: two dense lattices on either side of a 1 km gap, a chain that
    # bridges it at one spot only, some strays, and a site with no position.
    rows = []
    for i in range(12):
        for j in range(12):
            rows.append((f"L{i:02d}{j:02d}", 45.0 + i * 0.0005, 7.0 + j * 0.0005))
            rows.append((f"R{i:02d}{j:02d}", 45.0 + i * 0.0005, 7.0186 + j * 0.0005))
    rows += [("B1", 45.0, 7.0123), ("B2", 45.0, 7.0185), ("S1", 45.3, 7.3), ("S2", 45.3, 7.3127)]
    rows += [("N1", None, None)]
    birds = spark.createDataFrame(rows, "LOC_ID string, LATITUDE double, LONGITUDE double")
    pos = {loc: (lat, lon) for loc, lat, lon in rows}
    expected = _clusters_by_brute_force(pos, 1.0)
    for max_pairs in (1, 16, 100000):
        got = site_clusters.site_proximity_clusters(birds, max_pairs=max_pairs)
        assert {r.loc_id: (r.cluster_id, r.cluster_size) for r in got.collect()} == expected


def test_reply_thread_depth_matches_walking_parents(spark):
    toots = spark.read.parquet(os.path.join(tables_dir("odd"), "toots.parquet"))
    parent = {r.toot_id: r.in_reply_to_id for r in toots.select("toot_id", "in_reply_to_id").distinct().collect()}
    expected = {}
    for v in parent:
        seen, cur, d = {v}, v, 0
        while True:
            p = parent[cur]
            if p is None or p not in parent:
                expected[v] = (cur, d)
                break
            if p in seen:
                expected[v] = (None, None)
                break
            seen.add(p)
            cur, d = p, d + 1
    got = {r.toot_id: (r.root_id, r.depth) for r in social.reply_thread_depth(toots).collect()}
    assert got == expected


def test_ticket_merge_ignores_batch_order_and_repeats(spark):
    t = spark.read.parquet(os.path.join(tables_dir("odd"), "public_tickets.parquet"))
    a, b = t.randomSplit([0.5, 0.5], seed=3)
    one = tickets.merge_tickets(tickets.merge_tickets(None, a), b)
    two = tickets.merge_tickets(tickets.merge_tickets(tickets.merge_tickets(None, b), a), a)
    assert_same_rows(spark_rows(one), spark_rows(two))
    assert one.count() == t.select("ticket_id").distinct().count()


def test_corrections_keep_the_last_entry(spark):
    root = tempfile.mkdtemp(prefix="corrections-", dir="/tmp")
    first = spark.createDataFrame(
        [("O1", "3"), ("O2", "1"), ("O3", "7"), ("O2", "2")], "OBS_ID string, HOW_MANY string"
    )
    second = spark.createDataFrame([("O1", "4"), (None, "9"), (None, "9")], "obs_id string, how_many string")
    first.coalesce(1).write.parquet(f"{root}/a")
    second.coalesce(1).write.parquet(f"{root}/b")
    frames = [spark.read.parquet(f"{root}/a"), spark.read.parquet(f"{root}/b").repartition(3)]
    merged = merge_corrections(with_entry_order(frames))
    assert sorted(merged.collect(), key=str) == sorted(
        [("O1", "4"), ("O2", "2"), ("O3", "7"), (None, "9"), (None, "9")], key=str
    )


@pytest.fixture()
def store(spark):
    root = tempfile.mkdtemp(prefix="streams-", dir="/tmp")
    return TableStore(spark, root=root, database=f"s{os.path.basename(root).replace('-', '_')}")


def test_validity_model_scores_every_row(spark):
    birds = models.read_birds(spark, tables_dir("sf0.1"))
    result = train_and_score(birds, tempfile.mkdtemp(prefix="model-", dir="/tmp"))
    scores = result.scores
    assert scores.count() == birds.count()
    assert scores.where((F.col("p_valid") < 0) | (F.col("p_valid") > 1) | F.col("p_valid").isNull()).count() == 0
    assert result.held_out_auc >= 0.65


def test_hashtag_pairs_of_a_post_with_many_tags(spark):
    # Made-up posts: one with 300 distinct tags (some repeated), one sharing three of them.
    many = " ".join(f"#t{i:03d}" for i in range(300)) + " #t000 #T001"
    rows = [(1, many), (2, "intro #t001 #t002 and #t299"), (2, "intro #t001 #t002 and #t299")]
    toots = spark.createDataFrame(rows, "toot_id bigint, content string")
    got = {(r.tag_a, r.tag_b): r.n_posts for r in social.hashtag_pairs(toots).collect()}
    assert len(got) == 300 * 299 // 2
    assert got[("t001", "t002")] == 2 and got[("t001", "t299")] == 2 and got[("t002", "t299")] == 2
    assert got[("t000", "t001")] == 1
    assert all(a < b for a, b in got)


def test_carried_columns_must_name_one_input(spark):
    birds = models.read_birds(spark, tables_dir("odd"))
    sites = spark.read.parquet(os.path.join(tables_dir("odd"), "count_sites.parquet"))
    species = spark.read.parquet(os.path.join(tables_dir("odd"), "species_names.parquet"))
    with pytest.raises(ValueError):
        models.all_birds(birds, sites, species, carry=("no_such_column",))
    with_habitat = models.all_birds(birds, sites, species, carry=("housing_density",))
    assert with_habitat.columns == models.ALL_BIRDS_COLUMNS + ["housing_density"]
