"""Loads in parallel, restarts of running counts, damaged archives and text white space."""

from __future__ import annotations

import io
import zipfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from fieldmart.functions.hashtags import hashtags
from fieldmart.plans import reports
from fieldmart.plans.tickets import normalize_channel
from fieldmart.session import new_run_id
from fieldmart.sources.tables import TableStore


def test_parallel_loads_all_succeed_and_are_logged(spark):
    store = TableStore(spark)
    names = [f"side_{i}_{new_run_id()}" for i in range(4)]
    with ThreadPoolExecutor(4) as pool:
        loads = list(pool.map(lambda n: store.replace(n, spark.range(10)), names))
    assert [store.version(m).count() for m in loads] == [10] * 4
    assert {r.table_name for r in store.load_log(own_loads=True).collect()} == set(names)


def test_partitioned_tables_read_back_whole_and_change_schema(spark):
    store, name = TableStore(spark), f"parts_{new_run_id()}"
    rows = spark.range(10).selectExpr("id", "id % 3 as k")
    for _ in range(2):
        store.replace(name, rows, partition_by=["k"])
        assert store.table(name).count() == 10
    store.replace(name, spark.range(5))
    assert store.table(name).columns == ["id"]


def test_any_white_space_sets_tags_and_channels_apart(spark):
    df = spark.createDataFrame([("x　#Owl #jay #über",), ("a#b",)], "t string")
    assert [r[0] for r in df.select(hashtags("t")).collect()] == [["owl", "jay", "über"], []]
    channels = spark.createDataFrame([(" Email　",)], "c string")
    assert channels.select(normalize_channel(channels.c)).first()[0] == "email"


def test_regional_birds_ranks_within_a_region_over_countries(spark):
    rows = [("US", "CA", f"bird {i}", 10 - i) for i in range(5)]
    rows += [("CA", "CA", "jay", 7), ("US", "CA", "bird 4", 1), ("US", "TX", "owl", 99), ("US", "NY", "owl", 2)]
    birds = spark.createDataFrame(rows, "country string, region string, bird_name string, species_count int")
    got = {tuple(r) for r in reports.regional_birds(birds).collect()}
    assert got == {
        ("US", "CA", "bird 0", 10), ("US", "CA", "bird 1", 9), ("US", "CA", "bird 2", 8),
        ("CA", "CA", "jay", 7), ("US", "CA", "bird 3", 7), ("US", "NY", "owl", 2),
    }


def test_every_region_is_ranked_with_ties_and_missing_totals(spark):
    rows = [("US", "CA", f"bird {i}", 9) for i in range(4)] + [("CA", "CA", "jay", 9), ("US", "CA", "owl", 50),
            ("US", None, "owl", 2), ("US", None, "jay", None), ("US", "TX", None, 1), ("US", "TX", None, 1)]
    birds = spark.createDataFrame(rows, "country string, region string, bird_name string, species_count int")
    assert {tuple(r) for r in reports.regional_top_birds_all_regions(birds).collect()} == {
        ("US", "CA", "owl", 50, 1), ("CA", "CA", "jay", 9, 2), ("US", "CA", "bird 0", 9, 3),
        ("US", "CA", "bird 1", 9, 4), ("US", "CA", "bird 2", 9, 5),
        ("US", None, "owl", 2, 1), ("US", None, "jay", None, 2), ("US", "TX", None, 2, 1),
    }
