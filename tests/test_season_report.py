"""Corrected observations and the season report, on made-up rows and against reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fieldmart.plans.corrections import merge_corrections, read_corrected_birds, with_entry_order
from fieldmart.plans.inputs import table_path
from fieldmart.plans.season_report import SEASON_SPECIES_REPORT_SQL, run_season_species_report, season_species_report
from tests.conftest import assert_same_rows, duck_rows, spark_rows, tables_dir


def scan(spark, rows: list[tuple], schema: str):
    path = os.path.join(tempfile.mkdtemp(prefix="checklists-", dir="/tmp"), "rows")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_the_count_entered_last_stays(spark):
    first = scan(spark, [("O1", 3, "a"), ("O1", 5, "a"), ("O2", 1, "a"), ("O2", 2, "a"), ("O3", 7, "a")]
                 + [("O4", n, "a") for n in range(12)] + [("O6", None, "a"), ("O6", 4, "a")],
                 "OBS_ID string, HOW_MANY bigint, V string")
    second = scan(spark, [("O3", "8", "b"), ("O5", "X", "b"), ("O5", "X", "c"), (None, "9", "b")],
                  "obs_id string, how_many string, v string")
    entries = spark.createDataFrame(
        [("O1", 1, "3"), ("O1", 2, "5"), ("O1", 3, "3"),  # the correction to 5 was withdrawn
         ("O2", 1, "1"), ("O2", 2, "2"), ("O2", 9, "6"),  # 6 came after the files were cut
         ("O3", 2, "7"), ("O3", 1, "8"), ("O6", 1, "4"), ("O6", 2, None), ("O6", 2, None)],
        "obs_id string, entered_at int, how_many string")
    merged = merge_corrections(with_entry_order([first, second]), entries)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(
        [("O1", "3", "a"), ("O2", "2", "a"), ("O3", "7", "a"), ("O4", "11", "a"), ("O5", "X", "c"),
         ("O6", None, "a"), (None, "9", "b")], key=str)


def test_no_observation_keeps_a_withdrawn_count(spark):
    folder = tables_dir("sf0.01")
    kept = {r.OBS_ID: r.HOW_MANY for r in read_corrected_birds(spark, folder).select("OBS_ID", "HOW_MANY").collect()}
    rows: dict = {}
    for name in ("checklist_obs_a", "checklist_obs_b"):
        for r in spark.read.parquet(table_path(folder, name)).select("obs_id", F.col("how_many").cast("string")).collect():
            rows.setdefault(r.obs_id, set()).add(r.how_many)
    entries = spark.read.parquet(table_path(folder, "observation_entries")).orderBy("entered_at").collect()
    valid = {e.obs_id: e.how_many for e in entries if e.how_many in rows.get(e.obs_id, ())}
    several = [i for i, counts in rows.items() if len(counts) > 1 and i in valid]
    assert several and all(kept[i] == valid[i] for i in several)


def test_report_of_made_up_sites(spark):
    rows = [("L1", "US-CA", "PFW_2020", "jay", "2", "1"), ("L2", "US-CA", "PFW_2020", "jay", "NA", "true"),
            ("L2", "US-CA", "PFW_2020", "owl", "5", "1"), ("L3", "US-CA", "PFW_2020", "owl", "5", "0"),
            ("L1", "US-CA", "PFW_2021", "jay", "4", "1"), ("L4", None, "PFW_2021", "owl", None, "1"),
            ("L1", "US-CA", "PFW_2023", "jay", "4", "1"), ("L1", "US-CA", "spring", "jay", "4", "1")]
    birds = spark.createDataFrame(
        rows, "LOC_ID string, SUBNATIONAL1_CODE string, PROJ_PERIOD_ID string, SPECIES_CODE string, HOW_MANY string, VALID string")
    species = spark.createDataFrame(
        [("jay", "Old Jay", "2019"), ("jay", "Jay", "2021")],
        "species_code string, american_english_name string, taxonomy_version string")
    assert_same_rows(spark_rows(season_species_report(birds, species)), [
        ("PFW_2020", "US", "CA", "jay", "Jay", 2, 100.0, 2.0, 1, None),
        ("PFW_2020", "US", "CA", "owl", None, 1, 50.0, 5.0, 2, None),
        ("PFW_2021", "US", "CA", "jay", "Jay", 1, 100.0, 4.0, 1, 100.0),
        ("PFW_2021", None, None, "owl", None, 1, 100.0, None, 1, None),
        ("PFW_2023", "US", "CA", "jay", "Jay", 1, 100.0, 4.0, 1, None),
        ("spring", "US", "CA", "jay", "Jay", 1, 100.0, 4.0, 1, None)])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_equals_reference_sql(spark, scale):
    files = {name: table_path(tables_dir(scale), name) for name in ("checklist_obs_a", "checklist_obs_b")}
    expected = duck_rows(SEASON_SPECIES_REPORT_SQL.format(**files), scale)
    assert_same_rows(spark_rows(run_season_species_report(spark, tables_dir(scale))), expected)
