"""The warehouse models against reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from fieldmart.plans import models
from tests.conftest import assert_same_rows, duck_rows, spark_rows, tables_dir

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_combined_checklists_match_reference(spark, scale):
    df = models.read_birds(spark, tables_dir(scale))
    assert df.columns[12] == "HOW_MANY" and dict(df.dtypes)["VALID"] == "string"
    assert_same_rows(spark_rows(df), duck_rows(models.COMBINE_CHECKLIST_TABLES_SQL, scale))


@pytest.mark.parametrize("scale", SCALES)
def test_all_birds_matches_reference(spark, scale):
    df = models.read_all_birds(spark, tables_dir(scale))
    assert df.columns == models.ALL_BIRDS_COLUMNS
    types = dict(df.dtypes)
    assert types["species_count"] == "int" and types["is_reviewed"] == "bigint"
    assert types["obs_date"] == "date" and types["nearby_feeders"] == "bigint"
    assert_same_rows(spark_rows(df), duck_rows(models.ALL_BIRDS_REFERENCE_SQL, scale))


@pytest.mark.parametrize("scale", SCALES)
def test_top_birds_by_year_matches_reference_in_order(spark, scale):
    df = models.top_birds_by_year(models.read_all_birds(spark, tables_dir(scale)))
    assert_same_rows(spark_rows(df), duck_rows(models.TOP_BIRDS_BY_YEAR_SQL, scale), ordered=True)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_tickets_matches_reference(spark, scale):
    df = models.run_daily_tickets(spark, tables_dir(scale))
    assert dict(df.dtypes)["created_at"] == "timestamp_ntz"
    assert_same_rows(spark_rows(df), duck_rows(models.DAILY_TICKETS_SQL, scale))
