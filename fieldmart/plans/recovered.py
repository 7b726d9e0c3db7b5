"""Observations that all_birds loses because their site was not described that season.

Sites change little from one winter to the next, so the description from the nearest season stands in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import is_truthy
from fieldmart.plans import inputs, models

# Seasons are named after their year; others have no place in time.
SEASON = r"^PFW_[0-9]{4}\z"


def _year(season: Column) -> Column:
    return F.right(season, F.lit(4)).cast("int")


def recovered_observations(birds: DataFrame, sites: DataFrame, species: DataFrame) -> DataFrame:
    """Valid observations without a site row in their season, shaped like all_birds.

    ``described_period_id`` is the season whose description is used: the nearest in years, and of two the
    earlier.  Repeated site and species keys multiply the observation, as in all_birds.
    """
    # A site has at most one entry per season, so the list stays as short as the survey is old.
    described = (
        sites.where(F.col("proj_period_id").rlike(SEASON))
        .groupBy(F.col("loc_id").alias("_described"))
        .agg(F.collect_set("proj_period_id").alias("_seasons"))
    )
    season = F.col("PROJ_PERIOD_ID")
    nearest = F.array_min(
        F.transform("_seasons", lambda s: F.struct(F.abs(_year(s) - _year(season)).alias("years"), s.alias("season")))
    )["season"]
    lost = (
        birds.where(is_truthy("VALID") & season.rlike(SEASON))
        .join(described, F.col("LOC_ID") == F.col("_described"))
        .where(~F.array_contains("_seasons", season))
        .withColumn("described_period_id", nearest)
        .withColumn("PROJ_PERIOD_ID", F.col("described_period_id"))
    )
    return models.all_birds(lost, sites, species, carry=("described_period_id",))


def run_recovered_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovered_observations(
        models.read_birds(spark, tables_dir),
        inputs.read_input(spark, tables_dir, inputs.SITES),
        inputs.read_input(spark, tables_dir, inputs.SPECIES),
    )


# Reference SQL (DuckDB dialect): the season is replaced before the model's own SQL runs.
RECOVERED_OBSERVATIONS_SQL = f"""
WITH all_rows AS ({models.BIRDS_SQL}), lost AS (
  SELECT *, row_number() OVER () AS nth FROM all_rows b
  WHERE regexp_full_match(PROJ_PERIOD_ID, 'PFW_[0-9]{{4}}')
    AND NOT EXISTS (SELECT 1 FROM count_sites s WHERE s.loc_id = b.LOC_ID AND s.proj_period_id = b.PROJ_PERIOD_ID)
), birds AS (
  SELECT b.* REPLACE (s.proj_period_id AS PROJ_PERIOD_ID)
  FROM lost b JOIN count_sites s ON s.loc_id = b.LOC_ID AND regexp_full_match(s.proj_period_id, 'PFW_[0-9]{{4}}')
  QUALIFY row_number() OVER (PARTITION BY nth ORDER BY
    abs(CAST(right(s.proj_period_id, 4) AS INT) - CAST(right(b.PROJ_PERIOD_ID, 4) AS INT)), s.proj_period_id) = 1
)
{models.ALL_BIRDS_SQL.replace("AS survey_site_size", "AS survey_site_size, b.PROJ_PERIOD_ID AS described_period_id")}
"""
