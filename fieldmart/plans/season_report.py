"""The survey's season report: how widely each species was reported in each region.

It rests on the corrected observations, so every observation is in it once, with its valid count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import country_of, is_truthy, lenient_int, region_of
from fieldmart.plans import inputs
from fieldmart.plans.corrections import read_corrected_birds
from fieldmart.sources.tables import TableStore


def season_species_report(birds: DataFrame, species: DataFrame) -> DataFrame:
    """Per season, region and species: reporting sites, mean count, rank and the season before.

    ``birds`` are combined checklist rows with one row per observation; invalid ones are left out.  NULL
    countries and regions are groups.  The season before ``PFW_2021`` is ``PFW_2020``; other season names
    have none.
    """
    place = ["proj_period_id", "country", "region"]
    valid = birds.where(is_truthy("VALID")).select(
        F.col("PROJ_PERIOD_ID").alias("proj_period_id"),
        country_of("SUBNATIONAL1_CODE").alias("country"),
        region_of("SUBNATIONAL1_CODE").alias("region"),
        F.col("SPECIES_CODE").alias("species_code"),
        F.col("LOC_ID").alias("loc_id"),
        lenient_int("HOW_MANY").alias("species_count"),
    )
    # One row per site and species first: the distinct counts of sites then need no second look at the
    # observations.
    per_site = valid.groupBy(*place, "species_code", "loc_id").agg(
        F.sum("species_count").alias("birds"), F.count("species_count").alias("counted")
    )
    reported = per_site.groupBy(*place, "species_code").agg(
        F.count("loc_id").alias("n_sites"), (F.sum("birds") / F.sum("counted")).alias("mean_count")
    )
    sites = per_site.groupBy(*[F.col(c).alias(f"of_{c}") for c in place]).agg(
        F.count_distinct("loc_id").alias("all_sites")
    )
    same_place = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in place]
    season = F.when(
        F.col("proj_period_id").rlike(r"^PFW_[0-9]{4}\z"), F.right("proj_period_id", F.lit(4)).cast("int")
    )
    by_rank = Window.partitionBy(*place).orderBy(F.desc("n_sites"), "species_code")
    by_season = Window.partitionBy("country", "region", "species_code").orderBy("season")
    names = species.groupBy(F.col("species_code").alias("named")).agg(
        F.max_by("american_english_name", "taxonomy_version").alias("bird_name")
    )
    return (
        reported.join(sites, same_place)
        .withColumn("pct_sites", 100.0 * F.col("n_sites") / F.col("all_sites"))
        .withColumn("rank", F.row_number().over(by_rank))
        .withColumn("season", season)
        .withColumn("before", F.lag(F.struct("season", "pct_sites")).over(by_season))
        .join(names, F.col("species_code") == F.col("named"), "left")
        .select(
            *place,
            "species_code",
            "bird_name",
            "n_sites",
            "pct_sites",
            "mean_count",
            "rank",
            F.when(F.col("before.season") == F.col("season") - 1, F.col("before.pct_sites")).alias("prev_pct_sites"),
        )
    )


def run_season_species_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report as table ``season_species_report``."""
    store = TableStore(spark)
    report = season_species_report(
        read_corrected_birds(spark, tables_dir), inputs.read_input(spark, tables_dir, inputs.SPECIES)
    )
    origin = {"source_tables": f"{inputs.CHECKLISTS_A},{inputs.CHECKLISTS_B},{inputs.ENTRIES},{inputs.SPECIES}"}
    return store.version(store.replace("season_species_report", report, origin=origin))


# Reference SQL (DuckDB dialect).  Of an observation's rows it keeps the one whose count was entered last.
SEASON_SPECIES_REPORT_SQL = """
WITH birds AS (
  SELECT LOC_ID AS loc_id, OBS_ID AS obs_id, SUBNATIONAL1_CODE AS code, PROJ_PERIOD_ID AS season,
         SPECIES_CODE AS species_code, CAST(HOW_MANY AS VARCHAR) AS how_many, CAST(VALID AS VARCHAR) AS valid,
         1 AS part, file_row_number AS nth
  FROM read_parquet('{checklist_obs_a}', file_row_number = true)
  UNION ALL
  SELECT loc_id, obs_id, subnational1_code, proj_period_id, species_code, how_many, valid, 2, file_row_number
  FROM read_parquet('{checklist_obs_b}', file_row_number = true)),
entered AS (SELECT obs_id, how_many, max(entered_at) AS entered_at FROM observation_entries GROUP BY ALL),
corrected AS (
  SELECT b.* FROM birds b
  LEFT JOIN entered e ON e.obs_id = b.obs_id AND e.how_many IS NOT DISTINCT FROM b.how_many
  QUALIFY b.obs_id IS NULL OR row_number() OVER (
    PARTITION BY b.obs_id ORDER BY e.entered_at DESC NULLS LAST, part DESC, nth DESC) = 1),
valid AS (
  SELECT season, left(code, 2) AS country, right(code, 2) AS region, species_code, loc_id,
         TRY_CAST(round(TRY_CAST(trim(how_many) AS DECIMAL(38,18))) AS INTEGER) AS n
  FROM corrected WHERE lower(valid) IN ('1', 't', 'true', 'y', 'yes')),
sites AS (SELECT season, country, region, count(DISTINCT loc_id) AS all_sites FROM valid GROUP BY ALL),
reported AS (
  SELECT v.season, v.country, v.region, species_code, count(DISTINCT loc_id) AS n_sites,
         100.0 * count(DISTINCT loc_id) / any_value(all_sites) AS pct_sites, avg(n) AS mean_count
  FROM valid v JOIN sites s ON v.season = s.season AND v.country IS NOT DISTINCT FROM s.country
   AND v.region IS NOT DISTINCT FROM s.region
  GROUP BY ALL)
SELECT r.season, r.country, r.region, r.species_code,
       (SELECT max_by(american_english_name, taxonomy_version) FROM species_names n
        WHERE n.species_code = r.species_code) AS bird_name,
       r.n_sites, r.pct_sites, r.mean_count,
       CAST(row_number() OVER (PARTITION BY r.season, r.country, r.region
                               ORDER BY r.n_sites DESC, r.species_code) AS INTEGER) AS rank,
       p.pct_sites AS prev_pct_sites
FROM reported r LEFT JOIN reported p
  ON p.species_code = r.species_code AND p.country IS NOT DISTINCT FROM r.country
 AND p.region IS NOT DISTINCT FROM r.region
 AND p.season = 'PFW_' || (TRY_CAST(right(r.season, 4) AS INTEGER) - 1)
"""
