"""The warehouse models: combined checklists, all_birds, daily_tickets, top_birds_by_year.

``all_birds`` is the model every bird report reads.  Its plan is: scan both checklist
tables (positional union, no shuffle), keep rows whose validity flag reads as true,
inner-join the site record of that site and season, then the species name, and shape
the sixteen output columns in one projection.  The species table is a fixed-size lookup
that Spark broadcasts on its size estimate; the site join is left to AQE, which picks a
broadcast or a sort-merge join from runtime sizes and splits skewed site keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import (
    country_of,
    date_from_parts,
    is_truthy,
    label_numeric_code,
    label_text_code,
    lenient_int,
    region_of,
)
from fieldmart.operators.union import union_by_position
from fieldmart.plans import inputs
from fieldmart.sources.tables import TableStore

ALL_BIRDS_COLUMNS = [
    "checklist_id",
    "observation_id",
    "loc_id",
    "latitude",
    "longitude",
    "country",
    "region",
    "obs_date",
    "species_code",
    "species_count",
    "is_valid",
    "is_reviewed",
    "bird_name",
    "nearby_feeders",
    "population_city",
    "survey_site_size",
]


def combine_checklists(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack the two seasonal checklist tables by position; names from the first."""
    return union_by_position([first, second])


def _pick(df: DataFrame, name: str) -> str:
    """The actual column name in ``df`` matching ``name`` case-insensitively."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    raise KeyError(f"column {name!r} not found among {df.columns}")


def all_birds(
    birds: DataFrame, sites: DataFrame, species: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Valid observations enriched with their site's season record and species name.

    Joins are exact inner equi-joins: a repeated site or species key multiplies the
    observation, and NULL keys match nothing.  Extra input columns are ignored, except
    those named in ``carry``, which are passed through after the sixteen model columns
    (each name must belong to exactly one of the three inputs).
    """
    for name in carry:
        owners = [df for df in (birds, sites, species) if name in df.columns]
        if len(owners) != 1:
            raise ValueError(f"carried column {name!r} must be in exactly one input")
    birds_extra = [F.col(f"`{c}`") for c in carry if c in birds.columns]
    sites_extra = [F.col(f"`{c}`") for c in carry if c in sites.columns]
    species_extra = [F.col(f"`{c}`") for c in carry if c in species.columns]
    b = birds.select(
        F.col(_pick(birds, "sub_id")).alias("checklist_id"),
        F.col(_pick(birds, "obs_id")).alias("observation_id"),
        F.col(_pick(birds, "loc_id")).alias("loc_id"),
        F.col(_pick(birds, "latitude")).alias("latitude"),
        F.col(_pick(birds, "longitude")).alias("longitude"),
        F.col(_pick(birds, "subnational1_code")).alias("_subnational"),
        F.col(_pick(birds, "year")).alias("_year"),
        F.col(_pick(birds, "month")).alias("_month"),
        F.col(_pick(birds, "day")).alias("_day"),
        F.col(_pick(birds, "proj_period_id")).alias("_season"),
        F.col(_pick(birds, "species_code")).alias("species_code"),
        F.col(_pick(birds, "how_many")).alias("_how_many"),
        F.col(_pick(birds, "valid")).cast("string").alias("is_valid"),
        F.col(_pick(birds, "reviewed")).cast("bigint").alias("is_reviewed"),
        *birds_extra,
    ).where(is_truthy("is_valid"))
    s = sites.select(
        F.col(_pick(sites, "loc_id")).alias("_site_loc"),
        F.col(_pick(sites, "proj_period_id")).alias("_site_season"),
        F.col(_pick(sites, "nearby_feeders")).cast("bigint").alias("nearby_feeders"),
        F.col(_pick(sites, "population_atleast")).alias("_population"),
        F.col(_pick(sites, "count_area_size_sq_m_atleast")).alias("_area"),
        *sites_extra,
    )
    sp = species.select(
        F.col(_pick(species, "species_code")).alias("_sp_code"),
        F.col(_pick(species, "american_english_name")).alias("bird_name"),
        *species_extra,
    )
    joined = b.join(
        s, (b["loc_id"] == s["_site_loc"]) & (b["_season"] == s["_site_season"]), "inner"
    ).join(sp, F.col("species_code") == F.col("_sp_code"), "inner")
    return joined.select(
        "checklist_id",
        "observation_id",
        "loc_id",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        country_of("_subnational").alias("country"),
        region_of("_subnational").alias("region"),
        date_from_parts("_year", "_month", "_day").alias("obs_date"),
        "species_code",
        lenient_int("_how_many").alias("species_count"),
        "is_valid",
        "is_reviewed",
        "bird_name",
        "nearby_feeders",
        label_numeric_code("_population").alias("population_city"),
        label_text_code("_area").alias("survey_site_size"),
        *[F.col(f"`{c}`") for c in carry],
    )


def daily_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets per exact creation timestamp and channel (no truncation to days)."""
    return tickets.groupBy("created_at", "channel").agg(
        F.count(F.lit(1)).alias("num_tickets")
    )


def birds_per_year(birds: DataFrame) -> DataFrame:
    """Total birds per year, name, country and region."""
    return birds.groupBy(
        F.year("obs_date").cast("bigint").alias("year"), "bird_name", "country", "region"
    ).agg(F.sum("species_count").cast("bigint").alias("species_count"))


def top_birds_by_year(birds: DataFrame) -> DataFrame:
    """Total birds per year, name, country and region; year ascending, total descending."""
    return birds_per_year(birds).orderBy(
        F.col("year").asc_nulls_last(),
        F.col("species_count").desc_nulls_last(),
        F.col("bird_name").asc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("region").asc_nulls_last(),
    )


# -- loading from a tables folder --------------------------------------------------


def read_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both checklist tables stacked by position (lazy; nothing is written)."""
    return combine_checklists(
        inputs.read_input(spark, tables_dir, inputs.CHECKLISTS_A),
        inputs.read_input(spark, tables_dir, inputs.CHECKLISTS_B),
    )


def read_all_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """all_birds over the input tables in ``tables_dir`` (lazy)."""
    return all_birds(
        read_birds(spark, tables_dir),
        inputs.read_input(spark, tables_dir, inputs.SITES),
        inputs.read_input(spark, tables_dir, inputs.SPECIES),
    )


# Row keys carried by ``read_all_birds_with_row_keys``: the checklist, site and species
# rows each all_birds row was built from.
ROW_KEYS = ("_bird_row", "_site_row", "_species_row")


def read_all_birds_with_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """all_birds plus ``ROW_KEYS``, which together identify each row by its origin.

    An observation joined to two records of its site gives two rows with different site
    keys, so the three keys tell every all_birds row apart without looking at its values.
    """
    bird_key, site_key, species_key = ROW_KEYS
    birds = combine_checklists(
        inputs.read_input_with_row_key(spark, tables_dir, inputs.CHECKLISTS_A, bird_key),
        inputs.read_input_with_row_key(spark, tables_dir, inputs.CHECKLISTS_B, bird_key),
    )
    return all_birds(
        birds,
        inputs.read_input_with_row_key(spark, tables_dir, inputs.SITES, site_key),
        inputs.read_input_with_row_key(spark, tables_dir, inputs.SPECIES, species_key),
        carry=ROW_KEYS,
    )


def run_combine_checklist_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace table ``birds`` with both checklist tables stacked by position."""
    store = TableStore(spark)
    meta = store.replace(
        "birds",
        read_birds(spark, tables_dir),
        origin={"source_tables": f"{inputs.CHECKLISTS_A},{inputs.CHECKLISTS_B}", "num_source_tables": "2"},
    )
    return store.version(meta)


def run_all_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build all_birds and publish it as the view ``all_birds`` for the reports."""
    df = read_all_birds(spark, tables_dir)
    df.createOrReplaceTempView("all_birds")
    return df


def run_daily_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build daily_tickets from the tickets snapshot and publish it as a view."""
    df = daily_tickets(inputs.read_input(spark, tables_dir, inputs.TICKETS))
    df.createOrReplaceTempView("daily_tickets")
    return df


def run_top_birds_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build top_birds_by_year and publish it as a view."""
    df = top_birds_by_year(read_all_birds(spark, tables_dir))
    df.createOrReplaceTempView("top_birds_by_year")
    return df


# -- reference SQL (DuckDB dialect) over the input tables, used as test oracles --------

# Both checklist tables stacked by position; count and flag become text.
BIRDS_SQL = """
SELECT LOC_ID, LATITUDE, LONGITUDE, SUBNATIONAL1_CODE, ENTRY_TECHNIQUE, SUB_ID, OBS_ID,
       Month, Day, Year, PROJ_PERIOD_ID, SPECIES_CODE, CAST(HOW_MANY AS VARCHAR) AS HOW_MANY,
       PLUS_CODE, CAST(VALID AS VARCHAR) AS VALID, REVIEWED, DAY1_AM, DAY1_PM, DAY2_AM,
       DAY2_PM, EFFORT_HRS_ATLEAST, SNOW_DEP_ATLEAST, DATA_ENTRY_METHOD
FROM checklist_obs_a
UNION ALL
SELECT loc_id, latitude, longitude, subnational1_code, entry_technique, sub_id, obs_id,
       month, day, year, proj_period_id, species_code, CAST(how_many AS VARCHAR),
       plus_code, CAST(valid AS VARCHAR), reviewed, day1_am, day1_pm, day2_am,
       day2_pm, effort_hrs_atleast, snow_dep_atleast, data_entry_method
FROM checklist_obs_b
"""

# all_birds: valid rows joined to their site-season row and species name.
ALL_BIRDS_SQL = """
SELECT b.SUB_ID AS checklist_id, b.OBS_ID AS observation_id, b.LOC_ID AS loc_id,
       b.LATITUDE AS latitude, b.LONGITUDE AS longitude,
       left(b.SUBNATIONAL1_CODE, 2) AS country, right(b.SUBNATIONAL1_CODE, 2) AS region,
       make_date(b.Year, b.Month, b.Day) AS obs_date, b.SPECIES_CODE AS species_code,
       TRY_CAST(round(TRY_CAST(trim(b.HOW_MANY) AS DOUBLE)) AS INTEGER) AS species_count,
       b.VALID AS is_valid, b.REVIEWED AS is_reviewed,
       sp.american_english_name AS bird_name, s.nearby_feeders,
       CASE TRY_CAST(s.population_atleast AS DECIMAL(38,18))
            WHEN 1 THEN 'a. <5,000' WHEN 2 THEN 'b. 5,0001 - 25,000'
            WHEN 3 THEN 'c. 25,000 - 100,000' WHEN 4 THEN 'd. >100,000' END AS population_city,
       CASE s.count_area_size_sq_m_atleast
            WHEN '0.01' THEN 'a. <1 sq. m' WHEN '1.01' THEN 'b. 1 - 100 sq. m'
            WHEN '100.01' THEN 'c. 100 - 375 sq. m' WHEN '375.01' THEN 'd. >375 sq. m'
       END AS survey_site_size
FROM birds b
JOIN count_sites s ON b.LOC_ID = s.loc_id AND b.PROJ_PERIOD_ID = s.proj_period_id
JOIN species_names sp ON b.SPECIES_CODE = sp.species_code
WHERE lower(b.VALID) IN ('1', 't', 'true', 'y', 'yes')
"""


def with_birds(body: str) -> str:
    """Reference SQL ``body`` with the stacked checklists available as ``birds``."""
    return f"WITH birds AS ({BIRDS_SQL})\n{body}"


def with_all_birds(body: str) -> str:
    """Reference SQL ``body`` with ``birds`` and ``all_birds`` available."""
    return f"WITH birds AS ({BIRDS_SQL}), all_birds AS ({ALL_BIRDS_SQL})\n{body}"


COMBINE_CHECKLIST_TABLES_SQL = with_birds("SELECT * FROM birds")
ALL_BIRDS_REFERENCE_SQL = with_all_birds("SELECT * FROM all_birds")
DAILY_TICKETS_SQL = """
SELECT created_at, channel, count(*) AS num_tickets FROM public_tickets GROUP BY ALL
"""
TOP_BIRDS_BY_YEAR_SQL = with_all_birds(
    """
SELECT CAST(year(obs_date) AS BIGINT) AS year, bird_name, country, region,
       CAST(sum(species_count) AS BIGINT) AS species_count
FROM all_birds GROUP BY ALL
ORDER BY year NULLS LAST, species_count DESC NULLS LAST, bird_name NULLS LAST,
         country NULLS LAST, region NULLS LAST
"""
)
