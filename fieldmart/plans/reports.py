"""Dashboard datasets computed from all_birds.

Each function takes the all_birds DataFrame (or another report) and returns a small
result.  Aggregations run partial-then-final, so a region or species holding a large
share of rows is combined map-side before the shuffle.  Top-k reports plan as
``TakeOrderedAndProject`` and per-group top-n as ``WindowGroupLimit`` followed by the
window, so neither sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.functions.hashtags import hashtags
from fieldmart.operators.ranking import top_k, top_n_per_group
from fieldmart.operators.search import search_rows
from fieldmart.plans import inputs
from fieldmart.plans.models import read_all_birds, with_all_birds

DASHBOARD_REGIONS = ("CA", "ON", "NY", "PA", "VA")


def _sum_counts(c: str = "species_count") -> Column:
    return F.sum(c).cast("bigint")


def count_birds(all_birds: DataFrame) -> DataFrame:
    """Per year: distinct checklists, distinct observations and birds counted, newest first."""
    return (
        all_birds.select(
            F.trunc("obs_date", "year").alias("obs_year"),
            "checklist_id",
            "observation_id",
            "species_count",
        )
        .groupBy("obs_year")
        .agg(
            F.count_distinct("checklist_id").alias("n_checklists"),
            F.count_distinct("observation_id").alias("n_observations"),
            _sum_counts().alias("total_species"),
        )
        .orderBy(F.col("obs_year").desc_nulls_last())
    )


def headline_metrics(count_birds_df: DataFrame) -> DataFrame:
    """The count_birds row of the latest year (the null-year row only if it is alone)."""
    return count_birds_df.orderBy(F.col("obs_year").desc_nulls_last()).limit(1)


def quail(all_birds: DataFrame, bird_name: str = "California Quail") -> DataFrame:
    """Monthly totals of one species per region; missing months are not filled."""
    return (
        all_birds.where(F.col("bird_name") == F.lit(bird_name))
        .groupBy(F.trunc("obs_date", "month").alias("obs_month"), "region")
        .agg(_sum_counts().alias("species_count"))
    )


def top_states(all_birds: DataFrame, k: int = 10) -> DataFrame:
    """The k country and region pairs with the largest totals, ties broken by name."""
    totals = all_birds.groupBy("country", "region").agg(_sum_counts().alias("total_count"))
    return top_k(
        totals,
        [
            F.col("total_count").desc_nulls_last(),
            F.col("country").asc_nulls_last(),
            F.col("region").asc_nulls_last(),
        ],
        k,
    )


def _bird_totals(all_birds: DataFrame) -> DataFrame:
    return all_birds.groupBy("country", "region", "bird_name").agg(
        _sum_counts().alias("total_count")
    )


def _bird_rank_order() -> list[Column]:
    """Within a region: largest total first, then country and name, NULLs last."""
    return [
        F.col("total_count").desc_nulls_last(),
        F.col("country").asc_nulls_last(),
        F.col("bird_name").asc_nulls_last(),
    ]


def regional_birds(
    all_birds: DataFrame, regions: tuple[str, ...] = DASHBOARD_REGIONS, n: int = 5
) -> DataFrame:
    """Top n birds per listed region, ranked within region alone (not country)."""
    totals = _bird_totals(all_birds.where(F.col("region").isin(*regions)))
    return top_n_per_group(totals, ["region"], _bird_rank_order(), n).drop("rank")


def regional_top_birds_all_regions(all_birds: DataFrame, n: int = 5) -> DataFrame:
    """Top n birds in every region, null region included, with their rank."""
    return top_n_per_group(_bird_totals(all_birds), ["region"], _bird_rank_order(), n)


def all_birds_preview(all_birds: DataFrame, n: int = 600) -> DataFrame:
    """Any n rows of all_birds for the dashboard's table."""
    return all_birds.limit(n)


def search_all_birds(all_birds: DataFrame, term: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of all_birds containing ``term`` in any chosen column, ignoring case."""
    return search_rows(all_birds, term, columns)


def top_toots(toots: DataFrame) -> DataFrame:
    """Hashtag frequencies over all posts; every occurrence counts."""
    return (
        toots.select(F.explode(hashtags("content")).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def monthly_species_totals(all_birds: DataFrame) -> DataFrame:
    """Monthly totals and checklists per bird and region: the quail chart for all birds."""
    return all_birds.groupBy(
        "bird_name", F.trunc("obs_date", "month").alias("obs_month"), "region"
    ).agg(
        _sum_counts().alias("species_count"),
        F.count_distinct("checklist_id").alias("n_checklists"),
    )


# -- jobs over a tables folder ------------------------------------------------------


def run_count_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_birds(read_all_birds(spark, tables_dir))


def run_headline_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return headline_metrics(count_birds(read_all_birds(spark, tables_dir)))


def run_quail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quail(read_all_birds(spark, tables_dir))


def run_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_states(read_all_birds(spark, tables_dir))


def run_regional_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_birds(read_all_birds(spark, tables_dir))


def run_regional_top_birds_all_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_top_birds_all_regions(read_all_birds(spark, tables_dir))


def run_all_birds_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_birds_preview(read_all_birds(spark, tables_dir))


def run_search_all_birds(spark: SparkSession, tables_dir: str, term: str = "quail") -> DataFrame:
    return search_all_birds(read_all_birds(spark, tables_dir), term)


def run_top_toots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_toots(inputs.read_input(spark, tables_dir, inputs.TOOTS))


def run_monthly_species_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_species_totals(read_all_birds(spark, tables_dir))


def export_report_datasets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Write every dashboard dataset to its own Parquet folder for the report site.

    Each run writes into a new folder ``<out_dir>/<run id>/`` and never touches earlier
    runs.  all_birds is written once and every report reads that written copy, so the
    joins run once rather than once per report.  Returns one row per dataset with its
    folder and row count.
    """
    from fieldmart.session import new_run_id

    run_dir = f"{out_dir.rstrip('/')}/{new_run_id()}"
    base_path = f"{run_dir}/all_birds"
    read_all_birds(spark, tables_dir).write.mode("errorifexists").parquet(base_path)
    birds = spark.read.parquet(base_path)
    cb = count_birds(birds)
    datasets = {
        "all_birds_preview": all_birds_preview(birds),
        "count_birds": cb,
        "headline_metrics": headline_metrics(cb),
        "quail": quail(birds),
        "top_states": top_states(birds),
        "regional_birds": regional_birds(birds),
        "top_toots": top_toots(inputs.read_input(spark, tables_dir, inputs.TOOTS)),
    }
    # Datasets whose size is bounded by construction (a row limit, or one row per year)
    # are written as one file, which keeps an ordered report in order.  The others grow
    # with the data (one row per hashtag, or per month and region) and are written by
    # as many tasks as computed them.
    single_file = {"all_birds_preview", "count_birds", "headline_metrics", "top_states", "regional_birds"}
    paths = [("all_birds", base_path)]
    for name, df in datasets.items():
        path = f"{run_dir}/{name}"
        out = df.coalesce(1) if name in single_file else df
        out.write.mode("errorifexists").parquet(path)
        paths.append((name, path))
    counts = None
    for name, path in paths:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("num_rows"))
        part = part.select(F.lit(name).alias("dataset"), F.lit(path).alias("path"), "num_rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def run_export_report_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the dashboard datasets under the warehouse folder's ``report_datasets``."""
    from fieldmart.session import warehouse_root

    return export_report_datasets(spark, tables_dir, f"{warehouse_root(spark)}/report_datasets")


# -- reference SQL (DuckDB dialect), used as test oracles ---------------------------

COUNT_BIRDS_SQL = with_all_birds(
    """
SELECT CAST(date_trunc('year', obs_date) AS DATE) AS obs_year,
       count(DISTINCT checklist_id) AS n_checklists,
       count(DISTINCT observation_id) AS n_observations,
       CAST(sum(species_count) AS BIGINT) AS total_species
FROM all_birds GROUP BY ALL ORDER BY obs_year DESC NULLS LAST
"""
)

HEADLINE_METRICS_SQL = with_all_birds(
    """
SELECT CAST(date_trunc('year', obs_date) AS DATE) AS obs_year,
       count(DISTINCT checklist_id) AS n_checklists,
       count(DISTINCT observation_id) AS n_observations,
       CAST(sum(species_count) AS BIGINT) AS total_species
FROM all_birds GROUP BY ALL ORDER BY obs_year DESC NULLS LAST LIMIT 1
"""
)

QUAIL_SQL = with_all_birds(
    """
SELECT CAST(date_trunc('month', obs_date) AS DATE) AS obs_month, region,
       CAST(sum(species_count) AS BIGINT) AS species_count
FROM all_birds WHERE bird_name = 'California Quail' GROUP BY ALL
"""
)

TOP_STATES_SQL = with_all_birds(
    """
SELECT country, region, CAST(sum(species_count) AS BIGINT) AS total_count
FROM all_birds GROUP BY ALL
ORDER BY total_count DESC NULLS LAST, country NULLS LAST, region NULLS LAST LIMIT 10
"""
)

SEARCH_ALL_BIRDS_SQL = with_all_birds(
    """
SELECT * FROM all_birds
WHERE contains(lower(checklist_id), 'quail') OR contains(lower(observation_id), 'quail')
   OR contains(lower(loc_id), 'quail') OR contains(lower(CAST(latitude AS VARCHAR)), 'quail')
   OR contains(lower(CAST(longitude AS VARCHAR)), 'quail') OR contains(lower(country), 'quail')
   OR contains(lower(region), 'quail') OR contains(CAST(obs_date AS VARCHAR), 'quail')
   OR contains(lower(species_code), 'quail') OR contains(CAST(species_count AS VARCHAR), 'quail')
   OR contains(lower(is_valid), 'quail') OR contains(CAST(is_reviewed AS VARCHAR), 'quail')
   OR contains(lower(bird_name), 'quail') OR contains(CAST(nearby_feeders AS VARCHAR), 'quail')
   OR contains(lower(population_city), 'quail') OR contains(lower(survey_site_size), 'quail')
"""
)

TOP_TOOTS_SQL = r"""
SELECT lower(tag) AS hashtag, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(content, '(?:^|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}])#([\p{L}\p{N}_]+)', 1)) AS tag
      FROM toots)
GROUP BY ALL
"""

MONTHLY_SPECIES_TOTALS_SQL = with_all_birds(
    """
SELECT bird_name, CAST(date_trunc('month', obs_date) AS DATE) AS obs_month, region,
       CAST(sum(species_count) AS BIGINT) AS species_count,
       count(DISTINCT checklist_id) AS n_checklists
FROM all_birds GROUP BY ALL
"""
)
