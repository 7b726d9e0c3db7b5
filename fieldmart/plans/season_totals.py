"""When a season's figures settle: its bird total as it was known at the end of every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import is_truthy, lenient_int
from fieldmart.plans import inputs, models


def season_totals_as_known(birds: DataFrame, entries: DataFrame) -> DataFrame:
    """Per season and month: observations entered so far, their birds, and the share of the final total.

    ``entries`` is the log ``obs_id, entered_at, how_many``; an observation's latest entry holds.  Only what
    each month changed is added up: an observation contributes the difference from its count before.
    Months without entries repeat the one before.
    """
    observed = birds.where(is_truthy("VALID")).select(
        F.col("OBS_ID").alias("_observed"), F.col("PROJ_PERIOD_ID").alias("proj_period_id")
    ).distinct()
    by_month = Window.partitionBy("obs_id").orderBy("month")
    count = F.col("count")
    before = F.lag("count").over(by_month)
    changes = (
        entries.groupBy("obs_id", F.trunc(F.to_date("entered_at"), "month").alias("month"))
        .agg(F.max_by("how_many", "entered_at").alias("how_many"))
        .withColumn("count", lenient_int("how_many").cast("bigint"))
        .select(
            "obs_id",
            "month",
            F.when(F.row_number().over(by_month) == 1, 1).otherwise(0).alias("entered"),
            (count.isNotNull().cast("int") - before.isNotNull().cast("int")).alias("counted"),
            (F.coalesce(count, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("birds"),
        )
    )
    monthly = (
        changes.join(observed, F.col("obs_id") == F.col("_observed"))
        .groupBy("proj_period_id", "month")
        .agg(*[F.sum(c).alias(c) for c in ("entered", "counted", "birds")])
    )
    season = Window.partitionBy("proj_period_id")
    so_far = season.orderBy("month")
    until_next = F.coalesce(F.add_months(F.lead("month").over(so_far), -1), "month")
    known = monthly.select(
        "proj_period_id",
        "month",
        until_next.alias("last_month"),
        F.sum("entered").over(so_far).alias("n_observations"),
        F.when(F.sum("counted").over(so_far) > 0, F.sum("birds").over(so_far)).alias("total_birds"),
    )
    final = F.max_by(F.struct("total_birds"), "month").over(season)["total_birds"]
    return known.withColumn("final", final).select(
        "proj_period_id",
        F.explode(F.sequence("month", "last_month", F.expr("interval 1 month"))).alias("month"),
        "n_observations",
        "total_birds",
        F.when(F.col("final") != 0, 100.0 * F.col("total_birds") / F.col("final")).alias("pct_of_final"),
    )


def run_season_totals_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_totals_as_known(
        models.read_birds(spark, tables_dir), inputs.read_input(spark, tables_dir, inputs.ENTRIES)
    )


# Reference SQL (DuckDB dialect): for every month, the latest entry of every observation before its end.
SEASON_TOTALS_AS_KNOWN_SQL = models.with_birds("""
, observed AS (
  SELECT DISTINCT OBS_ID AS obs_id, PROJ_PERIOD_ID AS season FROM birds
  WHERE lower(VALID) IN ('1', 't', 'true', 'y', 'yes')
), log AS (
  SELECT DISTINCT season, obs_id, entered_at, how_many FROM observation_entries JOIN observed USING (obs_id)
), months AS (
  SELECT season, unnest(generate_series(date_trunc('month', min(entered_at)), date_trunc('month', max(entered_at)),
                                        INTERVAL 1 MONTH)) AS month
  FROM log GROUP BY season
), latest AS (
  SELECT m.season, m.month, TRY_CAST(round(TRY_CAST(trim(l.how_many) AS DOUBLE)) AS INTEGER) AS birds
  FROM months m JOIN log l ON l.season = m.season AND l.entered_at < m.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m.season, m.month, l.obs_id ORDER BY l.entered_at DESC) = 1
), totals AS (
  SELECT season, month, count(*) AS n, sum(birds) AS birds FROM latest GROUP BY season, month
)
SELECT season, CAST(month AS DATE), n, CAST(birds AS BIGINT),
       100.0 * birds / nullif(last_value(birds) OVER (PARTITION BY season ORDER BY month
         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)
FROM totals
""")
