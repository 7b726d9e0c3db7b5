"""Which referrers lead to purchases.

A purchase's credit is shared among the user's visits with a referrer in the days before it.  Pairing every
purchase with every visit would grow with the square of a busy user's events.  Instead, each user's month
is read once in order of time: running totals taken where a visit's reach begins and ends give what it
earned in between.  A visit is carried into every month that its reach touches, so a month of one user is
the largest group, and no group depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.plans import inputs
from fieldmart.plans.events import events_deduplicated

# Where a point stands among the events of the same instant.
BEFORE, AT, AFTER = 0, 1, 2


def _month(at: Column) -> Column:
    return F.trunc(F.to_date(at), "month")


def _point(at: Column, place: int, **values: Column) -> Column:
    return F.struct(at.alias("at"), F.lit(place).alias("place"), *[v.alias(k) for k, v in values.items()])


def _running(total: str) -> Column:
    """The total of all points up to this one, in one user's month."""
    in_time = Window.partitionBy("user_id", "purchase_month").orderBy("at", "place")
    return F.coalesce(F.sum(total).over(in_time), F.lit(0))


def purchase_attribution(events: DataFrame, window_days: int = 30) -> DataFrame:
    """Per month of purchase and referrer: credit received, and purchases that gave some.

    Every purchase is worth 1, split evenly among the user's events with a referrer from ``window_days``
    before it up to its own time; without any, the credit goes to the NULL referrer.  Events of unknown
    users are left out, and repeated deliveries count once.
    """
    reach = F.make_dt_interval(F.lit(window_days))
    known = events_deduplicated(events).where(F.col("user_id").isNotNull())
    visits = known.select(
        "user_id", F.col("occurred_at").alias("since"), F.get_json_object("properties", "$.ref").alias("ref")
    ).where(F.col("ref").isNotNull())
    visits = (
        visits.groupBy("user_id", "since", "ref").agg(F.count("*").alias("visits"))
        .withColumn("until", F.col("since") + reach)
        .withColumn("purchase_month", F.explode(
            F.sequence(_month(F.col("since")), _month(F.col("until")), F.expr("interval 1 month"))))
    )
    purchases = (
        known.where(F.col("event_name") == "purchase")
        .groupBy("user_id", F.col("occurred_at").alias("bought_at"))
        .agg(F.count("*").alias("purchases"))
        .withColumn("purchase_month", _month(F.col("bought_at")))
    )

    # Visits within reach of each purchase: those up to it, less those before its window.
    nothing, bought = F.lit(0).cast("bigint"), F.col("bought_at")
    edges = purchases.select("user_id", "purchase_month", "bought_at", "purchases", F.inline(F.array(
        _point(bought - reach, BEFORE, sign=F.lit(-1), seen=nothing),
        _point(bought, AFTER, sign=F.lit(1), seen=nothing),
    )))
    seen = visits.select("user_id", "purchase_month", F.col("since").alias("at"), F.lit(AT).alias("place"),
                         F.col("visits").alias("seen"))
    shared = (
        edges.unionByName(seen, allowMissingColumns=True)
        .withColumn("so_far", _running("seen"))
        .where(F.col("sign").isNotNull())
        .groupBy("user_id", "purchase_month", "bought_at")
        .agg(F.first("purchases").alias("purchases"), F.sum(F.col("sign") * F.col("so_far")).alias("touches"))
    )

    # What each visit earned: the shares given up to the end of its reach, less those before it.  To count
    # a purchase once per referrer, a visit's count ends where the next one of the same referrer begins.
    same_ref = Window.partitionBy("user_id", "purchase_month", "ref").orderBy("since")
    following, n = F.col("following"), F.col("visits")
    reached = visits.withColumn("following", F.lead("since").over(same_ref))
    overlapping = F.coalesce(following <= F.col("until"), F.lit(False))
    none = F.lit(0)
    earning = reached.select("user_id", "purchase_month", "ref", F.inline(F.array(
        _point(F.col("since"), BEFORE, shares=-n, counts=F.lit(-1)),
        _point(F.col("until"), AFTER, shares=n, counts=F.when(overlapping, none).otherwise(1)),
        _point(F.when(overlapping, following), BEFORE, shares=nothing, counts=F.when(overlapping, 1).otherwise(none)),
    ))).where(F.col("at").isNotNull())
    giving = shared.where("touches > 0").select(
        "user_id", "purchase_month", F.col("bought_at").alias("at"), F.lit(AT).alias("place"),
        F.col("purchases").alias("given"), (F.col("purchases") / F.col("touches")).alias("share"),
    )
    credited = (
        earning.unionByName(giving, allowMissingColumns=True)
        .withColumn("shares_so_far", _running("share"))
        .withColumn("given_so_far", _running("given"))
        .where(F.col("ref").isNotNull())
        .groupBy("purchase_month", "ref")
        .agg(
            F.sum(F.col("shares") * F.col("shares_so_far")).alias("credit"),
            F.sum(F.col("counts") * F.col("given_so_far")).alias("n_purchases"),
        )
        .where("n_purchases > 0")
    )
    unexplained = (
        shared.where("touches = 0").groupBy("purchase_month")
        .agg(F.sum("purchases").alias("n_purchases"))
        .select("purchase_month", F.lit(None).cast("string").alias("ref"),
                F.col("n_purchases").cast("double").alias("credit"), "n_purchases")
    )
    return credited.unionByName(unexplained)


def run_purchase_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchase_attribution(inputs.read_input(spark, tables_dir, inputs.EVENTS))


# Reference SQL (DuckDB dialect): every purchase beside every visit in its window.
PURCHASE_ATTRIBUTION_SQL = """
WITH known AS (
  SELECT event_id, user_id, occurred_at, event_name,
         -- The object may be followed by other text.
         json_extract_string(nullif(regexp_extract(properties, '^\\{[^{}]*\\}'), ''), '$.ref') AS ref
  FROM public_events WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), touches AS (
  SELECT p.event_id, p.occurred_at, v.ref, count(*) OVER (PARTITION BY p.event_id) AS n
  FROM known p LEFT JOIN known v
    ON v.user_id = p.user_id AND v.ref IS NOT NULL
   AND v.occurred_at BETWEEN p.occurred_at - INTERVAL 30 DAY AND p.occurred_at
  WHERE p.event_name = 'purchase'
)
SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS purchase_month, ref,
       sum(1.0 / n) AS credit, count(DISTINCT event_id) AS n_purchases
FROM touches GROUP BY ALL
"""
