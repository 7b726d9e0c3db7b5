"""Support-desk analyses and the ticket merge.

``created_at`` and ``updated_at`` are ``timestamp_ntz``: dates and durations are taken
from the stored wall-clock values, never through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldmart.operators.dedup import latest_per_key
from fieldmart.plans import inputs
from fieldmart.sources.tables import TableStore

MICROS_PER_HOUR = 3_600_000_000.0


def daily_tickets_by_day(tickets: DataFrame) -> DataFrame:
    """Tickets per calendar day and exact channel, repeated rows included."""
    return tickets.groupBy(F.to_date("created_at").alias("created_day"), "channel").agg(
        F.count(F.lit(1)).alias("num_tickets")
    )


def tickets_by_channel_month(tickets: DataFrame) -> DataFrame:
    """Delivered rows and distinct tickets per calendar month and exact channel."""
    return tickets.groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("created_month"), "channel"
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("ticket_id").alias("n_tickets"),
    )


def normalize_channel(c) -> F.Column:
    """Channel with surrounding white space removed and lower-cased; NULL stays NULL."""
    return F.lower(F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", ""))


def ticket_channel_normalized_daily(tickets: DataFrame) -> DataFrame:
    """Distinct tickets per day and tidied channel."""
    return tickets.groupBy(
        F.to_date("created_at").alias("created_day"),
        normalize_channel(F.col("channel")).alias("channel_norm"),
    ).agg(F.count_distinct("ticket_id").alias("n_tickets"))


def ticket_age_by_status(tickets: DataFrame) -> DataFrame:
    """Tickets per status and the mean hours from creation to last update."""
    one_per_ticket = tickets.dropDuplicates(["ticket_id"])
    hours = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / F.lit(
        MICROS_PER_HOUR
    )
    return one_per_ticket.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.count("updated_at").alias("n_updated"),
        F.avg(hours).alias("avg_hours_to_update"),
    )


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Tickets created, closed and still open at the end of every calendar day.

    Solved and closed tickets are closed on the day of their last update, or of their creation if they
    have none.  Days are counted first, so the running total runs over the calendar, not over tickets.
    """
    one_per_ticket = tickets.select("ticket_id", "created_at", "updated_at", "status").dropDuplicates(["ticket_id"])
    created = F.struct(F.to_date("created_at").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("closed"))
    closed = F.struct(
        F.to_date(F.coalesce("updated_at", "created_at")).alias("day"), F.lit(0).alias("created"), F.lit(1).alias("closed")
    )
    changes = F.when(F.col("status").isin("solved", "closed"), F.array(created, closed)).otherwise(F.array(created))
    busy = (
        one_per_ticket.select(F.inline(changes))
        .groupBy("day")
        .agg(F.sum("created").alias("n_created"), F.sum("closed").alias("n_closed"))
    )
    # Each day with tickets also stands for the quiet days up to the next one.
    by_day = Window.orderBy("day")
    last_quiet = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day"))
    return (
        busy.withColumn("n_open", F.sum(F.col("n_created") - F.col("n_closed")).over(by_day))
        .withColumn("last_quiet", last_quiet)
        .withColumn("next", F.explode(F.sequence("day", "last_quiet")))
        .select(
            F.col("next").alias("day"),
            F.when(F.col("next") == F.col("day"), F.col("n_created")).otherwise(0).alias("n_created"),
            F.when(F.col("next") == F.col("day"), F.col("n_closed")).otherwise(0).alias("n_closed"),
            "n_open",
        )
    )


def merge_tickets(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """One row per ticket_id: the version with the greatest updated_at (NULL earliest).

    The result does not depend on how versions were split into batches or in which
    order batches were merged, and merging a batch twice changes nothing.
    """
    versions = batch if current is None else current.unionByName(batch)
    return latest_per_key(versions, ["ticket_id"], "updated_at")


def upsert_tickets(store: TableStore, name: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into table ``name``; a failed merge leaves the table unchanged."""
    current = store.table(name) if store.exists(name) else None
    merged = merge_tickets(current, batch.select(*(current.columns if current else batch.columns)))
    return store.version(store.replace(name, merged, origin={"merge_into": name}))


# -- jobs over a tables folder ------------------------------------------------------


def _tickets(spark, tables_dir):
    return inputs.read_input(spark, tables_dir, inputs.TICKETS)


def run_daily_tickets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_tickets_by_day(_tickets(spark, tables_dir))


def run_tickets_by_channel_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tickets_by_channel_month(_tickets(spark, tables_dir))


def run_ticket_channel_normalized_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_channel_normalized_daily(_tickets(spark, tables_dir))


def run_ticket_age_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_age_by_status(_tickets(spark, tables_dir))


def run_ticket_backlog_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_backlog_daily(_tickets(spark, tables_dir))


# -- reference SQL (DuckDB dialect), used as test oracles ---------------------------

DAILY_TICKETS_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS created_day, channel, count(*) AS num_tickets
FROM public_tickets GROUP BY ALL
"""

TICKETS_BY_CHANNEL_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS created_month, channel,
       count(*) AS n_rows, count(DISTINCT ticket_id) AS n_tickets
FROM public_tickets GROUP BY ALL
"""

TICKET_CHANNEL_NORMALIZED_DAILY_SQL = r"""
SELECT CAST(created_at AS DATE) AS created_day,
       lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel_norm,
       count(DISTINCT ticket_id) AS n_tickets
FROM public_tickets GROUP BY ALL
"""

TICKET_AGE_BY_STATUS_SQL = """
SELECT status, count(*) AS n_tickets, count(updated_at) AS n_updated,
       avg(date_diff('microsecond', created_at, updated_at) / 3600000000.0) AS avg_hours_to_update
FROM (SELECT DISTINCT * FROM public_tickets) GROUP BY status
"""

TICKET_BACKLOG_DAILY_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, created_at::DATE AS opened,
                  CASE WHEN status IN ('solved', 'closed') THEN coalesce(updated_at, created_at)::DATE END AS ended
           FROM public_tickets),
span AS (SELECT least(min(opened), min(ended)) AS lo, greatest(max(opened), max(ended)) AS hi FROM t),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM span)
SELECT day, (SELECT count(*) FROM t WHERE opened = day) AS n_created,
       (SELECT count(*) FROM t WHERE ended = day) AS n_closed,
       (SELECT count(*) FROM t WHERE opened <= day) - (SELECT count(*) FROM t WHERE ended <= day) AS n_open
FROM days
"""
