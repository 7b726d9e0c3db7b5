"""Hourly event counts that are final because their lateness allowance has passed.

The clock is the greatest ``received_at`` that the stream has brought.  An hour is final once the clock
reaches its end plus the allowance; a delivery received at that time or later came too late and doesn't
count.  Whether a delivery counts thus depends on its own times alone, never on when its file was read, so
file order, batching, repeated deliveries and restarts change nothing.

Two streams keep their state in the checkpoint: the clock, and the events counted so far, each once per hour
and name.  That state grows with the events, because an old file may bring deliveries in time at any moment.
The clock is read first, so an hour is never called final before the deliveries known then are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.plans import inputs
from fieldmart.session import new_run_id
from fieldmart.sources.tables import TableStore
from fieldmart.streaming.jobs import parquet_stream, run_counts, stream_checkpoint

ALLOWED_DAYS = 30


def final_hourly_event_counts(
    store: TableStore,
    events_path: str,
    checkpoint: str,
    allowed_days: int = ALLOWED_DAYS,
    table: str = "final_hourly_event_counts",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Take in the events that arrived since the last run and replace ``table`` with the final hours.

    Columns: ``window_start``, ``event_name`` (NULL is a group), ``n_events`` and ``final_at``.
    """
    root = checkpoint.rstrip("/")
    final_at = F.col("window_start") + F.expr(f"INTERVAL '{allowed_days} 1' DAY TO HOUR")

    clock = parquet_stream(store.spark, events_path, files_per_batch).groupBy(F.lit("clock").alias("key")).agg(
        F.max("received_at").alias("now")
    )
    now = run_counts(clock, store, f"{table}_clock", ["key"], f"{root}/clock")

    events = parquet_stream(store.spark, events_path, files_per_batch)
    in_time = events.select(
        "event_id", "event_name", "received_at", F.window("occurred_at", "1 hour")["start"].alias("window_start")
    ).where(F.col("received_at") < final_at)
    counts = (
        in_time.dropDuplicates(["event_id", "event_name", "window_start"])
        .groupBy("window_start", "event_name")
        .agg(F.count("*").alias("n_events"))
    )
    counted = run_counts(counts, store, f"{table}_changes", ["window_start", "event_name"], f"{root}/counts")

    reached = F.lit(now.agg(F.max("now")).first()[0]).cast("timestamp_ntz")
    final = counted.withColumn("final_at", final_at).where(F.col("final_at") <= reached)
    return store.version(store.replace(table, final, origin={"stream": events_path}))


def run_final_hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final hours of ``public_events``, in a table of this run, as the stream starts afresh."""
    return final_hourly_event_counts(
        TableStore(spark),
        inputs.table_path(tables_dir, inputs.EVENTS),
        stream_checkpoint(spark, "final_hours"),
        table=f"final_hourly_event_counts_{new_run_id()}",
    )
