"""Merging re-entered observations so each observation id keeps its corrected count.

Observers sometimes enter an observation again with a corrected count; the survey files then hold the
same ``OBS_ID`` twice.  The survey's entry log says when each count was entered.  Of an observation's
rows, the one whose count was entered last stays: a correction that was withdrawn, by entering the first
count again, gives way to that count.  Entries that came after the files were cut have no row and play no
part.

Rows that the log doesn't tell apart are taken in file order: rows of the later-season table come after
those of the earlier table, and within a table later rows come after earlier ones.  That order is (table,
file name, row position in the file), read from the scan's file metadata, so it is the same on every run
over the same files, however Spark splits them into tasks.  Exact repeats collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.operators.dedup import latest_per_key
from fieldmart.operators.union import union_by_position
from fieldmart.plans import inputs
from fieldmart.sources.tables import TableStore


def with_entry_order(frames: list[DataFrame]) -> DataFrame:
    """Stack checklist tables by position with an ``_entry`` column giving entry order.

    Each frame must be a scan of files (``spark.read``), whose metadata gives every row
    its file name and position.
    """
    ordered = [
        df.withColumn(
            "_entry",
            F.struct(
                F.lit(i).alias("table"),
                F.col("_metadata.file_name").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
        for i, df in enumerate(frames)
    ]
    # The entry column is the last position of every input, so it pairs with itself.
    return union_by_position(ordered)


def merge_corrections(birds_with_entry: DataFrame, entries: DataFrame | None = None) -> DataFrame:
    """One row per OBS_ID: the one whose count was entered last.  Rows without an id are kept.

    ``entries`` is the log ``obs_id, entered_at, how_many``; an observation has a few entries.
    """
    keyed = birds_with_entry.where(F.col("OBS_ID").isNotNull())
    unkeyed = birds_with_entry.where(F.col("OBS_ID").isNull())
    if entries is not None:
        log = entries.groupBy(F.col("obs_id").alias("_logged")).agg(
            F.collect_list(F.struct("how_many", "entered_at")).alias("_log")
        )
        same_count = F.filter("_log", lambda entry: entry["how_many"].eqNullSafe(F.col("HOW_MANY")))
        keyed = keyed.join(log, F.col("OBS_ID") == F.col("_logged"), "left").withColumn(
            "_entry", F.struct(F.array_max(same_count["entered_at"]).alias("entered_at"), "_entry")
        )
    latest = latest_per_key(keyed.drop("_logged", "_log"), ["OBS_ID"], "_entry").drop("_entry")
    return latest.unionByName(unkeyed.drop("_entry"))


def read_corrected_birds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined checklists of a tables folder, corrections merged."""
    checklists = [inputs.read_input(spark, tables_dir, t) for t in (inputs.CHECKLISTS_A, inputs.CHECKLISTS_B)]
    return merge_corrections(
        with_entry_order(checklists), inputs.read_input(spark, tables_dir, inputs.ENTRIES)
    )


def run_birds_merge_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace table ``birds`` with the combined checklists, corrections merged."""
    store = TableStore(spark)
    merged = read_corrected_birds(spark, tables_dir)
    return store.version(store.replace("birds", merged, origin={"merge": "corrections by OBS_ID"}))
