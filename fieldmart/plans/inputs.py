"""Reading the warehouse's input tables from a folder of Parquet files.

Each input table is one Parquet file or folder named after the table inside a tables
folder.  Reads are lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKLISTS_A = "checklist_obs_a"
CHECKLISTS_B = "checklist_obs_b"
SITES = "count_sites"
SPECIES = "species_names"
TICKETS = "public_tickets"
EVENTS = "public_events"
TOOTS = "toots"
ARCHIVES = "archive_files"
ENTRIES = "observation_entries"

ALL_INPUTS = (CHECKLISTS_A, CHECKLISTS_B, SITES, SPECIES, TICKETS, EVENTS, TOOTS, ARCHIVES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_row_key(df: DataFrame, name: str, source: str) -> DataFrame:
    """``df`` read from files, plus a column ``name`` identifying each row by its origin.

    The key hashes ``source`` (the table's name), the file's name and the row's position
    in that file, so it does not depend on how Spark splits the scan into tasks, on the
    folder the files sit in, or on row order after a shuffle.  It is read from the
    scan's metadata, at no extra cost.
    """
    file_name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return df.withColumn(name, F.xxhash64(F.lit(source), file_name, F.col("_metadata.row_index")))


def read_input_with_row_key(spark: SparkSession, tables_dir: str, name: str, key: str) -> DataFrame:
    """The input table ``name`` with a stable row key column ``key`` (see ``with_row_key``)."""
    return with_row_key(read_input(spark, tables_dir, name), key, name)
