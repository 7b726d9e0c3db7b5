"""Helpers shared by the text operators: stored intermediate tables and free column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldmart.session import checkpoint_root, new_run_id


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Unlike a checkpointed frame, later steps read only the columns they use.  A lost
    executor costs nothing that is already written.  The folder is new in each run and
    stays until the cluster clears its checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{new_run_id()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
