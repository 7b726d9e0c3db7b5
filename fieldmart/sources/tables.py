"""Warehouse table store: replace, copy, append, merge and profile catalog tables.

Every write goes to a fresh version folder under the store's root.  Only after the
write has finished does the catalog entry move to the new folder, so a job that fails
midway leaves the previous table readable and unchanged, and a table can be copied onto
itself (the new version is written while the old one is read).  Old version folders
are never deleted by the store; retention is left to the operator.  A replacement that stops
between two steps leaves the previous or the new version, which the next access finds.
"""

from __future__ import annotations

import datetime as _dt
import re
import time
from collections.abc import Callable
from functools import reduce
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.session import new_run_id, warehouse_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

LOAD_LOG = "load_metadata"

SWITCH_ATTEMPTS = 10

T_ = TypeVar("T_")

LOG_SCHEMA = (
    "run_id string, table_name string, database_name string, schema_name string, "
    "description string, num_rows bigint, column_count bigint, estimated_size bigint, "
    "path string, origin map<string,string>, loaded_at timestamp_ntz"
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("database_name", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("column_count", T.LongType()),
        T.StructField("estimated_size", T.LongType()),
    ]
)


def previous_name(name: str) -> str:
    """Where a table's entry waits while another takes its place."""
    return f"{name}_previous"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


class TableStore:
    """Named Parquet tables in one catalog database, replaced by version switch.

    ``root`` is the folder that holds the version folders; it defaults to the session's
    warehouse folder.  ``database`` is the catalog database (created when missing).
    """

    def __init__(self, spark: SparkSession, root: str | None = None, database: str = "default"):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self.database = _check_name(database)
        # Marks the loads of this store in the shared load log.
        self.run_id = new_run_id()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    # -- naming -----------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def exists(self, name: str) -> bool:
        self._recover(name)
        return self._entry_exists(name)

    def table(self, name: str) -> DataFrame:
        self._recover(name)
        return self.spark.table(self.qualified(name))

    def _entry_exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(name)}")

    def _recover(self, name: str) -> None:
        """Bring back the previous version of a table whose replacement stopped half-way."""
        if not self._entry_exists(name) and self._entry_exists(previous_name(name)):
            self._rename(previous_name(name), name)

    def _rename(self, old: str, new: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(old)} RENAME TO {self.qualified(new)}")

    def _new_version_path(self, name: str) -> str:
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/{name}/_v{stamp}_{new_run_id()}"

    # -- writes -----------------------------------------------------------------
    def _settled(self, action: Callable[[], T_]) -> T_:
        """Run a catalog action again if another load replaced the table between its steps."""
        for attempt in range(SWITCH_ATTEMPTS):
            try:
                return action()
            except AnalysisException:
                if attempt == SWITCH_ATTEMPTS - 1:
                    raise
                time.sleep(0.05 * attempt)

    def _point_to(
        self, name: str, path: str, schema: T.StructType, partitioned: bool = False
    ) -> None:
        if not partitioned and self._settled(lambda: self._move(name, path, schema)):
            return
        # The new entry is complete under another name before the old one moves aside, and the
        # old one goes only when the new one is in place.  Tables are external (created with a
        # LOCATION), so dropping an entry never deletes data.
        staged = f"{name}_next_{new_run_id()}"
        self.spark.sql(f"CREATE TABLE {self.qualified(staged)} USING parquet LOCATION '{path}'")
        if partitioned:
            self.spark.sql(f"ALTER TABLE {self.qualified(staged)} RECOVER PARTITIONS")
        self._settled(lambda: self._switch(name, staged))

    def _move(self, name: str, path: str, schema: T.StructType) -> bool:
        """Point an entry that has the right columns to another folder, in one step."""
        if not (self.exists(name) and self.table(name).schema == schema):
            return False
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        self.spark.sql(f"REFRESH TABLE {self.qualified(name)}")
        # False if another load has put an entry with other columns in its place meanwhile.
        return self.table(name).schema == schema

    def _switch(self, name: str, staged: str) -> None:
        previous = previous_name(name)
        if self.exists(name):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(previous)}")
            self._rename(name, previous)
        self._rename(staged, name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(previous)}")

    def replace(
        self,
        name: str,
        df: DataFrame,
        origin: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
        description: str | None = None,
    ) -> dict:
        """Create or replace table ``name`` with the rows of ``df``.

        The row count is observed during the write itself, so no second scan runs.
        Returns the load metadata that is also appended to the ``load_metadata`` log.
        """
        _check_name(name)
        path = self._new_version_path(name)
        obs = Observation(f"rows_{name}_{new_run_id()}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("num_rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        num_rows = int(obs.get["num_rows"])
        self._point_to(name, path, self.spark.read.parquet(path).schema, bool(partition_by))
        meta = {
            "description": description,
            "table_name": name,
            "database_name": self.spark.catalog.currentCatalog(),
            "schema_name": self.database,
            "num_rows": num_rows,
            "column_count": len(df.columns),
            "estimated_size": self._settled(lambda: self._size_estimate(name)),
            "path": path,
            "origin": dict(origin or {}),
        }
        self._log(meta)
        return meta

    def version(self, meta: dict) -> DataFrame:
        """The rows that one load wrote, whatever has replaced the table since."""
        return self.spark.read.parquet(meta["path"])

    def copy(self, source: str, name: str) -> dict:
        """Independent snapshot of table ``source`` as table ``name``."""
        return self.replace(name, self.table(source), origin={"source_table": source})

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows to table ``name`` (created on first use); returns rows written."""
        _check_name(name)
        obs = Observation(f"append_{name}_{new_run_id()}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("num_rows"))
        if self.exists(name):
            observed.write.insertInto(self.qualified(name))
        else:
            path = self._new_version_path(name)
            observed.write.parquet(path)
            self._point_to(name, path, self.spark.read.parquet(path).schema)
        return int(obs.get["num_rows"])

    # -- metadata ---------------------------------------------------------------
    def location(self, name: str) -> str:
        """The folder of the table's current version."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(name)}")
        return described.where(F.col("col_name") == "Location").first()["data_type"]

    def properties(self, name: str) -> DataFrame:
        """The table's properties as rows ``key, value``."""
        return self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}")

    def set_properties(self, name: str, properties: dict[str, str]) -> None:
        listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ({listed})")

    def _size_estimate(self, name: str) -> int:
        """The catalog's own size estimate in bytes (from file sizes, no scan)."""
        qualified = self.qualified(name)
        self.spark.sql(f"ANALYZE TABLE {qualified} COMPUTE STATISTICS NOSCAN")
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where(
            F.col("col_name") == "Statistics"
        ).collect()
        if not rows:
            return 0
        match = re.match(r"\s*(\d+)\s+bytes", rows[0]["data_type"])
        return int(match.group(1)) if match else 0

    def _log(self, meta: dict) -> None:
        row = self.spark.createDataFrame(
            [
                (
                    self.run_id,
                    meta["table_name"],
                    meta["database_name"],
                    meta["schema_name"],
                    meta["description"],
                    meta["num_rows"],
                    meta["column_count"],
                    meta["estimated_size"],
                    meta["path"],
                    {k: str(v) for k, v in meta["origin"].items()},
                    _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None),
                )
            ],
            LOG_SCHEMA,
        )
        # A folder for each entry, so that loads running side by side never share a commit.
        row.coalesce(1).write.parquet(f"{self.root}/{LOAD_LOG}/entries/{new_run_id()}")

    def load_log(self, own_loads: bool = False) -> DataFrame:
        """All recorded loads, or only those made through this store."""
        log = (
            self.spark.read.schema(LOG_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{self.root}/{LOAD_LOG}/entries")
        )
        return log.where(F.col("run_id") == self.run_id) if own_loads else log

    def profile_files(self, frames: dict[str, DataFrame]) -> DataFrame:
        """The same profile for frames read straight from files, without loading them.

        One scan per frame counts rows per file; the size is that of the files.
        """
        parts = []
        for name, df in frames.items():
            files = df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
                F.count(F.lit(1)).alias("rows")
            )
            parts.append(
                files.agg(
                    F.coalesce(F.sum("rows"), F.lit(0)).alias("num_rows"),
                    F.coalesce(F.sum("file_size"), F.lit(0)).alias("estimated_size"),
                ).select(
                    F.lit(name.lower()).alias("table_name"),
                    F.lit(self.spark.catalog.currentCatalog()).alias("database_name"),
                    F.lit(self.database).alias("schema_name"),
                    "num_rows",
                    F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                    "estimated_size",
                )
            )
        return reduce(DataFrame.unionByName, parts)

    def profile(self, names: list[str]) -> DataFrame:
        """Row count, column count and size estimate of each named table.

        Row counts come from one distributed aggregation per table, stacked into a
        single plan, so only the small result reaches the driver.
        """
        parts = []
        for name in names:
            df = self.table(name)
            parts.append(
                df.agg(F.count(F.lit(1)).alias("num_rows")).select(
                    F.lit(name.lower()).alias("table_name"),
                    F.lit(self.spark.catalog.currentCatalog()).alias("database_name"),
                    F.lit(self.database).alias("schema_name"),
                    F.col("num_rows").cast("bigint"),
                    F.lit(len(df.columns)).cast("bigint").alias("column_count"),
                    F.lit(self._size_estimate(name)).cast("bigint").alias("estimated_size"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
