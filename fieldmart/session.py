"""Session-level settings that jobs read instead of hard-coding paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and stream state, as named by the cluster.

    The folder comes from the session (``spark.checkpoint.dir`` or the folder already
    given to ``SparkContext.setCheckpointDir``).  Jobs never invent a machine-local
    folder: on a cluster every executor must see the same path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which the table store writes table versions."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """A fresh identifier for one run, used to name folders that the run creates."""
    return uuid.uuid4().hex[:16]
