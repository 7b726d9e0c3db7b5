"""Top-k and top-n-per-group operators.

``top_k`` is ``orderBy(...).limit(k)``, which Spark plans as ``TakeOrderedAndProject``:
each partition keeps its own k best rows and only those reach the final merge, so no
full sort or shuffle of the input happens.  ``top_n_per_group`` numbers rows with
``row_number`` and filters; Spark plans the filter as ``WindowGroupLimit`` on both sides
of the shuffle, so each partition forwards at most n rows per group and a hot group
cannot flood one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows of ``df`` under ``order`` (all rows if fewer)."""
    if k < 0:
        raise ValueError("k must be non-negative")
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows numbered 1..n within each group of ``keys`` under ``order``.

    Ties get different numbers, so each group has at most n rows.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
