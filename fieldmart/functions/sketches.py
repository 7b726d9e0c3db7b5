"""Sketch-based aggregate expressions for approximate answers over large inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the number of HyperLogLog buckets: 2^14 buckets give about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """HyperLogLog estimate of the distinct non-null values of ``col``.

    The sketch is one binary buffer per group that merges map-side; sketches built with
    ``hll_sketch_agg`` can also be stored and combined later with ``hll_union_agg``.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("bigint")
