"""Nearest neighbours by several shifted Hilbert orderings.

Close vectors tend to lie close on a space-filling curve.  The vectors are rotated, and each
group of ``CURVE_AXES`` rotated axes gives one curve, with a grid shifted by a random part of
a cell; so the curves cut space in different places and together use every axis.  Each curve
is cut into windows of equal share.  A query looks at its own window and the two beside it on
every curve; what the curves find is merged, and the exact distance ranks it.

How much that finds depends on the data.  With vectors spread evenly over many dimensions the
nearest are hardly nearer than the rest, and only wide windows keep recall up; the defaults
reach about 0.95 there.  Clustered vectors allow many more, narrower windows.

The rotation's scale and the window bounds are fitted on about ``FITTED_ON`` vectors chosen by
a hash of their id.  All vectors are indexed.  Windows are dealt out in blocks of bounded size
on both sides, so a window that holds a large part of the data is shared by many tasks.

Defined cases: vectors that are NULL, empty, all zero, or hold a NULL or a number that is not
finite take no part, nor do those without an id or of another length than most; of several
rows with one id, the vector that sorts first counts; a query is not its own neighbour; ties
go to the smaller id; with fewer candidates than asked for, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldmart.llm.hilbert import hilbert_positions
from fieldmart.llm.storage import stored
from fieldmart.plans.inputs import read_input

CURVES = 8
CURVE_AXES = 8
GRID_BITS = 4
WINDOWS = 12
FITTED_ON = 10_000
SEED = 7
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that take part, one per id, in double precision."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    )
    sound = (
        vectors.select("vec_id", values.alias("embedding"))
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(finite & F.exists("embedding", lambda x: x != 0))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    return stored(sound.withColumn("axes", F.size("embedding")), "vectors")


class Curves:
    """The fitted curves: rotated axes with their grids, and the bounds of the windows."""

    def __init__(self, sample: np.ndarray, windows: int) -> None:
        random = np.random.default_rng(SEED)
        axes = sample.shape[1]
        used = min(CURVE_AXES, axes)
        self.parts = []
        for curve in range(CURVES):
            first = curve * used % axes
            if curve == 0 or first < used:
                rotation = np.linalg.qr(random.standard_normal((axes, axes)))[0]
            chosen = np.take(rotation, range(first, first + used), axis=1, mode="wrap")
            projected = sample @ chosen
            low = projected.min(axis=0)
            width = np.maximum(np.ptp(projected, axis=0), 1e-9) * 1.5
            shift = random.random(used) / 3
            part = (chosen, low, width, shift)
            along = np.sort(self._positions(sample, part))
            bounds = along[np.arange(1, windows) * len(along) // windows]
            self.parts.append((part, np.unique(bounds)))

    @staticmethod
    def _positions(vectors: np.ndarray, part: tuple) -> np.ndarray:
        chosen, low, width, shift = part
        cells = np.floor(((vectors @ chosen - low) / width + shift) * (1 << GRID_BITS))
        return hilbert_positions(np.clip(cells, 0, (1 << GRID_BITS) - 1), GRID_BITS)

    def windows(self, vectors: np.ndarray) -> np.ndarray:
        """The window of each vector on each curve."""
        return np.stack(
            [
                np.searchsorted(bounds, self._positions(vectors, part), side="right")
                for part, bounds in self.parts
            ],
            axis=1,
        )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _windows_of(curves: Curves) -> Column:
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def windows(vectors: pa.Array) -> pa.Array:
        found = curves.windows(_matrix(pa.chunked_array([vectors]))).astype(np.int32)
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return windows("embedding")


def _best_of_block(k: int):
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return FOUND.empty_table()
        ids, matrix = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"])
        found = []
        for query_id, query in zip(queries["vec_id"].to_pylist(), _matrix(queries["embedding"])):
            distance = np.sqrt(((matrix - query) ** 2).sum(axis=1))
            distance[ids == query_id] = np.inf
            nearest = np.lexsort((ids, distance))[:k]
            nearest = nearest[np.isfinite(distance[nearest])]
            found.append((np.full(len(nearest), query_id), ids[nearest], distance[nearest]))
        return pa.table([np.concatenate(c) for c in zip(*found)], schema=FOUND)

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, windows: int = WINDOWS) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``; the score is the Euclidean distance.
    """
    spark = vectors.sparkSession
    every = usable(vectors)
    lengths = every.groupBy("axes").agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "axes").head()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    every = every.where(F.col("axes") == common.axes)
    one_in = max(1, common.n // FITTED_ON)
    chosen = every.where(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0).select("embedding")
    sample = [r.embedding for r in chosen.collect()] or [every.head().embedding]
    # A window and the one after it hold more than k vectors, so small tables have few windows.
    curves = Curves(np.array(sample), max(1, min(windows, common.n // (2 * k))))

    indexed = stored(
        every.select("vec_id", "embedding", _windows_of(curves).alias("windows")), "vector-windows"
    )
    on_curves = indexed.select("vec_id", "embedding", F.posexplode("windows").alias("curve", "window"))
    beside = F.array(*[F.col("window") + F.lit(step) for step in (-1, 0, 1)])
    asked = on_curves.where(is_query).withColumn("window", F.explode(beside))

    # At most curves x windows rows: how many blocks each window needs on either side.
    place = ["curve", "window"]
    blocks = (
        on_curves.groupBy(place)
        .agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("vector_blocks"))
        .join(
            asked.groupBy(place).agg(
                F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")
            ),
            place,
        )
    )
    blocks = F.broadcast(stored(blocks, "window-blocks"))
    in_block = ["curve", "window", "vector_block", "query_block"]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its own side, for every block of the other side."""
        return (
            rows.join(blocks, place)
            .withColumn(f"{own}_block", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")))
            .withColumn(
                f"{other}_block",
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_blocks") - 1)),
            )
            # Aliased, as both sides come from one frame and must not share columns.
            .select(*[F.col(c).alias(c) for c in (*in_block, "vec_id", "embedding")])
        )

    found = (
        dealt(asked, "query", "vector")
        .groupBy(in_block)
        .cogroup(dealt(on_curves, "vector", "query").groupBy(in_block))
        .applyInArrow(_best_of_block(k), "query_id bigint, vec_id bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        found.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of ``embeddings``."""
    vectors = read_input(spark, tables_dir, "embeddings")
    return nearest(vectors, F.col("vec_id") % 100 == 0)
