"""Gradient-boosted trees for a yes-or-no label, learned from histograms.

Training rows are kept as bin numbers in compact blocks.  For every level of a tree, each
partition sums the residuals of its rows by node and bin, and the sums of all partitions
decide the splits.  Their size depends on the columns' bins, not on the number of rows.
Columns with few bins share one code, so that one histogram serves them all.

The first tree fits the labels, taken as -1 and 1; each later one fits the residuals of the
logistic loss and counts ``step`` times.  Category columns hold whole numbers from 0 and are
split into any two sets; other columns are split at a limit.  NaN counts as the largest value.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARED_CODES = 1024
BLOCK_ROWS = 1 << 16


class Binning:
    """Bin numbers of every column, packed into codes.

    ``limits`` has each column's upper bin limits, or None for categories; ``sizes`` has
    the number of bins.
    """

    def __init__(self, limits: list[list[float] | None], sizes: list[int]):
        self.limits, self.sizes = limits, sizes
        self.widths: list[int] = []
        self.places: dict[int, tuple[int, int]] = {}
        for column in sorted(range(len(sizes)), key=lambda c: -sizes[c]):
            size = sizes[column]
            code = next((k for k, w in enumerate(self.widths) if w * size <= SHARED_CODES), len(self.widths))
            if code == len(self.widths):
                self.widths.append(1)
            self.places[column] = (code, self.widths[code])
            self.widths[code] *= size

    def codes(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """One row of codes for each group of columns."""
        packed = None
        for column, values in enumerate(columns):
            if packed is None:
                packed = np.zeros((len(self.widths), len(values)), np.min_scalar_type(max(self.widths) - 1))
            code, stride = self.places[column]
            limits = self.limits[column]
            bins = values.astype(np.int64) if limits is None else np.searchsorted(limits, values)
            packed[code] += (bins * stride).astype(packed.dtype)
        return packed

    def bins(self, column: int) -> np.ndarray:
        """The column's bin for every value of the code that holds it."""
        code, stride = self.places[column]
        return np.arange(self.widths[code]) // stride % self.sizes[column]

    def by_column(self, sums: list[np.ndarray]) -> np.ndarray:
        """Sums by (measure, node, code) as sums by (measure, node, bin), column after column."""
        out = []
        for column, size in enumerate(self.sizes):
            code, stride = self.places[column]
            parts = sums[code].reshape(*sums[code].shape[:2], -1, size, stride)
            out.append(parts.sum(axis=(2, 4)))
        return np.concatenate(out, axis=2)


class Level:
    """The splits of one tree level: a column for each node, and its bins that go right."""

    def __init__(self, binning: Binning, splits: list[tuple[int, list[int]]]):
        self.codes = np.array([binning.places[column][0] for column, _ in splits])
        self.right = np.zeros((len(splits), max(binning.widths)), np.uint8)
        for node, (column, right) in enumerate(splits):
            bins = binning.bins(column)
            self.right[node, : len(bins)] = np.isin(bins, right)


def leaf_of(codes: np.ndarray, levels: list[Level]) -> np.ndarray:
    """The node that each row reaches after the given levels."""
    rows = np.arange(codes.shape[1])
    node = np.zeros(codes.shape[1], np.int64)
    for level in levels:
        if len(level.codes) == 1:
            node = level.right[0].take(codes[level.codes[0]]).astype(np.int64)
            continue
        code = codes.ravel().take((level.codes * len(rows)).take(node) + rows)
        node = 2 * node + level.right.ravel().take(node * level.right.shape[1] + code)
    return node


def residuals(label: np.ndarray, margin: np.ndarray | None) -> np.ndarray:
    """What the next tree fits: the labels at first, then the logistic loss's residuals."""
    return label if margin is None else 4 * label / (1 + np.exp(2 * label * margin))


def level_sums(blocks: Iterable[tuple], binning: Binning, levels: list[Level]) -> Iterator[np.ndarray]:
    """Rows and residuals of one partition by node and bin."""
    nodes = 2 ** len(levels)
    sums = [np.zeros((2, nodes * width)) for width in binning.widths]
    for codes, label, margin in blocks:
        node, fitted = leaf_of(codes, levels), residuals(label, margin).astype(np.float64)
        for code, width in enumerate(binning.widths):
            key = node * width + codes[code]
            sums[code][0] += np.bincount(key, minlength=nodes * width)
            sums[code][1] += np.bincount(key, fitted, minlength=nodes * width)
    yield binning.by_column([s.reshape(2, nodes, -1) for s in sums])


def best_splits(sums: np.ndarray, binning: Binning) -> tuple[list[tuple[int, list[int]]], np.ndarray]:
    """Each node's split that lowers the squared error most, and the means of its two sides.

    A node that no split improves sends all its rows left.
    """
    first = sums[:, :, : binning.sizes[0]].sum(axis=2)
    mean = first[1] / np.maximum(first[0], 1)
    best = first[1] * mean * (1 + 1e-9) + 1e-9
    splits: list[tuple[int, list[int]]] = [(0, []) for _ in mean]
    means = np.stack([mean, mean], axis=1)
    start = 0
    for column, size in enumerate(binning.sizes):
        rows, total = sums[:, :, start : start + size]
        start += size
        if size == 1:
            continue
        order = np.broadcast_to(np.arange(size), rows.shape)
        if binning.limits[column] is None:
            order = np.where(rows > 0, total / np.maximum(rows, 1), mean[:, None]).argsort(axis=1, kind="stable")
        left_rows = np.take_along_axis(rows, order, 1).cumsum(axis=1)
        left = np.take_along_axis(total, order, 1).cumsum(axis=1)
        right_rows, right = left_rows[:, -1:] - left_rows, left[:, -1:] - left
        gain = left**2 / np.maximum(left_rows, 1) + right**2 / np.maximum(right_rows, 1)
        gain[(left_rows == 0) | (right_rows == 0)] = -1
        at = gain.argmax(axis=1)
        for node in np.flatnonzero(gain[np.arange(len(at)), at] > best):
            cut = at[node]
            best[node] = gain[node, cut]
            splits[node] = (column, order[node, cut + 1 :].tolist())
            means[node] = left[node, cut] / left_rows[node, cut], right[node, cut] / right_rows[node, cut]
    return splits, means.ravel()


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``probability``, how likely the label is 1, from the input columns."""

    fitted = Param(Params._dummy(), "fitted", "columns, bins and trees as JSON", TypeConverters.toString)

    def __init__(self, fitted: dict | None = None):
        super().__init__()
        if fitted is not None:
            self._set(fitted=json.dumps(fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fitted = json.loads(self.getOrDefault(self.fitted))
        binning = Binning(fitted["limits"], fitted["sizes"])
        trees = [([Level(binning, s) for s in t["levels"]], np.array(t["leaves"])) for t in fitted["trees"]]

        @F.pandas_udf("double")
        def probability(columns: pd.DataFrame) -> pd.Series:
            codes = binning.codes(columns[c].to_numpy() for c in columns)
            margin = sum(leaves.take(leaf_of(codes, levels)) for levels, leaves in trees)
            return pd.Series(1 / (1 + np.exp(-2 * margin)))

        return dataset.withColumn("probability", probability(F.struct(*fitted["columns"])))


def coded_blocks(train: DataFrame, columns: list[str], label: str, binning: Binning) -> RDD:
    """The training rows as blocks of (codes, labels as -1 and 1, margin), spread evenly."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            sign = (2 * batch[label].to_numpy() - 1).astype(np.int8)
            held.append((binning.codes(batch[c].to_numpy() for c in columns), sign))
            if sum(len(s) for _, s in held) >= BLOCK_ROWS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        codes, signs = (np.concatenate(x, axis=-1) for x in zip(*held, strict=True))
        return pd.DataFrame({"codes": [codes.tobytes()], "signs": [signs.tobytes()]})

    kind = np.min_scalar_type(max(binning.widths) - 1)

    def unpacked(row) -> tuple:
        signs = np.frombuffer(row.signs, np.int8)
        return np.frombuffer(row.codes, kind).reshape(-1, len(signs)), signs.astype(np.float32), None

    blocks = train.select(*columns, label).mapInPandas(encode, "codes binary, signs binary")
    partitions = max(train.rdd.getNumPartitions(), train.sparkSession.sparkContext.defaultParallelism)
    return blocks.repartition(partitions).rdd.map(unpacked)


def column_limits(train: DataFrame, columns: list[str], n_bins: int) -> list[list[float]]:
    """Upper bin limits at the columns' quantiles over all rows."""
    shares = [k / n_bins for k in range(n_bins + 1)]
    found = train.approxQuantile(columns, shares, 0.25 / n_bins)
    return [sorted(set(values))[:-1] for values in found]


def fit_boosted_trees(
    train: DataFrame,
    label: str,
    categories: dict[str, int],
    numbers: list[str],
    n_trees: int = 40,
    depth: int = 5,
    step: float = 0.1,
    n_bins: int = 32,
) -> BoostedTreesModel:
    """Fit trees on all rows; ``categories`` gives each category column's number of values."""
    columns = [*categories, *numbers]
    limits = column_limits(train, numbers, n_bins)
    binning = Binning([None] * len(categories) + limits, [*categories.values(), *(len(x) + 1 for x in limits)])
    trees, used = [], None
    blocks = coded_blocks(train, columns, label, binning).persist(StorageLevel.MEMORY_AND_DISK)
    for tree in range(n_trees):
        levels: list[Level] = []
        splits = []
        for _ in range(depth):
            found, means = best_splits(summed(blocks, binning, levels), binning)
            if used is not None:  # the new blocks are stored now
                used.unpersist()
                used = None
            splits.append(found)
            levels.append(Level(binning, found))
        leaves = means * (step if tree else 1.0)
        trees.append({"levels": splits, "leaves": leaves.tolist()})
        if tree + 1 < n_trees:
            used, blocks = blocks, with_tree(blocks, levels, leaves).persist(StorageLevel.MEMORY_AND_DISK)
    blocks.unpersist()
    return BoostedTreesModel({"columns": columns, "limits": binning.limits, "sizes": binning.sizes, "trees": trees})


def summed(blocks: RDD, binning: Binning, levels: list[Level]) -> np.ndarray:
    return blocks.mapPartitions(lambda part: level_sums(part, binning, levels)).treeReduce(np.add)


def with_tree(blocks: RDD, levels: list[Level], leaves: np.ndarray) -> RDD:
    """The blocks with the tree's leaf values added to each row's margin."""
    # Broadcast, so that tasks stay small however many trees the blocks have been through.
    tree = blocks.context.broadcast((levels, leaves.astype(np.float32)))

    def grown(block: tuple) -> tuple:
        codes, label, margin = block
        levels, values = tree.value
        added = values.take(leaf_of(codes, levels))
        return codes, label, added if margin is None else margin + added

    return blocks.map(grown)
