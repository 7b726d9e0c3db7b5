"""Boosted trees: splits, saving, and work that stays small per row."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fieldmart.operators.boosted_trees import Binning, fit_boosted_trees, level_sums


def test_trees_learn_categories_and_limits_together(spark):
    rows = spark.range(4000).select(
        (F.col("id") % 7).cast("double").alias("kind"),
        (F.col("id") % 101).cast("double").alias("size"),
    )
    rows = rows.withColumn("label", (F.col("kind").isin(1, 4, 6) == (F.col("size") > 40)).cast("double"))
    model = fit_boosted_trees(rows, "label", {"kind": 7}, ["size"], n_trees=4, depth=3, n_bins=101)
    path = f"{tempfile.mkdtemp(prefix='trees-', dir='/tmp')}/model"
    PipelineModel(stages=[model]).write().save(path)
    scored = PipelineModel.load(path).transform(rows)
    assert scored.where((F.col("probability") > 0.5) != (F.col("label") == 1)).count() == 0
    assert scored.count() == 4000


def test_shared_codes_give_the_sums_of_each_column():
    rng = np.random.default_rng(3)
    sizes = [3, 40, 5, 700, 2]
    binning = Binning([None] * len(sizes), sizes)
    columns = [rng.integers(0, size, 500) for size in sizes]
    label = rng.choice([-1.0, 1.0], 500)
    assert len(binning.widths) < len(sizes)
    (sums,) = level_sums([(binning.codes(columns), label, None)], binning, [])
    rows = np.concatenate([np.bincount(c, minlength=s) for c, s in zip(columns, sizes, strict=True)])
    total = np.concatenate([np.bincount(c, label, s) for c, s in zip(columns, sizes, strict=True)])
    assert np.array_equal(sums[0, 0], rows) and np.allclose(sums[1, 0], total)


def test_rows_are_stored_as_a_few_bytes_each():
    sizes = [400, 60, 6, 5, 400, 400, 3, 3, 3, 3, 2, 2]
    codes = Binning([None] * len(sizes), sizes).codes([np.zeros(1000)] * len(sizes))
    assert codes.nbytes <= 1000 * len(sizes)
