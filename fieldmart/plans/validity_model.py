"""Scoring observations by how likely they are to pass review.

A gradient-boosted tree classifier learns the validity flag from the other observation
columns: the lenient count, species, subdivision, entry technique and method, effort,
snow depth, half-days watched and month.  Rows whose flag does not read as true or false
are scored but not learned from, and observations whose id ends in 0 are held out for the
reported area under the ROC curve.  Training and scoring are distributed; the driver gets
only category names, bin limits, sums by tree node, and the metric.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import lenient_bool, lenient_int
from fieldmart.operators.boosted_trees import fit_boosted_trees
from fieldmart.plans.models import read_birds
from fieldmart.session import new_run_id, warehouse_root

CATEGORICAL = ["SPECIES_CODE", "SUBNATIONAL1_CODE", "ENTRY_TECHNIQUE", "DATA_ENTRY_METHOD"]
NUMERIC = [
    "count_value",
    "log_count",
    "count_unreadable",
    "EFFORT_HRS_ATLEAST",
    "SNOW_DEP_ATLEAST",
    "DAY1_AM",
    "DAY1_PM",
    "DAY2_AM",
    "DAY2_PM",
    "PLUS_CODE",
    "Month",
    "LATITUDE",
    "LONGITUDE",
]


@dataclass
class ValidityResult:
    scores: DataFrame
    held_out_auc: float | None
    model_path: str


def features(birds: DataFrame) -> DataFrame:
    """Model inputs derived from the combined checklist rows, plus label and hold-out flag."""
    count = lenient_int("HOW_MANY")
    flag = lenient_bool("VALID")
    return birds.select(
        "OBS_ID",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CATEGORICAL],
        F.coalesce(count.cast("double"), F.lit(-1.0)).alias("count_value"),
        F.log1p(F.greatest(F.coalesce(count.cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_count"),
        F.when(F.col("HOW_MANY").isNotNull() & count.isNull(), 1.0).otherwise(0.0).alias("count_unreadable"),
        *[
            F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
            for c in NUMERIC
            if c not in ("count_value", "log_count", "count_unreadable")
        ],
        F.when(flag, 1.0).when(~flag, 0.0).alias("label"),
        F.col("OBS_ID").endswith("0").alias("held_out"),
    )


def category_indexers() -> Pipeline:
    """Index each categorical column by frequency; unseen values get their own index."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
            for c in CATEGORICAL
        ]
    )


def fit_validity_model(train: DataFrame) -> PipelineModel:
    """Fit indexers, then the trees with as many bins as the largest category set.

    Every category has its own bin, and numbers get as many bins as the widest category
    column, so the bin count follows the data.
    """
    indexers = category_indexers().fit(train)
    # One more index than labels: unseen values are kept under their own index.
    sizes = {m.getOutputCol(): len(m.labelsArray[0]) + 1 for m in indexers.stages}
    trees = fit_boosted_trees(
        indexers.transform(train), "label", sizes, NUMERIC,
        n_trees=40, depth=5, step=0.1, n_bins=max(32, *sizes.values()),
    )
    return PipelineModel(stages=[*indexers.stages, trees])


def train_and_score(birds: DataFrame, model_root: str) -> ValidityResult:
    """Fit on labelled, not held-out rows; score every row; save the fitted pipeline."""
    data = features(birds).cache()
    train = data.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = fit_validity_model(train)
    path = f"{model_root.rstrip('/')}/validity_model/{new_run_id()}"
    model.write().save(path)
    scored = model.transform(data)
    held = scored.where(F.col("label").isNotNull() & F.col("held_out"))
    auc = None
    if held.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            labelCol="label", rawPredictionCol="probability", metricName="areaUnderROC"
        ).evaluate(held)
    scores = scored.select("OBS_ID", F.col("probability").alias("p_valid"))
    return ValidityResult(scores, auc, path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def run_observation_validity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = train_and_score(read_birds(spark, tables_dir), f"{warehouse_root(spark)}/models")
    print(f"observation validity model: held-out AUC {result.held_out_auc}, saved to {result.model_path}")
    return result.scores
