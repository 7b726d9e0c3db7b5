"""The survey's population index: is a species becoming more or less common?

Raw totals follow who took part.  The index comes from a Poisson model of the checklists that report a
species: each site has its own level and each season its own, so a season is compared at equal sites and
equal effort.  Levels are drawn towards zero by a normal prior, which keeps rarely seen species finite.

Sites are many and seasons few.  A site's level follows from the seasons' levels by one equation of its own,
so only the seasons' levels are searched for, by Newton's method: in every step, each partition adds up what
its sites contribute to a matrix as wide as the survey has seasons, for all species at once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmart.functions.cleaning import is_truthy
from fieldmart.operators.graph import checkpointed
from fieldmart.plans import models

# The task functions call each other; shipped by value, they need no installed package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRECISION = 1e-9


def site_levels(expected: np.ndarray, reported: np.ndarray) -> np.ndarray:
    """The level ``a`` of each site, solving ``reported - expected * exp(a) = a``."""
    # From the right of the solution, Newton steps only approach it.
    level = np.maximum(0.0, np.log(reported / expected))
    while True:
        rate = expected * np.exp(level)
        step = (reported - rate - level) / (rate + 1)
        level += step
        if np.abs(step).max() < 1e-13 * (1 + np.abs(level).max()):
            return level


def add_up_sites(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per species of a partition: expected reports by season, and how they bend with the seasons' levels."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for species, sites in batch.groupby("species_code"):
            levels = np.array(sites["levels"].iloc[0])
            rates = np.stack(sites["checklists"].to_numpy()) * np.exp(levels[0] + levels[1:])
            own = site_levels(rates.sum(axis=1), sites["reported"].to_numpy(dtype=float))
            expected = rates * np.exp(own)[:, None]
            total = expected.sum(axis=1)
            reach = np.column_stack([total, expected])
            copies = sites["sites"].to_numpy(dtype=float)
            bend = (reach * (copies / (total + 1))[:, None]).T @ reach
            both = np.vstack([copies @ reach, bend])
            sums[species] = sums.get(species, 0.0) + both
    yield pd.DataFrame({"species_code": list(sums), "sums": [s.ravel() for s in sums.values()]})


def improve_levels(parts: pd.DataFrame) -> pd.DataFrame:
    """One Newton step for one species from the sums of all partitions."""
    first = parts.iloc[0]
    levels, reporting = np.array(first["levels"]), np.array(first["reporting"], dtype=float)
    width = len(levels)
    expected, bend = np.split(np.sum(np.stack(parts["sums"].to_numpy()), axis=0).reshape(width + 1, width), [1])
    expected = expected[0]
    slope = np.append(reporting.sum(), reporting) - expected - np.append(0.0, levels[1:])
    curve = np.diag(expected + np.append(0.0, np.ones(width - 1)))
    curve[0, 1:] = curve[1:, 0] = expected[1:]
    step = np.linalg.solve(curve - bend, slope)
    # Rates are exponentials of the levels, so long steps could overshoot.
    longest = np.abs(step).max()
    levels = levels + step / max(1.0, longest)
    return pd.DataFrame({"species_code": [first["species_code"]], "levels": [levels], "reporting": [first["reporting"]],
                         "longest": [longest]})


def species_season_index(birds: DataFrame) -> DataFrame:
    """Per species and season: checklists at its sites, those reporting it, and the index (first season: 100).

    A species' sites are those that ever reported it, with all their seasons.  Invalid rows are left out.
    """
    valid = birds.where(is_truthy("VALID")).select("LOC_ID", "PROJ_PERIOD_ID", "SUB_ID", "SPECIES_CODE").distinct()
    efforts = checkpointed(valid.groupBy("LOC_ID", "PROJ_PERIOD_ID").agg(F.count_distinct("SUB_ID").alias("n")))
    # One survey season a year.
    seasons = sorted(r[0] for r in efforts.select("PROJ_PERIOD_ID").distinct().collect())

    def by_season(counts: str) -> Column:
        """Counts in the order of ``seasons``, 0 where there are none."""
        known = F.map_from_entries(F.collect_list(F.struct("PROJ_PERIOD_ID", counts)))
        return F.transform(F.lit(seasons), lambda s: F.coalesce(F.try_element_at(known, s), F.lit(0)).cast("bigint"))

    reports = checkpointed(
        valid.groupBy("SPECIES_CODE", "LOC_ID", "PROJ_PERIOD_ID").agg(F.count("*").alias("y"))
        .withColumnRenamed("SPECIES_CODE", "species_code")
    )
    sites = efforts.groupBy(F.col("LOC_ID").alias("_site")).agg(by_season("n").alias("checklists"))
    # Sites with the same effort and number of reports have the same level, so they are worked out once.
    alike = checkpointed(
        reports.groupBy("species_code", "LOC_ID").agg(F.sum("y").alias("reported"))
        .join(sites, F.col("LOC_ID") == F.col("_site"))
        .groupBy("species_code", "checklists", "reported")
        .agg(F.count("*").alias("sites"))
    )
    start = F.array_repeat(F.lit(0.0), len(seasons) + 1)
    state = (
        reports.groupBy("species_code", "PROJ_PERIOD_ID").agg(F.sum("y").alias("y"))
        .groupBy("species_code").agg(by_season("y").alias("reporting"))
        .select("species_code", start.alias("levels"), "reporting")
    )
    longest = 1.0
    while longest is not None and longest > PRECISION:
        sums = alike.join(state.select("species_code", "levels"), "species_code").mapInPandas(
            add_up_sites, "species_code string, sums array<double>"
        )
        state = checkpointed(
            sums.join(state.select("species_code", "levels", "reporting"), "species_code")
            .groupBy("species_code")
            .applyInPandas(
                improve_levels,
                "species_code string, levels array<double>, reporting array<bigint>, longest double",
            )
        )
        longest = state.agg(F.max("longest")).first()[0]

    taken = (
        alike.select("species_code", "sites", F.posexplode("checklists").alias("season", "n"))
        .where("n > 0")
        .groupBy("species_code", "season")
        .agg(F.sum(F.col("sites") * F.col("n")).alias("n_checklists"))
    )
    first = taken.groupBy("species_code").agg(F.min("season").alias("first"))
    level = F.col("levels")[F.col("season") + 1] - F.col("levels")[F.col("first") + 1]
    return taken.join(first, "species_code").join(state, "species_code").select(
        "species_code",
        F.lit(seasons)[F.col("season")].alias("proj_period_id"),
        "n_checklists",
        F.col("reporting")[F.col("season")].alias("n_reporting"),
        (100 * F.exp(level)).alias("index"),
    )


def run_species_season_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return species_season_index(models.read_birds(spark, tables_dir))
