"""The population index against the whole model solved at once, on made-up checklists."""

from __future__ import annotations

import random

import numpy as np

from fieldmart.plans.population_index import species_season_index


def solve_whole_model(n: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Season levels, by Newton steps over all sites and seasons together."""
    sites, seasons = n.shape
    design = np.array([np.concatenate([[1.0], np.eye(sites)[i], np.eye(seasons)[t]])
                       for i in range(sites) for t in range(seasons)])
    levels, prior = np.zeros(1 + sites + seasons), np.append(0.0, np.ones(sites + seasons))
    for _ in range(200):
        rate = n.ravel() * np.exp(design @ levels)
        slope = design.T @ (y.ravel() - rate) - prior * levels
        step = np.linalg.solve((design * rate[:, None]).T @ design + np.diag(prior), slope)
        levels += step / max(1.0, np.abs(step).max())
    return levels[1 + sites:]


def test_index_solves_the_model(spark):
    chance, rows = random.Random(5), []
    n, y = np.zeros((12, 4)), np.zeros((12, 4))
    for site in range(12):
        for season in range(4):
            for visit in range(chance.choice([0, 1, 3, 40])):
                checklist = f"C{site}-{season}-{visit}"
                seen = site == 0 or chance.random() < 0.2 + 0.15 * season
                n[site, season] += 1
                y[site, season] += seen
                rows.append((f"L{site}", f"PFW_202{season}", checklist, "jay" if seen else "owl", "1"))
                rows.append((f"L{site}", f"PFW_202{season}", checklist, "jay", "0"))  # not valid
    birds = spark.createDataFrame(
        rows + rows[:9], "LOC_ID string, PROJ_PERIOD_ID string, SUB_ID string, SPECIES_CODE string, VALID string")
    found = {r.proj_period_id: r for r in species_season_index(birds).where("species_code = 'jay'").collect()}
    ever = y.sum(axis=1) > 0
    n, y = n[ever], y[ever]
    taken = [t for t in range(4) if n[:, t].sum() > 0]
    levels = solve_whole_model(n, y)
    assert sorted(found) == [f"PFW_202{t}" for t in taken]
    for t in taken:
        row = found[f"PFW_202{t}"]
        assert (row.n_checklists, row.n_reporting) == (n[:, t].sum(), y[:, t].sum())
        assert np.isclose(row["index"], 100 * np.exp(levels[t] - levels[taken[0]]), rtol=1e-7)


def test_no_valid_rows_give_no_index(spark):
    birds = spark.createDataFrame(
        [("L", "PFW_2020", "C", "jay", None)],
        "LOC_ID string, PROJ_PERIOD_ID string, SUB_ID string, SPECIES_CODE string, VALID string")
    assert species_season_index(birds).collect() == []
