"""Weights against a bias of the register link, which misses some groups more often than others.

Respondents alike in age band, sex and region have the same chance of being linked. Spark
counts them; the chances are then fitted to those few counts.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band
from cohortlens.operators.cohort import CORE_FLAGS, all_flags_set

TERMS = ("age_grp", "sex", "region")


def respondents(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Usual residents counted in the census and its mortality link, with the terms of the model and whether they are ``linked``."""
    return census.where(all_flags_set(*CORE_FLAGS)).select(
        "census_person_id", age_band("age_census", cfg.band_width, cfg.band_top).alias("age_grp"), F.col("sex_census").alias("sex"),
        F.col("region_code_census").alias("region"), F.coalesce(F.col("cen_pr_flag") == 1, F.lit(False)).alias("linked"),
    )


def link_counts(people: DataFrame) -> DataFrame:
    """Respondents ``n`` and those ``linked`` per age band, sex and region."""
    return people.groupBy(*TERMS).agg(F.count(F.lit(1)).alias("n"), F.count_if("linked").alias("linked"))


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solve a symmetric positive definite system by elimination."""
    n, rows = len(right), [[*line, b] for line, b in zip(matrix, right)]
    for i in range(n):
        for j in range(i + 1, n):
            factor = rows[j][i] / rows[i][i]
            for k in range(i, n + 1):
                rows[j][k] -= factor * rows[i][k]
    out = [0.0] * n
    for i in reversed(range(n)):
        out[i] = (rows[i][n] - sum(rows[i][k] * out[k] for k in range(i + 1, n))) / rows[i][i]
    return out


def fit_chances(cells: list[tuple[tuple, int, int]], steps: int = 200, tolerance: float = 1e-10) -> list[float]:
    """Each cell's chance of being linked under a logistic regression on its categories, without interactions.

    A cell is its categories, its people and the linked ones. Newton's method stops
    when, in every category, expected and actual links agree. Where a coefficient would
    grow for ever, as in a category with all linked, the chances near their limit.
    """
    categories = sorted({(i, str(c), c is None) for cell, _, _ in cells for i, c in enumerate(cell)})
    at = {c: i for i, c in enumerate(categories)}
    members = [[at[i, str(c), c is None] for i, c in enumerate(cell)] for cell, _, _ in cells]
    weights = [0.0] * len(categories)

    def chances(w: list[float]) -> list[float]:
        return [1 / (1 + math.exp(-max(-700.0, min(700.0, sum(w[i] for i in m))))) for m in members]

    def fit(w: list[float]) -> float:
        total = 0.0
        for (_, n, linked), m in zip(cells, members):
            x = sum(w[i] for i in m)
            total += linked * x - n * (max(x, 0.0) + math.log1p(math.exp(-abs(x))))
        return total

    for _ in range(steps):
        now = chances(weights)
        gap = [0.0] * len(weights)
        curve = [[0.0] * len(weights) for _ in weights]
        for (_, n, linked), m, p in zip(cells, members, now):
            for i in m:
                gap[i] += linked - n * p
                for j in m:
                    curve[i][j] += n * p * (1 - p)
        if max(map(abs, gap), default=0.0) <= tolerance * sum(n for _, n, _ in cells):
            break
        # One category of each term says nothing new; a trace of damping makes the system solvable.
        for i in range(len(weights)):
            curve[i][i] += 1e-9 * curve[i][i] + 1e-12
        move, reach, before = _solve(curve, gap), 1.0, fit(weights)
        while reach > 1e-6 and fit([w + reach * d for w, d in zip(weights, move)]) < before - 1e-9 * abs(before):
            reach /= 2
        weights = [w + reach * d for w, d in zip(weights, move)]
    return chances(weights)


def with_chances(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``counts`` with the fitted ``probability``; they have a row per age band, sex and region at most."""
    rows = counts.collect()
    cells = [(tuple(r[t] for t in TERMS), r.n, r.linked) for r in rows]
    fitted = [(*cell, n, linked, p) for (cell, n, linked), p in zip(cells, fit_chances(cells))]
    return spark.createDataFrame(fitted, "age_grp string, sex string, region string, n bigint, linked bigint, probability double")


def linkage_weights(people: DataFrame, chances: DataFrame) -> DataFrame:
    """Probability of being linked and weight, its inverse, of each linked respondent."""
    cells = chances.select(*(F.col(t).alias(f"of_{t}") for t in TERMS), "probability")
    same = F.lit(True)
    for t in TERMS:
        same &= F.col(t).eqNullSafe(F.col(f"of_{t}"))
    return people.where("linked").join(cells, same).select("census_person_id", "probability", (1 / F.col("probability")).alias("weight"))


def linked_by_category(chances: DataFrame) -> DataFrame:
    """Linked and unlinked respondents per category of each term."""
    each = F.array(*(F.struct(F.lit(t).alias("term"), F.col(t).alias("category")) for t in TERMS))
    return chances.select(F.inline(each), "n", "linked").groupBy("term", "category").agg(F.sum("linked").alias("linked"), F.sum(F.col("n") - F.col("linked")).alias("unlinked"))
