"""Quality of clinical coding: missing primary diagnosis and procedure status in hospital episodes.

The coding columns changed name in 2020 (a ``_hes`` suffix). Episodes are
read once and each row takes the column of its own era, so eleven years and
two types come out of one scan and one aggregation instead of one query per
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import is_missing_code, nullable_flag, ratio
from cohortlens.operators.aggregates import strict_sum


def episode_coding_unified(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Admitted and outpatient episodes with diagnosis and procedure status under one name each."""
    new_era = F.col("year") >= cfg.coding_era_start
    return episodes.where(
        F.col("type").isin(*cfg.coded_types) & F.col("year").between(cfg.first_year, cfg.last_year)
    ).select(
        "epikey",
        "year",
        "type",
        F.when(new_era, F.col("diag_4_01_hes")).otherwise(F.col("diag_4_01")).alias("diag"),
        F.when(new_era, F.col("operstat_hes")).otherwise(F.col("operstat")).alias("operstat"),
    )


def expected_groups(spark, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every (year, type) the coding report must show, generated without a join."""
    return (
        spark.range(1)
        .select(F.explode(F.sequence(F.lit(cfg.first_year), F.lit(cfg.last_year))).alias("year"))
        .select(F.col("year").cast("int").alias("year"), F.explode(F.array(*[F.lit(t) for t in cfg.coded_types])).alias("type"))
    )


def coding_counts(unified: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows and misses per (year, type) present in the episodes."""
    return unified.groupBy("year", "type").agg(
        F.sum(is_missing_code("diag", (cfg.unknown_diagnosis,))).cast("long").alias("n_missing_diag"),
        F.sum(nullable_flag(F.col("operstat") == cfg.missing_procedure_status)).cast("long").alias("n_missing_op"),
        F.count(F.lit(1)).alias("n"),
    )


def coding_missingness(unified: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Missing-coding counts and rates for every expected (year, type), n = 0 where none arrived.

    The counts are at most one row per expected group, a bound fixed by the
    study years and types, so they are broadcast onto the grid.
    """
    counts = coding_counts(unified, cfg)
    grid = expected_groups(unified.sparkSession, cfg)
    return finish_missingness(grid.join(F.broadcast(counts), ["year", "type"], "left"))


def finish_missingness(df: DataFrame) -> DataFrame:
    """Final columns of the missing-coding table from grid rows joined to their counts (n = 0 where none)."""
    return df.select(
        "year",
        "type",
        "n_missing_diag",
        "n_missing_op",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        ratio("n_missing_diag", "n").alias("missing_rate_diag"),
        ratio("n_missing_op", "n").alias("missing_rate_op"),
    )


def coding_validity(missingness: DataFrame) -> DataFrame:
    """Share of valid codes per type pooled over years; one missing count makes the rate NULL."""
    pooled = missingness.groupBy("type").agg(
        strict_sum("n_missing_diag").alias("d"), strict_sum("n_missing_op").alias("p"), strict_sum("n").alias("n")
    )
    return pooled.select(
        "type",
        (F.lit(1.0) - ratio("d", "n")).alias("valid_rate_diag"),
        (F.lit(1.0) - ratio("p", "n")).alias("valid_rate_proc"),
    )


# Reference SQL (DuckDB over the raw tables).

UNIFIED_CTE = """
unified AS (
  SELECT epikey, year, type,
         CASE WHEN year >= 2020 THEN diag_4_01_hes ELSE diag_4_01 END AS diag,
         CASE WHEN year >= 2020 THEN operstat_hes ELSE operstat END AS operstat
  FROM hospital_episodes WHERE type IN ('apc', 'op') AND year BETWEEN 2011 AND 2021
)"""

MISSINGNESS_CTE = UNIFIED_CTE + """,
counts AS (
  SELECT year, type,
         CAST(sum(CASE WHEN diag IS NULL OR diag = 'R69X' THEN 1 ELSE 0 END) AS BIGINT) AS n_missing_diag,
         CAST(sum(CAST(operstat = 1 AS INTEGER)) AS BIGINT) AS n_missing_op,
         CAST(count(*) AS BIGINT) AS n
  FROM unified GROUP BY year, type
),
grid AS (SELECT CAST(y.year AS INTEGER) AS year, t.type FROM range(2011, 2022) y(year), (VALUES ('apc'), ('op')) t(type)),
miss AS (
  SELECT g.year, g.type, c.n_missing_diag, c.n_missing_op, CAST(coalesce(c.n, 0) AS BIGINT) AS n,
         c.n_missing_diag / nullif(c.n, 0) AS missing_rate_diag, c.n_missing_op / nullif(c.n, 0) AS missing_rate_op
  FROM grid g LEFT JOIN counts c ON g.year = c.year AND g.type = c.type
)"""

EPISODE_CODING_UNIFIED_SQL = f"WITH {UNIFIED_CTE} SELECT * FROM unified"
CODING_MISSINGNESS_SQL = f"WITH {MISSINGNESS_CTE} SELECT * FROM miss"
CODING_VALIDITY_SQL = f"""WITH {MISSINGNESS_CTE}
SELECT type,
       1 - CASE WHEN count(n_missing_diag) = count(*) THEN sum(n_missing_diag) END / nullif(sum(n), 0) AS valid_rate_diag,
       1 - CASE WHEN count(n_missing_op) = count(*) THEN sum(n_missing_op) END / nullif(sum(n), 0) AS valid_rate_proc
FROM miss GROUP BY type"""
