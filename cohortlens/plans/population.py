"""Coverage of the population: cohort members alive at each mid-year against estimates.

The snapshots are computed in one pass: each member is expanded to the
mid-years they are alive at (a generated array, no join with a table of
dates), aged at each, and counted with partial aggregation, so the census is
scanned once however many years are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band, capped, days_between, percentage, sex_label, whole_years
from cohortlens.operators.aggregates import margins, strict_sum
from cohortlens.operators.cohort import alive_years
from cohortlens.plans.cohort import LINKED_COHORT_CTE

ESTIMATE_KEYS = ["age", "sex", "year", "country"]


def midyear_population(cohort: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Members alive on each mid-year day, counted by age at that day, sex and country.

    ``cohort`` is the linked cohort (one count per row) or members carrying a
    ``rows`` weight from :func:`cohortlens.plans.cohort.members_with_linkage`.
    """
    rows = ["rows"] if "rows" in cohort.columns else []
    alive = cohort.select("dob", "sex", "country", *rows, F.explode(alive_years(F.col("dod"), cfg)).alias("year"))
    midyear = F.make_date(F.col("year"), F.lit(cfg.midyear_month), F.lit(cfg.midyear_day))
    aged = alive.withColumn("age", whole_years(days_between(midyear, "dob"), cfg.days_per_year))
    weight = F.sum("rows").cast("long") if "rows" in cohort.columns else F.count(F.lit(1))
    return aged.groupBy("age", "sex", "country", "year").agg(weight.alias("n")).select("age", "sex", "country", "n", "year")


def cohort_size_by_year(midyear: DataFrame) -> DataFrame:
    """Total members alive at each mid-year."""
    return midyear.groupBy("year").agg(F.sum("n").cast("long").alias("n"))


def _cohort_groups(midyear: DataFrame, cfg: StudyConfig) -> DataFrame:
    return (
        midyear.where(F.col("year") < cfg.estimates_before_year)
        .select(
            F.col("sex").try_cast("int").alias("sex"),
            "year",
            "country",
            capped("age", cfg.age_cap).alias("age"),
            "n",
        )
        .groupBy("sex", "year", "country", "age")
        .agg(F.sum("n").cast("long").alias("census"))
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"est_{k}"])
        cond = c if cond is None else cond & c
    return cond


def population_vs_estimates(midyear: DataFrame, estimates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort counts per age (top-coded), sex, year and country beside the matching estimate.

    The estimates are joined from the cohort side, NULL matching NULL, so an
    estimate cell with no cohort group is not reported and a repeated cell
    repeats the group.
    """
    groups = _cohort_groups(midyear, cfg)
    est = estimates.select(
        F.col("age").cast("long").alias("est_age"),
        F.col("sex").alias("est_sex"),
        F.col("year").alias("est_year"),
        F.col("country").alias("est_country"),
        "population",
    )
    joined = groups.join(est, _null_safe_on(groups, est, ESTIMATE_KEYS), "left")
    return joined.select("sex", "year", "country", "age", "census", "population")


def population_join_audit(midyear: DataFrame, estimates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Rows before and after the estimates join and joined rows lacking a figure, in one row.

    Estimates are first reduced to one row per cell with its row count and
    its number of NULL figures, so the audit never builds the joined rows.
    """
    groups = _cohort_groups(midyear, cfg)
    cells = estimates.groupBy(
        F.col("age").cast("long").alias("est_age"),
        F.col("sex").alias("est_sex"),
        F.col("year").alias("est_year"),
        F.col("country").alias("est_country"),
    ).agg(F.count(F.lit(1)).alias("cell_rows"), F.count_if(F.col("population").isNull()).alias("cell_nulls"))
    joined = groups.join(cells, _null_safe_on(groups, cells, ESTIMATE_KEYS), "left")
    return joined.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(F.coalesce("cell_rows", F.lit(1))), F.lit(0)).cast("long").alias("rows_after"),
        F.coalesce(F.sum(F.coalesce("cell_nulls", F.lit(1))), F.lit(0)).cast("long").alias("n_unmatched"),
    )


def _england(pve: DataFrame) -> DataFrame:
    return pve.where(F.col("country") == "England")


def _coverage(df: DataFrame) -> DataFrame:
    return df.withColumn("coverage", percentage("census", "population"))


def population_coverage_by_sex(pve: DataFrame) -> DataFrame:
    """England: cohort, estimate (strict sum) and percentage per year and sex."""
    out = _england(pve).groupBy("year", "sex").agg(
        F.sum("census").cast("long").alias("census"), strict_sum("population").alias("population")
    )
    return _coverage(out.withColumn("sex_label", sex_label("sex"))).select(
        "year", "sex", "sex_label", "census", "population", "coverage"
    )


def population_coverage_by_year(pve: DataFrame) -> DataFrame:
    """England: cohort, estimate (strict sum) and percentage per year."""
    out = _england(pve).groupBy("year").agg(
        F.sum("census").cast("long").alias("census"), strict_sum("population").alias("population")
    )
    return _coverage(out)


def population_coverage_by_country_year(pve: DataFrame) -> DataFrame:
    """Cohort, estimate (strict sum) and percentage per year and country."""
    return _coverage(pve.groupBy("year", "country").agg(F.sum("census").cast("long").alias("census"), strict_sum("population").alias("population")))


def _band_margins(pve: DataFrame, dims: list[str], sets: list[list[str]], cfg: StudyConfig) -> DataFrame:
    base = _england(pve).withColumn("age_grp", age_band("age", cfg.band_width, cfg.band_top))
    sums = [F.sum("census").cast("long").alias("census"), strict_sum("population").alias("population")]
    return margins(base, dims, sets, sums, cfg.margin_label)


def population_coverage_by_band_sex(pve: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """By year, band and sex, plus each year and sex as band ``All``, in one grouping-sets pass."""
    out = _band_margins(pve, ["year", "age_grp", "sex"], [["year", "age_grp", "sex"], ["year", "sex"]], cfg)
    return _coverage(out.withColumn("sex_label", sex_label("sex"))).select(
        "year", "age_grp", "sex", "sex_label", "census", "population", "coverage"
    )


def population_coverage_by_band(pve: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """By year and band, plus each year as band ``All``, in one grouping-sets pass."""
    return _coverage(_band_margins(pve, ["year", "age_grp"], [["year", "age_grp"], ["year"]], cfg))


def population_estimates_check(estimates: DataFrame) -> DataFrame:
    """Estimate cells that repeat or lack a figure."""
    return (
        estimates.groupBy(*ESTIMATE_KEYS)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("population").isNull()).alias("n_null"))
        .where((F.col("n_rows") >= 2) | (F.col("n_null") > 0))
    )


# Reference SQL (DuckDB over the raw tables). The snapshot years are written
# out as a join with a range, the plain statement of "alive at each mid-year".

MIDYEAR_CTE = LINKED_COHORT_CTE + """,
mid AS (
  SELECT CAST(floor(date_diff('day', dob, make_date(y.year, 6, 30)) / 365) AS BIGINT) AS age,
         sex, country, CAST(y.year AS INTEGER) AS year
  FROM lc, range(2011, 2022) y(year)
  WHERE dod IS NULL OR dod > make_date(y.year, 6, 30)
),
midyear AS (SELECT age, sex, country, CAST(count(*) AS BIGINT) AS n, year FROM mid GROUP BY age, sex, country, year),
groups AS (
  SELECT TRY_CAST(sex AS INTEGER) AS sex, year, country, CASE WHEN age > 90 THEN 90 ELSE age END AS age, n
  FROM midyear WHERE year < 2021
),
cohort_groups AS (SELECT sex, year, country, age, CAST(sum(n) AS BIGINT) AS census FROM groups GROUP BY sex, year, country, age),
pve AS (
  SELECT g.sex, g.year, g.country, g.age, g.census, e.population
  FROM cohort_groups g LEFT JOIN population_estimates e
    ON g.age IS NOT DISTINCT FROM e.age AND g.sex IS NOT DISTINCT FROM e.sex
   AND g.year IS NOT DISTINCT FROM e.year AND g.country IS NOT DISTINCT FROM e.country
),
eng AS (
  SELECT *, CASE WHEN age < 0 THEN NULL WHEN age >= 90 THEN '90+'
                 ELSE CAST(age // 10 * 10 AS VARCHAR) || '-' || CAST(age // 10 * 10 + 9 AS VARCHAR) END AS age_grp
  FROM pve WHERE country = 'England'
)"""

MIDYEAR_POPULATION_SQL = f"WITH {MIDYEAR_CTE} SELECT * FROM midyear"

COHORT_SIZE_BY_YEAR_SQL = f"WITH {MIDYEAR_CTE} SELECT year, CAST(sum(n) AS BIGINT) AS n FROM midyear GROUP BY year"

POPULATION_VS_ESTIMATES_SQL = f"WITH {MIDYEAR_CTE} SELECT * FROM pve"

POPULATION_JOIN_AUDIT_SQL = f"""WITH {MIDYEAR_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM cohort_groups) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM pve) AS rows_after,
       (SELECT CAST(count(*) AS BIGINT) FROM pve WHERE population IS NULL) AS n_unmatched"""

_STRICT = "CAST(CASE WHEN count(population) = count(*) THEN sum(population) END AS BIGINT)"
_PCT = f"CAST(sum(census) AS DOUBLE) / nullif({_STRICT}, 0) * 100"

POPULATION_COVERAGE_BY_SEX_SQL = f"""WITH {MIDYEAR_CTE}
SELECT year, sex, CASE WHEN sex = 1 THEN 'Male' WHEN sex IS NOT NULL THEN 'Female' END AS sex_label,
       CAST(sum(census) AS BIGINT) AS census, {_STRICT} AS population, {_PCT} AS coverage
FROM eng GROUP BY year, sex"""

POPULATION_COVERAGE_BY_YEAR_SQL = f"""WITH {MIDYEAR_CTE}
SELECT year, CAST(sum(census) AS BIGINT) AS census, {_STRICT} AS population, {_PCT} AS coverage
FROM eng GROUP BY year"""

POPULATION_COVERAGE_BY_BAND_SEX_SQL = f"""WITH {MIDYEAR_CTE}
SELECT year, age_grp, sex, CASE WHEN sex = 1 THEN 'Male' WHEN sex IS NOT NULL THEN 'Female' END AS sex_label,
       CAST(sum(census) AS BIGINT) AS census, {_STRICT} AS population, {_PCT} AS coverage
FROM eng GROUP BY year, age_grp, sex
UNION ALL
SELECT year, 'All', sex, CASE WHEN sex = 1 THEN 'Male' WHEN sex IS NOT NULL THEN 'Female' END,
       CAST(sum(census) AS BIGINT), {_STRICT}, {_PCT}
FROM eng GROUP BY year, sex"""

POPULATION_COVERAGE_BY_BAND_SQL = f"""WITH {MIDYEAR_CTE}
SELECT year, age_grp, CAST(sum(census) AS BIGINT) AS census, {_STRICT} AS population, {_PCT} AS coverage
FROM eng GROUP BY year, age_grp
UNION ALL
SELECT year, 'All', CAST(sum(census) AS BIGINT), {_STRICT}, {_PCT} FROM eng GROUP BY year"""

POPULATION_ESTIMATES_CHECK_SQL = """
SELECT age, sex, year, country, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if(population IS NULL) AS BIGINT) AS n_null
FROM population_estimates GROUP BY age, sex, year, country
HAVING count(*) >= 2 OR count_if(population IS NULL) > 0"""
