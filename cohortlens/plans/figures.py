"""Data behind the report charts, as one long table of plotted points.

Each chart of the cohort profile becomes rows ``figure, x, series, pct,
label``: x and series as text, pct as a percentage and label as pct rounded
to one decimal (ties to even). Charts are data here; drawing them is left
to whatever reads the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band, month_start, percentage, round_half_even, sex_label
from cohortlens.operators.aggregates import lenient_sum, strict_sum


def _point(figure: int, x: Column, series: Column, shown: Column | None = None, part: Column | None = None) -> Column:
    """The point of a chart to which a row adds; rows of different ``part`` make points of their own."""
    return F.struct(
        F.lit(figure).alias("figure"), x.cast("string").alias("x"), series.cast("string").alias("series"),
        (F.lit("") if part is None else F.coalesce(part.cast("string"), F.lit("none"))).alias("part"),
        (F.lit(True) if shown is None else shown).alias("shown"),
    )


def _plotted(df: DataFrame, points: list[Column], found: Column, total: Column) -> DataFrame:
    """Every chart's points in one aggregation: each row is repeated for the charts that show it."""
    keys = ["figure", "x", "series"]
    summed = df.select("*", F.inline(F.array(*points))).where("shown").groupBy(*keys, "part").agg(found.alias("found"), total.alias("total"))
    return summed.select(*keys, percentage("found", "total").alias("pct")).withColumn("label", round_half_even("pct", 1))


def death_figures(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Figures 1-3 from the death coverage cells: by sex and band, by month (partial first month left out), by year."""
    all_, sex, year, month = F.lit(cfg.margin_label), F.col("sex"), F.col("dodyr"), F.col("dodmt")
    first = cfg.death_window_start
    full_month = ~F.coalesce((year == first.year) & (month == first.month), F.lit(False))
    points = [
        _point(1, age_band("ageinyrs", cfg.band_width, cfg.band_top), sex_label(sex), sex < cfg.sex_code_limit),
        # Months without a first day of their own still are points of their own.
        _point(2, F.date_format(month_start(year, month), "yyyy-MM-dd"), all_, full_month, F.struct(year, month)),
        _point(3, year, all_),
    ]
    return _plotted(cells, points, lenient_sum("deaths_in_census"), F.sum("deaths"))


def population_figures(compared: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Figures 4-7 from England's cohort beside its estimates: by year, by band over time (no youngest band), and for the first year."""
    all_, year, sex = F.lit(cfg.margin_label), F.col("year"), F.col("sex")
    band = age_band("age", cfg.band_width, cfg.band_top)
    first = year == cfg.first_year
    points = [
        _point(4, year, all_),
        _point(5, year, all_),
        _point(5, year, band, band != f"0-{cfg.band_width - 1}"),
        _point(6, all_, all_, first),
        _point(6, band, all_, first),
        _point(7, all_, sex_label(sex), first, sex),
        _point(7, band, sex_label(sex), first, sex),
    ]
    return _plotted(compared.where(F.col("country") == "England"), points, F.sum("census"), strict_sum("population"))


def figure_series(death_parts: DataFrame, population_parts: DataFrame) -> DataFrame:
    """All chart points: the death figures followed by the population figures."""
    return death_parts.unionByName(population_parts)


# Reference SQL (DuckDB over the raw tables), built from the death and
# population statements.

def _figure_series_sql() -> str:
    from cohortlens.plans.deaths import CELLS_CTE
    from cohortlens.plans.population import MIDYEAR_CTE, _PCT

    death = """
sexband AS (SELECT sex_label, age_grp, coalesce(sum(deaths_in_census), 0) / sum(deaths) AS c FROM banded WHERE sex < 3 GROUP BY sex_label, age_grp),
months AS (SELECT dodyr, dodmt, CASE WHEN dodmt BETWEEN 1 AND 12 AND dodyr BETWEEN 1 AND 9999 THEN make_date(dodyr, dodmt, 1) END AS dodym,
                  coalesce(sum(deaths_in_census), 0) / sum(deaths) AS c FROM cells GROUP BY dodyr, dodmt),
years AS (SELECT dodyr, coalesce(sum(deaths_in_census), 0) / sum(deaths) AS c FROM cells GROUP BY dodyr)"""
    pop = f"""
pyear AS (SELECT year, {_PCT} AS c FROM eng GROUP BY year),
pband AS (SELECT year, age_grp, {_PCT} AS c FROM eng GROUP BY year, age_grp UNION ALL SELECT year, 'All', c FROM pyear),
pbandsex AS (
  SELECT year, age_grp, CASE WHEN sex = 1 THEN 'Male' WHEN sex IS NOT NULL THEN 'Female' END AS sex_label, {_PCT} AS c
  FROM eng GROUP BY year, age_grp, sex
  UNION ALL
  SELECT year, 'All', CASE WHEN sex = 1 THEN 'Male' WHEN sex IS NOT NULL THEN 'Female' END, {_PCT} FROM eng GROUP BY year, sex
),
points AS (
  SELECT 1 AS figure, age_grp AS x, sex_label AS series, c * 100 AS pct FROM sexband
  UNION ALL SELECT 2, strftime(dodym, '%Y-%m-%d'), 'All', c * 100 FROM months WHERE NOT coalesce(dodyr = 2011 AND dodmt = 3, false)
  UNION ALL SELECT 3, CAST(dodyr AS VARCHAR), 'All', c * 100 FROM years
  UNION ALL SELECT 4, CAST(year AS VARCHAR), 'All', c FROM pyear
  UNION ALL SELECT 5, CAST(year AS VARCHAR), age_grp, c FROM pband WHERE age_grp IS NOT NULL AND age_grp <> '0-9'
  UNION ALL SELECT 6, age_grp, 'All', c FROM pband WHERE year = 2011
  UNION ALL SELECT 7, age_grp, sex_label, c FROM pbandsex WHERE year = 2011
)"""
    return f"""WITH {CELLS_CTE}, {death}, {MIDYEAR_CTE.strip()}, {pop}
SELECT CAST(figure AS INTEGER) AS figure, x, series, CAST(pct AS DOUBLE) AS pct, round_even(pct, 1) AS label FROM points"""


FIGURE_SERIES_SQL = _figure_series_sql()
