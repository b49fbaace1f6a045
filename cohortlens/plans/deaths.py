"""Coverage of deaths: the share of deaths in England found in the census cohort.

Death registrations are geocoded through the postcode directory, restricted
to England and the study window, and linked to the census on the death's
patient number. Everything downstream is a roll-up of one base cube of
cells (age x sex x year x month).

Linking pairs a death with every census row holding its number, so a
repeated census key counts the death again. Only counts leave the link, so
the census side is reduced to one row per number (its row count and the
number of those rows in the cohort) before the join: the result equals the
full product, without building it or skewing on repeated keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band, in_window, month_start, parse_compact_date, ratio, sex_label, strip_spaces
from cohortlens.operators.aggregates import count_where, flag_rate, lenient_sum, margins
from cohortlens.operators.cohort import in_death_cohort
from cohortlens.operators.linkage import attach_weights, key_weights

GEOCODED_COLUMNS = ["nhsno", "dod", "dodyr", "dodmt", "ageinyrs", "sex", "pcd", "ctry", "ru11ind", "rgn", "pcds", "pcd2", "linked_pcd"]


def deaths_in_window(deaths: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Registrations with a readable date of death in the study window, keys cleaned."""
    start, end = cfg.death_window_start, cfg.death_window_end
    # A valid yyyyMMdd text sorts like its date, so this text range is implied by
    # the date window below; it lets the Parquet scan skip row groups by statistics.
    text_window = (F.col("DOD") >= F.lit(start.strftime("%Y%m%d"))) & (F.col("DOD") < F.lit(end.strftime("%Y%m%d")))
    return (
        deaths.where(text_window)
        .select(
            F.col("NHSNO").alias("nhsno"),
            parse_compact_date("DOD").alias("dod"),
            "dodyr",
            "dodmt",
            "ageinyrs",
            "sex",
            strip_spaces("pcdr").alias("pcd"),
        )
        .where(in_window("dod", start, end))
    )


def directory_keys(postcodes: DataFrame) -> DataFrame:
    """The postcode directory keyed on its postcode with spaces removed (``dir_pcd``)."""
    return postcodes.select(strip_spaces("pcd").alias("dir_pcd"), "ctry", "ru11ind", "rgn", "pcds", "pcd2")


def deaths_geocoded(deaths: DataFrame, postcodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Deaths in the study window with the directory's geography and a matched-postcode flag."""
    d = deaths_in_window(deaths, cfg)
    p = directory_keys(postcodes)
    joined = d.join(p, d["pcd"] == p["dir_pcd"], "left")
    return joined.select(
        *GEOCODED_COLUMNS[:-1], F.when(F.col("ctry").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("linked_pcd")
    )


def postcode_linkage_rate(geocoded: DataFrame) -> DataFrame:
    """Per year of death: deaths, deaths whose postcode matched, and the match rate."""
    linked = count_where(F.col("linked_pcd") == 1)
    return flag_rate(geocoded, ["dodyr"], linked, F.count(F.lit(1)), ("linked", "n", "linkage_rate"), total_first=True)


def england_deaths_linked(geocoded: DataFrame, census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """English deaths with ``pairs`` (census rows paired, 1 if none) and ``in_census`` (NULL if none).

    ``pairs`` is how many rows the death contributes to the full join and
    ``in_census`` how many of those census rows are in the death cohort.
    """
    weights = key_weights(census, "nhsno_deaths", in_death_cohort())
    eng = geocoded.where(F.col("ctry") == cfg.england_code)
    return attach_weights(eng, "nhsno", weights).select(
        *GEOCODED_COLUMNS,
        F.coalesce(F.col("link_rows"), F.lit(1)).cast("long").alias("pairs"),
        F.col("link_flag").alias("in_census"),
    )


def _coverage_by(linked: DataFrame, keys: list[str], null_numerator_is_zero: bool = True) -> DataFrame:
    num = lenient_sum("in_census") if null_numerator_is_zero else F.sum("in_census").cast("long")
    total = F.sum("pairs").cast("long")
    return flag_rate(linked, keys, num, total, ("deaths_in_census", "deaths", "coverage"), total_first=True)


def death_coverage_cells(linked: DataFrame) -> DataFrame:
    """Base cube by age, sex, year and month; the numerator is NULL where no death matched."""
    cells = _coverage_by(linked, ["ageinyrs", "sex", "dodyr", "dodmt"], null_numerator_is_zero=False)
    return cells.withColumn("dodym", month_start("dodyr", "dodmt"))


def _rollup(cells: DataFrame, keys: list) -> DataFrame:
    total = F.sum("deaths").cast("long")
    return flag_rate(cells, keys, lenient_sum("deaths_in_census"), total, ("deaths_in_census", "deaths", "coverage"), total_first=True)


def death_coverage_overall(cells: DataFrame) -> DataFrame:
    """One row over all cells; both counts are 0 when there are no cells."""
    return cells.agg(
        lenient_sum("deaths").alias("deaths"), lenient_sum("deaths_in_census").alias("deaths_in_census")
    ).withColumn("coverage", ratio("deaths_in_census", "deaths"))


def death_coverage_by_year(cells: DataFrame) -> DataFrame:
    """Deaths and deaths found in the cohort per year of death, NULL numerators counted as 0."""
    return _rollup(cells, ["dodyr"])


def death_coverage_by_month(cells: DataFrame) -> DataFrame:
    """Monthly series: one row per year and month of death, with the first day of the month."""
    out = _rollup(cells, ["dodyr", "dodmt"]).withColumn("dodym", month_start("dodyr", "dodmt"))
    return out.select("dodym", "dodyr", "dodmt", "deaths", "deaths_in_census", "coverage")


def death_coverage_by_sex_year(cells: DataFrame) -> DataFrame:
    """Coverage per sex code and year of death, every sex code kept."""
    return _rollup(cells, ["sex", "dodyr"])


def with_age_group(df: DataFrame, age: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add ``age_grp``: the ten-year band of column ``age`` (``90+`` at the top, NULL for negative or NULL)."""
    return df.withColumn("age_grp", age_band(age, cfg.band_width, cfg.band_top))


def death_coverage_by_sex_year_band(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Coverage per sex code, year of death and age band."""
    return _rollup(with_age_group(cells, "ageinyrs", cfg), ["sex", "dodyr", "age_grp"])


def _two_sexes(cells: DataFrame, cfg: StudyConfig) -> DataFrame:
    return cells.where(F.col("sex") < cfg.sex_code_limit).withColumn("sex_label", sex_label("sex"))


def death_coverage_by_sex_band(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Coverage per sex label and age band over all years, for sex codes below the limit."""
    return _rollup(with_age_group(_two_sexes(cells, cfg), "ageinyrs", cfg), ["sex_label", "age_grp"])


def death_coverage_by_sex(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Coverage per sex label over all years and ages, for sex codes below the limit."""
    return _rollup(_two_sexes(cells, cfg), ["sex_label"])


def death_coverage_summary(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Overall, by sex, by year and by sex and band, stacked with ``All`` on each margin.

    One grouping-sets aggregation over the cells, and one for the overall row. The by-sex sets leave out
    sex codes of 3 or more and NULL sex: such rows get a NULL label and their
    group is dropped, which is safe because ``sex_label`` is only NULL for them.
    A NULL band or year is a real group; margins are told apart with
    ``grouping()``, never by NULL.
    """
    s = F.col("sex")
    label = F.when(s == 1, F.lit("Male")).when(s < cfg.sex_code_limit, F.lit("Female"))
    base = with_age_group(cells, "ageinyrs", cfg).select(
        label.alias("sex_label"), "age_grp", F.col("dodyr").cast("string").alias("year"), "deaths", "deaths_in_census"
    )
    sets = [[], ["sex_label"], ["year"], ["sex_label", "age_grp"]]
    out = margins(
        base,
        ["sex_label", "age_grp", "year"],
        sets,
        [lenient_sum("deaths").alias("deaths"), lenient_sum("deaths_in_census").alias("deaths_in_census")],
        cfg.margin_label,
        drop_null_groups_of=["sex_label"],
    )
    return out.withColumn("coverage", ratio("deaths_in_census", "deaths"))


def death_coverage_by_age_band_year(cells: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Coverage per year of death and age band, with ``All`` for each margin and for both."""
    base = with_age_group(cells, "ageinyrs", cfg).select(F.col("dodyr").cast("string").alias("year"), "age_grp", "deaths", "deaths_in_census")
    sums = [lenient_sum("deaths").alias("deaths"), lenient_sum("deaths_in_census").alias("deaths_in_census")]
    out = margins(base, ["year", "age_grp"], [["year", "age_grp"], ["year"], ["age_grp"], []], sums, cfg.margin_label)
    return out.withColumn("coverage", ratio("deaths_in_census", "deaths"))


def death_coverage_by_area(linked: DataFrame, area: str) -> DataFrame:
    """Coverage per value of a directory attribute (region, rural-urban class), NULL a group."""
    return _coverage_by(linked, [area])


def death_postcode_unmatched(geocoded: DataFrame) -> DataFrame:
    """Cleaned death postcodes that matched no directory entry, with their number of deaths."""
    return geocoded.where(F.col("linked_pcd") == 0).groupBy("pcd").agg(F.count(F.lit(1)).alias("n"))


def postcode_key_collisions(postcodes: DataFrame) -> DataFrame:
    """Directory postcodes that become equal once spaces are removed."""
    return (
        postcodes.where(F.col("pcd").isNotNull())
        .groupBy(strip_spaces("pcd").alias("pcd"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB over the raw tables), used by the tests.
# ---------------------------------------------------------------------------

GEOCODED_CTE = """
geo AS (
  SELECT d.nhsno, d.dod, d.dodyr, d.dodmt, d.ageinyrs, d.sex, d.pcd,
         p.ctry, p.ru11ind, p.rgn, p.pcds, p.pcd2,
         CASE WHEN p.ctry IS NOT NULL THEN 1 ELSE 0 END AS linked_pcd
  FROM (
    SELECT NHSNO AS nhsno,
           CASE WHEN regexp_full_match(DOD, '[0-9]{8}') THEN CAST(try_strptime(DOD, '%Y%m%d') AS DATE) END AS dod,
           dodyr, dodmt, ageinyrs, sex, replace(pcdr, ' ', '') AS pcd
    FROM death_registrations
  ) d
  LEFT JOIN (SELECT replace(pcd, ' ', '') AS pcd, ctry, ru11ind, rgn, pcds, pcd2 FROM postcode_directory) p
    ON d.pcd = p.pcd
  WHERE d.dod >= DATE '2011-03-27' AND d.dod < DATE '2021-12-31'
)"""

PAIRED_CTE = GEOCODED_CTE + """,
cen AS (
  SELECT nhsno_deaths AS nhsno,
         CASE WHEN uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 THEN 1 ELSE 0 END AS in_census
  FROM census_persons
),
paired AS (
  SELECT g.*, c.in_census FROM geo g LEFT JOIN cen c ON g.nhsno = c.nhsno WHERE g.ctry = 'E92000001'
)"""

CELLS_CTE = PAIRED_CTE + """,
cells AS (
  SELECT ageinyrs, sex, dodyr, dodmt, CAST(count(*) AS BIGINT) AS deaths,
         CAST(sum(in_census) AS BIGINT) AS deaths_in_census
  FROM paired GROUP BY ageinyrs, sex, dodyr, dodmt
),
banded AS (
  SELECT *, CASE WHEN ageinyrs < 0 THEN NULL WHEN ageinyrs >= 90 THEN '90+'
                 ELSE CAST(ageinyrs // 10 * 10 AS VARCHAR) || '-' || CAST(ageinyrs // 10 * 10 + 9 AS VARCHAR) END AS age_grp,
            CASE WHEN sex = 1 THEN 'Male' WHEN sex < 3 THEN 'Female' END AS sex_label
  FROM cells
)"""

DEATHS_GEOCODED_SQL = f"WITH {GEOCODED_CTE} SELECT * FROM geo"

POSTCODE_LINKAGE_RATE_SQL = f"""WITH {GEOCODED_CTE}
SELECT dodyr, CAST(count(*) AS BIGINT) AS n, CAST(count_if(linked_pcd = 1) AS BIGINT) AS linked,
       count_if(linked_pcd = 1) / count(*) AS linkage_rate
FROM geo GROUP BY dodyr"""

DEATH_COVERAGE_CELLS_SQL = f"""WITH {CELLS_CTE}
SELECT ageinyrs, sex, dodyr, dodmt, deaths, deaths_in_census, deaths_in_census / deaths AS coverage,
       CASE WHEN dodmt BETWEEN 1 AND 12 AND dodyr BETWEEN 1 AND 9999 THEN make_date(dodyr, dodmt, 1) END AS dodym
FROM cells"""


def _rollup_sql(keys: str, source: str = "cells", where: str = "") -> str:
    sel = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""WITH {CELLS_CTE}
SELECT {sel}CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       CAST(coalesce(sum(deaths_in_census), 0) AS BIGINT) AS deaths_in_census,
       coalesce(sum(deaths_in_census), 0) / nullif(coalesce(sum(deaths), 0), 0) AS coverage
FROM {source} {where} {grp}"""


DEATH_COVERAGE_OVERALL_SQL = _rollup_sql("")
DEATH_COVERAGE_BY_YEAR_SQL = _rollup_sql("dodyr")
DEATH_COVERAGE_BY_SEX_YEAR_SQL = _rollup_sql("sex, dodyr")
DEATH_COVERAGE_BY_SEX_YEAR_BAND_SQL = _rollup_sql("sex, dodyr, age_grp", "banded")
DEATH_COVERAGE_BY_SEX_BAND_SQL = _rollup_sql("sex_label, age_grp", "banded", "WHERE sex < 3")
DEATH_COVERAGE_BY_SEX_SQL = _rollup_sql("sex_label", "banded", "WHERE sex < 3")

DEATH_COVERAGE_BY_MONTH_SQL = f"""WITH {CELLS_CTE}
SELECT CASE WHEN dodmt BETWEEN 1 AND 12 AND dodyr BETWEEN 1 AND 9999 THEN make_date(dodyr, dodmt, 1) END AS dodym, dodyr, dodmt,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(coalesce(sum(deaths_in_census), 0) AS BIGINT) AS deaths_in_census,
       coalesce(sum(deaths_in_census), 0) / sum(deaths) AS coverage
FROM cells GROUP BY dodyr, dodmt"""

DEATH_COVERAGE_SUMMARY_SQL = f"""WITH {CELLS_CTE},
parts AS (
  SELECT 'All' AS sex_label, 'All' AS age_grp, 'All' AS year, deaths, deaths_in_census FROM banded
  UNION ALL SELECT sex_label, 'All', 'All', deaths, deaths_in_census FROM banded WHERE sex < 3
  UNION ALL SELECT 'All', 'All', CAST(dodyr AS VARCHAR), deaths, deaths_in_census FROM banded
  UNION ALL SELECT sex_label, age_grp, 'All', deaths, deaths_in_census FROM banded WHERE sex < 3
)
SELECT sex_label, age_grp, year, CAST(sum(deaths) AS BIGINT) AS deaths,
       CAST(coalesce(sum(deaths_in_census), 0) AS BIGINT) AS deaths_in_census,
       coalesce(sum(deaths_in_census), 0) / sum(deaths) AS coverage
FROM parts GROUP BY sex_label, age_grp, year"""


def _area_sql(area: str) -> str:
    return f"""WITH {PAIRED_CTE}
SELECT {area}, CAST(count(*) AS BIGINT) AS deaths, CAST(coalesce(sum(in_census), 0) AS BIGINT) AS deaths_in_census,
       coalesce(sum(in_census), 0) / count(*) AS coverage
FROM paired GROUP BY {area}"""


DEATH_COVERAGE_BY_REGION_SQL = _area_sql("rgn")
DEATH_COVERAGE_BY_RURALITY_SQL = _area_sql("ru11ind")

DEATH_POSTCODE_UNMATCHED_SQL = f"""WITH {GEOCODED_CTE}
SELECT pcd, CAST(count(*) AS BIGINT) AS n FROM geo WHERE linked_pcd = 0 GROUP BY pcd"""

POSTCODE_KEY_COLLISIONS_SQL = """
SELECT replace(pcd, ' ', '') AS pcd, CAST(count(*) AS BIGINT) AS n
FROM postcode_directory WHERE pcd IS NOT NULL
GROUP BY replace(pcd, ' ', '') HAVING count(*) >= 2"""
