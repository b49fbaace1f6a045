"""Single building blocks of the analyses, each applied on its own to the cohort tables.

A pipeline is easiest to debug one step at a time: each function here runs
one operator over whole input tables, in the place the analyses use it,
and returns its rows (``name(spark, tables_dir) -> DataFrame``). Steps that
coincide with a whole analysis live in :mod:`cohortlens.jobs`.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import (
    anchor_date,
    days_between,
    is_missing_code,
    month_start,
    nullable_flag,
    parse_compact_date,
    parse_iso_date,
    parse_iso_date_prefix,
    strip_spaces,
)
from cohortlens.operators.cohort import alive_years, population_cohort
from cohortlens.plans import coding, deaths, hospital, population
from cohortlens.plans.cohort import members_with_linkage
from cohortlens.session import run_folder
from cohortlens.sources.sinks import write_csv
from cohortlens.sources.tables import DEATHS_SCHEMA, ESTIMATES_SCHEMA, CohortTables, read_csv_table

CFG: StudyConfig = DEFAULT


def _t(spark, tables_dir) -> CohortTables:
    return tables_dir if isinstance(tables_dir, CohortTables) else CohortTables(spark, tables_dir)


def _geo(spark, tables_dir):
    t = _t(spark, tables_dir)
    return deaths.deaths_geocoded(t.deaths(), t.postcodes(), CFG)


def _scratch(spark, name: str) -> str:
    return run_folder(spark, os.path.join("steps", name, uuid.uuid4().hex))


def table_scan(spark, tables_dir):
    """The census table read with its declared schema."""
    return _t(spark, tables_dir).census()


def table_family_scan(spark, tables_dir):
    """The hospital table family: number and birth date of every studied episode, tagged by year and type."""
    e = _t(spark, tables_dir).episodes()
    return e.where(hospital.in_table_family(CFG)).select("newnhsno_hes", "dob_hes", "year", "type")


def csv_scan(spark, tables_dir):
    """Population estimates written as headed CSV (``NA`` for NULL) and read back with the declared schema."""
    path = write_csv(_t(spark, tables_dir).estimates(), os.path.join(_scratch(spark, "csv_scan"), "estimates"))
    return read_csv_table(spark, path, ESTIMATES_SCHEMA)


def csv_sink(spark, tables_dir):
    """Death registrations written as a headed CSV result file, returned as read back."""
    path = write_csv(_t(spark, tables_dir).deaths(), os.path.join(_scratch(spark, "csv_sink"), "deaths"))
    return read_csv_table(spark, path, DEATHS_SCHEMA)


def project_rename(spark, tables_dir):
    """Death registrations with the columns the death analysis keeps, under its names."""
    d = _t(spark, tables_dir).deaths()
    return d.select(F.col("NHSNO").alias("nhsno"), F.col("DOD").alias("dod"), "dodyr", "dodmt", "ageinyrs", "sex", F.col("pcdr").alias("pcd"))


def derive_columns(spark, tables_dir):
    """Death registrations with derived columns: parsed date of death, cleaned postcode and month.

    The parsed date is ``death_date``: Spark matches column names without
    regard to case, so ``dod`` would replace the ``DOD`` text.
    """
    d = _t(spark, tables_dir).deaths()
    return d.withColumns(
        {"death_date": parse_compact_date("DOD"), "pcd": strip_spaces("pcdr"), "dodym": month_start("dodyr", "dodmt")}
    )


def filter_rows(spark, tables_dir):
    """Census rows meeting all four inclusion criteria (a NULL flag fails)."""
    return population_cohort(_t(spark, tables_dir).census(), CFG)


def date_window(spark, tables_dir):
    """Registrations whose date of death is readable and in the study window, keys cleaned."""
    return deaths.deaths_in_window(_t(spark, tables_dir).deaths(), CFG)


def drop_null_keys(spark, tables_dir):
    """Studied hospital episodes that carry a patient number."""
    e = _t(spark, tables_dir).episodes()
    return e.where(hospital.in_table_family(CFG) & F.col("newnhsno_hes").isNotNull())


def alive_at(spark, tables_dir):
    """One row per population-cohort member and mid-year they are alive at."""
    m = population_cohort(_t(spark, tables_dir).census(), CFG)
    return m.select("census_person_id", "dod", F.explode(alive_years(F.col("dod"), CFG)).alias("year"))


def exclude_partial_period(spark, tables_dir):
    """Monthly death coverage without the partial first month of the study window."""
    by_month = deaths.death_coverage_by_month(
        deaths.death_coverage_cells(deaths.england_deaths_linked(_geo(spark, tables_dir), _t(spark, tables_dir).census(), CFG))
    )
    first = CFG.death_window_start
    partial = F.coalesce((F.col("dodyr") == first.year) & (F.col("dodmt") == first.month), F.lit(False))
    return by_month.where(~partial)


def link_events(spark, tables_dir):
    """English deaths with how many census rows they pair with and how many of those are in the cohort."""
    return deaths.england_deaths_linked(_geo(spark, tables_dir), _t(spark, tables_dir).census(), CFG)


def missing_code_flag(spark, tables_dir):
    """Admitted and outpatient episodes flagged for a missing diagnosis and a missing procedure status."""
    u = coding.episode_coding_unified(_t(spark, tables_dir).episodes(), CFG)
    return u.withColumns(
        {
            "missing_diag": is_missing_code("diag", (CFG.unknown_diagnosis,)),
            "missing_op": nullable_flag(F.col("operstat") == CFG.missing_procedure_status),
        }
    )


def distinct_rows(spark, tables_dir):
    """Hospital episodes with exact duplicate rows removed."""
    return _t(spark, tables_dir).episodes().distinct()


def sort_rows(spark, tables_dir):
    """Mid-year cohort counts sorted by year, country, sex and age, NULLs last."""
    t = _t(spark, tables_dir)
    mid = population.midyear_population(members_with_linkage(t.census(), t.linkage(), [], cfg=CFG), CFG)
    return mid.orderBy(*[F.col(c).asc_nulls_last() for c in ("year", "country", "sex", "age")])


def preview_rows(spark, tables_dir, n: int = 100):
    """The first 100 patient-year-age rows in a fixed order (a preview; the limit is the point)."""
    pya = hospital.patient_year_age_from_episodes(_t(spark, tables_dir).episodes(), CFG)
    order = [F.col(c).asc_nulls_last() for c in ("year", "type", "newnhsno_hes")]
    return pya.orderBy(*order).limit(n)


def union_ragged(spark, tables_dir):
    """Deaths known to either source stacked by name: registrations and the census file's linked deaths.

    Columns only one source has are NULL in the other's rows.
    """
    t = _t(spark, tables_dir)
    regs = t.deaths().select(
        F.lit("registration").alias("source"), F.col("NHSNO").alias("nhsno"), parse_compact_date("DOD").alias("dod"), "pcdr"
    )
    cens = t.census().where(F.col("nhsno_deaths").isNotNull()).select(
        F.lit("census").alias("source"),
        F.col("nhsno_deaths").alias("nhsno"),
        parse_iso_date("dod_deaths").alias("dod"),
        "census_person_id",
    )
    return regs.unionByName(cens, allowMissingColumns=True)


def normalise_key(spark, tables_dir):
    """Death postcodes as written beside their key with every space removed."""
    return _t(spark, tables_dir).deaths().select("pcdr", strip_spaces("pcdr").alias("pcd"))


def parse_dates(spark, tables_dir):
    """Death and registration dates of every registration, as text and as dates (NULL when unreadable).

    The dates are ``death_date`` and ``registration_date``: a table can't be
    saved with columns whose names differ only by case.
    """
    d = _t(spark, tables_dir).deaths()
    return d.select("NHSNO", "DOD", parse_compact_date("DOD").alias("death_date"), "DOR", parse_compact_date("DOR").alias("registration_date"))


def anchor_date_step(spark, tables_dir):
    """Studied hospital episodes with the end of their financial year and the birth date it is measured from."""
    e = _t(spark, tables_dir).episodes().where(hospital.in_table_family(CFG))
    anchor = anchor_date("year", CFG.age_anchor_month, CFG.age_anchor_day, year_offset=1)
    dob = parse_iso_date_prefix("dob_hes")
    return e.select("epikey", "year", "type", "dob_hes", anchor.alias("year_end"), dob.alias("dob"), days_between(anchor, dob).alias("age"))


def age_in_days(spark, tables_dir):
    """Distinct hospital contacts with the age in days at the end of the financial year (not saved)."""
    return hospital.hospital_contacts(_t(spark, tables_dir).episodes(), CFG)


# Reference SQL (DuckDB over the raw tables).

TABLE_SCAN_SQL = "SELECT * FROM census_persons"

TABLE_FAMILY_SCAN_SQL = """
SELECT newnhsno_hes, dob_hes, year, type FROM hospital_episodes
WHERE year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020))"""

CSV_SCAN_SQL = "SELECT * FROM population_estimates"

CSV_SINK_SQL = "SELECT * FROM death_registrations"

PROJECT_RENAME_SQL = "SELECT NHSNO AS nhsno, DOD AS dod, dodyr, dodmt, ageinyrs, sex, pcdr AS pcd FROM death_registrations"

FILTER_ROWS_SQL = """
SELECT census_person_id, age_census AS age, sex_census AS sex,
       CASE WHEN regexp_full_match(dob_census, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dob_census, '%Y-%m-%d') AS DATE) END AS dob,
       CASE WHEN regexp_full_match(dod_deaths, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dod_deaths, '%Y-%m-%d') AS DATE) END AS dod,
       dodyr_deaths AS dodyr,
       CASE WHEN region_code_census = 'W92000004' THEN 'Wales' WHEN region_code_census IS NOT NULL THEN 'England' END AS country,
       region_code_census, final_nhs_number
FROM census_persons
WHERE uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 AND cen_pr_flag = 1"""

DROP_NULL_KEYS_SQL = """
SELECT * FROM hospital_episodes
WHERE newnhsno_hes IS NOT NULL AND year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020))"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM hospital_episodes"

NORMALISE_KEY_SQL = "SELECT pcdr, replace(pcdr, ' ', '') AS pcd FROM death_registrations"

PARSE_DATES_SQL = """
SELECT NHSNO, DOD,
       CASE WHEN regexp_full_match(DOD, '[0-9]{8}') THEN CAST(try_strptime(DOD, '%Y%m%d') AS DATE) END AS death_date,
       DOR,
       CASE WHEN regexp_full_match(DOR, '[0-9]{8}') THEN CAST(try_strptime(DOR, '%Y%m%d') AS DATE) END AS registration_date
FROM death_registrations"""

ALIVE_AT_SQL = f"""
WITH m AS ({FILTER_ROWS_SQL})
SELECT census_person_id, dod, CAST(y.year AS INTEGER) AS year
FROM m, range(2011, 2022) y(year) WHERE dod IS NULL OR dod > make_date(y.year, 6, 30)"""

MISSING_CODE_FLAG_SQL = """
SELECT epikey, year, type, diag, operstat,
       CASE WHEN diag IS NULL OR diag = 'R69X' THEN 1 ELSE 0 END AS missing_diag,
       CAST(operstat = 1 AS INTEGER) AS missing_op
FROM (
  SELECT epikey, year, type,
         CASE WHEN year >= 2020 THEN diag_4_01_hes ELSE diag_4_01 END AS diag,
         CASE WHEN year >= 2020 THEN operstat_hes ELSE operstat END AS operstat
  FROM hospital_episodes WHERE type IN ('apc', 'op') AND year BETWEEN 2011 AND 2021
)"""

UNION_RAGGED_SQL = """
SELECT 'registration' AS source, NHSNO AS nhsno,
       CASE WHEN regexp_full_match(DOD, '[0-9]{8}') THEN CAST(try_strptime(DOD, '%Y%m%d') AS DATE) END AS dod,
       pcdr, CAST(NULL AS VARCHAR) AS census_person_id
FROM death_registrations
UNION ALL
SELECT 'census', nhsno_deaths,
       CASE WHEN regexp_full_match(dod_deaths, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dod_deaths, '%Y-%m-%d') AS DATE) END,
       NULL, census_person_id
FROM census_persons WHERE nhsno_deaths IS NOT NULL"""

ANCHOR_DATE_STEP_SQL = """
SELECT epikey, year, type, dob_hes, make_date(year + 1, 3, 31) AS year_end, dob,
       CAST(date_diff('day', dob, make_date(year + 1, 3, 31)) AS INTEGER) AS age
FROM (
  SELECT *, CASE WHEN regexp_full_match(substr(dob_hes, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(substr(dob_hes, 1, 10), '%Y-%m-%d') AS DATE) END AS dob
  FROM hospital_episodes
  WHERE year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020))
)"""

_DOD = "CASE WHEN regexp_full_match(DOD, '[0-9]{8}') THEN CAST(try_strptime(DOD, '%Y%m%d') AS DATE) END"

DERIVE_COLUMNS_SQL = f"""
SELECT *, {_DOD} AS death_date, replace(pcdr, ' ', '') AS pcd,
       CASE WHEN dodmt BETWEEN 1 AND 12 AND dodyr BETWEEN 1 AND 9999 THEN make_date(dodyr, dodmt, 1) END AS dodym
FROM death_registrations"""

DATE_WINDOW_SQL = f"""
SELECT NHSNO AS nhsno, {_DOD} AS dod, dodyr, dodmt, ageinyrs, sex, replace(pcdr, ' ', '') AS pcd
FROM death_registrations WHERE {_DOD} >= DATE '2011-03-27' AND {_DOD} < DATE '2021-12-31'"""

PREVIEW_ROWS_SQL = f"""WITH {hospital.CONTACTS_CTE}
SELECT * FROM pya ORDER BY year, type, newnhsno_hes NULLS LAST LIMIT 100"""

LINK_EVENTS_SQL = f"""WITH {deaths.GEOCODED_CTE},
cen AS (
  SELECT nhsno_deaths AS k, count(*) AS c,
         sum(CASE WHEN uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 THEN 1 ELSE 0 END) AS f
  FROM census_persons WHERE nhsno_deaths IS NOT NULL GROUP BY nhsno_deaths
)
SELECT g.*, CAST(coalesce(c.c, 1) AS BIGINT) AS pairs, CAST(c.f AS BIGINT) AS in_census
FROM geo g LEFT JOIN cen c ON g.nhsno = c.k WHERE g.ctry = 'E92000001'"""

EXCLUDE_PARTIAL_PERIOD_SQL = deaths.DEATH_COVERAGE_BY_MONTH_SQL.replace(
    "FROM cells GROUP BY dodyr, dodmt", "FROM cells WHERE NOT coalesce(dodyr = 2011 AND dodmt = 3, false) GROUP BY dodyr, dodmt"
)
