"""Data-quality checks on the inputs: repeated keys, duplicate rows, sentinels and bad dates.

Each check names the rows that would silently distort a coverage figure:
repeated join keys multiply counts, unreadable dates drop rows, and
placeholder birth dates distort ages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import anchor_date, days_between, parse_compact_date, parse_iso_date_prefix, ratio
from cohortlens.operators.aggregates import count_where, repeated_values
from cohortlens.operators.linkage import attach_weights, key_weights

CENSUS_KEYS = ["census_person_id", "nhsno_deaths", "final_nhs_number"]


def census_duplicate_keys(census: DataFrame) -> DataFrame:
    """Values of the census link keys held by two or more rows."""
    return repeated_values(census, CENSUS_KEYS)


def death_duplicate_registrations(deaths: DataFrame) -> DataFrame:
    """Patient numbers registered dead more than once, with their number of distinct death dates."""
    return (
        deaths.where(F.col("NHSNO").isNotNull())
        .groupBy(F.col("NHSNO").alias("nhsno"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("DOD").alias("n_dod"))
        .where(F.col("n_rows") >= 2)
    )


def death_date_parse_failures(deaths: DataFrame) -> DataFrame:
    """Registrations whose date of death is missing or not a real ``yyyyMMdd`` date, unchanged."""
    return deaths.where(parse_compact_date("DOD").isNull())


def linkage_duplicate_persons(linkage: DataFrame, census: DataFrame) -> DataFrame:
    """Persons with two or more linkage rows, and whether they are in the census."""
    dups = (
        linkage.groupBy("census_person_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )
    known = census.where(F.col("census_person_id").isNotNull()).groupBy(
        F.col("census_person_id").alias("known_id")
    ).agg(F.lit(1).alias("known"))
    joined = dups.join(known, dups["census_person_id"] == known["known_id"], "left")
    return joined.select("census_person_id", "n", F.coalesce("known", F.lit(0)).alias("in_census"))


def episode_duplicate_rate(episodes: DataFrame, row_key: str | None = "epikey") -> DataFrame:
    """Exact duplicate episode rows per year and type (NULL equal to NULL).

    Episodes sharing an episode key are whole-row copies, so distinct rows
    are distinct keys and only ``(year, type, key)`` is shuffled rather than
    whole rows. With ``row_key=None`` every column is compared instead, for
    data that carries no such key.
    """
    cols = [row_key] if row_key else [c for c in episodes.columns if c not in ("year", "type")]
    per_row = episodes.groupBy("year", "type", *cols).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_row.groupBy("year", "type")
        .agg(F.sum("copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("duplicate_rate", F.lit(1.0) - ratio("n_distinct", "n_rows"))
    )


def hospital_dob_sentinel_rate(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per year and type: episodes whose birth date is the sentinel, or unusable."""
    dob = F.col("dob_hes")
    return (
        episodes.groupBy("year", "type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(dob.startswith(cfg.dob_sentinel)).alias("n_sentinel"),
            count_where(parse_iso_date_prefix(dob).isNull()).alias("n_missing"),
        )
        .withColumn("sentinel_rate", ratio("n_sentinel", "n"))
        .withColumn("missing_rate", ratio("n_missing", "n"))
    )


def death_registration_delay(deaths: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per year of death: how long registration took, and how many registrations came late.

    Late registrations are why an extract by date of registration differs
    from one by date of death. Only registrations with a readable date of
    death count; an unreadable registration date has no delay.
    """
    dod = parse_compact_date("DOD")
    delay = days_between(parse_compact_date("DOR"), dod)
    return (
        deaths.where(dod.isNotNull())
        .select(F.year(dod).alias("dod_year"), delay.alias("delay"))
        .groupBy("dod_year")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(F.col("delay") >= cfg.late_registration_days).alias("n_late"),
            F.avg("delay").alias("mean_delay_days"),
            F.max("delay").alias("max_delay_days"),
            count_where(F.col("delay").isNull()).alias("n_dor_unreadable"),
        )
        .withColumn("late_rate", ratio("n_late", "n"))
        .select("dod_year", "n", "n_late", "late_rate", "mean_delay_days", "max_delay_days", "n_dor_unreadable")
    )


def episode_admission_outside_year(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Per year and type: episodes admitted before or after the table's financial year.

    A financial year runs from 1 April of ``year`` to 31 March of the next;
    admissions before it are late submissions carried in a later table.
    """
    adm = parse_iso_date_prefix("admidate_hes")
    start = anchor_date("year", 4, 1)
    end = anchor_date("year", cfg.age_anchor_month, cfg.age_anchor_day, year_offset=1)
    return (
        episodes.groupBy("year", "type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            count_where(adm < start).alias("n_before"),
            count_where(adm > end).alias("n_after"),
            count_where(adm.isNull()).alias("n_unreadable"),
        )
        .withColumn("before_rate", ratio("n_before", "n"))
    )


def census_deaths_registered(census: DataFrame, deaths: DataFrame) -> DataFrame:
    """Per year of death in the census file: linked deaths whose number has a death registration.

    The reverse of death coverage: it shows deaths the census file knows of
    that the registrations lack. Registrations are reduced to one row per
    number first, so repeated registrations change nothing.
    """
    linked = census.where(F.col("nhsno_deaths").isNotNull()).select(F.col("dodyr_deaths").alias("dodyr"), "nhsno_deaths")
    flagged = attach_weights(linked, "nhsno_deaths", key_weights(deaths, "NHSNO"))
    return (
        flagged.groupBy("dodyr")
        .agg(F.count(F.lit(1)).alias("n"), count_where(F.col("link_rows").isNotNull()).alias("n_registered"))
        .withColumn("registered_rate", ratio("n_registered", "n"))
    )


# Reference SQL (DuckDB over the raw tables).

CENSUS_DUPLICATE_KEYS_SQL = """
SELECT key_column, value, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT 'census_person_id' AS key_column, census_person_id AS value FROM census_persons
  UNION ALL SELECT 'nhsno_deaths', nhsno_deaths FROM census_persons
  UNION ALL SELECT 'final_nhs_number', final_nhs_number FROM census_persons
) WHERE value IS NOT NULL GROUP BY key_column, value HAVING count(*) >= 2"""

DEATH_DUPLICATE_REGISTRATIONS_SQL = """
SELECT NHSNO AS nhsno, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT DOD) AS BIGINT) AS n_dod
FROM death_registrations WHERE NHSNO IS NOT NULL GROUP BY NHSNO HAVING count(*) >= 2"""

DEATH_DATE_PARSE_FAILURES_SQL = """
SELECT * FROM death_registrations
WHERE NOT coalesce(regexp_full_match(DOD, '[0-9]{8}') AND try_strptime(DOD, '%Y%m%d') IS NOT NULL, false)"""

LINKAGE_DUPLICATE_PERSONS_SQL = """
SELECT l.census_person_id, l.n,
       CASE WHEN EXISTS (SELECT 1 FROM census_persons c WHERE c.census_person_id = l.census_person_id) THEN 1 ELSE 0 END AS in_census
FROM (SELECT census_person_id, CAST(count(*) AS BIGINT) AS n FROM person_linkage GROUP BY census_person_id HAVING count(*) >= 2) l"""

EPISODE_DUPLICATE_RATE_SQL = """
SELECT year, type, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT e) AS BIGINT) AS n_distinct,
       1 - count(DISTINCT e) / count(*) AS duplicate_rate
FROM (SELECT year, type, hospital_episodes AS e FROM hospital_episodes) GROUP BY year, type"""

HOSPITAL_DOB_SENTINEL_RATE_SQL = """
SELECT year, type, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(starts_with(dob_hes, '1799-12-31')) AS BIGINT) AS n_sentinel,
       CAST(count_if(NOT coalesce(regexp_full_match(substr(dob_hes, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                  AND try_strptime(substr(dob_hes, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) AS BIGINT) AS n_missing,
       count_if(starts_with(dob_hes, '1799-12-31')) / count(*) AS sentinel_rate,
       count_if(NOT coalesce(regexp_full_match(substr(dob_hes, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             AND try_strptime(substr(dob_hes, 1, 10), '%Y-%m-%d') IS NOT NULL, false)) / count(*) AS missing_rate
FROM hospital_episodes GROUP BY year, type"""

JOIN_AUDIT_SQL = """
WITH win AS (
  SELECT replace(pcdr, ' ', '') AS k FROM death_registrations
  WHERE regexp_full_match(DOD, '[0-9]{8}')
    AND CAST(try_strptime(DOD, '%Y%m%d') AS DATE) >= DATE '2011-03-27'
    AND CAST(try_strptime(DOD, '%Y%m%d') AS DATE) < DATE '2021-12-31'
),
dir AS (SELECT replace(pcd, ' ', '') AS k FROM postcode_directory),
geo AS (
  SELECT r.NHSNO AS nhsno, d.ctry FROM (
    SELECT NHSNO, replace(pcdr, ' ', '') AS k FROM death_registrations
    WHERE regexp_full_match(DOD, '[0-9]{8}')
      AND CAST(try_strptime(DOD, '%Y%m%d') AS DATE) >= DATE '2011-03-27'
      AND CAST(try_strptime(DOD, '%Y%m%d') AS DATE) < DATE '2021-12-31'
  ) r
  LEFT JOIN (SELECT replace(pcd, ' ', '') AS k, ctry FROM postcode_directory) d ON r.k = d.k
),
eng AS (SELECT nhsno AS k FROM geo WHERE ctry = 'E92000001'),
contacts AS (
  SELECT DISTINCT year, newnhsno_hes AS k, type FROM hospital_episodes
  WHERE newnhsno_hes IS NOT NULL AND year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020))
),
hcohort AS (
  SELECT final_nhs_number AS k FROM census_persons
  WHERE region_code_census IS NOT NULL AND region_code_census <> 'W92000004'
    AND uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1
),
members AS (
  SELECT census_person_id AS k FROM census_persons
  WHERE uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 AND cen_pr_flag = 1
),
lk AS (SELECT census_person_id AS k FROM person_linkage)
SELECT 'postcode' AS join_name,
       (SELECT CAST(count(*) AS BIGINT) FROM win) AS rows_before,
       (SELECT CAST(count(*) AS BIGINT) FROM win l LEFT JOIN dir r ON l.k = r.k) AS rows_after,
       (SELECT CAST(count(*) AS BIGINT) FROM win l WHERE NOT EXISTS (SELECT 1 FROM dir r WHERE r.k = l.k)) AS n_unmatched
UNION ALL
SELECT 'death_cohort',
       (SELECT count(*) FROM eng),
       (SELECT count(*) FROM eng l LEFT JOIN census_persons c ON l.k = c.nhsno_deaths),
       (SELECT count(*) FROM eng l WHERE NOT EXISTS (SELECT 1 FROM census_persons c WHERE c.nhsno_deaths = l.k))
UNION ALL
SELECT 'hospital_cohort',
       (SELECT count(*) FROM contacts),
       (SELECT count(*) FROM contacts l LEFT JOIN hcohort r ON l.k = r.k),
       (SELECT count(*) FROM contacts l WHERE NOT EXISTS (SELECT 1 FROM hcohort r WHERE r.k = l.k))
UNION ALL
SELECT 'linkage',
       (SELECT count(*) FROM members),
       (SELECT count(*) FROM members l LEFT JOIN lk r ON l.k = r.k),
       (SELECT count(*) FROM members l WHERE NOT EXISTS (SELECT 1 FROM lk r WHERE r.k = l.k))"""

DEATH_REGISTRATION_DELAY_SQL = """
WITH d AS (
  SELECT CAST(try_strptime(DOD, '%Y%m%d') AS DATE) AS dod,
         CASE WHEN regexp_full_match(DOR, '[0-9]{8}') THEN CAST(try_strptime(DOR, '%Y%m%d') AS DATE) END AS dor
  FROM death_registrations WHERE regexp_full_match(DOD, '[0-9]{8}') AND try_strptime(DOD, '%Y%m%d') IS NOT NULL
), x AS (SELECT year(dod) AS dod_year, date_diff('day', dod, dor) AS delay FROM d)
SELECT CAST(dod_year AS INTEGER) AS dod_year, CAST(count(*) AS BIGINT) AS n, CAST(count_if(delay >= 183) AS BIGINT) AS n_late,
       count_if(delay >= 183) / count(*) AS late_rate, avg(delay) AS mean_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days,
       CAST(count_if(delay IS NULL) AS BIGINT) AS n_dor_unreadable
FROM x GROUP BY dod_year"""

EPISODE_ADMISSION_OUTSIDE_YEAR_SQL = """
WITH e AS (
  SELECT year, type,
         CASE WHEN regexp_full_match(substr(admidate_hes, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(admidate_hes, 1, 10), '%Y-%m-%d') AS DATE) END AS adm
  FROM hospital_episodes
)
SELECT year, type, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(adm < make_date(year, 4, 1)) AS BIGINT) AS n_before,
       CAST(count_if(adm > make_date(year + 1, 3, 31)) AS BIGINT) AS n_after,
       CAST(count_if(adm IS NULL) AS BIGINT) AS n_unreadable,
       count_if(adm < make_date(year, 4, 1)) / count(*) AS before_rate
FROM e GROUP BY year, type"""

CENSUS_DEATHS_REGISTERED_SQL = """
SELECT dodyr_deaths AS dodyr, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(EXISTS (SELECT 1 FROM death_registrations d WHERE d.NHSNO = c.nhsno_deaths)) AS BIGINT) AS n_registered,
       count_if(EXISTS (SELECT 1 FROM death_registrations d WHERE d.NHSNO = c.nhsno_deaths)) / count(*) AS registered_rate
FROM census_persons c WHERE nhsno_deaths IS NOT NULL GROUP BY dodyr_deaths"""
