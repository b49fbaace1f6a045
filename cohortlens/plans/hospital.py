"""Coverage of hospital patients: the share of identified patients found in the cohort.

Episodes form a family of tables per hospital type (admitted, outpatient,
emergency) and financial year. Contacts are the distinct patient number and
birth date pairs of each table with the age in days at the end of the year;
each patient gets their youngest age per year and type, and is flagged when
their number belongs to the non-Welsh census cohort.

The placeholder number that blank or invalid numbers map to can hold a large
share of all episodes. Every step keyed on the patient number is an
aggregation with a map-side partial stage, so that hot key is collapsed
before any shuffle; after ``patient_year_age`` it is one row per year and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import anchor_date, days_between, nullable_flag, parse_iso_date_prefix, whole_years
from cohortlens.operators.aggregates import flag_rate
from cohortlens.operators.cohort import hospital_cohort_filter
from cohortlens.sources.sinks import replace_table

CONTACT_KEYS = ["newnhsno_hes", "dob_hes", "year", "type"]


def in_table_family(cfg: StudyConfig = DEFAULT) -> Column:
    """True for episodes of the hospital tables studied: every type each year, emergency only before 2020."""
    y, t = F.col("year"), F.col("type")
    types = [x for x in cfg.hospital_types if x != cfg.emergency_type]
    return y.between(cfg.first_year, cfg.last_year) & (
        t.isin(*types) | ((t == cfg.emergency_type) & (y <= cfg.emergency_last_year))
    )


def hospital_contacts(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct (number, birth date, year, type) with the age in days at 31 March of year + 1."""
    distinct = episodes.where(in_table_family(cfg)).select(*CONTACT_KEYS).distinct()
    anchor = anchor_date("year", cfg.age_anchor_month, cfg.age_anchor_day, year_offset=1)
    return distinct.withColumn("age", days_between(anchor, parse_iso_date_prefix("dob_hes")))


def save_hospital_contacts(episodes: DataFrame, name: str, path: str | None = None, cfg: StudyConfig = DEFAULT) -> str:
    """Write the contacts as catalog table ``name`` partitioned by year, dropping any previous one first.

    Partitioning by year lets later reads of some years skip the others.
    A rerun after a stop drops the partial table and writes it whole again.
    """
    return replace_table(hospital_contacts(episodes, cfg), name, path=path, partition_by=["year"])


def patient_year_age(contacts: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Youngest age in whole 365-day years per year, patient number and type.

    A patient whose only birth date is the missing-value sentinel gets an
    age over 200; any real birth date is younger and wins the minimum.
    """
    return contacts.groupBy("year", "newnhsno_hes", "type").agg(
        whole_years(F.min("age"), cfg.days_per_year).alias("age")
    )


def patient_year_age_from_episodes(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """:func:`patient_year_age` computed from the raw episodes in one aggregation.

    A repeated contact cannot change a minimum, so de-duplicating contacts
    first is unnecessary; skipping it saves a full shuffle of the episodes.
    """
    return patient_year_age(hospital_contacts_undeduplicated(episodes, cfg), cfg)


def hospital_contacts_undeduplicated(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Every studied episode as a contact row (number, birth date, year, type) with its age in days."""
    anchor = anchor_date("year", cfg.age_anchor_month, cfg.age_anchor_day, year_offset=1)
    return episodes.where(in_table_family(cfg)).select(
        *CONTACT_KEYS, days_between(anchor, parse_iso_date_prefix("dob_hes")).alias("age")
    )


def identified_patients(episodes: DataFrame, keys: list[str], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Distinct non-NULL patient numbers per ``keys`` over the studied hospital tables."""
    nhs = F.col("newnhsno_hes")
    return episodes.where(in_table_family(cfg) & nhs.isNotNull()).select("newnhsno_hes", *keys).distinct()


def patients_by_type(rows: DataFrame) -> DataFrame:
    """Distinct identified patient numbers per type, from patient-year rows or raw studied episodes."""
    ident = rows.where(F.col("newnhsno_hes").isNotNull())
    return ident.groupBy("type").agg(F.count_distinct("newnhsno_hes").alias("n"))


def patients_by_year_type(rows: DataFrame) -> DataFrame:
    """Distinct identified patient numbers per year and type."""
    ident = rows.where(F.col("newnhsno_hes").isNotNull())
    return ident.groupBy("year", "type").agg(F.count_distinct("newnhsno_hes").alias("n"))


def patients_by_type_approx(episodes: DataFrame, cfg: StudyConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct identified patients per type, straight from the episodes.

    Each task builds a small sketch per type and only sketches are shuffled,
    so the cost does not depend on how many distinct numbers there are.
    """
    return (
        episodes.where(in_table_family(cfg))
        .groupBy("type")
        .agg(F.approx_count_distinct("newnhsno_hes", rsd).cast("double").alias("n_approx"))
    )


def patients_by_year_type_approx(episodes: DataFrame, cfg: StudyConfig = DEFAULT, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct identified patients per year and type."""
    return (
        episodes.where(in_table_family(cfg))
        .groupBy("year", "type")
        .agg(F.approx_count_distinct("newnhsno_hes", rsd).cast("double").alias("n_approx"))
    )


def hospital_cohort(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Patient numbers (``final_nhs_number``) of the non-Welsh cohort, one row per census row."""
    return census.where(hospital_cohort_filter(cfg)).select(F.col("final_nhs_number").alias("cohort_nhsno"))


def hospital_cohort_link(pya: DataFrame, census: DataFrame, cfg: StudyConfig = DEFAULT, distinct_cohort: bool = False) -> DataFrame:
    """Identified patient-year rows flagged 1 when their number is in the cohort, else 0.

    With ``distinct_cohort`` the cohort numbers are de-duplicated first: rows
    are then not repeated for a number held by several census rows, which
    changes nothing for the coverage tables (they count distinct patients)
    and keeps a repeated census number from multiplying the join.
    """
    cohort = hospital_cohort(census, cfg).where(F.col("cohort_nhsno").isNotNull())
    if distinct_cohort:
        cohort = cohort.distinct()
    ident = pya.where(F.col("newnhsno_hes").isNotNull())
    joined = ident.join(cohort, ident["newnhsno_hes"] == cohort["cohort_nhsno"], "left")
    return joined.select(
        "year",
        "newnhsno_hes",
        "type",
        "age",
        F.when(F.col("cohort_nhsno").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("in_census"),
    )


def flag_patients(patients: DataFrame, census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Add ``in_census`` (1/0) to distinct patient rows, joining the distinct cohort numbers.

    Both sides are distinct on the number, so the result stays distinct and
    needs no de-duplication before counting.
    """
    cohort = hospital_cohort(census, cfg).where(F.col("cohort_nhsno").isNotNull()).distinct()
    joined = patients.join(cohort, patients["newnhsno_hes"] == cohort["cohort_nhsno"], "left")
    return joined.withColumn("in_census", F.when(F.col("cohort_nhsno").isNotNull(), F.lit(1)).otherwise(F.lit(0))).drop(
        "cohort_nhsno"
    )


def coverage_of_patients(flagged: DataFrame, keys: list[str]) -> DataFrame:
    """Patients, patients in the cohort and their share per ``keys``, over already-distinct rows."""
    hits = F.sum("in_census").cast("long")
    return flag_rate(flagged, keys, hits, F.count(F.lit(1)), ("hosp_in_census", "hosp", "coverage"))


def _coverage(link: DataFrame, keys: list[str]) -> DataFrame:
    return coverage_of_patients(link.select("newnhsno_hes", "in_census", *keys).distinct(), keys)


def hospital_coverage(link: DataFrame) -> DataFrame:
    """Distinct identified patients per type, those in the cohort, and the share."""
    return _coverage(link, ["type"])


def hospital_coverage_by_year(link: DataFrame) -> DataFrame:
    """Distinct identified patients per year and type, those in the cohort, and the share."""
    return _coverage(link, ["year", "type"])


def hospital_coverage_by_age(link: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Coverage per type split on age over the split age; a NULL age is a group of its own."""
    flagged = link.withColumn("age_11", nullable_flag(F.col("age") > cfg.hospital_age_split))
    return _coverage(flagged, ["type", "age_11"])


# Reference SQL (DuckDB over the raw tables).

CONTACTS_CTE = """
contacts AS (
  SELECT newnhsno_hes, dob_hes, year, type,
         date_diff('day',
                   CASE WHEN regexp_full_match(substr(dob_hes, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        THEN CAST(try_strptime(substr(dob_hes, 1, 10), '%Y-%m-%d') AS DATE) END,
                   make_date(year + 1, 3, 31)) AS age
  FROM (SELECT DISTINCT newnhsno_hes, dob_hes, year, type FROM hospital_episodes
        WHERE year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020)))
),
pya AS (
  SELECT year, newnhsno_hes, type, CAST(floor(min(age) / 365) AS BIGINT) AS age FROM contacts GROUP BY year, newnhsno_hes, type
)"""

LINK_CTE = CONTACTS_CTE + """,
cohort AS (
  SELECT final_nhs_number FROM census_persons
  WHERE region_code_census IS NOT NULL AND region_code_census <> 'W92000004'
    AND uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1
),
link AS (
  SELECT p.year, p.newnhsno_hes, p.type, p.age, CASE WHEN c.final_nhs_number IS NOT NULL THEN 1 ELSE 0 END AS in_census
  FROM pya p LEFT JOIN cohort c ON p.newnhsno_hes = c.final_nhs_number
  WHERE p.newnhsno_hes IS NOT NULL
)"""

HOSPITAL_CONTACTS_SQL = f"WITH {CONTACTS_CTE} SELECT newnhsno_hes, dob_hes, year, type, CAST(age AS INTEGER) AS age FROM contacts"
PATIENT_YEAR_AGE_SQL = f"WITH {CONTACTS_CTE} SELECT * FROM pya"
PATIENTS_BY_TYPE_SQL = f"""WITH {CONTACTS_CTE}
SELECT type, CAST(count(DISTINCT newnhsno_hes) AS BIGINT) AS n FROM pya WHERE newnhsno_hes IS NOT NULL GROUP BY type"""
PATIENTS_BY_YEAR_TYPE_SQL = f"""WITH {CONTACTS_CTE}
SELECT year, type, CAST(count(DISTINCT newnhsno_hes) AS BIGINT) AS n FROM pya WHERE newnhsno_hes IS NOT NULL GROUP BY year, type"""
HOSPITAL_COHORT_LINK_SQL = f"WITH {LINK_CTE} SELECT * FROM link"


def _coverage_sql(keys: str, extra: str = "") -> str:
    return f"""WITH {LINK_CTE},
d AS (SELECT DISTINCT newnhsno_hes, in_census, {keys} FROM (SELECT *{extra} FROM link))
SELECT {keys}, CAST(sum(in_census) AS BIGINT) AS hosp_in_census, CAST(count(*) AS BIGINT) AS hosp,
       sum(in_census) / count(*) AS coverage
FROM d GROUP BY {keys}"""


HOSPITAL_COVERAGE_SQL = _coverage_sql("type")
HOSPITAL_COVERAGE_BY_YEAR_SQL = _coverage_sql("year, type")
HOSPITAL_COVERAGE_BY_AGE_SQL = _coverage_sql(
    "type, age_11", ", CAST(CASE WHEN age > 10 THEN 1 WHEN age <= 10 THEN 0 END AS INTEGER) AS age_11"
)
