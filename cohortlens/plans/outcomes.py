"""What happened to the people behind the records: survival, readmission, and deaths after hospital contacts.

Everything is counted per day or per patient and day first. A study has few
thousand days, so not even a placeholder number that very many episodes share
holds more rows than that when a patient's days are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band, days_between, parse_iso_date_prefix, ratio
from cohortlens.plans.follow_up import followed_members
from cohortlens.plans.hospital import in_table_family
from cohortlens.streaming.register import clean_registrations, latest_registrations

# The normal distribution's 97.5% point: bounds lie so many standard errors away.
NORMAL_95 = 1.96
# Admissions closer than this, and deaths up to this long after a contact, belong together.
LINKED_DAYS = 30


def cohort_survival(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Product-limit survival of followed members from census day on, by sex and age band, with 95% bounds.

    A row stands for day 0 and for every day with a death; ``at_risk`` counts
    members whose follow-up had not ended before it. Bounds use Greenwood's variance.
    """
    group = ["sex", "age_grp"]
    ended = followed_members(census, cfg).select(
        "sex", age_band("age", cfg.band_width, cfg.band_top).alias("age_grp"), days_between("end_date", F.lit(cfg.death_window_start)).alias("day"), "died"
    )
    daily = ended.groupBy(*group, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("died").alias("deaths"))
    first_day = daily.select(*group, F.lit(0).alias("day"), F.lit(0).alias("n"), F.lit(0).alias("deaths"))
    days = Window.partitionBy(*group).orderBy("day")
    to_come, so_far = days.rowsBetween(0, Window.unboundedFollowing), days.rowsBetween(Window.unboundedPreceding, 0)
    counted = (
        daily.unionByName(first_day).groupBy(*group, "day").agg(F.sum("n").alias("n"), F.sum("deaths").cast("long").alias("deaths"))
        .withColumn("at_risk", F.sum("n").over(to_come).cast("long"))
    )
    left = F.col("at_risk") - F.col("deaths")
    curve = counted.withColumns({
        "survival": F.product(ratio(left, "at_risk")).over(so_far),
        "variance": F.sum(ratio("deaths", F.col("at_risk") * left)).over(so_far),
    }).where("deaths > 0 OR day = 0")

    def bound(sign: int) -> Column:
        value = F.col("survival") * (1 + sign * NORMAL_95 * F.sqrt("variance"))
        return F.when(F.col("survival") == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), value)))

    return curve.select(*group, "day", "at_risk", "deaths", "survival", bound(-1).alias("low"), bound(1).alias("high"))


def hospital_admission_chains(episodes: DataFrame, cfg: StudyConfig = DEFAULT, gap_days: int = LINKED_DAYS) -> DataFrame:
    """One row per chain: a patient's admissions each less than ``gap_days`` after the one before."""
    admitted = episodes.where(in_table_family(cfg) & (F.col("type") == "apc") & F.col("newnhsno_hes").isNotNull())
    daily = (
        admitted.select("newnhsno_hes", "epikey", parse_iso_date_prefix("admidate_hes").alias("day"))
        .where("day IS NOT NULL").distinct().groupBy("newnhsno_hes", "day").agg(F.count(F.lit(1)).alias("n"))
    )
    days = Window.partitionBy("newnhsno_hes").orderBy("day")
    begins = F.coalesce(days_between("day", F.lag("day").over(days)) >= gap_days, F.lit(True))
    chained = daily.withColumn("begins", begins.cast("int")).withColumn("chain", F.sum("begins").over(days))
    return chained.groupBy("newnhsno_hes", "chain").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("n_episodes"), F.count(F.lit(1)).alias("n_days")
    ).drop("chain")


def hospital_mortality(episodes: DataFrame, registrations: DataFrame, cfg: StudyConfig = DEFAULT, within_days: int = LINKED_DAYS) -> DataFrame:
    """Contacts per type and calendar year, and deaths at most ``within_days`` after the patient's last contact of that type.

    A contact is a patient's day in one type of hospital table. Deaths are those of the clean register.
    """
    number = F.nullif(F.upper(F.trim("newnhsno_hes")), F.lit(""))
    contacts = episodes.where(in_table_family(cfg)).select(number.alias("number"), "type", parse_iso_date_prefix("admidate_hes").alias("day")).where("number IS NOT NULL AND day IS NOT NULL").distinct()
    died = latest_registrations(clean_registrations(registrations)).where("nhsno IS NOT NULL").select(F.col("nhsno").alias("number"), "dod")
    # Only the dead are followed; everyone else's contacts are just counted, which needs no join and no order.
    seen = contacts.groupBy("type", F.year("day").alias("year")).agg(F.count(F.lit(1)).alias("contacts"), F.lit(0).cast("long").alias("deaths"))
    last = contacts.join(died, "number").where("day <= dod").groupBy("number", "type", "dod").agg(F.max("day").alias("day"))
    followed = last.where(days_between("dod", "day") <= within_days).groupBy("type", F.year("day").alias("year")).agg(F.lit(0).cast("long").alias("contacts"), F.count(F.lit(1)).alias("deaths"))
    return (
        seen.unionByName(followed).groupBy("type", "year")
        .agg(F.sum("contacts").alias("contacts"), F.sum("deaths").alias("deaths"))
        .withColumn("rate", ratio("deaths", "contacts"))
    )


# Reference SQL (DuckDB over the raw tables).

def _day(column: str) -> str:
    text = f"substr({column}, 1, 10)"
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"


def _compact_day(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) END"


STUDIED = "year BETWEEN 2011 AND 2021 AND (type IN ('apc', 'op') OR (type = 'ae' AND year < 2020))"

COHORT_SURVIVAL_SQL = f"""WITH dated AS (
  SELECT sex_census AS sex, age_census AS age, CASE WHEN length(dod_deaths) = 10 THEN {_day('dod_deaths')} END AS dod FROM census_persons
  WHERE uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 AND cen_pr_flag = 1
), members AS (
  SELECT sex, CASE WHEN age >= 90 THEN '90+' WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_grp,
         date_diff('day', DATE '2011-03-27', least(coalesce(dod, DATE '2021-12-30'), DATE '2021-12-30')) AS day,
         CASE WHEN dod <= DATE '2021-12-30' THEN 1 ELSE 0 END AS died
  FROM dated WHERE dod IS NULL OR dod >= DATE '2011-03-27'
), days AS (
  SELECT sex, age_grp, day FROM members WHERE died = 1 UNION SELECT sex, age_grp, 0 FROM members
), counted AS (
  SELECT d.sex, d.age_grp, d.day, count(*) AS at_risk, count(*) FILTER (m.died = 1 AND m.day = d.day) AS deaths
  FROM days d JOIN members m ON d.sex IS NOT DISTINCT FROM m.sex AND d.age_grp IS NOT DISTINCT FROM m.age_grp AND m.day >= d.day GROUP BY ALL
), curve AS (
  SELECT *, product(1 - deaths / at_risk) OVER w AS survival, sqrt(sum(CASE WHEN at_risk > deaths THEN deaths / (at_risk * (at_risk - deaths)) END) OVER w) AS e
  FROM counted WINDOW w AS (PARTITION BY sex, age_grp ORDER BY day)
)
SELECT sex, age_grp, CAST(day AS INTEGER) AS day, at_risk, deaths, survival,
       CASE WHEN survival = 0 THEN 0.0 ELSE greatest(0, survival * (1 - 1.96 * e)) END AS low,
       CASE WHEN survival = 0 THEN 0.0 ELSE least(1, survival * (1 + 1.96 * e)) END AS high
FROM curve"""

HOSPITAL_ADMISSION_CHAINS_SQL = f"""WITH admissions AS (
  SELECT DISTINCT newnhsno_hes, epikey, {_day('admidate_hes')} AS day FROM hospital_episodes WHERE {STUDIED} AND type = 'apc' AND newnhsno_hes IS NOT NULL
), marked AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY newnhsno_hes ORDER BY day, epikey) >= 30, true) AS begins FROM admissions WHERE day IS NOT NULL
), chained AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY newnhsno_hes ORDER BY day, epikey) AS chain FROM marked
)
SELECT newnhsno_hes, min(day) AS first_day, max(day) AS last_day, count(*) AS n_episodes, count(DISTINCT day) AS n_days FROM chained GROUP BY newnhsno_hes, chain"""

HOSPITAL_MORTALITY_SQL = f"""WITH contacts AS (
  SELECT DISTINCT nullif(upper(trim(newnhsno_hes, ' ')), '') AS number, type, {_day('admidate_hes')} AS day FROM hospital_episodes WHERE {STUDIED}
), registered AS (
  SELECT nullif(upper(trim(NHSNO, ' ')), '') AS number, {_compact_day('DOD')} AS dod, {_compact_day('DOR')} AS dor FROM death_registrations
), died AS (
  SELECT number, dod FROM registered WHERE number IS NOT NULL AND dod IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY number ORDER BY dor DESC NULLS LAST, dod DESC) = 1
), last AS (
  SELECT number, type, dod, max(day) AS day FROM contacts JOIN died USING (number) WHERE day <= dod GROUP BY ALL
), hits AS (
  SELECT type, year(day) AS year, count(*) AS n FROM last WHERE dod - day <= 30 GROUP BY ALL
), seen AS (
  SELECT type, year(day) AS year, count(*) AS contacts FROM contacts WHERE number IS NOT NULL AND day IS NOT NULL GROUP BY ALL
)
SELECT type, CAST(year AS INTEGER) AS year, contacts, coalesce(n, 0) AS deaths, coalesce(n, 0) / contacts AS rate FROM seen LEFT JOIN hits USING (type, year)"""
