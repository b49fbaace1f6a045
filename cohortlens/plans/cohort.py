"""Cohort construction: the inclusion funnel and how linked members were matched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators.aggregates import attrition_funnel
from cohortlens.operators.cohort import country, population_cohort

LINKAGE_COLUMNS = ["key_seq", "priority", "matching_method", "prob_score"]


def sample_flow(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Inclusion funnel per country, from one scan and one aggregation of the census."""
    counted = census.where(F.col("present_in_census") == 1).withColumn("country", country(cfg))
    return attrition_funnel(
        counted,
        ["country"],
        [
            ("n_census", F.lit(True)),
            ("n_real_resp", F.col("present_in_cenmortlink") == 1),
            ("n_real_resp_ur", F.col("uresindpuk11_census") == 1),
            ("n_linked", F.col("cen_pr_flag") == 1),
        ],
    )


def linked_cohort(census: DataFrame, linkage: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Population-cohort members with their linkage rows (a member without one appears once)."""
    members = population_cohort(census, cfg)
    info = linkage.select("census_person_id", *LINKAGE_COLUMNS)
    return members.join(info, "census_person_id", "left")


def members_with_linkage(
    census: DataFrame, linkage: DataFrame, attrs: list[str], aggs: list | None = None, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """Cohort members with their linkage reduced to one row per person and ``attrs`` values.

    ``rows`` is how many rows of :func:`linked_cohort` the row stands for
    (1 for a member without linkage, whose ``attrs`` are NULL). Counting by
    summing ``rows`` equals counting the linked cohort, but the linkage is
    aggregated map-side first, so a person with very many linkage rows costs
    a handful of rows in the join instead of all of them.
    """
    members = population_cohort(census, cfg)
    per_key = linkage.groupBy(F.col("census_person_id").alias("link_id"), *attrs).agg(
        F.count(F.lit(1)).alias("link_rows"), *(aggs or [])
    )
    joined = members.join(per_key, members["census_person_id"] == per_key["link_id"], "left")
    return joined.withColumn("rows", F.coalesce(F.col("link_rows"), F.lit(1)).cast("long")).drop("link_id", "link_rows")


def linkage_counts(census: DataFrame, linkage: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Linked-cohort ``rows`` per country, priority and match key: a small table that both counts below read."""
    keys = ["priority", "key_seq"]
    return members_with_linkage(census, linkage, keys, cfg=cfg).groupBy("country", *keys).agg(F.sum("rows").alias("rows"))


def _rows(df: DataFrame):
    return F.sum("rows").cast("long") if "rows" in df.columns else F.count(F.lit(1))


def linkage_by_priority(cohort: DataFrame) -> DataFrame:
    """English linked-cohort rows per linkage priority, ascending, NULL last.

    ``cohort`` is :func:`linked_cohort`, :func:`members_with_linkage` by priority or :func:`linkage_counts`.
    """
    eng = cohort.where(F.col("country") == "England")
    return eng.groupBy("priority").agg(_rows(eng).alias("n")).orderBy(F.col("priority").asc_nulls_last())


def linkage_by_match_key(cohort: DataFrame) -> DataFrame:
    """English linked-cohort rows per match key (from either form of the linked cohort)."""
    eng = cohort.where(F.col("country") == "England")
    return eng.groupBy("key_seq").agg(_rows(eng).alias("n"))


def normalised_method() -> Column:
    """Matching method with case and outer spaces ignored."""
    return F.lower(F.trim(F.col("matching_method")))


def linkage_by_method(census: DataFrame, linkage: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """English linked-cohort rows per matching method (case and outer spaces ignored), with match scores.

    Deterministic matches carry no score, so ``n_scored`` says how many
    rows the score figures rest on.
    """
    scored = linkage.withColumn("matching_method", normalised_method())
    m = members_with_linkage(
        census,
        scored,
        ["matching_method"],
        [
            F.count("prob_score").alias("k_scored"),
            F.sum("prob_score").alias("k_score_sum"),
            F.min("prob_score").alias("k_score_min"),
        ],
        cfg,
    ).where(F.col("country") == "England")
    out = m.groupBy("matching_method").agg(
        F.sum("rows").cast("long").alias("n"),
        F.coalesce(F.sum("k_scored"), F.lit(0)).cast("long").alias("n_scored"),
        F.sum("k_score_sum").alias("score_sum"),
        F.min("k_score_min").alias("min_prob_score"),
    )
    return out.select(
        "matching_method",
        "n",
        "n_scored",
        F.try_divide(F.col("score_sum"), F.col("n_scored").cast("double")).alias("mean_prob_score"),
        "min_prob_score",
    )


# Reference SQL (DuckDB over the raw tables).

COUNTRY_SQL = "CASE WHEN region_code_census = 'W92000004' THEN 'Wales' WHEN region_code_census IS NOT NULL THEN 'England' END"

SAMPLE_FLOW_SQL = f"""
SELECT country, CAST(count(*) AS BIGINT) AS n_census,
       CAST(count_if(present_in_cenmortlink = 1) AS BIGINT) AS n_real_resp,
       CAST(count_if(present_in_cenmortlink = 1 AND uresindpuk11_census = 1) AS BIGINT) AS n_real_resp_ur,
       CAST(count_if(present_in_cenmortlink = 1 AND uresindpuk11_census = 1 AND cen_pr_flag = 1) AS BIGINT) AS n_linked
FROM (SELECT *, {COUNTRY_SQL} AS country FROM census_persons WHERE present_in_census = 1) c
GROUP BY country"""

LINKED_COHORT_CTE = f"""
lc AS (
  SELECT c.census_person_id, c.age_census AS age, c.sex_census AS sex,
         CASE WHEN regexp_full_match(c.dob_census, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(c.dob_census, '%Y-%m-%d') AS DATE) END AS dob,
         CASE WHEN regexp_full_match(c.dod_deaths, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(c.dod_deaths, '%Y-%m-%d') AS DATE) END AS dod,
         c.dodyr_deaths AS dodyr, {COUNTRY_SQL} AS country, c.region_code_census, c.final_nhs_number,
         l.key_seq, l.priority, l.matching_method, l.prob_score
  FROM census_persons c LEFT JOIN person_linkage l ON c.census_person_id = l.census_person_id
  WHERE c.uresindpuk11_census = 1 AND c.present_in_census = 1 AND c.present_in_cenmortlink = 1 AND c.cen_pr_flag = 1
)"""

LINKED_COHORT_SQL = f"WITH {LINKED_COHORT_CTE} SELECT * FROM lc"

LINKAGE_BY_PRIORITY_SQL = f"""WITH {LINKED_COHORT_CTE}
SELECT priority, CAST(count(*) AS BIGINT) AS n FROM lc WHERE country = 'England' GROUP BY priority ORDER BY priority NULLS LAST"""

LINKAGE_BY_MATCH_KEY_SQL = f"""WITH {LINKED_COHORT_CTE}
SELECT key_seq, CAST(count(*) AS BIGINT) AS n FROM lc WHERE country = 'England' GROUP BY key_seq"""

COHORT_DEFINITIONS_SQL = f"""
SELECT census_person_id, {COUNTRY_SQL} AS country,
       CASE WHEN uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 THEN 1 ELSE 0 END AS in_death_cohort,
       CASE WHEN uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1
                 AND region_code_census IS NOT NULL AND region_code_census <> 'W92000004' THEN 1 ELSE 0 END AS in_hospital_cohort,
       CASE WHEN uresindpuk11_census = 1 AND present_in_census = 1 AND present_in_cenmortlink = 1 AND cen_pr_flag = 1 THEN 1 ELSE 0 END AS in_population_cohort
FROM census_persons"""

LINKAGE_BY_METHOD_SQL = f"""WITH {LINKED_COHORT_CTE}
SELECT lower(trim(matching_method, ' ')) AS matching_method, CAST(count(*) AS BIGINT) AS n,
       CAST(count(prob_score) AS BIGINT) AS n_scored, avg(prob_score) AS mean_prob_score, min(prob_score) AS min_prob_score
FROM lc WHERE country = 'England' GROUP BY lower(trim(matching_method, ' '))"""
