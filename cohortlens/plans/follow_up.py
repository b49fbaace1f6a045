"""Follow-up of the linked cohort: contacts, deaths and time at risk, weights, and checks of the links.

Members are followed from census day to the last day of the death window.
Everything that only counts is pre-aggregated before it is joined or
expanded, so a patient number shared by many records costs a few rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import age_band, capped, days_between, parse_compact_date, parse_iso_date_prefix, ratio, whole_years
from cohortlens.operators.cohort import alive_on, population_cohort
from cohortlens.plans.hospital import in_table_family

LINK_CHECKS = ("death_date", "death_sex", "birth_date", "contact_after_death")


def followed_members(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cohort members not dead before the window, with ``end_date`` of follow-up and ``died`` (1/0) in it."""
    last = F.lit(cfg.death_window_end - dt.timedelta(days=1))
    members = population_cohort(census, cfg).where(alive_on(F.col("dod"), F.lit(cfg.death_window_start - dt.timedelta(days=1))))
    return members.withColumns(
        {"end_date": F.least(F.coalesce("dod", last), last), "died": F.coalesce(F.col("dod") <= last, F.lit(False)).cast("int")}
    )


def cohort_analysis_file(census: DataFrame, episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """One row per followed member with the end of follow-up and hospital contacts within it, per type.

    Episodes are counted per number, type and day before the join, and contacts are summed
    per person before they are attached, so members without a number never share a task.
    """
    members = followed_members(census, cfg)
    day = parse_iso_date_prefix("admidate_hes")
    daily = (
        episodes.where(in_table_family(cfg) & F.col("newnhsno_hes").isNotNull())
        .select("epikey", "newnhsno_hes", "type", day.alias("day"))
        .where(F.col("day") >= F.lit(cfg.death_window_start))
        .distinct()
        .groupBy("newnhsno_hes", "type", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    held = members.select(F.col("census_person_id").alias("person"), "final_nhs_number", "end_date")
    contacts = (
        held.join(daily, (F.col("final_nhs_number") == F.col("newnhsno_hes")) & (F.col("day") <= F.col("end_date")))
        .groupBy("person")
        .agg(*(F.sum(F.when(F.col("type") == t, F.col("n"))).alias(f"n_{t}") for t in cfg.hospital_types), F.min("day").alias("first_contact"))
    )
    return members.join(contacts, F.col("census_person_id") == F.col("person"), "left").select(
        "census_person_id", "age", "sex", "country", "end_date", "died",
        *(F.coalesce(f"n_{t}", F.lit(0)).cast("long").alias(f"n_{t}") for t in cfg.hospital_types), "first_contact",
    )


def cohort_mortality_rates(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Deaths, days at risk and deaths per 100,000 person-years by year, sex and age band.

    Members with the same sex and dates are counted first. Each such group is cut
    at the turns of the years and at the one day in a year on which it can enter another band.
    """
    alike = followed_members(census, cfg).groupBy("sex", "dob", "end_date", "died").agg(F.count(F.lit(1)).alias("n"))
    start = F.lit(cfg.death_window_start)
    yearly = alike.withColumn("year", F.explode(F.sequence(F.lit(cfg.death_window_start.year), F.year("end_date")))).withColumns(
        {"first": F.greatest(start, F.make_date("year", F.lit(1), F.lit(1))), "last": F.least("end_date", F.make_date("year", F.lit(12), F.lit(31)))}
    )

    def years(day: Column) -> Column:
        return whole_years(days_between(day, "dob"), cfg.days_per_year)

    band = cfg.band_width * cfg.days_per_year
    turn = F.date_add("dob", ((F.greatest(F.floor(days_between("first", "dob") / band), F.lit(-1)) + 1) * band).cast("int"))
    cut = F.coalesce(F.when(turn <= F.col("last"), turn), F.date_add("last", 1))
    pieces = yearly.withColumn("cut", cut).select(
        "year", "sex", "dob", "died", "n", "end_date",
        F.inline(F.array(F.struct(F.col("first").alias("begin"), F.date_sub("cut", 1).alias("until")), F.struct(F.col("cut").alias("begin"), F.col("last").alias("until")))),
    ).where("begin <= until")
    ended = F.when((F.col("died") == 1) & F.col("end_date").between(F.col("begin"), F.col("until")), F.col("n")).otherwise(0)
    return (
        pieces.groupBy("year", "sex", age_band(years(F.col("begin")), cfg.band_width, cfg.band_top).alias("age_grp"))
        .agg(F.sum(ended).cast("long").alias("deaths"), F.sum(F.col("n") * (days_between("until", "begin") + 1)).cast("long").alias("person_days"))
        .withColumn("rate", ratio("deaths", "person_days") * cfg.days_per_year * 100_000)
    )


def _first_midyear_members(census: DataFrame, cfg: StudyConfig) -> DataFrame:
    day = F.lit(dt.date(cfg.first_year, cfg.midyear_month, cfg.midyear_day))
    return population_cohort(census, cfg).where(alive_on(F.col("dod"), day)).select(
        "census_person_id", capped(whole_years(days_between(day, "dob"), cfg.days_per_year), cfg.age_cap).alias("age"), F.col("sex").try_cast("int").alias("sex"), "country"
    )


def _first_year_cells(estimates: DataFrame, cfg: StudyConfig) -> DataFrame:
    cells = estimates.where(F.col("year") == cfg.first_year)
    return cells.groupBy(F.col("age").cast("long").alias("age"), "sex", "country").agg(F.max("population").alias("population"))


def cohort_population_weights(census: DataFrame, estimates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Weight per member alive at the first mid-year: the estimate of its age, sex and country over its members."""
    members, keys = _first_midyear_members(census, cfg), ["age", "sex", "country"]
    weights = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).join(_first_year_cells(estimates, cfg), keys)
    return members.join(weights.select(*keys, ratio("population", "n").alias("weight")), keys, "left").select("census_person_id", *keys, "weight")


def estimates_without_members(census: DataFrame, estimates: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Estimate cells of the first year that no cohort member falls into; their people are not represented."""
    keys = ["age", "sex", "country"]
    return _first_year_cells(estimates, cfg).join(_first_midyear_members(census, cfg).select(*keys).distinct(), keys, "left_anti")


def _values(df: DataFrame, side: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows per check, patient number and readable value (as text) of one side of the links."""
    entries = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(key).alias("number"), value.cast("string").alias(side)) for name, key, value in checks))
    return df.select(F.inline(entries)).where(F.col("number").isNotNull() & F.col(side).isNotNull()).groupBy("check_name", "number", side).agg(F.count(F.lit(1)).alias(f"{side}_rows"))


def compared_links(census: DataFrame, deaths: DataFrame, episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Values of linked records side by side, with how many pairs hold them and whether they conflict.

    One row per check, number and pair of values; equal rows of an input count once.
    """
    sex = F.col("sex_census").try_cast("int")
    died, born = parse_iso_date_prefix("dod_deaths"), parse_iso_date_prefix("dob_census")
    persons = _values(census.distinct(), "in_census", [
        ("death_date", "nhsno_deaths", died), ("death_sex", "nhsno_deaths", F.when(sex < cfg.sex_code_limit, sex)),
        ("birth_date", "final_nhs_number", born), ("contact_after_death", "final_nhs_number", died),
    ])
    registered = _values(deaths.distinct(), "in_record", [
        ("death_date", "NHSNO", parse_compact_date("DOD")), ("death_sex", "NHSNO", F.when(F.col("sex") < cfg.sex_code_limit, F.col("sex"))),
    ])
    birth = parse_iso_date_prefix("dob_hes")
    treated = _values(episodes.select("epikey", "newnhsno_hes", "dob_hes", "admidate_hes").distinct(), "in_record", [
        ("birth_date", "newnhsno_hes", F.when(birth != F.lit(cfg.dob_sentinel).cast("date"), birth)), ("contact_after_death", "newnhsno_hes", parse_iso_date_prefix("admidate_hes")),
    ])
    # Dates are text of the form yyyy-MM-dd here, which sorts like the dates.
    later = F.col("in_record") > F.col("in_census")
    conflict = F.when(F.col("check_name") == "contact_after_death", later).otherwise(F.col("in_record") != F.col("in_census"))
    return persons.join(registered.unionByName(treated), ["check_name", "number"]).select(
        "check_name", "number", "in_census", "in_record", (F.col("in_census_rows") * F.col("in_record_rows")).alias("pairs"), conflict.alias("conflict")
    )


def linkage_conflicts(compared: DataFrame) -> DataFrame:
    """Pairs, conflicting pairs and their share per check; checks without pairs have 0, 0 and NULL."""
    counts = compared.groupBy("check_name").agg(F.sum("pairs").alias("n_pairs"), F.sum(F.when(F.col("conflict").cast("boolean"), F.col("pairs"))).alias("n_conflicts"))
    checks = compared.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, LINK_CHECKS))).alias("check_name"))
    filled = checks.join(counts, "check_name", "left").select("check_name", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_pairs", "n_conflicts")))
    return filled.withColumn("conflict_rate", ratio("n_conflicts", "n_pairs"))


def death_coverage_gaps(geocoded: DataFrame, census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """English deaths per year and the first step at which the link to the cohort fails, or ``in_cohort``."""
    deaths = geocoded.where(F.col("ctry") == cfg.england_code).groupBy("dodyr", "nhsno").agg(F.count(F.lit(1)).alias("n"))
    steps, passed = F.lit(0), F.lit(True)
    for flag in ("present_in_census", "present_in_cenmortlink", "uresindpuk11_census"):
        passed = passed & F.coalesce(F.col(flag) == 1, F.lit(False))
        steps = steps + passed.cast("int")
    numbers = census.where("nhsno_deaths IS NOT NULL").groupBy(F.col("nhsno_deaths").alias("number")).agg(F.max(steps).alias("steps"))

    def form(c: str) -> Column:
        return F.upper(F.trim(c))

    forms = numbers.select(form("number").alias("form")).distinct()
    matched = deaths.join(numbers, F.col("nhsno") == F.col("number"), "left")
    looked_up = matched.join(forms, F.when(F.col("number").isNull(), form("nhsno")) == F.col("form"), "left")
    reason = (
        F.when(F.col("nhsno").isNull(), "no_number")
        .when(F.col("form").isNotNull(), "number_form")
        .when(F.col("number").isNull(), "not_in_file")
        .when(F.col("steps") == 0, "not_counted")
        .when(F.col("steps") == 1, "not_in_mortality_link")
        .when(F.col("steps") == 2, "not_resident")
        .otherwise("in_cohort")
    )
    return looked_up.groupBy("dodyr", reason.alias("reason")).agg(F.sum("n").alias("n"))
