"""Cohort membership: who counts as "in the cohort" for each analysis.

All three definitions need the person to be counted in the census, in the
census-mortality link and a usual resident. The hospital cohort also needs
a known, non-Welsh region; the population cohort also needs a link to the
patient register. A NULL flag or region fails its test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import all_equal_one, country_from_region, parse_iso_date

CORE_FLAGS = ("uresindpuk11_census", "present_in_census", "present_in_cenmortlink")


def in_death_cohort() -> Column:
    """1 for a usual resident counted in the census and in the census-mortality link, else 0."""
    return all_equal_one(*CORE_FLAGS)


def in_hospital_cohort(cfg: StudyConfig = DEFAULT) -> Column:
    """The death cohort restricted to a known region other than Wales, as 1/0."""
    region = F.col("region_code_census")
    ok = region.isNotNull() & (region != cfg.wales_region) & (in_death_cohort() == 1)
    return F.when(ok, F.lit(1)).otherwise(F.lit(0))


def in_population_cohort() -> Column:
    """The death cohort restricted to people linked to the patient register, as 1/0."""
    return all_equal_one(*CORE_FLAGS, "cen_pr_flag")


def all_flags_set(*flags: str) -> Column:
    """Filter form of :func:`all_equal_one`: plain equalities, which Parquet scans can push down.

    In a ``where`` a NULL comparison already fails, so this keeps the same
    rows as testing the 1/0 flag for 1.
    """
    cond = F.lit(True)
    for f in flags:
        cond = cond & (F.col(f) == 1)
    return cond


def hospital_cohort_filter(cfg: StudyConfig = DEFAULT) -> Column:
    """Filter form of :func:`in_hospital_cohort`, pushable to the scan."""
    region = F.col("region_code_census")
    return all_flags_set(*CORE_FLAGS) & region.isNotNull() & (region != cfg.wales_region)


def country(cfg: StudyConfig = DEFAULT) -> Column:
    """Country of the census region: Wales, England, or NULL for an unknown region."""
    return country_from_region("region_code_census", cfg.wales_region)


def cohort_definitions(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Each census row with its membership (1/0) of the three cohort definitions."""
    return census.select(
        "census_person_id",
        country(cfg).alias("country"),
        in_death_cohort().alias("in_death_cohort"),
        in_hospital_cohort(cfg).alias("in_hospital_cohort"),
        in_population_cohort().alias("in_population_cohort"),
    )


def population_cohort(census: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Census persons passing all four inclusion criteria, with parsed dates and country."""
    return census.where(all_flags_set(*CORE_FLAGS, "cen_pr_flag")).select(
        "census_person_id",
        F.col("age_census").alias("age"),
        F.col("sex_census").alias("sex"),
        parse_iso_date("dob_census").alias("dob"),
        parse_iso_date("dod_deaths").alias("dod"),
        F.col("dodyr_deaths").alias("dodyr"),
        country(cfg).alias("country"),
        "region_code_census",
        "final_nhs_number",
    )


def alive_on(dod: Column, day: Column) -> Column:
    """Alive on ``day``: no readable death date, or a death strictly after that day."""
    return dod.isNull() | (dod > day)


def alive_years(dod: Column, cfg: StudyConfig = DEFAULT) -> Column:
    """Array of the snapshot years at whose mid-year a person with death date ``dod`` is alive.

    Alive at Y-06-30 means no death date (or an unreadable one) or a death
    strictly after that day. Because the snapshots are ordered, the years
    alive are always a run from the first snapshot year, so the array is a
    ``sequence``: no join with a table of dates is needed, and a person who
    died before the first snapshot yields an empty array.
    """
    first, last = cfg.first_year, cfg.last_year
    # Last snapshot year whose mid-year falls strictly before the death.
    mid_same_year = F.make_date(F.year(dod), F.lit(cfg.midyear_month), F.lit(cfg.midyear_day))
    last_alive = F.when(dod > mid_same_year, F.year(dod)).otherwise(F.year(dod) - 1)
    upto = F.least(F.coalesce(last_alive, F.lit(last)), F.lit(last))
    return F.when(upto >= first, F.sequence(F.lit(first), upto)).otherwise(F.array().cast("array<int>"))
