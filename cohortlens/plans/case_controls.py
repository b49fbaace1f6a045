"""Matched study file: deaths in the cohort, each with people alike who outlived it.

People who could be matched stand in the order of their deaths, survivors last.
Those who outlived a case are then the end of that list, and drawing controls means drawing
places in it. No case is ever paired with all the people it could have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.operators.ordering import numbered
from cohortlens.plans.follow_up import followed_members


def _drawn(seed: int, first: Column, n: Column, wanted: int) -> Column:
    """Up to ``wanted`` different places from ``first`` to ``n - 1``, all sets of them equally likely (Floyd's method)."""
    open_places = n - first
    count = F.least(open_places, F.lit(wanted))

    def draw(chosen: Column, last: Column) -> Column:
        place = F.pmod(F.xxhash64(F.lit(seed), "case_id", last), last + 1)
        return F.concat(chosen, F.array(F.when(F.array_contains(chosen, place), last).otherwise(place)))

    none = F.array().cast("array<bigint>")
    drawn = F.aggregate(F.sequence(open_places - count, open_places - 1), none, draw)
    return F.when(open_places > 0, F.transform(drawn, lambda place: place + first))


def cohort_case_controls(census: DataFrame, seed: int, controls: int = 5, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Columns ``case_id``, ``control_id`` and ``dod``: one row per control, or one without if there is nobody.

    Controls have the case's sex, birth year and region, all known, and were alive after its ``dod``.
    The same ``seed`` draws the same people from the same rows in any order.
    """
    alike = F.concat_ws("|", "sex", F.year("dob"), "region_code_census")
    known = F.col("sex").isNotNull() & F.col("dob").isNotNull() & F.col("region_code_census").isNotNull()
    gone = F.when(F.col("died") == 1, F.col("end_date")).otherwise(F.lit(dt.date.max))
    people = followed_members(census, cfg).select(F.col("census_person_id").alias("id"), F.when(known, alike).alias("alike"), gone.alias("gone"), "died")
    places = numbered(people.where("alike IS NOT NULL"), "alike", [F.col("gone"), F.col("id")])
    later = places.where("died = 1").groupBy("alike", "gone").agg((F.max("slot") + 1).alias("first"), F.max("n").alias("n"))
    cases = people.where("died = 1").select(F.col("id").alias("case_id"), "alike", "gone").join(later, ["alike", "gone"], "left")
    drawn = cases.select("case_id", "alike", F.col("gone").alias("dod"), F.explode_outer(_drawn(seed, F.col("first"), F.col("n"), controls)).alias("slot"))
    return drawn.join(places.select("alike", "slot", F.col("id").alias("control_id")), ["alike", "slot"], "left").select("case_id", "control_id", "dod")


def cases_by_controls(matched: DataFrame) -> DataFrame:
    """How many cases have how many controls."""
    held = matched.groupBy("case_id").agg(F.count("control_id").alias("controls"))
    return held.groupBy("controls").agg(F.count(F.lit(1)).alias("cases"))
