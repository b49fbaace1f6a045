"""How far yearly coverage would move if the people had been others: bootstrap intervals.

People whose records add the same numbers to a year and to the year before are
alike, so only their number is needed, not their rows. A replicate draws how often each
such class appears, from a hash, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio

REPLICATES = 1000
# From this size on, a class's draws follow the normal distribution closely enough.
LARGE_CLASS = 30
# Chances to draw a person at most 0, 1, 2, ... times.
AT_MOST = [sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) for n in range(12)]
KEYS = ["analysis", "year", "type"]
COUNTS = ["n", "found", "n_before", "found_before"]


def alike(yearly: DataFrame) -> DataFrame:
    """Size of each class of people: columns ``KEYS``, ``COUNTS`` and ``size``.

    ``yearly`` has ``KEYS``, ``person``, and what the person adds to the year: ``n``
    rows, ``found`` of them in the cohort. A row without ``person`` is a person of its own.
    """
    none = [F.lit(0).alias(c) for c in COUNTS]
    this = F.struct("year", F.col("n"), F.col("found"), *none[2:])
    following = F.struct((F.col("year") + 1).alias("year"), *none[:2], F.col("n").alias("n_before"), F.col("found").alias("found_before"))
    both = yearly.select("analysis", "type", "person", F.inline(F.array_compact(F.array(this, F.when(F.col("year").isNotNull(), following)))))
    sums = both.where("person IS NOT NULL").groupBy(*KEYS, "person").agg(*(F.sum(c).alias(c) for c in COUNTS)).drop("person")
    return sums.unionByName(both.where("person IS NULL").drop("person")).groupBy(*KEYS, *COUNTS).agg(F.count(F.lit(1)).alias("size"))


def _chance(seed: int, *of: Column) -> Column:
    """A number between 0 and 1 that depends only on its arguments and the class."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEYS, *COUNTS, "replicate", *of), 11)
    return (bits + 0.5) * 2.0**-53


def _drawn(seed: int) -> Column:
    """How many times a replicate draws people of a class of ``size``."""
    size = F.col("size")
    normal = F.sqrt(-2 * F.log(_chance(seed, F.lit(-1)))) * F.cos(2 * math.pi * _chance(seed, F.lit(-2)))
    many = F.greatest(F.lit(0), F.round(size + F.sqrt(size) * normal)).cast("long")

    def times(i: Column) -> Column:
        chance = _chance(seed, i)
        return sum(((chance > limit).cast("long") for limit in AT_MOST), F.lit(0).cast("long"))

    few = F.aggregate(F.sequence(F.lit(1), F.least(size, F.lit(LARGE_CLASS)).cast("int")), F.lit(0).cast("long"), lambda total, i: total + times(i))
    return F.when(size > LARGE_CLASS, many).otherwise(few)


def coverage_intervals(classes: DataFrame, replicates: int = REPLICATES, seed: int = 1) -> DataFrame:
    """Coverage and its change from the year before, each with the range that holds 95% of its replicates."""

    def rates(weight: Column) -> list[Column]:
        now, before = (ratio(F.sum(weight * F.col(found)), F.sum(weight * F.col(n))) for found, n in (("found", "n"), ("found_before", "n_before")))
        return [now.alias("coverage"), (now - before).alias("change")]

    seen = classes.groupBy(*KEYS).agg(*rates(F.col("size"))).where("coverage IS NOT NULL")
    each = classes.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates)))).withColumn("drawn", _drawn(seed))
    drawn = each.groupBy(*KEYS, "replicate").agg(*rates(F.col("drawn")))
    ranges = drawn.groupBy(*(F.col(k).alias(f"_{k}") for k in KEYS)).agg(*(F.percentile(c, F.array(F.lit(0.025), F.lit(0.975))).alias(f"{c}s") for c in ("coverage", "change")))
    same = F.lit(True)
    for k in KEYS:
        same &= F.col(k).eqNullSafe(F.col(f"_{k}"))

    def bounds(c: str, low: str, high: str) -> list[Column]:
        value = F.col(c)
        return [value, F.when(value.isNotNull(), F.least(value, F.col(f"{c}s")[0])).alias(low), F.when(value.isNotNull(), F.greatest(value, F.col(f"{c}s")[1])).alias(high)]

    return seen.join(ranges, same, "left").select(*KEYS, *bounds("coverage", "low", "high"), *bounds("change", "change_low", "change_high"))


def death_years(linked: DataFrame) -> DataFrame:
    """What each deceased person adds to a year of death: input of :func:`alike`."""
    return linked.select(
        F.lit("deaths").alias("analysis"), F.col("dodyr").alias("year"), F.lit(None).cast("string").alias("type"),
        F.col("nhsno").alias("person"), F.col("pairs").alias("n"), F.coalesce("in_census", F.lit(0)).alias("found"),
    )


def patient_years(flagged: DataFrame) -> DataFrame:
    """What each hospital patient adds to a year and type: input of :func:`alike`."""
    return flagged.select(F.lit("hospital").alias("analysis"), "year", "type", F.col("newnhsno_hes").alias("person"), F.lit(1).alias("n"), F.col("in_census").alias("found"))
