"""Deaths that no patient number links to the census: who they may have been.

Two ways to find out. A number may have been mistyped, so that it differs from a
census number in one character. Or the number is missing, and date of death, sex,
age and region together still point to one person.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import days_between, parse_compact_date, parse_iso_date, strip_spaces, whole_years
from cohortlens.sources.tables import DEATHS_SCHEMA

# What the directory and the census call Wales.
WELSH_DIRECTORY_REGION = "W99999999"
POINTS = ("date", "sex", "age", "region")
SUBSETS = 1 << len(POINTS)
DEATH = DEATHS_SCHEMA.fieldNames()


def clean_number(column: str) -> Column:
    """A patient number in upper case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.upper(F.trim(column)), F.lit(""))


def unlinked_deaths(deaths: DataFrame, census: DataFrame) -> DataFrame:
    """Distinct registrations with a valid date ``dod`` whose ``number`` is missing or no census death's."""
    known = census.select(clean_number("nhsno_deaths").alias("number")).distinct()
    dated = deaths.distinct().select("*", parse_compact_date("DOD").alias("died"), clean_number("NHSNO").alias("number")).where("died IS NOT NULL")
    return dated.join(known, "number", "left_anti").select(*DEATH, "died", "number")


def unlinked_persons(census: DataFrame, deaths: DataFrame) -> DataFrame:
    """Census rows with a valid date of death whose ``number`` is missing or was never registered."""
    registered = deaths.select(clean_number("NHSNO").alias("number")).distinct()
    dated = census.select("*", parse_iso_date("dod_deaths").alias("died"), clean_number("nhsno_deaths").alias("number")).where("died IS NOT NULL")
    return dated.join(registered, "number", "left_anti")


# --- mistyped numbers ---------------------------------------------------------


def _shortened(number: Column) -> Column:
    """The number itself and all it becomes when one character is left out."""
    without = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.concat(F.substring(number, F.lit(1), i - 1), F.substring(number, i + 1, F.length(number))))
    return F.array_distinct(F.concat(F.array(number), without))


def death_link_candidates(deaths: DataFrame, census: DataFrame) -> DataFrame:
    """Census persons whose number is one typing error away from that of an unlinked death.

    An error is a wrong, missing, extra or swapped character. Numbers that far
    apart become equal when each loses one character or none, so they are joined on
    all such shortened forms and then compared. ``same_date`` says whether the
    person's date of death in the census file agrees; NULL if it has none.
    """
    lost = unlinked_deaths(deaths, census).where("number IS NOT NULL").select(F.col("number").alias("death_number"), "died").distinct()
    numbers = F.array_distinct(F.array(clean_number("nhsno_deaths"), clean_number("final_nhs_number")))
    persons = census.select("census_person_id", parse_iso_date("dod_deaths").alias("dod"), F.explode(numbers).alias("census_number")).where("census_number IS NOT NULL")
    # Only distinct numbers are compared: a number that many rows share costs one comparison.
    left = lost.select("death_number").distinct().select("death_number", F.explode(_shortened(F.col("death_number"))).alias("form"))
    right = persons.select("census_number").distinct().select("census_number", F.explode(_shortened(F.col("census_number"))).alias("form"))
    a, b = F.col("death_number"), F.col("census_number")
    first = F.size(F.array_compact(F.transform(F.sequence(F.lit(1), F.length(a)), lambda i: F.when(F.substring(a, F.lit(1), i) == F.substring(b, F.lit(1), i), i)))) + 1
    rest = F.length(a) + 1
    swapped = (F.length(a) == F.length(b)) & (
        F.concat(F.substring(a, first + 1, F.lit(1)), F.substring(a, first, F.lit(1)), F.substring(a, first + 2, rest)) == F.substring(b, first, rest)
    )
    error = F.when(F.levenshtein(a, b) > 1, F.when(swapped, "swapped")).when(F.length(a) < F.length(b), "missing").when(F.length(a) > F.length(b), "extra").otherwise("wrong")
    close = left.join(right, "form").where(a != b).select("death_number", "census_number").distinct().withColumn("error", error).where("error IS NOT NULL")
    return close.join(lost, "death_number").join(persons, "census_number").select("death_number", "died", "census_person_id", "census_number", "error", (F.col("died") == F.col("dod")).alias("same_date"))


# --- missing numbers ------------------------------------------------------------


def death_points(deaths: DataFrame, postcodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Registrations with the points to compare; ``regions`` holds those of every matching postcode."""
    region = F.when(F.col("rgn") == WELSH_DIRECTORY_REGION, cfg.wales_region).otherwise(F.col("rgn"))
    places = postcodes.select(strip_spaces("pcd").alias("place"), region.alias("region")).groupBy("place").agg(F.collect_set("region").alias("regions"))
    joined = deaths.join(places, strip_spaces("pcdr") == F.col("place"), "left")
    return joined.select(F.struct(*DEATH).alias("death"), F.year("died").alias("in_year"), F.col("died").alias("date"), "sex", F.col("ageinyrs").alias("age"), F.when(F.size("regions") > 0, F.col("regions")).alias("region"))


def person_points(persons: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Census persons with the points to compare; ``age`` is that at death."""
    age = whole_years(days_between("died", parse_iso_date("dob_census")), cfg.days_per_year)
    return persons.select("census_person_id", F.year("died").alias("in_year"), F.col("died").alias("date"), F.col("sex_census").try_cast("int").alias("sex"), age.alias("age"), F.col("region_code_census").alias("region"))


KEYS = ["in_year", "subset", *(f"same_{p}" for p in POINTS)]


def _keyed(points: DataFrame, ages: Column, regions: Column, subsets: list[int]) -> DataFrame:
    """One row per record and set of points it has, with values that are equal in all records agreeing on that set.

    ``known`` is the record's own set of points. Sets are bits in the order of ``POINTS``.
    """
    subset, nothing = F.col("subset"), F.array(F.lit(None))

    def asked(i: int) -> Column:
        return subset.bitwiseAND(1 << i) != 0

    known = sum(((F.col(p).isNotNull().cast("int") * (1 << i)) for i, p in enumerate(POINTS)), F.lit(0))
    each = points.withColumn("known", known).withColumn("subset", F.explode(F.array(*map(F.lit, subsets)))).where(F.col("known").bitwiseAND(subset) == subset)
    return (
        each.withColumns({"same_date": F.when(asked(0), F.col("date")), "same_sex": F.when(asked(1), F.col("sex"))})
        .withColumn("same_age", F.explode(F.when(asked(2), ages).otherwise(nothing)))
        .withColumn("same_region", F.explode(F.when(asked(3), regions).otherwise(nothing)))
    )


def _keyed_deaths(points: DataFrame, subsets: list[int]) -> DataFrame:
    return _keyed(points, F.array("age"), F.col("region"), subsets)


def _keyed_persons(points: DataFrame, subsets: list[int]) -> DataFrame:
    age = F.col("age")
    return _keyed(points, F.array(age - 1, age, age + 1), F.array("region"), subsets)


def _joined(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` and ``b``, whose columns end in ``_a`` and ``_b``, that share all keys."""
    a, b = (df.withColumnsRenamed({c: f"{c}_{side}" for c in df.columns}) for df, side in ((a, "a"), (b, "b")))
    same = F.lit(True)
    for k in KEYS:
        same &= F.col(f"{k}_a").eqNullSafe(F.col(f"{k}_b"))
    return a.join(b, same)


def agreement_counts(deaths: DataFrame, persons: DataFrame) -> dict[tuple[int, int], int]:
    """How many pairs dying in the same year can be compared on a set of points and agree on a part of it.

    The pairs are never listed. Pairs that agree at least on a set are counted by
    multiplying equal records on both sides; those that agree on exactly that set
    follow by inclusion and exclusion. At most 4,096 sums reach the caller.
    """
    subsets = list(range(SUBSETS))
    sides = [keyed.groupBy(*KEYS, "known").agg(F.count(F.lit(1)).alias("n")) for keyed in (_keyed_deaths(deaths, subsets), _keyed_persons(persons, subsets))]
    both = F.col("known_a").bitwiseAND(F.col("known_b"))
    sums = _joined(*sides).groupBy("subset_a", both.alias("known")).agg(F.sum(F.col("n_a") * F.col("n_b")).alias("n"))
    at_least = {(r.known, r.subset_a): r.n for r in sums.collect()}
    exactly = {}
    for known in subsets:
        for agreed in (s for s in subsets if s & known == s):
            wider = (s for s in subsets if s & known == s and s & agreed == agreed)
            n = sum((-1) ** (s ^ agreed).bit_count() * at_least.get((known, s), 0) for s in wider)
            if n:
                exactly[known, agreed] = n
    return exactly


@dataclass(frozen=True)
class Mixture:
    """Share of links among all pairs, and how often each point agrees among links and among other pairs."""

    share: float
    links: tuple[float, ...]
    others: tuple[float, ...]

    def parts(self, known: int, agreed: int) -> tuple[float, float]:
        """Likelihood of a pair as a link and as another pair."""
        link, other = self.share, 1 - self.share
        for i, (m, u) in enumerate(zip(self.links, self.others)):
            if known >> i & 1:
                link *= m if agreed >> i & 1 else 1 - m
                other *= u if agreed >> i & 1 else 1 - u
        return link, other

    def probability(self, known: int, agreed: int) -> float:
        link, other = self.parts(known, agreed)
        return link / (link + other) if link + other else 0.0


NO_PAIRS = Mixture(0.0, (0.0,) * len(POINTS), (0.0,) * len(POINTS))


def fit_mixture(counts: dict[tuple[int, int], int], steps: int = 20_000, tolerance: float = 1e-12) -> Mixture:
    """The two-class mixture of greatest likelihood, points being independent within a class.

    Expectation-maximisation starts from links that nearly always agree and stops
    once no estimate moves by more than ``tolerance`` of itself.
    """
    total = sum(counts.values())
    rates = []
    for i in range(len(POINTS)):
        seen = sum(n for (known, _), n in counts.items() if known >> i & 1)
        rates.append(sum(n for (_, agreed), n in counts.items() if agreed >> i & 1) / seen if seen else 0.0)
    alike = sum(n for (known, agreed), n in counts.items() if agreed & 1 and agreed == known)
    now = Mixture(min(0.5, max(alike, 1) / total), (0.95,) * len(POINTS), tuple(rates))
    for _ in range(steps):
        sums = defaultdict(float)
        for (known, agreed), n in counts.items():
            link = n * now.probability(known, agreed)
            sums["links"] += link
            for i in range(len(POINTS)):
                if known >> i & 1:
                    for side, weight in (("m", link), ("u", n - link)):
                        sums[side, i] += weight
                        sums[side, i, "agreed"] += weight * (agreed >> i & 1)
        m, u = (tuple(sums[side, i, "agreed"] / sums[side, i] if sums[side, i] else 0.0 for i in range(len(POINTS))) for side in "mu")
        new = Mixture(sums["links"] / total, m, u)
        moved = max(abs(x - y) / max(x, y, 1e-300) for x, y in zip((new.share, *new.links, *new.others), (now.share, *now.links, *now.others)))
        now = new
        if moved <= tolerance:
            break
    return now if now.links[0] >= now.others[0] else Mixture(1 - now.share, now.others, now.links)


def likely_pairs(deaths: DataFrame, persons: DataFrame, counts: dict[tuple[int, int], int], fitted: Mixture, least: float) -> DataFrame:
    """Columns of the registration, ``census_person_id`` and ``probability`` for every pair of at least ``least``.

    Records are joined on all points in which a likely pair agrees, once for each such set of points.
    """
    likely = {pair: p for pair in counts if (p := fitted.probability(*pair)) >= least}
    subsets = sorted({agreed for _, agreed in likely}) or [SUBSETS - 1]
    pairs = _joined(_keyed_deaths(deaths, subsets), _keyed_persons(persons, subsets))
    agree = [
        F.col("date_a") == F.col("date_b"), F.col("sex_a") == F.col("sex_b"), F.abs(F.col("age_a") - F.col("age_b")) <= 1,
        F.array_contains("region_a", F.col("region_b")),
    ]
    agreed = sum((F.coalesce(same, F.lit(False)).cast("int") * (1 << i) for i, same in enumerate(agree)), F.lit(0))
    known = F.col("known_a").bitwiseAND(F.col("known_b"))
    probability = F.lit(None).cast("double")
    for (k, a), p in likely.items():
        probability = F.when((known == k) & (agreed == a), p).otherwise(probability)
    found = pairs.where(agreed == F.col("subset_a")).withColumn("probability", probability).where("probability IS NOT NULL")
    return found.select("death_a.*", F.col("census_person_id_b").alias("census_person_id"), "probability")


def agreement_rates(spark, fitted: Mixture) -> DataFrame:
    """Per point, how often it agrees among links and among other pairs."""
    return spark.createDataFrame(list(zip(POINTS, fitted.links, fitted.others)), "point string, links double, others double")
