"""Hospital results kept up to date year by year, without touching or rereading the other years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.plans.hospital import CONTACT_KEYS, hospital_contacts, in_table_family
from cohortlens.sources.sinks import publish, published, read_published

# Sketches of 2^14 registers: a standard error of 0.8%, at most 16 KB each.
SKETCH_SIZE = 14


def update_contacts(delivered: DataFrame, folder: str, years: list[int], cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Replace the contacts of ``years`` under ``folder`` by those of the delivered episodes; return what changed.

    One row per year and type with contacts before or after: ``n_before``,
    ``n_removed``, ``n_added`` and ``n_after``. Other years' files are not touched. Each
    year changes at once, when its new files are complete; an update that stopped can simply be run again.
    """
    spark = delivered.sparkSession
    contacts = hospital_contacts(delivered.where(F.col("year").isin(years)), cfg)
    before = published(spark, folder)
    publish(contacts, folder, "year", [str(y) for y in years])
    after = published(spark, folder)

    def rows(places: dict[str, str], old: int, new: int) -> list[DataFrame]:
        sides = F.lit(old).alias("old"), F.lit(new).alias("new")
        return [spark.read.schema(contacts.schema).parquet(*places.values()).select(*CONTACT_KEYS, *sides)] if places else []

    touched = {str(y) for y in years}
    kept = rows({y: p for y, p in after.items() if y not in touched}, 1, 1)
    compared = rows({y: p for y, p in before.items() if y in touched}, 1, 0) + rows({y: p for y, p in after.items() if y in touched}, 0, 1)
    both = compared[0] if len(compared) == 1 else compared[0].unionByName(compared[1])
    sides = both.groupBy(*CONTACT_KEYS).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    for other in kept:
        sides = sides.unionByName(other)
    old, new = F.col("old") == 1, F.col("new") == 1
    return sides.groupBy("year", "type").agg(F.count_if(old).alias("n_before"), F.count_if(old & ~new).alias("n_removed"), F.count_if(new & ~old).alias("n_added"), F.count_if(new).alias("n_after"))


def save_patient_sketches(episodes: DataFrame, folder: str, years: list[int], cfg: StudyConfig = DEFAULT) -> None:
    """Store one sketch of the distinct patients per type for each of ``years``; other years' episodes are not read."""
    seen = episodes.where(in_table_family(cfg) & F.col("year").isin(years) & F.col("newnhsno_hes").isNotNull())
    sketches = seen.groupBy("year", "type").agg(F.hll_sketch_agg("newnhsno_hes", SKETCH_SIZE).alias("sketch"))
    publish(sketches, folder, "year", [str(y) for y in years])


def read_patient_sketches(spark: SparkSession, folder: str) -> DataFrame:
    return read_published(spark, folder, "year int, type string, sketch binary")


def patients_over_spans(sketches: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Approximate distinct patients per type, and of ``All`` types, for every span of years that has any."""
    typed = sketches.select("year", "sketch", F.explode(F.array("type", F.lit(cfg.margin_label))).alias("type"))
    last = F.when(F.col("type") == cfg.emergency_type, cfg.emergency_last_year).otherwise(cfg.last_year)
    spans = typed.withColumn("first_year", F.explode(F.sequence(F.lit(cfg.first_year), "year"))).withColumn("last_year", F.explode(F.sequence("year", last)))
    return spans.groupBy("type", "first_year", "last_year").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_approx"))
