"""A clean death register, one row per person, kept current while registrations arrive.

Every micro-batch adds its own valid registrations, one per person, in a folder
named after the batch. The register is the latest registration of each person over
all batches, so a batch costs no more than its own rows, and one that is run
again after a stop only replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.functions import parse_compact_date
from cohortlens.sources.sinks import write_parquet
from cohortlens.sources.tables import DEATHS_SCHEMA
from cohortlens.streaming.coverage import read_stream

REGISTER = "nhsno string, dod date, dor date, ageinyrs int, sex int, pcdr string"


def clean_registrations(registrations: DataFrame) -> DataFrame:
    """Registrations with a valid date of death, their patient number trimmed and in upper case."""
    return registrations.select(
        F.nullif(F.upper(F.trim("NHSNO")), F.lit("")).alias("nhsno"), parse_compact_date("DOD").alias("dod"), parse_compact_date("DOR").alias("dor"), "ageinyrs", "sex", "pcdr"
    ).where("dod IS NOT NULL")


def latest_registrations(clean: DataFrame) -> DataFrame:
    """One row per patient number: the latest registered, then the latest death; rows without a number once each."""
    latest = F.max(F.struct("dor", "dod", "ageinyrs", "sex", "pcdr")).alias("last")
    known = clean.where("nhsno IS NOT NULL").groupBy("nhsno").agg(latest)
    return known.select("nhsno", "last.dod", "last.dor", "last.ageinyrs", "last.sex", "last.pcdr").unionByName(clean.where("nhsno IS NULL").distinct())


def run_death_register_stream(
    spark: SparkSession, source: str, work_dir: str, glob: str | None = None, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; :func:`current_register` reads the register under ``work_dir``.

    Registrations without a valid date of death go to ``<work_dir>/quarantine`` unchanged.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch.where(parse_compact_date("DOD").isNull()), os.path.join(work_dir, "quarantine", f"batch={batch_id}"))
        write_parquet(latest_registrations(clean_registrations(batch)), os.path.join(work_dir, "registrations", f"batch={batch_id}"))

    writer = read_stream(spark, source, DEATHS_SCHEMA, files_per_batch, glob).writeStream.option("checkpointLocation", os.path.join(work_dir, "checkpoint")).foreachBatch(sink)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def current_register(spark: SparkSession, work_dir: str) -> DataFrame:
    """The register over all batches written so far."""
    batches = spark.read.schema(f"{REGISTER}, batch long").parquet(os.path.join(work_dir, "registrations"))
    return latest_registrations(batches.drop("batch"))
