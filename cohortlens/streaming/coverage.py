"""Death coverage by year and coding missingness kept current as rows arrive."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortlens.config import DEFAULT, StudyConfig
from cohortlens.functions import ratio
from cohortlens.operators.aggregates import lenient_sum
from cohortlens.operators.cohort import in_death_cohort
from cohortlens.operators.linkage import key_weights
from cohortlens.plans import coding, deaths
from cohortlens.sources.sinks import publish, replace_table
from cohortlens.sources.tables import DEATHS_SCHEMA, EPISODES_SCHEMA


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream the Parquet files arriving in folder ``source`` (optionally only names matching ``glob``)."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.parquet(source)


def death_coverage_updates(registrations: DataFrame, postcodes: DataFrame, census_weights: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Streaming per-year death coverage over the registrations seen so far.

    ``census_weights`` is the census reduced to one row per death number
    (see :func:`census_death_weights`); it and the directory are static
    sides of stream-static left joins.
    """
    geo = deaths.deaths_geocoded(registrations, postcodes, cfg)
    eng = geo.where(F.col("ctry") == cfg.england_code)
    linked = eng.join(census_weights, eng["nhsno"] == census_weights["link_key"], "left")
    return (
        linked.groupBy("dodyr")
        .agg(
            F.sum(F.coalesce(F.col("link_rows"), F.lit(1))).cast("long").alias("deaths"),
            lenient_sum("link_flag").alias("deaths_in_census"),
        )
        .withColumn("coverage", ratio("deaths_in_census", "deaths"))
    )


def census_death_weights(census: DataFrame) -> DataFrame:
    """Census rows per death number and how many are in the death cohort."""
    return key_weights(census, "nhsno_deaths", in_death_cohort())


def coding_missingness_updates(episodes: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Streaming missing-coding counts per year and type over the episodes seen so far."""
    return coding.coding_counts(coding.episode_coding_unified(episodes, cfg), cfg)


def _start(updates: DataFrame, checkpoint: str, finish, result_path: str, name: str, available_now: bool) -> StreamingQuery:
    def sink(batch: DataFrame, epoch_id: int) -> None:
        publish(finish(batch), result_path, order=epoch_id)

    w = updates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).queryName(name).foreachBatch(sink)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def run_death_coverage_stream(
    spark: SparkSession,
    source: str,
    postcodes: DataFrame,
    census: DataFrame,
    work_dir: str,
    cfg: StudyConfig = DEFAULT,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; :func:`read_published` reads the current table, always complete, from ``<work_dir>/result``.

    The census weights are saved once under ``work_dir`` before the stream
    starts, so each micro-batch joins a stored table instead of
    re-aggregating the census. The table is bucketed on the death number
    into as many buckets as the session has shuffle partitions: a
    micro-batch then shuffles only its own registrations to meet it, never
    the weights (streaming queries run without adaptive execution, so a
    large static side would otherwise be shuffled in every batch).
    """
    weights_path = os.path.join(work_dir, "census_death_weights")
    name = "census_death_weights_" + hashlib.sha1(os.path.abspath(work_dir).encode()).hexdigest()[:12]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_table(census_death_weights(census), name, path=weights_path, bucket_by=(buckets, "link_key"))
    weights = spark.table(name)
    stream = read_stream(spark, source, DEATHS_SCHEMA, files_per_batch, glob)
    updates = death_coverage_updates(stream, postcodes, weights, cfg)
    return _start(updates, os.path.join(work_dir, "checkpoint"), lambda b: b, os.path.join(work_dir, "result"), "death_coverage", available_now)


def run_coding_missingness_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    cfg: StudyConfig = DEFAULT,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; :func:`read_published` reads the current 22-row table from ``<work_dir>/result``."""
    stream = read_stream(spark, source, EPISODES_SCHEMA, files_per_batch, glob)
    updates = coding_missingness_updates(stream, cfg)

    def finish(batch: DataFrame) -> DataFrame:
        grid = coding.expected_groups(batch.sparkSession, cfg)
        return coding.finish_missingness(grid.join(F.broadcast(batch), ["year", "type"], "left"))

    return _start(updates, os.path.join(work_dir, "checkpoint"), finish, os.path.join(work_dir, "result"), "coding_missingness", available_now)
