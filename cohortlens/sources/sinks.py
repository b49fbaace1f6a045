"""Outputs: versioned tables, replaced tables, Parquet and CSV result files.

All writers are whole-table replacements, so a rerun after a stop leaves one
complete output rather than a partial one next to an old one.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


CSV_ROWS = 1_000_000


def _partitioned(df: DataFrame, partition_by: list[str] | None):
    """A writer partitioned on ``partition_by``, rows first rebalanced on those columns.

    Without the rebalance every task would write one small file per
    partition value; with it adaptive execution groups each value's rows
    into tasks of the advisory size, splitting a large value over several.
    """
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    _partitioned(df, partition_by).mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a table as headed CSV, replacing what was there; :func:`read_csv_table` reads it back unchanged.

    NULL is an empty field, empty text a quoted one, and quotes are doubled.
    Text may hold line breaks, so a file is read by one task; files are
    therefore cut at ``CSV_ROWS`` rows.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("maxRecordsPerFile", CSV_ROWS)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def replace_table(
    df: DataFrame,
    name: str,
    path: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> str:
    """Drop catalog table ``name`` if it exists, then recreate it from ``df``.

    With ``path`` the table is external: each call writes a new folder under
    it, so results read from an earlier version stay readable (see
    :func:`read_current`). Otherwise its files live in the session's warehouse. ``bucket_by=(n, column)`` stores
    the rows hashed into ``n`` buckets on ``column`` (sorted within each), so
    later joins on that column with ``n`` shuffle partitions read the table
    without shuffling it.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    w = _partitioned(df, partition_by).mode("overwrite").format("parquet")
    if bucket_by:
        n, column = bucket_by
        w = w.bucketBy(n, column).sortBy(column)
    if path:
        w = w.option("path", os.path.join(path, uuid.uuid4().hex))
    w.saveAsTable(name)
    return name


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """The files that table ``name`` has now, whatever the name comes to stand for later."""
    place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return spark.read.schema(spark.table(name).schema).parquet(place.data_type)


PUBLISHED = "part string, order long, path string"


def publish(df: DataFrame, folder: str, by: str | None = None, parts: list[str] | None = None, order: int | None = None) -> None:
    """Make ``df`` the current state of ``folder``, or of the ``parts`` that its column ``by`` tells apart.

    Readers go on finding the old state until the new files are complete: each call
    writes a folder of its own and then adds one small file to the list of states, in
    which the greatest ``order`` counts (by default, one more than the last). A part
    without rows in ``df`` becomes empty; parts not named stay as they are.
    """
    spark, path = df.sparkSession, os.path.join(folder, uuid.uuid4().hex)
    if by is None:
        df.write.parquet(path)
        places = {"": path}
    else:
        _partitioned(df.withColumn("part", F.col(by).cast("string")), ["part"]).parquet(path)
        held = {r.part for r in spark.read.schema("part string").parquet(path).distinct().collect()}
        places = {part: os.path.join(path, f"part={part}") if part in held else None for part in parts or held}
    if order is None:
        order = 1 + max((r.order for r in _states(spark, folder)), default=0)
    spark.createDataFrame([(part, order, place) for part, place in places.items()], PUBLISHED).coalesce(1).write.mode("append").parquet(os.path.join(folder, "published"))


def _states(spark: SparkSession, folder: str) -> list:
    """The last state of each part under ``folder``."""
    try:
        states = spark.read.schema(PUBLISHED).parquet(os.path.join(folder, "published"))
    except AnalysisException:
        return []
    return states.groupBy("part").agg(F.max(F.struct("order", "path")).alias("last")).select("part", "last.*").collect()


def published(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the current state of each part under ``folder`` lies; empty parts are left out."""
    return {r.part: r.path for r in sorted(_states(spark, folder), key=lambda r: r.part) if r.path}


def read_published(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """The current state of all parts under ``folder``; ``schema`` is needed where there may be none."""
    places = published(spark, folder).values()
    if not places and schema is not None:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(*places)


def versioned_name(name: str, version: str) -> str:
    """Name of a snapshot: ``name`` with the caller's version suffix."""
    if not version or not version.replace("_", "").isalnum():
        raise ValueError(f"version suffix must be letters, digits or underscores: {version!r}")
    return f"{name}_{version}"


def save_snapshot(df: DataFrame, name: str, version: str, path: str | None = None) -> str:
    """Save ``df`` as table ``<name>_<version>``; saving the same version again replaces it whole."""
    return replace_table(df, versioned_name(name, version), path=path)


def mark_committed(spark: SparkSession, state_dir: str, name: str) -> None:
    """Record that output ``name`` was written completely (a one-row marker table)."""
    spark.range(1).selectExpr(f"'{name}' AS output").write.mode("overwrite").parquet(os.path.join(state_dir, f"output={name}"))


def completed_outputs(spark: SparkSession, state_dir: str) -> set[str]:
    """Names recorded by :func:`mark_committed` under ``state_dir``; none when it does not exist yet."""
    try:
        rows = spark.read.parquet(state_dir).select("output").distinct().collect()
    except AnalysisException:
        return set()
    return {r.output for r in rows}
