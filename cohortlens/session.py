"""Session settings for running the analyses, and the shared folder for written outputs."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import SparkSession

# Settings that suit these jobs at any scale: adaptive execution re-plans
# joins from real sizes, coalesces small shuffle partitions and splits skewed
# ones (a placeholder patient number can hold a large share of episodes).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def sizing_conf(
    input_bytes: int,
    total_cores: int,
    shuffled_fraction: float = 0.1,
    partition_bytes: int = 256 * 1024**2,
) -> dict[str, str]:
    """Scan and shuffle settings for reading ``input_bytes`` on ``total_cores`` cores.

    The largest shuffle of these analyses carries a few narrow columns of the
    biggest table (patient number, birth date, year, type), about
    ``shuffled_fraction`` of its bytes before map-side de-duplication. The
    initial partition count aims at ``partition_bytes`` per shuffle partition
    (so a task's share fits executor memory without spilling much), at least
    three per core; adaptive execution then coalesces small partitions to the
    advisory size and splits skewed ones. Scans are split at the same size.
    """
    shuffled = input_bytes * shuffled_fraction
    parts = max(3 * total_cores, math.ceil(shuffled / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


def build_session(master: str | None = None, app_name: str = "cohortlens", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``; ``master`` only for local runs."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Only a local-mode session with neither set gets a fresh scratch folder
    (set as its checkpoint folder); on a cluster an unset folder is an error,
    because a machine-local folder is not visible to every executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.removeprefix("file:")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    d = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder for the outputs of one named job."""
    return os.path.join(shared_dir(spark), name)
