"""From raw documents to shards ready for training a language model.

Each stage works on all documents the one before it kept, and its result is
written before the next starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import without_contamination
from cohortlens.llm.mixing import mixed
from cohortlens.llm.sharding import kd_shards
from cohortlens.llm.simhash import without_near_copies
from cohortlens.llm.toxicity import train, without_toxic
from cohortlens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity network, trained on the labelled ones, rejects."""
    network = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return without_toxic(docs, network)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints differ in at most 4 bits."""
    return without_near_copies(docs, width=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark items, also edited ones."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources stand at their target weights."""
    return mixed(docs)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add to every row its place in one of eight shards of near-equal bytes."""
    return kd_shards(docs, 8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the results lie in a new folder under the shared one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, f"corpus-{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
