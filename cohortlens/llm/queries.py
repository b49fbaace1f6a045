"""The corpus operators applied to whole tables: functions of a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .decontamination import contaminated
from .fill_in_middle import fill_in_middle, restored
from .language_model import held_out_scores
from .line_dedup import without_repeated_lines
from .manifest import folded, manifest, proof_hash, row_hash
from .mixing import with_copies
from .quality import quality
from .secret_scan import secrets
from .sharding import kd_shards, text_size
from .simhash import simhash_groups
from .token_counts import token_counts
from .toxicity import train, with_toxicity
from .vector_search import nearest


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near copies."""
    groups = simhash_groups(table(spark, tables_dir, "documents"), width=4, radius=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3 takes, repeats counted."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"), "source")


def equal_byte_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, tables_dir, "documents").withColumns({"size": text_size(F.col("text")), "text_crc32": F.crc32(text.cast("binary"))})
    shards = kd_shards(docs, 8, keep=("doc_id", "size", "text_crc32"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return held_out_scores(table(spark, tables_dir, "documents"), held_out)


def token_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of greedy vocabulary tokens in every document."""
    return token_counts(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, edited copies included, with their alignment scores."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    network = train(docs, table(spark, tables_dir, "labels"), ~held_out)
    scored = with_toxicity(docs, network, "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def texts_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without runs of 50 words or more that occur earlier."""
    return without_repeated_lines(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth id."""
    return nearest(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from rules without any labels."""
    return quality(table(spark, tables_dir, "documents"))


def middles_moved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged to train on filling gaps, with hashes of the result and of the text put back."""
    docs = fill_in_middle(table(spark, tables_dir, "documents").select("doc_id", "text"))
    back = restored(F.col("fim.output"), F.col("fim.form"))
    hashes = [F.sha2(text.cast("binary"), 256).alias(name) for name, text in (("output_sha256", F.col("fim.output")), ("restored_sha256", back))]
    return docs.select("doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars", *hashes)


def verified_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the corpus's hash tree, checked after a seventh of the documents were changed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    other = row_hash(*(F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in columns))
    docs = table(spark, tables_dir, "documents").withColumn("changed_leaf", F.when(changed & F.col("n_chars").isNotNull(), other))
    rows = manifest(docs, columns, keep=("changed_leaf",))
    found = rows.withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), F.col("steps")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("steps")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; a source is an owner, a document a repository."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secrets(table(spark, tables_dir, "documents"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    base = F.filter("secrets", lambda s: s["kind"] != "bare")
    live = F.size(F.filter("secrets", lambda s: ~s["example"])).cast("long")
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"), live.alias("n_live"))
