"""Mixing document sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .saving import saved

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
MOST_BROADCAST = 100_000


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weight(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Add ``weight``: 1 to ``cycle``, repeating, over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def target_sizes(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target``: each source's share of all sources' words by ``weight``, at most ``most`` times its size.

    What the capped sources leave over goes to the others by weight until
    none is above its cap. In order of the share at which they reach their
    cap, the capped sources are a prefix, so one pass of running sums finds the
    common share of the rest. Needs one row per source.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cap = most * F.col("source_size")
    given = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    share = given / F.sum("weight").over(onwards)
    return (
        sources.withColumn("share", share)
        .withColumn("share", F.first(F.when(F.col("share") * F.col("weight") < cap, F.col("share")), ignorenulls=True).over(everything))
        .withColumn("target", F.coalesce(F.least(F.col("share") * F.col("weight"), cap), cap).cast("double"))
        .drop("share")
    )


def with_copies(docs: DataFrame, weigh=cyclic_weight, most: int = 3, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with a struct column ``mix`` of ``size``, ``source_size``, ``target`` and ``copies``.

    A source's repetition rate is its target over its size. A document gets
    the rate's whole part in copies, and one more if its seeded hash falls below a
    cut-off that stands for the fraction. Hashes are counted by size into bins
    per source, and the cut-off is the edge at which the copied words come
    nearest to the fraction; so a source of few or very uneven documents still
    comes near its target. The same input and seed always give the same copies.

    Texts that are null or without words have size 0. Null sources are one
    source. Repeated rows are decided alike. Empty input gives no rows. An input column
    ``mix`` is replaced.
    """
    counted = _counted(docs, weigh, most, seed, doc_id, text, source)
    return counted.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "mix"), "mix")


def _counted(docs: DataFrame, weigh=cyclic_weight, most: int = 3, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, beside its ``mix``."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source).alias("of"), word_count(F.col(text)).alias("size"), F.pmod(F.xxhash64(F.col(doc_id), F.lit(seed)), F.lit(BINS)).alias("bin")
    )
    bins = saved(rows.groupBy(F.col("of").alias("source"), "bin").agg(F.sum("size").alias("words")))
    rates = target_sizes(weigh(bins.groupBy("source").agg(F.sum("words").alias("source_size"))), most).select(
        F.col("source").alias("name"), "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate")
    )
    below = F.sum("words").over(Window.partitionBy("source").orderBy("bin"))
    wanted = (F.col("rate") - F.floor("rate")) * F.col("source_size")
    off = F.abs(F.col("below") - wanted)
    cuts = saved(
        bins.withColumn("below", below)
        .join(rates, F.col("source").eqNullSafe(F.col("name")))
        .groupBy("name", "source_size", "target", "rate")
        .agg(F.min(F.struct(off.alias("off"), (F.col("bin") + 1).alias("edge"))).alias("best"), F.first(wanted).alias("wanted"))
        .select("name", "source_size", "target", F.floor("rate").alias("whole"), F.when(F.col("best.off") < F.col("wanted"), F.col("best.edge")).otherwise(0).alias("edge"))
    )
    if cuts.count() <= MOST_BROADCAST:
        cuts = F.broadcast(cuts)
    copies = (F.col("whole") + (F.col("bin") < F.col("edge")).cast("int")).alias("copies")
    return rows.join(cuts, F.col("of").eqNullSafe(F.col("name"))).select("row", F.struct("size", "source_size", "target", copies).alias("mix"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it; columns stay as they are."""
    copies = F.col("mix.copies").cast("int")
    return _counted(docs, **options).select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")
