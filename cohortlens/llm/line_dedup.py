"""Deleting runs of lines that occur earlier in the corpus.

A document's lines are hashed and read in windows of whole lines that hold just
enough words. Every line of a repeated run that is long enough lies in a window
that repeats with it, so it is enough to group equal windows and delete the lines
of all but the first. Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .saving import saved

WORD = r"[^\x20\x09-\x0D]+"
DOC = ("doc", "version")
STEP = 1 << 24


def hashed_lines(docs: DataFrame) -> DataFrame:
    """One narrow row per line: its document, place, hash, words and ``start``, which orders a document's lines.

    ``start`` counts the words before the line in steps of ``STEP`` and adds its
    place, so that lines without words have an order of their own too.
    """
    each = F.transform(F.split("text", "\n", -1), lambda line: F.struct(F.xxhash64(line).alias("hash"), F.regexp_count(line, F.lit(WORD)).alias("words")))
    rows = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"), F.posexplode(each).alias("at", "line"))
    before = Window.partitionBy(*DOC).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select(*DOC, "at", "line.*").distinct().withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)) * STEP + F.col("at"))


def windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest windows of ``min_words`` words or more that start or end at a line.

    ``at`` and ``to`` are a window's first and last line, ``key`` is a hash of all its
    lines and ``hash`` that of the line it was read from. A line near the start of a
    run lies in a window that starts there, one near its end in a window that ends
    there, so the windows within a run cover all its lines.
    """
    doc = Window.partitionBy(*DOC)
    reach = min_words * STEP - 1
    ahead, back = doc.orderBy("start").rangeBetween(0, reach), doc.orderBy("end").rangeBetween(-reach, 0)

    def window(frame: Window, at: Column, to: Column) -> Column:
        return F.struct(at.alias("at"), to.alias("to"), F.xxhash64(F.collect_list("hash").over(frame)).alias("key"), F.sum("words").over(frame).alias("held"))

    read = lines.withColumn("end", F.col("start") + F.col("words").cast("long") * STEP).select(
        *DOC, "hash", "words", window(ahead, F.col("at"), F.max("at").over(ahead)).alias("ahead"), window(back, F.min("at").over(back), F.col("at")).alias("back")
    )
    # A window that would be too short without its last line is already read from its first.
    other = F.when(F.col("back.held") - F.col("words") >= min_words, F.col("back"))
    return read.select(*DOC, "hash", F.explode(F.array("ahead", other)).alias("window")).select(*DOC, "hash", "window.*").where(F.col("held") >= min_words).drop("held")


def repeated_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines in runs of ``min_words`` words or more that also stand, in the same order, at an earlier place."""
    read = saved(windows(lines, min_words))
    place = F.struct(*DOC, "at")
    first = read.groupBy("key", "hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = read.join(first, ["key", "hash"]).where(place > F.col("first")).select(*DOC, "at", "to")
    before = Window.partitionBy(*DOC).orderBy("at", "to").rowsBetween(Window.unboundedPreceding, -1)
    fresh = later.withColumn("at", F.greatest("at", F.max("to").over(before) + 1)).where("at <= to")
    return fresh.select(*DOC, F.explode(F.sequence("at", "to")).alias("at"))


def without_repeated_lines(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``text`` without its repeated runs, and ``removed``, the number of lines deleted.

    Documents come in the order of their ids; of a run that repeats, the first
    place stays. A later exact copy of ``min_words`` words or more loses all its lines
    and has empty text. Every run of that many words is found and deleted whole.
    Null texts and rows without an id stay as they are; repeated rows are treated alike.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    gone = repeated_lines(saved(hashed_lines(docs)), min_words).groupBy(*DOC).agg(F.collect_set("at").alias("gone"))
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("gone", i))
    joined = docs.join(gone, (F.col("doc_id") == F.col("doc")) & (F.xxhash64("text") == F.col("version")), "left")
    return joined.select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed"))
