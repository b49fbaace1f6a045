"""Finding benchmark items in documents, also where words were changed, added or left out.

Every word triple of an item is a seed, so a copy is found as long as three words
in a row are left of it. Passages around the seeds are aligned with the item by
Smith-Waterman, which scores edited and paraphrased copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saving import saved
from .text import SPACE, Words, mix, pieces, words

SEPARATORS = SPACE.copy()
SEPARATORS[[b for b in range(128) if not chr(b).isalnum()]] = True
GRAM = 3
REACH = 48
SIEVE = 1 << 22
MATCH, MISMATCH, GAP = 2, -1, -1
BATCH_CELLS = 1 << 20


def grams(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``GRAM`` words, 0 where it would leave its text, and the words' own hashes."""
    hashes = found.hashes()
    out = np.zeros(len(hashes), np.uint64)
    if len(hashes) >= GRAM:
        key = np.zeros(len(hashes) - GRAM + 1, np.uint64)
        for i in range(GRAM):
            key = mix(key + hashes[i : len(hashes) - GRAM + 1 + i])
        out[: len(key)] = key
        last = (found.first[1:, None] - 1 - np.arange(GRAM - 1)).ravel()
        last = last[(last >= np.repeat(found.first[:-1], GRAM - 1))]
        out[last] = 0
    return out, hashes


def hashed_items(items: DataFrame) -> DataFrame:
    """Columns ``item_id``, ``words`` (their hashes), ``grams`` (the distinct word triples) and ``item``, which tells items apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), SEPARATORS)
                keys, hashes = grams(found)
                spans = list(zip(found.first, found.first[1:]))
                held = [np.unique(keys[a:b][keys[a:b] != 0]).view(np.int64) for a, b in spans]
                columns = [piece.column("item_id"), pa.array([hashes[a:b].tobytes() for a, b in spans], pa.binary()), pa.array(held, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["item_id", "words", "grams"])

    hashed = items.mapInArrow(run, f"item_id {items.schema['item_id'].dataType.simpleString()}, words binary, grams array<long>")
    return hashed.withColumn("item", F.xxhash64("item_id", "words")).dropDuplicates(["item"])


def sieve(keys: DataFrame) -> Broadcast:
    """A fixed half megabyte of bits that tells most other triples apart from those in ``gram``."""
    held = keys.select(F.pmod("gram", F.lit(SIEVE)).alias("bit")).distinct().toPandas()["bit"].to_numpy()
    bits = np.zeros(SIEVE, bool)
    bits[held] = True
    return keys.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))


def sifted(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Places of the triples that may be among the sieve's."""
    at = (keys & np.uint64(SIEVE - 1)).astype(np.int64)
    return np.flatnonzero(((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1) & (keys != 0))


def seeded_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Passages of ``docs`` within ``REACH`` words of a seed, those that overlap joined, with the ``grams`` that may be seeds."""
    bits = sieve(seeds)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), SEPARATORS)
                keys, hashes = grams(found)
                at = sifted(keys, bits.value)
                if not len(at):
                    continue
                row = found.rows[at]
                opens = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (np.diff(at) > 2 * REACH)]))
                closes = np.append(opens[1:], len(at))
                row = row[opens]
                low = np.maximum(at[opens] - REACH, found.first[row])
                high = np.minimum(at[closes - 1] + REACH + GRAM, found.first[row + 1])
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id").take(pa.array(row)), pa.array(low - found.first[row]), pa.array([np.unique(keys[at[a:b]]).view(np.int64) for a, b in zip(opens, closes)], pa.list_(pa.int64())),
                     pa.array([hashes[a:b].tobytes() for a, b in zip(low, high)], pa.binary())],
                    ["doc_id", "start", "grams", "passage"],
                )

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, grams array<long>, passage binary")


def seeded_pairs(passages: DataFrame, items: DataFrame, seeds: DataFrame) -> DataFrame:
    """Each passage with every item that shares a seed with it.

    The seeds are looked up without any words, so a triple that is frequent in
    the documents or an item with many triples moves narrow rows only.
    """
    passages = passages.withColumn("place", F.xxhash64("doc_id", "start", "passage"))
    met = passages.select("place", F.explode("grams").alias("gram")).join(seeds, "gram").select("place", "item").distinct()
    return met.join(items.select("item", "item_id", "words"), "item").join(passages.drop("grams"), "place")


def smith_waterman(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Best local alignment score of each passage with its item, all pairs row by row together."""
    wide, tall = max(map(len, passages)), max(map(len, items))
    a, b = np.zeros((len(passages), wide), np.uint64), np.ones((len(items), tall), np.uint64)
    for i, (x, y) in enumerate(zip(passages, items)):
        a[i, : len(x)], b[i, : len(y)] = x, y
    score, best = np.zeros((len(a), wide + 1), np.int32), np.zeros(len(a), np.int32)
    slope = -GAP * np.arange(wide + 1, dtype=np.int32)
    for j in range(tall):
        step = np.where(a == b[:, j : j + 1], MATCH, MISMATCH).astype(np.int32)
        fresh = np.maximum(score + GAP, 0)
        fresh[:, 1:] = np.maximum(fresh[:, 1:], score[:, :-1] + step)
        score = np.maximum.accumulate(fresh + slope, axis=1) - slope
        np.maximum(best, score.max(axis=1), out=best)
    return best


def aligned(pairs: DataFrame, least: float) -> DataFrame:
    """``pairs`` with ``score``: the alignment's share of the score of a perfect copy of the item.

    A score cannot exceed the share of the item's words that stand in the
    passage, so pairs where that is below ``least`` are left out unaligned.
    """
    kinds = {c: pairs.schema[c].dataType.simpleString() for c in ("doc_id", "item_id")}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, items = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("passage", "words"))
            longer = np.array([max(len(x), len(y)) for x, y in zip(passages, items)], np.int64)
            near = np.array([np.isin(y, x).sum() >= least * len(y) for x, y in zip(passages, items)], bool)
            order = np.flatnonzero(near)[np.argsort(longer[near], kind="stable")]
            score, at = np.zeros(len(passages)), 0
            while at < len(order):
                n = 1
                while at + n < len(order) and (n + 1) * longer[order[at + n]] <= BATCH_CELLS:
                    n += 1
                some = order[at : at + n]
                score[some] = smith_waterman([passages[i] for i in some], [items[i] for i in some]) / [MATCH * len(items[i]) for i in some]
                at += n
            found = pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"), batch.column("start"), pa.array(score)], ["doc_id", "item_id", "start", "score"])
            yield found.filter(pa.array(near & (score >= least)))

    return pairs.select("doc_id", "item_id", "start", "passage", "words").mapInArrow(run, f"doc_id {kinds['doc_id']}, item_id {kinds['item_id']}, start long, score double")


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Columns ``doc_id``, ``item_id``, ``start`` and ``score`` for each item found in a document.

    ``score`` is 1 for a whole copy and falls with every word changed, added or
    missing; pairs below ``least`` are left out, and so are copies that keep no
    three words in a row. Upper and lower case are alike in every alphabet.
    ``start`` is the word at which the best passage begins, the first of equals. Items of fewer than
    three words and null or empty texts match nothing; repeated items and
    documents are found under each id.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = saved(hashed_items(items.select("item_id", F.lower("text").alias("text"))))
    seeds = items.select("item", F.explode("grams").alias("gram"))
    pairs = seeded_pairs(saved(seeded_passages(docs, seeds)), items, seeds)
    best = F.max_by("start", F.struct("score", -F.col("start")))
    return aligned(pairs, least).groupBy("doc_id", "item_id").agg(best.alias("start"), F.max("score").alias("score"))


def without_contamination(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """Drop the documents that hold a benchmark item; all other rows and columns stay as they are."""
    return docs.join(contaminated(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
