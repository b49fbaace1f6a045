"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints within ``radius`` bits of each other share at least one
value that lies within half the radius of both. So every fingerprint emits all
values within half the radius of itself, and a shuffle on those values brings
every such pair together, with no false meetings and no pairs to enumerate: all
that meet at a value can be linked to the smallest of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .graph import components
from .saving import saved
from .text import LOWER_BYTES, pieces

SEED = 42
LANES = np.uint64(0x0101010101010101)
THIRDS = (range(0, 21), range(21, 42), range(42, 64))


def shingle_hashes(text: str | None, width: int) -> list[int]:
    """XXH64 of every run of ``width`` words, single-spaced; of all words where there are fewer."""
    words = (text or "").encode().translate(LOWER_BYTES).split()
    if len(words) > width:
        return [xxh64_intdigest(b" ".join(x), SEED) for x in zip(*(words[i:] for i in range(width)))]
    return [xxh64_intdigest(b" ".join(words), SEED)] if words else []


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each stretch of ``counts[i]`` hashes, the bits set in more than half of them; 0 for none.

    Eight one-byte counters share a 64-bit word, so a stretch is summed in
    runs of at most 255 hashes before its counters are widened.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    counts = counts[full]
    first = np.cumsum(counts) - counts
    runs = -(-counts // 255)
    first_run = np.cumsum(runs) - runs
    at = np.repeat(first, runs) + 255 * (np.arange(runs.sum()) - np.repeat(first_run, runs))
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, at)
        ones = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8), first_run, axis=0, dtype=np.int64)
        most = (2 * ones > counts[:, None]).astype(np.uint8)
        out[full] |= np.ascontiguousarray(most).view("<u8").ravel().astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(text: pa.Array, width: int) -> np.ndarray:
    """The 64-bit SimHash of each text."""
    each = [shingle_hashes(x, width) for x in text.to_pylist()]
    counts = np.array([len(x) for x in each], np.int64)
    return majority_bits(np.array([h for x in each for h in x], np.uint64), counts)


def fingerprint_documents(docs: DataFrame, width: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                prints = fingerprints(piece.column("text"), width).view(np.int64)
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def flips(bits: Iterable[int], radius: int) -> list[int]:
    """Every mask of at most ``radius`` of the given bits, fewest bits first, as signed 64-bit integers."""
    return [signed(sum(1 << b for b in chosen)) for n in range(radius + 1) for chosen in combinations(bits, n)]


def with_possible_neighbours(prints: DataFrame, radius: int) -> DataFrame:
    """Drop fingerprints that surely have no other within ``radius`` bits.

    Of three thirds of 64 bits, the two that differ least hold at most two
    thirds of the differing bits. The same ball hashing on each pair of thirds
    therefore meets every true neighbour, with far fewer variants than on all
    bits; a fingerprint that is alone on all of them needs no further search.
    """
    reach = -(-(2 * radius // 3) // 2)
    keys = []
    for dropped in THIRDS:
        kept = [b for third in THIRDS if third is not dropped for b in third]
        keep = signed(sum(1 << b for b in kept))
        part = F.col("fingerprint").bitwiseAND(F.lit(keep))
        keys.append(F.transform(F.lit(flips(kept, reach)), part.bitwiseXOR))
    meeting = Window.partitionBy("key")
    return (
        prints.select("fingerprint", F.explode(F.concat(*keys)).alias("key"))
        .select("fingerprint", (F.min("fingerprint").over(meeting) != F.max("fingerprint").over(meeting)).alias("met"))
        .where("met")
        .select("fingerprint")
        .distinct()
    )


def neighbour_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``fingerprint``, ``other``) that connect all distinct fingerprints within ``radius`` bits.

    Not every pair gets its own row: all that meet at a value are linked to
    the smallest fingerprint within ``radius // 2`` of it, which is within
    ``radius`` of each of them.
    """
    masks = flips(range(64), -(-radius // 2))
    inner = sum(comb(64, n) for n in range(radius // 2 + 1))
    variants = with_possible_neighbours(prints, radius).select("fingerprint", F.posexplode(F.lit(masks)).alias("i", "flip"))
    meeting = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    return (
        variants.select("fingerprint", F.min(F.when(F.col("i") < inner, F.col("fingerprint"))).over(meeting).alias("other"))
        .where("fingerprint != other")
        .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= radius)
        .distinct()
    )


def simhash_groups(docs: DataFrame, width: int = 4, radius: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents are linked when their fingerprints over runs of ``width`` words
    differ in at most ``radius`` bits; ``component_id`` is the smallest id that
    can be reached over such links, a document's own id if it has none. Null
    and empty texts have fingerprint 0 and are linked like any other. Other
    columns are ignored; repeated rows give repeated rows.
    """
    prints = saved(fingerprint_documents(docs, width, doc_id, text))
    lowest = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    joined = components(neighbour_links(lowest.select("fingerprint"), radius), "fingerprint", "other")
    grouped = lowest.join(joined, lowest.fingerprint == joined.node, "left").select(
        "fingerprint", "lowest", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return prints.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def without_near_copies(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """Keep of each group of near copies the rows of its smallest ``doc_id``; columns stay as they are."""
    dropped = simhash_groups(docs, width, radius).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
