"""Moving a random middle of each text to its end, so that a model learns to fill gaps.

A text is cut between units: runs of ASCII letters and single other characters.
Units are found on the UTF-8 bytes, eight at a time in 64-bit words, in blocks of
fixed size, so a text of any length needs the same memory beyond its own bytes.
Spark draws the cuts, moves the pieces and puts them back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK = 1 << 19
ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
LOW_SEVEN = np.uint64(0x7F7F7F7F7F7F7F7F)
CUTS = "units long, prefix_chars long, middle_chars long"


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """The marks of all words but the last, each moved to the byte before."""
    return (marks[:-1] >> np.uint64(8)) | (marks[1:] << np.uint64(56))


def _marks(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """High bits of the bytes that end a unit, and of those that start a character.

    ``block`` is a number of whole words and one more word that holds the byte after them.
    """
    word = block.view("<u8")
    folded = (word | (ONES * np.uint64(0x20))) & LOW_SEVEN
    letter = (folded + ONES * np.uint64(0x80 - ord("a"))) & ~(folded + ONES * np.uint64(0x7F - ord("z"))) & ~word & HIGH
    inner = word & ~(word << np.uint64(1)) & HIGH
    return HIGH & ~_next_byte(inner) & ~(letter[:-1] & _next_byte(letter)), HIGH & ~inner[:-1]


@dataclass(frozen=True)
class Marks:
    """One kind of mark in a block's words, with the marks before each word."""

    word: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, word: np.ndarray) -> Marks:
        return cls(word, np.concatenate([[0], np.cumsum(np.bitwise_count(word), dtype=np.int64)]))

    def below(self, byte: np.ndarray) -> np.ndarray:
        """Marks on the bytes before each given one."""
        at = np.minimum(byte >> 3, len(self.word) - 1)
        under = np.where(byte >> 3 > at, ~np.uint64(0), (np.uint64(1) << ((byte & 7) * 8).astype(np.uint64)) - np.uint64(1))
        return self.before[at] + np.bitwise_count(self.word[at] & under)

    def select(self, rank: np.ndarray) -> np.ndarray:
        """The byte that carries the mark of each rank, from 1."""
        at = np.searchsorted(self.before, rank) - 1
        word, left = self.word[at], rank - self.before[at]
        for skip in range(1, 8):
            word = np.where(left > skip, word & (word - np.uint64(1)), word)
        lowest = word & (~word + np.uint64(1))
        return at * 8 + (np.bitwise_count(lowest - np.uint64(1)) >> 3)


def _blocks(raw: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[int, Marks, Marks]]:
    """Start, unit ends and character starts of each block of the rows' bytes; a row's end also ends a unit."""
    last = np.unique(at[1:][np.diff(at) > 0]) - 1
    for lo in range(0, len(raw) + 1, size):
        part = raw[lo : lo + size + 1]
        block = np.zeros(size + 8, np.uint8)
        block[: len(part)] = part
        ends, starts = _marks(block)
        here = last[np.searchsorted(last, lo) : np.searchsorted(last, lo + size)] - lo
        np.bitwise_or.at(ends, here >> 3, np.uint64(0x80) << ((here & 7) * 8).astype(np.uint64))
        yield lo, Marks.of(ends), Marks.of(starts)


def cut_texts(texts: pa.Array, a: np.ndarray, b: np.ndarray, size: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and characters in its prefix and its middle.

    With ``n`` units, the prefix ends after the smaller of ``a % (n + 1)`` and
    ``b % (n + 1)`` units and the middle after the larger.
    """
    raw, at = text_bytes(texts)
    units, chars = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    totals = [(0, 0)]
    for lo, ends, starts in _blocks(raw, at, size):
        here = slice(np.searchsorted(at, lo), np.searchsorted(at, lo + size))
        units[here] = totals[-1][0] + ends.below(at[here] - lo)
        chars[here] = totals[-1][1] + starts.below(at[here] - lo)
        totals.append((totals[-1][0] + ends.before[-1], totals[-1][1] + starts.before[-1]))
    n = np.diff(units)
    cuts = np.sort(np.stack([a % (n + 1), b % (n + 1)], axis=1), axis=1)
    rank = (units[:-1, None] + cuts).ravel()
    reach = np.zeros(len(rank), np.int64)
    for (lo, ends, starts), (units_before, chars_before) in zip(_blocks(raw, at, size), totals):
        here = slice(np.searchsorted(rank, units_before, "right"), np.searchsorted(rank, units_before + ends.before[-1], "right"))
        if here.start < here.stop:
            reach[here] = chars_before + starts.below(ends.select(rank[here] - units_before) + 1)
    reach = reach.reshape(-1, 2)
    return n, reach[:, 0] - chars[:-1], reach[:, 1] - reach[:, 0]


def _cuts() -> Callable[..., Column]:
    @F.arrow_udf(CUTS)
    def cuts(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        found = cut_texts(text, a.to_numpy(zero_copy_only=False), b.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in found], ["units", "prefix_chars", "middle_chars"])

    return cuts


def draw(seed: int, doc_id: Column, i: int) -> Column:
    """The ``i``-th of eight numbers below 2^32 that depend on nothing but the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def piece(mark: str) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        for end in (PREFIX, SUFFIX, MIDDLE):
            rest = F.split_part(rest, F.lit(end), F.lit(1))
        return rest

    return F.when(form == "plain", output).otherwise(F.concat(piece(PREFIX), piece(MIDDLE), piece(SUFFIX)))


def fill_in_middle(docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with a column ``fim``: ``units``, ``form``, ``output``, ``prefix_chars`` and ``middle_chars``.

    ``percent`` of the texts are cut at two random places between units.
    ``form`` says how ``output`` holds the pieces: ``psm`` as prefix, suffix, middle;
    ``spm``, for ``suffix_first`` percent of the cut texts, as suffix, prefix,
    middle. Each piece follows its mark. All other texts are ``plain``: unchanged,
    with null lengths. So are empty texts and texts that hold a mark themselves.

    Null texts count as empty, null ids as one id. Repeated rows are cut alike, and
    an input column ``fim`` is replaced.
    """
    value, key = F.coalesce(F.col(text), F.lit("")), F.col(doc_id)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= value.contains(mark)
    form = F.when((value == "") | marked | (draw(seed, key, 2) % 100 >= percent), "plain").when(draw(seed, key, 3) % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.withColumn("fim", _cuts()(value, draw(seed, key, 0), draw(seed, key, 1))).withColumn("fim", F.col("fim").withField("form", form))
    first, middle = F.col("fim.prefix_chars").cast("int"), F.col("fim.middle_chars").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(value, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(value, first + middle + 1, F.length(value)))
    output = (
        F.when(F.col("fim.form") == "plain", value)
        .when(F.col("fim.form") == "psm", F.concat(prefix, suffix, F.lit(MIDDLE), F.substring(value, first + 1, middle)))
        .otherwise(F.concat(suffix, prefix, F.lit(MIDDLE), F.substring(value, first + 1, middle)))
    )
    moved = F.col("fim.form") != "plain"
    return cut.withColumn(
        "fim",
        F.struct(
            "fim.units", "fim.form", output.alias("output"), F.when(moved, F.col("fim.prefix_chars")).alias("prefix_chars"), F.when(moved, F.col("fim.middle_chars")).alias("middle_chars")
        ),
    )
