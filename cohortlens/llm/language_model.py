"""Scoring texts with an n-gram language model whose counts live in a log-frequency Bloom filter.

Word-pair counts are quantised to a short scale of levels, and a pair at level
``q`` is entered once for every level up to ``q``. Its count is read back by probing
levels from the first until one is missing: a pair never reads too low, and
reads too high with the small chance of a false positive. Word counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .saving import saved
from .text import Words, mix, pieces, row_sums, words

END = mix(np.array([2], np.uint64))[0]
LEVELS = np.unique(np.round(1.3 ** np.arange(120)).astype(np.int64))
PROBES = 5
WORD_BITS = 64
BITS_PER_ENTRY = 12
CLASSES = 64
GATHERED = 4 << 20
WEIGHTS = np.linspace(0.0, 0.98, 50)
# Gains are told apart in steps of an eighth of a power of two; the first of the bins is for a gain of 0.
GAIN_STEPS, GAIN_BINS = 8, 1024


@dataclass(frozen=True)
class Tokens:
    """Each text's word hashes followed by one end token, and the key of each token with the one before it."""

    token: np.ndarray
    pair: np.ndarray
    first: np.ndarray


def pair_keys(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    return mix(context * np.uint64(3) + token)


def tokens(found: Words) -> Tokens:
    first = found.first + np.arange(len(found.first))
    token = np.full(first[-1], END, np.uint64)
    token[np.arange(len(found.start)) + found.rows] = found.hashes()
    context = np.concatenate([[END], token[:-1]]).astype(np.uint64)
    return Tokens(token, pair_keys(context, token), first)


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Parts of equal width over the range of keys, in the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of their counts."""
    if counts is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts, at) if len(at) else counts


def places(keys: np.ndarray, level: int, words: np.ndarray | int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The filter word that stands for each key at a level, and the bits within it."""
    where = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    word = ((where >> np.uint64(32)) * np.asarray(words, np.uint64) >> np.uint64(32)).astype(np.int64)
    return word, [(where * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58 - 6 * i)) & np.uint64(WORD_BITS - 1) for i in range(PROBES)]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter holding the level of each key's count."""
    level = np.searchsorted(LEVELS, counts, side="right")
    size = max(1, -(-int(level.sum()) * BITS_PER_ENTRY // WORD_BITS))
    bits = np.zeros(size * WORD_BITS, bool)
    for q in range(1, int(level.max(initial=0)) + 1):
        keys = keys[level >= q]
        level = level[level >= q]
        word, within = places(keys, q, size)
        for bit in within:
            bits[word * WORD_BITS + bit.astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass(frozen=True)
class Slice:
    """Counts of the keys of consecutive parts; keys of other parts read 0."""

    parts: int
    low: int
    words: np.ndarray
    counts: np.ndarray
    filter: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    def word_counts(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(keys), np.int64)
        distinct, back = np.unique(keys, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, distinct), len(self.words) - 1)
        return np.where(self.words[at] == distinct, self.counts[at], 0).astype(np.int64)[back]

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), np.int64)
        part = part_of(keys, self.parts) - self.low
        left = np.flatnonzero((part >= 0) & (part < len(self.sizes)))
        keys, sizes, offsets = keys[left], self.sizes[part[left]], self.offsets[part[left]]
        for q, count in enumerate(LEVELS, 1):
            if not len(left):
                break
            word, within = places(keys, q, sizes)
            mask = np.zeros(len(left), np.uint64)
            for bit in within:
                mask |= np.uint64(1) << bit
            held = np.flatnonzero(self.filter[word + offsets] & mask == mask)
            left, keys, sizes, offsets = left[held], keys[held], sizes[held], offsets[held]
            out[left] = count
        return out


def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[list[Tokens]]:
    """Tokens of consecutive texts, about ``GATHERED`` at a time."""
    found, held = [], 0
    for batch in batches:
        for piece in pieces(batch):
            found.append(tokens(words(piece.column("text"))))
            held += len(found[-1].token)
            if held > GATHERED:
                yield found
                found, held = [], 0
    if found:
        yield found


def count_parts(texts: DataFrame, parts: int) -> DataFrame:
    """Exact word counts and a filter of word-pair counts for each part of the keys.

    A task sums its own counts per part before they are shuffled, so a frequent
    word costs one entry per batch, and parts hold nearly equal numbers of keys.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in gathered(batches):
            columns: dict[str, list] = {"part": list(range(parts))}
            for kind in ("token", "pair"):
                keys, n = summed(np.concatenate([getattr(x, kind) for x in found]))
                cuts = np.searchsorted(part_of(keys, parts), np.arange(parts + 1))
                columns[kind] = [keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                columns[f"{kind}_n"] = [n[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_pydict(columns, pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in list(columns)[1:])]))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got: dict[int, list[dict]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                got.setdefault(row["part"], []).append(row)
        for part, rows in got.items():
            (keys, n), (pairs, pair_n) = (
                summed(np.frombuffer(b"".join(r[kind] for r in rows), np.uint64), np.frombuffer(b"".join(r[f"{kind}_n"] for r in rows), np.uint32).astype(np.int64))
                for kind in ("token", "pair")
            )
            built = build_filter(pairs, pair_n)
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "words": [keys.tobytes()], "counts": [np.minimum(n, 0xFFFFFFFF).astype(np.uint32).tobytes()], "filter": [built], "tokens": [int(n.sum())], "distinct": [len(keys)], "bytes": [12 * len(keys) + len(built)]},
                pa.schema([("part", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("filter", pa.binary()), ("tokens", pa.int64()), ("distinct", pa.int64()), ("bytes", pa.int64())]),
            )

    counted = texts.mapInArrow(count, "part int, token binary, token_n binary, pair binary, pair_n binary")
    return counted.repartitionById(parts, "part").mapInArrow(
        merge, "part int, words binary, counts binary, filter binary, tokens long, distinct long, bytes long"
    )


def slice_ranges(counts: DataFrame, most: int) -> list[tuple[int, int]]:
    """Runs of parts of at most ``most`` bytes together; a single part may be larger."""
    ranges, held = [], most + 1
    for part, size in sorted((r.part, r.bytes) for r in counts.select("part", "bytes").collect()):
        if held + size > most:
            ranges.append((part, part))
            held = 0
        ranges[-1] = (ranges[-1][0], part)
        held += size
    return ranges or [(0, 0)]


def load_slice(counts: DataFrame, parts: int, low: int, high: int) -> Slice:
    columns = ("words", "counts", "filter")
    held = [[np.zeros(0, kind)] * (high - low + 1) for kind in (np.uint64, np.uint32, np.uint64)]
    held[2] = [np.zeros(1, np.uint64)] * (high - low + 1)
    for row in counts.where(F.col("part").between(low, high)).select("part", *columns).toLocalIterator():
        for parts_held, name in zip(held, columns):
            parts_held[row.part - low] = np.frombuffer(row[name], parts_held[0].dtype)
    sizes = np.array([len(x) for x in held[2]], np.int64)
    joined = []
    while held:
        joined.append(np.concatenate(held.pop(0)))
    return Slice(parts, low, *joined, sizes, np.cumsum(sizes) - sizes)


@dataclass(frozen=True)
class Found:
    """Tokens of consecutive texts with the corpus counts found for each token and its pair with the one before."""

    token: np.ndarray
    first: np.ndarray
    word: np.ndarray
    pair: np.ndarray

    @property
    def context(self) -> np.ndarray:
        """The count of the token before; before a text's first token stands the end token."""
        return np.concatenate([self.word[self.first[1:2] - 1], self.word[:-1]])

    @staticmethod
    def start(text: pa.Array) -> Found:
        found = tokens(words(text))
        zeros = np.zeros(len(found.token), np.int64)
        return Found(found.token, found.first, zeros, zeros)

    @staticmethod
    def unpack(state: pa.Array) -> Found:
        rows = [np.frombuffer(x, np.int64).reshape(3, -1) for x in state.to_pylist()]
        token, word, pair = np.concatenate(rows, axis=1)
        return Found(token.view(np.uint64), np.concatenate([[0], np.cumsum([x.shape[1] for x in rows])]), word, pair)

    def pack(self) -> pa.Array:
        rows = np.stack([self.token.view(np.int64), self.word, self.pair])
        return pa.array([np.ascontiguousarray(rows[:, a:b]).tobytes() for a, b in zip(self.first, self.first[1:])], pa.binary())

    def look_up(self, held: Slice) -> Found:
        context = np.concatenate([[END], self.token[:-1]]).astype(np.uint64)
        pair = held.pair_counts(pair_keys(context, self.token))
        return Found(self.token, self.first, self.word + held.word_counts(self.token), self.pair + pair)


@dataclass(frozen=True)
class LanguageModel:
    """Corpus counts in parts, and the interpolation weight of word pairs by how often their context was seen."""

    counts: DataFrame
    parts: int
    ranges: list[tuple[int, int]]
    slices: dict[int, Broadcast]
    tokens: int
    distinct: int
    weight: np.ndarray | None = None

    def slice(self, i: int) -> Broadcast:
        """One slice on the workers; only one is held at a time."""
        if i not in self.slices:
            for old in self.slices.values():
                old.unpersist()
            self.slices.clear()
            self.slices[i] = self.counts.sparkSession.sparkContext.broadcast(load_slice(self.counts, self.parts, *self.ranges[i]))
        return self.slices[i]

    def apply(self, rows: DataFrame, finish: Callable[[pa.RecordBatch, Found], pa.RecordBatch], schema: str) -> DataFrame:
        """``finish`` on the counts of every text, columns ``id`` and ``text``.

        Usually all counts fit one slice and this is one pass over the texts.
        Otherwise each slice takes a pass, which adds the counts it holds and
        saves them for the next, so no worker ever holds two slices.
        """
        state = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, state binary"
        for i in range(len(self.ranges)):
            piece, last = self.slice(i), i == len(self.ranges) - 1

            def run(batches: Iterable[pa.RecordBatch], piece=piece, begin=i == 0, last=last) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for part in pieces(batch, "text" if begin else "state"):
                        found = (Found.start(part.column("text")) if begin else Found.unpack(part.column("state"))).look_up(piece.value)
                        if last:
                            yield finish(part, found)
                        else:
                            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), found.pack()], ["id", "held_out", "state"])

            rows = rows.mapInArrow(run, schema) if last else saved(rows.mapInArrow(run, state))
        return rows


def word_probability(count: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Add-one estimate over all distinct tokens and one for the unknown."""
    return (count + 1.0) / (tokens + distinct + 1.0)


def context_class(context: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def fit_weights(model: LanguageModel, texts: DataFrame) -> np.ndarray:
    """For each class of contexts the weight under which ``texts``, the whole corpus learned from, are likeliest.

    Each token is scored with its own occurrence taken out of the counts. What a
    weight does to a token's likelihood depends only on its gain, the
    probability after its context over that of the word alone, so one
    histogram of gains per class stands for all tokens.
    """
    totals = model.tokens, model.distinct

    def gains(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        context = found.context - 1
        known = np.flatnonzero(context > 0)
        context = context[known]
        ratio = np.clip(found.pair[known] - 1, 0, context) / context
        gain = ratio / word_probability(np.maximum(found.word[known] - 1, 0), *totals)
        step = np.rint(GAIN_STEPS * np.log2(np.maximum(gain, 1e-18))).astype(np.int64) + GAIN_BINS // 2
        step = np.where(gain > 0, np.clip(step, 1, GAIN_BINS - 1), 0)
        n = np.bincount(context_class(context) * GAIN_BINS + step)
        cell = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n[cell])], ["cell", "n"])

    seen = np.zeros(CLASSES * GAIN_BINS)
    for r in model.apply(texts, gains, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        seen[r.cell] = r.n
    gain = np.exp2((np.arange(GAIN_BINS) - GAIN_BINS // 2) / GAIN_STEPS)
    gain[0] = 0
    likelihood = seen.reshape(CLASSES, GAIN_BINS) @ np.log1p(WEIGHTS * (gain[:, None] - 1))
    return WEIGHTS[likelihood.argmax(axis=1)]


def train(texts: DataFrame, part_bytes: int = 8 << 20, slice_bytes: int = 512 << 20) -> LanguageModel:
    """Count all tokens and pairs of ``texts`` (columns ``id``, ``held_out``, ``text``) and fit the smoothing to them.

    ``part_bytes`` of text go to each of the parts that are counted side by
    side, and ``slice_bytes`` bounds what is broadcast at once.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    parts = max(1, -(-(size or 0) // part_bytes))
    counts = saved(count_parts(texts, parts))
    total = counts.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    model = LanguageModel(counts, parts, slice_ranges(counts, slice_bytes), {}, total.tokens or 0, total.distinct or 0)
    return replace(model, weight=fit_weights(model, texts))


def score_texts(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """Columns ``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` per text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that
    of its tokens alone. A null or empty text is one end token.
    """
    totals, weight = (model.tokens, model.distinct), model.weight

    def score(batch: pa.RecordBatch, found: Found) -> pa.RecordBatch:
        context = found.context
        seen = np.maximum(context, 1)
        share = np.where(context > 0, weight[context_class(context)], 0.0)
        word = word_probability(found.word, *totals)
        value = np.log10(share * np.minimum(found.pair, seen) / seen + (1 - share) * word)
        n = np.diff(found.first)
        columns = [n, row_sums(found.word > 0, found.first), np.full(len(n), totals[0]), row_sums(np.log10(word), found.first), row_sums(value, found.first)]
        return pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), *(pa.array(c) for c in columns)], names)

    names = ["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = texts.schema["id"].dataType.simpleString()
    return model.apply(texts, score, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def held_out_scores(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` is false, then score every row."""
    texts = docs.select(F.col(doc_id).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return score_texts(train(texts.where("NOT held_out")), texts).withColumnRenamed("id", "doc_id")
