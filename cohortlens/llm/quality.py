"""Text quality from weak labels: rules that vote, a model of how far to trust them, and a linear scorer.

Nobody labels documents here. Several rules each call a text good or bad or
abstain; expectation-maximisation over the votes of all documents estimates how
accurate every rule is; and the resulting probabilities train a linear model on
hashed byte pairs, which also judges texts on which the rules are silent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import pieces, row_sums, text_bytes, words

FEATURES = 1 << 11
ABSTAIN, BAD, GOOD = 0, 1, 2
RULES = 5
# Expected share of bad votes on good texts, and on bad ones, which mostly break one rule only.
EXPECTED = (0.002, 0.3)
# How many times the corpus those shares weigh: rules seldom blame good texts, but what they see in bad ones is learned.
BELIEF = (5.0, 0.05)
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,'\"-" for b in range(256)])


def votes(text: pa.Array) -> np.ndarray:
    """One row per text and one column per rule; ratios between a rule's two bounds abstain."""
    raw, at = text_bytes(text)
    found = words(text)
    n = np.maximum(found.counts, 1)
    hashes, rows = found.hashes(), found.rows
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])])[: len(hashes)]
    distinct = np.bincount(np.unique(np.stack([rows.astype(np.uint64), hashes]), axis=1)[0].astype(np.int64), minlength=len(n)) if len(rows) else np.zeros(len(n))
    letters = np.maximum(row_sums(LETTER[raw], at), 1)
    marks = row_sums(SYMBOL[raw], at)
    ratios = [  # (value, good up to, bad from)
        (marks / n, 0.1, 0.3),
        (row_sums(CAPITAL[raw], at) / letters, 0.15, 0.4),
        (row_sums(again, found.first) / n, 0.04, 0.2),
        (1 - distinct / n, 0.6, 0.85),
        (np.diff(at) / n, 12.0, 20.0),
    ]
    out = np.stack([np.where(value >= bad, BAD, np.where(value <= good, GOOD, ABSTAIN)) for value, good, bad in ratios], axis=1)
    out[:, 3][found.counts < 20] = ABSTAIN
    return out


def trust(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Chance that each pattern of votes belongs to a good text.

    Each rule has its own chances to vote good, bad or not at all on good
    and on bad texts. They start from ``EXPECTED``, which keeps its weight of
    ``BELIEF``, and then follow the votes: how likely each text
    is good and how each rule votes are estimated in turn.
    """
    total = max(1.0, counts.sum())
    other = [np.bincount(votes, counts, minlength=3) * [1, 0, 1] + [1, 0, 1] for votes in patterns.T]
    good = np.where((patterns == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.zeros(len(patterns))
        for weight, expected, belief, sign in zip((good, 1 - good), EXPECTED, BELIEF, (1, -1)):
            held = counts * weight
            odds += sign * np.log(held.sum() + 1)
            for rule in range(patterns.shape[1]):
                usual = (1 - expected) * other[rule] / other[rule].sum() + expected * np.array([0, 1, 0])
                seen = np.bincount(patterns[:, rule], held, minlength=3) + belief * total * usual
                odds += sign * np.log(seen / seen.sum())[patterns[:, rule]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


def features(text: pa.Array) -> np.ndarray:
    """Shares of hashed byte pairs in each text, and of words that repeat the one before, scaled to length 1."""
    raw, at = text_bytes(text)
    n = len(at) - 1
    rows = np.repeat(np.arange(n), np.diff(at))
    pair = (raw[:-1].astype(np.int64) * 263 + raw[1:]) % (FEATURES - 1) + 1
    inside = rows[1:] == rows[:-1]
    out = np.bincount(rows[:-1][inside] * FEATURES + pair[inside], minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float32)
    found = words(text)
    hashes, of = found.hashes(), found.rows
    again = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    out[:, 0] = 5 * np.bincount(of[1:][again], minlength=n)
    return np.sqrt(out / np.maximum(out.sum(axis=1, keepdims=True), 1))


def fit_linear(x: np.ndarray, label: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression on soft labels by gradient descent with momentum; the last weight is the constant."""
    weight, speed = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for _ in range(steps if len(x) else 0):
        error = (1 / (1 + np.exp(-(x @ weight[:-1] + weight[-1]))) - label).astype(np.float32) / len(x)
        speed = 0.9 * speed - 4.0 * np.append(x.T @ error + 1e-5 * weight[:-1], error.sum())
        weight = (weight + speed).astype(np.float32)
    return weight


def _each_piece(docs: DataFrame, name: str, kind: str, value: Callable[[pa.Array], pa.Array]) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), value(piece.column("text"))], ["doc_id", name])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {name} {kind}")


def _codes(text: pa.Array) -> pa.Array:
    return pa.array(votes(text) @ 3 ** np.arange(RULES))


def quality(docs: DataFrame, sample_rows: int = 4000, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id``, ``score`` (chance of good quality) and ``keep`` (1 from a score of 0.5) for every row.

    The rules' accuracies come from the votes of all documents; the linear
    model is trained on about ``sample_rows`` of them. Null and empty texts are
    scored like any other and count as poor.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    seen = _each_piece(docs, "votes", "long", _codes).groupBy("votes").count().toPandas()
    patterns = seen["votes"].to_numpy(np.int64)[:, None] // 3 ** np.arange(RULES) % 3
    good = dict(zip(seen["votes"], trust(patterns, seen["count"].to_numpy(float))))
    share = min(1.0, sample_rows / max(1, int(seen["count"].sum())))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample_rows).toArrow().sort_by("doc_id")
    texts = pc.fill_null(sample.column("text"), "").combine_chunks()
    some = [texts[i : i + 100] for i in range(0, len(texts), 100)]
    label = np.array([good.get(v, 0.5) for t in some for v in _codes(t).to_pylist()], np.float32)
    weight = fit_linear(np.concatenate([features(t) for t in some]) if some else np.zeros((0, FEATURES), np.float32), label)
    held = docs.sparkSession.sparkContext.broadcast(weight)

    def score(text: pa.Array) -> pa.Array:
        odds = features(text) @ held.value[:-1] + held.value[-1]
        return pa.array(np.where(np.diff(text_bytes(text)[1]) > 0, 1 / (1 + np.exp(-odds.astype(np.float64))), 0.0))

    return _each_piece(docs, "score", "double", score).withColumn("keep", (F.col("score") >= 0.5).cast("int"))
