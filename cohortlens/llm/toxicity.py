"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters as two learned
vectors, one of the whole word and one of its first and last letters, so an
inflected or unseen form of a known insult is still recognised. A document scores as
its worst window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .decontamination import SEPARATORS
from .saving import saved
from .text import Words, mix, pieces, words

WINDOW, STRIDE = 32, 16
WORD_ROWS, CHAR_ROWS, DIM, HIDDEN = 1 << 13, 1 << 14, 8, 8
CHAR_INPUTS = 3
BATCH = 256
WINDOWS_AT_ONCE = 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_inputs(found: Words) -> np.ndarray:
    """Rows of the embedding tables for each word: the word, its first 4 and 5 bytes, its last 4; row 0 is no word."""
    start, end = found.start, found.end
    spans = [(start, end), (start, np.minimum(start + 4, end)), (start, np.minimum(start + 5, end)), (np.maximum(end - 4, start), end)]
    sizes = [WORD_ROWS, *[CHAR_ROWS] * CHAR_INPUTS]
    ids = [(found.span_hashes(a, b) + np.uint64(i)) % np.uint64(size - 1) + np.uint64(1) for i, ((a, b), size) in enumerate(zip(spans, sizes))]
    return np.concatenate([np.stack(ids, axis=1).astype(np.int32).reshape(-1, 4), np.zeros((1, 4), np.int32)])


def windows(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word places of all windows (the last place stands for no word), and the first window of each text."""
    n = found.counts
    per_text = np.maximum(1, -(-(n - WINDOW) // STRIDE) + 1)
    first = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(n)), per_text)
    begin = found.first[text] + STRIDE * (np.arange(first[-1]) - first[text])
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < found.first[text + 1][:, None], at, len(found.start)), first


@dataclass
class Network:
    """The parameters by name, and the score added so that 0 divides toxic from clean documents."""

    p: dict[str, np.ndarray]
    shift: float = 0.0

    @staticmethod
    def fresh(seed: int) -> Network:
        rng = np.random.default_rng(seed)
        p = {"word": 0.1 * rng.standard_normal((WORD_ROWS, DIM)), "char": 0.1 * rng.standard_normal((CHAR_ROWS, DIM))}
        for way in ("f", "b"):
            p |= {f"w{way}": rng.standard_normal((2 * DIM, 3 * HIDDEN)) / 4, f"u{way}": rng.standard_normal((HIDDEN, 3 * HIDDEN)) / 3, f"c{way}": np.zeros(3 * HIDDEN)}
        p |= {"attend": 0.1 * rng.standard_normal(2 * HIDDEN), "out": 0.3 * rng.standard_normal(2 * HIDDEN), "bias": np.zeros(1)}
        return Network({k: v.astype(np.float32) for k, v in p.items()})

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([self.p["word"][ids[..., 0]], self.p["char"][ids[..., 1:]].sum(axis=-2)], axis=-1)

    def read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states along axis 0 of ``x`` (time, window, input), and what the backward pass needs."""
        given = x @ self.p["w" + way] + self.p["c" + way]
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            fed = h @ self.p["u" + way]
            gates = sigmoid(given[t, :, : 2 * HIDDEN] + fed[:, : 2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * fed[:, 2 * HIDDEN :])
            kept.append((t, h, keep, reset, new, fed[:, 2 * HIDDEN :]))
            h = new + keep * (h - new)
            out[t] = h
        return out, kept

    def forward(self, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-odds of each window (window, time, 4), and what the backward pass needs."""
        x = self.embed(ids.transpose(1, 0, 2))
        (ahead, kept_f), (back, kept_b) = self.read(x, "f"), self.read(x, "b")
        states = np.concatenate([ahead, back], axis=2)
        there = ids[:, :, 0].T > 0
        there[0] = True
        pull = np.where(there, states @ self.p["attend"], -30)
        share = np.exp(pull - pull.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return pooled @ self.p["out"] + self.p["bias"][0], (x, kept_f, kept_b, states, share, pooled)

    def gradients(self, ids: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        odds, (x, kept_f, kept_b, states, share, pooled) = self.forward(ids)
        error = ((sigmoid(odds) - label) / len(label)).astype(np.float32)
        g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_share = np.einsum("nh,tnh->tn", d_pooled, states)
        d_pull = share * (d_share - (share * d_share).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_pull, states)
        d_states = share[..., None] * d_pooled + d_pull[..., None] * self.p["attend"]
        d_x = np.zeros_like(x)
        for way, kept, d_out in (("f", kept_f, d_states[..., :HIDDEN]), ("b", kept_b, d_states[..., HIDDEN:])):
            d_given, d_h = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32), 0.0
            u, g["u" + way] = self.p["u" + way], np.zeros_like(self.p["u" + way])
            for t, before, keep, reset, new, fed in reversed(kept):
                d_h = d_h + d_out[t]
                d_new = d_h * (1 - keep) * (1 - new**2)
                d_fed = np.concatenate([d_h * (before - new) * keep * (1 - keep), d_new * fed * reset * (1 - reset), d_new * reset], axis=1)
                d_given[t] = d_fed
                d_given[t, :, 2 * HIDDEN :] = d_new
                g["u" + way] += before.T @ d_fed
                d_h = d_h * keep + d_fed @ u.T
            g["w" + way] = np.einsum("tni,tnj->ij", x, d_given)
            g["c" + way] = d_given.sum(axis=(0, 1))
            d_x += d_given @ self.p["w" + way].T
        d_x = d_x.transpose(1, 0, 2)
        g["word"], g["char"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["char"])
        np.add.at(g["word"], ids[..., 0], d_x[..., :DIM])
        for i in range(1, 1 + CHAR_INPUTS):
            np.add.at(g["char"], ids[..., i], d_x[..., DIM:])
        return g

    def text_odds(self, text: pa.Array) -> np.ndarray:
        """The highest log-odds over all windows of each text."""
        found = words(text, SEPARATORS)
        inputs = word_inputs(found)
        at, first = windows(found)
        odds = [self.forward(inputs[at[i : i + WINDOWS_AT_ONCE]])[0] for i in range(0, len(at), WINDOWS_AT_ONCE)]
        return np.maximum.reduceat(np.concatenate(odds), first[:-1]) + self.shift

    def scores(self, text: pa.Array) -> np.ndarray:
        return sigmoid(self.text_odds(text)).astype(np.float64)


def one_sided_starts(texts: DataFrame) -> np.ndarray:
    """For each hashed word beginning, the log-odds that a text holding it is toxic; each text counts once.

    Tasks count their own texts; only the sums, two for each beginning, reach the driver.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), SEPARATORS)
                toxic = piece.column("toxic").to_numpy().astype(np.int64)
                held = np.unique(found.rows * CHAR_ROWS + word_inputs(found)[:-1, 1])
                key, n = np.unique(toxic[held // CHAR_ROWS] * CHAR_ROWS + held % CHAR_ROWS, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    held = np.zeros(2 * CHAR_ROWS)
    for r in texts.select("text", "toxic").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect():
        held[r.key] = r.n
    there = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = held[:CHAR_ROWS], held[CHAR_ROWS:]
    return np.log((toxic + 0.5) / max(1, there.get(1, 0))) - np.log((clean + 2.0) / max(1, there.get(0, 0)))


def telling_windows(texts: DataFrame, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One window of each toxic text and two of each clean one, as network inputs, with their labels.

    In a toxic text most windows are clean. The one taken is that around the
    word whose beginning speaks most for toxicity by ``odds``. Clean texts give their
    own most suspicious window and a random one. Windows are cut where the texts
    lie, so what reaches the driver does not grow with their length.
    """
    held = texts.sparkSession.sparkContext.broadcast(odds)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                found = words(piece.column("text"), SEPARATORS)
                inputs, first, label, draw = word_inputs(found), found.first, piece.column("toxic").to_numpy(), piece.column("draw").to_numpy().view(np.uint64)
                full = np.flatnonzero(found.counts)
                suspicious = np.lexsort((-held.value[inputs[:-1, 1]], found.rows))[first[full]]
                plain = full[label[full] == 0]
                anywhere = first[plain] + (mix(draw[plain]) % found.counts[plain].astype(np.uint64)).astype(np.int64)
                row, centre = np.concatenate([full, plain]), np.concatenate([suspicious, anywhere])
                salt = np.repeat(np.array([1, 2], np.uint64), [len(full), len(plain)])
                begin = np.maximum(first[row], centre - (mix(draw[row] + salt) % np.uint64(WINDOW)).astype(np.int64))
                at = begin[:, None] + np.arange(WINDOW)
                ids = inputs[np.where(at < first[row + 1][:, None], at, len(inputs) - 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(draw[row] + salt).view(np.int64)), pa.array(label[row].astype(np.int64)), pa.array([x.tobytes() for x in ids], pa.binary())], ["order", "toxic", "ids"]
                )

    cuts = texts.select("text", "toxic", "draw").mapInArrow(cut, "order long, toxic long, ids binary").toArrow().sort_by([("order", "ascending"), ("ids", "ascending")])
    ids = np.frombuffer(b"".join(cuts.column("ids").to_pylist()), np.int32).reshape(-1, WINDOW, 1 + CHAR_INPUTS)
    return ids, cuts.column("toxic").to_numpy()


def fit(ids: np.ndarray, label: np.ndarray, epochs: int = 5, seed: int = 1) -> Network:
    """Train on labelled windows by Adam."""
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    step = 0
    while step < epochs * max(40, len(ids) // BATCH):
        chosen = rng.integers(0, len(ids), BATCH)
        batch = ids[chosen].copy()
        batch[..., 0][rng.random(batch.shape[:2]) < 0.5] = WORD_ROWS - 1  # words go unrecognised half the time, so that letters are learned too
        step += 1
        for k, g in net.gradients(batch, label[chosen]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.p[k] -= 0.01 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return net


def dividing_shift(odds: np.ndarray, label: np.ndarray) -> float:
    """What to add to log-odds so that 0 divides toxic from clean texts best, both kinds weighing alike."""
    order = np.argsort(odds)
    toxic, clean = label[order] == 1, label[order] == 0
    wrong = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum() + np.concatenate([np.cumsum(clean[::-1])[::-1], [0]]) / clean.sum()
    edges = np.concatenate([[odds[order[0]] - 2], (odds[order][1:] + odds[order][:-1]) / 2, [odds[order[-1]] + 2]])
    best = np.flatnonzero(wrong == wrong.min())
    return -float(edges[best[len(best) // 2]])


def train(docs: DataFrame, labels: DataFrame, usable: Column, toxic_rows: int = 3000, clean_rows: int = 5000) -> Network:
    """Fit on a bounded sample: about ``toxic_rows`` and ``clean_rows`` labelled rows where ``usable`` holds.

    Without labels of both kinds every text gets the score of the kind there is, clean if there is none.
    """
    known = labels.where(usable & F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    there = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {k: min(1.0, most / max(1, there.get(k, 0))) for k, most in ((1, toxic_rows), (0, clean_rows))}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])).limit(2 * (toxic_rows + clean_rows))
    texts = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic", F.xxhash64("doc_id").alias("draw")))
    kinds = {r.toxic for r in texts.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        return Network(Network.fresh(1).p, 5.0 if kinds == {1} else -5.0)
    net = fit(*telling_windows(texts, one_sided_starts(texts)))
    scored = with_toxicity(texts, net).select("toxicity", "toxic").toArrow()
    score = scored.column("toxicity").to_numpy()
    net.shift = dividing_shift(np.log(score) - np.log1p(-score), scored.column("toxic").to_numpy())
    return net


def with_toxicity(docs: DataFrame, network: Network, name: str = "toxicity") -> DataFrame:
    """Add column ``name``, from 0 to 1, to every row, replacing one of that name; null and empty texts score like a window without words."""
    held = docs.sparkSession.sparkContext.broadcast(network)
    docs = docs.drop(name)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(held.value.scores(piece.column("text")))], [*piece.schema.names, name])

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


def without_toxic(docs: DataFrame, network: Network, least: float = 0.5) -> DataFrame:
    """Drop the rows that score ``least`` or more; columns of any name stay as they are."""
    held = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                yield piece.filter(pa.array(held.value.scores(piece.column("text")) < least))

    return docs.mapInArrow(run, docs.schema)
