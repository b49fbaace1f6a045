"""Largest inner products by low-dimensional stable projections and a k-d tree.

Vectors are projected onto a few random Gaussian directions and dealt into
the leaves of a k-d tree over the projections. The squared ratio of a projected to a
true distance follows a chi-square law. A query therefore reads vectors in the
order of their projected distance and stops, within a leaf and between leaves,
as soon as the next one is very unlikely to beat what it has.
An added coordinate makes the nearest vector that of the largest inner product.

All queries that a leaf is open for meet its vectors at once, so that most of
the work is matrix products. Where the test leaves few vectors open, only those are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import factorial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .saving import saved

PROJECTED = 24
LEAF_ROWS = 4096
SAMPLE_ROWS = 20_000
# Queries that meet a leaf in one task, and those of them in one matrix product.
QUERY_ROWS = 65_536
TILE_ROWS = 64
# Picking single vectors costs about ten times as much as reading them in a matrix product.
FEW_OPEN = 0.1
# Finite, unlike what a query starts with, for those that found too few vectors in their first leaves.
NOTHING_YET = -1e300
# Chance that a vector as near as the best so far is read; the share of true neighbours found is a little higher.
CERTAINTY = 0.95


def chi_square(x: np.ndarray) -> np.ndarray:
    """Chance that a chi-square variable with ``PROJECTED`` (even) degrees of freedom is at most ``x``."""
    half = np.minimum(x / 2, 700)
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(PROJECTED // 2))


# Largest ratio of a squared projected to a squared true distance that passes the test.
_RATIOS = np.linspace(0, 10 * PROJECTED, 1_000_001)
FARTHEST = float(_RATIOS[np.searchsorted(chi_square(_RATIOS), CERTAINTY)])


@dataclass(frozen=True)
class Tree:
    """Directions of the projection, and the box of each leaf and its share of the sample."""

    directions: np.ndarray
    longest: float
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray

    def project(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1) @ self.directions

    def reach(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Squared distance from each query to vectors whose inner product is ``least``; copies stay within it."""
        most = (queries**2).sum(axis=1) + self.longest**2
        return np.maximum(most - 2 * least, 1e-9 * most)

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf's box; 0 inside."""
        out = np.zeros((len(points), len(self.low)))
        for d in range(PROJECTED):
            off = np.maximum(np.maximum(self.low[:, d] - points[:, d : d + 1], points[:, d : d + 1] - self.high[:, d]), 0)
            out += off**2
        return out


def grow(sample: np.ndarray, longest: float, leaves: int, seed: int = 7) -> Tree:
    """Halve the sample's projections at the median of their widest direction until there are enough leaves."""
    tree = Tree(np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, PROJECTED)), longest, np.zeros((0, PROJECTED)), np.zeros((0, PROJECTED)), np.zeros(0))
    todo, done = [(tree.project(sample, False), np.full(PROJECTED, -np.inf), np.full(PROJECTED, np.inf))], []
    while todo:
        points, low, high = todo.pop(0)
        wide = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
        middle = np.median(points[:, wide]) if len(points) else 0.0
        left = points[:, wide] < middle
        if len(todo) + len(done) + 1 >= leaves or not left.any():
            done.append((low, high, len(points) / max(1, len(sample))))
            continue
        upper, lower = high.copy(), low.copy()
        upper[wide] = lower[wide] = middle
        todo += [(points[left], low, upper), (points[~left], lower, high)]
    return Tree(tree.directions, longest, *(np.array(x) for x in zip(*done)))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def packed(rows: DataFrame, tree: Tree, parts: np.ndarray, query: bool) -> DataFrame:
    """Vectors packed by leaf into rows of ``ids`` and ``vectors``, a batch at a time.

    A leaf with very many vectors, such as copies of one, has several ``parts``:
    a pack of vectors goes to one of them, a pack of queries to each.
    """
    first_leaves = round(len(parts) ** 0.5)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            if not len(ids):
                continue
            near = tree.distances(tree.project(vectors, query))
            if query:
                best = batch.column("least").to_numpy()
                order = np.argsort(near, axis=1, kind="stable")
                rank = np.argsort(order, axis=1)
                first = ~np.isfinite(best)[:, None]
                open_ = near < FARTHEST * tree.reach(vectors, best)[:, None]
                wanted = np.where(first, rank < first_leaves, open_ & (rank >= first_leaves))
            else:
                best = np.zeros(len(ids))
                wanted = np.zeros(near.shape, bool)
                wanted[np.arange(len(ids)), near.argmin(axis=1)] = True
            packs = []
            for leaf in np.flatnonzero(wanted.any(axis=0)):
                held = np.flatnonzero(wanted[:, leaf])
                pack = [x[held].tobytes() for x in (ids, vectors, best)]
                code = crc32(pack[0])
                packs += [(leaf, part, code, *pack) for part in (range(parts[leaf]) if query else [code % parts[leaf]])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*packs)], ["leaf", "part", "code", "ids", "vectors", "least"]) if packs else pa.RecordBatch.from_pylist([], PACKS)

    return rows.mapInArrow(run, "leaf long, part long, code long, ids binary, vectors binary, least binary")


PACKS = pa.schema([*((c, pa.int64()) for c in ("leaf", "part", "code")), *((c, pa.binary()) for c in ("ids", "vectors", "least"))])


def _products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products row by row, the same for copies wherever they stand."""
    return np.einsum("ij,ij->i", vectors, np.broadcast_to(queries, vectors.shape))


def search(tree: Tree, query: np.ndarray, query_id: int, least: float, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and inner products of up to ``k`` vectors of a leaf that reach ``least``, and how many vectors were read.

    ``distances`` are squared and projected. Ever longer runs of vectors are
    read, nearest first, until the next fails the chi-square test.
    """
    order = np.argsort(distances, kind="stable")
    best_ids, best, at, step = ids[:0], np.zeros(0), 0, 4 * k
    while at < len(order) and distances[order[at]] < FARTHEST * tree.reach(query[None], least)[0]:
        some = order[at : at + step]
        score = _products(vectors[some], query)
        good = (score >= least) & (ids[some] != query_id)
        best_ids, best = np.append(best_ids, ids[some][good]), np.append(best, score[good])
        top = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[top], best[top]
        least = best[-1] if len(best) == k else least
        at += len(some)
        step *= 2
    return best_ids, best, at


def search_together(tree: Tree, queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and inner products: for each query up to ``k`` vectors of a leaf that pass the test and reach its ``least``."""
    points, asked, reach = tree.project(vectors, False), tree.project(queries, True), tree.reach(queries, least)
    lengths, slack = (points**2).sum(axis=1), 1e-12 * tree.longest * np.sqrt((queries**2).sum(axis=1))
    out = [(query_ids[:0], ids[:0], np.zeros(0))]
    for at in range(0, len(queries), TILE_ROWS):
        some = slice(at, at + TILE_ROWS)
        q, q_ids, enough = queries[some], query_ids[some], least[some]
        distances = lengths + (asked[some] ** 2).sum(axis=1)[:, None] - 2 * (asked[some] @ points.T)
        open_ = distances < FARTHEST * reach[some, None]
        if open_.mean() < FEW_OPEN:
            for i in np.flatnonzero(open_.any(axis=1)):
                found, score, _ = search(tree, q[i], q_ids[i], enough[i], ids, vectors, distances[i], k)
                out.append((np.full(len(found), q_ids[i]), found, score))
            continue
        near, bound = q @ vectors.T, enough
        if len(ids) > k + 1 and (enough <= NOTHING_YET).any():
            # One more than k, as the query itself may be among them.
            bound = np.maximum(enough, np.partition(near, -k - 1, axis=1)[:, -k - 1])
        row, column = np.divmod(np.flatnonzero(open_ & (near >= (bound - slack[some])[:, None])), len(ids))
        score = _products(vectors[column], q[row])
        good = (score >= enough[row]) & (ids[column] != q_ids[row])
        row, found, score = row[good], ids[column[good]], score[good]
        order = np.lexsort((found, -score, row))
        order = order[np.arange(len(order)) - np.searchsorted(row[order], row[order]) < k]
        out.append((q_ids[row[order]], found[order], score[order]))
    return tuple(np.concatenate(x) for x in zip(*out))


def best_in_leaves(queries: DataFrame, index: DataFrame, tree: Tree, k: int, query_parts: int) -> DataFrame:
    """Up to ``k`` rows (``query_id``, ``vec_id``, ``score``) for each query and part of its leaves."""

    def run(asking: pa.Table, held: pa.Table) -> pa.Table:
        def joined(packs: pa.Table, column: str, kind: type = np.float64) -> np.ndarray:
            return np.frombuffer(b"".join(packs.column(column).to_pylist()), kind)

        q_ids, ids = joined(asking, "ids", np.int64), joined(held, "ids", np.int64)
        found = [q_ids[:0], ids[:0], np.zeros(0)]
        if len(q_ids) and len(ids):
            q, x = joined(asking, "vectors").reshape(len(q_ids), -1), joined(held, "vectors").reshape(len(ids), -1)
            found = search_together(tree, q, q_ids, joined(asking, "least"), ids, x, k)
        return pa.table([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    keys = ["leaf", "part", "query_part"]
    asking = queries.withColumn("query_part", F.col("code") % query_parts)
    held = index.withColumn("query_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_parts - 1).cast("long"))))
    return asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """Columns ``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` largest inner products of each query row.

    Null and zero vectors and those with null or non-finite parts take no part;
    the others must have one length. The tree is fitted on about ``SAMPLE_ROWS``
    rows and every row is indexed, about ``leaf_rows`` to a leaf. Each query first
    searches its nearest leaves, as many as the square root of their number, then all others that the chi-square test leaves open.
    Equal scores go to the smaller id.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks")).where(usable & F.col("vec_id").isNotNull())
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v * v))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"), F.max(norm).alias("longest")).first()
    share = min(1.0, SAMPLE_ROWS / max(1, size.rows))
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").limit(2 * SAMPLE_ROWS).toArrow()
    points = _matrix(sample.column("vector"))
    tree = grow(points, size.longest or 0.0, min(max(1, size.rows // leaf_rows), max(1, len(points) // 16)))
    parts = np.maximum(1, tree.share * size.rows / (2 * leaf_rows)).astype(int)
    query_parts = 1 + size.queries // QUERY_ROWS
    index = saved(packed(rows, tree, parts, False))
    asking = rows.where("asks").select("vec_id", "vector")
    first = saved(top(best_in_leaves(packed(asking.withColumn("least", F.lit(float("-inf"))), tree, parts, True), index, tree, k, query_parts), k))
    least = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n"))
    wider = asking.join(least, asking.vec_id == least.query_id, "left").select("vec_id", "vector", F.when(F.col("n") == k, F.col("least")).otherwise(NOTHING_YET).alias("least"))
    found = best_in_leaves(packed(wider, tree, parts, True), index, tree, k, query_parts).unionByName(first.select("query_id", "vec_id", "score"))
    return top(found, k).select("query_id", "rank", "vec_id", "score")
