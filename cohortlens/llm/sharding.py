"""Shards of near-equal bytes that keep documents with similar metadata together, and equal texts always."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.ordering import numbered
from .saving import saved

CELLS = 1 << 15
# Medians are found to this part of their node's range: 2^-36.
BITS = 36
PIECES = 1024
ROWS_PER_RUN = 20_000
# A text with more than this part of a shard's bytes is placed by itself.
LARGE = 1 / 50
MOST_BROADCAST = 100_000


def text_size(text: Column) -> Column:
    """UTF-8 bytes and one more; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _finite(value: Column) -> Column:
    number = value.cast("double")
    return F.coalesce(F.when(~F.isnan(number) & (F.abs(number) < 1e15), number), F.lit(0.0))


def _text_cells(rows: DataFrame, names: list[str], worded: list[bool]) -> DataFrame:
    """Bytes per text and piece of its copies, with the text's place ``x`` in every dimension.

    All copies of a text share the place: that of its smallest values, plus a
    fraction that orders texts alike. Words stand for their rank among all words of their dimension.
    """
    cells = saved(rows.groupBy("text_hash", "piece").agg(F.sum("size").alias("size"), *(F.min(n).alias(n) for n in names)))
    alike = Window.partitionBy("text_hash")
    cells = cells.select("text_hash", "piece", "size", *(F.min(n).over(alike).alias(n) for n in names))
    words = [(i, n) for i, n in enumerate(names) if worded[i]]
    if words:
        held = cells.select(F.explode(F.array(*(F.struct(F.lit(i).alias("dim"), F.col(n).alias("word")) for i, n in words))).alias("v")).select("v.*").where("word IS NOT NULL").distinct()
        ranks = saved(numbered(held, "dim", [F.col("word")]))
        small = ranks.count() <= MOST_BROADCAST
        for i, n in words:
            rank = ranks.where(F.col("dim") == i).select(F.col("word").alias(n), (F.col("slot") + 1).alias(f"rank{i}"))
            cells = cells.join(F.broadcast(rank) if small else rank, n, "left").withColumn(n, F.col(f"rank{i}")).drop(f"rank{i}")
    fraction = F.shiftrightunsigned(F.xxhash64("text_hash"), 11) * F.lit(2.0**-53)
    return saved(cells.select("text_hash", "piece", "size", F.array(*(_finite(F.col(n)) + fraction for n in names)).alias("x")))


@dataclass
class LargeText:
    hash: int
    size: int
    x: list[float]
    goes_left: bool = False


@dataclass
class Node:
    """A part of the tree: its shards and large texts, and where it is split."""

    shards: range
    large: list[LargeText]
    dim: int = 0
    cut: float = float("inf")


def _of_node(values: list) -> Column:
    """The value that belongs to a row's ``node``."""
    return F.get(F.lit(values), F.col("node"))


def _descend(points: DataFrame, nodes: list[Node], first: list[int]) -> DataFrame:
    """Move every row from its node to the child that holds it; ``first`` gives each node's left one."""
    right = F.get("x", _of_node([n.dim for n in nodes])) > _of_node([n.cut for n in nodes])
    return points.withColumn("node", _of_node(first) + right.cast("int"))


def _place_large(node: Node, cells: list, goal: float) -> float:
    """Put each of a node's large texts on the side where its middle lies; returns the bytes on the left."""
    order = sorted([(r.lo, r.size, None) for r in cells] + [(t.x[node.dim], t.size, t) for t in node.large], key=lambda p: p[0])
    before, left = 0, 0
    for _, size, text in order:
        if text is not None:
            text.goes_left = before + size / 2 <= goal
            left += size * text.goes_left
        before += size
    return left


def _set_cuts(points: DataFrame, nodes: list[Node], widths: list[float]) -> None:
    """Give every node with several shards the weighted median of its widest dimension as ``cut``.

    Points are counted into cells of their node's range, and the cell in which the
    left half's bytes are reached is divided again. Only cells reach the driver, some
    ten thousand or 64 for each node.
    """
    dims = range(len(widths))
    found = points.groupBy("node").agg(F.sum("size").alias("size"), *(f(F.col("x")[i]).alias(f"{n}{i}") for i in dims for n, f in (("lo", F.min), ("hi", F.max)))).collect()
    spans = {r.node: r for r in found}
    low, high, goal = ([0.0] * len(nodes) for _ in range(3))
    for i, n in enumerate(nodes):
        if i in spans and len(n.shards) > 1:
            edges = [(spans[i][f"lo{d}"], spans[i][f"hi{d}"]) for d in dims]
            n.dim = max(dims, key=lambda d: (edges[d][1] - edges[d][0]) / (widths[d] or 1.0))
            low[i], high[i] = edges[n.dim]
        goal[i] = ((spans[i].size if i in spans else 0) + sum(t.size for t in n.large)) * (len(n.shards) // 2) / len(n.shards)
    per_node = max(64, CELLS // len(nodes))
    at = F.get("x", _of_node([n.dim for n in nodes]))
    split = points.where(_of_node([len(n.shards) > 1 for n in nodes])).withColumn("at", at)
    for step in range(-(-BITS // (per_node.bit_length() - 1))):
        lo, hi = _of_node(low), _of_node(high)
        cell = F.coalesce(F.least(F.floor(F.try_divide(F.col("at") - lo, hi - lo) * per_node), F.lit(per_node - 1)), F.lit(0)).cast("int")
        counted = defaultdict(list)
        for r in split.where((F.col("at") >= lo) & (F.col("at") <= hi)).groupBy("node", cell.alias("cell")).agg(F.sum("size").alias("size"), F.min("at").alias("lo"), F.max("at").alias("hi")).collect():
            counted[r.node].append(r)
        for i, n in enumerate(nodes):
            cells = sorted(counted[i], key=lambda r: r.cell)
            if step == 0:
                goal[i] -= _place_large(n, cells, goal[i])
            reached = list(accumulate(r.size for r in cells))
            if not cells or goal[i] <= 0:
                low[i] = high[i] = low[i] - 1
                continue
            crossing = min(bisect_left(reached, goal[i]), len(cells) - 1)
            goal[i] -= reached[crossing] - cells[crossing].size
            low[i], high[i] = cells[crossing].lo, cells[crossing].hi
    for i, n in enumerate(nodes):
        if len(n.shards) > 1:
            n.cut = high[i]


def _placed(cells: DataFrame, dims: int, shards: int | None, target_bytes: int | None) -> tuple[DataFrame, int]:
    """``text_hash``, ``piece`` and ``shard`` of every cell, and the number of shards."""
    x = F.col("x")
    total, *widths = cells.agg(F.coalesce(F.sum("size"), F.lit(0)), *((F.max(x[i]) - F.min(x[i])) for i in range(dims))).first()
    shards = shards or max(1, round(total / target_bytes))
    texts = cells.groupBy("text_hash").agg(F.sum("size").alias("size"), F.first("x").alias("x")).where(F.col("size") > total / shards * LARGE)
    large = sorted((LargeText(r.text_hash, r.size, r.x) for r in texts.collect()), key=lambda t: (-t.size, t.hash))
    home = {t.hash: None for t in large}
    rest, free = total, shards
    while large and free > 1 and large[0].size >= rest / free:
        free -= 1
        rest -= large[0].size
        home[large.pop(0).hash] = free
    # At most 1 / LARGE texts a shard are this large, so their places are broadcast.
    spark = cells.sparkSession
    points = cells.join(F.broadcast(spark.createDataFrame([(h,) for h in home], "text_hash long")), "text_hash", "left_anti") if home else cells
    points = points.withColumn("node", F.lit(0))
    nodes = [Node(range(free), large)]
    while any(len(n.shards) > 1 for n in nodes):
        _set_cuts(points, nodes, widths)
        first, below = [], []
        for n in nodes:
            first.append(len(below))
            half = len(n.shards) // 2
            parts = [(n.shards[:half], True), (n.shards[half:], False)] if half else [(n.shards, None)]
            below += [Node(held, [t for t in n.large if left in (None, t.goes_left)]) for held, left in parts]
        points, nodes = _descend(points, nodes, first), below
    for n in nodes:
        home |= {t.hash: n.shards[0] for t in n.large}
    placed = points.select("text_hash", "piece", _of_node([n.shards[0] for n in nodes]).cast("int").alias("shard"))
    if home:
        places = F.broadcast(spark.createDataFrame(list(home.items()), "text_hash long, shard int"))
        placed = placed.unionByName(cells.join(places, "text_hash").select("text_hash", "piece", "shard"))
    return placed, shards


def kd_shards(
    docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, dimensions: tuple[str, ...] = ("source", "lang", "n_chars"),
    keep: tuple[str, ...] | None = None, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``docs``, or their columns ``keep``, with ``shard`` (from 0) and ``slot`` (gapless from 0 in its shard).

    A k-d tree over the metadata: a node is split at the weighted median of its widest
    dimension, weights being UTF-8 bytes plus one, until there is a leaf for each of
    ``shards``, or for each ``target_bytes`` that all documents fill.

    Copies of a text always share a shard. One that fills more than a shard's share has
    a shard of its own, which is then larger than the others. Null texts are empty.
    Repeated rows have a slot each; input columns ``shard`` and ``slot`` are replaced.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    columns = [c for c in (keep or docs.columns) if c not in ("shard", "slot")]
    value = F.coalesce(F.col(text), F.lit(""))
    names = [f"_{i}" for i in range(len(dimensions))]
    rows = docs.select(
        F.struct(*columns).alias("row"), text_size(F.col(text)).alias("size"), F.xxhash64(value).alias("text_hash"), F.xxhash64(F.col(doc_id)).alias("id_hash"),
        F.pmod(F.xxhash64(F.col(doc_id)), F.lit(PIECES)).alias("piece"), *(F.col(d).alias(n) for d, n in zip(dimensions, names)),
    )
    worded = [isinstance(docs.schema[d].dataType, T.StringType) for d in dimensions]
    cells, shards = _placed(_text_cells(rows.drop("row", "id_hash"), names, worded), len(dimensions), shards, target_bytes)
    placed = rows.select("row", "text_hash", "piece", "id_hash").join(cells, ["text_hash", "piece"])
    return with_slots(placed, max(1, docs.count() // shards // ROWS_PER_RUN)).select("row.*", "shard", "slot")


def with_slots(placed: DataFrame, runs: int) -> DataFrame:
    """Number each shard's rows without gaps, run by run, so that no task orders a whole shard."""
    placed = placed.withColumn("run", F.pmod(F.xxhash64("id_hash", "text_hash"), F.lit(runs)))
    order = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("id_hash", "text_hash")) - 1
    return placed.withColumn("place", place).join(starts, ["shard", "run"]).withColumn("slot", F.col("before") + F.col("place"))
