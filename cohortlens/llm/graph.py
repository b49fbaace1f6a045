"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saving import saved


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))


def _hang_on_lowest(pairs: DataFrame) -> DataFrame:
    """Each (node, neighbour) with ``lowest``, the smallest of the node and all its neighbours.

    The smallest neighbour is aggregated before it is joined back, so a hub's
    neighbours can be split over tasks.
    """
    lowest = pairs.groupBy(F.col("node").alias("hub")).agg(F.min("low").alias("lowest"))
    return pairs.join(lowest, pairs.node == lowest.hub).select("node", "low", F.least("node", "lowest").alias("lowest"))


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is linked to over any number of steps.

    ``links`` holds one row per undirected link between columns ``a`` and
    ``b``; nulls and links of a node to itself are ignored, and nodes without
    other links are not returned. Edges are re-hung alternately: larger
    neighbours onto the smallest neighbour, then a node and its smaller
    neighbours onto the smallest. That ends, after a number of rounds that
    grows with the logarithm of the graph's size, with one star per component.
    """
    edges = saved(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
        .distinct()
    )
    state = None
    while True:
        fingerprint = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if fingerprint == state or not fingerprint[0]:
            return edges.select("node", F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = fingerprint
        large = (
            _hang_on_lowest(_both_ways(edges)).where("low > node").select(F.col("low").alias("node"), F.col("lowest").alias("low")).distinct()
        )
        small = _hang_on_lowest(large)
        edges = saved(
            small.select("node", F.col("lowest").alias("low"))
            .unionByName(small.select(F.col("low").alias("node"), F.col("lowest").alias("low")))
            .where("node > low")
            .distinct()
        )
