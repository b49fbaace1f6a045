"""Left joins that attach cohort or lookup data to event rows, and their audits.

Semantics follow plain relational left joins: NULL keys never match, an
unmatched left row appears once, and a right key held by several rows
repeats the left row. When only counts are needed downstream, the right
side is first reduced to one row per key carrying its row count and flag
sum; joining that is equivalent to the full product for any sum or count,
but never materialises the product and leaves no duplicate right keys to
skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_weights(right: DataFrame, key: str, flag: Column | str | None = None, alias: str = "link_key") -> DataFrame:
    """One row per non-NULL ``key``: ``link_rows`` (its row count) and ``link_flag`` (sum of ``flag``)."""
    aggs = [F.count(F.lit(1)).alias("link_rows")]
    if flag is not None:
        f = F.col(flag) if isinstance(flag, str) else flag
        aggs.append(F.sum(f).cast("long").alias("link_flag"))
    return right.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(alias)).agg(*aggs)


def attach_weights(left: DataFrame, left_key: str, weights: DataFrame, alias: str = "link_key") -> DataFrame:
    """Left-join per-key weights: ``link_rows`` NULL means no match (the row counts once)."""
    return left.join(weights, left[left_key] == weights[alias], "left").drop(alias)


def join_audit(left: DataFrame, left_key: str, right: DataFrame, right_key: str, name: str) -> DataFrame:
    """One row describing ``left LEFT JOIN right ON left_key = right_key``.

    ``rows_before`` counts left rows, ``rows_after`` the rows the join would
    produce, ``n_unmatched`` the left rows with no match. Computed from
    per-key counts, so the join itself is never expanded.
    """
    w = key_weights(right, right_key)
    joined = attach_weights(left.select(F.col(left_key).alias("_audit_key")), "_audit_key", w)
    return joined.agg(
        F.lit(name).alias("join_name"),
        F.count(F.lit(1)).alias("rows_before"),
        F.coalesce(F.sum(F.coalesce(F.col("link_rows"), F.lit(1))), F.lit(0)).cast("long").alias("rows_after"),
        F.count_if(F.col("link_rows").isNull()).alias("n_unmatched"),
    )
