"""Roll-up building blocks: sums with R-style NULL rules, rates, funnels and duplicate finders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions import ratio


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_sum(c: Column | str) -> Column:
    """Sum skipping NULLs; a group of only NULLs (or no rows) sums to 0."""
    return F.coalesce(F.sum(_c(c)), F.lit(0)).cast("long")


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one value of the group is NULL."""
    x = _c(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x)).cast("long")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def attrition_funnel(df: DataFrame, by: Sequence[Column | str], stages: Sequence[tuple[str, Column]]) -> DataFrame:
    """Counts of rows surviving cumulative criteria, one column per stage, in one aggregation.

    ``stages`` is ordered; stage ``i`` counts rows meeting conditions
    ``0..i``. Every stage of a group present in ``df`` is reported, 0 when
    empty, so stages can never be mismatched between groups.
    """
    acc = F.lit(True)
    aggs = []
    for name, cond in stages:
        acc = acc & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(acc).alias(name))
    return df.groupBy(*by).agg(*aggs)


def repeated_values(df: DataFrame, columns: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Values held by ``min_rows`` or more rows, per column, found in one pass.

    Returns ``key_column, value, n``. Each row is unpivoted into one entry
    per column (NULLs dropped) before a single partially aggregated shuffle,
    so a value held by a large share of rows is combined map-side.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("string").alias("value")) for c in columns])
    return (
        df.select(F.inline(entries))
        .where(F.col("value").isNotNull())
        .groupBy("key_column", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_rows)
    )


def flag_rate(
    df: DataFrame,
    keys: Sequence[Column | str],
    hits: Column,
    total: Column,
    names: tuple[str, str, str],
    total_first: bool = False,
) -> DataFrame:
    """Per group: a count of hits, a total and their ratio, named ``(hits, total, rate)``.

    ``hits`` and ``total`` are aggregate expressions (e.g. a flag sum and a
    row count); the rate is NULL when either is NULL or the total is 0.
    """
    h, t, r = names
    cols = [total.alias(t), hits.alias(h)] if total_first else [hits.alias(h), total.alias(t)]
    return df.groupBy(*keys).agg(*cols).withColumn(r, ratio(h, t))


def margins(
    df: DataFrame,
    dims: Sequence[str],
    sets: Sequence[Sequence[str]],
    aggs: Sequence[Column],
    label: str = "All",
    drop_null_groups_of: Sequence[str] = (),
) -> DataFrame:
    """Several grains of one table in one ``GROUPING SETS`` aggregation, margins labelled.

    A dimension left out of a set is labelled ``label`` in that set's rows;
    a NULL value that was grouped on stays NULL, since margins are told
    apart with ``grouping()``, never by NULL. Dimensions left out of some
    set must be text. ``drop_null_groups_of`` lists dimensions whose NULL
    groups are removed wherever they were grouped on. The set without
    dimensions always gives its one row, also for empty input.
    """
    if [] in map(list, sets):
        total = df.agg(*aggs).select(*[F.lit(label).alias(d) for d in dims], "*")
        return margins(df, dims, [s for s in sets if s], aggs, label, drop_null_groups_of).unionByName(total)
    flags = {d: f"_grouping_{d}" for d in dims}
    agg = df.groupingSets([list(s) for s in sets], *dims).agg(*aggs, *[F.grouping(d).alias(g) for d, g in flags.items()])
    for d in drop_null_groups_of:
        agg = agg.where(~((F.col(flags[d]) == 0) & F.col(d).isNull()))
    marginal = {d for d in dims if any(d not in s for s in sets)}
    labelled = [
        F.when(F.col(flags[d]) == 1, F.lit(label)).otherwise(F.col(d)).alias(d) if d in marginal else F.col(d)
        for d in dims
    ]
    return agg.select(*labelled, *[c for c in agg.columns if c not in dims and c not in flags.values()])
