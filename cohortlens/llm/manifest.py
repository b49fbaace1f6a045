"""A hash tree over a dataset, which proves of every row that it is unchanged.

Rows are leaves. Per group, every two neighbours become the hash of their hashes,
level by level, until one is left; the groups' last hashes become one root in the
same way. A row's proof holds the hashes beside its path, so whoever knows
the root can check the row alone.

A level's nodes stay on the row of their first leaf. Siblings therefore lie at a
fixed distance, and window functions read them. A window covers a block of some
levels only; the blocks' own hashes are the leaves of the next round, so no task
holds a group, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import numbered
from .saving import saved

LEVELS = 8
BLOCK = 1 << LEVELS


def digest(value: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex."""
    return F.sha2(value.cast("binary"), 256)


def field(value: Column) -> Column:
    """A value as text that no other value shares: its length in bytes, a colon and itself; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_hash(*values: Column) -> Column:
    """Hash of a row's values in order."""
    return digest(F.concat(*(field(v) for v in values)))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_hash(steps: Column) -> Column:
    """One hash of all siblings in a proof."""
    return digest(F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), ""))


def _climb(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with ``block``, the ``top`` hash of their block and the ``steps`` that lead there.

    ``nodes`` has ``slot`` and ``n`` as :func:`numbered` gives them, and ``hash``.
    """
    row = Window.partitionBy(group, "block").orderBy("slot")
    so_far = row.rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("block", F.shiftright("slot", LEVELS)).withColumn("node", F.col("hash"))
    for level in range(LEVELS):
        reach = 1 << level
        second = F.col("slot").bitwiseAND(reach) != 0
        before = F.when(second, F.lag("node", reach).over(row))
        after = F.when(~second, F.lead("node", reach).over(row))
        step = F.struct(F.coalesce(before, F.lit("")).alias("before"), F.coalesce(after, F.lit("")).alias("after"))
        # Only rows of first leaves still carry a node, and a group's last node is not hashed again.
        nodes = nodes.withColumn(f"step{level}", F.when(F.col("node").isNotNull() & (F.col("n") > reach), step))
        parent = F.when(~second, digest(F.concat("node", f"step{level}.after")))
        nodes = nodes.withColumn("node", F.when(F.col("n") > reach, parent).otherwise(F.col("node")))
    path = F.array_compact(F.array(*(F.last(f"step{level}", ignorenulls=True).over(so_far) for level in range(LEVELS))))
    return nodes.withColumn("steps", path).withColumn("top", F.first("node").over(so_far)).drop("node", *(f"step{level}" for level in range(LEVELS)))


def _above(climbed: DataFrame, group: str) -> DataFrame:
    """Per ``block`` of ``climbed``, its group's last hash ``subroot`` and the steps ``rest`` from the block's top to it."""
    blocks = climbed.where(F.col("slot") % BLOCK == 0).select(
        group, F.col("block").alias("of"), F.col("block").alias("slot"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("hash")
    )
    if blocks.where("n > 1").take(1):
        blocks = with_subroots(blocks, group)
    else:
        blocks = blocks.withColumn("subroot", F.col("hash")).withColumn("steps", F.array().cast(climbed.schema["steps"].dataType))
    return blocks.select(group, F.col("of").alias("block"), "subroot", F.col("steps").alias("rest"))


def with_subroots(nodes: DataFrame, group: str) -> DataFrame:
    """``nodes`` with the last hash of their group, ``subroot``, and the ``steps`` that lead there."""
    climbed = saved(_climb(nodes, group))
    return climbed.join(_above(climbed, group), [group, "block"]).withColumn("steps", F.concat("steps", "rest")).drop("block", "top", "rest")


def manifest(docs: DataFrame, columns: list[str], group: str = "lang", order: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Columns ``order``, ``keep``, ``leaf``, ``subroot``, ``root`` and ``steps``, one row per row of ``docs``.

    ``leaf`` is the hash of the row's ``columns``. In each group, null being one,
    leaves stand in the order of ``order``, equal ones by their hash. ``subroot`` is
    the group's last hash and ``root`` that of all groups, which stand in byte order,
    null first. ``steps`` lists the sibling ``before`` or ``after`` each node of the
    row's path up to the root; both are empty where a node had none.

    Repeated rows are leaves of their own. Null values differ from empty ones, and
    columns not named have no part. An empty table gives no rows.
    """
    row = F.struct(F.col(order).alias("order"), *(F.col(c).alias(f"keep{i}") for i, c in enumerate(keep)))
    leaves = docs.select(row.alias("row"), F.col(group).alias("group"), field(F.col(group)).alias("tree"), row_hash(*(F.col(c) for c in columns)).alias("hash"))
    climbed = saved(_climb(numbered(leaves, "tree", [F.col("row.order"), F.col("hash")]), "tree"))
    blocks = saved(_above(climbed, "tree"))
    groups = climbed.where("slot = 0").select("tree", "group").join(blocks.where("block = 0"), "tree").select("tree", "group", F.col("subroot").alias("hash"), F.lit(0).alias("all"))
    roots = with_subroots(numbered(groups, "all", [F.col("group").asc_nulls_first()]), "all")
    # Roots meet the blocks, not the rows: a group may hold most rows.
    ends = blocks.join(roots.select("tree", F.col("subroot").alias("root"), F.col("steps").alias("last")), "tree")
    return climbed.join(ends, ["tree", "block"]).select(
        F.col("row.order").alias(order), *(F.col(f"row.keep{i}").alias(c) for i, c in enumerate(keep)), F.col("hash").alias("leaf"), "subroot", "root", F.concat("steps", "rest", "last").alias("steps")
    )
