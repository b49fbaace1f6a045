"""Places in an order, without any task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import shared_dir


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 in each group by ``order``, and ``n``, the group's rows.

    Spark sorts by range, so a group may lie in many partitions; only their first
    places and counts are added up. The sorted rows are kept in the shared folder.
    """
    shared_dir(rows.sparkSession)
    place = F.monotonically_increasing_id()
    rows = rows.orderBy(group, *order).withColumn("place", place).withColumn("part", F.shiftright("place", 33)).checkpoint()
    parts = rows.groupBy(group, "part").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(group, "part", "first", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("start"), F.sum("held").over(Window.partitionBy(group)).alias("n"))
    return rows.join(starts, [group, "part"]).withColumn("slot", F.col("start") + F.col("place") - F.col("first")).drop("place", "part", "first", "start")
