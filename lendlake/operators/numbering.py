"""Numbering the rows of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sinks.paths import materialize


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """`rows` with a column `name`: 1, 2, ... within each `group`, in ascending `order`.

    Rows are sorted over all tasks and numbered in each; the counts of a group's
    earlier tasks are then added. So a group may be larger than one task.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered, _ = materialize(ordered.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    ordered = ordered.withColumn("_task", F.shiftright("_at", 33))
    runs = ordered.groupBy(group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(group, "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return ordered.join(runs, [group, "_task"]).withColumn(name, F.col("_at") + F.col("_shift")).select(*rows.columns, name)
