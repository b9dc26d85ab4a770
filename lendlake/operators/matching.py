"""First come, first served in parallel: claimants with lists of choices, and no choice given twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.sinks.paths import discard, materialize

#: Parts that the claimants of one list are first cut down in, so that a long queue isn't sorted in one task.
SPREAD = 32


def serve_in_order(claims: DataFrame, choices: DataFrame, order: list[str]) -> DataFrame:
    """What each claim gets if claims choose one after the other: (claim, choice); claims that get nothing are left out.

    `claims` has claim (unique), list and the columns of `order`, which rank all
    claims without ties. `choices` has list, place (from 1, the best first) and
    choice; a choice may be on several lists.

    The n-th claim of a list gets the n-th place at best, so all claims start
    there at once. A choice wanted by several stays with the first in order. The
    others move down their list, and those behind them on the same list with
    them, until no choice is wanted twice. Claims move only past choices that
    are taken before their turn, so the result is that of serving them singly.
    """
    spark, turn = claims.sparkSession, [F.col(c) for c in order]
    sizes = choices.groupBy("list").agg(F.count("*").alias("size"))
    part = Window.partitionBy("list", F.pmod(F.xxhash64("claim"), F.lit(SPREAD))).orderBy(*turn)
    # a list of n places serves n claims, the first ones
    hopeful = claims.join(sizes, "list").withColumn("n", F.row_number().over(part)).where("n <= size")
    queue = hopeful.withColumn("n", F.row_number().over(Window.partitionBy("list").orderBy(*turn))).where("n <= size")
    state, path = materialize(queue.select("claim", "list", *order, "n", F.col("n").alias("place")), "queue")
    before = Window.partitionBy("list").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    while True:
        moved = state.withColumn("place", F.col("n") + F.max(F.col("place") - F.col("n")).over(before))
        wanted = moved.join(choices, ["list", "place"])  # those behind the end of their list get nothing
        first = wanted.groupBy("choice").agg(F.min(F.struct(*order, "claim")).alias("first"))
        now = wanted.join(first, "choice").select(*state.columns, "choice", (F.col("claim") == F.col("first.claim")).alias("served"))
        now, new_path = materialize(now, "queue")
        discard(spark, path)
        path = new_path
        if now.where("NOT served").isEmpty():
            return now.select("claim", "choice")
        state = now.withColumn("place", F.col("place") + F.when(F.col("served"), 0).otherwise(1)).drop("choice", "served")
