"""Connected components of links, however long their chains are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sinks.paths import discard, materialize


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): one row (node, component), the component being its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to its smallest neighbour, then its smaller ones and itself.
    """
    def arranged(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    spark = edges.sparkSession
    current, path = materialize(arranged(edges), "edges")
    before = state(current)
    while before[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = arranged(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        current, new_path = materialize(arranged(smaller.unionByName(least.withColumnRenamed("least", "b"))), "edges")
        discard(spark, path)
        path, now = new_path, state(current)
        if now == before:
            break
        before = now
    roots = current.select(F.col("b").alias("a"), F.col("b")).distinct()
    return current.unionByName(roots).toDF("node", "component")
