"""Reading corpus tables and dealing their texts into groups of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_BYTES = 8 << 20


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table `name` below `location`, by a path any of Spark's file systems can open."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_count(df: DataFrame, text: str, group_bytes: int = GROUP_BYTES) -> int:
    """How many groups to deal `df` into, so that each holds about `group_bytes` of text and every task has one."""
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(shuffle_partitions(df.sparkSession), -(-total // group_bytes))


def dealt(key: Column | str, groups: int) -> Column:
    """Group number of a row, spread evenly over distinct keys."""
    return F.pmod(F.xxhash64(key), F.lit(groups)).cast("int")


class Sample(NamedTuple):
    """Labelled texts in the order of their ids; `share` is the share of label 1 among all labels."""

    ids: list
    texts: pa.Array
    labels: np.ndarray
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None, most: int, most_bytes: int,
                    id: str = "doc_id", text: str = "text") -> Sample:
    """At most `most` texts of each class 0 and 1, none over `most_bytes`, picked in the order of a hash of their id.

    `learn_from` restricts the labels used. Null ids, texts and labels, and
    labels other than 0 and 1, are left out.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    known = known.select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    share = known.agg(F.avg("label")).first()[0]
    short = docs.where(F.octet_length(text) <= most_bytes).select(F.col(id).alias("id"), F.col(text).alias("text"))
    by_class = [known.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(most) for c in (0, 1)]
    chosen = F.broadcast(by_class[0].unionByName(by_class[1]))  # 2 * most rows of two numbers
    found = short.join(chosen, "id").toArrow().sort_by("id")
    texts = found["text"].combine_chunks() if len(found) else pa.array([], pa.string())
    return Sample(found["id"].to_pylist(), texts, found["label"].to_numpy().astype(float), 0.5 if share is None else float(share))
