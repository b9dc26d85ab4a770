"""From raw documents to token ids: the stages that prepare a training corpus, each written before the next one reads it.

Every stage takes (spark, docs, location), where `docs` has the columns of the
documents table and `location` is the folder of the other tables. All but the
last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm import bpe, decontaminate, line_dedup, line_quality, set_join
from lendlake.llm.bloom import subquery_filter
from lendlake.llm.frames import read
from lendlake.sinks.paths import materialize

#: Size of the filter that picks repeated rows. It bounds the work, not the result.
FILTER_BITS = 1 << 22


def keep_good_documents(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the line quality field, learned from all labels, scores 0.5 or more."""
    field = line_quality.train(docs, read(spark, location, "labels"))
    return line_quality.score_documents(docs, field, carry=docs.columns).where("score >= 0.5").select("carried.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without lines that came before; one that has nothing else to say goes."""
    clean = line_dedup.remove_repeated_lines(docs).where("n_removed = 0 or trim(text) != ''")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One row of every group with 80 % of their 5-word n-grams in common: that of the smallest id; rows without an id come last.

    Ids may repeat or be missing. Of rows equal in id and text, one stays.
    """
    row = F.xxhash64("doc_id", "text")
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row.alias("row")).alias("name"), "text")
    groups = set_join.similar_documents(named, width=5, percent=80, id="name")
    others = groups.where("name != component_id").select(F.col("name.row").alias("_row"))
    # only rows that may be repeated are moved to where they are compared
    repeated = subquery_filter(docs.groupBy(row.alias("_row")).count().where("count > 1").select("_row"), FILTER_BITS)(row)
    firsts = docs.where(repeated).groupBy(row.alias("_row")).agg(F.min(F.struct(*docs.columns)).alias("doc")).select("doc.*")
    distinct = docs.where(~repeated).unionByName(firsts)
    return distinct.withColumn("_row", row).join(others, "_row", "left_anti").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the passages they share with benchmark items; one that has nothing else to say goes."""
    found = decontaminate.find_benchmark_passages(docs, read(spark, location, "benchmark"), carry=docs.columns)
    clean = found.where("n_hit = 0 or n_hit < n_words").select("carried.*", "clean_text")
    return clean.withColumns({"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    tokens = bpe.encode_texts(docs, carry=["doc_id", "lang", "source"], decode=True)
    return tokens.select("carried.*", "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's result is written below the checkpoint folder."""
    docs = read(spark, location, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, location), f"corpus-{name}")
    return docs
