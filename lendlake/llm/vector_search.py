"""Exact top-k search by inner product, one vector component (term) at a time.

Vectors are weighted term lists. Queries and candidates are dealt into blocks,
and every block of queries meets every block of candidates once. There, each
term of the queries scatters its postings into dense arrays of scores; when all
terms are done, partition selection keeps each query's best rows, and the best
of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.frames import dealt, read

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
_SCORES = 1 << 20
_FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    rows = [np.asarray(v.values) for chunk in vectors.chunks for v in chunk]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def accumulate(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner product of every query with every candidate, added up term by term over the non-zero postings."""
    scores = np.zeros((len(queries), len(candidates)), np.int64)
    for term in range(min(queries.shape[1], candidates.shape[1])):
        weights = candidates[:, term]
        postings = np.flatnonzero(weights)
        rows = np.flatnonzero(queries[:, term])
        if len(postings) == len(weights) and len(rows) == len(queries):
            scores += np.multiply.outer(queries[:, term], weights)
        elif len(postings) and len(rows):
            scores[np.ix_(rows, postings)] += np.multiply.outer(queries[rows, term], weights[postings])
    return scores


def select(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, or all if fewer; `ids` ascend, and ties go to the smaller one."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        query_ids, ids = (t["vec_id"].to_numpy() for t in (queries, candidates))
        left, right = _matrix(queries["vector"]), _matrix(candidates["vector"])
        step, found = max(1, _SCORES // max(1, len(ids))), []
        for at in range(0, len(query_ids) if len(ids) else 0, step):
            for query, scores in zip(query_ids[at:at + step].tolist(), accumulate(left[at:at + step], right)):
                best = select(scores, ids, k + 1)
                best = best[ids[best] != query]
                found.append((np.full(len(best), query), ids[best], scores[best]))
        columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """Each query's `k` nearest other rows by integer inner product: query_id, rank (from 1), vec_id, score.

    `vector` is an array of long; `is_query` says which rows are queries. Every
    row but the query's own is a candidate; ties go to the smaller id, and a
    query with fewer other rows gets them all. Vectors that are null or hold a
    null, and rows without an id, take no part. Of rows that repeat an id, the
    one with the smallest vector stands for it. Missing components of shorter
    vectors count as zero. Extra columns are ignored.
    """
    usable = F.col(id).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull())
    rows = (vectors.where(usable).groupBy(F.col(id).cast("long").alias("vec_id"), is_query.alias("is_query"))
            .agg(F.min(vector).alias("vector")))
    sizes = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    candidate_blocks, query_blocks = (max(1, -(-n // size)) for n, size in zip(sizes, (CANDIDATE_BLOCK, QUERY_BLOCK)))

    def copied(block: Column, other_blocks: int, query: bool) -> DataFrame:
        others = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        pair = ("query_block", "candidate_block") if query else ("candidate_block", "query_block")
        own = rows.where("is_query") if query else rows
        return own.select("vec_id", "vector", block.alias(pair[0]), others.alias(pair[1])).groupBy("query_block", "candidate_block")

    queries = copied(dealt("vec_id", query_blocks), candidate_blocks, True)
    candidates = copied(dealt("vec_id", candidate_blocks), query_blocks, False)
    found = queries.cogroup(candidates).applyInArrow(_search(k), _FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component x; null for a vector that is null or holds a null, NaN or infinite component."""
    finite = ~F.exists(vector, lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 5 nearest other embeddings of every 50th one, by inner product of components scaled to integers."""
    vectors = read(spark, location, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
