"""Bloom filters as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hashes of a key in a small filter, and in a large one that is mostly empty.
HASHES, FEW = 7, 2


def _positions(key: Column, seed: int, bits: int, hashes: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed * HASHES + i), key), F.lit(bits)) for i in range(hashes)]


def _words(keys: DataFrame, bits: int, seed: int, hashes: int) -> DataFrame:
    """The filter's bits for the values of a one-column frame, 64 to a row; rows without a set bit are left out."""
    at = keys.select(F.explode(F.array(*_positions(F.col(keys.columns[0]), seed, bits, hashes))).alias("at"))
    return at.groupBy(F.expr("at div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at % 64)))").alias("bits"))


def _test(table: Column, bits: int, seed: int, hashes: int) -> Callable[[Column], Column]:
    def test(key: Column) -> Column:
        hits = [F.getbit(table[F.shiftright(p, 6).cast("int")], (p % 64).cast("int")) == 1 for p in _positions(key, seed, bits, hashes)]
        out = hits[0]
        for hit in hits[1:]:
            out = out & hit
        return out
    return test


def constant_filter(keys: DataFrame, bits: int, seed: int = 0) -> Callable[[Column], Column]:
    """Test for the values of `keys`, a frame of one column: true for each of them, and for some others.

    The filter is built at once and becomes a constant of the query plan, so it
    suits small ones. Ten bits a key let 1 in 100 others pass.
    """
    filled = {r.word: r.bits for r in _words(keys, bits, seed, HASHES).collect()}
    # the optimizer evaluates the split once, into one constant array
    table = F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(-(-bits // 64)))), ",").cast("array<bigint>")
    return _test(table, bits, seed, HASHES)


def subquery_filter(keys: DataFrame, bits: int, seed: int = 0) -> Callable[[Column], Column]:
    """The same test for larger filters, computed by a subquery of one row when the query runs. Not for lambda functions."""
    every = keys.sparkSession.range(-(-bits // 64)).withColumnRenamed("id", "word")
    filled = every.join(_words(keys, bits, seed, FEW), "word", "left").select(F.struct("word", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("w"))
    table = filled.agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w["bits"]).alias("bits"))
    return _test(table.scalar(), bits, seed, FEW)
