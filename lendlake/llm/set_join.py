"""Exact Jaccard join of the word n-gram sets of documents, as connected groups.

The n-grams of a set stand in one order for all sets, rare ones first. Two sets
as similar as asked share an n-gram among the first few of both, so only those
are indexed. Each entry carries its position, and pairs of entries whose
positions leave room for too few common n-grams, or whose parity sketches show
too many different ones, are skipped without a look at the sets. Long texts have
more different n-grams than a short sketch can show, so a wide one is looked at
before any text is moved. Within an index list, one set's answers are computed
first. Sets highly similar to it are answered by that and are compared further
only with those that it could not link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.bloom import subquery_filter
from lendlake.llm.frames import read
from lendlake.llm.linking import linked_groups
from lendlake.llm.wordhash import SPACED, mix, sequences, windows, word_slices
from lendlake.sinks.paths import discard, materialize

#: n-grams are counted in a fixed number of cells, sent in pieces; the counts only set the order of n-grams.
CELLS, PIECES = 1 << 20, 64
#: Bits of a set's parity sketches: the short one goes with every index entry, the wide one with the set. Two sketches
#: differ in no more bits than the sets differ in n-grams.
SKETCH, WIDE = 256, 2048
#: Size of the filter that picks the texts to move between machines. It bounds the work, not the result.
FILTER_BITS = 1 << 22


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct n-gram of lower-cased words, sorted; a shorter text is one n-gram as a whole."""
    owners, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for words in word_slices(texts, SPACED, lower=True):
        count = np.diff(words.first)
        short = np.flatnonzero((count > 0) & (count < width))
        starts, found = windows(words, width)
        owner = np.concatenate([words.owners()[starts], short])
        found = np.concatenate([found, sequences(words)[short] + np.uint64(1)])
        order = np.lexsort((found, owner))
        owner, found = owner[order], found[order]
        new = np.append(True, (owner[1:] != owner[:-1]) | (found[1:] != found[:-1]))[:len(owner)]
        owners.append(owner[new] + words.docs.start)
        hashes.append(found[new])
    return np.concatenate(owners), np.concatenate(hashes)


def sketches(owner: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Short and wide sketch of n sets, a row each: bit i says if the number of the set's n-grams that fall to cell i is odd."""
    cells, short, wide = (mix(hashes + np.uint64(1)) % np.uint64(WIDE)).astype(np.int64), [], []
    for at in range(0, n, 500):
        sets = min(500, n - at)
        a, b = np.searchsorted(owner, (at, at + sets))
        odd = (np.bincount((owner[a:b] - at) * WIDE + cells[a:b], minlength=sets * WIDE) & 1).astype(np.uint8)
        wide.append(np.packbits(odd).view(np.int64).reshape(sets, -1))
        short.append(np.bitwise_xor.reduce(wide[-1].reshape(sets, WIDE // SKETCH, -1), axis=1))
    return np.concatenate(short), np.concatenate(wide)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """Rank of each cell by the number of sets that hold its n-grams, in steps of 9 %.

    In a large corpus all cells are full. Steps this small still tell n-grams
    that many sets hold from the rest.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            cells += np.bincount((shingles(batch["text"], width)[1] % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in np.split(cells, PIECES)], pa.binary())],
                                         names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c.as_py(), np.int64) for c in table["counts"])
        ranks = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
        return pa.table({"piece": table["piece"][:1], "ranks": pa.array([ranks.tobytes()], pa.binary())})

    ranked, path = materialize(docs.mapInArrow(count, "piece int, counts binary").groupBy("piece").applyInArrow(add, "piece int, ranks binary"), "ranks")
    ranks = sorted(ranked.collect())  # PIECES rows, 1 MB in all
    discard(docs.sparkSession, path)
    return np.concatenate([np.frombuffer(r.ranks, np.uint8) for r in ranks]) if ranks else np.zeros(CELLS, np.uint8)


def _sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Size, identity (equal for equal sets, null for empty ones), sketches and first n-grams of every set."""
    rarity = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, hashes = shingles(batch["text"], width)
            size = np.bincount(owner, minlength=len(batch))
            first = np.concatenate([[0], np.cumsum(size)])
            total = np.concatenate([[0], np.cumsum(mix(hashes), dtype=np.uint64)]).astype(np.uint64)
            identity = mix(total[first[1:]] - total[first[:-1]] + size.astype(np.uint64)).view(np.int64)
            sketch, wide = (pa.FixedSizeListArray.from_arrays(pa.array(s.ravel()), s.shape[1]).cast(pa.list_(pa.int64()))
                            for s in sketches(owner, hashes, len(batch)))
            hashes = hashes[np.lexsort((hashes, rarity.value[(hashes % np.uint64(CELLS)).astype(np.int64)], owner))]
            # a partner has percent % of the n-grams at least, so the rest and one more must hold a common one
            indexed = size - -(-size * percent // 100) + 1
            starts = np.concatenate([[0], np.cumsum(np.where(size > 0, indexed, 0))])
            chosen = np.arange(len(hashes)) - first[owner] < indexed[owner]
            prefixes = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(hashes[chosen].view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["row"], pa.array(identity, mask=size == 0), pa.array(size, pa.int64()), sketch, wide, prefixes],
                                             names=["id", "row", "node", "size", "sketch", "wide", "prefix"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {id_type}, row long, node long, size long, sketch array<long>, wide array<long>, prefix array<long>")


def _links(percent: int, width: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                (own, a), (other, b) = (shingles(part[c], width) for c in ("text_a", "text_b"))
                owner, hashes = np.concatenate([own, other]), np.concatenate([a, b])
                order = np.lexsort((hashes, owner))
                owner, hashes = owner[order], hashes[order]
                common = np.bincount(owner[1:][(owner[1:] == owner[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(part))
                union = np.bincount(owner, minlength=len(part)) - common
                linked = pa.array((100 * common >= percent * union) & (union > 0))
                yield part.select(["a", "b"]).filter(linked)
    return compare


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: id, n_shingles, and component_id, the smallest id that links lead to.

    A set holds the distinct `width`-word n-grams of the lower-cased text (A-Z
    only; words are runs without ASCII white space). Two documents are linked
    if the sets have at least `percent` % of their union in common. Texts with
    fewer words are one n-gram; null and wordless ones have an empty set, link
    to nothing and are their own component. Rows that repeat an id each have
    their own set. A row without an id links others, but names no component.
    """
    texts = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(id), F.col(text)).alias("row"), F.col(text).alias("text"))
    sets, _ = materialize(_sets(texts, width, percent), "sets")
    distinct = sets.where("node is not null").groupBy("node").agg(F.first(F.struct("size", "sketch", "prefix")).alias("set"), F.min("row").alias("row"))
    index = distinct.select("node", F.posexplode("set.prefix").alias("at", "bucket"))
    infos = distinct.select("node", "set.size", *[F.col("set.sketch")[i].alias(f"sketch{i}") for i in range(SKETCH // 64)])

    def few_differ(different: Column, both: Column) -> Column:
        return different * (100 + percent) <= (100 - percent) * both

    def may_link(a: Column, b: Column) -> Column:
        both = a["size"] + b["size"]
        common = F.least(a["at"], b["at"]) + F.least(a["size"] - a["at"], b["size"] - b["at"])
        different = sum(F.bit_count(a[f"sketch{i}"].bitwiseXOR(b[f"sketch{i}"])) for i in range(SKETCH // 64))
        return (common * (100 + percent) >= percent * both) & few_differ(different, both)

    written: list[tuple[DataFrame, str]] = []

    def similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        if not written:
            rows = sets.where("node is not null").groupBy("node").agg(F.min(F.struct("row", "size", "wide")).alias("set"))
            rows = rows.join(nodes, "node").select("node", "set.*")
            written.append(materialize(texts.select("row", "text").join(rows, "row").select("node", "size", "wide", "text"), "texts"))
        known = written[0][0]
        sketched = known.select("node", F.struct("size", "wide").alias("set"))
        both = pairs.join(sketched.toDF("a", "set_a"), "a").join(sketched.toDF("b", "set_b"), "b")
        bits = F.zip_with("set_a.wide", "set_b.wide", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        different = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
        written.append(materialize(both.where(few_differ(different, F.col("set_a.size") + F.col("set_b.size"))).select("a", "b"), "close-pairs"))
        close = written[-1][0]
        wanted = subquery_filter(close.select(F.explode(F.array("a", "b")).alias("node")), FILTER_BITS)
        moved = known.where(wanted(F.col("node"))).select("node", "text")
        both = close.join(moved.toDF("a", "text_a"), "a").join(moved.toDF("b", "text_b"), "b")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(_links(percent, width), "a long, b long")

    groups = linked_groups(index, may_link, similar, infos, centre="at")
    discard(docs.sparkSession, *(path for _, path in written))
    placed = sets.select("id", "size", "node").join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node"))
    names = placed.where("grp is not null").groupBy("grp").agg(F.min("id").alias("least"))
    return placed.join(names, "grp", "left").select(F.col("id").alias(id), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose sets of 4-word n-grams have 85 % in common."""
    return similar_documents(read(spark, location, "documents"), width=4, percent=85)
