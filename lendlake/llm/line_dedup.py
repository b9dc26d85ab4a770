"""Removal of lines that repeat, word for word or nearly so, across a corpus.

Lines are compared in lower case without surrounding blanks. Equal ones are one
line from the start, however short. The others are candidates if they share most
of their words in place or a similar SimHash, and their edit distance decides.

For the first, a line is cut into quarters, and what is left without one of them,
or without two in longer lines, is looked up. For the second, similar lines
differ in few bits of the SimHash of their different words. Of five blocks of the
hash, two at least are free of up to three differing bits, so lines that share
two blocks are compared. One occurrence of every connected group of lines stays.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.bloom import subquery_filter
from lendlake.llm.frames import read
from lendlake.llm.linking import linked_groups
from lendlake.sinks.paths import discard, materialize

#: First bit and number of bits of each block of the hash; lines may differ in MOST_BITS bits.
BLOCKS, MOST_BITS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12)), 3
#: Words are counted in counters of so many bits, as many to a number as fit; longer lines need wider ones.
COUNTERS = (16, 32)
#: From so many words on, two quarters of a line are enough to look it up.
LONG = 16
#: Size of the filters that pick the texts to move between machines. They bound the work, not the result.
FILTER_BITS = 1 << 22


def _lines(docs: DataFrame, row: Column, id: str, text: str) -> DataFrame:
    """All lines but blank ones: (row, id, at, node, norm), `at` being the place in the text and `node` a hash of the line."""
    lines = docs.select(row.alias("row"), F.col(id).alias("id"), F.posexplode(F.split(text, "\n")).alias("at", "line"))
    lines = lines.select("row", "id", "at", F.lower(F.trim("line")).alias("norm")).where(F.col("norm").rlike(r"[^\s\p{Z}]"))
    return lines.withColumn("node", F.xxhash64("norm"))


def _worded(lines: DataFrame) -> DataFrame:
    """(node, length, n_words, words) of every line. In scripts of three bytes a character, which mostly write no blanks, each character is a word."""
    length, dense = F.length("norm"), F.octet_length("norm") > 2 * F.length("norm")
    n_words = F.when(dense, length).otherwise(length - F.length(F.replace("norm", F.lit(" "), F.lit(""))) + 1)
    return lines.select("node", length.alias("length"), n_words.alias("n_words"), F.when(dense, F.split("norm", "")).otherwise(F.split("norm", " ")).alias("words"))


def _parts(words: Column, n: Column) -> Column:
    """Hashes of what is left of a line of n words without some of its quarters.

    Two lines share one if they differ in one word, changed, added or missing,
    and long ones also if they differ in two changed words. Quarters before the
    first one left out are counted from the line's start, the others from its
    end. To meet lines with a word less, the quarters of n - 1 words count too.
    """
    def left(kept: tuple[int, ...], m: Column) -> Column:
        gap, pieces = min({0, 1, 2, 3} - {*kept}), []
        for q in kept:
            near, far = (F.shiftright(m * i, 2) for i in ((q, q + 1) if q < gap else (3 - q, 4 - q)))
            pieces.append(F.slice(words, near + 1 if q < gap else n - far + 1, far - near))
        return F.xxhash64(m, F.lit(sum(1 << q for q in kept)), *pieces)

    def parts(m: Column, two: list[tuple[int, ...]]) -> Column:
        return F.when(m < LONG, F.array(*[left(kept, m) for kept in combinations(range(4), 3)])).otherwise(F.array(*[left(kept, m) for kept in two]))

    return F.concat(parts(n, list(combinations(range(4), 2))), parts(n - 1, [(0, 1), (2, 3)]))


def _hashed(lines: DataFrame, width: int) -> DataFrame:
    """SimHash of every line: (node, length, parts, simhash). A bit is set if most of the line's different words have it in their hash.

    A word counts once however often it occurs; otherwise lines full of the same
    separator or filler would all have its hash. Bit i of the words' hashes is
    counted in number i % width, in its counter i // width.
    """
    ones = F.lit(sum(1 << i for i in range(0, 63, width))).cast("long")
    key = ["line", "node", "length", "parts"]
    lines = lines.withColumns({"line": F.monotonically_increasing_id(), "parts": _parts(F.col("words"), F.col("n_words"))})
    words = lines.select(*key, F.explode(F.array_distinct("words")).alias("word")).select(*key, F.xxhash64("word").alias("bits"))
    sums = [F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(ones)).alias(f"c{i}") for i in range(width)]
    counted = words.groupBy(*key).agg(F.count("*").alias("n"), *sums)
    mask, bits = F.lit((1 << width) - 1).cast("long"), []
    for bit in range(64):
        count = F.shiftrightunsigned(f"c{bit % width}", bit // width * width).bitwiseAND(mask)
        bits.append(F.when(count * 2 > F.col("n"), F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long")).otherwise(F.lit(0).cast("long")))
    return counted.select("node", "length", "parts", F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)).alias("simhash"))


def _buckets(simhash: Column) -> Column:
    """One number for each choice of two blocks and their bits."""
    def block(i: int) -> Column:
        first, width = BLOCKS[i]
        return F.shiftrightunsigned(simhash, first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
    return F.array(*[F.shiftleft(F.lit(n).cast("long"), 32).bitwiseOR(F.shiftleft(block(a), 13)).bitwiseOR(block(b))
                     for n, (a, b) in enumerate(combinations(range(len(BLOCKS)), len(BLOCKS) - MOST_BITS))])


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.9, least_words: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with repeated lines taken out of `text`; all other columns stay as they are.

    Two lines are linked if they are equal in lower case without surrounding
    blanks, or if they have `least_words` words or more and their edit distance
    is at most 1 - similarity of the longer one. All such lines that differ in
    one word are found, and of those that differ in more, the ones that share
    half of their words in place or have SimHashes that differ in three bits at
    most. Of each connected group, the line that comes first by id and position
    stays. Blank lines always stay.

    Null texts stay null, and a text whose lines all go becomes empty. Rows
    equal in id and text are one document and are treated alike; rows without
    an id come first. Columns `n_lines` and `n_removed` are added, replacing
    any of that name.
    """
    row = F.xxhash64(F.col(id), F.col(text))
    most = (1 << COUNTERS[0] - 1) - 1  # words that the narrow counters can take; the highest one leaves the sign free
    long_texts = docs.where(F.octet_length(text) > 2 * most)  # only these can hold a longer line
    lines, lines_path = materialize(_lines(docs, row, id, text).select("row", "id", "at", "node"), "lines")
    hashed = _hashed(_worded(_lines(docs, row, id, text)).where(F.col("n_words").between(least_words, most)), COUNTERS[0]).unionByName(
        _hashed(_worded(_lines(long_texts, row, id, text)).where(F.col("n_words") > max(most, least_words - 1)), COUNTERS[1]))
    hashed, hashed_path = materialize(hashed.distinct(), "simhashes")
    # half as long as the SimHash, and two lines' marks differ in no more bits than their SimHashes
    mark = F.col("simhash").bitwiseXOR(F.shiftrightunsigned("simhash", 32)).bitwiseAND(F.lit((1 << 32) - 1))
    index = hashed.select(F.explode(_buckets(F.col("simhash"))).alias("bucket"), "node", F.lit(False).alias("in_place"), mark.alias("mark")).unionByName(
        hashed.select(F.explode(F.array_distinct("parts")).alias("bucket"), "node", F.lit(True).alias("in_place"), F.lit(None).cast("long").alias("mark")))
    written: list[tuple[DataFrame, str]] = []

    def most_edits(a: Column, b: Column) -> Column:
        return F.floor(F.greatest(a, b) * (1 - similarity) + 1e-9).cast("int")

    def may_link(a: Column, b: Column) -> Column:
        near = a["in_place"] | (F.bit_count(a["simhash"].bitwiseXOR(b["simhash"])) <= MOST_BITS)
        return near & (F.abs(a["length"] - b["length"]) <= most_edits(a["length"], b["length"]))

    def similar(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        if not written:
            some = _lines(docs, row, id, text).select("node", "norm").where(subquery_filter(nodes, FILTER_BITS)(F.col("node")))
            written.append(materialize(some.join(nodes, "node", "left_semi").groupBy("node").agg(F.first("norm").alias("norm")), "line-texts"))
        wanted = subquery_filter(pairs.select(F.explode(F.array("a", "b")).alias("node")), FILTER_BITS)
        texts = written[0][0].where(wanted(F.col("node")))
        both = pairs.join(texts.toDF("a", "norm_a"), "a").join(texts.toDF("b", "norm_b"), "b")
        return both.withColumn("most", most_edits(F.length("norm_a"), F.length("norm_b"))).where("levenshtein(norm_a, norm_b, most) >= 0").select("a", "b")

    groups = linked_groups(index, may_link, similar, hashed.select("node", "length", "simhash"), most_bits=MOST_BITS)
    discard(docs.sparkSession, hashed_path, *(path for _, path in written))
    placed = lines.select("row", "id", "at", "node").join(groups, "node", "left").withColumn("grp", F.coalesce("component", "node")).drop("component", "node")
    placed, placed_path = materialize(placed, "placed-lines")
    firsts = placed.groupBy("grp").agg(F.min(F.struct("id", "at", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = placed.join(firsts, "grp").where(~F.struct("id", "at", "row").eqNullSafe(F.col("first")))
    gone, _ = materialize(extra.groupBy(F.col("row").alias("_row_key")).agg(F.collect_set("at").alias("_gone")), "repeated-lines")
    discard(docs.sparkSession, placed_path, lines_path)

    # only texts that lose lines are moved to where their lines are listed
    changes = subquery_filter(gone.select("_row_key"), FILTER_BITS)(row)
    listed = docs.where(changes).withColumn("_row_key", row).join(gone, "_row_key", "left").drop("_row_key")
    joined = docs.where(~changes).withColumn("_gone", F.lit(None).cast("array<int>")).unionByName(listed)
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i))
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long")
    result = joined.withColumns({"n_lines": n_lines, "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long"),
                                 text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))})
    return result.drop("_gone")


def line_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Every document without its repeated lines, with its number of lines and of lines removed."""
    return remove_repeated_lines(read(spark, location, "documents")).select("doc_id", "n_lines", "n_removed", "text")
