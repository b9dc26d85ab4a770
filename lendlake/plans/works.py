"""Titles as readers see them: editions grouped into works, and titles that share their readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import isbn13_list, normalise
from lendlake.operators.components import components
from lendlake.plans.catalogue import RECORD_ISBNS_SQL
from lendlake.sources.tables import LibraryTables, read_tables


def match_keys(t: LibraryTables) -> DataFrame:
    """(biblio_id, key) of every undeleted bib: its ISBNs, and its title with its author. Bibs that share a key match."""
    title, author = normalise("title"), normalise(F.substring_index("author", ",", 1))
    named = F.when((title != "") & (author != ""), F.concat_ws("/", F.lit("title"), title, author))
    isbns = F.filter(F.split(F.coalesce(isbn13_list("isbn"), F.lit("")), ";"), lambda isbn: isbn != "")
    return t.bib_records.where(~F.col("deleted")).select(
        F.col("id").alias("biblio_id"), F.explode(F.array_distinct(F.array_compact(F.concat(F.array(named), isbns)))).alias("key"))


def work_groups(spark: SparkSession, location: str) -> DataFrame:
    """The work that each undeleted bib belongs to: (biblio_id, work_id, work_size).

    Bibs match if they share an ISBN, or title and author but for case,
    punctuation and blanks. Matches chain to any length. A work is named after
    its lowest bib. Each key ties its bibs to the lowest of them, so a key shared
    by thousands costs thousands of links, not millions.
    """
    t = read_tables(spark, location)
    keys = match_keys(t)
    shared = keys.groupBy("key").agg(F.min("biblio_id").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    works = components(keys.join(shared, "key").select(F.col("biblio_id").alias("a"), "b"))
    sizes = works.groupBy("component").agg(F.count("*").alias("work_size"))
    grouped = works.join(sizes, "component").select(F.col("node").alias("biblio_id"), F.col("component").alias("work_id"), "work_size")
    bibs = t.bib_records.where(~F.col("deleted")).select(F.col("id").alias("biblio_id"))
    return bibs.join(grouped, "biblio_id", "left").select(
        "biblio_id", F.coalesce("work_id", "biblio_id").alias("work_id"), F.coalesce("work_size", F.lit(1)).cast("bigint").alias("work_size"))


def _key_sql(column: str) -> str:
    return f"trim(regexp_replace(lower({column}), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))"


WORK_GROUPS_SQL = f"""
WITH RECURSIVE live AS (SELECT * FROM bib_records WHERE NOT deleted),
named AS (SELECT id, {_key_sql("title")} AS t, {_key_sql("split_part(author, ',', 1)")} AS a FROM live),
keys AS (SELECT id, t || '/' || a AS key FROM named WHERE t <> '' AND a <> ''
         UNION SELECT l.id, i.isbn FROM live l JOIN
           (SELECT biblio_id, unnest(string_split(isbn13, ';')) AS isbn FROM ({RECORD_ISBNS_SQL})) i
           ON l.id = i.biblio_id WHERE i.isbn <> ''),
links AS (SELECT DISTINCT x.id AS a, y.id AS b FROM keys x JOIN keys y ON x.key = y.key),
reached(a, b) AS (SELECT id, id FROM live UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS biblio_id, min(b) AS work_id, count(*) AS work_size FROM reached GROUP BY a
"""

#: Titles of one reader that are paired in one task.
READ_TOGETHER = 1000


def readers(t: LibraryTables, excluded_groups=(6,)) -> DataFrame:
    """(usr, biblio_id), once for each undeleted bib that a known patron outside `excluded_groups` has borrowed."""
    known = t.patrons.where(~F.col("profile").isin([int(g) for g in excluded_groups])).select(F.col("id").alias("usr"))
    titles = t.bib_records.where(~F.col("deleted")).select(F.col("id").alias("record"))
    volumes = t.call_numbers.select(F.col("id").alias("call_number"), "record").join(titles, "record", "left_semi")
    copies = t.copies.select(F.col("id").alias("target_copy"), "call_number").join(volumes, "call_number")
    # repeated loans, re-sent rows included, leave one row here before they meet anything else
    lent = t.loans.where("usr IS NOT NULL").select("usr", "target_copy").distinct().join(known, "usr", "left_semi")
    return lent.join(copies, "target_copy").select("usr", F.col("record").alias("biblio_id")).distinct()


def shared_reader_counts(read: DataFrame, least: int, together: int = READ_TOGETHER) -> DataFrame:
    """(a, b, shared) for every two titles, a below b, with at least `least` readers in common.

    A reader's titles are dealt into blocks, and two blocks are paired at a time,
    so that no task gets all pairs of one heavy reader.
    """
    totals = read.groupBy("usr").agg(F.ceil(F.count("*") / together).alias("blocks"))
    dealt = read.join(totals, "usr").withColumn("block", F.pmod(F.xxhash64("biblio_id"), F.col("blocks")))
    left = dealt.select("usr", "biblio_id", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("usr", F.col("biblio_id").alias("other"), F.explode(F.sequence(F.lit(0).cast("bigint"), "block")).alias("i"),
                         F.col("block").alias("j"))
    pairs = left.join(right, ["usr", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("biblio_id") < F.col("other")))
    return pairs.groupBy(F.least("biblio_id", "other").alias("a"), F.greatest("biblio_id", "other").alias("b")).agg(
        F.count("*").alias("shared")).where(F.col("shared") >= least)


def related_titles(spark: SparkSession, location: str, length: int = 10, least_shared: int = 3, excluded_groups=(6,)) -> DataFrame:
    """For each title, up to `length` titles that share most of its readers: (biblio_id, rank, related_id, shared_readers, score).

    The score is the number of patrons who borrowed both titles, divided by that
    of those who borrowed at least one. Titles need `least_shared` common
    readers, so those with fewer readers are left out before titles are paired.
    """
    read = readers(read_tables(spark, location), excluded_groups)
    counts = read.groupBy("biblio_id").agg(F.count("*").alias("readers")).where(F.col("readers") >= least_shared)
    shared = shared_reader_counts(read.join(counts, "biblio_id", "left_semi"), least_shared)
    both = shared.select(F.explode(F.array(
        F.struct(F.col("a").alias("biblio_id"), F.col("b").alias("related_id")),
        F.struct(F.col("b").alias("biblio_id"), F.col("a").alias("related_id")))).alias("pair"), "shared").select("pair.*", "shared")
    other = counts.select(F.col("biblio_id").alias("related_id"), F.col("readers").alias("other_readers"))
    scored = both.join(counts, "biblio_id").join(other, "related_id").withColumn(
        "score", F.col("shared") / (F.col("readers") + F.col("other_readers") - F.col("shared")))
    best = Window.partitionBy("biblio_id").orderBy(F.desc("score"), F.desc("shared"), "related_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= length).select(
        "biblio_id", "rank", "related_id", F.col("shared").alias("shared_readers"), "score")


RELATED_TITLES_SQL = """
WITH r AS (SELECT DISTINCT l.usr, b.id AS bib FROM loans l JOIN patrons p ON p.id = l.usr AND p.profile NOT IN (6)
           JOIN copies c ON c.id = l.target_copy JOIN call_numbers n ON n.id = c.call_number
           JOIN bib_records b ON b.id = n.record AND NOT b.deleted),
n AS (SELECT bib, count(*) AS n FROM r GROUP BY bib),
s AS (SELECT x.bib AS a, y.bib AS b, count(*) AS shared FROM r x JOIN r y ON x.usr = y.usr AND x.bib <> y.bib
      GROUP BY ALL HAVING count(*) >= 3),
q AS (SELECT a, b, shared, shared / (na.n + nb.n - shared)::DOUBLE AS score FROM s JOIN n na ON na.bib = a JOIN n nb ON nb.bib = b)
SELECT a AS biblio_id, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, shared DESC, b) AS INTEGER) AS rank,
       b AS related_id, shared AS shared_readers, score
FROM q QUALIFY rank <= 10
"""
