"""Library Collections reports: inventories, title lists and copy counts.

Each report is a plain function of the tables and its parameters. Filters are
applied to each input before the joins (call-number label ranges and owning
libraries to `call_numbers`, modifiers and dates to `copies`), so the joins
only see qualifying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RANGE, on_days
from lendlake.operators.holdings import live_loans
from lendlake.operators.scope import in_scope
from lendlake.plans.reports.common import (
    DEFAULT_LABELS,
    DEFAULT_LOCATIONS,
    DEFAULT_MODIFIERS,
    NVL_TREE_SQL,
    count_by,
    known_unit,
)
from lendlake.sources.tables import LibraryTables, read_tables


def _copies_on_labels(t: LibraryTables, labels, libraries, locations) -> DataFrame:
    cn = t.call_numbers.where(F.col("label").between(labels[0], labels[1]))
    cn = in_scope(cn, "owning_lib", t, libraries).select(
        F.col("id").alias("call_number"), "label", F.col("record"))
    c = t.copies.where(F.col("location").isin(list(locations)))
    c = c.join(cn, "call_number", "inner")
    return c.join(t.bib_records.withColumnRenamed("id", "record"), "record", "left")


def inventory_brief(spark: SparkSession, location: str, labels=DEFAULT_LABELS, libraries=None,
                    locations=DEFAULT_LOCATIONS) -> DataFrame:
    """Shelf list of copies whose call-number label lies in `labels` (binary order, inclusive)."""
    t = read_tables(spark, location)
    return _copies_on_labels(t, labels, libraries, locations).select(
        "location_name", "label", "title", "barcode")


INVENTORY_BRIEF_SQL = f"""
SELECT c.location_name, cn.label, b.title, c.barcode
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
WHERE cn.label BETWEEN '600' AND '700' AND cn.owning_lib IN {NVL_TREE_SQL}
  AND c.location IN (1, 2, 9)
"""


def inventory_detailed(spark: SparkSession, location: str, labels=DEFAULT_LABELS, libraries=None,
                       locations=DEFAULT_LOCATIONS) -> DataFrame:
    """Detailed shelf list: control number, author, ISBNs, date and publisher per copy."""
    t = read_tables(spark, location)
    return _copies_on_labels(t, labels, libraries, locations).select(
        "label", "tcn_value", "title", "author", "isbn", "pubdate", "publisher", "barcode")


INVENTORY_DETAILED_SQL = f"""
SELECT cn.label, b.tcn_value, b.title, b.author, b.isbn, b.pubdate, b.publisher, c.barcode
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
WHERE cn.label BETWEEN '600' AND '700' AND cn.owning_lib IN {NVL_TREE_SQL}
  AND c.location IN (1, 2, 9)
"""


def precat_items(spark: SparkSession, location: str, libraries=None) -> DataFrame:
    """Pre-catalogued copies, one row per live loan of theirs at the given libraries."""
    t = read_tables(spark, location)
    c = t.copies.where(F.col("call_number") == -1).select(
        F.col("id").alias("target_copy"), "dummy_title", "dummy_author", "barcode")
    loans = in_scope(live_loans(t, columns=["target_copy", "circ_lib"], among=c.select("target_copy")), "circ_lib", t, libraries)
    return c.join(loans.select("target_copy"), "target_copy", "inner").select(
        "dummy_title", "dummy_author", "barcode")


PRECAT_ITEMS_SQL = f"""
SELECT c.dummy_title, c.dummy_author, c.barcode
FROM copies c JOIN (SELECT DISTINCT * FROM loans WHERE NOT aged) l ON l.target_copy = c.id
WHERE c.call_number = -1 AND l.circ_lib IN {NVL_TREE_SQL}
"""


def _copies_on_owned_cn(t: LibraryTables, copies: DataFrame, libraries) -> DataFrame:
    cn = in_scope(t.call_numbers, "owning_lib", t, libraries).select(
        F.col("id").alias("call_number"), "label", "record", "owning_lib")
    c = copies.join(cn, "call_number", "inner")
    bibs = t.bib_records.select(F.col("id").alias("record"), "title", "item_type")
    return c.join(bibs, "record", "left")


def titles_by_modifier(spark: SparkSession, location: str, libraries=None,
                       modifiers=DEFAULT_MODIFIERS) -> DataFrame:
    """Call numbers and titles of copies with the given modifiers (exact match)."""
    t = read_tables(spark, location)
    c = t.copies.where(F.col("circ_modifier").isin(list(modifiers)))
    return _copies_on_owned_cn(t, c, libraries).select("circ_modifier", "label", "title")


TITLES_BY_MODIFIER_SQL = f"""
SELECT c.circ_modifier, cn.label, b.title
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
WHERE c.circ_modifier IN ('BOOK', 'DVD') AND cn.owning_lib IN {NVL_TREE_SQL}
"""


def titles_by_item_type(spark: SparkSession, location: str, libraries=None,
                        modifiers=DEFAULT_MODIFIERS, item_types=("a", "g")) -> DataFrame:
    """Titles by MARC item type and modifier, with call number and shelving location."""
    t = read_tables(spark, location)
    c = t.copies.where(F.col("circ_modifier").isin(list(modifiers)))
    out = _copies_on_owned_cn(t, c, libraries).where(F.col("item_type").isin(list(item_types)))
    return out.select("item_type", "label", "title", "location_name")


TITLES_BY_ITEM_TYPE_SQL = f"""
SELECT b.item_type, cn.label, b.title, c.location_name
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
JOIN bib_records b ON cn.record = b.id
WHERE c.circ_modifier IN ('BOOK', 'DVD') AND cn.owning_lib IN {NVL_TREE_SQL}
  AND b.item_type IN ('a', 'g')
"""


def titles_deleted(spark: SparkSession, location: str, days=DEFAULT_RANGE) -> DataFrame:
    """Bibs deleted (and inactive) with an edit date on a day in `days`."""
    t = read_tables(spark, location)
    b = t.bib_records.where(~F.col("active") & F.col("deleted") & on_days("edit_date", *days))
    return b.select("title", "author", "pubdate", "isbn", "tcn_source", "tcn_value")


TITLES_DELETED_SQL = """
SELECT title, author, pubdate, isbn, tcn_source, tcn_value FROM bib_records
WHERE NOT active AND deleted AND CAST(edit_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""


def items_by_status(spark: SparkSession, location: str, libraries=None, statuses=(3, 4, 14)) -> DataFrame:
    """Copies in the given statuses, with owning library, status, call number and title."""
    t = read_tables(spark, location)
    c = t.copies.where(F.col("status").isin([int(s) for s in statuses]))
    out = _copies_on_owned_cn(t, c, libraries)
    names = t.org_units.select(F.col("id").alias("owning_lib"), F.col("name").alias("library"))
    out = out.join(F.broadcast(names), "owning_lib", "left")
    return out.select("library", "status_name", "label", "title", "barcode")


ITEMS_BY_STATUS_SQL = f"""
SELECT o.name AS library, c.status_name, cn.label, b.title, c.barcode
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
LEFT JOIN org_units o ON cn.owning_lib = o.id
WHERE c.status IN (3, 4, 14) AND cn.owning_lib IN {NVL_TREE_SQL}
"""


def _added_copies(t: LibraryTables, days, libraries) -> DataFrame:
    c = t.copies.where(~F.col("deleted") & on_days("create_date", *days))
    cn = t.call_numbers.select(F.col("id").alias("call_number"), "label", "record", "owning_lib")
    c = c.join(known_unit(cn, "owning_lib", t, libraries), "call_number", "inner")
    return c


def items_added(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Undeleted copies created on a day in `days`, with library, call number and title."""
    t = read_tables(spark, location)
    c = _added_copies(t, days, libraries)
    bibs = t.bib_records.select(F.col("id").alias("record"), "title")
    return c.join(bibs, "record", "left").select("library", "label", "title", "barcode")


ITEMS_ADDED_SQL = f"""
SELECT o.name AS library, cn.label, b.title, c.barcode
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
JOIN org_units o ON cn.owning_lib = o.id
LEFT JOIN bib_records b ON cn.record = b.id
WHERE NOT c.deleted AND CAST(c.create_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND cn.owning_lib IN {NVL_TREE_SQL}
"""


def item_counts_by_modifier_location(spark: SparkSession, location: str, days=DEFAULT_RANGE,
                                     locations=DEFAULT_LOCATIONS, modifiers=DEFAULT_MODIFIERS,
                                     libraries=None) -> DataFrame:
    """Copies added in `days`, counted by owning library, modifier and location."""
    t = read_tables(spark, location)
    c = t.copies.where(~F.col("deleted") & on_days("create_date", *days)
                       & F.col("location").isin(list(locations))
                       & F.col("circ_modifier").isin(list(modifiers)))
    cn = t.call_numbers.select(F.col("id").alias("call_number"), "owning_lib")
    c = c.join(known_unit(cn, "owning_lib", t, libraries), "call_number", "inner")
    return count_by(c, ["library", "circ_modifier", "location_name"], "copy_count")


ITEM_COUNTS_BY_MODIFIER_LOCATION_SQL = f"""
SELECT o.name AS library, c.circ_modifier, c.location_name, count(*) AS copy_count
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
WHERE NOT c.deleted AND CAST(c.create_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND c.location IN (1, 2, 9) AND c.circ_modifier IN ('BOOK', 'DVD') AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def item_counts_by_stat_cat(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None,
                            categories=(1,)) -> DataFrame:
    """Added copies by library and stat-category entry, as the template joins them.

    Each assigned element of a category is joined to every entry of that
    category. The copies are first counted per (library, category) and the
    counts are then spread over the category's entries, which gives the same
    totals without materialising the fan-out.
    """
    t = read_tables(spark, location)
    cats = [int(x) for x in categories]
    c = _added_copies(t, days, libraries).select("library", F.explode("stat_entries").alias("e"))
    per_cat = c.where(F.col("e.stat_cat").isin(cats)).groupBy(
        "library", F.col("e.stat_cat").alias("stat_cat")).agg(F.count(F.lit(1)).alias("n"))
    entries = (t.copies.select(F.explode("stat_entries").alias("e"))
               .where(F.col("e.stat_cat").isin(cats))
               .select(F.col("e.stat_cat").alias("stat_cat"), F.col("e.entry").alias("entry"),
                       F.col("e.value").alias("value")).distinct())
    return count_by(per_cat.join(entries, "stat_cat", "inner"), ["library", "value"], "copy_count", "n")


ITEM_COUNTS_BY_STAT_CAT_SQL = f"""
WITH added AS (
  SELECT o.name AS library, c.stat_entries FROM copies c
  JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
  WHERE NOT c.deleted AND CAST(c.create_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
    AND cn.owning_lib IN {NVL_TREE_SQL}),
assigned AS (SELECT library, unnest(stat_entries) AS e FROM added),
entries AS (SELECT DISTINCT e.stat_cat AS stat_cat, e.entry AS entry, e.value AS value
            FROM (SELECT unnest(stat_entries) AS e FROM copies) WHERE e.stat_cat IN (1))
SELECT a.library, en.value, count(*) AS copy_count
FROM assigned a JOIN entries en ON a.e.stat_cat = en.stat_cat
WHERE a.e.stat_cat IN (1)
GROUP BY ALL
"""


def item_counts_deleted(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE) -> DataFrame:
    """Copies on call numbers deleted in `days`, counted by owning library."""
    t = read_tables(spark, location)
    cn = t.call_numbers.where(F.col("deleted") & on_days("edit_date", *days)).select(
        F.col("id").alias("call_number"), "owning_lib")
    cn = known_unit(cn, "owning_lib", t, libraries)
    c = t.copies.select("call_number").join(cn, "call_number", "inner")
    return count_by(c, ["library"], "copy_count")


ITEM_COUNTS_DELETED_SQL = f"""
SELECT o.name AS library, count(*) AS copy_count
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
WHERE cn.deleted AND CAST(cn.edit_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def item_counts_added(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Undeleted copies created in `days`, counted by owning library."""
    t = read_tables(spark, location)
    return count_by(_added_copies(t, days, libraries), ["library"], "copy_count")


ITEM_COUNTS_ADDED_SQL = f"""
SELECT o.name AS library, count(*) AS copy_count
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
WHERE NOT c.deleted AND CAST(c.create_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def item_counts_by_library(spark: SparkSession, location: str, libraries=None) -> DataFrame:
    """Undeleted copies counted by owning library of their call number."""
    t = read_tables(spark, location)
    cn = known_unit(t.call_numbers.select(F.col("id").alias("call_number"), "owning_lib"),
                    "owning_lib", t, libraries)
    c = t.copies.where(~F.col("deleted")).select("call_number").join(cn, "call_number", "inner")
    return count_by(c, ["library"], "copy_count")


ITEM_COUNTS_BY_LIBRARY_SQL = f"""
SELECT o.name AS library, count(*) AS copy_count
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
WHERE NOT c.deleted AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def title_counts_by_library(spark: SparkSession, location: str, libraries=None) -> DataFrame:
    """Active titles per owning library, counted by (bib, call number) pairs."""
    t = read_tables(spark, location)
    b = t.bib_records.where(F.col("active") & ~F.col("deleted")).select(F.col("id").alias("record"))
    cn = known_unit(t.call_numbers.select("record", "owning_lib"), "owning_lib", t, libraries)
    return count_by(cn.join(b, "record", "left_semi"), ["library"], "title_count")


TITLE_COUNTS_BY_LIBRARY_SQL = f"""
SELECT o.name AS library, count(*) AS title_count
FROM bib_records b JOIN call_numbers cn ON b.id = cn.record JOIN org_units o ON cn.owning_lib = o.id
WHERE b.active AND NOT b.deleted AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""
