"""Collection-analysis extract: item, bib and hold records for one library tree.

The source system looped over copies and ran up to ten lookups per copy; here
each lookup is one aggregate over the whole table (latest use, lifetime
counts, prices, notes) joined back to the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RUN_DATE, yyyymmdd
from lendlake.operators import marc
from lendlake.operators.holdings import call_number_labels, loans_any
from lendlake.operators.scope import org_scope, unit_names
from lendlake.plans.catalogue import copy_price_cents
from lendlake.sources.tables import LibraryTables, read_tables

DEFAULT_CODE = "LIBCODE"
DEFAULT_ORG = "LKS"
DEFAULT_NOTE_MARKER = "coll-analysis"

ITEM_COLUMNS = ["copy_id", "tag", "bib_id", "code", "library", "last_use_lib", "barcode", "last_use_date",
                "checkouts", "renewals", "status", "date_added", "price", "rotating_stock", "note", "extract_date",
                "collection_code", "call_number", "isbn"]
# Field order of an item line; None is a blank field.
ITEM_LINE = ["tag", "bib_id", "code", "library", "last_use_lib", "barcode", "last_use_date", "checkouts", "renewals",
             "status", "date_added", "price", None, "rotating_stock", None, None, "note", "extract_date",
             "collection_code", None, "call_number", None, None, None, "isbn"]
BIB_COLUMNS = ["tag", "bib_id", "code", "isbn", "title", "author", "edition", "year", "publisher", "price",
               "item_type", "class_num", "extract_date"]
HOLD_COLUMNS = ["bib_id", "branch", "isbns", "current_holds", "total_holds", "author", "title", "pubdate", "series",
                "volume", "format"]
HOLD_LINE = HOLD_COLUMNS + [None, None]


def last_use(t: LibraryTables) -> DataFrame:
    """(copy_id, last_use_lib, last_use_date) from each copy's latest live loan at a known unit.

    Latest is the greatest start time, then the greatest loan id. A maximum
    does not change when a row repeats, so no de-duplication pass is needed.
    """
    loans = t.loans.where(~F.col("aged")).select("id", "target_copy", "circ_lib", "xact_start")
    known = F.broadcast(t.org_units.select(F.col("id").alias("circ_lib"), F.col("shortname")))
    loans = loans.join(known, "circ_lib", "inner")
    latest = loans.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.max_by(F.struct("shortname", "xact_start"), F.struct("xact_start", "id")).alias("l"))
    return latest.select("copy_id", F.col("l.shortname").alias("last_use_lib"),
                         F.to_date("l.xact_start").alias("last_use_date"))


def copy_last_use(spark: SparkSession, location: str) -> DataFrame:
    """Per copy, the library and date of its latest live loan."""
    return last_use(read_tables(spark, location))


COPY_LAST_USE_SQL = """
SELECT l.target_copy AS copy_id, arg_max(o.shortname, (l.xact_start, l.id)) AS last_use_lib,
       CAST(max(l.xact_start) AS DATE) AS last_use_date
FROM (SELECT DISTINCT * FROM loans WHERE NOT aged) l JOIN org_units o ON l.circ_lib = o.id
GROUP BY l.target_copy
"""


def lifetime_usage(t: LibraryTables) -> DataFrame:
    """(copy_id, checkouts, renewals) for every copy, over live and archived loans plus legacy counts."""
    flags = [F.col(c) for c in ("phone_renewal", "desk_renewal", "opac_renewal")]
    checkout = flags[0].eqNullSafe(False) & flags[1].eqNullSafe(False) & flags[2].eqNullSafe(False)
    renewal = flags[0].eqNullSafe(True) | flags[1].eqNullSafe(True) | flags[2].eqNullSafe(True)
    loans = loans_any(t, None, ["target_copy", "phone_renewal", "desk_renewal", "opac_renewal"])
    per = loans.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.count_if(checkout).alias("co"), F.count_if(renewal).alias("rn"))
    c = t.copies.select(F.col("id").alias("copy_id"), "legacy_circ_count")
    out = c.join(per, "copy_id", "left")
    return out.select("copy_id",
                      (F.coalesce(F.col("co"), F.lit(0)) + F.coalesce(F.col("legacy_circ_count"), F.lit(0)))
                      .cast("bigint").alias("checkouts"),
                      F.coalesce(F.col("rn"), F.lit(0)).cast("bigint").alias("renewals"))


def copy_lifetime_usage(spark: SparkSession, location: str) -> DataFrame:
    """Per copy, lifetime checkouts and renewals over live, archived and legacy loans."""
    return lifetime_usage(read_tables(spark, location))


COPY_LIFETIME_USAGE_SQL = """
SELECT c.id AS copy_id,
       coalesce(count(l.id) FILTER (WHERE l.phone_renewal = false AND l.desk_renewal = false
                                      AND l.opac_renewal = false), 0) + coalesce(c.legacy_circ_count, 0) AS checkouts,
       coalesce(count(l.id) FILTER (WHERE l.phone_renewal OR l.desk_renewal OR l.opac_renewal), 0) AS renewals
FROM copies c LEFT JOIN (SELECT DISTINCT * FROM loans) l ON l.target_copy = c.id
GROUP BY c.id, c.legacy_circ_count
"""


def usage_per_copy(t: LibraryTables, copies: DataFrame) -> DataFrame:
    """(copy_id, last_use_lib, last_use_date, loan_checkouts, renewals) in one pass over the loans of `copies` (target_copy).

    The item records need both the latest live use and the lifetime counts;
    computing them in one aggregation reads the loans table once. Latest use
    only considers live loans at known units, by start time then loan id.
    """
    flags = [F.col(c) for c in ("phone_renewal", "desk_renewal", "opac_renewal")]
    checkout = flags[0].eqNullSafe(False) & flags[1].eqNullSafe(False) & flags[2].eqNullSafe(False)
    renewal = flags[0].eqNullSafe(True) | flags[1].eqNullSafe(True) | flags[2].eqNullSafe(True)
    loans = loans_any(t, None, ["target_copy", "circ_lib", "xact_start", "aged", "phone_renewal", "desk_renewal",
                                "opac_renewal"], among=copies)
    known = F.broadcast(t.org_units.select(F.col("id").alias("circ_lib"), "shortname"))
    loans = loans.join(known, "circ_lib", "left")
    use = ~F.col("aged") & F.col("shortname").isNotNull()
    per = loans.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.count_if(checkout).alias("loan_checkouts"), F.count_if(renewal).alias("renewals"),
        F.max_by(F.when(use, F.struct("shortname", "xact_start")),
                 F.when(use, F.struct("xact_start", "id"))).alias("l"))
    return per.select("copy_id", F.col("l.shortname").alias("last_use_lib"),
                      F.to_date("l.xact_start").alias("last_use_date"), "loan_checkouts", "renewals")


def _scope(t: LibraryTables, org) -> DataFrame:
    return org_scope(t, org, "insensitive")


def item_rows(t: LibraryTables, code=DEFAULT_CODE, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
              marker=DEFAULT_NOTE_MARKER) -> DataFrame:
    """Item records: one row per undeleted copy whose circulating library is in scope."""
    scope = _scope(t, org)
    c = t.copies.where(~F.col("deleted")).join(
        F.broadcast(scope.select(F.col("id").alias("circ_lib"))), "circ_lib", "left_semi")
    c = c.select(F.col("id").alias("copy_id"), "call_number", "circ_lib", "barcode", "status", "create_date",
                 "floating", "location_name", "notes", "price", "legacy_circ_count")
    marker_lc = marker.lower()
    notes = F.filter("notes", lambda n: F.lower(n["title"]).contains(marker_lc))
    first_note = F.try_element_at(F.array_sort(F.transform(notes, lambda n: F.struct(n["id"].alias("id"), n["value"].alias("value")))),
                                  F.lit(1))
    c = c.withColumn("note", F.substring(first_note.getField("value"), 1, 100))
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("bib_id"))
    labels = call_number_labels(t).select("call_number", F.col("label_collection").alias("cn_label"))
    bibs = t.bib_records.select(F.col("id").alias("bib_id"), F.try_element_at("isbn", F.lit(1)).alias("isbn"))
    prices = copy_price_cents(t, c.select(F.col("copy_id").alias("id"), "call_number", "price"))
    out = (c.join(unit_names(t, "circ_lib", "library", "shortname"), "circ_lib", "left")
           .join(cn, "call_number", "left").join(labels, "call_number", "left").join(bibs, "bib_id", "left")
           .join(usage_per_copy(t, c.select(F.col("copy_id").alias("target_copy"))), "copy_id", "left")
           .join(prices.withColumnRenamed("price_cents", "price_text"), "copy_id", "left"))
    return out.select(
        "copy_id", F.lit("HOLD").alias("tag"), "bib_id", F.lit(code).alias("code"), "library", "last_use_lib",
        "barcode", F.date_format("last_use_date", "yyyyMMdd").alias("last_use_date"),
        (F.coalesce(F.col("loan_checkouts"), F.lit(0)) + F.coalesce(F.col("legacy_circ_count"), F.lit(0)))
        .cast("bigint").alias("checkouts"), F.coalesce(F.col("renewals"), F.lit(0)).cast("bigint").alias("renewals"),
        "status", F.date_format("create_date", "yyyyMMdd").alias("date_added"), F.col("price_text").alias("price"),
        F.when(F.col("floating") > 0, F.lit("Y")).alias("rotating_stock"), "note",
        F.lit(yyyymmdd(as_of)).alias("extract_date"), F.col("location_name").alias("collection_code"),
        F.col("cn_label").alias("call_number"), "isbn")


def collection_items(spark: SparkSession, location: str, code=DEFAULT_CODE, org=DEFAULT_ORG,
                     as_of=DEFAULT_RUN_DATE, marker=DEFAULT_NOTE_MARKER) -> DataFrame:
    """Collection extract item records: undeleted copies in scope with usage, price, note and labels."""
    return item_rows(read_tables(spark, location), code, org, as_of, marker)


def _owned_in_scope(t: LibraryTables, scope: DataFrame) -> DataFrame:
    """Records with an undeleted call number owned by a unit in scope: (bib_id)."""
    cn = t.call_numbers.where(~F.col("deleted")).join(
        F.broadcast(scope.select(F.col("id").alias("owning_lib"))), "owning_lib", "left_semi")
    return cn.select(F.col("record").alias("bib_id")).distinct()


def bib_rows(t: LibraryTables, code=DEFAULT_CODE, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Bib records: undeleted bibs with an undeleted volume owned in scope."""
    scope = _scope(t, org)
    bibs = t.bib_records.where(~F.col("deleted")).join(
        _owned_in_scope(t, scope).withColumnRenamed("bib_id", "id"), "id", "left_semi")
    parsed = marc.parse_records(bibs.select("id", "marc", "isbn", "author"))
    f = F.col("fields")
    base = parsed.select(F.col("id").alias("biblio_id"), F.try_element_at("isbn", F.lit(1)).alias("isbn"),
                         F.substring("author", 1, 50).alias("author"), *marc.collection_columns(f),
                         *marc.title_columns(f))
    cn = t.call_numbers.where(~F.col("deleted")).select(F.col("id").alias("call_number"),
                                                        F.col("record").alias("biblio_id"))
    copies = t.copies.where(~F.col("deleted")).join(
        F.broadcast(scope.select(F.col("id").alias("circ_lib"))), "circ_lib", "left_semi")
    item_type = (copies.select("id", "call_number", "circ_modifier").join(cn, "call_number", "inner")
                 .groupBy("biblio_id").agg(F.min_by("circ_modifier", "id").alias("item_type")))
    out = base.join(item_type, "biblio_id", "left")
    return out.select(
        F.lit("BIB").alias("tag"), F.col("biblio_id").alias("bib_id"), F.lit(code).alias("code"), "isbn",
        F.col("title_collection").alias("title"), "author", "edition", "year", "publisher", "price", "item_type",
        "class_num", F.lit(yyyymmdd(as_of)).alias("extract_date"))


def collection_bibs(spark: SparkSession, location: str, code=DEFAULT_CODE, org=DEFAULT_ORG,
                    as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Collection extract bib records: undeleted bibs with an undeleted volume owned in scope."""
    return bib_rows(read_tables(spark, location), code, org, as_of)


def hold_rows(t: LibraryTables, org=DEFAULT_ORG) -> DataFrame:
    """Title-hold demand per bib and pickup branch in scope."""
    scope = _scope(t, org)
    holds = t.holds.where(F.col("hold_type") == "T").join(
        F.broadcast(scope.select(F.col("id").alias("pickup_lib"))), "pickup_lib", "left_semi")
    waiting = F.col("fulfillment_time").isNull() & F.col("cancel_time").isNull()
    groups = holds.groupBy(F.col("target").alias("bib_id"), "pickup_lib").agg(
        F.count_if(waiting).cast("bigint").alias("current_holds"), F.count(F.lit(1)).cast("bigint").alias("total_holds"))
    groups = groups.join(_owned_in_scope(t, scope), "bib_id", "left_semi")
    bibs = t.bib_records.join(groups.select(F.col("bib_id").alias("id")).distinct(), "id", "left_semi")
    parsed = marc.parse_records(bibs.select("id", "marc", "isbn", "author", "pubdate"))
    f = F.col("fields")
    details = parsed.select(F.col("id").alias("bib_id"), F.array_join("isbn", ";").alias("isbns"), "author",
                            "pubdate", *marc.collection_columns(f), *marc.title_columns(f)).select(
        "bib_id", "isbns", "author", "pubdate", "series", "volume", "title_collection")
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("bib_id"))
    copies = t.copies.join(F.broadcast(scope.select(F.col("id").alias("circ_lib"))), "circ_lib", "left_semi")
    fmt = (copies.select("id", "call_number", "circ_modifier").join(cn, "call_number", "inner")
           .groupBy("bib_id").agg(F.min_by("circ_modifier", "id").alias("format")))
    out = (groups.join(unit_names(t, "pickup_lib", "branch", "shortname"), "pickup_lib", "left")
           .join(details, "bib_id", "left").join(fmt, "bib_id", "left"))
    return out.select("bib_id", "branch", "isbns", "current_holds", "total_holds", "author",
                      F.col("title_collection").alias("title"), "pubdate", "series", "volume", "format")


def collection_holds(spark: SparkSession, location: str, org=DEFAULT_ORG) -> DataFrame:
    """Collection extract holds: title-hold demand per bib and pickup branch in scope."""
    return hold_rows(read_tables(spark, location), org)
