"""Snapshot feed: items, transactions, holds, metarecords, orders and bibs for one library tree.

Every file is one lazy plan over the whole tables: scope the org tree, pick
eligible copies, then aggregate loans and holds per copy or per bib with one
conditional aggregation each (the source system scanned loans once per
measure). Run dates are literals compared with raw timestamps, so they reach
the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RUN_DATE, as_date, as_timestamp, ts_lit
from lendlake.operators import marc
from lendlake.operators.holdings import call_number_labels, eligible_copies, live_loans, loans_any
from lendlake.operators.holds import hold_key, hold_kind, on_known_groups, target_lookup
from lendlake.operators.scope import org_scope, unit_names
from lendlake.sinks.paths import fresh_dir
from lendlake.sources.tables import LibraryTables, read_tables

DEFAULT_ORG = "NVL"

# Copy status codes that produce a status row in the transactions file, with their labels.
STATUS_LABELS = {
    2: "Bindery",
    3: "Lost",
    4: "Missing",
    5: "In Process",
    6: "In Transit",
    8: "On Holds Shelf",
    9: "On Order",
    11: "Cataloging",
    13: "Discard/Weed",
    14: "Damaged",
}

ITEM_COLUMNS = ["copy_id", "barcode", "biblio_id", "eans", "circ_modifier", "call_number", "copy_location",
                "library", "create_date", "status", "last_circ", "last_checkin", "last_due", "monthly_circs",
                "annual_circs", "all_circs", "fund"]
TRANSACTION_COLUMNS = ["copy_id", "barcode", "biblio_id", "transaction_type", "transaction_date",
                       "transaction_branch", "due_date"]
BIB_COLUMNS = ["biblio_id", "eans", "material_type", "title", "author", "series", "pub_date",
               "publisher_supplier", "price"]


def _scope(t: LibraryTables, org) -> DataFrame:
    return org_scope(t, org if org is not None else DEFAULT_ORG, "insensitive")


def _status_label() -> Column:
    expr = None
    for code, label in STATUS_LABELS.items():
        expr = (F.when(F.col("status") == code, label) if expr is None
                else expr.when(F.col("status") == code, label))
    return expr


# ---------------------------------------------------------------- items


def loan_stats(t: LibraryTables, copies: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Per copy of `copies` with a loan before the run date: counts and latest dates.

    Loans are every loan, live and archived, each id once. `monthly_circs`
    and `annual_circs` count loans whose start date is after the run date
    minus one month or year, with no upper bound, and are NULL rather than 0.
    With `as_of=None` every loan counts and both equal `all_circs`.
    """
    loans = loans_any(t, columns=["target_copy", "xact_start", "due_date", "checkin_time"],
                      among=copies.select(F.col("id").alias("target_copy")))
    if as_of is None:
        before = F.lit(True)
        month_cut = year_cut = F.lit(True)
    else:
        d = as_date(as_of)
        before = F.col("xact_start") < ts_lit(d)
        start_day = F.to_date("xact_start")
        month_cut = start_day > F.add_months(F.lit(d), -1)
        year_cut = start_day > F.add_months(F.lit(d), -12)
    stats = loans.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.count_if(before).alias("all_circs"),
        F.count_if(month_cut).alias("monthly"),
        F.count_if(year_cut).alias("annual"),
        F.max(F.when(before, F.to_date("xact_start"))).alias("last_circ"),
        F.max(F.when(before, F.to_date("checkin_time"))).alias("last_checkin"),
        F.max(F.when(before, F.to_date("due_date"))).alias("last_due"))
    stats = stats.where(F.col("all_circs") > 0)
    if as_of is None:
        monthly = annual = F.col("all_circs")
    else:
        monthly = F.when(F.col("monthly") > 0, F.col("monthly"))
        annual = F.when(F.col("annual") > 0, F.col("annual"))
    return stats.select("copy_id", F.col("all_circs").cast("bigint").alias("all_circs"),
                        monthly.cast("bigint").alias("monthly_circs"), annual.cast("bigint").alias("annual_circs"),
                        "last_circ", "last_checkin", "last_due")


def item_loan_stats(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
                    exclude_mods=None) -> DataFrame:
    """Loan counts and latest loan dates per eligible copy as of the run date."""
    t = read_tables(spark, location)
    copies = eligible_copies(t, _scope(t, org), exclude_mods, as_of)
    return loan_stats(t, copies, as_of)


def details(t: LibraryTables, copies: DataFrame) -> DataFrame:
    """Descriptive columns of the items file for `copies` (circ_lib must be a known unit)."""
    c = copies.select(F.col("id").alias("copy_id"), "barcode", "call_number", "circ_modifier", "location_name",
                      "circ_lib", "create_date", "status_name")
    c = c.join(unit_names(t, "circ_lib", "library", "shortname"), "circ_lib", "inner")
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("biblio_id"))
    labels = call_number_labels(t).select("call_number", F.col("label_snapshot").alias("label"))
    bibs = t.bib_records.select(F.col("id").alias("biblio_id"), F.array_join("isbn", ",").alias("eans"))
    funds = (t.order_lines.where(F.col("copy_id").isNotNull()).groupBy("copy_id")
             .agg(F.min_by("fund_name", "id").alias("fund")))
    out = (c.join(cn, "call_number", "left").join(labels, "call_number", "left")
           .join(bibs, "biblio_id", "left").join(funds, "copy_id", "left"))
    return out.select("copy_id", "barcode", "biblio_id", "eans", "circ_modifier",
                      F.col("label").alias("call_number"), F.col("location_name").alias("copy_location"),
                      "library", F.to_date("create_date").alias("create_date"),
                      F.col("status_name").alias("status"), "fund")


def item_details(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
                 exclude_mods=None) -> DataFrame:
    """Descriptive fields of each eligible copy for the snapshot items file."""
    t = read_tables(spark, location)
    return details(t, eligible_copies(t, _scope(t, org), exclude_mods, as_of))


def _items(t: LibraryTables, org, as_of, exclude_mods) -> DataFrame:
    copies = eligible_copies(t, _scope(t, org), exclude_mods, as_of)
    return details(t, copies).join(loan_stats(t, copies, as_of), "copy_id", "left").select(*ITEM_COLUMNS)


def items_feed(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
               exclude_mods=None) -> DataFrame:
    """The snapshot items file: every eligible copy with details and loan statistics as of the run date."""
    return _items(read_tables(spark, location), org, as_of, exclude_mods)


def items_history(spark: SparkSession, location: str, org=DEFAULT_ORG, exclude_mods=None) -> DataFrame:
    """The all-time items file: eligible copies with no creation-date test and lifetime loan statistics."""
    return _items(read_tables(spark, location), org, None, exclude_mods)


# ---------------------------------------------------------------- transactions


def _transactions(t: LibraryTables, org, as_of, exclude_mods, exact: bool = False) -> DataFrame:
    copies = eligible_copies(t, _scope(t, org), exclude_mods, as_of, keep_deleted=True)
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("biblio_id"))
    c = copies.select(F.col("id").alias("copy_id"), "barcode", "call_number", "circ_lib", "deleted", "status",
                      "edit_date").join(cn, "call_number", "left")
    branches = unit_names(t, "lib", "branch", "shortname")
    if as_of is not None:
        end = as_timestamp(as_date(as_of))
        start = end - dt.timedelta(days=1)

    def in_window(col):
        if as_of is None:
            return F.lit(True)
        return (F.col(col) > ts_lit(start)) & (F.col(col) < ts_lit(end))

    loan_filter = None if as_of is None else (in_window("xact_start") | in_window("checkin_time"))
    loans = live_loans(t, loan_filter, ["target_copy", "circ_lib", "parent_circ", "xact_start", "due_date",
                                        "checkin_time"], among=c.select(F.col("copy_id").alias("target_copy")))
    loans = loans.join(c.select(F.col("copy_id").alias("target_copy"), "barcode", "biblio_id"), "target_copy",
                       "inner")
    loan_type = F.when(F.col("parent_circ").isNotNull(), "renewal").otherwise("circ")
    checked_in = in_window("checkin_time") & (F.col("checkin_time").isNotNull() if exact else F.lit(True))
    events = F.array(
        F.struct(loan_type.alias("transaction_type"), F.col("xact_start").alias("transaction_date"),
                 F.col("due_date").alias("due"), in_window("xact_start").alias("keep")),
        F.struct(F.lit("checkin").alias("transaction_type"), F.col("checkin_time").alias("transaction_date"),
                 F.lit(None).cast("timestamp_ntz").alias("due"), checked_in.alias("keep")))
    loan_rows = (loans.select(F.col("target_copy").alias("copy_id"), "barcode", "biblio_id",
                              F.col("circ_lib").alias("lib"), F.inline(events))
                 .where(F.col("keep")).join(branches, "lib", "left")
                 .select("copy_id", "barcode", "biblio_id", "transaction_type", "transaction_date",
                         F.col("branch").alias("transaction_branch"), F.col("due").alias("due_date")))
    copy_events = F.array(
        F.struct(F.lit("deleted").alias("transaction_type"),
                 (F.col("deleted") if as_of is not None or exact else F.lit(True)).alias("keep")),
        F.struct(_status_label().alias("transaction_type"), _status_label().isNotNull().alias("keep")))
    edited = c if as_of is None else c.where(in_window("edit_date"))
    copy_rows = (edited.select("copy_id", "barcode", "biblio_id", F.col("circ_lib").alias("lib"),
                               F.col("edit_date").alias("transaction_date"), F.inline(copy_events))
                 .where(F.col("keep")).join(branches, "lib", "left")
                 .select("copy_id", "barcode", "biblio_id", "transaction_type", "transaction_date",
                         F.col("branch").alias("transaction_branch"),
                         F.lit(None).cast("timestamp_ntz").alias("due_date")))
    return loan_rows.unionByName(copy_rows)


def transactions_feed(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
                      exclude_mods=None) -> DataFrame:
    """The snapshot transactions file: events strictly inside the day before the run date."""
    return _transactions(read_tables(spark, location), org, as_of, exclude_mods)


def transactions_history(spark: SparkSession, location: str, org=DEFAULT_ORG, exclude_mods=None,
                         exact: bool = False) -> DataFrame:
    """The all-time transactions file: every live loan and check-in, plus deletion and status rows per copy.

    As the feed has always been delivered, every loan also yields a check-in
    row (with no date while it is out) and every copy a deletion row;
    `exact=True` keeps only real check-ins and real deletions.
    """
    return _transactions(read_tables(spark, location), org, None, exclude_mods, exact)


# ---------------------------------------------------------------- holds


def open_holds(t: LibraryTables, scope: DataFrame, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Holds waiting at the run date for a pickup library in `scope`."""
    d = ts_lit(as_date(as_of))

    def after(c):
        return F.col(c).isNull() | (F.col(c) > d)

    h = t.holds.where((F.col("request_time") < d) & after("cancel_time") & after("capture_time")
                      & after("fulfillment_time"))
    return h.join(F.broadcast(scope.select(F.col("id").alias("pickup_lib"))), "pickup_lib", "left_semi")


def holds_open_as_of(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Holds that were waiting at the run date for a pickup library in scope."""
    t = read_tables(spark, location)
    return open_holds(t, _scope(t, org), as_of).select(
        "id", "hold_type", "target", "current_copy", "pickup_lib", "request_time")


def resolve_hold_targets(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
                         exclude_mods=None) -> DataFrame:
    """Each waiting hold mapped to the bib it is for, through eligible copies in scope."""
    from lendlake.operators.holds import resolve_hold_targets as resolve

    t = read_tables(spark, location)
    scope = _scope(t, org)
    copies = eligible_copies(t, scope, exclude_mods, as_of, keep_deleted=True)
    return resolve(t, open_holds(t, scope, as_of), copies)


def _hold_counts(t: LibraryTables, holds: DataFrame, copies: DataFrame) -> DataFrame:
    """(biblio_id, hold_type, hold_count, holds_branch); holds are reduced to key counts before resolving."""
    keyed = (on_known_groups(t, holds.select("hold_type", "target", "current_copy", "pickup_lib"))
             .withColumn("kind", hold_kind()).withColumn("key", hold_key()).where(F.col("kind").isNotNull())
             .groupBy("kind", "key", "hold_type", "pickup_lib").agg(F.count(F.lit(1)).alias("n")))
    resolved = keyed.join(target_lookup(t, copies), ["kind", "key"], "inner")
    per = resolved.groupBy("biblio_id", "hold_type", "pickup_lib").agg(F.sum("n").cast("bigint").alias("hold_count"))
    per = per.join(unit_names(t, "pickup_lib", "holds_branch", "shortname"), "pickup_lib", "left")
    return per.select("biblio_id", "hold_type", "hold_count", "holds_branch")


def _metarecord_pairs(t: LibraryTables, holds: DataFrame, copies: DataFrame) -> DataFrame:
    """Distinct (metarecord, biblio_id) for every bib of each work group with a resolved M hold."""
    m = holds.where(F.col("hold_type") == "M").select("hold_type", "target", "current_copy")
    keyed = m.withColumn("kind", hold_kind()).withColumn("key", hold_key())
    resolved = keyed.join(target_lookup(t, copies, ("C", "MM")), ["kind", "key"], "left_semi").select(
        F.col("target").alias("metarecord")).distinct()
    bibs = t.bib_records.select("metarecord", F.col("id").alias("biblio_id"))
    return bibs.join(resolved, "metarecord", "left_semi").select("metarecord", "biblio_id").distinct()


def _open_holds_and_copies(t: LibraryTables, org, as_of, exclude_mods):
    scope = _scope(t, org)
    return open_holds(t, scope, as_of), eligible_copies(t, scope, exclude_mods, as_of, keep_deleted=True)


def hold_rows(t: LibraryTables, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE, exclude_mods=None) -> DataFrame:
    """Rows of the holds file for a table bundle."""
    return _hold_counts(t, *_open_holds_and_copies(t, org, as_of, exclude_mods))


def metarecord_rows(t: LibraryTables, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE, exclude_mods=None) -> DataFrame:
    """Rows of the metarecords file for a table bundle."""
    return _metarecord_pairs(t, *_open_holds_and_copies(t, org, as_of, exclude_mods))


def holds_feed(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
               exclude_mods=None) -> DataFrame:
    """The snapshot holds file: waiting holds counted by bib, hold type and pickup branch."""
    return hold_rows(read_tables(spark, location), org, as_of, exclude_mods)


def metarecords_feed(spark: SparkSession, location: str, org=DEFAULT_ORG, as_of=DEFAULT_RUN_DATE,
                     exclude_mods=None) -> DataFrame:
    """The snapshot metarecords file: every bib of each work group with a resolved metarecord hold."""
    return metarecord_rows(read_tables(spark, location), org, as_of, exclude_mods)


def _history_holds(t: LibraryTables, org, exclude_mods):
    scope = _scope(t, org)
    holds = t.holds.join(F.broadcast(scope.select(F.col("id").alias("pickup_lib"))), "pickup_lib", "left_semi")
    copies = eligible_copies(t, scope, exclude_mods, None, keep_deleted=True)
    return holds, copies


def holds_history(spark: SparkSession, location: str, org=DEFAULT_ORG, exclude_mods=None, pairs_path: str | None = None) -> DataFrame:
    """The all-time holds file: every hold ever placed for pickup in scope, by bib, type and branch.

    The metarecord pairs of these holds are written alongside, as Parquet
    (metarecord, biblio_id) at `pairs_path`, by default below the session's output root.
    """
    t = read_tables(spark, location)
    holds = _history_holds(t, org, exclude_mods)
    _metarecord_pairs(t, *holds).write.parquet(pairs_path or fresh_dir(spark, "metarecord_pairs"))
    return _hold_counts(t, *holds)


def metarecords_history(spark: SparkSession, location: str, org=DEFAULT_ORG, exclude_mods=None) -> DataFrame:
    """The all-time metarecords file, as `holds_history` writes it alongside."""
    t = read_tables(spark, location)
    return _metarecord_pairs(t, *_history_holds(t, org, exclude_mods))


# ---------------------------------------------------------------- orders and bibs


def _orders(t: LibraryTables, org) -> DataFrame:
    lines = t.order_lines.where(F.col("state").isin("new", "on-order"))
    lines = lines.join(F.broadcast(_scope(t, org).select(F.col("id").alias("ordering_agency"))),
                       "ordering_agency", "left_semi")
    lines = lines.join(unit_names(t, "owning_lib", "branch", "shortname"), "owning_lib", "inner")
    return lines.groupBy(F.col("bib_id").alias("biblio_id"), "branch").agg(
        F.count(F.lit(1)).alias("order_count")).select("biblio_id", "order_count", "branch")


def orders_feed(spark: SparkSession, location: str, org=DEFAULT_ORG) -> DataFrame:
    """The snapshot orders file: ordered copies by bib and owning branch for orders placed in scope."""
    return _orders(read_tables(spark, location), org)


def feed_bibs(t: LibraryTables, org, exclude_mods) -> DataFrame:
    """Ids of the bibs in the bibs file: those with an eligible (undeleted) copy in scope, any creation date."""
    copies = eligible_copies(t, _scope(t, org), exclude_mods, None)
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("id"))
    return copies.select("call_number").join(cn, "call_number", "inner").select("id").distinct()


def bib_rows(t: LibraryTables, ids: DataFrame) -> DataFrame:
    """Rows of the bibs file for the bibs in `ids`, whose MARC records are parsed."""
    bibs = t.bib_records.join(ids, "id", "left_semi")
    parsed = marc.parse_records(bibs.select("id", "marc", "isbn", "search_formats", "author"))
    f = F.col("fields")
    out = parsed.select(F.col("id").alias("biblio_id"), F.array_join("isbn", ",").alias("eans"),
                        F.array_join(F.sort_array("search_formats"), ",").alias("material_type"), "author",
                        *marc.snapshot_columns(f), *marc.title_columns(f))
    return out.select(
        "biblio_id", "eans", "material_type", F.col("title_snapshot").alias("title"), "author", "series",
        "pub_date", "publisher_supplier", "price")


def bibs_feed(spark: SparkSession, location: str, org=DEFAULT_ORG, exclude_mods=None) -> DataFrame:
    """The snapshot bibs file: one descriptive row per bib with an eligible copy in scope."""
    t = read_tables(spark, location)
    return bib_rows(t, feed_bibs(t, org, exclude_mods))


def kept_bib_rows(t: LibraryTables, previous: DataFrame) -> DataFrame:
    """Rows of the previous bibs table whose bib isn't deleted, with `stale`: the bib was edited since."""
    state = t.bib_records.select(F.col("id").alias("biblio_id"), "deleted", "edit_date")
    known = previous.join(state, "biblio_id", "left").where(~F.col("deleted").eqNullSafe(True))
    return known.select(*previous.columns, F.coalesce(F.col("last_update") < F.col("edit_date"), F.lit(False)).alias("stale"))


def bibs_to_describe(t: LibraryTables, kept: DataFrame, org=DEFAULT_ORG, exclude_mods=None) -> DataFrame:
    """Ids of the feed's bibs that are new to the table or were edited since; only their records need parsing."""
    fresh = kept.where("NOT stale").select(F.col("biblio_id").alias("id"))
    return feed_bibs(t, org, exclude_mods).join(fresh, "id", "left_anti")


def refresh_bib_rows(t: LibraryTables, previous: DataFrame | None, org=DEFAULT_ORG, exclude_mods=None,
                     now="2024-12-31") -> DataFrame:
    """Next version of the maintained bibs table from the previous one.

    Rows of deleted bibs are removed; bibs of the current feed missing from
    what is left are added; a kept row older than its bib's edit date takes
    the current feed's values when the bib is still in the feed. Added and
    recomputed rows are stamped `now`; the rest keep their stamp. A bib that
    lost its copies stays.
    """
    stamp = ts_lit(as_timestamp(now))
    if previous is None:
        return bib_rows(t, feed_bibs(t, org, exclude_mods)).withColumn("last_update", stamp)
    kept = kept_bib_rows(t, previous)
    todo = bibs_to_describe(t, kept, org, exclude_mods)
    rest = kept.join(todo.withColumnRenamed("id", "biblio_id"), "biblio_id", "left_anti").select(*BIB_COLUMNS, "last_update")
    return rest.unionByName(bib_rows(t, todo).withColumn("last_update", stamp))


def bib_feed_refresh(spark: SparkSession, location: str, previous_path: str | None = None,
                     output_path: str | None = None, org=DEFAULT_ORG, exclude_mods=None,
                     now="2024-12-31") -> DataFrame:
    """Write the next version of the maintained bibs table and return it.

    The previous version is read from `previous_path` (none on a first run)
    and the new one is written to `output_path`, which must be a different
    folder, so an interrupted run leaves the previous version intact and a
    rerun simply rewrites the new one.
    """
    t = read_tables(spark, location)
    target = output_path or fresh_dir(spark, "bib_feed")
    if previous_path is not None and previous_path.rstrip("/") == target.rstrip("/"):
        raise ValueError("the new version must not overwrite the version being read")
    previous = spark.read.parquet(previous_path) if previous_path else None
    refresh_bib_rows(t, previous, org, exclude_mods, now).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- SQL statements of what the jobs return
# DuckDB statements over the same tables, written in the literal shape of each
# definition (default tree NVL, run date 2024-06-15, no exclusions).

_NVL = """(WITH RECURSIVE walk(id) AS (
    SELECT id FROM org_units WHERE lower(shortname) = 'nvl'
    UNION SELECT u.id FROM org_units u JOIN walk w ON u.parent_ou = w.id)
  SELECT id FROM walk)"""
_ELIGIBLE = (f"circulate AND location_circulate AND circ_lib IN {_NVL} "
             "AND circ_modifier IS NOT NULL AND circ_modifier NOT IN ('')")
_BEFORE_RUN = "create_date < TIMESTAMP '2024-06-15 00:00:00'"
_LABEL = ("CASE WHEN cn.label IS NOT NULL THEN trim(coalesce(cn.prefix_label, '') || ' ' || cn.label || ' ' "
          "|| coalesce(cn.suffix_label, '')) END")
_STATUS_CASE = ("CASE c.status " + " ".join(f"WHEN {k} THEN '{v}'" for k, v in STATUS_LABELS.items()) + " END")


def _loan_stats_sql(dated: bool) -> str:
    before = "l.xact_start < TIMESTAMP '2024-06-15 00:00:00'" if dated else "true"
    month = "nullif(count(*) FILTER (WHERE CAST(l.xact_start AS DATE) > DATE '2024-05-15'), 0)" if dated \
        else "count(*)"
    year = "nullif(count(*) FILTER (WHERE CAST(l.xact_start AS DATE) > DATE '2023-06-15'), 0)" if dated \
        else "count(*)"
    created = f"AND {_BEFORE_RUN}" if dated else ""
    return f"""
SELECT c.id AS copy_id, count(*) FILTER (WHERE {before}) AS all_circs, {month} AS monthly_circs,
       {year} AS annual_circs,
       max(CAST(l.xact_start AS DATE)) FILTER (WHERE {before}) AS last_circ,
       max(CAST(l.checkin_time AS DATE)) FILTER (WHERE {before}) AS last_checkin,
       max(CAST(l.due_date AS DATE)) FILTER (WHERE {before}) AS last_due
FROM copies c JOIN (SELECT DISTINCT id, target_copy, xact_start, due_date, checkin_time FROM loans) l
  ON l.target_copy = c.id
WHERE {_ELIGIBLE} AND NOT c.deleted {created}
GROUP BY c.id HAVING count(*) FILTER (WHERE {before}) > 0
"""


def _details_sql(dated: bool) -> str:
    created = f"AND c.{_BEFORE_RUN}" if dated else ""
    return f"""
SELECT c.id AS copy_id, c.barcode, cn.record AS biblio_id, array_to_string(b.isbn, ',') AS eans, c.circ_modifier,
       {_LABEL} AS call_number, c.location_name AS copy_location, o.shortname AS library,
       CAST(c.create_date AS DATE) AS create_date, c.status_name AS status, f.fund
FROM copies c JOIN org_units o ON c.circ_lib = o.id
LEFT JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
LEFT JOIN (SELECT copy_id, arg_min(fund_name, id) AS fund FROM order_lines WHERE copy_id IS NOT NULL
           GROUP BY copy_id) f ON f.copy_id = c.id
WHERE {_ELIGIBLE.replace('circ_lib', 'c.circ_lib')} AND NOT c.deleted {created}
"""


def _items_sql(dated: bool) -> str:
    return f"""
SELECT d.copy_id, d.barcode, d.biblio_id, d.eans, d.circ_modifier, d.call_number, d.copy_location, d.library,
       d.create_date, d.status, s.last_circ, s.last_checkin, s.last_due, s.monthly_circs, s.annual_circs,
       s.all_circs, d.fund
FROM ({_details_sql(dated)}) d LEFT JOIN ({_loan_stats_sql(dated)}) s ON d.copy_id = s.copy_id
"""


ITEM_LOAN_STATS_SQL = _loan_stats_sql(True)
ITEM_DETAILS_SQL = _details_sql(True)
ITEMS_FEED_SQL = _items_sql(True)
ITEMS_HISTORY_SQL = _items_sql(False)


def _transactions_sql(dated: bool) -> str:
    created = f"AND {_BEFORE_RUN}" if dated else ""
    win = "({c} > TIMESTAMP '2024-06-14 00:00:00' AND {c} < TIMESTAMP '2024-06-15 00:00:00')"
    w = (lambda c: win.format(c=c)) if dated else (lambda c: "true")
    deleted = "c.deleted AND " if dated else ""
    return f"""
WITH c AS (SELECT c.*, cn.record AS biblio_id FROM copies c LEFT JOIN call_numbers cn ON c.call_number = cn.id
           WHERE {_ELIGIBLE.replace('circ_lib', 'c.circ_lib')} {created.replace('create_date', 'c.create_date')}),
l AS (SELECT DISTINCT * FROM loans WHERE NOT aged)
SELECT c.id AS copy_id, c.barcode, c.biblio_id,
       CASE WHEN l.parent_circ IS NOT NULL THEN 'renewal' ELSE 'circ' END AS transaction_type,
       l.xact_start AS transaction_date, o.shortname AS transaction_branch, l.due_date
FROM l JOIN c ON l.target_copy = c.id LEFT JOIN org_units o ON l.circ_lib = o.id WHERE {w('l.xact_start')}
UNION ALL
SELECT c.id, c.barcode, c.biblio_id, 'checkin', l.checkin_time, o.shortname, NULL
FROM l JOIN c ON l.target_copy = c.id LEFT JOIN org_units o ON l.circ_lib = o.id WHERE {w('l.checkin_time')}
UNION ALL
SELECT c.id, c.barcode, c.biblio_id, 'deleted', c.edit_date, o.shortname, NULL
FROM c LEFT JOIN org_units o ON c.circ_lib = o.id WHERE {deleted}{w('c.edit_date')}
UNION ALL
SELECT c.id, c.barcode, c.biblio_id, {_STATUS_CASE}, c.edit_date, o.shortname, NULL
FROM c LEFT JOIN org_units o ON c.circ_lib = o.id
WHERE c.status IN ({', '.join(str(k) for k in STATUS_LABELS)}) AND {w('c.edit_date')}
"""


TRANSACTIONS_FEED_SQL = _transactions_sql(True)
TRANSACTIONS_HISTORY_SQL = _transactions_sql(False)

_OPEN_HOLDS = f"""(SELECT * FROM holds WHERE pickup_lib IN {_NVL} AND request_time < TIMESTAMP '2024-06-15 00:00:00'
  AND (cancel_time IS NULL OR cancel_time > TIMESTAMP '2024-06-15 00:00:00')
  AND (capture_time IS NULL OR capture_time > TIMESTAMP '2024-06-15 00:00:00')
  AND (fulfillment_time IS NULL OR fulfillment_time > TIMESTAMP '2024-06-15 00:00:00'))"""

HOLDS_OPEN_AS_OF_SQL = f"SELECT id, hold_type, target, current_copy, pickup_lib, request_time FROM {_OPEN_HOLDS}"


def _resolved_sql(holds: str, dated: bool) -> str:
    created = f"AND c.{_BEFORE_RUN}" if dated else ""
    return f"""
WITH h AS {holds},
cc AS (SELECT c.id AS copy_id, c.call_number, c.parts, cn.record FROM copies c
       JOIN call_numbers cn ON c.call_number = cn.id WHERE {_ELIGIBLE.replace('circ_lib', 'c.circ_lib')} {created})
SELECT h.id AS hold_id, h.hold_type, b.record AS biblio_id, h.pickup_lib, h.target FROM h
  JOIN (SELECT DISTINCT record FROM cc) b ON h.hold_type = 'T' AND h.target = b.record
UNION ALL
SELECT h.id, h.hold_type, v.record, h.pickup_lib, h.target FROM h
  JOIN (SELECT DISTINCT call_number, record FROM cc) v ON h.hold_type = 'V' AND h.target = v.call_number
UNION ALL
SELECT h.id, h.hold_type, cc.record, h.pickup_lib, h.target FROM h
  JOIN cc ON h.hold_type IN ('C', 'F', 'R') AND h.target = cc.copy_id
UNION ALL
SELECT h.id, h.hold_type, p.record, h.pickup_lib, h.target FROM h
  JOIN (SELECT part, min(record) AS record FROM (SELECT unnest(parts) AS part, record FROM cc) GROUP BY part) p
  ON h.hold_type = 'P' AND h.target = p.part
UNION ALL
SELECT h.id, h.hold_type, cc.record, h.pickup_lib, h.target FROM h
  JOIN cc ON h.hold_type = 'M' AND h.target IN (SELECT metarecord FROM bib_records) AND h.current_copy IS NOT NULL AND h.current_copy = cc.copy_id
UNION ALL
SELECT h.id, h.hold_type, m.bib, h.pickup_lib, h.target FROM h
  JOIN (SELECT metarecord, min(id) AS bib FROM bib_records WHERE metarecord IS NOT NULL GROUP BY metarecord) m
  ON h.hold_type = 'M' AND h.current_copy IS NULL AND h.target = m.metarecord
"""


_RESOLVED_OPEN = _resolved_sql(_OPEN_HOLDS, True)
_RESOLVED_ALL = _resolved_sql(f"(SELECT * FROM holds WHERE pickup_lib IN {_NVL})", False)

RESOLVE_HOLD_TARGETS_SQL = f"SELECT hold_id, hold_type, biblio_id, pickup_lib FROM ({_RESOLVED_OPEN})"


def _hold_counts_sql(resolved: str) -> str:
    return f"""
SELECT r.biblio_id, r.hold_type, count(*) AS hold_count, o.shortname AS holds_branch
FROM ({resolved}) r LEFT JOIN org_units o ON r.pickup_lib = o.id
GROUP BY r.biblio_id, r.hold_type, o.shortname
"""


def _metarecords_sql(resolved: str) -> str:
    return f"""
SELECT DISTINCT b.metarecord, b.id AS biblio_id
FROM bib_records b JOIN (SELECT DISTINCT target FROM ({resolved}) WHERE hold_type = 'M') m ON b.metarecord = m.target
"""


HOLDS_FEED_SQL = _hold_counts_sql(_RESOLVED_OPEN)
HOLDS_HISTORY_SQL = _hold_counts_sql(_RESOLVED_ALL)
METARECORDS_FEED_SQL = _metarecords_sql(_RESOLVED_OPEN)
METARECORDS_HISTORY_SQL = _metarecords_sql(_RESOLVED_ALL)

ORDERS_FEED_SQL = f"""
SELECT l.bib_id AS biblio_id, count(*) AS order_count, o.shortname AS branch
FROM order_lines l JOIN org_units o ON l.owning_lib = o.id
WHERE l.state IN ('new', 'on-order') AND l.ordering_agency IN {_NVL}
GROUP BY l.bib_id, o.shortname
"""
