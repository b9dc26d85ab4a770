"""Lending feed: branch directory and weekly lending per branch and title.

The source system ran six queries per branch in a loop; here each file is one
plan over every branch of the tree at once, grouped by branch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RUN_DATE, as_date, as_timestamp, ts_lit, us_date
from lendlake.functions.text import isbn13_list
from lendlake.operators.holdings import live_loans
from lendlake.operators.scope import org_scope
from lendlake.plans.catalogue import RECORD_ISBNS_SQL
from lendlake.sources.tables import LibraryTables, read_tables

DEFAULT_ROOT = "RDG"

BRANCH_COLUMNS = ["System_Code", "Branch_Code", "Branch_Name", "Postal_Code", "Address", "User_Count", "DateEnd"]
LENDING_COLUMNS = ["BranchCode", "CatalogueKey", "EAN_ISBN13", "Loans", "Renewals", "Holds", "Copies", "CopiesOut",
                   "CopiesOnOrder", "DateEnd"]


def holding_branches(t: LibraryTables, root: str) -> DataFrame:
    """Units under `root` (exact shortname) that can hold copies: (id, shortname)."""
    return org_scope(t, [root], "exact", holding_only=True)


def _first_address(sort_last) -> F.Column:
    """The first address with a post code, addresses matching `sort_last` going last, then by id."""
    with_code = F.filter("addresses", lambda a: a["post_code"].isNotNull())
    keyed = F.transform(with_code, lambda a: F.struct(sort_last(a).alias("last"), a["id"].alias("id"), a.alias("a")))
    return F.try_element_at(F.array_sort(keyed), F.lit(1))["a"]


def branch_rows(t: LibraryTables, root: str, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Directory rows of the holding branches under one root."""
    branches = holding_branches(t, root).select("id")
    units = t.org_units.join(branches, "id", "left_semi")
    postal = _first_address(lambda a: a["address_type"].eqNullSafe("MAILING"))
    addr = _first_address(lambda a: F.coalesce(F.lower(a["address_type"]).contains("mailing"), F.lit(False)))
    address = F.concat(addr["street1"], F.lit(" "), addr["street2"], F.lit(";"), addr["city"], F.lit(";"),
                       addr["state"])
    users = (t.patrons.where(F.col("active") & ~F.col("deleted")).groupBy(F.col("home_ou").alias("id"))
             .agg(F.count(F.lit(1)).alias("users")))
    return (units.join(users, "id", "left")
            .select(F.lit(root).alias("System_Code"), F.col("shortname").alias("Branch_Code"),
                    F.col("name").alias("Branch_Name"), postal["post_code"].alias("Postal_Code"),
                    address.alias("Address"), F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("User_Count"),
                    F.lit(us_date(as_of)).alias("DateEnd")))


def branch_directory(spark: SparkSession, location: str, root: str = DEFAULT_ROOT, as_of=DEFAULT_RUN_DATE) -> DataFrame:
    """Lending feed branch file: one row per holding branch with post code, address and active patrons."""
    return branch_rows(read_tables(spark, location), root, as_of)


def lending_rows(t: LibraryTables, root: str, as_of=DEFAULT_RUN_DATE, exact: bool = False) -> DataFrame:
    """Per branch and title: last week's loans, renewals, holds and copy counts.

    By default the counts reproduce the source query's fan-out: it joined a
    copy's recent loans, open loans, renewals and captured holds side by
    side, so each copy weighs `max(a,1)*max(o,1)*max(r,1)*max(h,1)`. The
    weight is computed from per-copy counts, without building the join.
    `exact=True` gives plain counts instead.
    """
    branches = holding_branches(t, root)
    d = as_timestamp(as_date(as_of))
    week_ago = d - dt.timedelta(days=7)
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("biblio_id"))
    bibs = t.bib_records.select(F.col("id").alias("biblio_id"), "isbn")
    copies = (t.copies.where(~F.col("deleted")).select(F.col("id").alias("copy_id"), "circ_lib", "call_number",
                                                        "status")
              .join(F.broadcast(branches.select(F.col("id").alias("circ_lib"), "shortname")), "circ_lib", "inner")
              .join(cn, "call_number", "inner").join(bibs.select("biblio_id"), "biblio_id", "left_semi"))
    recent = F.col("xact_start") > ts_lit(week_ago)
    open_loan = F.col("checkin_time").isNull() & F.col("xact_finish").isNull()
    loans = live_loans(t, recent | open_loan, ["target_copy", "xact_start", "parent_circ", "checkin_time",
                                               "xact_finish"])
    loans = loans.join(copies.select(F.col("copy_id").alias("target_copy")), "target_copy", "left_semi")
    per_copy = loans.groupBy(F.col("target_copy").alias("copy_id")).agg(
        F.count_if(recent).alias("a"), F.count_if(recent & F.col("parent_circ").isNotNull()).alias("r"),
        F.count_if(open_loan).alias("o"))
    holds = (t.holds.where(F.col("capture_time").isNotNull() & F.col("fulfillment_time").isNull()
                           & F.col("current_copy").isNotNull())
             .groupBy(F.col("current_copy").alias("copy_id"), F.col("pickup_lib").alias("circ_lib"))
             .agg(F.count(F.lit(1)).alias("h")))
    c = copies.join(per_copy, "copy_id", "left").join(holds, ["copy_id", "circ_lib"], "left")
    counts = {k: F.coalesce(F.col(k), F.lit(0)) for k in ("a", "o", "r", "h")}
    if exact:
        weight = F.lit(1)
        measure = {k: counts[k] for k in counts}
    else:
        weight = (F.greatest(counts["a"], F.lit(1)) * F.greatest(counts["o"], F.lit(1))
                  * F.greatest(counts["r"], F.lit(1)) * F.greatest(counts["h"], F.lit(1)))
        measure = {k: F.when(counts[k] > 0, weight).otherwise(F.lit(0)) for k in counts}
    c = c.select("shortname", "biblio_id", weight.alias("m"), measure["a"].alias("Loans"),
                 measure["r"].alias("Renewals"), measure["h"].alias("Holds"), measure["o"].alias("CopiesOut"),
                 F.when(F.col("status") == 9, weight).otherwise(F.lit(0)).alias("OnOrder"))
    per_title = c.groupBy("shortname", "biblio_id").agg(
        *[F.sum(k).cast("bigint").alias(k) for k in ("Loans", "Renewals", "Holds", "CopiesOut")],
        F.sum("m").cast("bigint").alias("Copies"), F.sum("OnOrder").cast("bigint").alias("CopiesOnOrder"))
    isbns = bibs.select("biblio_id", isbn13_list("isbn").alias("EAN_ISBN13"))
    return per_title.join(isbns, "biblio_id", "left").select(
        F.col("shortname").alias("BranchCode"), F.col("biblio_id").alias("CatalogueKey"), "EAN_ISBN13", "Loans",
        "Renewals", "Holds", "Copies", "CopiesOut", "CopiesOnOrder", F.lit(us_date(as_of)).alias("DateEnd"))


def weekly_lending(spark: SparkSession, location: str, root: str = DEFAULT_ROOT, as_of=DEFAULT_RUN_DATE,
                   exact: bool = False) -> DataFrame:
    """Lending feed data file: per branch and title, last week's loans, renewals, holds and copies."""
    return lending_rows(read_tables(spark, location), root, as_of, exact)


_RDG_HOLDING = """(WITH RECURSIVE walk(id) AS (
    SELECT id FROM org_units WHERE shortname = 'RDG'
    UNION SELECT u.id FROM org_units u JOIN walk w ON u.parent_ou = w.id)
  SELECT id FROM walk)"""

# The branch file in the source query's shape: one address picked by each sort.
BRANCH_DIRECTORY_SQL = f"""
WITH b AS (SELECT * FROM org_units WHERE id IN {_RDG_HOLDING} AND can_have_vols),
a AS (SELECT b.id AS unit, x.a FROM b, (SELECT unnest(b.addresses) AS a) x WHERE x.a.post_code IS NOT NULL),
pc AS (SELECT unit, arg_min(struct_pack(v := a.post_code), (CASE WHEN a.address_type = 'MAILING' THEN 1 ELSE 0 END, a.id)).v AS pc
       FROM a GROUP BY unit),
ad AS (SELECT unit, arg_min(struct_pack(v := a.street1 || ' ' || a.street2 || ';' || a.city || ';' || a.state),
                            (CASE WHEN lower(a.address_type) LIKE '%mailing%' THEN 1 ELSE 0 END, a.id)).v AS ad,
              count(*) AS n FROM a GROUP BY unit),
u AS (SELECT home_ou, count(*) AS n FROM patrons WHERE active AND NOT deleted GROUP BY home_ou)
SELECT 'RDG' AS System_Code, b.shortname AS Branch_Code, b.name AS Branch_Name, pc.pc AS Postal_Code,
       ad.ad AS Address, coalesce(u.n, 0) AS User_Count, '06/15/2024' AS DateEnd
FROM b LEFT JOIN pc ON pc.unit = b.id LEFT JOIN ad ON ad.unit = b.id LEFT JOIN u ON u.home_ou = b.id
"""

# The lending file as the source query built it: four 1:N left joins per copy, then plain counts.
WEEKLY_LENDING_SQL = f"""
WITH br AS (SELECT id, shortname FROM org_units WHERE id IN {_RDG_HOLDING} AND can_have_vols),
l AS (SELECT DISTINCT * FROM loans WHERE NOT aged),
c AS (SELECT c.id, c.status, c.circ_lib, br.shortname, cn.record FROM copies c JOIN br ON c.circ_lib = br.id
      JOIN call_numbers cn ON c.call_number = cn.id JOIN bib_records b ON cn.record = b.id WHERE NOT c.deleted),
isb AS ({RECORD_ISBNS_SQL})
SELECT c.shortname AS BranchCode, c.record AS CatalogueKey, any_value(isb.isbn13) AS EAN_ISBN13,
       count(la.id) AS Loans, count(lr.id) AS Renewals, count(h.id) AS Holds, count(*) AS Copies,
       count(lo.id) AS CopiesOut, count(*) FILTER (WHERE c.status = 9) AS CopiesOnOrder, '06/15/2024' AS DateEnd
FROM c JOIN isb ON isb.biblio_id = c.record
LEFT JOIN l la ON la.target_copy = c.id AND la.xact_start > TIMESTAMP '2024-06-08 00:00:00'
LEFT JOIN l lo ON lo.target_copy = c.id AND lo.checkin_time IS NULL AND lo.xact_finish IS NULL
LEFT JOIN l lr ON lr.target_copy = c.id AND lr.xact_start > TIMESTAMP '2024-06-08 00:00:00'
  AND lr.parent_circ IS NOT NULL
LEFT JOIN holds h ON h.current_copy = c.id AND h.pickup_lib = c.circ_lib AND h.capture_time IS NOT NULL
  AND h.fulfillment_time IS NULL
GROUP BY c.shortname, c.record
"""
