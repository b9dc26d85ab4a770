"""Circulation reports: check-outs, check-ins, renewals and holds by workstation and library.

Workstations are elements of `org_units.workstations`; the unit that lists one
is its library. That list is bounded by the consortium's size, so it is joined
by broadcast and never shuffles the loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_MONTHS, DEFAULT_RANGE, in_months, in_year, month_of, on_days
from lendlake.operators.holdings import live_loans
from lendlake.operators.scope import in_scope, unit_names, workstations
from lendlake.plans.reports.common import LIVE_LOANS_SQL, NVL_TREE_SQL, WORKSTATIONS_SQL, count_by, known_unit
from lendlake.sources.tables import LibraryTables, read_tables

_MONTHS_SQL = "('2024-01', '2024-02', '2024-03', '2024-04', '2024-05', '2024-06')"


def _at_workstations(t: LibraryTables, loans: DataFrame, libraries) -> DataFrame:
    """Loans lent at a registered workstation of one of `libraries`, with library and workstation names."""
    ws = in_scope(workstations(t), "ws_lib", t, libraries)
    ws = ws.join(unit_names(t, "ws_lib"), "ws_lib", "inner")
    return loans.join(F.broadcast(ws), "workstation", "inner")


def hourly_checkouts(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Check-outs per day and hour by workstation and its library."""
    t = read_tables(spark, location)
    loans = live_loans(t, on_days("xact_start", *days), ["workstation", "xact_start"])
    out = _at_workstations(t, loans, libraries).select(
        "library", F.col("workstation_name").alias("workstation"), F.to_date("xact_start").alias("day"),
        F.hour("xact_start").alias("hour"))
    return count_by(out, ["library", "workstation", "day", "hour"], "loan_count")


HOURLY_CHECKOUTS_SQL = f"""
SELECT o.name AS library, w.workstation_name AS workstation, CAST(l.xact_start AS DATE) AS day,
       CAST(hour(l.xact_start) AS INTEGER) AS hour, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def hourly_checkins(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Check-ins per hour by check-in library, repeated for each workstation of that library.

    Check-ins are counted per (library, start day, hour) before the
    per-library workstation list multiplies them.
    """
    t = read_tables(spark, location)
    loans = live_loans(t, on_days("checkin_time", *days), ["checkin_lib", "xact_start", "checkin_time"])
    loans = known_unit(loans, "checkin_lib", t, libraries)
    per_hour = loans.groupBy("checkin_lib", "library", F.to_date("xact_start").alias("start_day"),
                             F.hour("checkin_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    ws = t.org_units.select(F.col("id").alias("checkin_lib"), F.explode_outer("workstations").alias("w"))
    out = per_hour.join(F.broadcast(ws), "checkin_lib", "inner").select(
        "library", F.col("w.name").alias("workstation"), "start_day", "hour", "n")
    return count_by(out, ["library", "workstation", "start_day", "hour"], "checkin_count", "n")


HOURLY_CHECKINS_SQL = f"""
SELECT o.name AS library, w.workstation_name AS workstation, CAST(l.xact_start AS DATE) AS start_day,
       CAST(hour(l.checkin_time) AS INTEGER) AS hour, count(*) AS checkin_count
FROM {LIVE_LOANS_SQL} l JOIN org_units o ON l.checkin_lib = o.id
LEFT JOIN {WORKSTATIONS_SQL} w ON w.ws_lib = o.id
WHERE CAST(l.checkin_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def monthly_checkouts_by_library(spark: SparkSession, location: str, months=DEFAULT_MONTHS,
                                 libraries=None) -> DataFrame:
    """Check-outs per month (`yyyy-MM` in `months`) by lending library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_months("xact_start", months), ["circ_lib", "xact_start"])
    loans = known_unit(loans, "circ_lib", t, libraries)
    return count_by(loans.select(month_of("xact_start").alias("month"), "library"), ["month", "library"],
                    "loan_count")


MONTHLY_CHECKOUTS_BY_LIBRARY_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN org_units o ON l.circ_lib = o.id
WHERE strftime(l.xact_start, '%Y-%m') IN {_MONTHS_SQL} AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def _holds_by_group(t: LibraryTables, months, groups) -> DataFrame:
    h = t.holds.where(in_months("request_time", months)).select("requestor", "request_lib", "request_time")
    per = h.groupBy("requestor", "request_lib", month_of("request_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    p = t.patrons.where(F.col("profile").isin([int(g) for g in groups])).select(F.col("id").alias("requestor"))
    return per.join(p, "requestor", "left_semi")


def holds_placed_by_workstation_library(spark: SparkSession, location: str, months=DEFAULT_MONTHS,
                                        groups=(2, 3)) -> DataFrame:
    """Holds placed per month by request library, repeated per workstation of that library.

    The library column is NULL for holds placed at a library without
    workstations, as the template's join leaves it.
    """
    t = read_tables(spark, location)
    per_lib = _holds_by_group(t, months, groups).groupBy("request_lib", "month").agg(F.sum("n").alias("n"))
    units = t.org_units.select(F.col("id").alias("request_lib"), "name", F.explode_outer("workstations").alias("w"))
    out = per_lib.join(F.broadcast(units), "request_lib", "inner").select(
        "month", F.when(F.col("w").isNotNull(), F.col("name")).alias("library"), "n")
    return count_by(out, ["month", "library"], "hold_count", "n")


HOLDS_PLACED_BY_WORKSTATION_LIBRARY_SQL = f"""
SELECT strftime(h.request_time, '%Y-%m') AS month, o2.name AS library, count(*) AS hold_count
FROM holds h JOIN patrons p ON h.requestor = p.id JOIN org_units o ON h.request_lib = o.id
LEFT JOIN {WORKSTATIONS_SQL} w ON w.ws_lib = o.id
LEFT JOIN org_units o2 ON w.ws_lib = o2.id
WHERE strftime(h.request_time, '%Y-%m') IN {_MONTHS_SQL} AND p.profile IN (2, 3)
GROUP BY ALL
"""


def holds_placed_by_library(spark: SparkSession, location: str, months=DEFAULT_MONTHS, groups=(2, 3)) -> DataFrame:
    """Holds placed per month by request library, for requestors in the given groups."""
    t = read_tables(spark, location)
    per_lib = _holds_by_group(t, months, groups)
    out = per_lib.join(unit_names(t, "request_lib"), "request_lib", "inner")
    return count_by(out, ["month", "library"], "hold_count", "n")


HOLDS_PLACED_BY_LIBRARY_SQL = f"""
SELECT strftime(h.request_time, '%Y-%m') AS month, o.name AS library, count(*) AS hold_count
FROM holds h JOIN patrons p ON h.requestor = p.id JOIN org_units o ON h.request_lib = o.id
WHERE strftime(h.request_time, '%Y-%m') IN {_MONTHS_SQL} AND p.profile IN (2, 3)
GROUP BY ALL
"""


def yearly_checkins(spark: SparkSession, location: str, year: int = 2023, libraries=None) -> DataFrame:
    """Check-ins in `year` by the lending workstation and its library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_year("checkin_time", year), ["workstation"])
    out = _at_workstations(t, loans, libraries).select("library", F.col("workstation_name").alias("workstation"))
    return count_by(out, ["library", "workstation"], "checkin_count")


YEARLY_CHECKINS_SQL = f"""
SELECT o.name AS library, w.workstation_name AS workstation, count(*) AS checkin_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE year(l.checkin_time) = 2023 AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def yearly_checkouts(spark: SparkSession, location: str, year: int = 2023, libraries=None) -> DataFrame:
    """Check-outs in `year` by workstation and its library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_year("xact_start", year), ["workstation"])
    out = _at_workstations(t, loans, libraries).select("library", F.col("workstation_name").alias("workstation"))
    return count_by(out, ["library", "workstation"], "loan_count")


YEARLY_CHECKOUTS_SQL = f"""
SELECT o.name AS library, w.workstation_name AS workstation, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE year(l.xact_start) = 2023 AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def monthly_checkins(spark: SparkSession, location: str, months=DEFAULT_MONTHS, libraries=None) -> DataFrame:
    """Check-ins per month by the lending workstation and its library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_months("checkin_time", months), ["workstation", "checkin_time"])
    out = _at_workstations(t, loans, libraries).select(
        month_of("checkin_time").alias("month"), "library", F.col("workstation_name").alias("workstation"))
    return count_by(out, ["month", "library", "workstation"], "checkin_count")


MONTHLY_CHECKINS_SQL = f"""
SELECT strftime(l.checkin_time, '%Y-%m') AS month, o.name AS library, w.workstation_name AS workstation,
       count(*) AS checkin_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE strftime(l.checkin_time, '%Y-%m') IN {_MONTHS_SQL} AND w.ws_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def opac_renewals(spark: SparkSession, location: str, months=DEFAULT_MONTHS) -> DataFrame:
    """Online (OPAC) renewals per month."""
    t = read_tables(spark, location)
    loans = live_loans(t, F.col("opac_renewal").eqNullSafe(True) & in_months("xact_start", months),
                       ["xact_start"])
    return count_by(loans.select(month_of("xact_start").alias("month")), ["month"], "renewal_count")


OPAC_RENEWALS_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, count(*) AS renewal_count
FROM {LIVE_LOANS_SQL} l
WHERE l.opac_renewal AND strftime(l.xact_start, '%Y-%m') IN {_MONTHS_SQL}
GROUP BY ALL
"""


def checkouts_by_type(spark: SparkSession, location: str, months=DEFAULT_MONTHS, libraries=None) -> DataFrame:
    """Distinct check-outs and renewals per month by workstation and library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_months("xact_start", months),
                       ["workstation", "xact_start", "phone_renewal", "desk_renewal", "opac_renewal"])
    renewal = (F.col("phone_renewal").eqNullSafe(True) | F.col("desk_renewal").eqNullSafe(True)
               | F.col("opac_renewal").eqNullSafe(True))
    out = _at_workstations(t, loans, libraries).select(
        month_of("xact_start").alias("month"), "library", F.col("workstation_name").alias("workstation"),
        F.when(renewal, "RENEWAL").otherwise("CHECKOUT").alias("type"))
    return count_by(out, ["month", "library", "workstation", "type"], "loan_count")


CHECKOUTS_BY_TYPE_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, w.workstation_name AS workstation,
       CASE WHEN l.phone_renewal OR l.desk_renewal OR l.opac_renewal THEN 'RENEWAL' ELSE 'CHECKOUT' END AS type,
       count(DISTINCT l.id) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE strftime(l.xact_start, '%Y-%m') IN {_MONTHS_SQL} AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def monthly_checkouts_by_workstation(spark: SparkSession, location: str, months=DEFAULT_MONTHS,
                                     libraries=None) -> DataFrame:
    """Check-outs per month by workstation and its library."""
    t = read_tables(spark, location)
    loans = live_loans(t, in_months("xact_start", months), ["workstation", "xact_start"])
    out = _at_workstations(t, loans, libraries).select(
        month_of("xact_start").alias("month"), "library", F.col("workstation_name").alias("workstation"))
    return count_by(out, ["month", "library", "workstation"], "loan_count")


MONTHLY_CHECKOUTS_BY_WORKSTATION_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, w.workstation_name AS workstation,
       count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
WHERE strftime(l.xact_start, '%Y-%m') IN {_MONTHS_SQL} AND w.ws_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def holds_filled_by_pickup(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Holds fulfilled per month by pickup library."""
    t = read_tables(spark, location)
    h = known_unit(t.holds.where(on_days("fulfillment_time", *days)), "pickup_lib", t, libraries)
    return count_by(h.select(month_of("fulfillment_time").alias("month"), "library"), ["month", "library"],
                    "hold_count")


HOLDS_FILLED_BY_PICKUP_SQL = f"""
SELECT strftime(h.fulfillment_time, '%Y-%m') AS month, o.name AS library, count(*) AS hold_count
FROM holds h JOIN org_units o ON h.pickup_lib = o.id
WHERE CAST(h.fulfillment_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND h.pickup_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def loans_by_patron_address(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Distinct loans by patron address, for loans lent at the given libraries' workstations.

    Loans are counted per (patron, library) first; each count then meets the
    patron's distinct address tuples, which equals counting distinct loan ids
    per address group without shuffling one row per loan to the patrons.
    """
    t = read_tables(spark, location)
    loans = live_loans(t, on_days("xact_start", *days), ["usr", "workstation"])
    per_usr = _at_workstations(t, loans, libraries).groupBy("usr", "library").agg(F.count(F.lit(1)).alias("n"))
    fields = ["street1", "street2", "city", "state", "post_code"]
    addr = t.patrons.select(
        F.col("id").alias("usr"),
        F.array_distinct(F.transform("addresses", lambda a: F.struct(*[a[f].alias(f) for f in fields])))
        .alias("addrs"))
    out = per_usr.join(addr, "usr", "left").select("library", "n", F.explode_outer("addrs").alias("a"))
    return count_by(out.select("library", *[F.col(f"a.{f}").alias(f) for f in fields], "n"),
                    ["library", *fields], "loan_count", "n")


LOANS_BY_PATRON_ADDRESS_SQL = f"""
SELECT o.name AS library, a.a.street1 AS street1, a.a.street2 AS street2, a.a.city AS city, a.a.state AS state,
       a.a.post_code AS post_code, count(DISTINCT l.id) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN {WORKSTATIONS_SQL} w ON l.workstation = w.workstation
JOIN org_units o ON w.ws_lib = o.id
LEFT JOIN patrons p ON l.usr = p.id
LEFT JOIN (SELECT id AS pid, unnest(addresses) AS a FROM patrons) a ON a.pid = p.id
WHERE CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND w.ws_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""
