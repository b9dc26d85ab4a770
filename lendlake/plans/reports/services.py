"""Library Services reports: in-house use, transits, holds and loan statistics.

Loan counts are pre-aggregated before they meet a dimension: loans are first
reduced to (copy or patron, bucket, library) counts, so a popular copy or the
shared institutional account becomes one row per bucket instead of a hot key
in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_MONTH_RANGE, DEFAULT_RANGE, month_of, months_between_inclusive, on_days
from lendlake.operators.holdings import live_loans
from lendlake.operators.scope import in_scope, unit_names
from lendlake.plans.reports.common import (
    DEFAULT_LOCATIONS,
    DEFAULT_MODIFIERS,
    LIVE_LOANS_SQL,
    NVL_TREE_SQL,
    count_by,
    known_unit,
)
from lendlake.sources.tables import read_tables


def in_house_titles(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """In-house uses per month and title, credited to every copy on the used copy's call number."""
    t = read_tables(spark, location)
    uses = t.desk_activity.where((F.col("kind") == "in_house") & on_days("event_time", *days))
    uses = in_scope(uses, "org_unit", t, libraries)
    per_copy = uses.groupBy(month_of("event_time").alias("month"), F.col("copy").alias("item")).agg(
        F.count(F.lit(1)).alias("n"))
    c = t.copies.select(F.col("id").alias("item"), "call_number")
    cn = t.call_numbers.select(F.col("id").alias("call_number"), "record")
    bibs = t.bib_records.select(F.col("id").alias("record"), "title", "author", "isbn")
    siblings = t.copies.select("call_number", F.col("barcode").alias("barcode"))
    # one row for each month and call number before its copies are listed, since uncatalogued copies share one
    per_label = per_copy.join(c, "item", "left").groupBy("month", "call_number").agg(F.sum("n").alias("n"))
    out = (per_label.join(cn, "call_number", "left").join(bibs, "record", "left")
           .join(siblings, "call_number", "left"))
    return count_by(out, ["month", "title", "author", "isbn", "barcode"], "use_count", "n")


IN_HOUSE_TITLES_SQL = f"""
SELECT strftime(d.event_time, '%Y-%m') AS month, b.title, b.author, b.isbn, c2.barcode, count(*) AS use_count
FROM desk_activity d LEFT JOIN copies c ON d.copy = c.id
LEFT JOIN call_numbers cn ON c.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
LEFT JOIN copies c2 ON c2.call_number = cn.id
WHERE d.kind = 'in_house' AND CAST(d.event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND d.org_unit IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def in_house_counts(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """In-house uses per month of copies whose circulating library is one of `libraries`."""
    t = read_tables(spark, location)
    uses = t.desk_activity.where((F.col("kind") == "in_house") & on_days("event_time", *days))
    per_copy = uses.groupBy(month_of("event_time").alias("month"), F.col("copy").alias("id")).agg(
        F.count(F.lit(1)).alias("n"))
    c = known_unit(t.copies.select("id", "circ_lib"), "circ_lib", t, libraries)
    return count_by(per_copy.join(c, "id", "inner"), ["month"], "use_count", "n")


IN_HOUSE_COUNTS_SQL = f"""
SELECT strftime(d.event_time, '%Y-%m') AS month, count(*) AS use_count
FROM desk_activity d JOIN copies c ON d.copy = c.id JOIN org_units o ON c.circ_lib = o.id
WHERE d.kind = 'in_house' AND CAST(d.event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def open_precat_loans(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Open loans of pre-catalogued copies started in `days`, one row per card of the patron."""
    t = read_tables(spark, location)
    loans = live_loans(t, F.col("checkin_time").isNull() & on_days("xact_start", *days),
                       ["usr", "target_copy", "due_date", "circ_lib"])
    loans = in_scope(loans, "circ_lib", t, libraries)
    c = t.copies.where(F.col("call_number") == -1).select(
        F.col("id").alias("target_copy"), "dummy_title", "dummy_author")
    lc = loans.join(c, "target_copy", "inner")
    p = t.patrons.select(F.col("id").alias("usr"), "family_name", "first_given_name", "cards")
    out = lc.join(p, "usr", "left").select("*", F.explode_outer("cards").alias("card"))
    return out.select(F.to_date("due_date").alias("due_date"), "family_name", "first_given_name",
                      F.col("card.barcode").alias("card_barcode"), "dummy_title", "dummy_author")


OPEN_PRECAT_LOANS_SQL = f"""
SELECT CAST(l.due_date AS DATE) AS due_date, p.family_name, p.first_given_name, c.c.barcode AS card_barcode,
       cp.dummy_title, cp.dummy_author
FROM {LIVE_LOANS_SQL} l JOIN copies cp ON l.target_copy = cp.id
LEFT JOIN patrons p ON l.usr = p.id
LEFT JOIN (SELECT id AS pid, unnest(cards) AS c FROM patrons) c ON c.pid = p.id
WHERE l.checkin_time IS NULL AND CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND l.circ_lib IN {NVL_TREE_SQL} AND cp.call_number = -1
"""


def hold_shelf_list(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE) -> DataFrame:
    """Holds captured in `days` at the given pickup libraries, per requestor card and address."""
    t = read_tables(spark, location)
    h = in_scope(t.holds.where(on_days("capture_time", *days)), "pickup_lib", t, libraries)
    h = h.select("current_copy", "requestor", "capture_time")
    c = t.copies.select(F.col("id").alias("current_copy"), F.col("barcode").alias("copy_barcode"),
                        "call_number")
    cn = t.call_numbers.select(F.col("id").alias("call_number"), "label", "record")
    bibs = t.bib_records.select(F.col("id").alias("record"), "title")
    p = t.patrons.select(F.col("id").alias("requestor"), "cards", "addresses", "day_phone",
                         "evening_phone", "email")
    out = (h.join(c, "current_copy", "left").join(cn, "call_number", "left").join(bibs, "record", "left")
           .join(p, "requestor", "left"))
    out = out.select("*", F.explode_outer("cards").alias("card")).select(
        "*", F.explode_outer("addresses").alias("a"))
    has_addr = F.col("a").isNotNull()
    return out.select("label", "title", "copy_barcode", F.col("card.barcode").alias("card_barcode"),
                      F.when(has_addr, F.col("day_phone")).alias("day_phone"),
                      F.when(has_addr, F.col("evening_phone")).alias("evening_phone"),
                      F.when(has_addr, F.col("email")).alias("email"),
                      F.to_date("capture_time").alias("capture_date"))


HOLD_SHELF_LIST_SQL = f"""
SELECT cn.label, b.title, cp.barcode AS copy_barcode, c.c.barcode AS card_barcode,
       CASE WHEN a.a IS NOT NULL THEN p.day_phone END AS day_phone,
       CASE WHEN a.a IS NOT NULL THEN p.evening_phone END AS evening_phone,
       CASE WHEN a.a IS NOT NULL THEN p.email END AS email,
       CAST(h.capture_time AS DATE) AS capture_date
FROM holds h LEFT JOIN copies cp ON h.current_copy = cp.id
LEFT JOIN call_numbers cn ON cp.call_number = cn.id
LEFT JOIN bib_records b ON cn.record = b.id
LEFT JOIN patrons p ON h.requestor = p.id
LEFT JOIN (SELECT id AS pid, unnest(cards) AS c FROM patrons) c ON c.pid = p.id
LEFT JOIN (SELECT id AS pid, unnest(addresses) AS a FROM patrons) a ON a.pid = p.id
WHERE h.pickup_lib IN {NVL_TREE_SQL}
  AND CAST(h.capture_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
"""


def transits_received(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Transits per month by destination shortname and sender name (known for hold transits)."""
    t = read_tables(spark, location)
    tr = t.desk_activity.where((F.col("kind") == "transit") & on_days("event_time", *days))
    tr = known_unit(tr, "org_unit", t, libraries, "destination", "shortname")
    tr = tr.join(unit_names(t, "source_lib", "sender"), "source_lib", "left")
    return count_by(tr.select("destination", "sender", month_of("event_time").alias("month")),
                    ["destination", "sender", "month"], "transit_count")


TRANSITS_RECEIVED_SQL = f"""
SELECT o.shortname AS destination, s.name AS sender, strftime(d.event_time, '%Y-%m') AS month,
       count(*) AS transit_count
FROM desk_activity d JOIN org_units o ON d.org_unit = o.id LEFT JOIN org_units s ON d.source_lib = s.id
WHERE d.kind = 'transit' AND CAST(d.event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND o.id IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def transits_sent(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Hold transits per month by sender name and destination shortname."""
    t = read_tables(spark, location)
    tr = t.desk_activity.where((F.col("kind") == "transit") & on_days("event_time", *days))
    tr = in_scope(tr, "source_lib", t, libraries)
    tr = tr.join(unit_names(t, "org_unit", "destination", "shortname"), "org_unit", "inner")
    tr = tr.join(unit_names(t, "source_lib", "sender"), "source_lib", "left")
    return count_by(tr.select("sender", "destination", month_of("event_time").alias("month")),
                    ["sender", "destination", "month"], "transit_count")


TRANSITS_SENT_SQL = f"""
SELECT s.name AS sender, o.shortname AS destination, strftime(d.event_time, '%Y-%m') AS month,
       count(*) AS transit_count
FROM desk_activity d JOIN org_units o ON d.org_unit = o.id LEFT JOIN org_units s ON d.source_lib = s.id
WHERE d.kind = 'transit' AND CAST(d.event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND d.source_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def holds_captured(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE) -> DataFrame:
    """Holds captured per day at the given pickup libraries."""
    t = read_tables(spark, location)
    h = known_unit(t.holds.where(on_days("capture_time", *days)), "pickup_lib", t, libraries)
    return count_by(h.select("library", F.to_date("capture_time").alias("capture_date")),
                    ["library", "capture_date"], "hold_count")


HOLDS_CAPTURED_SQL = f"""
SELECT o.name AS library, CAST(h.capture_time AS DATE) AS capture_date, count(*) AS hold_count
FROM holds h JOIN org_units o ON h.pickup_lib = o.id
WHERE h.pickup_lib IN {NVL_TREE_SQL}
  AND CAST(h.capture_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL
"""


def holds_filled_by_library(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE) -> DataFrame:
    """Holds fulfilled per month by fulfilling library."""
    t = read_tables(spark, location)
    h = known_unit(t.holds.where(on_days("fulfillment_time", *days)), "fulfillment_lib", t, libraries)
    return count_by(h.select(month_of("fulfillment_time").alias("month"), "library"),
                    ["month", "library"], "hold_count")


HOLDS_FILLED_BY_LIBRARY_SQL = f"""
SELECT strftime(h.fulfillment_time, '%Y-%m') AS month, o.name AS library, count(*) AS hold_count
FROM holds h JOIN org_units o ON h.fulfillment_lib = o.id
WHERE h.fulfillment_lib IN {NVL_TREE_SQL}
  AND CAST(h.fulfillment_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL
"""


def noncat_loan_counts(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE,
                       types=(1, 2, 3, 4, 5)) -> DataFrame:
    """Uncatalogued loans per month by library and item type."""
    t = read_tables(spark, location)
    d = t.desk_activity.where((F.col("kind") == "noncat") & on_days("event_time", *days)
                              & F.col("noncat_type").isin([int(x) for x in types]))
    d = known_unit(d, "org_unit", t, libraries)
    return count_by(d.select(month_of("event_time").alias("month"), "library",
                             F.col("noncat_type_name").alias("type_name")),
                    ["month", "library", "type_name"], "loan_count")


NONCAT_LOAN_COUNTS_SQL = f"""
SELECT strftime(d.event_time, '%Y-%m') AS month, o.name AS library, d.noncat_type_name AS type_name,
       count(*) AS loan_count
FROM desk_activity d JOIN org_units o ON d.org_unit = o.id
WHERE d.kind = 'noncat' AND d.org_unit IN {NVL_TREE_SQL}
  AND CAST(d.event_time AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
  AND d.noncat_type IN (1, 2, 3, 4, 5)
GROUP BY ALL
"""


def loans_by_patron_group(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE,
                          groups=(2, 3, 4)) -> DataFrame:
    """Loans per month by patron group and lending library."""
    t = read_tables(spark, location)
    loans = live_loans(t, on_days("xact_start", *days), ["usr", "circ_lib", "xact_start"])
    loans = known_unit(loans, "circ_lib", t, libraries)
    per_usr = loans.groupBy("usr", month_of("xact_start").alias("month"), "library").agg(
        F.count(F.lit(1)).alias("n"))
    p = t.patrons.where(F.col("profile").isin([int(g) for g in groups])).select(
        F.col("id").alias("usr"), "profile_name")
    return count_by(per_usr.join(p, "usr", "inner"), ["month", "profile_name", "library"], "loan_count", "n")


LOANS_BY_PATRON_GROUP_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, p.profile_name, o.name AS library, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN patrons p ON l.usr = p.id JOIN org_units o ON l.circ_lib = o.id
WHERE l.circ_lib IN {NVL_TREE_SQL} AND p.profile IN (2, 3, 4)
  AND CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL
"""


def _loans_per_copy_month(t, months, libraries):
    loans = live_loans(t, months_between_inclusive("xact_start", *months), ["target_copy", "circ_lib", "xact_start"])
    loans = known_unit(loans, "circ_lib", t, libraries)
    return loans.groupBy("target_copy", month_of("xact_start").alias("month"), "library").agg(
        F.count(F.lit(1)).alias("n"))


def loans_by_location(spark: SparkSession, location: str, months=DEFAULT_MONTH_RANGE, libraries=None,
                      locations=DEFAULT_LOCATIONS) -> DataFrame:
    """Loans per month by shelving location and lending library."""
    t = read_tables(spark, location)
    per_copy = _loans_per_copy_month(t, months, libraries)
    c = t.copies.where(F.col("location").isin(list(locations))).select(
        F.col("id").alias("target_copy"), "location_name")
    return count_by(per_copy.join(c, "target_copy", "inner"), ["location_name", "month", "library"],
                    "loan_count", "n")


LOANS_BY_LOCATION_SQL = f"""
SELECT c.location_name, strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN org_units o ON l.circ_lib = o.id JOIN copies c ON l.target_copy = c.id
WHERE strftime(l.xact_start, '%Y-%m') BETWEEN '2024-01' AND '2024-06' AND l.circ_lib IN {NVL_TREE_SQL}
  AND c.location IN (1, 2, 9)
GROUP BY ALL
"""


def loans_by_modifier(spark: SparkSession, location: str, months=DEFAULT_MONTH_RANGE, libraries=None,
                      modifiers=DEFAULT_MODIFIERS) -> DataFrame:
    """Loans per month by circulation modifier and lending library."""
    t = read_tables(spark, location)
    per_copy = _loans_per_copy_month(t, months, libraries)
    c = t.copies.where(F.col("circ_modifier").isin(list(modifiers))).select(
        F.col("id").alias("target_copy"), "circ_modifier")
    return count_by(per_copy.join(c, "target_copy", "inner"), ["month", "library", "circ_modifier"],
                    "loan_count", "n")


LOANS_BY_MODIFIER_SQL = f"""
SELECT strftime(l.xact_start, '%Y-%m') AS month, o.name AS library, c.circ_modifier, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN org_units o ON l.circ_lib = o.id JOIN copies c ON l.target_copy = c.id
WHERE strftime(l.xact_start, '%Y-%m') BETWEEN '2024-01' AND '2024-06' AND l.circ_lib IN {NVL_TREE_SQL}
  AND c.circ_modifier IN ('BOOK', 'DVD')
GROUP BY ALL
"""


def loans_by_hour(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Loans by hour of day (0-23) and lending library."""
    t = read_tables(spark, location)
    loans = known_unit(live_loans(t, on_days("xact_start", *days), ["circ_lib", "xact_start"]),
                       "circ_lib", t, libraries)
    return count_by(loans.select(F.hour("xact_start").alias("hour"), "library"), ["hour", "library"],
                    "loan_count")


LOANS_BY_HOUR_SQL = f"""
SELECT CAST(hour(l.xact_start) AS INTEGER) AS hour, o.name AS library, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l JOIN org_units o ON l.circ_lib = o.id
WHERE CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND l.circ_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def loans_by_weekday(spark: SparkSession, location: str, libraries=None, days=DEFAULT_RANGE) -> DataFrame:
    """Loans by full English weekday name for the given lending libraries."""
    t = read_tables(spark, location)
    loans = in_scope(live_loans(t, on_days("xact_start", *days), ["circ_lib", "xact_start"]),
                     "circ_lib", t, libraries)
    return count_by(loans.select(F.date_format("xact_start", "EEEE").alias("weekday")), ["weekday"],
                    "loan_count")


LOANS_BY_WEEKDAY_SQL = f"""
SELECT dayname(l.xact_start) AS weekday, count(*) AS loan_count
FROM {LIVE_LOANS_SQL} l
WHERE l.circ_lib IN {NVL_TREE_SQL} AND CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL
"""
