"""Acquisitions reports: purchase alerts, popular holds and collection use.

The alerts rank titles by holds per holdable copy (`hold_copy_ratio`), then
attach call numbers and prices. Prices are reduced to one maximum per
(bib, label) or per bib before they meet the alert rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import DEFAULT_RANGE, on_days
from lendlake.operators.holdings import live_loans
from lendlake.operators.holds import hold_copy_ratio as _hold_copy_ratio
from lendlake.plans.reports.common import DEFAULT_LABELS, LIVE_LOANS_SQL, NVL_TREE_SQL, known_unit
from lendlake.sources.tables import read_tables

BIB_DETAIL = ["item_lang", "author", "title", "isbn", "publisher", "pubdate"]
ALERT_COLUMNS = ["item_lang", "label", "id", "author", "title", "isbn", "publisher", "pubdate", "max_price",
                 "copy_count", "hold_count", "hold_copy_ratio"]


def hold_copy_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Per bib with waiting holds: holds, holdable copies and their ratio (0.1 divisor when none)."""
    return _hold_copy_ratio(read_tables(spark, location))


# Waiting holds resolved to bibs through every copy, and their ratio to holdable copies.
HOLD_COPY_RATIO_SQL = """
WITH waiting AS (SELECT * FROM holds WHERE cancel_time IS NULL AND fulfillment_time IS NULL),
cc AS (SELECT c.id AS copy_id, c.call_number, c.parts, cn.record
       FROM copies c JOIN call_numbers cn ON c.call_number = cn.id),
resolved AS (
  SELECT h.id, b.record AS bib FROM waiting h JOIN (SELECT DISTINCT record FROM cc) b
    ON h.hold_type = 'T' AND h.target = b.record
  UNION ALL
  SELECT h.id, v.record FROM waiting h JOIN (SELECT DISTINCT call_number, record FROM cc) v
    ON h.hold_type = 'V' AND h.target = v.call_number
  UNION ALL
  SELECT h.id, cc.record FROM waiting h JOIN cc ON h.hold_type IN ('C', 'F', 'R') AND h.target = cc.copy_id
  UNION ALL
  SELECT h.id, p.record FROM waiting h
    JOIN (SELECT part, min(record) AS record FROM (SELECT unnest(parts) AS part, record FROM cc) GROUP BY part) p
    ON h.hold_type = 'P' AND h.target = p.part
  UNION ALL
  SELECT h.id, cc.record FROM waiting h JOIN cc
    ON h.hold_type = 'M' AND h.target IN (SELECT metarecord FROM bib_records) AND h.current_copy IS NOT NULL AND h.current_copy = cc.copy_id
  UNION ALL
  SELECT h.id, m.bib FROM waiting h
    JOIN (SELECT metarecord, min(id) AS bib FROM bib_records WHERE metarecord IS NOT NULL GROUP BY metarecord) m
    ON h.hold_type = 'M' AND h.current_copy IS NULL AND h.target = m.metarecord),
per_bib AS (SELECT bib AS id, count(*) AS hold_count FROM resolved GROUP BY bib),
holdable AS (
  SELECT cn.record AS id, count(*) AS copy_count FROM copies c JOIN call_numbers cn ON c.call_number = cn.id
  WHERE NOT c.deleted AND NOT cn.deleted AND c.holdable AND c.location_holdable AND c.status_holdable
  GROUP BY cn.record)
SELECT p.id, p.hold_count, coalesce(h.copy_count, 0) AS copy_count,
       round(p.hold_count / CASE WHEN coalesce(h.copy_count, 0) > 0 THEN h.copy_count::DOUBLE ELSE 0.1 END, 6)
         AS hold_copy_ratio
FROM per_bib p LEFT JOIN holdable h ON p.id = h.id
"""


def _alerts(spark, location, min_ratio):
    t = read_tables(spark, location)
    r = _hold_copy_ratio(t).where(F.col("hold_copy_ratio") >= float(min_ratio))
    return t, r


def _bib_details(t):
    return t.bib_records.select("id", *BIB_DETAIL)


def purchase_alerts(spark: SparkSession, location: str, min_ratio=3, labels=DEFAULT_LABELS) -> DataFrame:
    """Alerted titles per call-number label in `labels`, with the top copy price on that label."""
    t, r = _alerts(spark, location, min_ratio)
    cn = t.call_numbers.where(F.col("label").between(labels[0], labels[1])).select(
        F.col("id").alias("call_number"), F.col("record").alias("id"), "label")
    prices = t.copies.select("call_number", "price")
    per_label = cn.join(prices, "call_number", "left").groupBy("id", "label").agg(
        F.max("price").alias("max_price"))
    out = r.join(_bib_details(t), "id", "inner").join(per_label, "id", "inner")
    return out.select(*ALERT_COLUMNS)


PURCHASE_ALERTS_SQL = f"""
WITH r AS ({HOLD_COPY_RATIO_SQL})
SELECT b.item_lang, cn.label, r.id, b.author, b.title, b.isbn, b.publisher, b.pubdate, max(c.price) AS max_price,
       r.copy_count, r.hold_count, r.hold_copy_ratio
FROM r JOIN bib_records b ON r.id = b.id JOIN call_numbers cn ON cn.record = b.id
LEFT JOIN copies c ON c.call_number = cn.id
WHERE r.hold_copy_ratio >= 3 AND cn.label BETWEEN '600' AND '700'
GROUP BY ALL
"""


def purchase_alerts_v2(spark: SparkSession, location: str, labels=DEFAULT_LABELS, min_ratio=3) -> DataFrame:
    """Alerted titles per label in `labels`, with the top copy price over all the bib's volumes."""
    t, r = _alerts(spark, location, min_ratio)
    cn = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("id"), "label")
    labels_in = cn.where(F.col("label").between(labels[0], labels[1])).select("id", "label").distinct()
    per_bib = cn.join(t.copies.select("call_number", "price"), "call_number", "left").groupBy("id").agg(
        F.max("price").alias("max_price"))
    out = r.join(_bib_details(t), "id", "inner").join(labels_in, "id", "inner").join(per_bib, "id", "left")
    return out.select(*ALERT_COLUMNS)


PURCHASE_ALERTS_V2_SQL = f"""
WITH r AS ({HOLD_COPY_RATIO_SQL}),
p AS (SELECT cn.record AS id, max(c.price) AS max_price FROM call_numbers cn
      LEFT JOIN copies c ON c.call_number = cn.id GROUP BY cn.record)
SELECT DISTINCT b.item_lang, cn.label, r.id, b.author, b.title, b.isbn, b.publisher, b.pubdate, p.max_price,
       r.copy_count, r.hold_count, r.hold_copy_ratio
FROM r JOIN bib_records b ON r.id = b.id JOIN call_numbers cn ON cn.record = b.id LEFT JOIN p ON p.id = b.id
WHERE r.hold_copy_ratio >= 3 AND cn.label BETWEEN '600' AND '700'
"""


def popular_holds(spark: SparkSession, location: str, min_ratio=3) -> DataFrame:
    """Alerted titles grouped by (title, author, ratio), with how many bibs share them."""
    t, r = _alerts(spark, location, min_ratio)
    out = r.join(t.bib_records.select("id", "title", "author"), "id", "left")
    return out.groupBy("title", "author", "hold_copy_ratio").agg(F.count(F.lit(1)).alias("bib_count")).select(
        "title", "author", "bib_count", "hold_copy_ratio")


POPULAR_HOLDS_SQL = f"""
WITH r AS ({HOLD_COPY_RATIO_SQL})
SELECT b.title, b.author, count(*) AS bib_count, r.hold_copy_ratio
FROM r LEFT JOIN bib_records b ON r.id = b.id
WHERE r.hold_copy_ratio >= 3
GROUP BY b.title, b.author, r.hold_copy_ratio
"""


def popular_holds_v2(spark: SparkSession, location: str, min_ratio=3) -> DataFrame:
    """Alerted titles grouped by (title, author, ratio), counted per call number of the bib.

    Call numbers attach through the bib row, so a bib missing from the
    catalogue, or one without call numbers, counts once with NULL title and
    author.
    """
    t, r = _alerts(spark, location, min_ratio)
    b = t.bib_records.select("id", "title", "author", F.lit(True).alias("known"))
    per_bib_cn = t.call_numbers.groupBy(F.col("record").alias("id")).agg(F.count(F.lit(1)).alias("n_cn"))
    out = r.join(b, "id", "left").join(per_bib_cn, "id", "left")
    has_cn = F.col("known").isNotNull() & F.col("n_cn").isNotNull()
    out = out.select(F.when(has_cn, F.col("title")).alias("title"), F.when(has_cn, F.col("author")).alias("author"),
                     "hold_copy_ratio", F.when(has_cn, F.col("n_cn")).otherwise(F.lit(1)).alias("n"))
    return out.groupBy("title", "author", "hold_copy_ratio").agg(F.sum("n").cast("bigint").alias("row_count")).select(
        "title", "author", "row_count", "hold_copy_ratio")


POPULAR_HOLDS_V2_SQL = f"""
WITH r AS ({HOLD_COPY_RATIO_SQL})
SELECT b2.title, b2.author, count(*) AS row_count, r.hold_copy_ratio
FROM r LEFT JOIN bib_records b ON r.id = b.id LEFT JOIN call_numbers cn ON cn.record = b.id
LEFT JOIN bib_records b2 ON cn.record = b2.id
WHERE r.hold_copy_ratio >= 3
GROUP BY b2.title, b2.author, r.hold_copy_ratio
"""


def collection_size(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """(copy, live loan in `days`) pairs by owning library and location, as the template counts them.

    Loans are counted per copy first, so a popular copy is one row when it
    meets the copies.
    """
    t = read_tables(spark, location)
    per_copy = live_loans(t, on_days("xact_start", *days), ["target_copy"]).groupBy(
        F.col("target_copy").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    cn = known_unit(t.call_numbers.select(F.col("id").alias("call_number"), "owning_lib"), "owning_lib", t,
                    libraries)
    c = t.copies.select("id", "call_number", "location_name").join(cn, "call_number", "inner")
    out = c.join(per_copy, "id", "inner").groupBy("library", "location_name").agg(
        F.sum("n").cast("bigint").alias("copy_count"))
    return out.withColumn("loan_count", F.col("copy_count"))


COLLECTION_SIZE_SQL = f"""
SELECT o.name AS library, c.location_name, count(c.id) AS copy_count, count(l.id) AS loan_count
FROM copies c JOIN call_numbers cn ON c.call_number = cn.id JOIN org_units o ON cn.owning_lib = o.id
JOIN {LIVE_LOANS_SQL} l ON l.target_copy = c.id
WHERE CAST(l.xact_start AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND cn.owning_lib IN {NVL_TREE_SQL}
GROUP BY ALL
"""


def ytd_loans_by_location(spark: SparkSession, location: str, days=DEFAULT_RANGE, libraries=None) -> DataFrame:
    """Year-to-date loans by owning library and location; the same definition as `collection_size`."""
    return collection_size(spark, location, days, libraries)


YTD_LOANS_BY_LOCATION_SQL = COLLECTION_SIZE_SQL
