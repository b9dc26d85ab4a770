"""Figures for planning and annual reports: waits for holds, turnover of the collection, borrowers' ages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import month_of, on_days, ts_lit
from lendlake.operators.holdings import loans_any
from lendlake.operators.scope import unit_ancestors, unit_names
from lendlake.sources.tables import read_tables

#: Lowest age of each band; the last band is open.
AGE_BANDS = (0, 6, 12, 19, 65)
OLDEST = 110


def _micros_of_day(ts: str) -> Column:
    """Microseconds since midnight, without any time-zone conversion."""
    return (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1000000 + (F.expr(f"extract(SECOND FROM {ts})") * 1000000).cast("bigint")


def hold_wait_times(spark: SparkSession, location: str) -> DataFrame:
    """Holds per pickup library and month of request: what became of them, and the median and 90th percentile wait in days.

    The percentiles are exact and always a wait that occurred.
    """
    t = read_tables(spark, location)
    captured = F.col("capture_time").isNotNull()
    days = F.date_diff("capture_time", "request_time").cast("bigint") * 86400000000
    wait = (days + _micros_of_day("capture_time") - _micros_of_day("request_time")) / F.lit(86400000000.0)
    holds = t.holds.select("pickup_lib", month_of("request_time").alias("month"), captured.alias("captured"),
                           (~captured & F.col("cancel_time").isNotNull()).alias("cancelled"),
                           F.coalesce("capture_time", "fulfillment_time", "cancel_time").isNull().alias("waiting"), wait.alias("wait"))
    per = holds.groupBy("pickup_lib", "month").agg(
        F.count("*").alias("placed"), *[F.count_if(c).alias(c) for c in ("captured", "cancelled", "waiting")],
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("median_days"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY wait)").alias("p90_days"))
    return per.join(F.broadcast(unit_names(t, "pickup_lib")), "pickup_lib", "left").select(
        "pickup_lib", "library", "month", "placed", "captured", "cancelled", "waiting", "median_days", "p90_days")


HOLD_WAIT_TIMES_SQL = """
SELECT h.pickup_lib, any_value(o.name) AS library, strftime(request_time, '%Y-%m') AS month, count(*) AS placed,
       count(capture_time) AS captured, count(*) FILTER (WHERE capture_time IS NULL AND cancel_time IS NOT NULL) AS cancelled,
       count(*) FILTER (WHERE capture_time IS NULL AND fulfillment_time IS NULL AND cancel_time IS NULL) AS waiting,
       quantile_disc((epoch_us(capture_time) - epoch_us(request_time)) / 86400000000.0::DOUBLE, 0.5) AS median_days,
       quantile_disc((epoch_us(capture_time) - epoch_us(request_time)) / 86400000000.0::DOUBLE, 0.9) AS p90_days
FROM holds h LEFT JOIN org_units o ON o.id = h.pickup_lib GROUP BY h.pickup_lib, month
"""


def collection_turnover(spark: SparkSession, location: str, years: list[int] | None = None) -> DataFrame:
    """Loans per copy held, by year, branch, shelving location and modifier.

    A copy is held in every year from its creation to its deletion. `years`
    defaults to all in which a loan starts. Loans are counted per copy and year
    before they meet the copies, so a much-lent copy is one row a year.
    """
    t = read_tables(spark, location)
    loans = loans_any(t, F.col("xact_start").isNotNull(), ["target_copy", "xact_start"])
    lent = loans.groupBy(F.col("target_copy").alias("id"), F.year("xact_start").alias("year")).agg(F.count("*").alias("loans"))
    if years is None:
        wanted = t.loans.agg(F.array_sort(F.collect_set(F.year("xact_start"))).alias("years")).scalar()
    else:
        wanted = F.array(*[F.lit(int(y)) for y in years]).cast("array<int>")
    copies = t.copies.select("id", "circ_lib", "location_name", "circ_modifier", "deleted", "create_date", "edit_date").withColumn("years", wanted)
    copies = copies.withColumn("year", F.explode("years")).where(
        (F.year("create_date") <= F.col("year")) & (~F.col("deleted") | (F.year("edit_date") >= F.col("year"))))
    per = copies.join(lent, ["id", "year"], "left").groupBy("year", "circ_lib", "location_name", "circ_modifier").agg(
        F.count("*").alias("copy_count"), F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("loan_count"))
    return per.join(F.broadcast(unit_names(t, "circ_lib")), "circ_lib", "left").select(
        "year", "circ_lib", "library", "location_name", "circ_modifier", "copy_count", "loan_count",
        (F.col("loan_count") / F.col("copy_count")).alias("turnover"))


COLLECTION_TURNOVER_SQL = """
WITH l AS (SELECT DISTINCT id, target_copy, CAST(year(xact_start) AS INTEGER) AS y FROM loans WHERE xact_start IS NOT NULL),
held AS (SELECT y.y, c.* FROM copies c, (SELECT DISTINCT y FROM l) y
         WHERE c.create_date < make_date(y.y + 1, 1, 1) AND (NOT c.deleted OR c.edit_date >= make_date(y.y, 1, 1)))
SELECT h.y AS year, h.circ_lib, any_value(o.name) AS library, h.location_name, h.circ_modifier,
       count(DISTINCT h.id) AS copy_count, count(l.id) AS loan_count, count(l.id) / count(DISTINCT h.id)::DOUBLE AS turnover
FROM held h LEFT JOIN l ON l.target_copy = h.id AND l.y = h.y LEFT JOIN org_units o ON o.id = h.circ_lib
GROUP BY h.y, h.circ_lib, h.location_name, h.circ_modifier
"""


def _age_band(age: Column, lowest: tuple[int, ...]) -> Column:
    band = F.when(age.isNull() | (age < lowest[0]) | (age > OLDEST), "unknown")
    for low, following in zip(lowest, lowest[1:]):
        band = band.when(age < following, f"{low}-{following - 1}")
    return band.otherwise(f"{lowest[-1]}+")


def circulation_by_patron_age_band(spark: SparkSession, location: str, days: tuple | None = None,
                                   bands: tuple[int, ...] = AGE_BANDS) -> DataFrame:
    """Live and archived loans per month, borrower's home library, patron group and age band.

    Borrowers of archived loans come from what the archive kept of them. `days`
    (first, last) restricts the start of the loans. What is not known of a
    borrower is NULL, with age band `unknown`, so no loan is left out.
    """
    t = read_tables(spark, location)
    loans = loans_any(t, None if days is None else on_days("xact_start", *days), ["usr", "xact_start"])
    loans = loans.select("id", "usr", month_of("xact_start").alias("month"), F.year("xact_start").alias("year"))
    # the shared institutional account becomes one row a month before it meets its patron
    named = loans.where("usr IS NOT NULL").groupBy("usr", "month", "year").agg(F.count("*").alias("n"))
    patrons = t.patrons.select(F.col("id").alias("usr"), "home_ou", "profile_name")
    births = t.patron_births.select(F.col("patron").alias("usr"), "birth_year")
    named = named.join(patrons, "usr", "left").join(births, "usr", "left").drop("usr")
    archive = t.archived_loan_patrons.select(F.col("loan").alias("id"), "home_ou", "profile_name", "birth_year")
    unnamed = loans.where("usr IS NULL").drop("usr").withColumn("n", F.lit(1).cast("bigint")).join(archive, "id", "left").drop("id")
    both = named.unionByName(unnamed).withColumn("age_band", _age_band(F.col("year") - F.col("birth_year"), bands))
    per = both.groupBy("month", "home_ou", "profile_name", "age_band").agg(F.sum("n").alias("loan_count"))
    return per.join(F.broadcast(unit_names(t, "home_ou")), "home_ou", "left").select(
        "month", "home_ou", "library", "profile_name", "age_band", "loan_count")


CIRCULATION_BY_PATRON_AGE_BAND_SQL = """
WITH l AS (SELECT DISTINCT id, usr, xact_start FROM loans),
b AS (SELECT l.id, l.xact_start, CASE WHEN l.usr IS NULL THEN a.home_ou ELSE p.home_ou END AS home_ou,
             CASE WHEN l.usr IS NULL THEN a.profile_name ELSE p.profile_name END AS profile_name,
             year(l.xact_start) - CASE WHEN l.usr IS NULL THEN a.birth_year ELSE pb.birth_year END AS age
      FROM l LEFT JOIN patrons p ON p.id = l.usr LEFT JOIN patron_births pb ON pb.patron = l.usr
      LEFT JOIN archived_loan_patrons a ON a.loan = l.id)
SELECT strftime(xact_start, '%Y-%m') AS month, home_ou, any_value(o.name) AS library, profile_name,
       CASE WHEN age BETWEEN 0 AND 5 THEN '0-5' WHEN age BETWEEN 6 AND 11 THEN '6-11' WHEN age BETWEEN 12 AND 18 THEN '12-18'
            WHEN age BETWEEN 19 AND 64 THEN '19-64' WHEN age BETWEEN 65 AND 110 THEN '65+' ELSE 'unknown' END AS age_band,
       count(*) AS loan_count
FROM b LEFT JOIN org_units o ON o.id = b.home_ou GROUP BY month, home_ou, profile_name, age_band
"""


def annual_statistics(spark: SparkSession, location: str, year: int = 2024) -> DataFrame:
    """A year's figures for every org unit, each covering itself and all units below it.

    Columns: org_unit, library; at the year's end, patrons (active, by home
    library), copies_held and titles_held; within the year, copies_added, loans,
    borrowed (loans here of copies from elsewhere), lent_out (loans elsewhere of
    copies from here) and in_house_uses. Lending between units that a row covers
    is neither borrowed nor lent out. All tables are counted by library before
    the tree comes in.
    """
    t = read_tables(spark, location)
    start, end = ts_lit(f"{year:04d}-01-01"), ts_lit(f"{year + 1:04d}-01-01")

    def within(column: str) -> Column:
        return (F.col(column) >= start) & (F.col(column) < end)

    cover = unit_ancestors(t).select("id", F.col("ancestors").alias("units"))

    def units(column: str, name: str) -> DataFrame:
        return F.broadcast(cover.select(F.col("id").alias(column), F.col("units").alias(name)))

    def per_unit(rows: DataFrame, unit: str, **figures: Column) -> DataFrame:
        by_library = rows.groupBy(F.col(unit).alias("lib")).agg(*[c.alias(n) for n, c in figures.items()])
        spread = by_library.join(units("lib", "units"), "lib").select(F.explode("units").alias("org_unit"), *figures)
        return spread.groupBy("org_unit").agg(*[F.sum(n).alias(n) for n in figures])

    patrons = t.patrons.where(F.col("active") & ~F.col("deleted") & (F.col("create_date") < end))
    held = (F.col("create_date") < end) & (~F.col("deleted") | (F.col("edit_date") >= end))
    volumes = t.call_numbers.select(F.col("id").alias("call_number"), F.col("record").alias("id"))
    titles = t.copies.where(held).select("circ_lib", "call_number").distinct().join(volumes, "call_number").select("circ_lib", "id").distinct()
    titles = titles.join(t.bib_records.select("id"), "id", "left_semi").join(units("circ_lib", "units"), "circ_lib")
    titles = titles.select(F.explode("units").alias("org_unit"), "id").distinct().groupBy("org_unit").agg(F.count("*").alias("titles_held"))
    lent = loans_any(t, within("xact_start"), ["circ_lib", "target_copy"]).groupBy("target_copy", "circ_lib").agg(F.count("*").alias("n"))
    owners = t.copies.select(F.col("id").alias("target_copy"), F.col("circ_lib").alias("owner"))
    flows = lent.join(owners, "target_copy", "left").groupBy("circ_lib", "owner").agg(F.sum("n").alias("n"))
    flows = flows.join(units("circ_lib", "here"), "circ_lib", "left").join(units("owner", "home"), "owner", "left")
    here, home = [F.coalesce(c, F.array().cast("array<bigint>")) for c in ("here", "home")]
    kinds = {"loans": here, "borrowed": F.when(F.col("owner").isNotNull(), F.array_except(here, home)), "lent_out": F.array_except(home, here)}
    tables = [per_unit(patrons, "home_ou", patrons=F.count("*")),
              per_unit(t.copies, "circ_lib", copies_held=F.count_if(held), copies_added=F.count_if(within("create_date"))), titles,
              per_unit(t.desk_activity.where((F.col("kind") == "in_house") & within("event_time")), "org_unit", in_house_uses=F.count("*")),
              *[flows.select(F.explode(who).alias("org_unit"), "n").groupBy("org_unit").agg(F.sum("n").alias(name)) for name, who in kinds.items()]]
    out = t.org_units.select(F.col("id").alias("org_unit"), F.col("name").alias("library"))
    for table in tables:
        out = out.join(table, "org_unit", "left")
    figures = ["patrons", "copies_held", "titles_held", "copies_added", "loans", "borrowed", "lent_out", "in_house_uses"]
    return out.select("org_unit", "library", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures])


ANNUAL_STATISTICS_SQL = """
WITH RECURSIVE cover(unit, id) AS (SELECT id, id FROM org_units UNION SELECT c.unit, o.id FROM cover c JOIN org_units o ON o.parent_ou = c.id),
l AS (SELECT DISTINCT l.id, l.circ_lib, c.circ_lib AS owner FROM loans l LEFT JOIN copies c ON c.id = l.target_copy WHERE year(xact_start) = 2024),
held AS (SELECT c.circ_lib, b.id AS bib FROM copies c LEFT JOIN call_numbers n ON n.id = c.call_number LEFT JOIN bib_records b ON b.id = n.record
         WHERE year(create_date) <= 2024 AND NOT (c.deleted AND year(c.edit_date) <= 2024))
SELECT u.id AS org_unit, u.name AS library,
  (SELECT count(*) FROM patrons p WHERE active AND NOT deleted AND year(create_date) <= 2024 AND home_ou IN (SELECT id FROM cover WHERE unit = u.id)) AS patrons,
  (SELECT count(*) FROM held WHERE circ_lib IN (SELECT id FROM cover WHERE unit = u.id)) AS copies_held,
  (SELECT count(DISTINCT bib) FROM held WHERE circ_lib IN (SELECT id FROM cover WHERE unit = u.id)) AS titles_held,
  (SELECT count(*) FROM copies WHERE year(create_date) = 2024 AND circ_lib IN (SELECT id FROM cover WHERE unit = u.id)) AS copies_added,
  (SELECT count(*) FROM l WHERE circ_lib IN (SELECT id FROM cover WHERE unit = u.id)) AS loans,
  (SELECT count(*) FROM l WHERE circ_lib IN (SELECT id FROM cover WHERE unit = u.id) AND owner NOT IN (SELECT id FROM cover WHERE unit = u.id)) AS borrowed,
  (SELECT count(*) FROM l WHERE circ_lib NOT IN (SELECT id FROM cover WHERE unit = u.id) AND owner IN (SELECT id FROM cover WHERE unit = u.id)) AS lent_out,
  (SELECT count(*) FROM desk_activity WHERE kind = 'in_house' AND year(event_time) = 2024
     AND org_unit IN (SELECT id FROM cover WHERE unit = u.id)) AS in_house_uses
FROM org_units u
"""
