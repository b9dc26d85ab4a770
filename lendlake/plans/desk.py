"""The service desk's daily lists: holds to pull from the shelves, and notices of overdue items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import as_date, ts_lit
from lendlake.operators.holdings import live_loans
from lendlake.operators.matching import serve_in_order
from lendlake.operators.numbering import number_within
from lendlake.operators.scope import unit_names
from lendlake.sinks.paths import fresh_dir
from lendlake.sources.tables import LibraryTables, read_tables

AVAILABLE = 0


def shelf_copies(t: LibraryTables) -> DataFrame:
    """Copies on the shelf that may fill a hold, with label and bib."""
    copies = t.copies.where(~F.col("deleted") & (F.col("status") == AVAILABLE) & F.col("holdable") & F.col("location_holdable")
                            & F.col("status_holdable"))
    volumes = t.call_numbers.where(~F.col("deleted")).select(F.col("id").alias("call_number"), "label", "record")
    return copies.select("id", "circ_lib", "call_number", "parts", "location_name", "barcode").join(volumes, "call_number")


def hold_pull_list(spark: SparkSession, location: str) -> DataFrame:
    """Waiting holds matched to copies on the shelves of their pickup library, in shelf order.

    Holds choose in the order of their request, then of their id. Each takes the
    first suitable free copy by label, then id. A library's list may be longer
    than one task. Columns: pickup_lib, position, label, location_name, title,
    copy_barcode, hold_id.
    """
    t = read_tables(spark, location)
    kind = F.when(F.col("hold_type").isin("C", "F", "R"), "C").when(F.col("hold_type").isin("T", "V", "P", "M"), F.col("hold_type"))
    holds = t.holds.where(F.col("capture_time").isNull() & F.col("fulfillment_time").isNull() & F.col("cancel_time").isNull()
                          & ~F.col("frozen") & kind.isNotNull())
    holds = holds.select(F.col("id").alias("claim"), F.struct(F.col("pickup_lib").alias("lib"), kind.alias("kind"), F.col("target").alias("key"))
                         .alias("list"), "request_time", "id")
    shelf = shelf_copies(t)
    groups = t.bib_records.select(F.col("id").alias("record"), "metarecord", "title")

    def suits(kind: str, key: str):
        return F.array(F.struct(F.lit(kind).alias("kind"), F.col(key).alias("key")))

    ways = F.concat(suits("T", "record"), suits("V", "call_number"), suits("C", "id"), suits("M", "metarecord"),
                    F.transform("parts", lambda part: F.struct(F.lit("P").alias("kind"), part.alias("key"))))
    lists = shelf.join(groups.drop("title"), "record", "left").select(
        "circ_lib", "label", F.col("id").alias("choice"), F.explode(F.array_distinct(ways)).alias("way"))
    lists = lists.select(F.struct(F.col("circ_lib").alias("lib"), "way.kind", "way.key").alias("list"), "label", "choice")
    lists = lists.join(holds.select("list").distinct(), "list", "left_semi")
    choices = lists.select("list", F.row_number().over(Window.partitionBy("list").orderBy("label", "choice")).alias("place"), "choice")
    served = serve_in_order(holds, choices, ["request_time", "id"]).toDF("hold_id", "id")
    pulled = served.join(shelf, "id").select(F.col("circ_lib").alias("pickup_lib"), "label", "id", "location_name", "record",
                                             F.col("barcode").alias("copy_barcode"), "hold_id")
    numbered = number_within(pulled, "pickup_lib", ["label", "id"], "position")
    return numbered.join(groups.drop("metarecord"), "record", "left").select(
        "pickup_lib", "position", "label", "location_name", "title", "copy_barcode", "hold_id")


def overdue_notices(t: LibraryTables, day="2024-12-31") -> DataFrame:
    """One row for each lending library and patron with items past due at the start of `day`.

    What isn't known of a patron, copy or title is NULL and drops no loan. Of
    several addresses, one for mailing comes first, then the lowest id; of several
    active cards, the highest id counts.
    """
    start, run_day = ts_lit(day), F.lit(as_date(day))
    late = live_loans(t, F.col("checkin_time").isNull() & F.col("xact_finish").isNull() & (F.col("due_date") < start) & F.col("usr").isNotNull(),
                      ["circ_lib", "usr", "target_copy", "due_date"])
    copies = t.copies.select(F.col("id").alias("target_copy"), "call_number", "dummy_title", F.col("barcode").alias("copy_barcode"))
    volumes = t.call_numbers.select(F.col("id").alias("call_number"), "record")
    titles = t.bib_records.select(F.col("id").alias("record"), "title")
    items = late.join(copies, "target_copy", "left").join(volumes, "call_number", "left").join(titles, "record", "left")
    item = F.struct("due_date", "id", F.coalesce("title", "dummy_title").alias("title"), "copy_barcode")
    notices = items.groupBy("circ_lib", F.col("usr").alias("patron")).agg(F.array_sort(F.collect_list(item)).alias("items"))
    cards = F.filter("cards", lambda card: card["active"])
    card = F.array_max(F.transform(cards, lambda c: F.struct(c["id"].alias("id"), c["barcode"].alias("barcode"))))
    parts = ["street1", "street2", "city", "state", "post_code"]
    address = F.array_min(F.transform("addresses", lambda a: F.struct(
        (~F.coalesce(F.upper(a["address_type"]) == "MAILING", F.lit(False))).alias("other"), a["id"].isNull().alias("no_id"), a["id"].alias("id"),
        *[a[p].alias(p) for p in parts])))
    patrons = t.patrons.select(F.col("id").alias("patron"), "family_name", "first_given_name", "email",
                               card["barcode"].alias("card_barcode"), address.alias("address"))
    listed = F.transform("items", lambda i: F.struct(
        i["title"].alias("title"), i["copy_barcode"].alias("copy_barcode"), F.to_date(i["due_date"]).alias("due_date"),
        F.date_diff(run_day, F.to_date(i["due_date"])).alias("days_overdue")))
    return notices.join(patrons, "patron").join(F.broadcast(unit_names(t, "circ_lib")), "circ_lib", "left").select(
        "circ_lib", "library", "patron", "family_name", "first_given_name", "email", "card_barcode", *[f"address.{p}" for p in parts],
        F.size("items").cast("bigint").alias("overdue_count"), F.to_date(F.col("items")[0]["due_date"]).alias("oldest_due"),
        listed.alias("items"))


def notice_text() -> Column:
    """A notice as it is printed: name and address, then one line for each item."""
    def line(*columns):
        return F.concat_ws(" ", *[F.nullif(F.trim(c), F.lit("")) for c in columns])

    items = F.transform("items", lambda i: F.concat(
        F.lit("  "), F.date_format(i["due_date"], "yyyy-MM-dd"), F.lit("  "), i["days_overdue"].cast("string"), F.lit(" days  "),
        F.coalesce(i["title"], F.lit("(no title)")), F.lit("  "), F.coalesce(i["copy_barcode"], F.lit(""))))
    head = F.array(line("first_given_name", "family_name"), line("street1"), line("street2"), line("city", "state", "post_code"))
    card = F.concat(F.lit("Card "), F.coalesce("card_barcode", F.lit("unknown")), F.lit(", "), F.col("overdue_count").cast("string"),
                    F.lit(" overdue"))
    return F.array_join(F.concat(F.filter(head, lambda text: text != ""), F.array(card), items, F.array(F.lit(""))), "\n")


def overdue_notices_due(spark: SparkSession, location: str, day="2024-12-31", output_path: str | None = None) -> DataFrame:
    """The overdue notices of `day`, also written as one printable text file for each lending library.

    Files lie in `<output>/circ_lib=<unit>/` (by default below the session's
    output root). Executors write them, in the order of the patrons' names.
    """
    notices = overdue_notices(read_tables(spark, location), day)
    order = ["family_name", "first_given_name", "patron"]
    printed = notices.select("circ_lib", *order, notice_text().alias("value"))
    (printed.repartition("circ_lib").sortWithinPartitions("circ_lib", *order).select("circ_lib", "value")
     .write.partitionBy("circ_lib").text(output_path or fresh_dir(spark, "overdue_notices")))
    return notices


OVERDUE_NOTICES_DUE_SQL = """
WITH l AS (SELECT DISTINCT id, circ_lib, usr, target_copy, due_date FROM loans
           WHERE NOT aged AND checkin_time IS NULL AND xact_finish IS NULL AND due_date < TIMESTAMP '2024-12-31 00:00:00'),
i AS (SELECT l.*, coalesce(b.title, c.dummy_title) AS title, c.barcode FROM l LEFT JOIN copies c ON c.id = l.target_copy
      LEFT JOIN call_numbers n ON n.id = c.call_number LEFT JOIN bib_records b ON b.id = n.record),
g AS (SELECT circ_lib, usr, count(*) AS n, CAST(min(due_date) AS DATE) AS oldest,
             list({'title': title, 'copy_barcode': barcode, 'due_date': CAST(due_date AS DATE),
                   'days_overdue': CAST(DATE '2024-12-31' - CAST(due_date AS DATE) AS INTEGER)} ORDER BY due_date, id) AS items
      FROM i GROUP BY circ_lib, usr),
cards AS (SELECT p.id, arg_max(c.barcode, c.id) AS barcode FROM patrons p, unnest(p.cards) AS u(c) WHERE c.active GROUP BY p.id),
homes AS (SELECT p.id, a FROM patrons p, unnest(p.addresses) AS u(a)
          QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY coalesce(upper(a.address_type) = 'MAILING', false) DESC, a.id NULLS LAST) = 1)
SELECT g.circ_lib, o.name AS library, p.id AS patron, p.family_name, p.first_given_name, p.email, c.barcode AS card_barcode,
       a.street1, a.street2, a.city, a.state, a.post_code, g.n AS overdue_count, g.oldest AS oldest_due, g.items
FROM g JOIN patrons p ON p.id = g.usr LEFT JOIN org_units o ON o.id = g.circ_lib LEFT JOIN cards c ON c.id = p.id
LEFT JOIN homes a ON a.id = p.id
"""
