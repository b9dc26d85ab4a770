"""Privacy runs: what a library needn't know any longer is taken out of its tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import ts_lit
from lendlake.operators.components import components
from lendlake.sinks.paths import fresh_dir
from lendlake.sinks.versions import publish, versions
from lendlake.sources.tables import LibraryTables, read_tables


def finished_loans(t: LibraryTables, cutoff) -> DataFrame:
    """Ids of live loans whose whole renewal chain was finished before `cutoff`: (loan).

    A chain is all loans connected through parent_circ, over any number of
    renewals. Only the ids and links of renewed loans are followed.
    """
    finished = F.coalesce(F.col("xact_finish") < ts_lit(cutoff), F.lit(False))
    loans = t.loans.select("id", "parent_circ", "aged", finished.alias("finished")).dropDuplicates(["id"])
    links = loans.where("parent_circ IS NOT NULL").select(F.col("id").alias("a"), F.col("parent_circ").alias("b"))
    links = links.join(t.loans.select(F.col("id").alias("b")), "b", "left_semi")
    chains = components(links).select(F.col("node").alias("id"), F.col("component").alias("chain"))
    live = loans.where("NOT aged").join(chains, "id", "left").select("id", F.coalesce("chain", "id").alias("chain"), "finished")
    held = live.where("NOT finished").select("chain").distinct()
    return live.join(held, "chain", "left_anti").select(F.col("id").alias("loan"))


def archived_borrowers(t: LibraryTables, archived: DataFrame) -> DataFrame:
    """What the archive keeps about the borrower of each of these loans: (loan, home_ou, profile, profile_name, birth_year)."""
    loans = t.loans.select(F.col("id").alias("loan"), F.col("usr").alias("patron")).join(archived, "loan", "left_semi").dropDuplicates(["loan"])
    patrons = t.patrons.select(F.col("id").alias("patron"), "home_ou", "profile", "profile_name")
    return loans.join(patrons, "patron", "left").join(t.patron_births, "patron", "left").select(
        "loan", "home_ou", "profile", "profile_name", "birth_year")


def newest_tables(spark: SparkSession, location: str, root: str, names: list[str]) -> LibraryTables:
    """The tables at `location`, but `names` from the newest version below `root`, if there is one."""
    t, found = read_tables(spark, location), versions(spark, root)
    for name in names if found else []:
        t = t.with_table(name, spark.read.schema(t.table(name).schema).parquet(f"{found[-1]}/{name}.parquet"))
    return t


def archive_finished_loans(spark: SparkSession, location: str, cutoff="2023-01-01", output_path: str | None = None) -> DataFrame:
    """Move loans finished before `cutoff` to the archive; one row for each loan that this run archives.

    They lose their patron and become `aged`; home library, group and birth year
    of the borrower go to `archived_loan_patrons`. Both tables are written anew
    below `output_path` (by default the session's output root) and published
    together. A next run with the same path goes on from there. Until then, and
    if a run is stopped, the tables before stay in use.
    """
    root = output_path or fresh_dir(spark, "archived_loans")
    t = newest_tables(spark, location, root, ["loans", "archived_loan_patrons"])

    def write(folder: str) -> None:
        archived_borrowers(t, finished_loans(t, cutoff)).write.parquet(f"{folder}/archived_now.parquet")
        now = spark.read.parquet(f"{folder}/archived_now.parquet")
        kept = t.archived_loan_patrons.join(now, "loan", "left_anti")
        kept.unionByName(now).write.parquet(f"{folder}/archived_loan_patrons.parquet")
        marks = now.select(F.col("loan").alias("id"), F.lit(True).alias("now"))
        loans = t.loans.dropDuplicates(["id"]).join(marks, "id", "left")
        loans.withColumns({"aged": F.col("aged") | F.col("now").isNotNull(), "usr": F.when(F.col("now").isNull(), F.col("usr"))}).select(
            t.loans.columns).write.parquet(f"{folder}/loans.parquet")

    return spark.read.parquet(f"{publish(spark, root, write)}/archived_now.parquet")


ARCHIVE_FINISHED_LOANS_SQL = """
WITH RECURSIVE l AS (SELECT DISTINCT id, usr, parent_circ, aged, xact_finish FROM loans),
links AS (SELECT c.id AS a, p.id AS b FROM l c JOIN l p ON c.parent_circ = p.id
          UNION SELECT p.id, c.id FROM l c JOIN l p ON c.parent_circ = p.id),
chain(a, b) AS (SELECT id, id FROM l UNION SELECT c.a, k.b FROM chain c JOIN links k ON c.b = k.a),
done AS (SELECT c.a AS id FROM chain c JOIN l ON l.id = c.b GROUP BY c.a
         HAVING coalesce(bool_and(l.aged OR coalesce(l.xact_finish < TIMESTAMP '2023-01-01', false)), true))
SELECT l.id AS loan, p.home_ou, p.profile, p.profile_name, b.birth_year
FROM l JOIN done USING (id) LEFT JOIN patrons p ON p.id = l.usr LEFT JOIN patron_births b ON b.patron = l.usr WHERE NOT l.aged
"""


def inactive_patrons(t: LibraryTables, cutoff, kept_groups) -> DataFrame:
    """Accounts to strip: deleted or unused since `cutoff`, outside `kept_groups`, with no loan, hold or bill open.

    (patron, home_ou, was_deleted, last_activity). Accounts stripped before are left out.
    """
    loans = t.loans.where("usr IS NOT NULL").groupBy(F.col("usr").alias("patron")).agg(
        F.max("xact_start").alias("lent"), F.bool_or(F.col("xact_finish").isNull()).alias("on_loan"))
    holds = t.holds.groupBy(F.col("requestor").alias("patron")).agg(
        F.max("request_time").alias("asked"), F.bool_or(F.col("fulfillment_time").isNull() & F.col("cancel_time").isNull()).alias("waiting"))
    owes = F.exists("open_bills", lambda bill: ~bill["balance_owed"].eqNullSafe(0))
    accounts = t.patrons.where(~F.col("profile").isin([int(g) for g in kept_groups]) & ~owes & ~_stripped(t.patrons))
    accounts = accounts.select(F.col("id").alias("patron"), "home_ou", "deleted", "create_date")
    used = accounts.join(loans, "patron", "left").join(holds, "patron", "left").withColumn(
        "last_activity", F.greatest("create_date", "lent", "asked"))
    idle = ~F.coalesce("on_loan", F.lit(False)) & ~F.coalesce("waiting", F.lit(False))
    return used.where(idle & (F.col("deleted") | (F.col("last_activity") < ts_lit(cutoff)))).select(
        "patron", "home_ou", F.col("deleted").alias("was_deleted"), "last_activity")


def _blank(patrons: DataFrame) -> dict[str, Column]:
    """What a stripped account has in place of personal data."""
    lists = [f for f in patrons.schema if f.dataType.typeName() == "array"]
    return {"family_name": F.lit(""), "first_given_name": F.lit(""),
            **{c: F.lit(None).cast("string") for c in ("day_phone", "evening_phone", "email")},
            **{f.name: F.array().cast(f.dataType) for f in lists}, "active": F.lit(False), "deleted": F.lit(True)}


def _stripped(patrons: DataFrame) -> Column:
    same = F.lit(True)
    for name, value in _blank(patrons).items():
        is_list = patrons.schema[name].dataType.typeName() == "array"
        same = same & (F.size(name) == 0 if is_list else F.col(name).eqNullSafe(value))
    return same


def purge_inactive_patrons(spark: SparkSession, location: str, cutoff="2023-01-01", kept_groups=(5, 6),
                           output_path: str | None = None) -> DataFrame:
    """Strip personal data from deleted and long-unused accounts; one row for each account that this run strips.

    New versions of `patrons` and `patron_births` are written below
    `output_path` and published together, as in archive_finished_loans().
    """
    root = output_path or fresh_dir(spark, "purged_patrons")
    t = newest_tables(spark, location, root, ["patrons", "patron_births"])

    def write(folder: str) -> None:
        inactive_patrons(t, cutoff, kept_groups).write.parquet(f"{folder}/purged_now.parquet")
        purged = spark.read.parquet(f"{folder}/purged_now.parquet").select("patron", F.lit(True).alias("purged"))
        t.patron_births.join(purged, "patron", "left_anti").write.parquet(f"{folder}/patron_births.parquet")
        marked = t.patrons.join(purged.withColumnRenamed("patron", "id"), "id", "left")
        blank = {c: F.when(F.col("purged"), value).otherwise(F.col(c)) for c, value in _blank(t.patrons).items()}
        marked.withColumns(blank).select(t.patrons.columns).write.parquet(f"{folder}/patrons.parquet")

    return spark.read.parquet(f"{publish(spark, root, write)}/purged_now.parquet")


PURGE_INACTIVE_PATRONS_SQL = """
WITH l AS (SELECT usr, max(xact_start) AS lent, bool_or(xact_finish IS NULL) AS open FROM loans WHERE usr IS NOT NULL GROUP BY usr),
h AS (SELECT requestor, max(request_time) AS asked, bool_or(fulfillment_time IS NULL AND cancel_time IS NULL) AS open
      FROM holds GROUP BY requestor),
a AS (SELECT p.*, greatest(p.create_date, l.lent, h.asked) AS last_activity
      FROM patrons p LEFT JOIN l ON l.usr = p.id LEFT JOIN h ON h.requestor = p.id
      WHERE profile NOT IN (5, 6) AND NOT coalesce(l.open, false) AND NOT coalesce(h.open, false)
        AND len(list_filter(open_bills, lambda b: b.balance_owed IS DISTINCT FROM 0)) = 0
        AND NOT (family_name = '' AND first_given_name = '' AND coalesce(day_phone, evening_phone, email) IS NULL AND NOT active AND deleted
                 AND len(cards) + len(addresses) + len(stat_entries) + len(open_bills) = 0))
SELECT id AS patron, home_ou, deleted AS was_deleted, last_activity FROM a WHERE deleted OR last_activity < TIMESTAMP '2023-01-01'
"""
