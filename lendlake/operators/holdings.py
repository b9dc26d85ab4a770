"""Shared table operators over copies, call numbers and loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.dates import ts_lit
from lendlake.operators.scope import org_scope
from lendlake.sources.tables import LibraryTables


def all_loans(t: LibraryTables) -> DataFrame:
    """Every loan, live and archived, each id once.

    Re-sent rows repeat an id with identical values, so keeping one row per
    id is exact. The de-duplication is one shuffle on `id` with map-side
    partial aggregation, so repeated rows collapse before they move.
    """
    return t.loans.dropDuplicates(["id"])


def live_loans(t: LibraryTables, where: Column | None = None, columns: list[str] | None = None,
               among: DataFrame | None = None) -> DataFrame:
    """Live loans (not archived), each id once, filtered and narrowed first.

    The filter and projection sit below the de-duplication so that they reach
    the Parquet scan; since repeated rows are identical, filtering before or
    after removing them gives the same rows. `among` restricts the loans to
    those that match a row of it in all its columns, also before they move.
    """
    df = t.loans.where(~F.col("aged"))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"]
        df = df.select(*keep)
    if among is not None:
        df = df.join(among, among.columns, "left_semi")
    return df.dropDuplicates(["id"])


def loans_any(t: LibraryTables, where: Column | None = None, columns: list[str] | None = None,
               among: DataFrame | None = None) -> DataFrame:
    """Live and archived loans, each id once, filtered, narrowed and restricted first as in `live_loans`."""
    df = t.loans
    if where is not None:
        df = df.where(where)
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"]
        df = df.select(*keep)
    if among is not None:
        df = df.join(among, among.columns, "left_semi")
    return df.dropDuplicates(["id"])


def eligible_copies(
    t: LibraryTables,
    scope: DataFrame | None = None,
    exclude_mods=None,
    created_before="2024-06-15",
    keep_deleted: bool = False,
) -> DataFrame:
    """Copies a library feed may report.

    Circulating copy in a circulating location, `circ_lib` in `scope`
    (default: NVL and below, any case), created strictly before
    `created_before` at midnight (no test when it is None), undeleted unless
    `keep_deleted`, and a modifier that is not NULL and not excluded. With no
    exclusions the list counts as the single empty string, so empty modifiers
    are dropped too; with exclusions they are kept.
    """
    if scope is None:
        scope = org_scope(t)
    excluded = list(exclude_mods) if exclude_mods else [""]
    c = t.copies
    cond = (
        F.col("circulate").eqNullSafe(True)
        & F.col("location_circulate").eqNullSafe(True)
        & F.col("circ_modifier").isNotNull()
        & ~F.col("circ_modifier").isin(excluded)
    )
    if created_before is not None:
        cond = cond & (F.col("create_date") < ts_lit(created_before))
    if not keep_deleted:
        cond = cond & ~F.col("deleted")
    c = c.where(cond)
    return c.join(F.broadcast(scope.select(F.col("id").alias("circ_lib"))), "circ_lib", "left_semi")


def eligible_copies_frame(t: LibraryTables, **kw) -> DataFrame:
    """`eligible_copies` with the columns of the published copy list."""
    return eligible_copies(t, **kw).select(
        F.col("id").alias("copy_id"), "barcode", "call_number", "circ_lib", "circ_modifier",
        "create_date", "deleted")


def _stripped(text: Column) -> Column:
    """`text` without white space at its ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def call_number_labels(t: LibraryTables) -> DataFrame:
    """Printable shelf labels per call number in the two feed styles.

    `label_snapshot`: prefix, label and suffix joined by single spaces, then
    trimmed at the ends only. `label_collection`: each part trimmed, joined,
    then the whole trimmed. A NULL prefix or suffix is empty; a NULL label
    gives NULL.
    """
    cn = t.call_numbers
    pre = F.coalesce(F.col("prefix_label"), F.lit(""))
    suf = F.coalesce(F.col("suffix_label"), F.lit(""))
    lab = F.col("label")
    snap = F.when(lab.isNotNull(), _stripped(F.concat_ws(" ", pre, lab, suf)))
    coll = F.when(lab.isNotNull(), _stripped(F.concat_ws(" ", _stripped(pre), _stripped(lab), _stripped(suf))))
    return cn.select(F.col("id").alias("call_number"), snap.alias("label_snapshot"),
                     coll.alias("label_collection"))
