"""The shared table operators as jobs of their own: scope, eligible copies, loans, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.functions.dates import DEFAULT_RUN_DATE
from lendlake.operators import holdings, scope
from lendlake.plans.reports.common import NVL_TREE_SQL
from lendlake.sources.tables import read_tables


def org_scope(spark: SparkSession, location: str, roots=("NVL",), match: str = "insensitive",
              holding_only: bool = False) -> DataFrame:
    """Units named by `roots` and every unit below them: (id, shortname)."""
    return scope.org_scope(read_tables(spark, location), list(roots) if not isinstance(roots, str) else roots,
                           match, holding_only)


ORG_SCOPE_SQL = f"SELECT id, shortname FROM org_units WHERE id IN {NVL_TREE_SQL}"


def eligible_copies(spark: SparkSession, location: str, org="NVL", exclude_mods=None, as_of=DEFAULT_RUN_DATE,
                    keep_deleted: bool = False) -> DataFrame:
    """Copies a library feed may report (circulating, in scope, allowed modifier, created before the run date)."""
    t = read_tables(spark, location)
    return holdings.eligible_copies_frame(t, scope=scope.org_scope(t, org), exclude_mods=exclude_mods,
                                          created_before=as_of, keep_deleted=keep_deleted)


# Eligible copies for the default tree, no exclusions and the default run date.
ELIGIBLE_COPIES_SQL = f"""
SELECT id AS copy_id, barcode, call_number, circ_lib, circ_modifier, create_date, deleted FROM copies
WHERE circulate AND location_circulate AND circ_lib IN {NVL_TREE_SQL}
  AND create_date < TIMESTAMP '2024-06-15 00:00:00' AND NOT deleted
  AND circ_modifier IS NOT NULL AND circ_modifier NOT IN ('')
"""


def all_loans(spark: SparkSession, location: str) -> DataFrame:
    """Every loan, live and archived, each id once."""
    return holdings.all_loans(read_tables(spark, location)).select(
        "id", "target_copy", "usr", "circ_lib", "checkin_lib", "workstation", "parent_circ", "xact_start",
        "xact_finish", "due_date", "checkin_time", "phone_renewal", "desk_renewal", "opac_renewal", "aged")


ALL_LOANS_SQL = """
SELECT DISTINCT id, target_copy, usr, circ_lib, checkin_lib, workstation, parent_circ, xact_start, xact_finish,
       due_date, checkin_time, phone_renewal, desk_renewal, opac_renewal, aged FROM loans
"""


def call_number_labels(spark: SparkSession, location: str) -> DataFrame:
    """Printable shelf labels per call number in the snapshot and collection styles."""
    return holdings.call_number_labels(read_tables(spark, location))


CALL_NUMBER_LABELS_SQL = """
SELECT id AS call_number,
       CASE WHEN label IS NOT NULL THEN trim(coalesce(prefix_label, '') || ' ' || label || ' ' || coalesce(suffix_label, ''))
       END AS label_snapshot,
       CASE WHEN label IS NOT NULL THEN trim(trim(coalesce(prefix_label, '')) || ' ' || trim(label) || ' '
                                             || trim(coalesce(suffix_label, ''))) END AS label_collection
FROM call_numbers
"""
