"""Helpers shared by the report jobs, and the SQL text they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.scope import library_units
from lendlake.sources.tables import LibraryTables

DEFAULT_LABELS = ("600", "700")
DEFAULT_LOCATIONS = (1, 2, 9)
DEFAULT_MODIFIERS = ("BOOK", "DVD")

# The default library parameter in SQL: NVL and every unit below it, any case.
NVL_TREE_SQL = """(WITH RECURSIVE walk(id) AS (
    SELECT id FROM org_units WHERE lower(shortname) = 'nvl'
    UNION SELECT u.id FROM org_units u JOIN walk w ON u.parent_ou = w.id)
  SELECT id FROM walk)"""

# Live loans, each id once.
LIVE_LOANS_SQL = "(SELECT DISTINCT * FROM loans WHERE NOT aged)"

# Registered workstations with the unit that lists them.
WORKSTATIONS_SQL = """(SELECT w.ws.id AS workstation, w.ws.name AS workstation_name, w.ws_lib
  FROM (SELECT id AS ws_lib, unnest(workstations) AS ws FROM org_units) w)"""


def known_unit(df: DataFrame, col: str, t: LibraryTables, libraries=None,
               name_col: str = "library", field: str = "name") -> DataFrame:
    """Keep rows whose unit `col` is a known org unit in `libraries`; add its name (one broadcast join)."""
    units = library_units(t, libraries).select(F.col("id").alias(col), F.col(field).alias(name_col))
    return df.join(F.broadcast(units), col, "inner")


def count_by(df: DataFrame, keys: list[str], name: str, weight: str | None = None) -> DataFrame:
    """Grouped row count, or grouped sum of a pre-aggregated count column."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*keys).agg(agg.cast("bigint").alias(name))
