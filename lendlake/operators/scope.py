"""The consortium tree: scoping by library shortname, unit names, workstations.

The org tree is the one dimension joined by an explicit broadcast hint: its
size is the number of library units in the consortium (tens to a few
thousand rows), not a function of activity volume, so it is bounded no matter
how large loans, copies or logs grow.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import LibraryTables

DEFAULT_ORG = "NVL"


def _names(roots) -> list[str]:
    if roots is None:
        return [DEFAULT_ORG]
    if isinstance(roots, str):
        return [r.strip() for r in roots.split(",") if r.strip()]
    return [str(r) for r in roots]


def org_units(t: LibraryTables) -> DataFrame:
    """The org tree, hinted for broadcast (bounded dimension)."""
    return F.broadcast(t.org_units)


UNIT_FIELDS = ["id", "parent_ou", "shortname", "name", "can_have_vols"]


def _walk(parent: Column, start: Column, steps: Column) -> Column:
    """The array of `start` and every unit above it, following the parent map for up to `steps` steps."""
    chain = F.aggregate(
        F.sequence(F.lit(1), steps), F.array(start),
        lambda acc, _: F.when(F.element_at(acc, -1).isNull(), acc).otherwise(
            F.concat(acc, F.array(F.try_element_at(parent, F.element_at(acc, -1))))))
    return F.array_distinct(F.filter(chain, lambda x: x.isNotNull()))


def _tree(t: LibraryTables) -> DataFrame:
    """The whole org tree folded into one row: `units` (structs) and the `parent` map.

    Its size is the number of library units in the consortium, so one row
    holds it comfortably; every scoping question is then answered inside that
    row, in one small aggregation with no joins.
    """
    tree = t.org_units.agg(F.collect_list(F.struct(*UNIT_FIELDS)).alias("units"))
    return tree.select("units", F.map_from_entries(F.transform(
        "units", lambda u: F.struct(u["id"], u["parent_ou"]))).alias("parent"))


def unit_ancestors(t: LibraryTables) -> DataFrame:
    """(id, ancestors): each unit with the array of itself and every unit above it.

    Each unit follows parent pointers for as many steps as there are units,
    so any depth is exact and a cycle cannot loop forever.
    """
    walked = _tree(t).select("parent", F.explode("units").alias("u"))
    return walked.select(F.col("u.id").alias("id"),
                         _walk(F.col("parent"), F.col("u.id"), F.size("parent")).alias("ancestors"))


def _root_test(match: str, names: list[str]):
    if match == "exact":
        return lambda u: u["shortname"].isin(names)
    if match == "insensitive":
        lowered = [n.lower() for n in names]
        return lambda u: F.lower(u["shortname"]).isin(lowered)
    raise ValueError(f"match must be 'insensitive' or 'exact', not {match!r}")


def scoped_units(
    t: LibraryTables,
    roots: str | Iterable[str] | None = None,
    match: str = "insensitive",
    holding_only: bool = False,
) -> DataFrame:
    """(id, shortname, name) of the units named by `roots` and everything below them."""
    names = _names(roots)
    test = _root_test(match, names)
    tree = _tree(t).select(
        "parent", F.transform(F.filter("units", test), lambda u: u["id"]).alias("roots"),
        F.explode("units").alias("u"))
    out = tree.where(F.arrays_overlap(_walk(F.col("parent"), F.col("u.id"), F.size("parent")), F.col("roots")))
    if holding_only:
        out = out.where(F.col("u.can_have_vols").eqNullSafe(True))
    return out.select(F.col("u.id").alias("id"), F.col("u.shortname").alias("shortname"),
                      F.col("u.name").alias("name"))


def org_scope(
    t: LibraryTables,
    roots: str | Iterable[str] | None = None,
    match: str = "insensitive",
    holding_only: bool = False,
) -> DataFrame:
    """Units named by `roots` (shortnames) and all their descendants: (id, shortname).

    `match="insensitive"` compares shortnames ignoring case (the snapshot and
    collection feeds); `match="exact"` compares them exactly (the lending
    feed). `holding_only` keeps units whose type can hold volumes. Unknown
    names add nothing and an empty list gives no rows.
    """
    return F.broadcast(scoped_units(t, roots, match, holding_only).select("id", "shortname"))


def library_units(t: LibraryTables, libraries=None) -> DataFrame:
    """(id, shortname, name) of the known units a library parameter covers.

    `None` means the default tree (NVL and below, any case); a string or list
    of strings names roots to expand; a list of numbers is taken as unit ids.
    """
    if isinstance(libraries, (list, tuple)) and libraries and all(isinstance(x, int) for x in libraries):
        return t.org_units.where(F.col("id").isin([int(x) for x in libraries])).select("id", "shortname", "name")
    return scoped_units(t, libraries)


def scope_ids(t: LibraryTables, libraries=None) -> DataFrame:
    """One-column frame `id` for a library parameter.

    `None` means the default tree (descendants of NVL, any case); a string or
    list of strings names roots to expand; a list of numbers is taken as unit
    ids as given.
    """
    if libraries is None or isinstance(libraries, str) or (
        isinstance(libraries, (list, tuple)) and libraries and all(isinstance(x, str) for x in libraries)
    ):
        return org_scope(t, libraries).select("id")
    ids = [int(x) for x in libraries]
    return F.broadcast(t.org_units.select("id").where(F.col("id").isin(ids)).unionByName(
        t.spark.createDataFrame([(i,) for i in ids], "id bigint")).distinct())


def in_scope(df: DataFrame, col: str | Column, t: LibraryTables, libraries=None) -> DataFrame:
    """Rows of `df` whose `col` is one of the units of a library parameter."""
    if isinstance(libraries, (list, tuple)) and all(isinstance(x, int) for x in libraries):
        c = F.col(col) if isinstance(col, str) else col
        return df.where(c.isin([int(x) for x in libraries]))
    ids = scope_ids(t, libraries)
    c = df[col] if isinstance(col, str) else col
    return df.join(F.broadcast(ids.withColumnRenamed("id", "_scope_id")), c == F.col("_scope_id"), "left_semi")


def unit_names(t: LibraryTables, id_col: str, name_col: str = "library", field: str = "name") -> DataFrame:
    """(id_col, name_col): the unit's `name` (or `shortname`) for joining onto facts."""
    return org_units(t).select(F.col("id").alias(id_col), F.col(field).alias(name_col))


def workstations(t: LibraryTables) -> DataFrame:
    """Every registered workstation: (workstation, workstation_name, ws_lib)."""
    ws = t.org_units.select(F.col("id").alias("ws_lib"), F.explode("workstations").alias("w"))
    return F.broadcast(ws.select(
        F.col("w.id").alias("workstation"), F.col("w.name").alias("workstation_name"), "ws_lib"))
