"""Hold-to-bib resolution and the hold/copy ratio used for purchase decisions.

A hold's `target` means a bib, a call number, a copy, a part or a work group
depending on its type. Instead of one join per type, every way to resolve a
hold is put in one lookup of (kind, key, biblio_id), unique per (kind, key),
and the holds meet it in a single equi-join. Holds that only feed counts are
first reduced to (kind, key, ...) counts, so popular titles do not become hot
join keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.sources.tables import LibraryTables


ALL_KINDS = ("T", "V", "C", "P", "MM")


def target_lookup(t: LibraryTables, copies: DataFrame, kinds=ALL_KINDS) -> DataFrame:
    """(kind, key, biblio_id) for every way a hold can name a bib, given the usable copies.

    T: a bib with a usable copy on one of its call numbers. V: a call number
    with a usable copy, to its record. C: a usable copy, to its call number's
    record. P: a part, to the lowest record among usable copies holding it.
    MM: a work group, to its lowest-id bib (in scope or not). `kinds` limits
    the lookup to the kinds a caller's holds can use.
    """
    cn = t.call_numbers.select(F.col("id").alias("call_number"), "record")
    cc = copies.select(F.col("id").alias("copy_id"), "call_number", "parts").join(cn, "call_number", "inner")
    by_bib = cc.select(F.lit("T").alias("kind"), F.col("record").alias("key"),
                       F.col("record").alias("biblio_id")).distinct()
    by_volume = cc.select(F.lit("V").alias("kind"), F.col("call_number").alias("key"),
                          F.col("record").alias("biblio_id")).distinct()
    by_copy = cc.select(F.lit("C").alias("kind"), F.col("copy_id").alias("key"),
                        F.col("record").alias("biblio_id"))
    by_part = (cc.select(F.explode("parts").alias("key"), "record").groupBy("key")
               .agg(F.min("record").alias("biblio_id")).select(F.lit("P").alias("kind"), "key", "biblio_id"))
    by_group = (t.bib_records.where(F.col("metarecord").isNotNull()).groupBy(F.col("metarecord").alias("key"))
                .agg(F.min("id").alias("biblio_id")).select(F.lit("MM").alias("kind"), "key", "biblio_id"))
    parts = {"T": by_bib, "V": by_volume, "C": by_copy, "P": by_part, "MM": by_group}
    chosen = [parts[k] for k in kinds]
    out = chosen[0]
    for part in chosen[1:]:
        out = out.unionByName(part)
    return out


def hold_kind() -> Column:
    """Lookup kind of a hold; NULL for issuance holds and unknown types."""
    ht = F.col("hold_type")
    return (F.when(ht == "T", "T").when(ht == "V", "V").when(ht.isin("C", "F", "R"), "C")
            .when(ht == "P", "P")
            .when((ht == "M") & F.col("current_copy").isNotNull(), "C")
            .when(ht == "M", "MM"))


def hold_key() -> Column:
    """Lookup key of a hold: its target, or its current copy for work-group holds that have one."""
    return F.when((F.col("hold_type") == "M") & F.col("current_copy").isNotNull(),
                  F.col("current_copy")).otherwise(F.col("target"))


def on_known_groups(t: LibraryTables, holds: DataFrame) -> DataFrame:
    """`holds` without work-group holds whose group no bib belongs to, even if a copy is assigned to them."""
    groups = t.bib_records.select(F.col("metarecord").alias("target")).distinct()
    for_group = F.col("hold_type").eqNullSafe("M")
    known = holds.where(for_group).join(groups, "target", "left_semi").select(holds.columns)
    return holds.where(~for_group).unionByName(known)


def resolve(t: LibraryTables, holds: DataFrame, copies: DataFrame) -> DataFrame:
    """`holds` with `biblio_id` added; unresolved holds dropped. Keeps all hold columns."""
    keyed = on_known_groups(t, holds).withColumn("kind", hold_kind()).withColumn("key", hold_key()).where(F.col("kind").isNotNull())
    return keyed.join(target_lookup(t, copies), ["kind", "key"], "inner").drop("kind", "key")


def resolve_hold_targets(t: LibraryTables, holds: DataFrame, copies: DataFrame) -> DataFrame:
    """One row per resolvable hold: (hold_id, hold_type, biblio_id, pickup_lib)."""
    return resolve(t, holds.select("id", "hold_type", "target", "current_copy", "pickup_lib"), copies).select(
        F.col("id").alias("hold_id"), "hold_type", "biblio_id", "pickup_lib")


def holdable_copy_counts(t: LibraryTables) -> DataFrame:
    """(id, copy_count): undeleted, fully holdable copies on undeleted call numbers, per bib."""
    c = t.copies.where(~F.col("deleted") & F.col("holdable").eqNullSafe(True)
                       & F.col("location_holdable").eqNullSafe(True) & F.col("status_holdable").eqNullSafe(True))
    cn = t.call_numbers.where(~F.col("deleted")).select(F.col("id").alias("call_number"), "record")
    return c.select("call_number").join(cn, "call_number", "inner").groupBy(F.col("record").alias("id")).agg(
        F.count(F.lit(1)).alias("copy_count"))


def hold_copy_ratio(t: LibraryTables) -> DataFrame:
    """Per bib with waiting holds: (id, hold_count, copy_count, hold_copy_ratio).

    Waiting holds are neither cancelled nor fulfilled (frozen ones count);
    they resolve against every copy of any library, deleted or not. With no
    holdable copy the divisor is 0.1. The ratio is a double rounded to 6
    places.
    """
    waiting = t.holds.where(F.col("cancel_time").isNull() & F.col("fulfillment_time").isNull())
    keyed = (on_known_groups(t, waiting.select("hold_type", "target", "current_copy"))
             .withColumn("kind", hold_kind()).withColumn("key", hold_key()).where(F.col("kind").isNotNull())
             .groupBy("kind", "key").agg(F.count(F.lit(1)).alias("n")))
    copies = t.copies.select("id", "call_number", "parts")
    per_bib = (keyed.join(target_lookup(t, copies), ["kind", "key"], "inner")
               .groupBy(F.col("biblio_id").alias("id")).agg(F.sum("n").cast("bigint").alias("hold_count")))
    out = per_bib.join(holdable_copy_counts(t), "id", "left").withColumn(
        "copy_count", F.coalesce(F.col("copy_count"), F.lit(0)).cast("bigint"))
    divisor = F.when(F.col("copy_count") > 0, F.col("copy_count").cast("double")).otherwise(F.lit(0.1))
    return out.select("id", "hold_count", "copy_count",
                      F.round(F.col("hold_count").cast("double") / divisor, 6).alias("hold_copy_ratio"))
