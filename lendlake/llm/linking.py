"""Groups of rows linked by a similarity, found through shared buckets without comparing all pairs.

Rows that may be similar share a bucket: a rare token, a block of a hash. In
every bucket one leader is compared with all others first. Members similar to
it are connected already and need no comparison among themselves. In further
turns, one of the members left out leads. Those that no leader connects are
compared with every member of their buckets that lies in another component, so no link is lost.
A bucket of a thousand copies costs a thousand comparisons, not half a million.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.bloom import subquery_filter
from lendlake.operators.components import components
from lendlake.sinks.paths import discard, materialize

#: Leaders of a bucket, one after the other, before its members are compared one by one. More of them save comparisons.
TURNS = 3
#: Size of the filter that picks the rows of shared buckets. It bounds the work, not the result.
FILTER_BITS = 1 << 22


def linked_groups(index: DataFrame, may_link: Callable[[Column, Column], Column], similar: Callable[[DataFrame, DataFrame], DataFrame],
                  infos: DataFrame, centre: str | None = None, most_bits: int = 0) -> DataFrame:
    """Components (node, component) of the rows that `similar` links; nodes without a link are left out.

    `index` has one row (bucket, node) for every bucket of every node. Its other
    columns and those of `infos`, which has one row for every node, make up the
    struct `info` of a row. `may_link` says from the infos of two rows of one bucket whether they are
    worth comparing. `similar` gets the pairs (a, b) to compare, and all nodes
    that share a bucket with another, and returns the pairs that are linked.
    `centre` names a field of info that is small for rows likely to be similar
    to many; they become leaders, which leaves fewer pairs to compare.
    A column `mark` of the index, a whole number or null, is no part of info. Two
    rows alone in a bucket are passed over if their marks differ in more than
    `most_bits` bits: in a large table, most such pairs met by chance.
    """
    worth = F.count("*") > 1
    if "mark" in index.columns:
        apart = F.bit_count(F.min("mark").bitwiseXOR(F.max("mark"))) > most_bits
        worth = worth & ((F.count("*") > 2) | (F.count("mark") < 2) | ~apart)
    shared = index.groupBy("bucket").agg(worth.alias("worth")).where("worth").select("bucket")
    shared, shared_path = materialize(shared, "buckets")
    # rows that are alone in their buckets, mostly nearly all, are not moved
    members = index.drop("mark").where(subquery_filter(shared, FILTER_BITS)(F.col("bucket"))).join(shared, "bucket").join(infos, "node")
    info = F.struct(*[c for c in members.columns if c not in ("bucket", "node")])
    members, members_path = materialize(members.select("bucket", "node", info.alias("info")), "members")
    nodes = members.select("node").distinct()
    rank = F.lit(0) if centre is None else F.col("info")[centre]
    own = members.withColumns({"component": F.col("node"), "main": F.lit(None).cast(members.schema["node"].dataType)})
    known = own.select("node", "component").where(F.lit(False))
    compared, paths, last_path = None, [members_path, shared_path], None

    def linked(pairs: DataFrame) -> DataFrame | None:
        """The links among pairs that were not compared before; None if there are none."""
        nonlocal compared
        new, path = materialize(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        paths.append(path)
        if new.isEmpty():
            return None
        compared = new if compared is None else compared.unionByName(new)
        links, path = materialize(similar(new, nodes).select("a", "b"), "links")
        paths.append(path)
        return None if links.isEmpty() else links

    def joined(links: DataFrame) -> DataFrame:
        return components(links.unionByName(known.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    for turn in range(TURNS):
        leads = own.where(~F.col("component").eqNullSafe(F.col("main"))).groupBy("bucket").agg(
            F.min(F.struct(rank.alias("rank"), "node", "info", "component")).alias("lead"))
        links = linked(own.join(leads, "bucket").where("component != lead.component").where(may_link(F.col("info"), F.col("lead.info")))
                       .groupBy("node").agg(F.min(F.struct("lead.rank", "lead.node")).alias("lead"))
                       .select(F.least("node", "lead.node").alias("a"), F.greatest("node", "lead.node").alias("b")).distinct())
        if links is not None:
            known = joined(links)
        elif turn:
            break  # the same members would lead again
        own = own.drop("component", "main").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
        main = own.groupBy("bucket").agg(F.min("component").alias("main"), F.max("component").alias("last")).where("main < last")
        own, own_path = materialize(own.join(main.drop("last"), "bucket"), "members")
        if last_path:
            discard(index.sparkSession, last_path)
        last_path = own_path
    apart = own.where("component != main").select("bucket", *[F.col(c).alias(f"{c}_a") for c in ("node", "info", "component")])
    links = linked(apart.join(own, "bucket")
                   .where((F.col("component_a") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("node_a") < F.col("node"))))
                   .where(may_link(F.col("info_a"), F.col("info")))
                   .select(F.least("node_a", "node").alias("a"), F.greatest("node_a", "node").alias("b")).distinct())
    groups = known if links is None else joined(links)
    discard(index.sparkSession, *paths, last_path)
    return groups
