"""The tree of shared beginnings of conversations, and what encoding each beginning only once would save.

The tree is built by van Emde Boas recursion. Conversations are cut at half of
the greatest depth, and equal first halves get one name. This leaves two
problems of half the depth, the upper tree and the forest below it, where the
name of the first half takes the place of the root. Both are solved in the same
pass, so that all parts of one height are cut at once, until every depth has a
name. The totals of subtrees go the other way. Trees of one level are whole
first; then each one's total is grafted onto the nodes above it, up to the root
of the tree of twice the height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.ordered import ordered_digests
from lendlake.sinks.paths import discard, materialize

_WORDS = r"[^\x20\x09-\x0D]+"


def _hash(*columns: Column) -> Column:
    """128 bits."""
    return F.unhex(F.md5(F.concat_ws(" ", *columns)))


def number_turns(turns: DataFrame, content: Column) -> DataFrame:
    """conv_id, depth (from 1), content (a hash) and n_words of every turn, in the order of `turn`, nulls first.

    Turns with the same number are ordered by role, then by the hash of their content.
    """
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", content.alias("content"),
        F.coalesce(F.regexp_count("text", F.lit(_WORDS)), F.lit(0)).cast("long").alias("n_words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "content")
    return slim.select("conv_id", F.row_number().over(order).cast("long").alias("depth"), "content", "n_words")


def name_prefixes(turns: DataFrame, height: int) -> DataFrame:
    """Add `name`, that of the prefix which ends at a turn, and `parent`, that of the prefix before it.

    `height` is a power of two above every depth. All parts belong to one
    conversation, so its turns are exchanged once.
    """
    state = turns.repartition("conv_id").withColumns({"parent": F.unhex(F.lit("")), "name": F.lit(None).cast("binary")})
    while height > 1:
        half, place = height // 2, F.expr(f"(depth - 1) % {height}")
        part = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {height}"))
        # a digest of the first half that needs no order, since each turn is hashed with its depth
        digest = [F.bit_xor(F.when(place < half, F.xxhash64("depth", "content", F.lit(seed)))).over(part) for seed in (1, 2)]
        state = state.withColumn("cut", _hash(F.hex("parent"), *[d.cast("string") for d in digest])).select(
            *turns.columns, F.when(place == half - 1, F.col("cut")).otherwise(F.col("name")).alias("name"),
            F.when(place >= half, F.col("cut")).otherwise(F.col("parent")).alias("parent"))
        height = half
    return state


def graft_totals(nodes: DataFrame, prefixes: DataFrame, height: int, totals: list[str]) -> tuple[DataFrame, str]:
    """`nodes` with each of `totals` summed over the subtree of the node. Also returns the folder of this table.

    A node is known by its name, its smallest member conv_id and its depth.
    `prefixes` (conv_id, depth, name) says which nodes lie above it.
    """
    spark, step, path = nodes.sparkSession, 1, None
    while step < height:
        part = F.expr(f"depth div {2 * step}")
        roots = nodes.where(F.expr(f"depth % {2 * step}") == step).select("conv_id", part.alias("part"), *totals)
        above = prefixes.where(F.expr(f"depth % {2 * step}") < step).select("conv_id", part.alias("part"), "name")
        grafts = above.join(roots, ["conv_id", "part"]).groupBy("name").agg(*[F.sum(t).alias(f"more_{t}") for t in totals])
        sums = {t: F.col(t) + F.coalesce(f"more_{t}", F.lit(0)) for t in totals}
        nodes, new = materialize(nodes.join(grafts, "name", "left").withColumns(sums).select(nodes.columns), "trie-totals")
        if path:
            discard(spark, path)
        path, step = new, 2 * step
    return nodes, path


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of a conversation, the empty one included.

    `turns` has conv_id, turn, role and text; null roles and texts count as
    empty, rows without conv_id are left out, as are other columns.
    `conversations` (conv_id) names those that may have no turns; they belong to
    the root alone. Repeated rows are turns of their own. Without any
    conversation there are no rows.

    A node's members are the conversations that begin with it. Columns: conv_id
    (smallest member), depth (turns), parent_conv_id (null at the root), n_convs
    (members), n_children, n_leaves (beginnings without children below it,
    itself included), saved_tokens (words of all turns below it, its own last
    one included, that need not be encoded again for further members), and
    ends_sha256 (of the ids of members that end here, ascending, joined by commas).
    """
    turns = turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    slim, slim_path = materialize(number_turns(turns, F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))), "trie-turns")
    height = 1 << (slim.agg(F.max("depth")).first()[0] or 0).bit_length()
    members = slim.select("conv_id") if conversations is None else slim.select("conv_id").unionByName(conversations.select("conv_id").dropna())
    root = F.unhex(F.lit(""))
    tops = members.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("n_words"),
                                     root.alias("name"), F.lit(None).cast("binary").alias("parent"))
    prefixes, prefixes_path = materialize(name_prefixes(slim, height).drop("content").unionByName(tops), "trie-prefixes")
    nodes = prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                         F.min("parent").alias("parent"), F.min("n_words").alias("n_words"))
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").select(
        "name", "parent", "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    nodes, nodes_path = materialize(nodes, "trie-nodes")
    # only smallest members lead up from a node; copies of a conversation are none
    leading, leading_path = materialize(prefixes.join(nodes.select("conv_id").distinct(), "conv_id", "left_semi"), "trie-paths")
    totals, totals_path = graft_totals(nodes, leading, height, ["n_leaves", "saved_tokens"])
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct("depth", "name")).alias("last")).select(
        F.col("last.name").alias("name"), "conv_id", F.col("conv_id").cast("string").alias("id"))
    ends = ordered_digests(last, "name", "conv_id", "id", ",")
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = totals.join(ends, "name", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    trie, _ = materialize(trie, "trie")
    discard(turns.sparkSession, slim_path, prefixes_path, nodes_path, leading_path, *[p for p in [totals_path] if p])
    return trie
