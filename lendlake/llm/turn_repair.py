"""Repair of damaged conversations by the cheapest edits, and the audit of these edits.

A sound conversation has at most one system turn, then user and assistant turns
that alternate, from a user's first to an assistant's last. Edits make it so:

    K keep a turn               0
    R give it another role      3  user or assistant
    D delete it                 4  a must for blank and duplicate turns
    I insert an empty turn      3  user or assistant

Truncated turns that stay cost 3 more. Of all cheapest lists of edits, the one
whose letters come first in the alphabet is made.

The places between turns, each with the role that came before it, are the nodes
of a graph, and edits its arcs. Dynamic programming gives every node its cost up
to the end, and so the arcs that lie on cheapest ways. The least of them is a
node's pointer. Doubling the pointers ranks all nodes by their next 1, 2, 4...
edits. Conversations of one rank share their audit, and one of them follows its
doubled pointers to spell it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.ordered import stream_digests
from lendlake.sinks.paths import materialize

SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
#: Letters of edits in their order; 0 ends an audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
NEVER = 1 << 28

#: States: nothing yet, after a system, user or assistant turn. AFTER[state, role] is the next one, or 4 where the role may not follow.
AFTER = np.array([[1, 2, 4, 4], [4, 2, 4, 4], [4, 4, 3, 4], [4, 2, 4, 4]])
#: The state after the one user or assistant turn that may follow.
FILLED = np.array([2, 2, 3, 2])
COMPLETE = np.array([0, NEVER, NEVER, 0])
#: Turns that are worked on together. Longer conversations are cut into parts of this length.
PART = 4096


def _with_inserts(cost: np.ndarray) -> np.ndarray:
    """Costs of the four states (in the last axis) if turns may be inserted first."""
    cost = np.minimum(cost, INSERT + cost[..., FILLED])
    return np.minimum(cost, INSERT + cost[..., FILLED])


class Parts:
    """Runs of turns, one after the other in `roles` and `faults`; `lengths` has the turns of each run.

    Boundaries number the places before, between and after the turns of all runs.
    """

    def __init__(self, roles: np.ndarray, faults: np.ndarray, lengths: np.ndarray):
        self.lengths = lengths
        self.first = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.last = self.first[1:] - 1
        turns = np.ones(self.first[-1], bool)
        turns[self.last] = False
        self.turns = turns
        truncated = np.where(faults == TRUNCATED, KEEP_TRUNCATED, 0)
        must_go = (faults == BLANK) | (faults == DUPLICATE)
        self.keep, self.rerole, self.role = (np.zeros(len(turns), np.int64) for _ in range(3))
        self.keep[turns] = np.where(must_go, NEVER, truncated)
        self.rerole[turns] = np.where(must_go, NEVER, truncated + REROLE)
        self.role[turns] = roles

    def before(self, at: np.ndarray, after: np.ndarray) -> list[np.ndarray]:
        """Costs of deleting, keeping and reroling the turns after the boundaries `at`, given the costs after these turns."""
        shape = (len(at), *[1] * (after.ndim - 1))
        reachable = np.concatenate([after, np.full((*after.shape[:-1], 1), NEVER)], -1)
        next_state = AFTER.T[self.role[at]].reshape(len(at), *[1] * (after.ndim - 2), 4)
        kept = np.take_along_axis(reachable, np.broadcast_to(next_state, after.shape), -1)
        return [DELETE + after, self.keep[at].reshape(shape) + kept, self.rerole[at].reshape(shape) + after[..., FILLED]]

    def costs(self, end: np.ndarray) -> np.ndarray:
        """Cheapest cost from every boundary and state, given those at the end of each run."""
        cost = np.empty((len(self.turns), *end.shape[1:]), np.int64)
        cost[self.last] = end
        order = np.argsort(-self.lengths, kind="stable")
        longest_first = self.lengths[order]
        for back in range(1, longest_first[0] + 1 if len(order) else 0):
            at = self.last[order[:np.searchsorted(-longest_first, -back, "right")]] - back
            cost[at] = np.minimum(_with_inserts(np.minimum.reduce(self.before(at, cost[at + 1]))), NEVER)
        return cost

    def pointers(self, cost: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every node (4 * boundary + state) its least edit on a cheapest way, and the node that this leads to.

        Turns may be inserted at the end of the runs marked `final`. Nodes where a run ends have edit 0 and lead to themselves.
        """
        at, state = np.arange(len(self.turns)), np.arange(4)
        after = cost[np.minimum(at + 1, len(at) - 1)]
        delete, keep, rerole = self.before(at, after)
        inside, inserts = self.turns[:, None], self.turns.copy()
        inserts[self.last[final]] = True
        # a node's arcs differ in their letters, so the least letter decides
        letters = [(1, inside & (delete == cost), 4 * (at[:, None] + 1) + state),
                   (2, inserts[:, None] & (INSERT + cost[:, FILLED] == cost), 4 * at[:, None] + FILLED),
                   (3, inside & (keep == cost), 4 * (at[:, None] + 1) + AFTER.T[self.role] % 4),
                   (4, inside & (rerole == cost), 4 * (at[:, None] + 1) + FILLED)]
        edit, leads = np.zeros(cost.shape, np.int64), 4 * at[:, None] + state
        for letter, cheapest, target in reversed(letters):
            edit, leads = np.where(cheapest & (cost < NEVER), letter, edit), np.where(cheapest & (cost < NEVER), target, leads)
        return edit.ravel(), leads.ravel()


def spell(edit: np.ndarray, leads: np.ndarray, starts: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The audit from each node of `starts` on, and the node where it ends."""
    ranks, jumps = edit, [leads]
    while edit[jumps[-1][starts]].any():
        pairs = ranks * (ranks.max() + 1) + ranks[jumps[-1]]
        ranks = np.unique(pairs, return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    _, one, group = np.unique(ranks[starts], return_index=True, return_inverse=True)
    audits, left = [b""] * len(one), np.arange(len(one))
    path = starts[one][:, None]
    for jump in jumps:
        done = edit[jump[path[:, 0]]] == 0
        for n, letters in zip(left[done], LETTERS[edit[path[done]]]):
            audits[n] = letters.tobytes().rstrip(b"\0")
        left, path = left[~done], path[~done]
        path = np.concatenate([path, jump[path]], 1)
    return [audits[g] for g in group], jumps[-1][starts]


def cheapest_edits(roles: np.ndarray, faults: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Cost and audit of each conversation; `lengths` has their numbers of turns."""
    end = np.broadcast_to(_with_inserts(COMPLETE), (len(lengths), 4))
    if len(lengths) > 1 or not len(lengths) or lengths[0] <= PART:
        parts = Parts(roles, faults, lengths)
        cost = parts.costs(end)
        starts = parts.first[:-1]
        return cost[starts, 0], spell(*parts.pointers(cost, np.arange(len(lengths))), 4 * starts)[0]
    # one long conversation: the costs of its parts for every state at their end, then backwards from part to part
    cuts = range(0, len(roles), PART)
    ends = [end]
    for at in reversed(cuts):
        part = Parts(roles[at:at + PART], faults[at:at + PART], np.array([len(roles[at:at + PART])]))
        ends.append(part.costs(ends[-1])[:1])
    total, state, audit = ends.pop()[0, 0], 0, []
    for at in cuts:
        part = Parts(roles[at:at + PART], faults[at:at + PART], np.array([len(roles[at:at + PART])]))
        final = np.arange(1 if at == cuts[-1] else 0)
        spelled, node = spell(*part.pointers(part.costs(ends.pop()), final), np.array([state]))
        audit += spelled
        state = int(node[0]) % 4
    return np.array([total]), [b"".join(audit)]


#: Turns, or more if a single conversation has them, whose edits are searched at once.
_TOGETHER = 50_000
_AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _in_order(content: Column | str = "content") -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col(content) if isinstance(content, str) else content]


def _audits(turns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each conversation of these turns: conv_id, turn, whether it has a number, role and fault."""
    ids, numbers, numbered, roles, faults = turns
    starts = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    lengths = np.diff(starts, append=len(ids))
    inner = np.ones(len(ids), bool)
    inner[starts] = False
    previous = np.roll(roles, 1)
    legal = ((previous == SYSTEM) & (roles == USER)) | ((previous == USER) & (roles == ASSISTANT)) | ((previous == ASSISTANT) & (roles == USER))
    new_number = numbered & ~(inner & np.roll(numbered, 1) & (np.roll(numbers, 1) == numbers))
    # numbers ascend after the turns without one
    first = numbers[np.minimum(starts + np.add.reduceat(~numbered, starts, dtype=np.int64), len(ids) - 1)]
    last = starts + lengths - 1
    gaps = np.where(numbered[last], numbers[last] - first + 1 - np.add.reduceat(new_number, starts, dtype=np.int64), 0)
    counts = [np.add.reduceat(faults == fault, starts, dtype=np.int64) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    cost, audits = cheapest_edits(roles, faults, lengths)
    illegal = np.add.reduceat(inner & ~legal, starts, dtype=np.int64)
    columns = [ids[starts], gaps, *counts, illegal, cost]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array([a.decode() for a in audits], pa.string())],
                                      names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []
    count = 0

    def joined() -> list[np.ndarray]:
        return [np.concatenate(column) for column in zip(*held)]

    for batch in batches:
        if not len(batch):
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        held.append(columns)
        count += len(batch)
        if count > _TOGETHER and columns[0][-1] != held[0][0][0]:  # the last conversation may go on
            turns = joined()
            cut = int(np.searchsorted(turns[0], turns[0][-1]))
            yield _audits([column[:cut] for column in turns])
            held, count = [[column[cut:] for column in turns]], len(turns[0]) - cut
    if held:
        yield _audits(joined())


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation that has turns, and the cheapest edits that mend it.

    `turns` has conv_id, turn, role and text; null roles and texts count as
    empty, rows without conv_id are left out. Turns are taken in the order of
    their numbers, those without one first, then by role and a hash of their
    content. Columns: conv_id; gaps (missing numbers between the first and the
    last); blank, duplicate (role and text came before) and truncated (no full
    stop, exclamation or question mark at the end) turns, each counted for its
    first fault; illegal (neighbours in a wrong order of roles); cost; audit (the
    letters of the edits). A role is known by its first letter.

    Only numbers, hashes and faults are exchanged, not texts. A conversation takes a few bytes for each turn in memory.
    """
    initial = F.substring("role", 1, 1)
    ending = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    slim = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", _content().alias("content"),
        F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER).alias("kind"),
        F.when(ending == "", BLANK).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"))
    slim = slim.repartition("conv_id").withColumn("copy", F.row_number().over(
        Window.partitionBy("conv_id", "content").orderBy(F.col("turn").asc_nulls_first())))
    fault = F.when((F.col("copy") > 1) & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    ordered = slim.sortWithinPartitions("conv_id", *_in_order(), "copy").select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"), "kind", fault.alias("fault"))
    return ordered.mapInArrow(_search, _AUDIT)


def _content() -> Column:
    return F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply audits. A conversation's audit comes before its turns."""
    now, audit, at, place, last = None, "", 0, 0, ""
    out: list[tuple] = []

    def insert() -> None:
        nonlocal at, place, last
        while audit[at:at + 1] == "I":
            at, place, last = at + 1, place + 1, "assistant" if last[:1] == "u" else "user"
            out.append((now, place, "I", last, ""))

    for batch in batches:
        for conv, is_turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
            if not is_turn:
                insert()
                now, audit, at, place, last = conv, text, 0, 0, ""
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role if edit == "K" else "assistant" if last[:1] == "u" else "user"
                place += 1
                out.append((now, place, edit, last, text))
        yield _repaired(out)
        out.clear()
    insert()
    yield _repaired(out)


def _repaired(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", "turn", "edit", "role", "text"])


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of all conversations after the edits that audit_conversations() found for the same turns.

    Columns: conv_id, turn (from 1), edit (K, R or I), role and text. The turns of
    a conversation follow each other in one partition. One whose turns are all
    deleted has no rows.
    """
    given = turns.where("conv_id is not null").select("conv_id", F.lit(True).alias("is_turn"), "turn", "role", _content().alias("content"), "text")
    script = audits.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                           F.lit(None).cast("binary").alias("content"), F.col("audit").alias("text"))
    ordered = given.unionByName(script).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *_in_order())
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(_edit, "conv_id long, turn long, edit string, role string, text string")


def audit_and_repair(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The audit of every one of `conversations` (conv_id), with the SHA-256 of its repaired turns as `role:text` lines.

    Those without turns have no faults, no edits and the hash of an empty text.
    """
    turns = turns.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    audits, _ = materialize(audit_conversations(turns), "turn-audits")
    repaired = repair_conversations(turns, audits).select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    found = audits.join(stream_digests(repaired, "conv_id", "line", "\n"), "conv_id", "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return conversations.select("conv_id").dropna().distinct().join(found, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
