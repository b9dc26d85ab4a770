"""Prefix trees and repair of conversations: against plain loops. All chat turns are made up for these tests."""

import random
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pytest

from lendlake.llm import turn_repair
from lendlake.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, name string"


def _hex(text):
    return sha256(text.encode()).hexdigest()


def _trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    rows = []
    for top in members:
        below = [node for node in members if node[:len(top)] == top]
        children = [node for node in below if len(node) == len(top) + 1]
        leaves = [node for node in below if not any(other != node and other[:len(node)] == node for other in below)]
        saved = sum((len(members[node]) - 1) * len(node[-1][1].split()) for node in below if node)
        rows.append((members[top][0], len(top), members[top[:-1]][0] if top else None, len(members[top]), len(children), len(leaves), saved,
                     _hex(",".join(map(str, ends.get(top, []))))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("longest", [1, 4, 19])
def test_prefix_tree(spark, longest):
    rng = random.Random(longest)
    given = {}
    for conv in range(45):
        begun = given[rng.choice(list(given))][:rng.randrange(longest + 1)] if given and conv % 3 else ()
        more = tuple((rng.choice(("user", "assistant", "")), rng.choice(("yes", "no thanks", "", "a b c"))) for _ in range(rng.randrange(longest)))
        given[conv] = (begun + more)[:longest]
    given[45] = given[44]
    rows = [(conv, turn, role or None, text or None, "clash") for conv, turns in given.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "clash")], TURNS)
    everyone = spark.createDataFrame([(conv,) for conv in given], "conv_id long")
    assert sorted(map(tuple, prefix_trie(turns, everyone).collect()), key=str) == _trie(given)


def test_prefix_tree_of_nothing(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def _cheapest(roles, faults):
    """The cheapest edits by Dijkstra's search; of equal costs, the first audit in the alphabet."""
    follows = {(0, 0): 1, (0, 1): 2, (1, 1): 2, (3, 1): 2, (2, 2): 3}
    queue, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heappop(queue)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at == len(roles) and state in (0, 3):
            return cost, audit
        filled = 3 if state == 2 else 2
        heappush(queue, (cost + 3, audit + "I", at, filled))
        if at < len(roles):
            heappush(queue, (cost + 4, audit + "D", at + 1, state))
            if faults[at] in (turn_repair.SOUND, turn_repair.TRUNCATED):
                more = 3 * (faults[at] == turn_repair.TRUNCATED)
                heappush(queue, (cost + more + 3, audit + "R", at + 1, filled))
                if (state, roles[at]) in follows:
                    heappush(queue, (cost + more, audit + "K", at + 1, follows[state, roles[at]]))


@pytest.mark.parametrize("part", [None, 1, 4])
def test_cheapest_edits(monkeypatch, part):
    """In one go, and cut into parts as long conversations are."""
    rng = random.Random(3)
    given = [[(rng.choice((0, 1, 1, 2, 2, 3)), rng.choice((0, 0, 0, 1, 2, 3))) for _ in range(rng.randrange(10))] for _ in range(400)]
    if part is None:
        roles, faults = np.array([turn for turns in given for turn in turns]).T
        found = list(zip(*turn_repair.cheapest_edits(roles, faults, np.array([len(turns) for turns in given]))))
    else:
        monkeypatch.setattr(turn_repair, "PART", part)
        found = [[values[0] for values in turn_repair.cheapest_edits(*np.array(turns, int).reshape(-1, 2).T, np.array([len(turns)]))]
                 for turns in given]
    assert [(cost, audit.decode()) for cost, audit in found] == [_cheapest(*zip(*turns)) if turns else (0, "") for turns in given]


def test_audit_and_repair(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "_TOGETHER", 2)
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "Hello!"), (2, 4, "user", "Hello!"), (2, 5, "assistant", "I was cut"), (2, 9, "user", " \n"),
        (3, None, "user", "No number."), (3, None, None, None),
        (4, 3, "tool", "{}!"), (4, 4, "assistant", "Done."),
        (None, 1, "user", "Nobody's."),
    ]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], TURNS)
    everyone = spark.createDataFrame([(c,) for c in (1, 2, 3, 4, 5, None)], "conv_id long")
    lines = {1: "system:Be kind.\nuser:Hello!\nassistant:Hi.", 2: "user:Hello!\nassistant:I was cut", 3: "user:No number.\nassistant:",
             4: "user:{}!\nassistant:Done.", 5: ""}
    assert sorted(map(tuple, turn_repair.audit_and_repair(turns, everyone).collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KKK", _hex(lines[1])), (2, 6, 1, 1, 1, 1, 11, "KDKD", _hex(lines[2])),
        (3, 0, 1, 0, 0, 1, 7, "DKI", _hex(lines[3])), (4, 0, 0, 0, 0, 1, 3, "RK", _hex(lines[4])), (5, 0, 0, 0, 0, 0, 0, "", _hex(""))]
    repaired = turn_repair.repair_conversations(turns, turn_repair.audit_conversations(turns)).where("conv_id = 4").collect()
    assert [tuple(row) for row in repaired] == [(4, 1, "R", "user", "{}!"), (4, 2, "K", "assistant", "Done.")]
    assert turn_repair.audit_and_repair(turns.limit(0), everyone.limit(0)).collect() == []
