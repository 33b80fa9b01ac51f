"""The tree of shared beginnings against brute force.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from canopy.llm.prefix_trie import TurnTree, list_digests, middle_first, prefix_trie
from canopy.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, path string, n long"


def expected(rows, turnless=()):
    """(smallest member, depth) -> the other columns of each node."""
    said = defaultdict(list, {c: [] for c in turnless})
    for conv, turn, role, text in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    least = lambda convs: min(convs, key=lambda c: (c is not None, c or 0))
    members, children, leaves, saved, ends = (defaultdict(x) for x in (list, int, int, int, list))
    for conv, turns in said.items():
        path = tuple(t[2:] for t in sorted(turns))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for path in members:
        children[path[:-1]] += bool(path)
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
            leaves[path[:depth]] += not children[path]
    digest = lambda convs: hashlib.sha256(",".join("" if c is None else str(c) for c in sorted(
        convs, key=lambda c: (c is not None, c or 0))).encode()).hexdigest()
    return {(least(m), len(p)): (least(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
                                 digest(ends[p])) for p, m in members.items()}


def result(nodes):
    rows = nodes.collect()
    out = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert len(out) == len(rows)
    return out


def conversations(count, seed):
    rnd = random.Random(seed)
    rows = []
    for conv in range(count):
        for turn in range(rnd.choice([1, 2, 3, 5, 9])):
            rows.append((conv, turn, rnd.choice(["user", "user", None]), rnd.choice(["Hé!", "Hello.", "", None, "And then?"])))
    rows += [(900 + i, t, "user", f"turn {t}") for i in range(40) for t in range(6)]  # very common
    rows += [(2000, t, "user", "Hello.") for t in range(300)]  # very long
    return rows + [(3000, None, "user", "Hello."), (3000, 0, None, None), (None, 1, "user", "No id."), (-4, 0, "user", "Hello.")]


def test_all_beginnings_whatever_the_shards(spark):
    rows = conversations(250, 1)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    turnless = spark.createDataFrame([(5000,), (3,)], "conv_id long")
    want = expected(rows, [5000])
    got = {}
    for size in (4, 60, 500_000):
        trie = prefix_trie(turns, turnless, shard_turns=size)
        ends = list_digests(trie.ends, "end_key", "conv_id")
        got[size] = result(trie.nodes.join(ends, "end_key", "left").selectExpr(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
            "coalesce(sha256, sha2('', 256))"))
        assert got[size] == want
    assert result(shared_beginnings(turns, turnless)) == want


def test_odd_tables(spark):
    turns = spark.createDataFrame([(1, 0, None, None, "x", 1), (1, 0, None, None, "x", 1)], SCHEMA)
    assert result(shared_beginnings(turns)) == expected([(1, 0, None, None)] * 2)
    assert shared_beginnings(turns.limit(0)).count() == 0
    only = result(shared_beginnings(turns.limit(0), turns.select("conv_id")))
    assert only == expected([], [1])


def test_digest_of_a_list_spread_over_tasks(spark):
    rows = spark.range(50_000).selectExpr("unhex(if(id % 7 = 0, '01', '00')) AS k", "id - 100 AS n")
    got = {bytes(r.k): r.sha256 for r in list_digests(rows, "k", "n").collect()}
    for key, chosen in ((b"\x01", True), (b"\x00", False)):
        text = ",".join(str(i - 100) for i in range(50_000) if (i % 7 == 0) is chosen)
        assert got[key] == hashlib.sha256(text.encode()).hexdigest()


def test_middle_first_keeps_the_tree_low():
    tree = TurnTree()
    for i in middle_first(1000):
        tree.insert([i])

    def height(node):
        return 1 + max(height(tree.low[node]), height(tree.high[node])) if node else 0

    assert sorted(middle_first(1000)) == list(range(1000)) and height(tree.next[0]) == 10
