"""Which beginnings conversations share, as a tree of their turns.

Every distinct sequence of first turns is a node.  The tree is never held in
one place:

1. Each conversation becomes its path, the digests of its turns in a row.
   Equal paths are counted before anything else moves, so a conversation
   that very many copies repeat is one path.
2. Paths are dealt to shards by range, so a shard holds a connected part of
   the tree, and a beginning that very many conversations share goes on over as
   many shards as it fills.
3. A shard numbers its turns in order and builds a ternary search tree: paths
   are inserted middle first, which keeps it balanced.  One pass over its nodes,
   last to first, adds up members, leaves and savings.
4. Only prefixes of a shard's first and last path can also stand in other shards.
   These boundary nodes are added up over all shards.  What two neighbours
   both counted is the common prefix of the paths on both sides of their border.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.work import NO_ID, saved

#: Bytes of a turn in a path: its digest, then the length of its text.
_DIGEST, _TURN = 16, 20
_NODE = pa.schema([
    ("shard_first", pa.binary()), ("shard_last", pa.binary()), ("key", pa.binary()), ("parent_key", pa.binary()),
    ("end_key", pa.binary()), ("depth", pa.int64()), ("first", pa.int64()), ("parent_first", pa.int64()),
    ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64())])
_NODE_SQL = ("shard_first binary, shard_last binary, key binary, parent_key binary, end_key binary, depth long, "
             "first long, parent_first long, n_convs long, n_children long, n_leaves long, saved long")


class TurnTree:
    """A ternary search tree over turn numbers.  Node 0 is the root of all paths; of
    each node it keeps the next smaller and larger turn at its place, the turns
    that follow it, and the node that it follows."""

    def __init__(self) -> None:
        self.turn, self.low, self.high, self.next, self.up = [-1], [0], [0], [0], [-1]

    def _new(self, turn: int, up: int) -> int:
        self.turn.append(turn)
        self.up.append(up)
        for links in (self.low, self.high, self.next):
            links.append(0)
        return len(self.turn) - 1

    def insert(self, path: list[int]) -> int:
        """The node at the end of ``path``."""
        at = 0
        for turn in path:
            links, place = self.next, at
            while node := links[place]:
                if self.turn[node] == turn:
                    break
                links, place = self.low if turn < self.turn[node] else self.high, node
            if not node:
                node = links[place] = self._new(turn, at)
            at = node
        return at


def middle_first(count: int) -> Iterator[int]:
    """All positions below ``count``, the middle one before both halves."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def _turns(path: bytes) -> list[bytes]:
    return [path[i:i + _TURN] for i in range(0, len(path), _TURN)]


def _prefix_keys(turns: list[bytes]) -> list[bytes]:
    """A key for each prefix, the empty one first."""
    digest, keys = xxhash.xxh3_128(), []
    keys.append(digest.digest())
    for turn in turns:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def shard_nodes(paths: list[bytes], firsts: list[int], counts: list[int]) -> Iterator[dict]:
    """The nodes of sorted, distinct ``paths``: what this shard alone knows of them."""
    split = [_turns(path) for path in paths]
    ordered = sorted(set().union(*split))
    numbers = {turn: i for i, turn in enumerate(ordered)}
    tree, ends = TurnTree(), [0] * len(paths)
    for i in middle_first(len(paths)):
        ends[i] = tree.insert([numbers[turn] for turn in split[i]])
    size = len(tree.turn)
    first, members = [1 << 63] * size, [0] * size
    children, leaves, savings, depth = [0] * size, [0] * size, [0] * size, [0] * size
    for end, least, count in zip(ends, firsts, counts):
        first[end], members[end] = least, count
    for node in range(1, size):  # a node is made after the one that it follows
        depth[node] = depth[tree.up[node]] + 1
    for node in range(size - 1, -1, -1):
        leaves[node] = leaves[node] or 1
        if node:
            up, length = tree.up[node], int.from_bytes(ordered[tree.turn[node]][_DIGEST:], "big")
            savings[node] += (members[node] - 1) * length
            first[up] = min(first[up], first[node])
            members[up] += members[node]
            children[up] += 1
            leaves[up] += leaves[node]
            savings[up] += savings[node]
    border: dict[int, bytes] = {}
    for path in (0, -1):
        node = ends[path]
        for key in reversed(_prefix_keys(split[path])):
            border[node], node = key, tree.up[node]
    ending = {end: hashlib.md5(path).digest() for end, path in zip(ends, paths)}
    for node in range(size):
        up = tree.up[node]
        yield {"key": border.get(node), "parent_key": border.get(up), "end_key": ending.get(node),
               "depth": depth[node], "first": first[node], "parent_first": first[up] if node else None,
               "n_convs": members[node], "n_children": children[node], "n_leaves": leaves[node], "saved": savings[node]}


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a partition of sorted paths, after a row with its first and last path."""
    rows = [row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "first", "n")))]
    if not rows:
        return
    paths, firsts, counts = map(list, zip(*rows))
    found = [{"shard_first": paths[0], "shard_last": paths[-1]}]
    for node in shard_nodes(paths, firsts, counts):
        found.append(node | {"shard_first": paths[0]})
        if len(found) == 20_000:
            yield pa.RecordBatch.from_pylist(found, schema=_NODE)
            found = []
    yield pa.RecordBatch.from_pylist(found, schema=_NODE)


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each border between shards, what both counted at the nodes that they share."""
    for batch in batches:
        for last, following in zip(batch["shard_last"].to_pylist(), batch["following"].to_pylist()):
            left, right = _turns(last), _turns(following)
            common = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), min(len(left), len(right)))
            rows, savings = [], 0
            for depth in range(common, -1, -1):
                savings += int.from_bytes(left[depth - 1][_DIGEST:], "big") if depth else 0
                # The last path goes on behind the border: its end is no leaf.
                rows.append({"n_children": -int(depth < common), "n_leaves": -int(common == len(left)), "saved": savings})
            for row, key in zip(reversed(rows), _prefix_keys(left)):
                row["key"] = key
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([_NODE.field(c) for c in (
                "key", "n_children", "n_leaves", "saved")]))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv (its id, a missing one as the smallest number) and path of each conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    size = F.octet_length(text)
    turn = F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)),
                    F.lpad(F.hex(size), 8, "0"))
    conv = F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv")
    rows = turns.select(conv, F.struct(F.col("turn").alias("turn"), turn.alias("coded")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv), allowMissingColumns=True)
    said = F.transform(F.sort_array(F.collect_list("said")), lambda t: t["coded"])
    return rows.groupBy("conv").agg(F.unhex(F.array_join(said, "")).alias("path"))


@dataclass
class PrefixTrie:
    """nodes: conv_id (the smallest member; with depth it names the node), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_bytes and end_key, set where
    conversations end.  ends: end_key and conv_id of every conversation."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> PrefixTrie:
    """The tree of all beginnings of conversations.

    ``turns`` has conv_id, turn, role and text; turns go by number, a missing one
    first, and those of equal number by content.  ``conversations`` (conv_id) may name
    further ones, which have no turns.  Missing roles and texts are empty, and a
    missing conv_id is a conversation of its own that comes before all others.
    A node's members are the conversations that begin with it; its saved_bytes are the
    bytes of text that its subtree would spare by storing shared turns once.
    No conversations give no nodes.  Other columns are not read.

    A task holds the digests of about ``shard_turns`` turns at once, and those of a
    whole conversation, but never their texts.
    """
    spark = turns.sparkSession
    paths = saved(conversation_paths(turns, conversations), "paths")
    distinct = paths.groupBy("path").agg(F.min("conv").alias("first"), F.count(F.lit(1)).alias("n"))
    total = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    tasks = min(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _TURN // 10_000 + 1)
    found = saved(distinct.repartitionByRange(max(tasks, total // _TURN // shard_turns + 1), "path")
                  .sortWithinPartitions("path").mapInArrow(_shards, _NODE_SQL), "shards")
    shards, nodes = found.where("depth IS NULL"), found.where("depth IS NOT NULL")

    # One row per shard; each meets the one that follows it.
    borders = shards.select("shard_last", F.lead("shard_first").over(Window.orderBy("shard_first")).alias("following")) \
        .where("following IS NOT NULL")
    twice = borders.mapInArrow(_counted_twice, "key binary, n_children long, n_leaves long, saved long")
    border = nodes.where("key IS NOT NULL")
    merged = saved(border.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.max("end_key").alias("end_key"), F.max("depth").alias("depth"),
        F.min("first").alias("first"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved"))),
        "borders")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("first").alias("parent_first"))
    # By shard, so that very many nodes with one parent are spread over its shards.
    by_shard = (border.select("shard_first", F.col("key").alias("parent_key")).join(parents, "parent_key"))
    inner = nodes.where("key IS NULL")
    columns = ["first", "depth", "parent_first", "n_convs", "n_children", "n_leaves", "saved", "end_key"]
    whole = (inner.where("parent_key IS NULL").select(columns)
             .unionByName(inner.where("parent_key IS NOT NULL").drop("parent_first")
                          .join(by_shard, ["shard_first", "parent_key"]).select(columns))
             .unionByName(merged.join(parents, "parent_key", "left").select(columns)))
    known = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return PrefixTrie(
        whole.select(known("first").alias("conv_id"), "depth", known("parent_first").alias("parent_conv_id"), "n_convs",
                     "n_children", "n_leaves", F.col("saved").alias("saved_bytes"), "end_key"),
        paths.select(F.unhex(F.md5("path")).alias("end_key"), known("conv").alias("conv_id")))


def list_digests(rows: DataFrame, key: str, number: str) -> DataFrame:
    """``key`` and sha256 of its numbers, ascending and joined by commas (a missing one is empty).

    Ranges of numbers are written out by many tasks; the task that digests a long list
    reads it as a stream of such pieces."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, numbers = batch[0].to_pylist(), batch[1].to_pylist()
            starts = [i for i, k in enumerate(keys) if not i or k != keys[i - 1]]
            pieces = [numbers[a:b] for a, b in zip(starts, [*starts[1:], len(keys)])]
            yield pa.record_batch({
                key: pa.array([keys[i] for i in starts], pa.binary()),
                "least": pa.array([-1 << 63 if p[0] is None else p[0] for p in pieces], pa.int64()),
                "piece": [",".join("" if n is None else str(n) for n in p) for p in pieces]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sha = None, hashlib.sha256()
        for batch in batches:
            keys, digests = [], []
            for k, piece in zip(batch[key].to_pylist(), batch["piece"].to_pylist()):
                if k == held:
                    sha.update(b",")
                else:
                    if held is not None:
                        keys.append(held)
                        digests.append(sha.hexdigest())
                    held, sha = k, hashlib.sha256()
                sha.update(piece.encode())
            yield pa.record_batch({key: pa.array(keys, pa.binary()), "sha256": pa.array(digests, pa.string())})
        if held is not None:
            yield pa.record_batch({key: pa.array([held], pa.binary()), "sha256": [sha.hexdigest()]})

    pieces = (rows.select(key, number).repartitionByRange(key, number).sortWithinPartitions(key, number)
              .mapInArrow(write, f"{key} binary, least long, piece string"))
    return (pieces.repartition(key).sortWithinPartitions(key, "least")
            .mapInArrow(digest, f"{key} binary, sha256 string"))
