"""The prefix tree of conversations, to see what sharing their common openings saves.

Turns become digests of fixed width, so a conversation is one short string, and
sorting these strings puts common openings side by side.

1. Sorted conversations are cut into forests.  Neighbours are joined by
   union-find in descending order of the number of turns that they share;
   each joining makes or widens a branching node, and the turns between two
   such nodes are a chain.
2. Only nodes above a forest's first and last conversation can go on in
   the neighbouring forests.  Everything else is final, and each forest
   shrinks to these two conversations with what hangs on them.
3. They are sorted and joined again, until one forest is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import join_small, written

#: Characters that stand for one turn: an MD5 digest of role and text, and the text's length in bytes.
TURN = 32 + 8
#: Most conversations in a forest.  As two of them are left of each, it must be eight at least.
FOREST = 4096
#: Ids that are written side by side before they are digested.
IDS = 12
NO_ENDS = hashlib.sha256().hexdigest()
STATS = ("depth", "n", "least", "children", "leaves", "saved", "ends")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
KNOWN = pa.struct([(name, pa.string() if name == "ends" else pa.int64()) for name in STATS])
ROW = pa.schema([(name, pa.string() if name == "ends_sha256" else pa.int64()) for name in RESULT]
                + [("key", pa.string()), ("above", pa.string()), ("path", pa.string()), ("known", pa.list_(KNOWN))])


def turn_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row (``conv_id``, ``path``) per conversation, its turns as a string of fixed-width pieces.

    ``turns(conv_id, turn, role, text)`` are ordered by turn, null first; equal
    turns follow their digests.  Null roles and texts are empty, and rows without
    ``conv_id`` belong to no conversation.  ``ids`` may name conversations that
    have no turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role), F.lit(" "), role, text).cast("binary"))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")).alias("path"))
    known = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if ids is not None:
        known = known.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    return known.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list("turn"))["path"], "").alias("path"))


@dataclass
class Node:
    """What is known of a node: its conversations, the smallest of them, and what hangs below it."""

    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    #: Rows of finished children that wait for this node's id.
    rows: list[dict] = field(default_factory=list)

    def add(self, other: Node) -> None:
        self.n += other.n
        self.least = other.least if self.least is None else self.least if other.least is None else min(self.least, other.least)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.rows += other.rows


class Forest:
    """Sorted conversations (path, [node by depth]) on their way to a tree."""

    def __init__(self, rows: list[tuple[str, dict[int, Node]]], whole: bool, first_level: bool):
        self.rows, self.whole, self.first_level = rows, whole, first_level
        self.root = list(range(len(rows)))
        self.nodes = [known for _, known in rows]
        self.depth = [len(path) // TURN for path, _ in rows]
        self.last = [*self.root]
        self.done: list[dict] = []
        self.open: dict[int, list[tuple[int, Node]]] = {0: [], len(rows) - 1: []}

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = i = self.root[self.root[i]]
        return i

    def key(self, i: int, depth: int) -> str:
        return hashlib.md5(self.rows[i][0][: depth * TURN].encode()).hexdigest()

    def close(self, i: int) -> Node:
        """Finish the topmost node of a part and return what it adds to its parent."""
        depth, part = self.depth[i], self.nodes[i]
        node = part.pop(depth)
        if not self.whole and (i == 0 or self.last[i] == len(self.rows) - 1):
            key = self.key(i, depth) if node.rows else None
            for row in node.rows:
                self.done.append(row | {"above": key})
            self.open[i if i == 0 else len(self.rows) - 1].append((depth, node))
            return Node()
        size = int(self.rows[i][0][depth * TURN - 8 : depth * TURN], 16) if depth else 0
        node.saved += (node.n - 1) * size
        node.leaves += not node.children
        for row in node.rows:
            self.done.append(row | {"parent_conv_id": node.least})
        row = {
            "conv_id": node.least, "depth": depth, "n_convs": node.n, "n_children": node.children, "n_leaves": node.leaves,
            "saved_tokens": node.saved, "ends_sha256": node.ends or NO_ENDS, "key": None if self.first_level else self.key(i, depth),
        }
        return Node(node.n, node.least, 1, node.leaves, node.saved, rows=[row])

    def climb(self, i: int, depth: int) -> None:
        """Finish the chain of nodes of a part down to, but without, ``depth``."""
        while self.depth[i] > depth:
            below = self.close(i)
            self.depth[i] -= 1
            self.nodes[i].setdefault(self.depth[i], Node()).add(below)

    def grow(self) -> None:
        """Join all neighbours, those that share most turns first."""
        shared = sorted(((-common_turns(self.rows[i - 1][0], self.rows[i][0]), i) for i in range(1, len(self.rows))))
        for depth, i in shared:
            left, right = self.find(i - 1), self.find(i)
            self.climb(left, -depth)
            self.climb(right, -depth)
            for at, node in self.nodes[right].items():
                self.nodes[left].setdefault(at, Node()).add(node)
            self.root[right], self.last[left], self.nodes[right] = left, self.last[right], {}
        self.climb(0, 0)
        top = self.close(0)
        self.done += top.rows


def common_turns(one: str, other: str) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(one), len(other)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[: middle * TURN] == other[: middle * TURN] else (low, middle - 1)
    return low


def whole_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[int, Node]]]:
    """Distinct paths of the sorted rows, with the digest of the ids that end there, which come in blocks."""
    path, node, digest = None, Node(), None
    for batch in batches:
        for row in batch.to_pylist():
            if row["path"] != path:
                if path is not None:
                    node.ends = digest.hexdigest()
                    yield path, {len(path) // TURN: node}
                path, node, digest = row["path"], Node(), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
            node.add(Node(row["n"], row["least"]))
    if path is not None:
        node.ends = digest.hexdigest()
        yield path, {len(path) // TURN: node}


def edge_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, dict[int, Node]]]:
    """The first and last paths of earlier forests, with what hangs on them."""
    for batch in batches:
        for row in batch.to_pylist():
            yield row["path"], {k["depth"]: Node(*(k[name] for name in STATS[1:])) for k in row["known"]}


def grow_forests(rows: Iterator[tuple[str, dict[int, Node]]], size: int | None, first_level: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of each forest of ``size`` paths, and its first and last path for the next level; without size, the whole tree."""
    while part := list(islice(rows, size)):
        forest = Forest(part, size is None, first_level)
        forest.grow()
        edges = [
            {"path": part[i][0], "known": [{"depth": depth} | {name: getattr(node, name) for name in STATS[1:]} for depth, node in known]}
            for i, known in forest.open.items() if size
        ]
        yield pa.RecordBatch.from_pylist(forest.done + edges, ROW)


def prefix_tree(paths: DataFrame, forest: int = FOREST) -> DataFrame:
    """Return a row for every node of the prefix tree of :func:`turn_paths`.

    A node is a distinct sequence of first turns, from the root without turns,
    and its members are the conversations that start with it.  ``conv_id`` is
    the smallest member and, with ``depth``, names the node; ``parent_conv_id``
    is its parent's.  ``n_convs`` counts members and ``n_children`` children.
    ``n_leaves`` counts the childless nodes of its subtree, itself included, and
    ``saved_tokens`` adds up there the bytes of each node's last text, once for
    every member but one.  ``ends_sha256`` digests the ids of the members that
    have no further turn.  No conversations give no nodes.
    """
    block = F.shiftright("conv_id", IDS).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    if forest < 8:
        raise ValueError("forests of fewer than eight conversations may not shrink")
    rows = written(paths.groupBy("path", block).agg(F.count("*").alias("n"), F.min("conv_id").alias("least"), ids), "conversations")
    most = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shape = ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in RESULT) + (
        ", key string, above string, path string, known array<struct<" + ", ".join(f"{name}: {'string' if name == 'ends' else 'long'}" for name in STATS) + ">>"
    )
    levels, sequences, order = [], whole_sequences, ["path", "least"]
    while True:
        n = rows.count()
        size, first_level = None if n <= forest else forest, not levels
        dealt = rows.repartitionByRange(min(most, -(-n // forest)), "path") if size else rows.coalesce(1)

        def grow(batches: Iterator[pa.RecordBatch], size: int | None = size, first_level: bool = first_level, read=sequences) -> Iterator[pa.RecordBatch]:
            return grow_forests(read(batches), size, first_level)

        levels.append(written(dealt.sortWithinPartitions(*order).mapInArrow(grow, shape), "forests"))
        if not size:
            break
        rows, sequences, order = levels[-1].where("path is not null").select("path", "known"), edge_sequences, ["path"]
    nodes = reduce(DataFrame.union, levels).where("path is null")
    parents = nodes.where("key is not null").select(F.col("key").alias("above"), F.col("conv_id").alias("found"))
    late = join_small(nodes.where("above is not null"), parents, ["above"]).withColumn("parent_conv_id", F.col("found"))
    return nodes.where("above is null").select(*RESULT).union(late.select(*RESULT))
