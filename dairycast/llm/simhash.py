"""Near-duplicate texts by SimHash, with BK-trees over the fingerprints.

Fingerprints within ``radius`` bits agree in at least two of ``radius + 2``
blocks of bits, so each is sent to the bucket of every pair of blocks.  A
bucket is a shard with a BK-tree of its own: a node's children are keyed by
their Hamming distance to it, and a search follows only the edges within the
radius.  The links found are joined into groups by connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.llm.buckets import Groups, gathered, runs
from dairycast.llm.common import split_buckets, written
from dairycast.llm.components import connected_components

#: Most fingerprints of one bucket that a task compares with each other.
BUCKET_ROWS = 8192
#: Pairs of a fingerprint and a tree node that are compared at once.
FRONT = 1 << 21


def simhash(text: str, words: int, seed: int = 42) -> int:
    """The text's fingerprint: bit by bit, the majority of its word shingles' XXH64."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    digest = xxhash.xxh64_intdigest
    joined = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.array([digest(s, seed) for s in joined], ">u8")
    ones = np.zeros(64, np.float64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at : at + 4096].view(np.uint8)).reshape(-1, 64)
        ones += np.ones(len(bits), np.float32) @ bits.astype(np.float32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, row_id: str, text: str, words: int) -> DataFrame:
    """(``row_id``, ``code``): each text's fingerprint as a signed long; null counts as empty."""

    @F.pandas_udf("long")
    def code(texts):
        return texts.map(lambda x: simhash(x or "", words), na_action=None).astype("uint64").astype("int64")

    return docs.select(F.col(row_id), code(F.col(text)).alias("code"))


def as_hex(code: Column) -> Column:
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def block_masks(radius: int) -> list[int]:
    """Masks of every two of ``radius + 2`` blocks that share out the 64 bits; signed."""
    ends = [64 * i // (radius + 2) for i in range(radius + 3)]
    blocks = [(1 << stop) - (1 << start) for start, stop in zip(ends, ends[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


class Trees:
    """A BK-tree for each bucket of a partition; all grow and are searched together, level by level."""

    def __init__(self, codes: np.ndarray, root: np.ndarray):
        self.codes, self.root = codes, root
        edges, children = [], []
        row = np.flatnonzero(root != np.arange(len(root)))
        node = root[row]
        while len(row):
            edge = node * 65 + np.bitwise_count(codes[row] ^ codes[node])
            taken, first, back = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(row[first])
            rest = np.ones(len(row), bool)
            rest[first] = False
            row, node = row[rest], row[first][back][rest]
        self.edges = np.concatenate([*edges, np.zeros(0, np.int64)])
        order = np.argsort(self.edges)
        self.edges, self.children = self.edges[order], np.concatenate([*children, np.zeros(0, np.int64)])[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows of one bucket within ``radius`` bits."""
        fronts = [(np.arange(len(self.codes)), self.root)]
        while fronts:
            row, node = fronts.pop()
            if len(row) > FRONT:
                fronts += [(row[FRONT:], node[FRONT:])]
                row, node = row[:FRONT], node[:FRONT]
            away = np.bitwise_count(self.codes[row] ^ self.codes[node]).astype(np.int64)
            near = (away <= radius) & (node < row)
            yield row[near], node[near]
            start = np.searchsorted(self.edges, node * 65 + np.maximum(away - radius, 0))
            n = np.searchsorted(self.edges, node * 65 + np.minimum(away + radius, 64), side="right") - start
            if total := n.sum():
                at = np.arange(total) + np.repeat(start - np.cumsum(n) + n, n)
                fronts.append((np.repeat(row, n), self.children[at]))


def bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join what lies within ``radius`` in each of the partition's buckets."""
    if (table := gathered(batches)) is None:
        return
    block, part, cell, code, node = (table[c].to_numpy() for c in ("block", "part", "cell", "code", "node"))
    order, starts = runs(block, part, cell)
    sizes = np.diff(np.append(starts, len(order)))
    shared = np.repeat(sizes > 1, sizes)
    order, sizes = order[shared], sizes[sizes > 1]
    root = np.repeat(np.cumsum(sizes) - sizes, sizes)
    groups = Groups(len(order))
    for a, b in Trees(code[order].view(np.uint64), root).links(radius):
        groups.link(a, b)
    linked = groups.parent != np.arange(len(order))
    yield pa.RecordBatch.from_arrays([pa.array(node[order[linked]]), pa.array(node[order[groups.parent[linked]]])], ["a", "b"])


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """Return (``row_id``, ``code``, ``component_id``) for every row.

    Rows whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``row_id`` reachable by links.  Equal
    fingerprints are compared once, however many rows share them, and larger
    buckets are shared out over several tasks.  Null and empty texts have the
    fingerprint zero and are linked like any other.  ``row_id`` must be a
    unique integer; an empty table gives an empty result.
    """
    codes = written(fingerprints(docs, row_id, text, words), "simhash")
    distinct = written(codes.groupBy("code").agg(F.min(row_id).cast("long").alias("node")), "simhash-codes")
    masks = F.array(*map(F.lit, block_masks(radius)))
    sent = distinct.select("node", "code", F.posexplode(masks).alias("block", "mask")).select(
        "node", "code", "block", F.col("code").bitwiseAND(F.col("mask")).alias("part")
    )
    buckets = split_buckets(sent, ["block", "part"], "code", BUCKET_ROWS).repartition("block", "part", "cell")
    links = buckets.select("block", "part", "cell", "code", "node").mapInArrow(lambda b: bucket_links(b, radius), "a long, b long")
    found = connected_components(links)
    groups = distinct.join(found, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return codes.join(groups, "code").select(row_id, "code", "component_id")
