"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

In each of several tables a vector's key is the side of some random planes on
which it lies.  Vectors that share a key are compared exactly, in double
precision, and a pair counts in the first table that brings it together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.llm.buckets import Groups, gathered, runs
from dairycast.llm.common import split_buckets, written
from dairycast.llm.components import connected_components

#: Most distinct vectors of one bucket that a task compares with each other.
BUCKET_ROWS = 4096
#: Rows whose cosines with a bucket are held at once.
BLOCK = 128
#: Probability with which a pair at the least cosine meets in some table.
RECALL = 0.996
LEAST_PLANES = 11


def hash_layout(rows: int, least: float) -> tuple[int, int]:
    """Tables and planes for so many vectors.

    Planes grow with the logarithm of ``rows``, so that buckets stay about the
    same size, and tables with the planes, so that a pair at cosine ``least``
    is still found with a probability of ``RECALL``.
    """
    planes = min(max(LEAST_PLANES, math.ceil(math.log2(max(rows, 1) / (BUCKET_ROWS / 4)))), 30)
    shared = (1 - math.acos(least) / math.pi) ** planes
    return (math.ceil(math.log(1 - RECALL) / math.log1p(-shared)) if shared < 1 else 1), planes


def plane_keys(vectors: np.ndarray, tables: int, planes: int) -> np.ndarray:
    """The key of each vector in each table; the planes depend on the vectors' size alone."""
    normals = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], tables * planes))
    sides = (vectors @ normals > 0).reshape(len(vectors), tables, planes)
    return (sides << np.arange(planes)).sum(axis=2).astype(np.int32)


def bucket_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join what is alike in a bucket, and how many rows each vector is linked with."""
    if (table := gathered(batches)) is None:
        return
    names = ("size", "table", "key", "cell", "side", "node", "copies")
    size, which, key, cell, side, node, copies = (table[c].to_numpy() for c in names)
    order, starts = runs(size, which, key, cell)
    vectors, keys = (table[c].combine_chunks() for c in ("vector", "keys"))
    for rows in np.split(order, starts[1:]):
        if len(rows) < 2:
            continue
        taken = pa.array(rows)
        x = vectors.take(taken).flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
        k = keys.take(taken).flatten().to_numpy().reshape(len(rows), -1)[:, : which[rows[0]]]
        x /= np.linalg.norm(x, axis=1)[:, None]
        crossing = side[rows].min() != side[rows].max()
        groups, linked = Groups(len(rows)), np.zeros(len(rows), np.int64)
        for at in range(0, len(rows), BLOCK):
            a, b = np.nonzero(x[at : at + BLOCK] @ x.T >= least)
            a += at
            new = (a != b) & ~(k[a] == k[b]).any(axis=1)
            if crossing:
                new &= side[rows[a]] != side[rows[b]]
            a, b = a[new], b[new]
            linked += np.bincount(a, copies[rows[b]], len(rows)).astype(np.int64)
            groups.link(a, b)
        found = np.flatnonzero(linked)
        yield pa.RecordBatch.from_arrays([pa.array(node[rows[found]]), pa.array(node[rows[groups.parent[found]]]), pa.array(linked[found])], ["a", "b", "n"])


def near_duplicates(vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", least: float = 0.9) -> DataFrame:
    """Return (``row_id``, ``n_links``, ``component_id``, ``kept``) for every row.

    Rows are linked if their cosine is at least ``least``; ``n_links`` counts a
    row's direct partners, ``component_id`` is the smallest ``row_id`` reachable
    by links, and that row is ``kept``.  A pair at the least cosine is found
    with a probability of 99.6 %, a closer one more surely.  Equal
    vectors are compared once for all their rows, and large buckets are shared
    out over several tasks.  Vectors that are null, empty or zero or hold null,
    NaN or infinite components are linked with nothing, as are vectors of
    different sizes.  ``row_id`` must be a unique integer.
    """
    rows = vectors.select(F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    distinct = written(rows.where(finite).groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    tables, planes = hash_layout(distinct.count(), least)

    @F.pandas_udf("array<int>")
    def keys(column):
        found = [None] * len(column)
        sizes = column.map(len).to_numpy()
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            for row, key in zip(same, plane_keys(np.stack(column.iloc[same]).astype(np.float64), tables, planes), strict=True):
                found[row] = key
        return column.__class__(found, dtype=object)

    keyed = distinct.withColumn("size", F.size("vector")).withColumn("keys", keys("vector"))
    sent = keyed.select("*", F.posexplode("keys").alias("table", "key"))
    buckets = split_buckets(sent, ["size", "table", "key"], "node", BUCKET_ROWS).repartition("size", "table", "key", "cell")
    links = written(buckets.mapInArrow(lambda b: bucket_links(b, least), "a long, b long, n long"), "vector-links")
    others = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = distinct.join(others, "node", "left").join(connected_components(links), "node", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(row_id),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
