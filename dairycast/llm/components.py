"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every neighbour above a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Point a node and the neighbours below it to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    below = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return below.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links(a, b)`` but the components' smallest nodes.

    ``component`` is the smallest node reachable; nodes missing from the
    result are their own component.  Each pass is two aggregations and two
    joins over the remaining links and is written to the shared folder, so a
    lost executor costs one pass.  Only a pass's count and checksum reach the
    driver.  Null ends and links of a node to itself are ignored; an empty
    table gives an empty result.
    """
    edges = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        edges = written(_small_star(_large_star(edges).distinct()).distinct(), "links")
