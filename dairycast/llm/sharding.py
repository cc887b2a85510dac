"""Deal documents into shards on a consistent-hash ring with bounded loads."""

from __future__ import annotations

from bisect import bisect_left
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.llm.common import ranked, small_table

#: Places on the ring; keys and virtual nodes are hashed to them.
RING = 4096


def virtual_nodes(shards: int, copies: int) -> list[tuple[int, int]]:
    """(place, shard) of every virtual node, clockwise; a shard's places don't depend on the shard count."""
    return sorted(
        (int.from_bytes(sha256(f"{shard}/{copy}".encode()).digest()[:8], "big") % RING, shard)
        for shard in range(shards)
        for copy in range(copies)
    )


def fill_ring(counts: dict[int, int], shards: int, copies: int) -> list[dict]:
    """Say which rows of each ring place go to which shard.

    Every shard takes ``total // shards`` rows, and the first ones met take
    one of the remainder each.  The rows of a place go to the next virtual
    node clockwise whose shard has room; what overflows continues clockwise.
    Returned runs hold the ranks ``[start, stop)`` within the place and the
    slot of the first row in its shard.
    """
    nodes = virtual_nodes(shards, copies)
    places = [place for place, _ in nodes]
    total = sum(counts.values())
    low, spare = divmod(total, shards)
    load = [0] * shards
    runs = []
    for place in sorted(counts):
        rank, at = 0, bisect_left(places, place)
        while rank < counts[place]:
            shard = nodes[at % len(nodes)][1]
            room = low - load[shard]
            if room <= 0 and spare and load[shard] == low:
                room, spare = 1, spare - 1
            take = min(max(room, 0), counts[place] - rank)
            if take:
                runs.append({"place": place, "start": rank, "stop": rank + take, "shard": shard, "slot": load[shard]})
                load[shard] += take
                rank += take
            else:
                at += 1
    return runs


def shard_rows(df: DataFrame, key: Column, row_id: str, shards: int = 16, copies: int = 64) -> DataFrame:
    """Add ``shard`` and ``slot`` (gapless from 0) so that shard sizes differ by one row at most.

    Rows with equal ``key`` sit at the same place of the ring and therefore
    stay together unless their shard is full.  Only the row counts of the
    ring's places reach the driver.  ``row_id`` must tell rows apart.  A null
    key is a key like any other; an empty table stays empty; other columns
    are kept.
    """
    placed = df.withColumn("_place", F.pmod(F.xxhash64(key), F.lit(RING)).cast("int"))
    counts = {r["_place"]: r["count"] for r in placed.groupBy("_place").count().collect()}
    runs = small_table(df.sparkSession, fill_ring(counts, shards, copies), "place int, start long, stop long, shard int, slot long")
    by_place = runs.groupBy(F.col("place").alias("_place")).agg(F.collect_list(F.struct("start", "stop", "shard", "slot")).alias("_runs"))
    run = F.filter("_runs", lambda r: (r["start"] <= F.col("_rank")) & (F.col("_rank") < r["stop"]))[0]
    return (
        ranked(placed, ["_place"], [row_id], "_rank")
        .join(F.broadcast(by_place), "_place")
        .withColumn("_run", run)
        .withColumn("shard", F.col("_run.shard"))
        .withColumn("slot", F.col("_run.slot") + F.col("_rank") - F.col("_run.start"))
        .drop("_place", "_rank", "_runs", "_run")
    )
