"""Helpers shared by the corpus operations: written tables, ranks within hot keys, bucket splitting."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dairycast.session import fresh_work_path

#: Most rows of a table that is sent to every executor.
BROADCAST_ROWS = 200_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """A table of a few computed rows, as a constant of the plan."""
    text = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(text))


def join_small(df: DataFrame, other: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join a written table that is mostly tiny: broadcast below a counted bound, shuffled beyond it."""
    few = other.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return df.join(F.broadcast(other) if few else other, on, how)


def ranked(df: DataFrame, keys: list[str], order: list[str], name: str, spread: int = 256) -> DataFrame:
    """Add ``name``, each row's gapless 0-based rank within ``keys``.

    A key's rows are ranked in up to ``spread`` parts chosen by a hash of the
    ``order`` columns, whose sizes then shift the ranks of the later parts, so
    a key that holds a third of the table is never sorted by one task.  The
    ``order`` columns must tell rows apart for the rank to be repeatable.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(spread)).cast("int"))
    sizes = parts.groupBy(*keys, "_part").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_shift"))
    local = F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)) - 1
    return (
        parts.withColumn(name, local.cast("long"))
        .join(shifts, [*keys, "_part"])
        .withColumn(name, F.col(name) + F.col("_shift"))
        .drop("_part", "_shift")
    )


def split_buckets(df: DataFrame, keys: list[str], row_id: str, limit: int) -> DataFrame:
    """Add ``cell`` and ``side`` so that any two rows of a bucket meet in some cell of bounded size.

    A bucket of up to ``limit`` rows is one cell.  A larger one is cut into
    chunks by a hash of ``row_id``, and every pair of chunks gets a cell;
    ``side`` is the row's chunk.  Two rows of different chunks share exactly
    one cell, two rows of one chunk meet in the cell that holds this chunk only.
    """
    hot = written(
        df.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > limit)
        .select(*keys, F.ceil(F.col("n") / limit).cast("int").alias("_chunks")),
        "hot-buckets",
    )
    chunks = F.coalesce(F.col("_chunks"), F.lit(1))
    return (
        join_small(df, hot, keys)
        .withColumn("_chunks", chunks)
        .withColumn("side", F.pmod(F.xxhash64(row_id), F.col("_chunks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
        .withColumn("cell", F.least("side", "_other") * F.col("_chunks") + F.greatest("side", "_other"))
        .drop("_chunks", "_other")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def range_bucket(value: Column, bounds: Sequence[float]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found by a step over blocks, then within one."""
    step = max(1, round(len(bounds) ** 0.5))
    blocks = F.array(*map(F.lit, bounds[step - 1 :: step])).cast("array<double>")
    every = F.array(*map(F.lit, bounds)).cast("array<double>")
    passed = lambda array: F.size(F.filter(array, lambda b: b <= value))
    return let(passed(blocks) * step, lambda at: at + passed(F.slice(every, at + 1, F.lit(step))))
