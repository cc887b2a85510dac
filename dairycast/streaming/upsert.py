"""Merge newly received files into a stored monthly panel, without a rebuild.

A run takes the lines of files not yet merged, adds their monthly sums to the
months they touch, and records the files with the version that it publishes.
A file already merged is skipped, so rerunning a run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.operators import cleaning, panel
from dairycast.session import path_exists
from dairycast.sources.sales_files import as_raw_sales
from dairycast.streaming import store

FILES_SCHEMA = "batch_id bigint, version int"


def merged_files(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the files that published versions have merged."""
    if not path_exists(spark, f"{root}/files"):
        return spark.range(0).select(F.col("id").alias("batch_id"))
    last = store.last_published(spark, root)[0]
    return spark.read.schema(FILES_SCHEMA).parquet(f"{root}/files").where(F.col("version") <= last).select("batch_id")


def upsert_monthly_panel(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Merge the lines of not-yet-merged files of ``sales`` into the panel stored at ``root``.

    Returns the stored panel after the run.  Lines without a ``batch_id`` are
    refused before anything is written: no record could keep a later run from
    counting them again.
    """
    # One id per file is little to send to every task; otherwise all lines would be shuffled by file.
    lines = as_raw_sales(sales).join(F.broadcast(merged_files(spark, root)), "batch_id", "left_anti")
    files = lines.select("batch_id").distinct().persist()
    if not files.where("batch_id is null").isEmpty():
        raise ValueError("lines without a batch_id can't be merged once only; give each delivered file an id")
    if not files.isEmpty():
        version = store.last_published(spark, root)[0] + 1
        files.hint("rebalance").write.mode("overwrite").parquet(f"{root}/files/version={version}")
        store.add_sums(spark, root, version, panel.monthly_demand(cleaning.clean_sales(lines)))
    files.unpersist()
    return store.read_panel(spark, root)
