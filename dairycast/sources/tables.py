"""Load the distributor's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dairycast.session import file_stamp

#: Files of each table as they were when this process last read it.
_SEEN: dict[str, tuple] = {}

#: Largest table of sale lines that is spread over the cores after reading, about one file split.
SPREAD_BYTES = 128 << 20

RAW_SALES_COLUMNS = (
    "batch_id", "line_no", "sale_date", "item_code", "route_code", "customer_code",
    "sales_qty", "stales_qty", "invoice_no", "amount", "remarks",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan.

    If the table's files have changed since the last read, whatever the session
    has cached of them is dropped first.
    """
    path = table_path(base_dir, name)
    stamp = file_stamp(spark, path)
    if _SEEN.setdefault(path, stamp) != stamp:
        spark.catalog.refreshByPath(path)
        _SEEN[path] = stamp
    return spark.read.parquet(path)


def dairy_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sale lines, spread over the cluster's cores if the table is small.

    A table of up to ``SPREAD_BYTES`` may be a single Parquet row group, which
    one task would parse.  The spread has no key, so a hot customer cannot
    gather in one task.  A larger table is never shuffled here: Spark's file
    settings decide how it is split.
    """
    lines = load(spark, base_dir, "dairy_sales")
    size = sum(length for _, length, _ in _SEEN[table_path(base_dir, "dairy_sales")])
    return lines.repartition(spark.sparkContext.defaultParallelism) if size <= SPREAD_BYTES else lines


def sales_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "sales_batches")


def route_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "route_master")


def item_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return load(spark, base_dir, "item_catalog")
