"""Batch ingest of delivered sale lines: clean rows, quarantine and per-file counts.

Every line is parsed once and written to ``sales_lines``, partitioned by its
``outcome``: ``clean``, ``rejected`` (incomplete, with the reason) or ``broken``
(no readable record, with its full text).  The counts are computed from what
was written, so they describe exactly the stored table, and a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.functions.parsing import net_quantity
from dairycast.operators.cleaning import CLEAN_COLUMNS, typed_sales
from dairycast.session import settings
from dairycast.sources.sales_files import BROKEN_RECORD, as_raw_sales, read_sales_records

LINES_SCHEMA = (
    "batch_id bigint, line_no int, sale_date date, item_code string, route_code string, customer_code string, "
    "sales_qty double, stales_qty double, net_qty double, reason string, sale_date_text string, item_text string, "
    f"customer_text string, sales_text string, {BROKEN_RECORD} string, outcome string"
)


def lines_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/sales_lines"


def store_lines(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write raw lines by outcome and return them as stored.  Only lines that aren't clean keep their typed text."""
    whole = F.col(BROKEN_RECORD).isNull()
    outcome = F.when(~whole, "broken").when(F.col("reason").isNull(), "clean").otherwise("rejected")
    lines = typed_sales(raw, BROKEN_RECORD).withColumn("outcome", outcome).withColumn("net_qty", net_quantity("sales_qty", "stales_qty"))
    clean, rejected = F.col("outcome") == "clean", F.col("outcome") == "rejected"
    texts = ("reason", "sale_date_text", "item_text", "customer_text", "sales_text")
    stored = lines.select(
        "batch_id", "line_no", *[F.when(clean, F.col(c)).alias(c) for c in CLEAN_COLUMNS[2:]],
        *[F.when(rejected, F.col(c)).alias(c) for c in texts], BROKEN_RECORD, "outcome")
    # A task keeps one file open per outcome, instead of sorting all its lines by outcome in memory.
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        stored.write.mode("overwrite").partitionBy("outcome").parquet(lines_path(out_dir))
    return read_lines(spark, out_dir)


def read_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(lines_path(out_dir))


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean sales table; other outcomes' files aren't read."""
    return read_lines(spark, out_dir).where("outcome = 'clean'").select(*CLEAN_COLUMNS)


def read_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Incomplete lines with the first failing check as reason."""
    return read_lines(spark, out_dir).where("outcome = 'rejected'").select(
        "batch_id", "line_no", "reason", F.col("sale_date_text").alias("sale_date"), F.col("item_text").alias("item_code"),
        F.col("customer_text").alias("customer_code"), F.col("sales_text").alias("sales_qty"))


def read_broken(spark: SparkSession, out_dir: str) -> DataFrame:
    """Full text of the records that had too few or too many fields."""
    return read_lines(spark, out_dir).where("outcome = 'broken'").select("batch_id", "line_no", BROKEN_RECORD)


def ingest_sales(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Store the lines of ``sales`` below ``out_dir`` and count them per file.

    Fails before writing when a required column is missing.  Returns one row
    per ``batch_id``: lines read, kept and rejected, and the kept net quantity.
    """
    lines = store_lines(spark, as_raw_sales(sales).withColumn(BROKEN_RECORD, F.lit(None).cast("string")), out_dir)
    kept = F.count_if(F.col("outcome") == "clean")
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows_read"), kept.alias("rows_kept"), (F.count(F.lit(1)) - kept).alias("rows_rejected"),
        F.coalesce(F.sum("net_qty"), F.lit(0.0)).alias("net_qty"))


def import_sales_csv(spark: SparkSession, path: str, out_dir: str, multi_line: bool = False) -> DataFrame:
    """Import headed CSV files of any size below ``out_dir``, setting broken records aside.

    Fails before writing when a required header is missing.  Returns one row
    per ``batch_id``: all records, the broken ones, the lines kept as clean and
    their net quantity.
    """
    lines = store_lines(spark, read_sales_records(spark, path, multi_line), out_dir)
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("outcome") == "broken").alias("broken"),
        F.count_if(F.col("outcome") == "clean").alias("rows_kept"), F.coalesce(F.sum("net_qty"), F.lit(0.0)).alias("net_qty"))
