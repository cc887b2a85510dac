"""Headed sale files as delivered by depots.

A delivered file names its columns loosely (``item_code``, ``ITEM CODE``,
`` Date ``).  Headers are matched to the required ones after trimming,
title-casing and turning underscores into spaces; every column is read as
text so that the cleaning rules, not the reader, decide what a value means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Required headers of a sale file, and the column each one becomes.
REQUIRED_HEADERS = {
    "Date": "sale_date",
    "Item Code": "item_code",
    "Route Code": "route_code",
    "Customer Code": "customer_code",
    "Sales Quantity": "sales_qty",
    "Stales Quantity": "stales_qty",
}

#: Optional identifying columns kept when a file carries them.
OPTIONAL_HEADERS = {"Batch Id": "batch_id", "Line No": "line_no"}


#: Column with the text of records that are too short or too long.
BROKEN_RECORD = "broken_record"


class MissingColumnsError(ValueError):
    """A sale file lacks required columns; the message names all of them."""

    def __init__(self, missing: Sequence[str]):
        self.missing = list(missing)
        super().__init__(f"Missing columns: {self.missing}")


def normalize_header(name: str) -> str:
    """``' item_code '`` -> ``'Item Code'``; ``'ItemCode'`` stays one word."""
    return name.strip().title().replace("_", " ")


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def require_columns(df: DataFrame, names: Sequence[str] = tuple(REQUIRED_HEADERS)) -> DataFrame:
    """Raise :class:`MissingColumnsError` naming every absent column; no job runs."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df


def to_raw_sales(df: DataFrame) -> DataFrame:
    """Match loose headers and return the raw-sales columns, all as typed text.

    ``batch_id`` and ``line_no`` are kept when present, else NULL.
    """
    df = require_columns(normalize_headers(df))
    return df.select(*raw_sales_columns(df.columns))


def raw_sales_columns(headers: Sequence[str]) -> list[Column]:
    """The raw-sales columns of a table with normalised headers."""
    cols = []
    for header, name in OPTIONAL_HEADERS.items():
        typ = "bigint" if name == "batch_id" else "int"
        value = F.col(f"`{header}`").try_cast(typ) if header in headers else F.lit(None).cast(typ)
        cols.append(value.alias(name))
    return cols + [F.col(f"`{h}`").cast("string").alias(c) for h, c in REQUIRED_HEADERS.items()]


def read_sales_records(spark: SparkSession, path: str, multi_line: bool = False, drop_broken: bool = False) -> DataFrame:
    """Raw sale lines of headed CSV files, with ``broken_record`` on those of another length than the header.

    Every value stays text (no inference), quotes follow RFC 4180, and the
    cleaning rules, not the reader, decide what a value means.  A broken record
    keeps its whole text there, and of its values only ``batch_id`` and
    ``line_no`` should be trusted, as long as they come first.  Files of any size
    are split over tasks, unless ``multi_line`` allows line breaks in values.
    All files must share one header: another one fails instead of being misread.
    """
    options = {"header": True, "escape": '"', "multiLine": multi_line}
    header = spark.read.options(**options).csv(path).schema
    require_columns(normalize_headers(spark.createDataFrame([], header)))
    # Lengths can only be compared while no column is pruned.
    options |= {"enforceSchema": False, "columnPruning": False, "columnNameOfCorruptRecord": BROKEN_RECORD}
    options["mode"] = "DROPMALFORMED" if drop_broken else "PERMISSIVE"
    schema = header if drop_broken else StructType([*header, StructField(BROKEN_RECORD, StringType())])
    records = spark.read.options(**options).schema(schema).csv(path)
    named = records.toDF(*[c if c == BROKEN_RECORD else normalize_header(c) for c in records.columns])
    return named.select(*raw_sales_columns(named.columns), *[c for c in named.columns if c == BROKEN_RECORD])


def read_sales_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The whole records of :func:`read_sales_records`, without the broken ones."""
    return read_sales_records(spark, path, multi_line, drop_broken=True)


def check_sales_columns(df: DataFrame) -> DataFrame:
    """Check a raw-sales DataFrame for the required columns before any work.

    A requirement is met by the internal column name (``item_code``) or by a
    header that matches after normalisation (``ITEM CODE``).  Raises
    :class:`MissingColumnsError` naming every missing required header.
    """
    present = set(df.columns) | {normalize_header(c) for c in df.columns}
    missing = [h for h, c in REQUIRED_HEADERS.items() if h not in present and c not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df


def as_raw_sales(df: DataFrame) -> DataFrame:
    """Raw-sales columns of either an internal table or a loosely headed file."""
    check_sales_columns(df)
    if all(c in df.columns for c in REQUIRED_HEADERS.values()):
        return df
    return to_raw_sales(df)
