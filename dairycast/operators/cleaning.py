"""Cleaning of raw sale lines.

Every column is typed and each line judged, whether it is kept and why not, by
one set of expressions.  Clean rows, quarantined rows and the parse reports
are filters and projections over them, so each is one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.functions.parsing import (
    MISSING_TOKENS,
    net_quantity,
    parse_dayfirst_date,
    parse_quantity,
    present,
)

CLEAN_COLUMNS = (
    "batch_id", "line_no", "sale_date", "item_code", "route_code", "customer_code",
    "sales_qty", "stales_qty", "net_qty",
)

#: Reasons for dropping a line, in the order the checks are applied.
REJECT_REASONS = ("no_date", "no_item", "no_customer", "no_sales")


def typed_values() -> list[Column]:
    """The raw text columns' typed values, under the same names."""
    return [
        parse_dayfirst_date("sale_date").alias("sale_date"),
        *[present(c).alias(c) for c in ("item_code", "route_code", "customer_code")],
        parse_quantity("sales_qty").alias("sales_qty"),
        F.coalesce(parse_quantity("stales_qty"), F.lit(0.0)).alias("stales_qty"),
    ]


def reject_reason() -> Column:
    """Why a line with these typed values is dropped; NULL if it is kept."""
    return (
        F.when(F.col("sale_date").isNull(), F.lit("no_date"))
        .when(F.col("item_code").isNull(), F.lit("no_item"))
        .when(F.col("customer_code").isNull(), F.lit("no_customer"))
        .when(F.col("sales_qty").isNull(), F.lit("no_sales"))
    )


def typed_sales(raw: DataFrame, *others: str) -> DataFrame:
    """Raw text columns next to their typed values and the rejection reason; ``others`` are kept as they are."""
    typed = raw.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.col("sale_date").alias("sale_date_text"),
        F.col("item_code").alias("item_text"),
        F.col("customer_code").alias("customer_text"),
        F.col("sales_qty").alias("sales_text"),
        F.col("stales_qty").alias("stales_text"),
        *typed_values(),
        *others,
    )
    # A step of its own, so that the reason reads the typed values instead of parsing the text again.
    kept = [c for c in typed.columns if c not in others]
    return typed.select(*kept, reject_reason().alias("reason"), *others)


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed, complete sale rows with ``net_qty = max(sales - stales, 0)`` per row.

    Rows lacking a date, item, customer or sales quantity are dropped; a
    missing route stays NULL; repeated lines all stay; codes keep case and
    spaces exactly as typed.
    """
    # The values come out of a struct: a filter on plain columns would be moved
    # below them, and below joins, and parse the text of every line once more.
    typed = raw.select(
        F.col("batch_id").cast("bigint").alias("batch_id"),
        F.col("line_no").cast("int").alias("line_no"),
        F.inline(F.array(F.struct(*typed_values()))),
    )
    return typed.where(reject_reason().isNull()).select(
        *CLEAN_COLUMNS[:-1], net_quantity("sales_qty", "stales_qty").alias("net_qty")
    )


def rejected_sales_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, with the first failing check as reason."""
    typed = typed_sales(raw).where(F.col("reason").isNotNull())
    return typed.select(
        "batch_id",
        "line_no",
        "reason",
        F.col("sale_date_text").alias("sale_date"),
        F.col("item_text").alias("item_code"),
        F.col("customer_text").alias("customer_code"),
        F.col("sales_text").alias("sales_qty"),
    )


def parse_sale_dates(raw: DataFrame) -> DataFrame:
    """Every raw line's typed date text next to the date it parses to (or NULL)."""
    return typed_sales(raw).select("batch_id", "line_no", "sale_date_text", "sale_date")


def parse_quantities(raw: DataFrame) -> DataFrame:
    """Every raw line's quantity texts next to their parsed values."""
    return typed_sales(raw).select(
        "batch_id", "line_no", "sales_text", "stales_text", "sales_qty", "stales_qty"
    )


# DuckDB statement of the same cleaning rules, used to test the Spark plan.
_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END"


def _strip_sql(c: str) -> str:
    return f"regexp_replace({_present_sql(c)}, '^\\s+|\\s+$', '', 'g')"


_DATE_SQL = """CASE
  WHEN regexp_full_match(d, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})') THEN
    try_strptime(regexp_extract(d, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 3) || '-' || regexp_extract(d, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 2) || '-' || regexp_extract(d, '([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})', 1), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})') THEN
    try_strptime(regexp_extract(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' || regexp_extract(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2) || '-' || regexp_extract(d, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), '%Y-%m-%d')::DATE
  WHEN regexp_full_match(d, '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})') THEN
    try_strptime(d, '%Y-%m-%d')::DATE
END"""


def _number_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST({c} AS DOUBLE) END"


#: All raw lines with typed values and rejection reason (DuckDB).
TYPED_SALES_SQL = f"""
WITH stripped AS (
  SELECT batch_id, line_no,
         sale_date AS sale_date_text, item_code AS item_text, customer_code AS customer_text,
         sales_qty AS sales_text, stales_qty AS stales_text,
         {_strip_sql('sale_date')} AS d,
         {_present_sql('item_code')} AS item_code,
         {_present_sql('route_code')} AS route_code,
         {_present_sql('customer_code')} AS customer_code,
         {_strip_sql('sales_qty')} AS s_txt,
         {_strip_sql('stales_qty')} AS st_txt
  FROM dairy_sales
), typed AS (
  SELECT *, {_DATE_SQL} AS sale_date,
         {_number_sql('s_txt')} AS sales_qty,
         coalesce({_number_sql('st_txt')}, 0.0) AS stales_qty
  FROM stripped
)
SELECT *, CASE WHEN sale_date IS NULL THEN 'no_date'
               WHEN item_code IS NULL THEN 'no_item'
               WHEN customer_code IS NULL THEN 'no_customer'
               WHEN sales_qty IS NULL THEN 'no_sales' END AS reason
FROM typed
"""

#: Clean sale rows (DuckDB).
CLEAN_SALES_SQL = f"""
SELECT batch_id, line_no, sale_date, item_code, route_code, customer_code,
       sales_qty, stales_qty, greatest(sales_qty - stales_qty, 0.0) AS net_qty
FROM ({TYPED_SALES_SQL}) t WHERE reason IS NULL
"""

REJECTED_SALES_LINES_SQL = f"""
SELECT batch_id, line_no, reason, sale_date_text AS sale_date, item_text AS item_code,
       customer_text AS customer_code, sales_text AS sales_qty
FROM ({TYPED_SALES_SQL}) t WHERE reason IS NOT NULL
"""

PARSE_SALE_DATES_SQL = f"""
SELECT batch_id, line_no, sale_date_text, sale_date FROM ({TYPED_SALES_SQL}) t
"""

PARSE_QUANTITIES_SQL = f"""
SELECT batch_id, line_no, sales_text, stales_text, sales_qty, stales_qty FROM ({TYPED_SALES_SQL}) t
"""


def with_clean_sales(sql: str) -> str:
    """Prefix a DuckDB statement over ``clean_sales`` with its definition."""
    return f"WITH clean_sales AS ({CLEAN_SALES_SQL})\n{sql}"
