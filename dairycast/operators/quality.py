"""Data-quality reports over delivered files and master tables.

Every report first reduces sale lines to one row per file or code with a
partial aggregate, and only then joins a master table, so joins see small
inputs no matter how many lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.functions.calendar import month_index, month_start
from dairycast.operators.cleaning import with_clean_sales


def line_copies(raw: DataFrame) -> DataFrame:
    """Occurrences of each (batch_id, line_no) in the raw lines."""
    return raw.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("copies"))


def repeated_sales_lines(raw: DataFrame) -> DataFrame:
    """File lines delivered more than once, with their number of copies."""
    return line_copies(raw).where(F.col("copies") > 1)


def batch_reconciliation(raw: DataFrame, batches: DataFrame) -> DataFrame:
    """Stated versus actual line counts per file, including files the manifest lacks."""
    per_batch = line_copies(raw).groupBy("batch_id").agg(
        F.sum("copies").alias("actual_rows"), F.count(F.lit(1)).alias("distinct_lines")
    )
    manifest = batches.select("batch_id", "declared_rows", F.lit(True).alias("listed"))
    out = manifest.join(per_batch, "batch_id", "full_outer")
    in_manifest = F.coalesce(F.col("listed"), F.lit(False))
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    declared = F.col("declared_rows").cast("bigint")
    status = (
        F.when(~in_manifest, "not_in_manifest")
        .when(declared.isNull(), "unstated")
        .when(declared == actual, "match")
        .otherwise("mismatch")
    )
    return out.select(
        "batch_id",
        in_manifest.alias("in_manifest"),
        declared.alias("declared_rows"),
        actual.alias("actual_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint").alias("distinct_lines"),
        status.alias("status"),
    )


def arrival_lag_profile(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Lines and net quantity per sale month and months until the file arrived.

    Lines of files missing from the manifest have no arrival time and are left out.
    """
    per_file = clean.groupBy("batch_id", month_start("sale_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_qty").alias("net_qty")
    )
    arrivals = batches.select("batch_id", "received_at")
    joined = per_file.join(arrivals, "batch_id")
    lag = (month_index("received_at") - month_index("sale_month")).cast("int")
    return joined.groupBy("sale_month", lag.alias("lag_months")).agg(
        F.sum("lines").alias("lines"), F.sum("net_qty").alias("net_qty")
    )


def unknown_codes(clean: DataFrame, catalog: DataFrame, routes: DataFrame) -> DataFrame:
    """Item and route codes of clean sales that no master table lists (exact match).

    The lines are read once, summed per pair of codes, and only then per code.
    """
    pairs = clean.groupBy("item_code", "route_code").agg(F.count(F.lit(1)).alias("lines"), F.sum("net_qty").alias("net_qty"))
    codes = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_code").alias("code")) for kind in ("item", "route")])
    sold = pairs.select("lines", "net_qty", F.inline(codes)).where("code IS NOT NULL").groupBy("kind", "code").agg(
        F.sum("lines").alias("lines"), F.sum("net_qty").alias("net_qty"))
    known = catalog.select(F.lit("item").alias("kind"), F.col("item_code").alias("code")).unionByName(
        routes.select(F.lit("route").alias("kind"), F.col("route_code").alias("code")))
    return sold.join(known, ["kind", "code"], "left_anti")


def unused_catalog_items(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog items that no clean sale line names (exact match)."""
    sold = clean.select("item_code").distinct()
    return catalog.join(sold, "item_code", "left_anti").select("item_code", "item_name", "category")


# DuckDB statements of the same reports.
REPEATED_SALES_LINES_SQL = """
SELECT batch_id, line_no, count(*) AS copies FROM dairy_sales GROUP BY 1, 2 HAVING count(*) > 1
"""

BATCH_RECONCILIATION_SQL = """
WITH per_batch AS (
  SELECT batch_id, count(*) AS actual_rows, count(DISTINCT line_no) AS distinct_lines
  FROM dairy_sales GROUP BY batch_id
)
SELECT coalesce(m.batch_id, p.batch_id) AS batch_id,
       m.batch_id IS NOT NULL AS in_manifest,
       m.declared_rows,
       coalesce(p.actual_rows, 0) AS actual_rows,
       coalesce(p.distinct_lines, 0) AS distinct_lines,
       CASE WHEN m.batch_id IS NULL THEN 'not_in_manifest'
            WHEN m.declared_rows IS NULL THEN 'unstated'
            WHEN m.declared_rows = coalesce(p.actual_rows, 0) THEN 'match'
            ELSE 'mismatch' END AS status
FROM sales_batches m FULL OUTER JOIN per_batch p ON m.batch_id = p.batch_id
"""

ARRIVAL_LAG_PROFILE_SQL = with_clean_sales("""
SELECT CAST(date_trunc('month', c.sale_date) AS DATE) AS sale_month,
       CAST((year(b.received_at) * 12 + month(b.received_at)) - (year(c.sale_date) * 12 + month(c.sale_date)) AS INTEGER) AS lag_months,
       count(*) AS lines, sum(c.net_qty) AS net_qty
FROM clean_sales c JOIN sales_batches b ON c.batch_id = b.batch_id
GROUP BY 1, 2
""")

UNKNOWN_CODES_SQL = with_clean_sales("""
SELECT 'item' AS kind, item_code AS code, count(*) AS lines, sum(net_qty) AS net_qty
FROM clean_sales WHERE item_code NOT IN (SELECT item_code FROM item_catalog) GROUP BY item_code
UNION ALL
SELECT 'route' AS kind, route_code AS code, count(*) AS lines, sum(net_qty) AS net_qty
FROM clean_sales WHERE route_code IS NOT NULL AND route_code NOT IN (SELECT route_code FROM route_master)
GROUP BY route_code
""")

UNUSED_CATALOG_ITEMS_SQL = with_clean_sales("""
SELECT item_code, item_name, category FROM item_catalog
WHERE item_code NOT IN (SELECT item_code FROM clean_sales)
""")


def depot_month_coverage(clean: DataFrame, batches: DataFrame) -> DataFrame:
    """Days with sales of every depot in every month, so that missing files aren't taken for low demand.

    Lines are counted per file and day before the manifest is looked up.  Every
    depot has a row for every month in which any depot sold; files that the
    manifest lacks form a null depot.
    """
    daily = clean.groupBy("batch_id", "sale_date").agg(F.count(F.lit(1)).alias("lines"))
    sold = daily.join(batches.select("batch_id", "depot"), "batch_id", "left").groupBy(
        "depot", F.trunc("sale_date", "month").alias("sale_month"), "sale_date").agg(F.sum("lines").alias("lines"))
    found = sold.groupBy("depot", "sale_month").agg(
        F.count("sale_date").alias("days_with_sales"), F.max("sale_date").alias("last_sale_date"), F.sum("lines").alias("lines"))
    months = found.agg(F.sort_array(F.collect_set("sale_month")).alias("months"))
    grid = found.select("depot").distinct().select("depot", F.explode(months.scalar()).alias("sale_month"))
    same = grid["depot"].eqNullSafe(found["depot"]) & (grid["sale_month"] == found["sale_month"])
    return grid.join(found, same, "left").select(
        grid["depot"], grid["sale_month"], F.day(F.last_day(grid["sale_month"])).alias("days_in_month"),
        F.coalesce("days_with_sales", F.lit(0)).cast("int").alias("days_with_sales"), "last_sale_date",
        F.coalesce("lines", F.lit(0)).alias("lines"))


DEPOT_MONTH_COVERAGE_SQL = with_clean_sales("""
, rows AS (SELECT b.depot, date_trunc('month', c.sale_date)::DATE AS sale_month, c.sale_date
           FROM clean_sales c LEFT JOIN sales_batches b ON c.batch_id = b.batch_id),
grid AS (SELECT * FROM (SELECT DISTINCT depot FROM rows) CROSS JOIN (SELECT DISTINCT sale_month FROM rows))
SELECT g.depot, g.sale_month, day(last_day(g.sale_month))::INT AS days_in_month,
       count(DISTINCT r.sale_date)::INT AS days_with_sales, max(r.sale_date) AS last_sale_date, count(r.sale_date) AS lines
FROM grid g LEFT JOIN rows r ON g.depot IS NOT DISTINCT FROM r.depot AND g.sale_month = r.sale_month
GROUP BY g.depot, g.sale_month
""")
