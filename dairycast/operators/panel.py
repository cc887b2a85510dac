"""Demand roll-ups of clean sales: the monthly panel and the sales profile.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
customer holding a large share of the lines is combined inside each input
task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.config import SERIES_KEYS
from dairycast.functions.calendar import calendar_columns, month_index, month_start
from dairycast.functions.metrics import stale_rate
from dairycast.operators.cleaning import with_clean_sales

PANEL_COLUMNS = ("customer_code", "item_code", "ds", "y", "year", "month", "quarter")


def eda_summary(clean: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One-row profile: date range, rows, distinct codes and quantity totals.

    With ``approximate`` the distinct counts are HyperLogLog++ estimates of
    relative standard deviation ``rsd``, which needs no shuffle of the codes.
    Exact ones are taken over one row per combination of codes instead of all.
    """
    if not approximate:
        return _exact_summary(clean)
    distinct = lambda c: F.approx_count_distinct(c, rsd)
    return clean.agg(
        F.min("sale_date").alias("date_min"),
        F.max("sale_date").alias("date_max"),
        F.count(F.lit(1)).alias("n_rows"),
        distinct("customer_code").cast("bigint").alias("n_customers"),
        distinct("item_code").cast("bigint").alias("n_items"),
        distinct("route_code").cast("bigint").alias("n_routes"),
        F.sum("sales_qty").alias("total_sales_qty"),
        F.sum("stales_qty").alias("total_stales_qty"),
        F.sum("net_qty").alias("total_net_qty"),
    )


def _exact_summary(clean: DataFrame) -> DataFrame:
    totals = ("sales_qty", "stales_qty", "net_qty")
    codes = clean.groupBy("customer_code", "item_code", "route_code").agg(
        F.min("sale_date").alias("first"), F.max("sale_date").alias("last"), F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in totals])
    return codes.agg(
        F.min("first").alias("date_min"), F.max("last").alias("date_max"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        *[F.count_distinct(f"{c}_code").alias(f"n_{c}s") for c in ("customer", "item", "route")], *[F.sum(c).alias(f"total_{c}") for c in totals])


def daily_demand(clean: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Net quantity per series and sale day."""
    return clean.groupBy(*keys, "sale_date").agg(F.sum("net_qty").alias("net_qty"))


def monthly_demand(clean: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The monthly panel: net quantity per series and month start ``ds``.

    Sparse: a month without clean rows is absent.  Summing straight to the
    month (not day then month) saves a shuffle.
    """
    monthly = clean.groupBy(*keys, month_start("sale_date").alias("ds")).agg(
        F.sum("net_qty").alias("y")
    )
    return monthly.select(*keys, "ds", "y", *[v.alias(k) for k, v in calendar_columns("ds").items()])


def total_history(panel: DataFrame) -> DataFrame:
    """Total net demand per month over all series."""
    return panel.groupBy(F.col("ds").alias("MonthStart")).agg(F.sum("y").alias("Total_Net"))


def monthly_seasonality(history: DataFrame) -> DataFrame:
    """Mean of the monthly totals per month of year; each calendar month counts once."""
    return history.groupBy(F.month("MonthStart").cast("int").alias("month")).agg(
        F.avg("Total_Net").alias("avg_total_net")
    )


def stale_totals(clean: DataFrame) -> DataFrame:
    """One row: total sales, total stales and the overall stale rate."""
    totals = clean.agg(
        F.sum("sales_qty").alias("total_sales_qty"), F.sum("stales_qty").alias("total_stales_qty")
    )
    return totals.withColumn("stale_rate", stale_rate("total_sales_qty", "total_stales_qty"))


def stale_rate_by_route(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """Stale rate per route as typed, with depot and cold-chain flag from the route master.

    Lines are summed per route before the lookup, so the join sees one row
    per route instead of one per sale line.
    """
    per_route = clean.groupBy("route_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_qty").alias("total_sales_qty"),
        F.sum("stales_qty").alias("total_stales_qty"),
    )
    master = routes.select("route_code", "depot", "cold_chain")
    out = per_route.join(master, "route_code", "left")
    return out.select(
        "route_code", "depot", "cold_chain", "lines", "total_sales_qty", "total_stales_qty",
        stale_rate("total_sales_qty", "total_stales_qty").alias("stale_rate"),
    )


def stale_rate_by_depot(clean: DataFrame, routes: DataFrame) -> DataFrame:
    """Stale rate per depot, through the route master; routes it lacks form a NULL depot.

    Lines are summed per route first, so the lookup and the second roll-up
    see one row per route.
    """
    per_route = stale_rate_by_route(clean, routes)
    out = per_route.groupBy("depot").agg(
        F.count("route_code").alias("routes"),
        F.sum("lines").alias("lines"),
        F.sum("total_sales_qty").alias("total_sales_qty"),
        F.sum("total_stales_qty").alias("total_stales_qty"),
    )
    return out.withColumn("stale_rate", stale_rate("total_sales_qty", "total_stales_qty"))


def stale_rate_by_item(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stale rate per item as typed, with name, category and shelf life from the catalog."""
    per_item = clean.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_qty").alias("total_sales_qty"),
        F.sum("stales_qty").alias("total_stales_qty"),
    )
    master = catalog.select("item_code", "item_name", "category", "shelf_life_days")
    out = per_item.join(master, "item_code", "left")
    return out.select(
        "item_code", "item_name", "category", "shelf_life_days", "lines",
        "total_sales_qty", "total_stales_qty",
        stale_rate("total_sales_qty", "total_stales_qty").alias("stale_rate"),
    )


def regime(months: Column) -> Column:
    """How a series of so many months is forecast: without, with part of, or with a full buffer of its own."""
    return F.when(months <= 12, "short").when(months <= 23, "medium").otherwise("long")


def series_profile(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Length, span, gaps and forecast regime of every series."""
    prof = panel.groupBy(*keys).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"), F.count(F.lit(1)).alias("n_months")
    )
    span = (month_index("last_ds") - month_index("first_ds") + 1).cast("bigint")
    n = F.col("n_months")
    return prof.select(
        *keys, "first_ds", "last_ds", "n_months",
        span.alias("span_months"),
        (span - n).alias("gap_months"),
        F.greatest(n - 12, F.lit(0)).cast("bigint").alias("x_rows"),
        regime(n).alias("regime"),
    )


# DuckDB statements of the same roll-ups over the clean rows.
EDA_SUMMARY_SQL = with_clean_sales("""
SELECT min(sale_date) AS date_min, max(sale_date) AS date_max, count(*) AS n_rows,
       count(DISTINCT customer_code) AS n_customers, count(DISTINCT item_code) AS n_items,
       count(DISTINCT route_code) AS n_routes, sum(sales_qty) AS total_sales_qty,
       sum(stales_qty) AS total_stales_qty, sum(net_qty) AS total_net_qty
FROM clean_sales
""")

DAILY_DEMAND_SQL = with_clean_sales("""
SELECT customer_code, item_code, sale_date, sum(net_qty) AS net_qty
FROM clean_sales GROUP BY ALL
""")

MONTHLY_DEMAND_BODY_SQL = """
SELECT customer_code, item_code, CAST(date_trunc('month', sale_date) AS DATE) AS ds, sum(net_qty) AS y,
       CAST(year(date_trunc('month', sale_date)) AS INTEGER) AS year,
       CAST(month(date_trunc('month', sale_date)) AS INTEGER) AS month,
       CAST(quarter(date_trunc('month', sale_date)) AS INTEGER) AS quarter
FROM clean_sales GROUP BY customer_code, item_code, date_trunc('month', sale_date)
"""

MONTHLY_DEMAND_SQL = with_clean_sales(MONTHLY_DEMAND_BODY_SQL)


def with_panel(sql: str) -> str:
    """Prefix a DuckDB statement over ``panel`` with the clean rows and the panel."""
    return with_clean_sales(f", panel AS ({MONTHLY_DEMAND_BODY_SQL})\n{sql}")


TOTAL_HISTORY_SQL = with_panel("SELECT ds AS MonthStart, sum(y) AS Total_Net FROM panel GROUP BY ds")

MONTHLY_SEASONALITY_SQL = with_panel("""
SELECT CAST(month(MonthStart) AS INTEGER) AS month, avg(Total_Net) AS avg_total_net
FROM (SELECT ds AS MonthStart, sum(y) AS Total_Net FROM panel GROUP BY ds) h GROUP BY 1
""")

STALE_RATE_SQL = with_clean_sales("""
SELECT sum(sales_qty) AS total_sales_qty, sum(stales_qty) AS total_stales_qty,
       sum(stales_qty) / greatest(sum(sales_qty), 1.0) AS stale_rate
FROM clean_sales
""")

STALE_RATE_BY_ROUTE_SQL = with_clean_sales("""
SELECT c.route_code, r.depot, r.cold_chain, count(*) AS lines, sum(sales_qty) AS total_sales_qty,
       sum(stales_qty) AS total_stales_qty, sum(stales_qty) / greatest(sum(sales_qty), 1.0) AS stale_rate
FROM clean_sales c LEFT JOIN route_master r ON c.route_code = r.route_code
GROUP BY c.route_code, r.depot, r.cold_chain
""")

STALE_RATE_BY_DEPOT_SQL = with_clean_sales("""
SELECT r.depot, count(DISTINCT c.route_code) AS routes, count(*) AS lines, sum(sales_qty) AS total_sales_qty,
       sum(stales_qty) AS total_stales_qty, sum(stales_qty) / greatest(sum(sales_qty), 1.0) AS stale_rate
FROM clean_sales c LEFT JOIN route_master r ON c.route_code = r.route_code
GROUP BY r.depot
""")

STALE_RATE_BY_ITEM_SQL = with_clean_sales("""
SELECT c.item_code, i.item_name, i.category, i.shelf_life_days, count(*) AS lines,
       sum(sales_qty) AS total_sales_qty, sum(stales_qty) AS total_stales_qty,
       sum(stales_qty) / greatest(sum(sales_qty), 1.0) AS stale_rate
FROM clean_sales c LEFT JOIN item_catalog i ON c.item_code = i.item_code
GROUP BY c.item_code, i.item_name, i.category, i.shelf_life_days
""")

SERIES_PROFILE_SQL = with_panel("""
SELECT customer_code, item_code, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_months,
       (year(max(ds)) * 12 + month(max(ds))) - (year(min(ds)) * 12 + month(min(ds))) + 1 AS span_months,
       (year(max(ds)) * 12 + month(max(ds))) - (year(min(ds)) * 12 + month(min(ds))) + 1 - count(*) AS gap_months,
       greatest(count(*) - 12, 0) AS x_rows,
       CASE WHEN count(*) <= 12 THEN 'short' WHEN count(*) <= 23 THEN 'medium' ELSE 'long' END AS regime
FROM panel GROUP BY customer_code, item_code
""")
