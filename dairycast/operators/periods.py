"""Sales profiles of any period from stored monthly summaries.

A month's summary is one row: exact counts and totals, and a mergeable
sketch of each kind of code.  Longer periods add up the rows and unite the
sketches, so a code seen in several months counts once and no sale line is
read again.  Summaries of late lines merge with the stored ones alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.functions.calendar import month_start

#: Codes whose distinct values are estimated, and the estimates' names.
CODES = {"customer_code": "n_customers", "item_code": "n_items", "route_code": "n_routes"}
TOTALS = ("n_rows", "total_sales_qty", "total_stales_qty", "total_net_qty")
#: Logarithm of a sketch's slots: 2**14 of them estimate within about 2 %, few codes exactly.
SLOTS = 14


def monthly_summaries(clean: DataFrame) -> DataFrame:
    """One summary row per sale month of clean sale rows."""
    return clean.groupBy(month_start("sale_date").alias("ds")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("sales_qty").alias("total_sales_qty"), F.sum("stales_qty").alias("total_stales_qty"),
        F.sum("net_qty").alias("total_net_qty"), *[F.hll_sketch_agg(c, F.lit(SLOTS)).alias(n) for c, n in CODES.items()])


def united(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries of the same period as one, sketches still mergeable."""
    return summaries.groupBy(*by).agg(*[F.sum(c).alias(c) for c in TOTALS], *[F.hll_union_agg(n).alias(n) for n in CODES.values()])


def store_summaries(clean: DataFrame, path: str) -> DataFrame:
    """Write the monthly summaries of ``clean``, replacing earlier ones, and return them as stored."""
    summaries = monthly_summaries(clean)
    summaries.write.mode("overwrite").parquet(path)
    return clean.sparkSession.read.schema(summaries.schema).parquet(path)


def profile_by_period(summaries: DataFrame) -> DataFrame:
    """The profile of every month, quarter and year with sales, and of all time, whose start is the first month's."""
    periods = F.array(*[
        F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in (
            ("month", F.col("ds")), ("quarter", F.trunc("ds", "quarter")), ("year", F.trunc("ds", "year")), ("all", F.lit(None).cast("date")))
    ])
    first = summaries.agg(F.min("ds")).scalar()
    found = united(summaries.select("*", F.inline(periods)), "period", "start")
    return found.select(
        "period", F.coalesce("start", first).alias("period_start"), "n_rows", *[F.hll_sketch_estimate(n).alias(n) for n in CODES.values()],
        "total_sales_qty", "total_stales_qty", "total_net_qty")
