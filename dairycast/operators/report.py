"""Report figures over a run's results: score diagnostics, top series, stock advice.

Scalars such as the score range come from scalar subqueries evaluated once;
the 40 histogram bins and the 200 density points are generated per score
row and summed, so no step gathers all scores into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dairycast.config import SERIES_KEYS
from dairycast.functions.metrics import error_term, safety_factor, stale_rate

HIST_BINS = 40
DENSITY_POINTS = 200


def _score_range(scores: DataFrame):
    s = scores.where(F.col("r2").isNotNull())
    stats = s.agg(F.min("r2").alias("lo"), F.max("r2").alias("hi"), F.count("r2").alias("n"))
    return s, stats


def r2_histogram(scores: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Counts of non-null per-series scores in ``bins`` equal-width bins over their range.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``; the last bin also holds the
    maximum.  Equal minimum and maximum widen the range by 0.5 each side.
    All bins are returned, empty ones with count 0.
    """
    s, stats = _score_range(scores)
    raw_lo, raw_hi = F.col("lo"), F.col("hi")
    edges = stats.select(
        F.when(raw_lo == raw_hi, raw_lo - 0.5).otherwise(raw_lo).alias("lo"),
        F.when(raw_lo == raw_hi, raw_hi + 0.5).otherwise(raw_hi).alias("hi"),
    ).where(F.col("lo").isNotNull())
    lo = edges.select("lo").scalar()
    hi = edges.select("hi").scalar()
    width = (hi - lo) / F.lit(float(bins))
    b = F.least(F.floor((F.col("r2") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = s.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("series_count"))
    grid = edges.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo", "hi")
    out = grid.join(counts, "bin", "left")
    w = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
        (F.col("lo") + F.col("bin") * w).alias("bin_end"),
        F.coalesce("series_count", F.lit(0)).cast("bigint").alias("series_count"),
    )


def r2_density(scores: DataFrame, points: int = DENSITY_POINTS, bins: int = HIST_BINS) -> DataFrame:
    """Gaussian kernel density of the scores on the histogram's count scale.

    Bandwidth is ``stddev_samp * n^(-1/5)``; the curve is evaluated at
    ``points`` evenly spaced values from the minimum to the maximum.  Needs at
    least two unequal scores, else returns no rows.
    """
    low, high, n, deviation = scores.agg(F.min("r2"), F.max("r2"), F.count("r2"), F.stddev_samp("r2")).first()
    if n < 2 or low == high:
        return scores.sparkSession.createDataFrame([], "point int, r2 double, density double")
    bandwidth, step = deviation * n**-0.2, (high - low) / (points - 1)
    at = [low + i * step for i in range(points)]
    # One sum per point, all in one pass over the scores.
    curve = scores.agg(F.array(*[F.sum(F.exp((F.col("r2") - r) ** 2 * (-0.5 / bandwidth**2))) for r in at]).alias("sums"))
    scale = (high - low) / bins / (bandwidth * math.sqrt(2 * math.pi))
    return curve.select(F.posexplode("sums").alias("at", "k")).select(
        (F.col("at") + 1).cast("int").alias("point"), (low + F.col("at") * step).alias("r2"), (F.col("k") * scale).alias("density"))


def exact_median(values: DataFrame, col: str, accuracy: int = 10000) -> DataFrame:
    """Exact median of a column without gathering the column into one task.

    An approximate percentile brackets the middle rank; the count below the
    bracket then locates the one or two middle values exactly, fetched with
    small ordered ``limit`` scans.  Returns one row with ``median`` (NULL
    when there are no values).
    """
    v = values.where(F.col(col).isNotNull()).select(F.col(col).alias("v"))
    spark = values.sparkSession
    n = v.count()
    if n == 0:
        return spark.createDataFrame([(None,)], "median double")
    guess = v.agg(F.percentile_approx("v", 0.5, accuracy)).first()[0]
    counts = v.agg(F.count_if(F.col("v") < F.lit(guess)), F.count_if(F.col("v") == F.lit(guess))).first()
    below, ties = int(counts[0]), int(counts[1])
    ranks = sorted({(n + 1) // 2, n // 2 + 1})

    def kth(k: int) -> float:
        # Values tied with the bracket are answered without fetching them, so
        # a score shared by many series never floods the driver.
        if below < k <= below + ties:
            return float(guess)
        if k > below + ties:
            rows = v.where(F.col("v") > F.lit(guess)).orderBy("v").limit(k - below - ties).collect()
        else:
            rows = v.where(F.col("v") < F.lit(guess)).orderBy(F.col("v").desc()).limit(below - k + 1).collect()
        return float(rows[-1][0])

    vals = [kth(k) for k in ranks]
    med = vals[0] if len(vals) == 1 else (vals[0] + vals[1]) / 2.0
    return spark.createDataFrame([(med,)], "median double")


def r2_summary(scores: DataFrame) -> DataFrame:
    """Counts of scored, negative and good (>= 0.5) series and the exact median score."""
    counts = scores.agg(
        F.count("r2").alias("n_scored"),
        F.count_if(F.col("r2") < 0).alias("n_below_0"),
        F.count_if(F.col("r2") >= 0.5).alias("n_at_least_half"),
    )
    med = exact_median(scores, "r2")
    return counts.select("n_scored", "n_below_0", "n_at_least_half",
                         med.select(F.col("median")).scalar().alias("median_r2"))


def top_series(yearly: DataFrame, k: int = 10, keys=SERIES_KEYS) -> DataFrame:
    """The ``k`` series with the largest forecast total over all years; ties by key."""
    totals = yearly.groupBy(*keys).agg(F.sum("yhat_yearly").alias("yhat_yearly"))
    order = [F.col("yhat_yearly").desc(), *[F.col(c).asc() for c in keys]]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *keys, "yhat_yearly")


def history_vs_forecast(history: DataFrame, total: DataFrame) -> DataFrame:
    """History and forecast monthly totals in one labelled table."""
    h = history.select(F.lit("history").alias("kind"), "MonthStart", F.col("Total_Net").alias("value"))
    f = total.select(F.lit("forecast").alias("kind"), "MonthStart", F.col("Total_Forecast").alias("value"))
    return h.unionByName(f)


def safety_stock_factor(stale: DataFrame, r2_overall: float | None) -> DataFrame:
    """One global safety-stock factor from the stale rate and the reported R-squared."""
    r2 = F.lit(r2_overall).cast("double")
    out = stale.select("stale_rate", r2.alias("r2_overall"), error_term(r2).alias("error_term"))
    return out.withColumn("safety_factor", safety_factor("stale_rate", "error_term"))


def weak_series(scores: DataFrame, profile: DataFrame, monthly: DataFrame, goal: float = 0.5,
                keys=SERIES_KEYS) -> DataFrame:
    """Series whose validation score is below the goal, with length and 12-month forecast."""
    weak = scores.where(F.col("r2").isNotNull() & (F.col("r2") < goal))
    totals = monthly.groupBy(*keys).agg(F.sum("yhat_monthly").alias("forecast_12m"))
    out = weak.join(profile.select(*keys, "n_months"), list(keys), "left").join(totals, list(keys), "left")
    return out.select(*keys, "r2", "n_months", "forecast_12m")


def safety_stock_by_series(clean: DataFrame, scores: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Safety-stock factor per series from its own stale rate and score."""
    rates = clean.groupBy(*keys).agg(F.sum("sales_qty").alias("_s"), F.sum("stales_qty").alias("_st"))
    out = scores.join(rates, list(keys), "left")
    rate = stale_rate("_s", "_st")
    return out.select(*keys, rate.alias("stale_rate"), "r2", error_term("r2").alias("error_term")).withColumn(
        "safety_factor", safety_factor("stale_rate", "error_term")
    )


def production_plan(monthly: DataFrame, last: DataFrame, stale_by_item: DataFrame, catalog: DataFrame, r2: float | None) -> DataFrame:
    """Forecast demand per item and month after the last sold month, with safety stock, in units and litres.

    Negative forecasts count as no demand.  ``last`` is the one-row table of
    the last month in the panel; products missing from the catalog have no
    litres.
    """
    demand = monthly.where(F.col("MonthStart") > last.scalar()).groupBy("item_code", "MonthStart").agg(
        F.count(F.lit(1)).alias("n_series"), F.sum(F.greatest("yhat_monthly", F.lit(0.0))).alias("forecast_qty"))
    rates = stale_by_item.select("item_code", safety_factor("stale_rate", error_term(F.lit(r2).cast("double"))).alias("safety_factor"))
    planned = demand.join(rates, "item_code", "left").join(catalog.select("item_code", "pack_size_ml"), "item_code", "left")
    plan = F.col("forecast_qty") * (1 + F.col("safety_factor"))
    return planned.select("item_code", "MonthStart", "n_series", "forecast_qty", "safety_factor",
                          plan.alias("plan_qty"), (plan * F.col("pack_size_ml") / 1000).alias("plan_litres"))


def route_capacity_plan(monthly: DataFrame, last: DataFrame, route_sales: DataFrame, routes: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Forecast load per delivery route and quarter, next to the route's busiest past quarter.

    A series' demand after the last sold month is split over its routes by
    their share of its sale lines.  ``route_sales`` holds ``lines`` and
    ``net_qty`` per series, route and ``quarter_start``.  Lines without a route
    count as one route with a null code.
    """
    demand = monthly.where(F.col("MonthStart") > last.scalar()).groupBy(*keys, "quarter").agg(
        F.sum(F.greatest("yhat_monthly", F.lit(0.0))).alias("_demand"))
    lines = route_sales.groupBy(*keys, "route_code").agg(F.sum("lines").alias("lines"))
    shares = lines.withColumn("_share", F.col("lines") / F.sum("lines").over(Window.partitionBy(*keys)))
    load = demand.join(shares, list(keys)).groupBy("route_code", "quarter").agg(
        F.sum(F.col("_demand") * F.col("_share")).alias("forecast_qty"))
    quarters = route_sales.groupBy("route_code", "quarter_start").agg(F.sum("net_qty").alias("net_qty"))
    peaks = quarters.groupBy(F.col("route_code").alias("_route")).agg(F.max("net_qty").alias("peak_past_qty"))
    out = load.join(peaks, F.col("route_code").eqNullSafe(F.col("_route"))).join(
        routes.select("route_code", "depot", "cold_chain"), "route_code", "left")
    return out.select("route_code", "quarter", "depot", "cold_chain", "forecast_qty", "peak_past_qty")
