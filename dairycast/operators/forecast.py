"""Recursive twelve-month forecast of every customer x item series.

Each series becomes one state row: origin (its last month), a buffer seeded
with its last twelve training-frame values, its code shares and the twelve
monthly fallback levels of its item.  All lookups are joins done once,
before the recursion.  A step derives the features from the buffer, scores
them and appends the prediction; it is a narrow projection over the state
rows, so the number of Spark jobs depends on the horizon, not on the number
of series.

For a linear scorer the whole recursion is one ``aggregate`` fold per row.
For an MLlib model the steps are chained projections around ``transform``,
with the lineage cut by a reliable checkpoint every few steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dairycast.config import HISTORY_FEATURES, LAGS, SERIES_KEYS
from dairycast.functions.calendar import calendar_columns, month_offset, quarter_label
from dairycast.operators.features import with_frame
from dairycast.operators.panel import with_panel
from dairycast.operators.scoring import LinearScorer


def forecast_origin(panel: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Last observed month and number of panel rows of every series."""
    return panel.groupBy(*keys).agg(F.max("ds").alias("origin"), F.count(F.lit(1)).alias("n_months"))


def item_month_profile(panel: DataFrame) -> DataFrame:
    """Mean ``y`` per item and month of year over all customers and years."""
    return panel.groupBy("item_code", "month").agg(
        F.avg("y").alias("mean_y"), F.count(F.lit(1)).alias("n_rows")
    )


def item_default_level(profile: DataFrame) -> DataFrame:
    """Unweighted mean of an item's month-of-year means."""
    return profile.groupBy("item_code").agg(F.avg("mean_y").alias("default_y"))


def fallback_level(profile: DataFrame) -> DataFrame:
    """Twelve cold-start levels per item: its month-of-year mean, else its default level."""
    months = item_default_level(profile).select(
        "item_code", "default_y", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )
    out = months.join(profile.select("item_code", "month", "mean_y"), ["item_code", "month"], "left")
    return out.select(
        "item_code",
        F.col("month").cast("int").alias("month"),
        F.coalesce("mean_y", "default_y").alias("fallback_y"),
        F.col("mean_y").isNotNull().alias("from_profile"),
    )


def recent_history(x: DataFrame, n: int = 12, keys=SERIES_KEYS) -> DataFrame:
    """The last ``n`` training-frame values of each series, oldest first."""
    w = Window.partitionBy(*keys).orderBy(F.col("ds").desc())
    last = x.select(*keys, "ds", "y", F.row_number().over(w).alias("_rn")).where(F.col("_rn") <= n)
    grouped = last.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("ds", "y"))).alias("_h"))
    return grouped.select(
        *keys,
        F.transform("_h", lambda s: s["y"]).alias("history"),
        F.transform("_h", lambda s: s["ds"]).alias("months"),
    )


def item_fallback_array(fallback: DataFrame) -> DataFrame:
    """Per item, its twelve fallback levels as an array indexed by month of year."""
    grouped = fallback.groupBy("item_code").agg(
        F.array_sort(F.collect_list(F.struct("month", "fallback_y"))).alias("_f")
    )
    return grouped.select("item_code", F.transform("_f", lambda s: s["fallback_y"]).alias("fallback"))


def forecast_state(panel: DataFrame, x: DataFrame, keys=SERIES_KEYS, seed_from: str = "frame") -> DataFrame:
    """Starting state of every panel series, including series without frame rows.

    The buffer is seeded with the last twelve values of the training frame
    (``seed_from="frame"``) or of the panel (``"panel"``), which gives series
    with 13 to 23 months a full buffer.
    """
    if seed_from not in ("frame", "panel"):
        raise ValueError(f"seed_from must be 'frame' or 'panel', not {seed_from!r}")
    origins = forecast_origin(panel, keys)
    seeds = recent_history(x if seed_from == "frame" else panel, 12, keys).select(*keys, "history")
    cust = x.groupBy("customer_code").agg(F.first("customer_code_freq").alias("customer_share"))
    item = x.groupBy("item_code").agg(F.first("item_code_freq").alias("item_share"))
    fallback = item_fallback_array(fallback_level(item_month_profile(panel)))
    state = (
        origins.join(seeds, list(keys), "left")
        .join(cust, "customer_code", "left")
        .join(item, "item_code", "left")
        .join(fallback, "item_code", "left")
    )
    return state.select(
        *keys,
        "origin",
        F.coalesce("history", F.array().cast("array<double>")).alias("seed"),
        F.coalesce("customer_share", F.lit(0.0)).alias("customer_share"),
        F.coalesce("item_share", F.lit(0.0)).alias("item_share"),
        "fallback",
    )


def future_calendar(origins: DataFrame, horizon: int = 12, keys=SERIES_KEYS) -> DataFrame:
    """The ``horizon`` months after each series' own origin, with calendar fields."""
    steps = origins.select(*keys, "origin", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    month = month_offset("origin", F.col("h"))
    out = steps.select(*keys, F.col("h").cast("int").alias("h"), month.alias("MonthStart"))
    return out.select("*", *[v.alias(k) for k, v in calendar_columns("MonthStart").items()],
                      quarter_label("MonthStart").alias("quarter_label"))


def fallback_steps(origins: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Number of leading forecast steps that use the item fallback level."""
    seed_len = F.least(F.lit(12), F.greatest(F.lit(0), F.col("n_months") - 12)).cast("int")
    return origins.select(*keys, "n_months", seed_len.alias("seed_len"), (F.lit(12) - seed_len).alias("fallback_steps"))


def _mean_of_last(buf: Column, k: int) -> Column:
    total = F.try_element_at(buf, F.lit(-k))
    for i in range(k - 1, 0, -1):
        total = total + F.try_element_at(buf, F.lit(-i))
    return total / F.lit(float(k))


def step_features(buf: Column, target: Column, fallback: Column, customer_share: Column, item_share: Column) -> dict[str, Column]:
    """Features of one forecast step from the buffer of known and predicted values.

    Lags are the k-th last buffer values and rolling means the means of the
    last 3 and 6.  A buffer shorter than 12 cannot give ``lag_12``; then all
    seven history features take the item's fallback level for the target
    month of year.
    """
    n = F.size(buf)
    month = F.month(target)
    level = F.try_element_at(fallback, month)
    hist = {f"lag_{k}": F.try_element_at(buf, F.lit(-k)) for k in LAGS}
    hist["rolling_3"] = _mean_of_last(buf, 3)
    hist["rolling_6"] = _mean_of_last(buf, 6)
    feats = {name: F.when(n >= 12, hist[name]).otherwise(level) for name in HISTORY_FEATURES}
    feats["year"] = F.year(target).cast("double")
    feats["month"] = month.cast("double")
    feats["quarter"] = F.quarter(target).cast("double")
    feats["customer_code_freq"] = customer_share
    feats["item_code_freq"] = item_share
    return feats


def _forecast_rows(state: DataFrame, preds: Column, keys=SERIES_KEYS) -> DataFrame:
    exploded = state.select(*keys, "origin", F.posexplode(preds).alias("_pos", "yhat_monthly"))
    month = month_offset("origin", F.col("_pos") + 1)
    return exploded.select(
        *keys,
        month.alias("MonthStart"),
        "yhat_monthly",
        quarter_label(month).alias("quarter"),
        F.year(month).cast("int").alias("year"),
    )


def forecast_linear(state: DataFrame, scorer: LinearScorer, horizon: int = 12, floor: float | None = None, keys=SERIES_KEYS) -> DataFrame:
    """The recursion as one ``aggregate`` fold per series: no shuffle and one job."""

    def step(buf: Column, h: Column) -> Column:
        target = F.add_months(F.col("origin"), h)
        feats = step_features(buf, target, F.col("fallback"), F.col("customer_share"), F.col("item_share"))
        yhat = scorer.expression(feats)
        if floor is not None:
            yhat = F.greatest(yhat, F.lit(float(floor)))
        return F.array_append(buf, yhat)

    final = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("seed"), step)
    preds = F.slice(final, F.size(F.col("seed")) + 1, horizon)
    return _forecast_rows(state.withColumn("_preds", preds), F.col("_preds"), keys)


def forecast_stepwise(state: DataFrame, scorer, horizon: int = 12, floor: float | None = None,
                      checkpoint_every: int = 3, keys=SERIES_KEYS) -> DataFrame:
    """The recursion as ``horizon`` chained scoring steps, for any scorer.

    The lineage is cut with a reliable checkpoint (to the session's shared
    checkpoint folder) every ``checkpoint_every`` steps, so a lost executor
    recomputes at most a few steps and the plan stays small.
    """
    from dairycast.session import checkpoint_dir

    if checkpoint_every:
        checkpoint_dir(state.sparkSession)
    cur = state.select(*keys, "origin", "seed", "fallback", "customer_share", "item_share",
                       F.col("seed").alias("_buf"))
    for h in range(1, horizon + 1):
        target = F.add_months(F.col("origin"), F.lit(h))
        feats = step_features(F.col("_buf"), target, F.col("fallback"), F.col("customer_share"), F.col("item_share"))
        with_feats = cur.select("*", *[v.alias(k) for k, v in feats.items()])
        scored = scorer.score(with_feats, "_yhat")
        yhat = F.col("_yhat")
        if floor is not None:
            yhat = F.greatest(yhat, F.lit(float(floor)))
        cur = scored.select(*keys, "origin", "seed", "fallback", "customer_share", "item_share",
                            F.array_append(F.col("_buf"), yhat).alias("_buf"))
        if checkpoint_every and h % checkpoint_every == 0 and h < horizon:
            cur = cur.checkpoint(eager=True)
    preds = F.slice(F.col("_buf"), F.size(F.col("seed")) + 1, horizon)
    return _forecast_rows(cur.withColumn("_preds", preds), F.col("_preds"), keys)


def forecast_monthly(state: DataFrame, scorer, horizon: int = 12, floor: float | None = None, keys=SERIES_KEYS) -> DataFrame:
    """Exactly ``horizon`` forecast rows per series; predictions are appended to the buffer."""
    if isinstance(scorer, LinearScorer):
        return forecast_linear(state, scorer, horizon, floor, keys)
    return forecast_stepwise(state, scorer, horizon, floor, keys=keys)


def forecast_quarterly(monthly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Forecast totals per series and calendar quarter; partial quarters stay."""
    return monthly.groupBy(*keys, "quarter").agg(F.sum("yhat_monthly").alias("yhat_quarterly"))


def forecast_yearly(monthly: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """Forecast totals per series and calendar year; partial years stay."""
    return monthly.groupBy(*keys, "year").agg(F.sum("yhat_monthly").alias("yhat_yearly"))


def total_forecast(monthly: DataFrame) -> DataFrame:
    """Total forecast per month over all series."""
    return monthly.groupBy("MonthStart").agg(F.sum("yhat_monthly").alias("Total_Forecast"))


# DuckDB statements of the forecast state.
FORECAST_ORIGIN_SQL = with_panel("""
SELECT customer_code, item_code, max(ds) AS origin, count(*) AS n_months FROM panel GROUP BY 1, 2
""")

ITEM_MONTH_PROFILE_SQL = with_panel("""
SELECT item_code, month, avg(y) AS mean_y, count(*) AS n_rows FROM panel GROUP BY 1, 2
""")

ITEM_DEFAULT_LEVEL_SQL = with_panel("""
SELECT item_code, avg(mean_y) AS default_y
FROM (SELECT item_code, month, avg(y) AS mean_y FROM panel GROUP BY 1, 2) p GROUP BY 1
""")

FALLBACK_BODY_SQL = """
SELECT d.item_code, CAST(m.month AS INTEGER) AS month, coalesce(p.mean_y, d.default_y) AS fallback_y,
       p.mean_y IS NOT NULL AS from_profile
FROM (SELECT item_code, avg(mean_y) AS default_y
      FROM (SELECT item_code, month, avg(y) AS mean_y FROM panel GROUP BY 1, 2) q GROUP BY 1) d
CROSS JOIN range(1, 13) m(month)
LEFT JOIN (SELECT item_code, month, avg(y) AS mean_y FROM panel GROUP BY 1, 2) p
  ON p.item_code = d.item_code AND p.month = m.month
"""

FALLBACK_LEVEL_SQL = with_panel(FALLBACK_BODY_SQL)

FUTURE_CALENDAR_SQL = with_panel("""
SELECT customer_code, item_code, CAST(h AS INTEGER) AS h,
       CAST(origin + to_months(CAST(h AS INTEGER)) AS DATE) AS MonthStart,
       CAST(year(origin + to_months(CAST(h AS INTEGER))) AS INTEGER) AS year,
       CAST(month(origin + to_months(CAST(h AS INTEGER))) AS INTEGER) AS month,
       CAST(quarter(origin + to_months(CAST(h AS INTEGER))) AS INTEGER) AS quarter,
       CAST(year(origin + to_months(CAST(h AS INTEGER))) AS VARCHAR) || 'Q'
         || CAST(quarter(origin + to_months(CAST(h AS INTEGER))) AS VARCHAR) AS quarter_label
FROM (SELECT customer_code, item_code, max(ds) AS origin FROM panel GROUP BY 1, 2) o
CROSS JOIN range(1, 13) t(h)
""")

FALLBACK_STEPS_SQL = with_panel("""
SELECT customer_code, item_code, count(*) AS n_months,
       CAST(least(12, greatest(0, count(*) - 12)) AS INTEGER) AS seed_len,
       CAST(12 - least(12, greatest(0, count(*) - 12)) AS INTEGER) AS fallback_steps
FROM panel GROUP BY 1, 2
""")

RECENT_HISTORY_SQL = with_frame("""
SELECT customer_code, item_code, list(y ORDER BY ds) AS history, list(ds ORDER BY ds) AS months
FROM (SELECT *, row_number() OVER (PARTITION BY customer_code, item_code ORDER BY ds DESC) AS rn FROM x) r
WHERE rn <= 12 GROUP BY 1, 2
""")

FORECAST_STATE_SQL = with_frame(f"""
, fb AS ({FALLBACK_BODY_SQL}),
seeds AS (
  SELECT customer_code, item_code, list(y ORDER BY ds) AS history
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_code, item_code ORDER BY ds DESC) AS rn FROM x) r
  WHERE rn <= 12 GROUP BY 1, 2)
SELECT o.customer_code, o.item_code, o.origin, coalesce(s.history, []::DOUBLE[]) AS seed,
       coalesce(c.share, 0.0) AS customer_share, coalesce(i.share, 0.0) AS item_share,
       (SELECT list(fallback_y ORDER BY month) FROM fb WHERE fb.item_code = o.item_code) AS fallback
FROM (SELECT customer_code, item_code, max(ds) AS origin FROM panel GROUP BY 1, 2) o
LEFT JOIN seeds s ON s.customer_code = o.customer_code AND s.item_code = o.item_code
LEFT JOIN (SELECT customer_code, any_value(customer_code_freq) AS share FROM x GROUP BY 1) c
  ON c.customer_code = o.customer_code
LEFT JOIN (SELECT item_code, any_value(item_code_freq) AS share FROM x GROUP BY 1) i ON i.item_code = o.item_code
""")
