"""Model features of the monthly panel and the validation splits.

The panel is hash-partitioned on ``customer_code`` once.  That layout serves
every later step without another exchange: the per-series windows (a
partitioning on the customer satisfies a clustering on customer and item),
the customer-share window and the per-series aggregates.  A customer has at
most one panel row per item and month, so even the largest account makes a
small partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS, HISTORY_FEATURES, LAGS, ROLLING_SIZES, SERIES_KEYS
from dairycast.functions.calendar import month_offset
from dairycast.operators.panel import with_panel


def series_window(keys=SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("ds")


def by_customer(panel: DataFrame) -> DataFrame:
    """Hash-partition panel rows on the customer so per-series work needs no further shuffle.

    Apply it once where the panel is built and persisted; every later step
    (windows per series and per customer, per-series aggregates) then runs
    on that layout.
    """
    return panel.repartition(F.col("customer_code"))


def lag_features(panel: DataFrame, lags=LAGS, keys=SERIES_KEYS) -> DataFrame:
    """``lag_k``: ``y`` of the row ``k`` rows earlier in the series (rows, not months)."""
    w = series_window(keys)
    return panel.select(*keys, "ds", "y", *[F.lag("y", k).over(w).alias(f"lag_{k}") for k in lags])


def rolling_mean(k: int, include_current: bool = True, keys=SERIES_KEYS):
    """Mean of ``y`` over ``k`` rows ending at (or just before) the current row; NULL until ``k`` exist."""
    w = series_window(keys)
    frame = w.rowsBetween(1 - k, 0) if include_current else w.rowsBetween(-k, -1)
    return F.when(F.count("y").over(frame) == k, F.avg("y").over(frame))


def rolling_features(panel: DataFrame, sizes=ROLLING_SIZES, include_current: bool = True, keys=SERIES_KEYS) -> DataFrame:
    """``rolling_k`` for each size; the current month is included by default."""
    return panel.select(
        *keys, "ds", "y", *[rolling_mean(k, include_current, keys).alias(f"rolling_{k}") for k in sizes]
    )


def history_features(panel: DataFrame, include_current: bool = True, keys=SERIES_KEYS) -> DataFrame:
    """Lags and rolling means in one window pass over each series."""
    w = series_window(keys)
    cols = [F.lag("y", k).over(w).alias(f"lag_{k}") for k in LAGS]
    cols += [rolling_mean(k, include_current, keys).alias(f"rolling_{k}") for k in ROLLING_SIZES]
    return panel.select("*", *cols)


def supervised_frame(panel: DataFrame, include_current: bool = True, keys=SERIES_KEYS) -> DataFrame:
    """The training frame ``X``: panel rows whose lags and rolling means all exist.

    That is each series from its 13th row on.  ``customer_code_freq`` and
    ``item_code_freq`` are each code's share of the frame's rows.  Shares are
    computed without any single-task step: the customer count is a window on
    the customer partitioning, the item count an aggregate of series lengths
    joined back, and the frame size a scalar subquery.
    """
    hist = history_features(panel, include_current, keys)
    # A row with 12 earlier rows has every lag and rolling mean.
    full = hist.where(F.col("lag_12").isNotNull())
    cust_rows = F.count(F.lit(1)).over(Window.partitionBy("customer_code"))
    full = full.withColumn("_cust_rows", cust_rows)
    # A series of n months has max(n - 12, 0) frame rows, so item counts come
    # from series lengths: an aggregate, not a second sorted window pass.
    lengths = panel.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    items = lengths.groupBy("item_code").agg(F.sum(F.greatest(F.col("_n") - 12, F.lit(0))).alias("_item_rows"))
    items = items.where(F.col("_item_rows") > 0)
    total = items.agg(F.sum("_item_rows")).scalar()
    x = full.join(items, "item_code")
    return x.select(
        *keys, "ds", "y", *HISTORY_FEATURES, "year", "month", "quarter",
        (F.col("_cust_rows") / total).alias("customer_code_freq"),
        (F.col("_item_rows") / total).alias("item_code_freq"),
    )


def code_frequency(x: DataFrame) -> DataFrame:
    """Each customer's and item's row count and share of the training frame."""
    total = x.agg(F.count(F.lit(1))).scalar()

    def shares(col: str, kind: str) -> DataFrame:
        counts = x.groupBy(F.col(col).alias("code")).agg(F.count(F.lit(1)).alias("x_rows"))
        return counts.select(F.lit(kind).alias("kind"), "code", "x_rows", (F.col("x_rows") / total).alias("share"))

    return shares("customer_code", "customer").unionByName(shares("item_code", "item"))


def feature_array(features=FEATURE_COLUMNS):
    return F.array(*[F.col(c).cast("double") for c in features])


def feature_vectors(x: DataFrame, features=FEATURE_COLUMNS, keys=SERIES_KEYS) -> DataFrame:
    """The ordered, unscaled feature values of each frame row and its label."""
    return x.select(*keys, "ds", feature_array(features).alias("features"), F.col("y").alias("label"))


def time_split(x: DataFrame, valid_months: int = 5) -> DataFrame:
    """Add ``cutoff`` (latest month minus ``valid_months - 1``) and ``is_valid``.

    The latest month is a scalar subquery evaluated once, never an
    unpartitioned window.
    """
    cutoff = month_offset(x.agg(F.max("ds")).scalar(), 1 - valid_months)
    out = x.withColumn("cutoff", cutoff)
    return out.withColumn("is_valid", F.col("ds") >= F.col("cutoff"))


def split_counts(split: DataFrame) -> DataFrame:
    """Training, validation and total row counts of a time split."""
    return split.groupBy("cutoff").agg(
        F.count_if(~F.col("is_valid")).alias("train_rows"),
        F.count_if(F.col("is_valid")).alias("valid_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def series_holdout(x: DataFrame, valid_months: int = 5, keys=SERIES_KEYS) -> DataFrame:
    """Per-series split: each series' last ``valid_months`` months against its earlier rows.

    Series with no earlier row are left out (the validation side always holds
    the series' last row).
    """
    w = Window.partitionBy(*keys)
    cut = month_offset(F.max("ds").over(w), 1 - valid_months)
    out = x.select("*", cut.alias("cut"), F.min("ds").over(w).alias("_first_ds"))
    out = out.where(F.col("_first_ds") < F.col("cut"))
    side = F.when(F.col("ds") < F.col("cut"), "train").otherwise("valid")
    return out.select("*", side.alias("side")).drop("_first_ds")


# DuckDB statements of the features over the panel.
LAG_ROLLING_SQL = """
SELECT *,
  lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
  lag(y, 6) OVER w AS lag_6, lag(y, 12) OVER w AS lag_12,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) = 3
       THEN avg(y) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) END AS rolling_3,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) = 6
       THEN avg(y) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) END AS rolling_6,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
       THEN avg(y) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS past_rolling_3,
  CASE WHEN count(y) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
       THEN avg(y) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS past_rolling_6
FROM panel WINDOW w AS (PARTITION BY customer_code, item_code ORDER BY ds)
"""

LAG_FEATURES_SQL = with_panel(f"""
SELECT customer_code, item_code, ds, y, lag_1, lag_2, lag_3, lag_6, lag_12 FROM ({LAG_ROLLING_SQL}) f
""")

ROLLING_FEATURES_SQL = with_panel(f"""
SELECT customer_code, item_code, ds, y, rolling_3, rolling_6 FROM ({LAG_ROLLING_SQL}) f
""")


def _frame_sql(rolling3: str, rolling6: str) -> str:
    return f"""
SELECT customer_code, item_code, ds, y, lag_1, lag_2, lag_3, lag_6, lag_12,
       {rolling3} AS rolling_3, {rolling6} AS rolling_6, year, month, quarter,
       count(*) OVER (PARTITION BY customer_code) / count(*) OVER () AS customer_code_freq,
       count(*) OVER (PARTITION BY item_code) / count(*) OVER () AS item_code_freq
FROM ({LAG_ROLLING_SQL}) f
WHERE lag_12 IS NOT NULL AND rolling_3 IS NOT NULL AND rolling_6 IS NOT NULL
"""


#: The training frame ``X`` over the panel (DuckDB), current month in the rolling means.
FRAME_BODY_SQL = _frame_sql("rolling_3", "rolling_6")
#: The training frame with past-only rolling means (DuckDB).
PAST_ONLY_FRAME_BODY_SQL = _frame_sql("past_rolling_3", "past_rolling_6")

SUPERVISED_FRAME_SQL = with_panel(FRAME_BODY_SQL)
SUPERVISED_FRAME_PAST_ONLY_SQL = with_panel(PAST_ONLY_FRAME_BODY_SQL)


def with_frame(sql: str, past_only: bool = False) -> str:
    """Prefix a DuckDB statement over ``x`` (the training frame) with its definition."""
    body = PAST_ONLY_FRAME_BODY_SQL if past_only else FRAME_BODY_SQL
    return with_panel(f", x AS ({body})\n{sql}")


CODE_FREQUENCY_SQL = with_frame("""
SELECT 'customer' AS kind, customer_code AS code, count(*) AS x_rows,
       count(*) / (SELECT count(*) FROM x) AS share FROM x GROUP BY customer_code
UNION ALL
SELECT 'item' AS kind, item_code AS code, count(*) AS x_rows,
       count(*) / (SELECT count(*) FROM x) AS share FROM x GROUP BY item_code
""")

FEATURE_VECTORS_SQL = with_frame("""
SELECT customer_code, item_code, ds,
       [lag_1, lag_2, lag_3, lag_6, lag_12, rolling_3, rolling_6, CAST(year AS DOUBLE), CAST(month AS DOUBLE),
        CAST(quarter AS DOUBLE), customer_code_freq, item_code_freq] AS features,
       y AS label
FROM x
""")

SPLIT_BODY_SQL = """
SELECT x.*, CAST((SELECT max(ds) FROM x) - INTERVAL 4 MONTH AS DATE) AS cutoff,
       ds >= CAST((SELECT max(ds) FROM x) - INTERVAL 4 MONTH AS DATE) AS is_valid
FROM x
"""

TIME_SPLIT_SQL = with_frame(f"SELECT customer_code, item_code, ds, cutoff, is_valid FROM ({SPLIT_BODY_SQL}) s")

SPLIT_COUNTS_SQL = with_frame(f"""
SELECT cutoff, count(*) FILTER (WHERE NOT is_valid) AS train_rows,
       count(*) FILTER (WHERE is_valid) AS valid_rows, count(*) AS total_rows
FROM ({SPLIT_BODY_SQL}) s GROUP BY cutoff
""")

HOLDOUT_BODY_SQL = """
SELECT * FROM (
  SELECT x.*, CAST(max(ds) OVER (PARTITION BY customer_code, item_code) - INTERVAL 4 MONTH AS DATE) AS cut,
         min(ds) OVER (PARTITION BY customer_code, item_code) AS first_ds
  FROM x) h
WHERE first_ds < cut
"""

SERIES_HOLDOUT_SQL = with_frame(f"""
SELECT customer_code, item_code, ds, cut, CASE WHEN ds < cut THEN 'train' ELSE 'valid' END AS side
FROM ({HOLDOUT_BODY_SQL}) h
""")
