"""Forecasts repeated from earlier months, scored against what then happened.

*Monthly retraining.*  For each of the last ``months`` months ``m`` a ridge
model is fitted on the past-only frame rows of the ``window`` months before
``m`` and predicts every series' demand in ``m``.  Code shares and the length
of a series' history are those known in ``m``, so later months never change an
earlier month's figures.  The rows are read once, for sums of products per
calendar month.  These add up to the sums of any window, so all models are
solved from a few dozen rows.

*Horizon.*  The whole twelve-month forecast is made again from a year ago, and
its error is shown per month ahead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS, SERIES_KEYS
from dairycast.functions.calendar import month_index, month_offset
from dairycast.functions.metrics import r2_aggregate
from dairycast.operators import features as feature_tables
from dairycast.operators import forecast, ridge
from dairycast.operators.panel import regime


#: Features that depend on the window: shares of its rows.
SHARES = {"customer_code_freq": "customer_rows", "item_code_freq": "item_rows"}


@dataclass(frozen=True)
class AsofRows:
    """Frame rows, each once, with the training rows of its customer and item in every as-of month's window."""

    rows: DataFrame
    months: list[date]
    window: int


def shifted(month: date, by: int) -> date:
    at = 12 * month.year + month.month - 1 + by
    return date(at // 12, at % 12 + 1, 1)


def asof_rows(frame: DataFrame, months: int = 6, window: int = 24) -> AsofRows:
    """The frame rows that train or are scored in one of the last ``months`` months.

    ``customer_rows`` and ``item_rows`` hold a count per as-of month, and
    ``known_months`` is how many months of the series came before the row.
    """
    latest = frame.agg(F.max("ds")).first()[0]
    asofs = [shifted(latest, by) for by in range(1 - months, 1)] if latest else []
    trains = [(F.col("ds") >= F.lit(shifted(m, -window))) & (F.col("ds") < F.lit(m)) for m in asofs]
    # A series enters the frame with its 13th month.
    known = F.row_number().over(feature_tables.series_window()) + 11
    customer = Window.partitionBy("customer_code")
    items = frame.groupBy("item_code").agg(F.array(*[F.count_if(t) for t in trains]).alias("item_rows"))
    rows = frame.withColumns({"known_months": known, "customer_rows": F.array(*[F.count_if(t).over(customer) for t in trains])})
    if asofs:
        rows = rows.where(F.col("ds") >= F.lit(shifted(asofs[0], -window)))
    return AsofRows(rows.join(items, "item_code"), asofs, window)


def monthly_sums(known: AsofRows, features: Sequence[str], shift: Mapping[str, float]) -> list[dict[str, float]]:
    """Per calendar month, sums of the features and ``y`` less ``shift``, and of their products.

    Counts that depend on the as-of month have a sum for each, named by its place.
    """
    values = {c: F.col(c).cast("double") - F.lit(shift[c]) for c in [*features, "y"] if c not in SHARES}
    products = {f"{a}*{b}": values[a] * values[b] for a, b in combinations_with_replacement(values, 2)}
    for i in range(len(known.months)):
        counts = {f"{c}@{i}": F.get(SHARES[c], F.lit(i)).cast("double") for c in features if c in SHARES}
        products |= counts | {f"{a}*{b}": counts[a] * counts[b] for a, b in combinations_with_replacement(counts, 2)}
        products |= {f"{a}*{b}": values[a] * counts[b] for a in values for b in counts}
    sums = known.rows.groupBy("ds").agg(F.count(F.lit(1)), *[F.sum(v) for v in (values | products).values()])
    return [dict(zip(["ds", "n", *values, *products], row, strict=True)) for row in sums.collect()]


def rolling_ridge(known: AsofRows, alpha: float = 1.0, features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Ridge coefficients per as-of month, and its place among them; months without a training row are left out."""
    static = [c for c in [*features, "y"] if c not in SHARES]
    means = known.rows.agg(*[F.avg(F.col(c).cast("double")) for c in static]).first()
    shift = {c: m or 0.0 for c, m in zip(static, means)} | dict.fromkeys(SHARES, 0.0)
    by_month = monthly_sums(known, features, shift) if known.months else []
    fits = []
    for i, month in enumerate(known.months):
        inside = [m for m in by_month if shifted(month, -known.window) <= m["ds"] < month]
        n = sum(m["n"] for m in inside)
        if not n:
            continue
        # Counts become shares of the window's rows.
        names = [f"{c}@{i}" if c in SHARES else c for c in [*features, "y"]]
        scale = np.array([1 / n if c in SHARES else 1.0 for c in [*features, "y"]])
        total = lambda key, other=None: sum(m[key] if key in m else m[other] for m in inside)
        mean = np.array([total(c) for c in names]) * scale / n
        products = np.array([[total(f"{a}*{b}", f"{b}*{a}") for b in names] for a in names]) * np.outer(scale, scale)
        centred = products - n * np.outer(mean, mean)
        weights = np.linalg.solve(centred[:-1, :-1] + alpha * np.eye(len(features)), centred[:-1, -1])
        intercept = mean[-1] + shift["y"] - weights @ (mean[:-1] + [shift[c] for c in features])
        fits.append((month, i, n, float(intercept), weights.tolist()))
    return known.rows.sparkSession.createDataFrame(fits, "asof date, place int, train_rows long, intercept double, weights array<double>")


def backtest_predictions(frame_past_only: DataFrame, months: int = 6, window: int = 24, alpha: float = 1.0,
                         features: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Each series' one-month-ahead prediction for each as-of month, next to what happened."""
    known = asof_rows(frame_past_only, months, window)
    # Read for the means, the sums and the scores.
    known = replace(known, rows=known.rows.persist())
    # One row per as-of month.
    target = known.rows.join(F.broadcast(rolling_ridge(known, alpha, features)), F.col("ds") == F.col("asof"))
    pred = F.col("intercept")
    for i, c in enumerate(features):
        value = F.get(SHARES[c], "place") / F.col("train_rows") if c in SHARES else F.col(c).cast("double")
        pred = pred + F.element_at("weights", i + 1) * value
    return target.select(*SERIES_KEYS, "asof", "train_rows", "known_months", "y", pred.alias("prediction"))


def _errors(scored: DataFrame, *keys: str) -> DataFrame:
    err = F.col("prediction") - F.col("y")
    return scored.groupBy(*keys).agg(
        F.first("train_rows").alias("train_rows"),
        F.count(F.lit(1)).alias("scored_series"),
        F.sum("y").alias("actual_total"),
        F.sum("prediction").alias("forecast_total"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        r2_aggregate("y", "prediction").alias("r2"),
        (F.sum(err) / F.greatest(F.sum("y"), F.lit(1.0))).alias("bias"),
    )


def accuracy_by_regime(frame_past_only: DataFrame, months: int = 6, window: int = 24, alpha: float = 1.0) -> DataFrame:
    """Backtest error per as-of month and regime, the length of a series' history before that month."""
    scored = backtest_predictions(frame_past_only, months, window, alpha)
    return _errors(scored.withColumn("regime", regime(F.col("known_months"))), "asof", "regime").withColumnRenamed("asof", "asof_month")


def backtest(frame_past_only: DataFrame, months: int = 6, window: int = 24, alpha: float = 1.0,
             features=FEATURE_COLUMNS) -> DataFrame:
    """Per as-of month: rows trained on, series scored, totals and error measures."""
    scored = backtest_predictions(frame_past_only, months, window, alpha, features)
    return _errors(scored, "asof").withColumnRenamed("asof", "asof_month")


def horizon_errors(panel: DataFrame, horizon: int = 12, alpha: float = 1.0) -> DataFrame:
    """Error of the forecast made ``horizon`` months ago, per method and month ahead ``h``.

    Models, code shares, fallback levels and origins come from the panel as it
    was then.  ``ridge`` and ``ridge_past_only`` are the two recursive ridge
    forecasts; ``last_value`` repeats the series' last month.  Only months with
    sales can be compared, the same ones for every method.  Fails if no series
    had 13 months by then.
    """
    known = panel.where(F.col("ds") <= month_offset(panel.agg(F.max("ds")).scalar(), -horizon))
    last = known.groupBy(*SERIES_KEYS).agg(F.max("ds").alias("origin"), F.max_by("y", "ds").alias("last_value"))
    ahead = (month_index("ds") - month_index("origin")).cast("int")
    pairs = panel.join(last, list(SERIES_KEYS)).withColumn("h", ahead).where(F.col("h").between(1, horizon)).select(
        *SERIES_KEYS, F.col("ds").alias("MonthStart"), "h", "y", "last_value")
    for method, include_current in (("ridge", True), ("ridge_past_only", False)):
        frame = feature_tables.supervised_frame(known, include_current).persist()
        monthly = forecast.forecast_monthly(forecast.forecast_state(known, frame), ridge.fit_ridge(frame, alpha=alpha), horizon)
        pairs = pairs.join(monthly.select(*SERIES_KEYS, "MonthStart", F.col("yhat_monthly").alias(method)), [*SERIES_KEYS, "MonthStart"])
    methods = F.array(*[F.struct(F.lit(m).alias("method"), (F.col(m) - F.col("y")).alias("error")) for m in ("ridge", "ridge_past_only", "last_value")])
    return pairs.select("h", F.inline(methods)).groupBy("method", "h").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(F.abs("error")).alias("mae"), F.avg("error").alias("bias"))
