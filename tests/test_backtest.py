"""Backtests against fits and forecasts made separately from the data known at the time."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS, ForecastConfig
from dairycast.functions.parsing import parse_dayfirst_date
from dairycast.operators import features, report
from dairycast.plans.backtest import accuracy_by_regime, asof_rows, backtest, horizon_errors, rolling_ridge
from dairycast.plans.job import SalesJob


@pytest.fixture(scope="module")
def job(spark, sf_small):
    return SalesJob(spark, sf_small)


def test_rolling_ridge_equals_separate_fits(job):
    frame = job.frame(False)
    coefs = {r.asof: r for r in rolling_ridge(asof_rows(frame, 3, 24)).collect()}
    assert len(coefs) == 3
    table = frame.toPandas()
    for month, row in coefs.items():
        start = dt.date(month.year - 2, month.month, 1)
        known = table[(table["ds"] < month) & (table["ds"] >= start)].copy()
        for code in ("customer_code", "item_code"):
            known[f"{code}_freq"] = known.groupby(code)["y"].transform("size") / len(known)
        x, y = known[list(FEATURE_COLUMNS)].to_numpy(float), known["y"].to_numpy(float)
        centred = x - x.mean(axis=0)
        weights = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
        assert list(row.weights) == pytest.approx(list(weights), rel=1e-5, abs=1e-5)
        assert row.intercept == pytest.approx(y.mean() - weights @ x.mean(axis=0), rel=1e-5, abs=1e-4)


def test_backtest_rows(job):
    out = backtest(job.frame(False), months=3).collect()
    assert len(out) == 3
    for r in out:
        n = job.frame(False).where(F.col("ds") == F.lit(r.asof_month)).count()
        assert r.scored_series == n and r.rmse >= r.mae >= 0


def test_later_months_leave_earlier_scores_alone(job):
    latest = job.panel.agg(F.max("ds")).first()[0]
    earlier = features.supervised_frame(job.panel.where(F.col("ds") < F.lit(latest)), False)
    figures = lambda frame, months: {(r.asof_month, r.regime): r for r in accuracy_by_regime(frame, months=months).collect()}
    then, now = figures(earlier, 2), figures(job.frame(False), 3)
    assert then and set(then) == {k for k in now if k[0] < latest}
    for key, row in then.items():
        assert row.scored_series == now[key].scored_series and row.train_rows == now[key].train_rows
        assert row.mae == pytest.approx(now[key].mae, rel=1e-6) and row.bias == pytest.approx(now[key].bias, rel=1e-5, abs=1e-8)


def test_regimes_follow_the_history_known_then(job):
    scored = {r.asof_month: r.scored_series for r in backtest(job.frame(False), months=3).collect()}
    panel = job.panel.toPandas()
    sums = {}
    for r in accuracy_by_regime(job.frame(False), months=3).collect():
        sums[r.asof_month] = sums.get(r.asof_month, 0) + r.scored_series
        before = panel[panel["ds"] < r.asof_month].groupby(["customer_code", "item_code"]).size().rename("n")
        sold = panel[panel["ds"] == r.asof_month].join(before, ["customer_code", "item_code"])
        low, high = {"short": (12, 12), "medium": (13, 23), "long": (24, 10**6)}[r.regime]
        assert r.scored_series == sold["n"].between(low, high).sum()
    assert sums == scored


def test_horizon_errors_equal_a_forecast_of_the_old_lines(spark, sf_small, job):
    panel = job.panel.toPandas().set_index(["customer_code", "item_code", "ds"])["y"]
    latest = max(panel.index.get_level_values("ds"))
    end = dt.date(latest.year - 1, latest.month, 1)
    after = dt.date(end.year + end.month // 12, end.month % 12 + 1, 1)
    old = job.raw.where(parse_dayfirst_date("sale_date") < F.lit(after))
    found = {(r.method, r.h): r for r in horizon_errors(job.panel).collect()}
    last = {}
    for customer, item, ds in panel.index:
        if ds <= end:
            last[customer, item] = max(last.get((customer, item), ds), ds)
    for method, current in (("ridge", True), ("ridge_past_only", False)):
        then = SalesJob(spark, sf_small, ForecastConfig(include_current=current), sales=old)
        errors, naive = {}, {}
        for r in then.forecast_monthly(then.ridge("all")).collect():
            key = (r.customer_code, r.item_code)
            if (*key, r.MonthStart) in panel.index:
                origin = last[key]
                h = (r.MonthStart.year - origin.year) * 12 + r.MonthStart.month - origin.month
                actual = panel[(*key, r.MonthStart)]
                errors.setdefault(h, []).append(r.yhat_monthly - actual)
                naive.setdefault(h, []).append(panel[(*key, origin)] - actual)
        for name, wanted in ((method, errors), ("last_value", naive)):
            assert {h for m, h in found if m == name} == set(wanted)
            for h, values in wanted.items():
                row = found[name, h]
                assert row.n_pairs == len(values)
                assert row.mae == pytest.approx(np.abs(values).mean(), rel=1e-5, abs=1e-4)
                assert row.bias == pytest.approx(np.mean(values), rel=1e-4, abs=1e-3)


def test_route_capacity_splits_demand_by_lines(spark):
    day = dt.date
    # Made-up forecast: one month before the last sold one, a negative one, and two months of a quarter.
    monthly = spark.createDataFrame([
        ("C1", "I1", day(2025, 12, 1), 99.0, "2025Q4"), ("C1", "I1", day(2026, 1, 1), 10.0, "2026Q1"),
        ("C1", "I1", day(2026, 2, 1), 6.0, "2026Q1"), ("C2", "I1", day(2026, 1, 1), -5.0, "2026Q1"),
        ("C2", "I1", day(2026, 4, 1), 8.0, "2026Q2"),
    ], "customer_code string, item_code string, MonthStart date, yhat_monthly double, quarter string")
    sales = spark.createDataFrame([
        ("C1", "I1", "R1", day(2025, 7, 1), 2, 20.0), ("C1", "I1", "R1", day(2025, 10, 1), 1, 5.0),
        ("C1", "I1", None, day(2025, 10, 1), 1, 7.0), ("C2", "I1", "R1", day(2025, 10, 1), 4, 30.0),
    ], "customer_code string, item_code string, route_code string, quarter_start date, lines long, net_qty double")
    routes = spark.createDataFrame([("R1", "North", True), ("R2", "South", None)], "route_code string, depot string, cold_chain boolean")
    last = spark.createDataFrame([(day(2025, 12, 1),)], "last date")
    found = {(r.route_code, r.quarter): tuple(r)[2:] for r in report.route_capacity_plan(monthly, last, sales, routes).collect()}
    assert found == {
        ("R1", "2026Q1"): ("North", True, 12.0, 35.0),
        (None, "2026Q1"): (None, None, 4.0, 7.0),
        ("R1", "2026Q2"): ("North", True, 8.0, 35.0),
    }
