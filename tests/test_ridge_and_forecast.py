"""Ridge against the closed form, and the recursive forecast against a plain-Python recursion."""

import os

import numpy as np
import pytest

from dairycast.config import FEATURE_COLUMNS
from dairycast.operators import ridge
from dairycast.plans.job import SalesJob


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(7)
    n, d = 400, len(FEATURE_COLUMNS)
    x = rng.normal(size=(n, d)) * np.arange(1, d + 1) + np.arange(d) * 100
    y = x @ rng.normal(size=d) + 3.0 + rng.normal(size=n)
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", y double")
    fit = ridge.fit_ridge(df, alpha=1.0)
    xc, yc = x - x.mean(0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(d), xc.T @ yc)
    b = y.mean() - w @ x.mean(0)
    assert fit.weights == pytest.approx(list(w), rel=1e-6, abs=1e-8)
    assert fit.intercept == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_empty_training_side_raises(spark):
    df = spark.createDataFrame([], ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", y double")
    with pytest.raises(ridge.EmptyTrainingSetError):
        ridge.fit_ridge(df)


def _python_forecast(panel_rows, frame_rows, scorer, horizon=12):
    """The recursion written out row by row, as a plain-Python check."""
    by_series, by_item_month = {}, {}
    for r in panel_rows:
        by_series.setdefault((r.customer_code, r.item_code), []).append(r)
        by_item_month.setdefault(r.item_code, {}).setdefault(r.month, []).append(r.y)
    frame_by_series, cust_share, item_share = {}, {}, {}
    for r in frame_rows:
        frame_by_series.setdefault((r.customer_code, r.item_code), []).append(r)
        cust_share[r.customer_code] = r.customer_code_freq
        item_share[r.item_code] = r.item_code_freq
    w = dict(zip(scorer.features, scorer.weights))
    out = {}
    for key, rows in by_series.items():
        origin = max(r.ds for r in rows)
        buf = [r.y for r in sorted(frame_by_series.get(key, []), key=lambda r: r.ds)][-12:]
        means = {m: float(np.mean(v)) for m, v in by_item_month[key[1]].items()}
        default = float(np.mean(list(means.values())))
        for h in range(1, horizon + 1):
            mi = origin.month - 1 + h
            year, month = origin.year + mi // 12, mi % 12 + 1
            if len(buf) >= 12:
                f = {f"lag_{k}": buf[-k] for k in (1, 2, 3, 6, 12)}
                f["rolling_3"] = sum(buf[-3:]) / 3
                f["rolling_6"] = sum(buf[-6:]) / 6
            else:
                level = means.get(month, default)
                f = {c: level for c in FEATURE_COLUMNS[:7]}
            f.update(year=year, month=month, quarter=(month - 1) // 3 + 1,
                     customer_code_freq=cust_share.get(key[0], 0.0), item_code_freq=item_share.get(key[1], 0.0))
            yhat = scorer.intercept + sum(w[c] * f[c] for c in FEATURE_COLUMNS)
            buf.append(yhat)
            out[(key[0], key[1], year, month)] = yhat
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("include_current", [True, False])
def test_ridge_forecast_matches_python_recursion(spark, data_root, folder, include_current):
    job = SalesJob(spark, os.path.join(data_root, folder))
    scorer = job.ridge("all", include_current)
    fc = job.forecast_monthly(scorer, include_current).collect()
    expected = _python_forecast(job.panel.collect(), job.frame(include_current).collect(), scorer)
    got = {(r.customer_code, r.item_code, r.MonthStart.year, r.MonthStart.month): r.yhat_monthly for r in fc}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k


def test_tree_forecast_matches_row_by_row_prediction(spark, sf_small):
    """The chained-transform recursion equals calling the fitted model on one feature row at a time."""
    from pyspark.ml.linalg import Vectors

    from dairycast.operators import forecast, trees

    job = SalesJob(spark, sf_small)
    scorer = trees.fit_trees(job.frame(), trees.preset("gbt_leaves", trees=4))
    state = job.state()
    fc = {(r.customer_code, r.item_code, r.MonthStart.year, r.MonthStart.month): r.yhat_monthly
          for r in forecast.forecast_stepwise(state, scorer, checkpoint_every=4).collect()}

    rows = state.collect()
    for st in rows[:40]:
        buf = list(st.seed)
        for h in range(1, 13):
            mi = st.origin.month - 1 + h
            year, month = st.origin.year + mi // 12, mi % 12 + 1
            if len(buf) >= 12:
                hist = [buf[-1], buf[-2], buf[-3], buf[-6], buf[-12], sum(buf[-3:]) / 3, sum(buf[-6:]) / 6]
            else:
                hist = [st.fallback[month - 1]] * 7
            vec = Vectors.dense(hist + [year, month, (month - 1) // 3 + 1, st.customer_share, st.item_share])
            yhat = scorer.model.predict(vec)
            buf.append(yhat)
            assert fc[(st.customer_code, st.item_code, year, month)] == pytest.approx(yhat, rel=1e-9, abs=1e-9)
