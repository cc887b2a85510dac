"""Features, splits and the recursive forecast on four hand-derived series."""

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS
from dairycast.operators import cleaning, features, forecast, panel, report, validation
from dairycast.operators.scoring import LinearScorer
from tests.fixtures import regime_sales

# The scorer "next month equals last month": weight 1 on lag_1 only.
LAST_MONTH = LinearScorer(0.0, tuple(1.0 if c == "lag_1" else 0.0 for c in FEATURE_COLUMNS), label="lag_1")


@pytest.fixture(scope="module")
def built(spark):
    clean = cleaning.clean_sales(regime_sales(spark))
    pnl = panel.monthly_demand(clean).cache()
    x = features.supervised_frame(pnl).cache()
    return pnl, x


def test_frame_rows_and_first_row(built):
    _, x = built
    counts = {(r[0], r[1]): r[2] for r in x.groupBy("customer_code", "item_code").count().collect()}
    assert counts == {("CU1", "I1"): 18, ("CU2", "I1"): 6}
    first = x.where((F.col("customer_code") == "CU1")).orderBy("ds").first()
    assert str(first.ds) == "2023-01-01" and first.y == 13
    assert (first.lag_1, first.lag_2, first.lag_3, first.lag_6, first.lag_12) == (12, 11, 10, 7, 1)
    assert first.rolling_3 == 12 and first.rolling_6 == 10.5


def test_shares(built):
    _, x = built
    freq = {(r.kind, r.code): r.share for r in features.code_frequency(x).collect()}
    assert freq == {("customer", "CU1"): 0.75, ("customer", "CU2"): 0.25, ("item", "I1"): 1.0}


def test_split(built):
    _, x = built
    split = features.time_split(x)
    c = features.split_counts(split).first()
    assert str(c.cutoff) == "2024-02-01" and (c.train_rows, c.valid_rows, c.total_rows) == (19, 5, 24)


def test_fallback_levels(built):
    pnl, _ = built
    prof = forecast.item_month_profile(pnl)
    i2 = {r.month: r.mean_y for r in prof.where(F.col("item_code") == "I2").collect()}
    assert i2 == {2: 6, 3: 2, 4: 3, 5: 4, 6: 10}
    default = {r.item_code: r.default_y for r in forecast.item_default_level(prof).collect()}
    assert default["I2"] == 5


def test_pooled_and_series_r2(built):
    _, x = built
    valid = features.time_split(x).where("is_valid")
    r2 = validation.pooled_r2(validation.score_rows(valid, LAST_MONTH)).first()
    assert r2.n_rows == 5 and r2.r2 == pytest.approx(0.5)
    per = {r.customer_code: r.r2 for r in validation.r2_by_series(features.series_holdout(x), LAST_MONTH).collect()}
    assert per == {"CU1": pytest.approx(0.5), "CU2": pytest.approx(0.5)}


EXPECTED = {
    "CU1": [Fraction(30)] * 12,
    "CU2": [Fraction(n, 3) for n in (133, 136, 139, 142, 145)] + [Fraction(148, 3)] * 7,
    "CU3": [Fraction(5)] * 7 + [Fraction(v) for v in (6, 2, 3, 4, 10)],
    "CU4": [Fraction(v) for v in (2, 3, 4, 10)] + [Fraction(5)] * 7 + [Fraction(6)],
}


@pytest.mark.parametrize("path", ["fold", "stepwise"])
def test_recursive_forecast(spark, built, path):
    pnl, x = built
    state = forecast.forecast_state(pnl, x)
    if path == "fold":
        fc = forecast.forecast_linear(state, LAST_MONTH)
    else:
        fc = forecast.forecast_stepwise(state, LAST_MONTH, checkpoint_every=5)
    rows = fc.orderBy("customer_code", "MonthStart").collect()
    got = {}
    for r in rows:
        got.setdefault(r.customer_code, []).append(r.yhat_monthly)
    for cust, values in EXPECTED.items():
        assert got[cust] == pytest.approx([float(v) for v in values]), cust
    first = {r.customer_code: str(r.MonthStart) for r in fc.groupBy("customer_code").agg(
        F.min("MonthStart").alias("MonthStart")).collect()}
    assert first == {"CU1": "2024-07-01", "CU2": "2023-07-01", "CU3": "2024-07-01", "CU4": "2024-03-01"}

    q = {r.quarter: r.yhat_quarterly for r in forecast.forecast_quarterly(fc).where("customer_code = 'CU4'").collect()}
    assert q == pytest.approx({"2024Q1": 2, "2024Q2": 17, "2024Q3": 15, "2024Q4": 15, "2025Q1": 11})
    y = {r.year: r.yhat_yearly for r in forecast.forecast_yearly(fc).where("customer_code = 'CU4'").collect()}
    assert y == pytest.approx({2024: 49, 2025: 11})
    top = [r.customer_code for r in report.top_series(forecast.forecast_yearly(fc)).orderBy("rank").collect()]
    assert top == ["CU2", "CU1", "CU3", "CU4"]


def test_gap_months_are_skipped(spark):
    # Made-up series with sales only in January, February and June.
    rows = [(1, i + 1, d, "I1", "R1", "CU9", q, "0") for i, (d, q) in
            enumerate([("10-01-2023", "1"), ("10-02-2023", "2"), ("10-06-2023", "3")])]
    df = spark.createDataFrame(rows, "batch_id bigint, line_no int, sale_date string, item_code string, "
                                     "route_code string, customer_code string, sales_qty string, stales_qty string")
    pnl = panel.monthly_demand(cleaning.clean_sales(df))
    june_lag = features.lag_features(pnl).where("month(ds) = 6").first()
    june_roll = features.rolling_features(pnl).where("month(ds) = 6").first()
    assert june_lag.lag_1 == 2 and june_roll.rolling_3 == 2


def test_panel_seed_and_floor(spark, built):
    pnl, x = built
    state = forecast.forecast_state(pnl, x, seed_from="panel")
    seeds = {r.customer_code: list(r.seed) for r in state.collect()}
    assert seeds["CU2"] == [float(v) for v in range(107, 119)] and seeds["CU3"] == [1.0, 2.0, 3.0, 4.0, 10.0]
    cu2 = [r.yhat_monthly for r in forecast.forecast_linear(state, LAST_MONTH).where("customer_code = 'CU2'")
           .orderBy("MonthStart").collect()]
    assert cu2 == [118.0] * 12
    # A made-up scorer that always predicts -1: the floor keeps predictions at 0.
    negative = LinearScorer(-1.0, tuple(0.0 for _ in FEATURE_COLUMNS))
    floored = forecast.forecast_linear(forecast.forecast_state(pnl, x), negative, floor=0.0)
    assert {r.yhat_monthly for r in floored.collect()} == {0.0}


def test_blend_only_below_the_goal(spark, built):
    from dairycast.operators import ridge

    _, x = built
    split = features.time_split(x)
    valid, train = split.where("is_valid"), split.where("not is_valid")
    partner = ridge.fit_ridge(train)
    # A made-up poor scorer: a constant far from the validation values.
    poor = LinearScorer(0.0, tuple(0.0 for _ in FEATURE_COLUMNS), label="poor")
    base_r2, blend_r2, tried = validation.blend_check(valid, poor, lambda: partner)
    assert tried and base_r2 < 0.5
    manual = valid.select("y", (0.3 * partner.expression()).alias("prediction"))
    assert blend_r2 == pytest.approx(validation.pooled_r2(manual).first().r2)
    rows = {r.metric: r for r in validation.validation_metrics(spark, base_r2, "poor", blend_r2, tried).collect()}
    assert rows["r2_blend"].model == "poor+ridge" and rows["r2"].model == "poor"
    assert validation.reported_r2(base_r2, blend_r2, tried) == max(base_r2, blend_r2)

    def unneeded():
        raise AssertionError("no partner is fitted while the base model meets the goal")

    assert validation.blend_check(valid, LAST_MONTH, unneeded)[2] is False
