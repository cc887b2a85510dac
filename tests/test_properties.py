"""Invariants of the job on generated sale tables, including odd rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS
from dairycast.operators import cleaning, features, forecast, panel
from dairycast.operators.scoring import LinearScorer

SCHEMA = ("batch_id bigint, line_no int, sale_date string, item_code string, route_code string, "
          "customer_code string, sales_qty string, stales_qty string")

# Made-up sale lines: a few customers and items over three years, with junk and missing values mixed in.
dates = st.builds(lambda y, m, d: f"{d}-{m}-{y}", st.integers(2021, 2023), st.integers(1, 12), st.integers(1, 28))
texts = st.one_of(dates, st.sampled_from(["", "NA", "TBD", "31-02-2022", " 05-06-2022 "]))
qty = st.one_of(st.integers(-3, 40).map(str), st.sampled_from(["", "x", "1.5", " 7 ", "None"]))
line = st.tuples(texts, st.sampled_from(["I1", "I2", "NA"]), st.sampled_from(["R1", "R2", ""]),
                 st.sampled_from(["C1", "C2", "C3"]), qty, qty)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _sales(spark, lines):
    rows = [(1, i, *v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(st.lists(line, min_size=1, max_size=300))
def test_totals_agree(spark, lines):
    raw = _sales(spark, lines)
    clean = cleaning.clean_sales(raw)
    assert clean.where(F.col("net_qty") < 0).count() == 0
    assert clean.count() + cleaning.rejected_sales_lines(raw).count() == raw.count()
    total = clean.agg(F.sum("net_qty")).first()[0] or 0.0
    daily = panel.daily_demand(clean).agg(F.sum("net_qty")).first()[0] or 0.0
    monthly = panel.monthly_demand(clean).agg(F.sum("y")).first()[0] or 0.0
    assert daily == pytest.approx(total) and monthly == pytest.approx(total)


# Made-up long series: every month of three years for a few customers, so frames are not empty.
long_lines = st.lists(st.tuples(st.sampled_from(["C1", "C2", "C3", "C4"]), st.sampled_from(["I1", "I2"]),
                                st.integers(0, 35), st.integers(0, 50)), min_size=20, max_size=250)


def _long_sales(spark, picks):
    start = dt.date(2021, 1, 1)
    rows = []
    for i, (c, item, m, q) in enumerate(picks):
        y, mo = start.year + m // 12, m % 12 + 1
        rows.append((1, i, f"10-{mo:02d}-{y}", item, "R1", c, str(q), "0"))
    return spark.createDataFrame(rows, SCHEMA)


@SETTINGS
@given(long_lines)
def test_frame_split_and_forecast_shapes(spark, picks):
    clean = cleaning.clean_sales(_long_sales(spark, picks))
    pnl = panel.monthly_demand(clean).cache()
    x = features.supervised_frame(pnl).cache()
    n_months = [r[0] for r in pnl.groupBy("customer_code", "item_code").count().select("count").collect()]
    assert x.count() == sum(max(n - 12, 0) for n in n_months)
    if x.count():
        freq = features.code_frequency(x).groupBy("kind").agg(F.sum("share")).collect()
        assert all(r[1] == pytest.approx(1.0) for r in freq)
        c = features.split_counts(features.time_split(x)).first()
        assert c.train_rows + c.valid_rows == c.total_rows
    scorer = LinearScorer(1.0, tuple(0.1 if c.startswith(("lag", "rolling")) else 0.0 for c in FEATURE_COLUMNS))
    fc = forecast.forecast_linear(forecast.forecast_state(pnl, x), scorer).cache()
    per_series = fc.groupBy("customer_code", "item_code").count().collect()
    assert len(per_series) == len(n_months) and all(r[2] == 12 for r in per_series)
    m = fc.agg(F.sum("yhat_monthly")).first()[0]
    q = forecast.forecast_quarterly(fc).agg(F.sum("yhat_quarterly")).first()[0]
    y = forecast.forecast_yearly(fc).agg(F.sum("yhat_yearly")).first()[0]
    assert q == pytest.approx(m) and y == pytest.approx(m)


@SETTINGS
@given(st.lists(line, min_size=5, max_size=200), st.integers(1, 7))
def test_results_ignore_row_order_and_partitioning(spark, lines, parts):
    raw = _sales(spark, lines)
    shuffled = _sales(spark, list(reversed(lines))).repartition(parts)
    a = sorted(map(tuple, panel.monthly_demand(cleaning.clean_sales(raw)).collect()))
    b = sorted(map(tuple, panel.monthly_demand(cleaning.clean_sales(shuffled)).collect()))
    assert [r[:3] for r in a] == [r[:3] for r in b]
    assert [r[3] for r in a] == pytest.approx([r[3] for r in b])
