"""R-squared edge cases and the planning figures."""

import pytest

from dairycast.functions.metrics import error_term, r2_aggregate, safety_factor, stale_rate


@pytest.mark.parametrize("ys, ps, expected", [
    ([1, 2, 3, 4], [1, 2, 3, 4], 1.0),
    ([1, 2, 3, 4], [11, 12, 13, 14], -79.0),
    ([5, 5], [5, 5], 1.0),
    ([5, 5], [5, 6], 0.0),
    ([5], [5], None),
])
def test_r2_edge_cases(spark, ys, ps, expected):
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(ys, ps)], "y double, prediction double")
    got = df.agg(r2_aggregate()).first()[0]
    assert got == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("sales, stales, r2, rate, factor", [
    (1000.0, 50.0, 0.992, 0.05, 0.10),
    (1000.0, 50.0, 0.7, 0.05, 0.20),
    (1000.0, 50.0, -1.0, 0.05, 0.25),
    (0.5, 0.1, 0.95, 0.10, 0.15),
    (1000.0, 50.0, None, 0.05, 0.10),
])
def test_planning_figures(spark, sales, stales, r2, rate, factor):
    df = spark.createDataFrame([(sales, stales, r2)], "s double, st double, r2 double")
    row = df.select(stale_rate("s", "st").alias("rate"), error_term("r2").alias("err")).select(
        "rate", safety_factor("rate", "err").alias("factor")).first()
    assert row.rate == pytest.approx(rate) and row.factor == pytest.approx(factor)
