"""The approximate sales profile against the exact one."""

import os

import pytest

from dairycast.plans import queries


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_counts_within_five_percent(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    exact = queries.eda_summary(spark, base).first().asDict()
    approx = queries.eda_summary_approx(spark, base).first().asDict()
    for col in ("n_customers", "n_items", "n_routes"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col], col
    for col in ("date_min", "date_max", "n_rows"):
        assert approx[col] == exact[col]
    for col in ("total_sales_qty", "total_stales_qty", "total_net_qty"):
        assert approx[col] == pytest.approx(exact[col], rel=1e-9)
