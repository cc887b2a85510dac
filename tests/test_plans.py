"""Properties of the physical plans that matter at scale: where shuffles happen."""

import re

from dairycast.operators import cleaning, features, panel
from tests.fixtures import regime_sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_windows_reuse_the_customer_partitioning(spark):
    pnl = features.by_customer(panel.monthly_demand(cleaning.clean_sales(regime_sales(spark))))
    x = features.supervised_frame(pnl)
    plan = _plan(x)
    # The panel is shuffled on the customer; no exchange on (customer, item) is added for the
    # per-series windows, which run on that layout.
    assert "Window" in plan
    assert re.search(r"Exchange hashpartitioning\(customer_code#\d+, \d+\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(customer_code#\d+, item_code#\d+, \d+\)", plan)


def test_monthly_panel_combines_before_the_shuffle(spark):
    plan = _plan(panel.monthly_demand(cleaning.clean_sales(regime_sales(spark))))
    partial = plan.index("partial_sum(net_qty")
    exchange = plan.index("Exchange hashpartitioning(customer_code")
    # Printed top-down: the final aggregate and exchange sit above the partial (map-side) aggregate.
    assert exchange < partial


def test_approximate_profile_needs_no_expand(spark):
    clean = cleaning.clean_sales(regime_sales(spark))
    assert "Expand" in _plan(panel.eda_summary(clean))
    assert "Expand" not in _plan(panel.eda_summary(clean, approximate=True))


def test_lines_are_parsed_once(spark):
    raw = regime_sales(spark)
    found = raw.join(raw.select("batch_id").distinct(), "batch_id", "left_semi")
    for typed in (cleaning.clean_sales(found), cleaning.typed_sales(raw)):
        plan = typed._jdf.queryExecution().optimizedPlan().toString()
        # One of the layouts that a sale date is compared with.
        assert plan.count("^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$") == 1, plan
