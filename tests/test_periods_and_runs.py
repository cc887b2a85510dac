"""Profiles of any period, trees that held-out months stop, and runs that replace each other whole."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dairycast.operators import panel, periods, trees
from dairycast.operators.ridge import EmptyTrainingSetError
from dairycast.plans import queries
from dairycast.sources import outputs


def _sales(spark, rows):
    return spark.createDataFrame(rows, "sale_date date, customer_code string, item_code string, route_code string, sales_qty double, stales_qty double, net_qty double")


def test_profiles_equal_counts_over_the_lines(spark, scratch):
    # Made-up sales with many codes, some of them in several months, and missing routes.
    rng = random.Random(8)
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(500)), f"C{rng.randrange(3000)}", f"I{rng.randrange(40)}",
             rng.choice([None, f"R{rng.randrange(300)}"]), 5.0, 1.0, 4.0) for _ in range(12000)]
    stored = periods.store_summaries(_sales(spark, rows), f"{scratch}/months")
    found = {(r.period, r.period_start): r for r in periods.profile_by_period(stored).collect()}
    starts = {"month": lambda d: d.replace(day=1), "quarter": lambda d: dt.date(d.year, d.month - (d.month - 1) % 3, 1), "year": lambda d: dt.date(d.year, 1, 1), "all": lambda d: dt.date(2024, 1, 1)}
    assert set(found) == {(p, start(r[0])) for p, start in starts.items() for r in rows}
    for (period, first), row in found.items():
        lines = [r for r in rows if starts[period](r[0]) == first]
        assert (row.n_rows, row.total_sales_qty, row.total_stales_qty, row.total_net_qty) == (len(lines), 5.0 * len(lines), len(lines), 4.0 * len(lines))
        for place, estimate in ((1, row.n_customers), (2, row.n_items), (3, row.n_routes)):
            exact = len({r[place] for r in lines} - {None})
            assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_summaries_of_late_lines_merge(spark):
    day = dt.date(2024, 5, 3)
    known, late = [(day, "C1", "I1", "R1", 5.0, 0.0, 5.0)], [(day, "C1", "I2", None, 2.0, 1.0, 1.0), (day.replace(month=7), "C3", "I2", "R2", 1.0, 0.0, 1.0)]
    apart = periods.monthly_summaries(_sales(spark, known)).union(periods.monthly_summaries(_sales(spark, late)))
    together = periods.monthly_summaries(_sales(spark, known + late))
    rows = lambda summaries: sorted(map(str, periods.profile_by_period(summaries).collect()))
    assert rows(periods.united(apart, "ds").select(together.columns)) == rows(together)
    assert periods.profile_by_period(together.where("false")).count() == 0


def test_exact_profile_counts_each_code_once(spark):
    day = dt.date(2024, 5, 3)
    sales = _sales(spark, [(day, "C1", "I1", "R1", 5.0, 0.0, 5.0), (day, "C1", "I2", None, 2.0, 1.0, 1.0), (day, "C2", "I2", "R1", 1.0, 3.0, 0.0)])
    assert tuple(panel.eda_summary(sales).first()) == (day, day, 3, 2, 2, 1, 8.0, 4.0, 6.0)
    assert panel.eda_summary(sales.where("false")).first().n_rows == 0


def test_held_out_months_choose_the_number_of_trees(spark, data_root):
    rows = queries.fit_gbt_early_stopping(spark, f"{data_root}/sf0.01").toPandas()
    (n_trees,) = rows["n_trees"].unique()
    error, spread = ((rows["y"] - v) ** 2 for v in (rows["prediction"], rows["y"].mean()))
    assert 1 < n_trees < 1200 and 1 - error.sum() / spread.sum() > 0.5


def test_trees_without_months_to_choose_from(spark):
    frame = spark.range(30).select(F.lit(dt.date(2024, 1, 1)).alias("ds"), *[(F.col("id") % (i + 2)).cast("double").alias(f"f{i}") for i in range(3)], F.col("id").cast("double").alias("y"))
    assert trees.fit_early_stopping(frame, features=("f0", "f1", "f2")).model.getNumTrees == 1
    with pytest.raises(EmptyTrainingSetError):
        trees.fit_early_stopping(frame.where("false"), features=("f0", "f1", "f2"))


def test_stopped_run_leaves_the_earlier_tables(spark, scratch):
    month = dt.date(2024, 1, 1)
    history = lambda total: spark.createDataFrame([(month, total)], "MonthStart date, Total_Net double")
    forecast = lambda total: spark.createDataFrame([(month, total)], "MonthStart date, Total_Forecast double")
    seen = lambda: [outputs.read_table(spark, scratch, name).first()[1] for name in ("viz_total_history", "viz_total_forecast")]
    with pytest.raises(FileNotFoundError):
        seen()
    outputs.write_outputs(spark, {"viz_total_history": history(1.0), "viz_total_forecast": forecast(1.0)}, scratch)
    broken = forecast(2.0).withColumn("Total_Forecast", F.raise_error(F.lit("stopped")).cast("double"))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_outputs(spark, {"viz_total_history": history(2.0), "viz_total_forecast": broken}, scratch)
    assert seen() == [1.0, 1.0]
    outputs.write_outputs(spark, {"viz_total_history": history(3.0), "viz_total_forecast": forecast(3.0)}, scratch)
    assert seen() == [3.0, 3.0]
