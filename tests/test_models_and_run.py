"""Tree presets on planted data, and the whole run's written tables."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS, ForecastConfig
from dairycast.operators import trees, validation
from dairycast.plans.forecast_run import run_forecast
from dairycast.sources import outputs
from dairycast.sources.sales_files import MissingColumnsError
from tests.fixtures import regime_sales


@pytest.mark.parametrize("name", ["gbt_leaves", "gbt_depth", "forest"])
def test_presets_beat_the_mean_on_planted_signal(spark, name):
    rng = np.random.default_rng(11)
    x = rng.uniform(0, 10, size=(600, len(FEATURE_COLUMNS)))
    y = 3 * x[:, 0] - 2 * x[:, 5] + rng.normal(scale=0.5, size=600)
    rows = [tuple(float(v) for v in r) + (float(t),) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLUMNS) + ", y double")
    df = df.withColumn("customer_code", F.lit("C")).withColumn("item_code", F.lit("I")).withColumn(
        "ds", F.lit("2024-01-01").cast("date"))
    train, test = df.limit(450), df.exceptAll(df.limit(450))
    scorer = trees.fit_trees(train, trees.preset(name, trees=15))
    scored = validation.score_rows(test, scorer)
    assert all(math.isfinite(r.prediction) for r in scored.collect())
    assert validation.pooled_r2(scored).first().r2 > 0.5


def test_presets_keep_reference_sizes():
    assert trees.PRESETS["gbt_leaves"].trees == 1200 and trees.PRESETS["gbt_leaves"].learning_rate == 0.05
    assert trees.PRESETS["gbt_depth"].max_depth == 8 and trees.PRESETS["gbt_depth"].row_fraction == 0.8
    assert trees.PRESETS["forest"].trees == 600


def test_run_writes_nine_headed_tables(spark, scratch):
    out = os.path.join(scratch, "run")
    summary = run_forecast(spark, regime_sales(spark), out, ForecastConfig(model="ridge")).first()
    assert (summary.train_rows, summary.valid_rows, summary.total_rows) == (19, 5, 24)
    assert summary.model == "ridge"
    tables = outputs.read_outputs(spark, out)
    assert set(tables) == set(outputs.OUTPUT_SCHEMAS)
    folder = os.path.join(outputs.latest_run(spark, out), "forecast_monthly")
    with open(next(os.path.join(folder, f) for f in sorted(os.listdir(folder))
                   if f.endswith(".csv") and os.path.getsize(os.path.join(folder, f)) > 0)) as fh:
        assert fh.readline().strip() == "Customer Code,Item Code,MonthStart,yhat_monthly,quarter,year"
    assert tables["forecast_monthly"].count() == 48
    run_forecast(spark, regime_sales(spark), out, ForecastConfig(model="ridge"))
    assert outputs.read_table(spark, out, "forecast_monthly").count() == 48


def test_run_fails_before_writing(spark, scratch):
    out = os.path.join(scratch, "bad")
    with pytest.raises(MissingColumnsError) as err:
        run_forecast(spark, regime_sales(spark).drop("item_code", "stales_qty"), out, ForecastConfig(model="ridge"))
    assert "Item Code" in str(err.value) and "Stales Quantity" in str(err.value)
    assert not os.path.exists(out)


def test_run_fails_on_empty_training_side(spark, scratch):
    from dairycast.operators.ridge import EmptyTrainingSetError

    short = regime_sales(spark).where("customer_code in ('CU3', 'CU4')")
    with pytest.raises(EmptyTrainingSetError):
        run_forecast(spark, short, os.path.join(scratch, "empty"), ForecastConfig(model="ridge"))


def test_written_forecast_is_sorted(spark, scratch):
    out = os.path.join(scratch, "sorted")
    run_forecast(spark, regime_sales(spark), out, ForecastConfig(model="ridge"))
    folder = os.path.join(outputs.latest_run(spark, out), "forecast_monthly")
    lines = []
    for f in sorted(os.listdir(folder)):
        if f.endswith(".csv"):
            with open(os.path.join(folder, f)) as fh:
                lines += [line.strip().split(",") for line in fh.readlines()[1:]]
    keys = [(row[0], row[1], row[2]) for row in lines]
    assert len(keys) == 48 and keys == sorted(keys)


def test_changed_input_gives_new_results(spark, sf_small, scratch):
    from dairycast.plans import queries

    sales = spark.read.parquet(os.path.join(sf_small, "dairy_sales.parquet"))
    tables = (queries.monthly_demand, queries.ridge_coefficients, queries.total_forecast_ridge)

    def results(base):
        return [sorted(map(str, table(spark, base).collect())) for table in tables]

    for base in (scratch, f"file://{scratch}/again"):
        path = f"{base}/dairy_sales.parquet"
        sales.where("batch_id % 2 = 0").write.parquet(path)
        before = results(base)
        assert results(base) == before
        sales.write.mode("overwrite").parquet(path)
        after = results(base)
        assert all(a != b for a, b in zip(before, after))
        assert after[0] == results(sf_small)[0]


def test_written_codes_keep_their_spaces(spark, scratch):
    df = spark.createDataFrame([("C", "ITM5", "2025", 1.0), ("C", "ITM5 ", "2025", 2.0), (" C", "ITM5", "2025", 3.0)],
                               "customer_code string, item_code string, quarter string, yhat_quarterly double")
    outputs.write_outputs(spark, {"forecast_quarterly": df}, scratch)
    found = outputs.read_table(spark, scratch, "forecast_quarterly")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, df.collect()))


def test_report_shows_every_section(spark, scratch):
    from dairycast.plans.forecast_report import build_report, report_highlights

    out = os.path.join(scratch, "report")
    run_forecast(spark, regime_sales(spark), out, ForecastConfig(model="ridge"))
    written = outputs.read_outputs(spark, out)
    found = {}
    for r in report_highlights(build_report(spark, out)).collect():
        found.setdefault(r.section, {})[r.metric] = r.value
    assert {f"history {r.MonthStart}": r.Total_Net for r in written["viz_total_history"].collect()}.items() <= found["trend"].items()
    assert len(found["monthly preview"]) == 10 and 1 <= len(found["top series"]) <= 10
    assert set(found) >= {"profile", "seasonality", "validation", "r2 histogram", "diagnostics", "recommendations", "model"}


def test_ingest_rerun_gives_the_same_tables(spark, scratch):
    from dairycast.plans.ingest import ingest_sales, read_clean

    out = os.path.join(scratch, "ingest")
    sales = regime_sales(spark)
    first = sorted(map(tuple, ingest_sales(spark, sales, out).collect()))
    clean_first = read_clean(spark, out).count()
    second = sorted(map(tuple, ingest_sales(spark, sales, out).collect()))
    assert first == second
    assert read_clean(spark, out).count() == clean_first == sales.count()
    with pytest.raises(MissingColumnsError):
        ingest_sales(spark, sales.drop("customer_code"), os.path.join(scratch, "never"))
    assert not os.path.exists(os.path.join(scratch, "never"))
