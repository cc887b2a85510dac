"""Result tables of the forecasting job, one function per table.

Each function takes a Spark session and the folder holding the
distributor's Parquet tables, and returns a DataFrame without collecting
it.  They share :class:`~dairycast.plans.job.SalesJob` so the cleaning,
panel and feature logic exists once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS, SERIES_KEYS, ForecastConfig
from dairycast.operators import cleaning, features, forecast, panel, periods, quality, report, ridge, trees, validation
from dairycast.plans.job import SalesJob
from dairycast.session import checkpoint_dir, fresh_work_path


def _job(spark: SparkSession, base_dir: str, **config) -> SalesJob:
    return SalesJob(spark, base_dir, ForecastConfig(**config))


# ---- cleaning -----------------------------------------------------------
def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, complete sale rows with clipped net quantity."""
    return _job(spark, base_dir).clean


def parse_sale_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line's date text and parsed date."""
    return cleaning.parse_sale_dates(_job(spark, base_dir).raw)


def parse_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw line's quantity texts and parsed values."""
    return cleaning.parse_quantities(_job(spark, base_dir).raw)


def rejected_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines dropped by cleaning, with the reason."""
    return cleaning.rejected_sales_lines(_job(spark, base_dir).raw)


def repeated_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """File lines delivered more than once."""
    return quality.repeated_sales_lines(_job(spark, base_dir).raw)


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered files against the manifest."""
    job = _job(spark, base_dir)
    return quality.batch_reconciliation(job.raw, job.batches)


def arrival_lag_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many months after the sale month lines arrive."""
    job = _job(spark, base_dir)
    return quality.arrival_lag_profile(job.clean, job.batches)


def unknown_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold item and route codes missing from the master tables."""
    job = _job(spark, base_dir)
    return quality.unknown_codes(job.clean, job.catalog, job.routes)


def unused_catalog_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog items never sold."""
    job = _job(spark, base_dir)
    return quality.unused_catalog_items(job.clean, job.catalog)


def depot_month_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of each month that every depot's files cover."""
    job = _job(spark, base_dir)
    return quality.depot_month_coverage(job.clean, job.batches)


# ---- profile and panel --------------------------------------------------
def eda_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the clean sales with exact distinct counts."""
    return panel.eda_summary(_job(spark, base_dir).clean)


def eda_summary_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile with HyperLogLog++ distinct counts for very large inputs."""
    return panel.eda_summary(_job(spark, base_dir).clean, approximate=True)


def sales_profile_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales profile of every month, quarter and year, from summaries stored once per month."""
    stored = periods.store_summaries(_job(spark, base_dir).clean, fresh_work_path(spark, "sales_summaries"))
    return periods.profile_by_period(stored)


def daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net demand per customer, item and day."""
    return panel.daily_demand(_job(spark, base_dir).clean)


def monthly_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """The monthly customer x item panel."""
    return _job(spark, base_dir).panel


def total_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total net demand per month."""
    return _job(spark, base_dir).history


def monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean monthly total per month of year."""
    return panel.monthly_seasonality(_job(spark, base_dir).history)


def stale_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall share of units returned stale."""
    return panel.stale_totals(_job(spark, base_dir).clean)


def stale_rate_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stale rate per route with depot and cold-chain flag."""
    job = _job(spark, base_dir)
    return panel.stale_rate_by_route(job.clean, job.routes)


def stale_rate_by_depot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stale rate per depot, to compare depots rather than single routes."""
    job = _job(spark, base_dir)
    return panel.stale_rate_by_depot(job.clean, job.routes)


def stale_rate_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stale rate per item with catalog details."""
    job = _job(spark, base_dir)
    return panel.stale_rate_by_item(job.clean, job.catalog)


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, span, gaps and regime of each series."""
    return panel.series_profile(_job(spark, base_dir).panel)


# ---- features -----------------------------------------------------------
def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lagged demand of every panel row."""
    return features.lag_features(_job(spark, base_dir).panel)


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling means of every panel row, current month included."""
    return features.rolling_features(_job(spark, base_dir).panel)


def supervised_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training frame X."""
    return _job(spark, base_dir).frame(True)


def supervised_frame_past_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training frame with past-only rolling means."""
    return _job(spark, base_dir).frame(False)


def code_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer and item shares of frame rows."""
    return features.code_frequency(_job(spark, base_dir).frame())


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered feature array and label of each frame row."""
    return features.feature_vectors(_job(spark, base_dir).frame())


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global time split of the frame."""
    return _job(spark, base_dir).split().select("customer_code", "item_code", "ds", "cutoff", "is_valid")


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training, validation and total row counts."""
    return _job(spark, base_dir).split_counts


def series_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series split on each series' own last months."""
    return _job(spark, base_dir).holdout().select("customer_code", "item_code", "ds", "cut", "side")


# ---- forecast state -----------------------------------------------------
def forecast_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last observed month of every series."""
    return _job(spark, base_dir).origins


def item_month_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean demand per item and month of year."""
    return forecast.item_month_profile(_job(spark, base_dir).panel)


def item_default_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default level per item: unweighted mean of its month-of-year means."""
    return forecast.item_default_level(forecast.item_month_profile(_job(spark, base_dir).panel))


def fallback_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cold-start level per item and month of year."""
    return forecast.fallback_level(forecast.item_month_profile(_job(spark, base_dir).panel))


def recent_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last twelve frame values of each series."""
    return forecast.recent_history(_job(spark, base_dir).frame())


def forecast_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Starting state of the recursive forecast of every series."""
    return _job(spark, base_dir).state()


def future_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve forecast months of every series."""
    return forecast.future_calendar(_job(spark, base_dir).origins)


def fallback_steps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of cold-start steps of every series."""
    return forecast.fallback_steps(_job(spark, base_dir).origins)


# ---- ridge ----------------------------------------------------------------
def ridge_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge intercept and weights fitted on the training side."""
    job = _job(spark, base_dir)
    return ridge.coefficients_frame(spark, job.ridge("train"))


def ridge_validation_r2(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled validation R-squared of the ridge model."""
    job = _job(spark, base_dir)
    return validation.pooled_r2(validation.score_rows(job.valid_rows(), job.ridge("train")))


def ridge_r2_by_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-series validation R-squared of the ridge model."""
    job = _job(spark, base_dir)
    return validation.r2_by_series(job.holdout(), job.ridge("train"))


def forecast_monthly_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive forecast with ridge refitted on all frame rows."""
    job = _job(spark, base_dir)
    return job.forecast_monthly(job.ridge("all"))


def forecast_monthly_ridge_past_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recursive ridge forecast trained on past-only rolling means."""
    job = _job(spark, base_dir, include_current=False)
    return job.forecast_monthly(job.ridge("all"))


def forecast_quarterly_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarterly totals of the ridge forecast."""
    return forecast.forecast_quarterly(forecast_monthly_ridge(spark, base_dir))


def forecast_yearly_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly totals of the ridge forecast."""
    return forecast.forecast_yearly(forecast_monthly_ridge(spark, base_dir))


def total_forecast_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total ridge forecast per month."""
    return forecast.total_forecast(forecast_monthly_ridge(spark, base_dir))


def leakage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ridge validation R-squared with and without the current month in the rolling means."""
    job = _job(spark, base_dir)
    parts = []
    for variant, inc in (("current_included", True), ("past_only", False)):
        scored = validation.score_rows(job.valid_rows(inc), job.ridge("train", inc))
        parts.append(validation.pooled_r2(scored).select(F.lit(variant).alias("variant"), "n_rows", "r2"))
    return parts[0].unionByName(parts[1])



# ---- tree models and the base model ----------------------------------------
def _predict_valid(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    job = _job(spark, base_dir)
    return validation.score_rows(job.valid_rows(), job.model(name, on="train"))


def fit_gbt_leaves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaf-limited boosted trees fitted on the training side, predicting the validation months."""
    return _predict_valid(spark, base_dir, "gbt_leaves")


def fit_gbt_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-limited boosted trees fitted on the training side, predicting the validation months."""
    return _predict_valid(spark, base_dir, "gbt_depth")


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random forest fitted on the training side, predicting the validation months."""
    return _predict_valid(spark, base_dir, "forest")


def fit_gbt_early_stopping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted trees on past-only features, as many as held-out months ask for, predicting the validation months."""
    job = _job(spark, base_dir)
    checkpoint_dir(spark)
    scorer = trees.fit_early_stopping(job.train_rows(False))
    scored = scorer.score(job.valid_rows(False).select(*SERIES_KEYS, "ds", "y", *FEATURE_COLUMNS))
    return scored.select(*SERIES_KEYS, "ds", "y", "prediction", F.lit(scorer.model.getNumTrees).cast("int").alias("n_trees"))


def validation_metrics(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Validation R-squared of the base model, plus the ridge blend below the goal."""
    job = _job(spark, base_dir, model=model)
    res = job.validate_base()
    return validation.validation_metrics(spark, res.base_r2, job.base_label(), res.blend_r2, res.blend_tried)


def r2_by_series(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Per-series validation R-squared of the base model before refitting."""
    return _job(spark, base_dir, model=model).base_scores()


def forecast_monthly(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Recursive twelve-month forecast with the base model refitted on all frame rows."""
    return _job(spark, base_dir, model=model).base_forecast()


def forecast_quarterly(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Quarterly totals of the base model's forecast."""
    return forecast.forecast_quarterly(forecast_monthly(spark, base_dir, model))


def forecast_yearly(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Yearly totals of the base model's forecast."""
    return forecast.forecast_yearly(forecast_monthly(spark, base_dir, model))


def total_forecast(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Total base-model forecast per month."""
    return forecast.total_forecast(forecast_monthly(spark, base_dir, model))


def run_summary(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Reported R-squared, base model label and split counts."""
    job = _job(spark, base_dir, model=model)
    res = job.validate_base()
    return validation.run_summary(spark, res.reported_r2, job.base_label(), job.split_counts)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled validation R-squared of the three tree presets and ridge on one split."""
    job = _job(spark, base_dir)
    valid = job.valid_rows()
    parts = []
    for name in ("gbt_leaves", "gbt_depth", "forest", "ridge"):
        scored = validation.score_rows(valid, job.model(name, on="train"))
        parts.append(validation.pooled_r2(scored).select(
            F.lit(name).alias("model"), F.col("n_rows").alias("valid_rows"), "r2"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- report figures -------------------------------------------------------
def r2_histogram(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Histogram of per-series scores in 40 bins."""
    return report.r2_histogram(r2_by_series(spark, base_dir, model))


def r2_density(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Kernel density of per-series scores on the histogram's scale."""
    return report.r2_density(r2_by_series(spark, base_dir, model))


def r2_summary(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Bad and good series counts and the median per-series score."""
    return report.r2_summary(r2_by_series(spark, base_dir, model))


def top_series(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Ten series with the largest twelve-month forecast."""
    return report.top_series(forecast_yearly(spark, base_dir, model))


def history_vs_forecast(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """History and forecast monthly totals for the overlay chart."""
    job = _job(spark, base_dir, model=model)
    return report.history_vs_forecast(job.history, forecast.total_forecast(job.base_forecast()))


def safety_stock_factor(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """One global safety-stock factor."""
    job = _job(spark, base_dir, model=model)
    return report.safety_stock_factor(panel.stale_totals(job.clean), job.validate_base().reported_r2)


def weak_series(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Series validating below the goal, with length and forecast total."""
    job = _job(spark, base_dir, model=model)
    return report.weak_series(job.base_scores(), panel.series_profile(job.panel), job.base_forecast(),
                              job.config.r2_goal)


def safety_stock_by_series(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Safety-stock factor per series."""
    job = _job(spark, base_dir, model=model)
    return report.safety_stock_by_series(job.clean, job.base_scores())


def production_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and litres to produce per product and month: past-only ridge forecast plus safety stock."""
    job = _job(spark, base_dir, include_current=False)
    r2 = validation.pooled_r2(validation.score_rows(job.valid_rows(), job.ridge("train"))).first()["r2"]
    return report.production_plan(
        job.forecast_monthly(job.ridge("all")), job.panel.agg(F.max("ds").alias("last")), panel.stale_rate_by_item(job.clean, job.catalog), job.catalog, r2)


def route_capacity_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast load of every delivery route per quarter beside its busiest past quarter."""
    job = _job(spark, base_dir, include_current=False)
    last = job.panel.agg(F.max("ds").alias("last"))
    return report.route_capacity_plan(job.forecast_monthly(job.ridge("all")), last, job.route_sales, job.routes)


# ---- whole jobs -----------------------------------------------------------
def sales_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the delivered lines into clean and quarantine tables; counts per file."""
    from dairycast.plans.ingest import ingest_sales
    from dairycast.session import work_path

    return ingest_sales(spark, _job(spark, base_dir).raw, work_path(spark, "sales_ingest"))


def forecast_run(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """The whole job: write the nine result tables and return the run summary."""
    from dairycast.plans.forecast_run import run_job
    from dairycast.session import work_path

    return run_job(_job(spark, base_dir, model=model), work_path(spark, "forecast_run", model))


def forecast_report(spark: SparkSession, base_dir: str, model: str = "gbt_leaves") -> DataFrame:
    """Run the job, then build the report over its written tables; returns the headline figures."""
    from dairycast.plans.forecast_report import build_report, report_highlights
    from dairycast.session import work_path

    forecast_run(spark, base_dir, model)
    return report_highlights(build_report(spark, work_path(spark, "forecast_run", model)))


# ---- the same tables with ridge as base model --------------------------------
def validation_metrics_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation R-squared of ridge as the base model."""
    return validation_metrics(spark, base_dir, "ridge")


def run_summary_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported R-squared and split counts of a ridge run."""
    return run_summary(spark, base_dir, "ridge")


def r2_histogram_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of ridge's per-series scores in 40 bins."""
    return r2_histogram(spark, base_dir, "ridge")


def r2_density_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kernel density of ridge's per-series scores."""
    return r2_density(spark, base_dir, "ridge")


def r2_summary_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bad and good series counts and median score of ridge."""
    return r2_summary(spark, base_dir, "ridge")


def top_series_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten series with the largest ridge forecast."""
    return top_series(spark, base_dir, "ridge")


def history_vs_forecast_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """History and ridge forecast totals for the overlay chart."""
    return history_vs_forecast(spark, base_dir, "ridge")


def safety_stock_factor_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """One global safety-stock factor from ridge's validation."""
    return safety_stock_factor(spark, base_dir, "ridge")


def weak_series_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series that ridge validates below the goal."""
    return weak_series(spark, base_dir, "ridge")


def safety_stock_by_series_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Safety-stock factor per series from ridge's scores."""
    return safety_stock_by_series(spark, base_dir, "ridge")


def forecast_run_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job with ridge: nine written tables and the run summary."""
    return forecast_run(spark, base_dir, "ridge")


def forecast_report_ridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report over a ridge run's written tables."""
    return forecast_report(spark, base_dir, "ridge")


def forecast_accuracy_by_regime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling-retrain error per as-of month and series regime, to see what short histories cost."""
    from dairycast.plans.backtest import accuracy_by_regime

    return accuracy_by_regime(_job(spark, base_dir).frame(False))


def monthly_retrain_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling 24-month ridge retrain for each of the last six months, scored on that month."""
    from dairycast.plans.backtest import backtest

    return backtest(_job(spark, base_dir).frame(False))


def forecast_horizon_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of last year's twelve-month forecasts per month ahead, beside repeating the last value."""
    from dairycast.plans.backtest import horizon_errors

    return horizon_errors(_job(spark, base_dir).panel)
