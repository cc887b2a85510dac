"""The whole forecasting job: raw sale lines in, nine result tables out.

Order of work: check the input columns (before anything is written), clean,
profile, build the panel and training frame, fit and validate the base
model (trying the ridge blend only below the goal), score each series, refit
on all frame rows, forecast recursively, roll up, and finally write every
table.  Nothing is written when a step fails, e.g. on an empty training side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dairycast.config import ForecastConfig
from dairycast.operators import forecast, panel, validation
from dairycast.plans.job import SalesJob
from dairycast.sources import outputs


def result_tables(job: SalesJob) -> dict[str, DataFrame]:
    """The nine result tables of a run, keyed by their output names."""
    res = job.validate_base()
    monthly = job.base_forecast()
    return {
        "eda_summary": panel.eda_summary(job.clean),
        "validation_metrics": validation.validation_metrics(
            job.spark, res.base_r2, job.base_label(), res.blend_r2, res.blend_tried),
        "validation_r2_by_series": job.base_scores(),
        "forecast_monthly": monthly,
        "forecast_quarterly": forecast.forecast_quarterly(monthly),
        "forecast_yearly": forecast.forecast_yearly(monthly),
        "viz_total_history": job.history,
        "viz_total_forecast": forecast.total_forecast(monthly),
        "run_summary": validation.run_summary(job.spark, res.reported_r2, job.base_label(), job.split_counts),
    }


def run_job(job: SalesJob, out_dir: str) -> DataFrame:
    """Compute the nine tables of ``job``, then write them below ``out_dir``.

    The required columns are checked before any work, and every model is
    fitted and validated before the first table is written.  Returns the
    written ``run_summary`` table.
    """
    job.raw  # building the raw-sales view checks the required columns
    tables = result_tables(job)
    outputs.write_outputs(job.spark, tables, out_dir)
    return outputs.read_table(job.spark, out_dir, "run_summary")


def run_forecast(spark: SparkSession, sales: DataFrame, out_dir: str,
                 config: ForecastConfig | None = None, tree_overrides: dict | None = None) -> DataFrame:
    """Run the job on raw sale lines (a table or a loosely headed file) and write the nine tables."""
    job = SalesJob(spark, "", config or ForecastConfig(), sales=sales)
    if tree_overrides is not None:
        job.tree_overrides = dict(tree_overrides)
    return run_job(job, out_dir)
