"""Report over the nine result tables of a run.

Reads the written tables back (so it can run in a later process, as the
report of a finished run) and derives the figures of each section: profile,
trend, seasonality, score diagnostics, forecast previews, top series and
stock recommendations.  Chart drawing is left to the reader's tool; every
section here is a DataFrame ready to plot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.functions.metrics import stale_rate
from dairycast.operators import panel, report
from dairycast.sources import outputs

PREVIEW_ROWS = 10


def _scores(tables: dict[str, DataFrame]) -> DataFrame:
    return tables["validation_r2_by_series"].select(
        F.col("`Customer Code`").alias("customer_code"), F.col("`Item Code`").alias("item_code"), "r2")


def preview(df: DataFrame, order: list[str], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in a fixed order (a top-n scan, not a full sort)."""
    return df.orderBy(*[F.col(f"`{c}`") for c in order]).limit(n)


def build_report(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Every report section as a DataFrame, from the tables written below ``out_dir``."""
    t = outputs.read_outputs(spark, out_dir)
    eda = t["eda_summary"]
    scores = _scores(t)
    yearly = t["forecast_yearly"].select(
        F.col("`Customer Code`").alias("customer_code"), F.col("`Item Code`").alias("item_code"),
        "year", "yhat_yearly")
    stale = eda.select("total_sales_qty", "total_stales_qty",
                       stale_rate("total_sales_qty", "total_stales_qty").alias("stale_rate"))
    r2_overall = t["run_summary"].select("r2_overall").first()[0]
    return {
        "profile": eda,
        "trend": report.history_vs_forecast(t["viz_total_history"], t["viz_total_forecast"]),
        "seasonality": panel.monthly_seasonality(t["viz_total_history"]),
        "run_summary": t["run_summary"],
        "validation_metrics": t["validation_metrics"],
        "r2_histogram": report.r2_histogram(scores),
        "r2_density": report.r2_density(scores),
        "r2_summary": report.r2_summary(scores),
        "monthly_preview": preview(t["forecast_monthly"], ["Customer Code", "Item Code", "MonthStart"]),
        "quarterly_preview": preview(t["forecast_quarterly"], ["Customer Code", "Item Code", "quarter"]),
        "yearly_preview": preview(t["forecast_yearly"], ["Customer Code", "Item Code", "year"]),
        "top_series": report.top_series(yearly),
        "recommendations": report.safety_stock_factor(stale, r2_overall),
    }


def report_highlights(sections: dict[str, DataFrame]) -> DataFrame:
    """Every section of a report as (section, metric, value) rows; a metric names the row's month, bin or series."""
    def melt(section: str, df: DataFrame, cols: list[str]) -> DataFrame:
        stack = F.explode(F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
                                    for c in cols]))
        return df.select(F.lit(section).alias("section"), stack.alias("_m")).select("section", "_m.metric", "_m.value")

    def rows(section: str, df: DataFrame, keys: list[str], value: str) -> DataFrame:
        label = F.concat_ws(" ", *[F.col(f"`{k}`").cast("string") for k in keys])
        return df.select(F.lit(section).alias("section"), label.alias("metric"), F.col(value).cast("double").alias("value"))

    series = ["Customer Code", "Item Code"]
    parts = [
        rows("trend", sections["trend"], ["kind", "MonthStart"], "value"),
        rows("seasonality", sections["seasonality"], ["month"], "avg_total_net"),
        rows("validation", sections["validation_metrics"], ["metric"], "value"),
        rows("monthly preview", sections["monthly_preview"], [*series, "MonthStart"], "yhat_monthly"),
        rows("quarterly preview", sections["quarterly_preview"], [*series, "quarter"], "yhat_quarterly"),
        rows("yearly preview", sections["yearly_preview"], [*series, "year"], "yhat_yearly"),
        rows("top series", sections["top_series"], sections["top_series"].columns[:-1], sections["top_series"].columns[-1]),
        rows("r2 histogram", sections["r2_histogram"], sections["r2_histogram"].columns[:-1], sections["r2_histogram"].columns[-1]),
        melt("profile", sections["profile"], ["n_rows", "n_customers", "n_items", "n_routes",
                                              "total_sales_qty", "total_stales_qty", "total_net_qty"]),
        melt("model", sections["run_summary"], ["r2_overall", "train_rows", "valid_rows", "total_rows"]),
        melt("diagnostics", sections["r2_summary"], ["n_scored", "n_below_0", "n_at_least_half", "median_r2"]),
        melt("recommendations", sections["recommendations"], ["stale_rate", "error_term", "safety_factor"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
