"""The nine result tables of a forecasting run as headed CSV folders.

Each run writes its tables below a folder of its own and then marks the run as
complete, which replaces earlier output for every reader at once: tables of
two runs never mix, and a run that stops halfway changes nothing.  They carry
the column headers that downstream spreadsheets and the report expect.  Reading them back applies fixed schemas, so no type is
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.session import list_folder, path_exists, write_text

#: Output headers per table, in order, with their types.
OUTPUT_SCHEMAS = {
    "eda_summary": "date_min date, date_max date, n_rows bigint, n_customers bigint, n_items bigint, "
                   "n_routes bigint, total_sales_qty double, total_stales_qty double, total_net_qty double",
    "validation_metrics": "metric string, value double, model string",
    "validation_r2_by_series": "`Customer Code` string, `Item Code` string, r2 double",
    "forecast_monthly": "`Customer Code` string, `Item Code` string, MonthStart date, yhat_monthly double, "
                        "quarter string, year int",
    "forecast_quarterly": "`Customer Code` string, `Item Code` string, quarter string, yhat_quarterly double",
    "forecast_yearly": "`Customer Code` string, `Item Code` string, year int, yhat_yearly double",
    "viz_total_history": "MonthStart date, Total_Net double",
    "viz_total_forecast": "MonthStart date, Total_Forecast double",
    "run_summary": "r2_overall double, model string, train_rows bigint, valid_rows bigint, total_rows bigint",
}

#: Row order of the written tables that have one: forecasts by series and
#: period, totals by month.  Sorting happens only here, at the sink.
SORT_KEYS = {
    "forecast_monthly": ("customer_code", "item_code", "MonthStart"),
    "forecast_quarterly": ("customer_code", "item_code", "quarter"),
    "forecast_yearly": ("customer_code", "item_code", "year"),
    "validation_r2_by_series": ("customer_code", "item_code"),
    "viz_total_history": ("MonthStart",),
    "viz_total_forecast": ("MonthStart",),
}

#: Internal column names and the headers they are written under.
HEADER_NAMES = {"customer_code": "Customer Code", "item_code": "Item Code"}


def with_output_headers(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).alias(HEADER_NAMES.get(c, c)) for c in df.columns])


#: File that completes a run.
COMPLETE = "_COMPLETE"


def run_dir(out_dir: str, run: int) -> str:
    return f"{out_dir.rstrip('/')}/run={run}"


def run_numbers(spark: SparkSession, out_dir: str) -> list[int]:
    """Runs begun below ``out_dir``, in order."""
    return sorted(int(n.removeprefix("run=")) for n in list_folder(spark, out_dir) if n.startswith("run="))


def latest_run(spark: SparkSession, out_dir: str) -> str:
    """Folder of the last complete run."""
    for run in reversed(run_numbers(spark, out_dir)):
        if path_exists(spark, f"{run_dir(out_dir, run)}/{COMPLETE}"):
            return run_dir(out_dir, run)
    raise FileNotFoundError(f"no complete run in {out_dir}")


def sort_output(df: DataFrame, name: str) -> DataFrame:
    """Order a result table by its sort keys (a range-partitioned sort, so part files follow in order)."""
    keys = SORT_KEYS.get(name)
    return df.orderBy(*keys) if keys else df


def write_table(df: DataFrame, run: str, name: str) -> None:
    """Write one result table of a run as headed CSV in its fixed order."""
    (with_output_headers(sort_output(df, name)).write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd").csv(f"{run}/{name}"))


def write_outputs(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write all tables as the next run below ``out_dir``; readers see them once the last is there."""
    run = run_dir(out_dir, max(run_numbers(spark, out_dir), default=0) + 1)
    for name, df in tables.items():
        write_table(df, run, name)
    write_text(spark, f"{run}/{COMPLETE}", "")


def read_table(spark: SparkSession, out_dir: str, name: str, run: str | None = None) -> DataFrame:
    """A result table of the last complete run, or of the run in the folder ``run``."""
    return (spark.read.schema(OUTPUT_SCHEMAS[name]).option("header", True)
            .option("dateFormat", "yyyy-MM-dd").csv(f"{run or latest_run(spark, out_dir)}/{name}"))


def read_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """All nine result tables of the last complete run, typed by their fixed schemas."""
    run = latest_run(spark, out_dir)
    return {name: read_table(spark, out_dir, name, run) for name in OUTPUT_SCHEMAS}
