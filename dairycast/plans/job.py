"""One forecasting job over a folder of the distributor's tables.

:class:`SalesJob` builds each intermediate table once and persists the ones
that several later steps read (clean rows, panel, training frame, forecast
state), so a query asking for, say, per-series scores does not rebuild the
panel for every Spark job it triggers.  Fitted models are kept per job and
per Spark application, because refitting 1200 boosted trees for every
result table would dominate the run.  They are fitted anew once the input's
files change.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.config import SERIES_KEYS, ForecastConfig
from dairycast.operators import cleaning, features, forecast, panel, ridge, trees, validation
from dairycast.operators.scoring import LinearScorer
from dairycast.session import file_stamp
from dairycast.sources import tables
from dairycast.sources.sales_files import as_raw_sales

#: Models fitted on table folders, by application, files and settings.
_FITTED: dict[tuple, object] = {}


@dataclass
class BaseModelResult:
    """Validation outcome of the base model on the global time split."""

    base: object
    base_r2: float | None
    blend_r2: float | None
    blend_tried: bool

    @property
    def reported_r2(self) -> float | None:
        return validation.reported_r2(self.base_r2, self.blend_r2, self.blend_tried)


@dataclass
class SalesJob:
    spark: SparkSession
    base_dir: str
    config: ForecastConfig = field(default_factory=ForecastConfig)
    tree_overrides: dict = field(default_factory=dict)
    #: Raw sale lines to use instead of ``<base_dir>/dairy_sales.parquet``.
    sales: DataFrame | None = None
    #: Models fitted on ``sales``, which only this job knows to be the same rows.
    fitted: dict = field(default_factory=dict)

    # ---- inputs -------------------------------------------------------
    @cached_property
    def raw(self) -> DataFrame:
        if self.sales is not None:
            return as_raw_sales(self.sales)
        return as_raw_sales(tables.dairy_sales(self.spark, self.base_dir))

    @cached_property
    def batches(self) -> DataFrame:
        return tables.sales_batches(self.spark, self.base_dir)

    @cached_property
    def routes(self) -> DataFrame:
        return tables.route_master(self.spark, self.base_dir)

    @cached_property
    def catalog(self) -> DataFrame:
        return tables.item_catalog(self.spark, self.base_dir)

    # ---- cleaning and panel -------------------------------------------
    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_sales(self.raw)

    @cached_property
    def panel(self) -> DataFrame:
        monthly = features.by_customer(panel.monthly_demand(self.clean))
        return monthly.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def route_sales(self) -> DataFrame:
        """Lines and net quantity per series, route and quarter."""
        by = [*SERIES_KEYS, "route_code", F.trunc("sale_date", "quarter").alias("quarter_start")]
        sums = self.clean.groupBy(*by).agg(F.count(F.lit(1)).alias("lines"), F.sum("net_qty").alias("net_qty"))
        return sums.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def history(self) -> DataFrame:
        return panel.total_history(self.panel)

    # ---- features -----------------------------------------------------
    def frame(self, include_current: bool | None = None) -> DataFrame:
        inc = self.config.include_current if include_current is None else include_current
        return self._frame_current if inc else self._frame_past_only

    @cached_property
    def _frame_current(self) -> DataFrame:
        return features.supervised_frame(self.panel, True).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def _frame_past_only(self) -> DataFrame:
        return features.supervised_frame(self.panel, False).persist(StorageLevel.MEMORY_AND_DISK)

    def split(self, include_current: bool | None = None) -> DataFrame:
        return features.time_split(self.frame(include_current), self.config.valid_months)

    def train_rows(self, include_current: bool | None = None) -> DataFrame:
        return self.split(include_current).where(~F.col("is_valid"))

    def valid_rows(self, include_current: bool | None = None) -> DataFrame:
        return self.split(include_current).where(F.col("is_valid"))

    def holdout(self, include_current: bool | None = None) -> DataFrame:
        return features.series_holdout(self.frame(include_current), self.config.valid_months)

    @cached_property
    def split_counts(self) -> DataFrame:
        return features.split_counts(self.split())

    # ---- forecast state -----------------------------------------------
    @cached_property
    def origins(self) -> DataFrame:
        return forecast.forecast_origin(self.panel)

    def state(self, include_current: bool | None = None) -> DataFrame:
        inc = self.config.include_current if include_current is None else include_current
        key = "_state_current" if inc else "_state_past"
        if key not in self.__dict__:
            st = forecast.forecast_state(self.panel, self.frame(inc), seed_from=self.config.seed_from)
            st = st.persist(StorageLevel.MEMORY_AND_DISK)
            self.__dict__[key] = st
        return self.__dict__[key]

    # ---- models ---------------------------------------------------------
    def _memo(self, key: tuple, fit):
        known, files = self.fitted, ()
        if self.sales is None:
            known, files = _FITTED, file_stamp(self.spark, tables.table_path(self.base_dir, "dairy_sales"))
        key = (self.spark.sparkContext.applicationId, files, self.config, tuple(sorted(self.tree_overrides.items())), *key)
        if key not in known:
            known[key] = fit()
        return known[key]

    def ridge(self, on: str = "train", include_current: bool | None = None) -> LinearScorer:
        """Ridge fitted on the training side (``on='train'``) or on all frame rows."""
        inc = self.config.include_current if include_current is None else include_current
        rows = self.train_rows(inc) if on == "train" else self.frame(inc)
        return self._memo(("ridge", on, inc), lambda: ridge.fit_ridge(rows, alpha=self.config.ridge_alpha))

    def tree_preset(self, name: str | None = None) -> trees.TreePreset:
        return trees.preset(name or self.config.model, **self.tree_overrides)

    def model(self, name: str | None = None, on: str = "train"):
        """A base model by preset name, fitted on the training side or on all frame rows."""
        name = name or self.config.model
        if name == "ridge":
            return self.ridge(on)
        rows = self.train_rows() if on == "train" else self.frame()
        p = self.tree_preset(name)
        return self._memo(("trees", name, on), lambda: trees.fit_trees(rows, p, seed=self.config.seed))

    def validate_base(self, name: str | None = None) -> BaseModelResult:
        """Score the base model on the validation months; try the ridge blend below the goal."""

        def run() -> BaseModelResult:
            base = self.model(name)
            base_r2, blend_r2, tried = validation.blend_check(
                self.valid_rows(), base, lambda: self.ridge("train"), self.config.r2_goal, self.config.blend_weight)
            return BaseModelResult(base, base_r2, blend_r2, tried)

        return self._memo(("validate", name or self.config.model), run)

    def base_label(self, name: str | None = None) -> str:
        return name or self.config.model

    # ---- forecasts ------------------------------------------------------
    def forecast_monthly(self, scorer, include_current: bool | None = None) -> DataFrame:
        return forecast.forecast_monthly(self.state(include_current), scorer, self.config.horizon,
                                         self.config.floor)

    def base_forecast(self, name: str | None = None) -> DataFrame:
        """Forecast of the base model refitted on all frame rows (the blend never enters)."""
        name = name or self.config.model

        def run() -> DataFrame:
            from dairycast.session import checkpoint_dir

            checkpoint_dir(self.spark)
            fc = self.forecast_monthly(self.model(name, on="all"))
            return fc.persist(StorageLevel.MEMORY_AND_DISK)

        return self._memo(("forecast", name), run)

    def base_scores(self, name: str | None = None) -> DataFrame:
        """Per-series R-squared of the base model fitted on the training side."""
        name = name or self.config.model

        def run() -> DataFrame:
            return validation.r2_by_series(self.holdout(), self.model(name, on="train")).persist(StorageLevel.MEMORY_AND_DISK)

        return self._memo(("scores", name), run)
