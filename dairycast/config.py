"""Run parameters shared by the feature, model and forecast steps."""

from __future__ import annotations

from dataclasses import dataclass

#: Series key: one monthly demand series per customer and item.
SERIES_KEYS = ("customer_code", "item_code")

#: Lags in panel rows and rolling-mean window sizes used as model features.
LAGS = (1, 2, 3, 6, 12)
ROLLING_SIZES = (3, 6)

#: Model feature order: lags, rolling means, calendar parts, code shares.
FEATURE_COLUMNS = (
    "lag_1", "lag_2", "lag_3", "lag_6", "lag_12",
    "rolling_3", "rolling_6",
    "year", "month", "quarter",
    "customer_code_freq", "item_code_freq",
)

#: The seven history features a cold-start series replaces with its item level.
HISTORY_FEATURES = FEATURE_COLUMNS[:7]


@dataclass(frozen=True)
class ForecastConfig:
    """Knobs of a forecasting run.  Defaults give the plain monthly forecasting job."""

    horizon: int = 12
    valid_months: int = 5
    r2_goal: float = 0.5
    blend_weight: float = 0.7
    ridge_alpha: float = 1.0
    seed: int = 42
    #: Rolling means include the current month (the default definition) or only
    #: earlier months (``False``), which removes the target from the features.
    include_current: bool = True
    #: Base model preset name, see ``dairycast.operators.trees.PRESETS``.
    model: str = "gbt_leaves"
    #: Seed the forecast buffer from the training frame (the default, so a
    #: series with 13-23 months starts short and falls back) or from the panel.
    seed_from: str = "frame"
    #: Lower bound applied to each prediction before it enters the buffer
    #: (``None``: predictions may be negative).
    floor: float | None = None
