"""DuckDB statements of result tables whose content is fully determined.

Each statement runs over views named after the Parquet tables
(``dairy_sales``, ``sales_batches``, ``route_master``, ``item_catalog``)
and states independently what the Spark query must return.  Tests compare
the two.  The statements live beside their operators; this module only
names them by result table.
"""

from __future__ import annotations

from dairycast.operators import cleaning, features, forecast, panel, quality

REFERENCE_SQL = {
    "clean_sales": cleaning.CLEAN_SALES_SQL,
    "parse_sale_dates": cleaning.PARSE_SALE_DATES_SQL,
    "parse_quantities": cleaning.PARSE_QUANTITIES_SQL,
    "rejected_sales_lines": cleaning.REJECTED_SALES_LINES_SQL,
    "repeated_sales_lines": quality.REPEATED_SALES_LINES_SQL,
    "batch_reconciliation": quality.BATCH_RECONCILIATION_SQL,
    "arrival_lag_profile": quality.ARRIVAL_LAG_PROFILE_SQL,
    "depot_month_coverage": quality.DEPOT_MONTH_COVERAGE_SQL,
    "unknown_codes": quality.UNKNOWN_CODES_SQL,
    "unused_catalog_items": quality.UNUSED_CATALOG_ITEMS_SQL,
    "eda_summary": panel.EDA_SUMMARY_SQL,
    "daily_demand": panel.DAILY_DEMAND_SQL,
    "monthly_demand": panel.MONTHLY_DEMAND_SQL,
    "total_history": panel.TOTAL_HISTORY_SQL,
    "monthly_seasonality": panel.MONTHLY_SEASONALITY_SQL,
    "stale_rate": panel.STALE_RATE_SQL,
    "stale_rate_by_route": panel.STALE_RATE_BY_ROUTE_SQL,
    "stale_rate_by_depot": panel.STALE_RATE_BY_DEPOT_SQL,
    "stale_rate_by_item": panel.STALE_RATE_BY_ITEM_SQL,
    "series_profile": panel.SERIES_PROFILE_SQL,
    "lag_features": features.LAG_FEATURES_SQL,
    "rolling_features": features.ROLLING_FEATURES_SQL,
    "supervised_frame": features.SUPERVISED_FRAME_SQL,
    "supervised_frame_past_only": features.SUPERVISED_FRAME_PAST_ONLY_SQL,
    "code_frequency": features.CODE_FREQUENCY_SQL,
    "feature_vectors": features.FEATURE_VECTORS_SQL,
    "time_split": features.TIME_SPLIT_SQL,
    "split_counts": features.SPLIT_COUNTS_SQL,
    "series_holdout": features.SERIES_HOLDOUT_SQL,
    "forecast_origin": forecast.FORECAST_ORIGIN_SQL,
    "item_month_profile": forecast.ITEM_MONTH_PROFILE_SQL,
    "item_default_level": forecast.ITEM_DEFAULT_LEVEL_SQL,
    "fallback_level": forecast.FALLBACK_LEVEL_SQL,
    "recent_history": forecast.RECENT_HISTORY_SQL,
    "forecast_state": forecast.FORECAST_STATE_SQL,
    "future_calendar": forecast.FUTURE_CALENDAR_SQL,
    "fallback_steps": forecast.FALLBACK_STEPS_SQL,
}
