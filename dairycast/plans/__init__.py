"""Composed jobs: the forecasting run, its report, and one entry point per result table."""
