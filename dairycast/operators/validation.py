"""Validation of a scorer: pooled and per-series R-squared, metrics, run summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dairycast.config import SERIES_KEYS
from dairycast.functions.metrics import r2_aggregate


def score_rows(rows: DataFrame, scorer, keys=SERIES_KEYS) -> DataFrame:
    """Each row's key, ``y`` and the scorer's unclipped prediction."""
    return scorer.score(rows).select(*keys, "ds", "y", "prediction")


def pooled_r2(scored: DataFrame) -> DataFrame:
    """One row: number of scored rows and their pooled R-squared."""
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), r2_aggregate("y", "prediction").alias("r2"))


def r2_by_series(holdout: DataFrame, scorer, keys=SERIES_KEYS) -> DataFrame:
    """R-squared of each series on its own validation side (one scoring pass, grouped)."""
    valid = holdout.where(F.col("side") == "valid")
    scored = scorer.score(valid)
    return scored.groupBy(*keys).agg(r2_aggregate("y", "prediction").alias("r2"))


def blend_check(valid: DataFrame, base, partner, goal: float = 0.5, weight: float = 0.7):
    """Pooled R-squared of ``base`` and, only below ``goal``, of the blend with what ``partner()`` returns.

    Returns ``(base_r2, blend_r2, blend_tried)``.  An undefined base score is
    not below the goal, so it never triggers the blend.
    """
    from dairycast.operators.scoring import BlendScorer

    base_r2 = pooled_r2(score_rows(valid, base)).first()["r2"]
    if base_r2 is None or base_r2 >= goal:
        return base_r2, None, False
    blend_r2 = pooled_r2(score_rows(valid, BlendScorer(base, partner(), weight))).first()["r2"]
    return base_r2, blend_r2, True


def validation_metrics(spark: SparkSession, base_r2: float | None, base_label: str,
                       blend_r2: float | None = None, blend_tried: bool = False) -> DataFrame:
    """Row ``r2`` of the base model, plus row ``r2_blend`` whenever the blend was tried."""
    rows = [("r2", base_r2, base_label)]
    if blend_tried:
        rows.append(("r2_blend", blend_r2, f"{base_label}+ridge"))
    return spark.createDataFrame(rows, "metric string, value double, model string")


def reported_r2(base_r2: float | None, blend_r2: float | None, blend_tried: bool) -> float | None:
    """The base R-squared, replaced by the blend's only when that is strictly higher."""
    if blend_tried and blend_r2 is not None and (base_r2 is None or blend_r2 > base_r2):
        return blend_r2
    return base_r2


def run_summary(spark: SparkSession, r2_overall: float | None, label: str, counts: DataFrame) -> DataFrame:
    """One row: reported R-squared, base model label and split row counts."""
    return counts.select(
        F.lit(r2_overall).cast("double").alias("r2_overall"),
        F.lit(label).alias("model"),
        "train_rows", "valid_rows", "total_rows",
    )
