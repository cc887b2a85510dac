"""Scorers: anything that adds a ``prediction`` column to rows carrying the feature columns.

A :class:`LinearScorer` is a column expression, so scoring stays inside
whole-stage code and can also run inside a higher-order function (the
one-pass recursive forecast).  A :class:`ModelScorer` wraps a fitted MLlib
model behind ``VectorAssembler`` + ``transform``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS


@dataclass(frozen=True)
class LinearScorer:
    """``prediction = intercept + sum(weight_i * feature_i)``."""

    intercept: float
    weights: tuple[float, ...]
    features: tuple[str, ...] = FEATURE_COLUMNS
    label: str = "ridge"

    def expression(self, values: Mapping[str, Column] | None = None) -> Column:
        """The prediction as a column over ``values`` (default: columns of the same names)."""
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.weights):
            v = values[name] if values is not None else F.col(name)
            expr = expr + F.lit(float(w)) * v.cast("double")
        return expr

    def score(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.expression())

    def coefficients(self) -> list[tuple[int, str, float]]:
        rows = [(0, "intercept", float(self.intercept))]
        rows += [(i + 1, n, float(w)) for i, (n, w) in enumerate(zip(self.features, self.weights))]
        return rows


@dataclass(frozen=True)
class ModelScorer:
    """A fitted MLlib regression model applied to the ordered feature columns."""

    model: object
    features: Sequence[str] = FEATURE_COLUMNS
    label: str = "model"

    def score(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="_features", handleInvalid="error")
        cols = df.columns
        model = self.model.copy({self.model.featuresCol: "_features", self.model.predictionCol: "_prediction"})
        scored = model.transform(assembler.transform(df))
        return scored.select(*[c for c in cols if c != out], F.col("_prediction").alias(out))


@dataclass(frozen=True)
class BlendScorer:
    """Weighted blend ``weight * first + (1 - weight) * second`` of two scorers."""

    first: object
    second: object
    weight: float = 0.7

    @property
    def label(self) -> str:
        return f"{self.first.label}+{self.second.label}"

    def score(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        a = self.first.score(df, "_p_first")
        b = self.second.score(a, "_p_second")
        blended = F.lit(self.weight) * F.col("_p_first") + F.lit(1.0 - self.weight) * F.col("_p_second")
        return b.withColumn(out, blended).drop("_p_first", "_p_second")
