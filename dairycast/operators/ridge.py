"""Ridge regression from a distributed Gram-matrix aggregate.

``min sum((y - b - w.x)^2) + alpha * |w|^2`` with an unpenalised intercept
has the closed form ``w = (Xc'Xc + alpha I)^-1 Xc'yc`` on centred data and
``b = mean(y) - w.mean(x)``.  Two aggregation passes over the training rows
compute the means and then the centred cross-product sums; each is a
partial (map-side) aggregate whose size is fixed by the feature count, so
the fit scales with the data and only a 12 x 12 system reaches the driver.
MLlib's ``LinearRegression`` optimises a label-scaled variant of this
objective, so the normal equations are solved directly instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS
from dairycast.operators.scoring import LinearScorer


class EmptyTrainingSetError(ValueError):
    """The training side of a split has no rows, so no model can be fitted."""


def fit_ridge(
    train: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    label: str = "y",
    alpha: float = 1.0,
    name: str = "ridge",
) -> LinearScorer:
    """Fit ridge regression on the given rows; an empty input raises."""
    cols = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    first = train.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), *[F.avg(c) for c in cols]).first()
    n = int(first[0])
    if n == 0:
        raise EmptyTrainingSetError("the training side is empty; nothing to fit")
    d = len(features)
    my = float(first[1])
    mx = [float(v) for v in first[2:]]
    cx = [c - F.lit(m) for c, m in zip(cols, mx)]
    cy = y - F.lit(my)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(cx[i] * cx[j]) for i, j in pairs] + [F.sum(cx[i] * cy) for i in range(d)]
    second = train.agg(*sums).first()
    gram = np.zeros((d, d))
    for k, (i, j) in enumerate(pairs):
        gram[i, j] = gram[j, i] = float(second[k])
    xty = np.array([float(v) for v in second[len(pairs):]])
    w = np.linalg.solve(gram + alpha * np.eye(d), xty)
    b = my - float(np.dot(w, mx))
    return LinearScorer(intercept=b, weights=tuple(float(v) for v in w), features=tuple(features), label=name)


def coefficients_frame(spark, scorer: LinearScorer) -> DataFrame:
    """The fitted terms as rows: position 0 is the intercept, then the features in order."""
    return spark.createDataFrame(scorer.coefficients(), "position int, term string, coefficient double")
