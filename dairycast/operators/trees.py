"""Tree-ensemble presets trained with Spark MLlib.

Three presets, in order of preference as the base model:

* ``gbt_leaves`` - boosted trees limited by leaves (63 leaves ~ depth 6),
  1200 trees, learning rate 0.05, 80% of features, no row sampling.
* ``gbt_depth`` - boosted trees limited by depth 8 on binned splits,
  1200 trees, learning rate 0.05, 80% of rows and of features.
* ``forest`` - random forest of 600 trees grown without a depth limit
  (MLlib caps depth at 30), every feature considered, trees averaged.

MLlib grows trees level by level and has no L2 leaf penalty; see the
README for how the presets map.  Training is distributed: each tree level
is one aggregation over the partitioned rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dairycast.config import FEATURE_COLUMNS
from dairycast.functions.calendar import month_offset
from dairycast.operators.ridge import EmptyTrainingSetError
from dairycast.operators.scoring import ModelScorer


@dataclass(frozen=True)
class TreePreset:
    """Size and sampling of one tree ensemble."""

    name: str
    kind: str
    trees: int
    max_depth: int
    learning_rate: float = 0.05
    row_fraction: float = 1.0
    feature_fraction: str = "0.8"
    max_bins: int = 255
    min_rows_per_leaf: int = 1


PRESETS = {
    "gbt_leaves": TreePreset("gbt_leaves", "gbt", trees=1200, max_depth=6, row_fraction=1.0, feature_fraction="0.8"),
    "gbt_depth": TreePreset("gbt_depth", "gbt", trees=1200, max_depth=8, row_fraction=0.8, feature_fraction="0.8"),
    "forest": TreePreset("forest", "forest", trees=600, max_depth=30, row_fraction=1.0, feature_fraction="all"),
}


def preset(name: str, **overrides) -> TreePreset:
    """A named preset, optionally with some fields replaced (e.g. fewer trees for a quick run)."""
    return replace(PRESETS[name], **overrides) if overrides else PRESETS[name]


def estimator(p: TreePreset, seed: int = 42, label: str = "y"):
    common = dict(featuresCol="_features", labelCol=label, predictionCol="prediction", seed=seed,
                  maxDepth=p.max_depth, maxBins=p.max_bins, minInstancesPerNode=p.min_rows_per_leaf,
                  featureSubsetStrategy=p.feature_fraction, subsamplingRate=p.row_fraction,
                  checkpointInterval=10)
    if p.kind == "gbt":
        # Shallow boosted trees gain nothing from caching node ids per row.
        return GBTRegressor(maxIter=p.trees, stepSize=p.learning_rate, lossType="squared",
                            cacheNodeIds=False, **common)
    return RandomForestRegressor(numTrees=p.trees, bootstrap=True, cacheNodeIds=True, **common)


def fit_trees(train: DataFrame, p: TreePreset, features: Sequence[str] = FEATURE_COLUMNS,
              label: str = "y", seed: int = 42) -> ModelScorer:
    """Fit one preset on the training rows and return it as a scorer."""
    # Rows are sampled by their place in a partition: a layout that follows from
    # the rows alone gives the same trees however the input was split.
    rows = train.select(*features, label).repartition(*features).sortWithinPartitions(*features, label)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows)
    if assembled.isEmpty():
        raise EmptyTrainingSetError("the training side is empty; nothing to fit")
    model = estimator(p, seed, label).fit(assembled)
    return ModelScorer(model=model, features=tuple(features), label=p.name)


def fit_early_stopping(train: DataFrame, held_out_months: int = 5, trees: int = 1200, depth: int = 5, features: Sequence[str] = FEATURE_COLUMNS,
                       label: str = "y", seed: int = 42) -> ModelScorer:
    """Boosted trees whose number the last months of the training rows choose.

    Training stops at the first tree that no longer lowers the error on the
    held-out months, which never train a tree.  Where they are all there is,
    nothing can choose, and one tree is fitted on them.
    """
    latest = train.agg(F.max("ds")).first()[0]
    if latest is None:
        raise EmptyTrainingSetError("the training side is empty; nothing to fit")
    held_out = F.col("ds") > month_offset(F.lit(latest), -held_out_months)
    rows = train.select(*features, label, held_out.alias("_held_out")).repartition(*features).sortWithinPartitions(*features, label)
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows).persist()
    chosen = not assembled.where("not _held_out").isEmpty()
    model = GBTRegressor(
        featuresCol="_features", labelCol=label, maxIter=trees if chosen else 1, stepSize=0.05, maxDepth=depth, maxBins=255, seed=seed,
        minInstancesPerNode=5, checkpointInterval=10, cacheNodeIds=False, validationTol=0.0)
    fitted = model.setValidationIndicatorCol("_held_out").fit(assembled) if chosen else model.fit(assembled)
    assembled.unpersist()
    return ModelScorer(model=fitted, features=tuple(features), label="gbt_early_stopping")


def save_trees(scorer: ModelScorer, path: str) -> None:
    """Save a fitted ensemble with MLlib's own format, replacing an earlier save."""
    scorer.model.write().overwrite().save(path)


def load_trees(path: str, p: TreePreset, features: Sequence[str] = FEATURE_COLUMNS) -> ModelScorer:
    """Load an ensemble saved by :func:`save_trees` for preset ``p``."""
    cls = GBTRegressionModel if p.kind == "gbt" else RandomForestRegressionModel
    return ModelScorer(model=cls.load(path), features=tuple(features), label=p.name)
