"""Forests in MLlib pipelines, and the presets of all tree models.

Each forest preset maps the study's settings onto the parameters of
``gridpanel.models.forests``, which are named as MLlib's: number of
trees (``numTrees``), depth, feature share (``featureSubsetStrategy``) and
minimum leaf size (``minInstancesPerNode``).  "No depth limit" becomes a depth of
30.  Boosted presets are rules of ``gridpanel.models.boosting``.

Every forest is a ``Pipeline`` of a ``VectorAssembler`` and one regressor, so
fitted models save and load as ``PipelineModel`` directories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler

from gridpanel.models.boosting import BoostRules
from gridpanel.models.forests import ForestRegressor

MAX_DEPTH = 30

FOREST_PRESETS = {
    "forest_main": dict(numTrees=300, maxDepth=20, featureSubsetStrategy="sqrt", minInstancesPerNode=2),
    "forest_validation": dict(numTrees=200, maxDepth=20, featureSubsetStrategy="sqrt", minInstancesPerNode=2),
    "forest_horizon": dict(numTrees=100, maxDepth=MAX_DEPTH, featureSubsetStrategy="all"),
    "forest_calibration": dict(numTrees=300, maxDepth=MAX_DEPTH, featureSubsetStrategy="all"),
    "forest_stack_base": dict(numTrees=200, maxDepth=15, featureSubsetStrategy="all"),
}

BOOSTED_PRESETS = {
    "gbt_classic": BoostRules(rounds=300, depth=6, row_sample=0.8, least_rows=10),
    "gbt_xgb": BoostRules(rounds=500, depth=8, row_sample=0.8, feature_share=0.8),
    "gbt_cat": BoostRules(rounds=500, depth=8, row_sample=0.8),
}


def forest(preset: str, features: list[str], label: str = "label", seed: int = 42,
           prediction: str = "prediction", **overrides) -> Pipeline:
    params = {**FOREST_PRESETS[preset], **overrides}
    reg = ForestRegressor(featuresCol="features", labelCol=label, predictionCol=prediction, seed=seed, **params)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), reg])
