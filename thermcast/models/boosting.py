"""Gradient-boosted trees (Friedman 2001) with early stopping."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor

from thermcast.models.shared_trees import (
    MAX_BINS,
    TrainingPool,
    SharedTrees,
    extract_nodes,
    append_residual_trees,
)
from thermcast.models.trees import TreeModel
from thermcast.models.tuning import ParamRange
from thermcast.session import materialize
from thermcast.settings import SEED, ZONE

_BEST_ROUND_SQL = "cast(array_position(curve, array_min(curve)) as int)"

# Each task is launched twice per level of every tree, with overhead comparable to reading tens of
# thousands of rows. Beyond a few tasks, only add more once each has _ROWS_PER_TASK rows.
_FEW_TASKS = 6
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class BoostingParams(TreeModel):
    """Hyperparameters and early stopping rule for gradient boosting with squared error loss.

    Trees are fitted on the first ``fit_share`` of a zone's training rows, and the rest are used for
    validation. Training stops after ``patience`` rounds without improvement, and the trees up to
    the best round are kept.
    """

    name: str = "gbm"
    n_estimators: int = 1000
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    colsample_bytree: float = 0.8
    patience: int = 50
    fit_share: float = 0.85
    seed: int = SEED

    # Hyperparameter search spaces.
    grid = {
        "n_estimators": (200, 300, 500),
        "max_depth": (3, 4, 5, 6),
        "learning_rate": (0.01, 0.05, 0.1),
        "subsample": (0.7, 0.8, 0.9),
        "colsample_bytree": (0.7, 0.8, 1.0),
    }
    ranges = {
        "max_depth": ParamRange(3, 6),
        "learning_rate": ParamRange(0.005, 0.2, log=True),
        "subsample": ParamRange(0.6, 1.0),
        "colsample_bytree": ParamRange(0.6, 1.0),
    }

    def inputs_tried(self, num_features: int) -> int:
        return max(1, int(self.colsample_bytree * num_features))

    def combine(self, intercept, tree_outputs):
        return intercept + tree_outputs.sum(axis=1)

    def targets(self, actual, tree_outputs):
        return actual[:, None] - (tree_outputs.cumsum(axis=1) - tree_outputs)

    def last_round(self, errors: np.ndarray) -> int | None:
        """Return the stopping round for these validation errors, or None if training continues."""
        rounds = np.arange(1, len(errors) + 1)
        improved = errors < np.minimum.accumulate(np.append(np.inf, errors[:-1]))
        rounds_since_best = rounds - np.maximum.accumulate(rounds * improved)
        stop_rounds = rounds[
            (rounds_since_best >= self.patience) | (rounds >= self.n_estimators)
        ]
        return int(stop_rounds[0]) if len(stop_rounds) else None

    def curves(self, fitted_df: DataFrame) -> DataFrame:
        """Return each fitted model's validation RMSE per round, stopping round and best round."""
        fit_rows = floor(col("train_rows") * self.fit_share).cast("int")
        return fitted_df.filter("curve is not null").select(
            ZONE,
            fit_rows.alias("fit_rows"),
            (col("train_rows") - fit_rows).alias("valid_rows"),
            F.size("curve").alias("rounds"),
            expr(_BEST_ROUND_SQL).alias("best_round"),
            col("curve").alias("valid_rmses"),
        )


@dataclass(frozen=True)
class BoostedTrees(BoostingParams, SharedTrees):
    """A single MLlib model trained on all zones, with the best number of trees chosen per zone.

    MLlib has no patience parameter, so trees are trained in stages, each on the residuals of the
    earlier stages. Every zone is evaluated between stages. Zones that have stopped early are
    removed from the training data, and training ends when none remain.

    MLlib has some limitations: it has no L1 or L2 penalty, samples features per split rather than
    per tree, gives a stage's first tree full weight, and splits between ``max_bins`` quantiles.
    """

    max_bins: int = MAX_BINS

    def tasks_for(self, num_rows):
        return max(
            min(super().tasks_for(num_rows), _FEW_TASKS),
            math.ceil(num_rows / _ROWS_PER_TASK),
        )

    def estimator(self, num_features):
        return GBTRegressor(
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            # MLlib's gradient of the squared error is twice the residual.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.subsample,
            featureSubsetStrategy=str(self.inputs_tried(num_features)),
            maxBins=self.max_bins,
            seed=self.seed,
        )

    def stages(self) -> Iterator[range]:
        """Yield each stage's tree indices. Stages grow so long fits are evaluated less often."""
        start, size = 0, 2 * self.patience
        while start < self.n_estimators:
            yield range(start, min(start + size, self.n_estimators))
            start = start + size
            size = size + self.patience // 5

    def grow(self, pool: TrainingPool):
        spark = pool.rows.sparkSession
        num_features = len(pool.feature_set.inputs)
        nodes = None
        within_patience = F.size("curve") - expr(_BEST_ROUND_SQL) < self.patience
        for tree_range in self.stages():
            regressor = (
                self.estimator(num_features)
                .setMaxIter(len(tree_range))
                .setSeed(self.seed + tree_range.start)
            )
            stage_model = regressor.fit(pool.rows)
            stage_nodes = extract_nodes(spark, stage_model)
            nodes = (
                append_residual_trees(nodes, stage_nodes)
                if tree_range.start
                else stage_nodes
            )
            if tree_range.stop == self.n_estimators:
                break
            active_zones_df = materialize(
                pool.adapted(nodes).filter(within_patience).select(pool.zones.columns)
            )
            if active_zones_df.isEmpty():
                break
            residuals_df = stage_model.transform(pool.rows).withColumn(
                "label", expr("label - prediction")
            )
            pool = pool.narrowed(active_zones_df, residuals_df)
        return nodes

    def best_length(self, tree_outputs, target):
        errors = np.sqrt(
            np.mean((tree_outputs.cumsum(axis=1) - target[:, None]) ** 2, axis=0)
        )
        curve = errors[: self.last_round(errors)]
        return curve.argmin() + 1, curve
