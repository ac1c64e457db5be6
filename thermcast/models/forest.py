"""Random forests (Breiman 2001)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    explode,
    flatten,
    floor,
    lit,
    stddev_pop,
    transform,
)

from thermcast.models.shared_trees import (
    MAX_BINS,
    TrainingPool,
    SharedTrees,
    extract_nodes,
    with_trees,
)
from thermcast.models.trees import TreeModel
from thermcast.models.tuning import ParamRange
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet
from thermcast.session import run_concurrently
from thermcast.settings import SEED, ZONE

_MLLIB_MAX_DEPTH = 30

# Several fits run concurrently, so limit the memory each uses to aggregate split statistics.
_STATISTICS_MB = 32

_TREES_PER_SUBFOREST = 40
_TASKS_PER_CORE = 2

# A task sends statistics for every node regardless of size; this many rows amortize that cost.
_ROWS_PER_TASK = 200_000

# Resolutions of the grids used to cluster similar rows, in cells per unit of each feature.
_GRID_RESOLUTIONS = [1, 2, 4, 8, 16]


@dataclass(frozen=True)
class ForestParams(TreeModel):
    """Hyperparameters of a random forest, which averages trees trained on bootstrap samples.

    ``max_features`` is the fraction of features considered at each split, or ``"sqrt"``. A
    ``max_depth`` of None means no limit.
    """

    name: str = "rf"
    n_estimators: int = 300
    max_depth: int | None = 8
    min_samples_leaf: int = 5
    max_features: float | str = 0.7
    seed: int = SEED

    # Search spaces for hyperparameter tuning.
    grid = {
        "n_estimators": (200, 300, 500),
        "max_depth": (4, 6, 8, 10, None),
        "min_samples_leaf": (2, 5, 10, 20),
        "max_features": (0.5, 0.7, 1.0, "sqrt"),
    }
    ranges = {
        "n_estimators": ParamRange(100, 600),
        "max_depth": ParamRange(3, 15),
        "min_samples_leaf": ParamRange(2, 20),
        "max_features": ParamRange(0.3, 1.0),
    }

    def inputs_tried(self, num_features: int) -> int:
        subset_size = (
            math.sqrt(num_features)
            if self.max_features == "sqrt"
            else self.max_features * num_features
        )
        return max(1, int(subset_size))

    def combine(self, intercept, outputs):
        return outputs.mean(axis=1)

    def targets(self, actual, outputs):
        return np.broadcast_to(actual[:, None], outputs.shape)

    def spread(
        self,
        fitted: DataFrame,
        df: DataFrame,
        feature_set: FeatureSet = DEFAULT_FEATURES,
    ) -> DataFrame:
        """Summarize the per-tree predictions by zone and day, as a rough measure of uncertainty."""

        def predict_per_tree(saved_model, features, shared):
            return self.ensemble(saved_model, features, shared)[1].outputs

        return (
            self.outputs(fitted, df, feature_set, [ZONE], predict_per_tree)
            .select(ZONE, "gas_date", explode("outputs").alias("output"))
            .groupBy(ZONE, "gas_date")
            .agg(
                count("*").cast("int").alias("tree_count"),
                avg("output").alias("mean_mcm"),
                stddev_pop("output").alias("std_mcm"),
                F.min("output").alias("low_mcm"),
                F.max("output").alias("high_mcm"),
            )
        )


@dataclass(frozen=True)
class RandomForest(ForestParams, SharedTrees):
    """A single MLlib forest for all zones, with ``max_bins`` quantile bins and depth capped at 30.

    MLlib parallelizes only over rows. The trees are independent, so they are also split into
    subforests that train concurrently, each on all rows and with its own seed. Each subforest
    caches its own copy of the data, so concurrency is limited to what keeps the cores busy.
    """

    max_bins: int = MAX_BINS

    def tasks_for(self, row_count):
        return max(1, math.ceil(row_count / _ROWS_PER_TASK))

    def sorted_in_tasks(self, df, row_count):
        """Sort each partition, using Z-order when the data needs more than one task.

        Adjacent rows then reach the same nodes, whose split statistics stay in the CPU cache.
        """
        if row_count <= _ROWS_PER_TASK:
            return super().sorted_in_tasks(df, row_count)
        cells_df = df.withColumn("_cells", _grid_cells(vector_to_array("features")))
        return cells_df.sortWithinPartitions("_cells", ZONE, "row_no").drop("_cells")

    def groves(self, num_features: int) -> list[RandomForestRegressor]:
        """Return the subforest estimators. They depend on the hyperparameters, not the cluster."""
        return split_into_subforests(self.estimator(num_features))

    def grow(self, pool: TrainingPool):
        spark = pool.rows.sparkSession
        subforests = self.groves(len(pool.feature_set.inputs))

        def fit_subforest(subforest: RandomForestRegressor):
            return extract_nodes(spark, subforest.fit(pool.rows))

        num_partitions = pool.rows.rdd.getNumPartitions()
        max_concurrency = math.ceil(
            _TASKS_PER_CORE
            * spark.sparkContext.defaultParallelism
            / max(num_partitions, 1)
        )
        fit_fns = [partial(fit_subforest, subforest) for subforest in subforests]
        return reduce(with_trees, run_concurrently(spark, fit_fns, max_concurrency))

    def estimator(self, num_features):
        return RandomForestRegressor(
            numTrees=self.n_estimators,
            maxDepth=_MLLIB_MAX_DEPTH if self.max_depth is None else self.max_depth,
            minInstancesPerNode=self.min_samples_leaf,
            featureSubsetStrategy=str(self.inputs_tried(num_features)),
            maxBins=self.max_bins,
            maxMemoryInMB=_STATISTICS_MB,
            seed=self.seed,
        )


def _grid_cells(features: Column) -> Column:
    """Return the cell coordinates of ``features`` on each grid, from coarsest to finest."""

    def quantize(resolution: Column) -> Column:
        return transform(features, lambda value: floor(value * resolution))

    return flatten(transform(lit(_GRID_RESOLUTIONS), quantize))


def split_into_subforests(forest: RandomForestRegressor) -> list[RandomForestRegressor]:
    """Divide a forest's trees among subforests with the same hyperparameters and distinct seeds."""
    num_subforests = math.ceil(forest.getNumTrees() / _TREES_PER_SUBFOREST)
    return [
        forest.copy()
        .setNumTrees(len(tree_ids))
        .setSeed(forest.getSeed() + int(tree_ids[0]))
        for tree_ids in np.array_split(np.arange(forest.getNumTrees()), num_subforests)
    ]
