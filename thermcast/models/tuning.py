"""Per-zone hyperparameter search, scored with walk-forward cross-validation on the training rows.

Both searches return one row per zone and ``trial`` with its ``params`` and ``is_best``.
"""

from __future__ import annotations

import json
import math
import random
from collections.abc import Callable, Mapping, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from thermcast.functions.measures import rmse
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.operators import trials as pruning
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    expanding_cutoffs,
    training_rows,
)
from thermcast.session import materialize
from thermcast.settings import NUM_FOLDS, SEARCH_TRIALS, SEED, ZONE
from thermcast.sources.schemas import TUNING_TRIALS, TableSpec
from thermcast.sources.tables import empty_table

SearchStrategy = Callable[[DemandModel, DataFrame, FeatureSet], DataFrame]

# Adaptive search samples around each zone's top trials. The radius is a fraction of each range.
_NUM_PARENTS = 3
_INITIAL_SEARCH_RADIUS = 0.4

_TRIAL_KEY = [ZONE, "trial"]

# A trial's ``point`` holds its hyperparameters, normalized to [0, 1] within their ranges.
_TRIALS_TABLE = TableSpec.flat(
    "tried", "zone_id bigint, trial int, point array<double>, params string"
)
_SCORES_TABLE = TableSpec.flat(
    "scores", "zone_id bigint, trial int, fold int, rmse_mcm double"
)


class ParamRange(NamedTuple):
    """A hyperparameter range: integer if both bounds are, otherwise linear or ``log``-scaled."""

    low: float
    high: float
    log: bool = False

    def at(self, position: Column) -> Column:
        """Map a normalized position in [0, 1] to a value in the range."""
        if isinstance(self.low, int) and isinstance(self.high, int):
            value = floor(position * (self.high - self.low + 1)) + self.low
        elif self.log:
            value = F.pow(self.high / self.low, position) * self.low
        else:
            value = position * (self.high - self.low) + self.low
        return least(value, lit(self.high))


def sample_grid(
    grid: Mapping[str, Sequence], trials: int, seed: int = SEED
) -> list[dict]:
    """Sample up to ``trials`` parameter combinations from a grid, without replacement."""
    shape = [len(values) for values in grid.values()]
    size = math.prod(shape)
    return [
        {
            name: values[i]
            for (name, values), i in zip(grid.items(), np.unravel_index(index, shape))
        }
        for index in random.Random(seed).sample(range(size), min(trials, size))
    ]


def _is_lowest(score_col: str) -> Column:
    score_window = Window.partitionBy(ZONE).orderBy(asc_nulls_last(score_col), "trial")
    return row_number().over(score_window) == 1


def _score_folds(
    model: DemandModel, train_df: DataFrame, cutoffs: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    by_fold = model.backtest(train_df, cutoffs, feature_set).groupBy(
        *_TRIAL_KEY, "params", "fold"
    )
    return by_fold.agg(
        rmse(col(feature_set.target), col(PREDICTION_COL)).alias("rmse_mcm")
    )


def random_search(
    model: DemandModel,
    history: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    trials: int = SEARCH_TRIALS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate random samples of the grid in parallel. ``cv_rmse_mcm`` is the mean fold RMSE."""
    if not model.grid:
        raise ValueError(f"{model.name} has no grid to draw from")
    train_df = training_rows(history)
    candidates = lit(
        [json.dumps(params) for params in sample_grid(model.grid, trials, seed)]
    )
    cutoffs = (
        expanding_cutoffs(train_df)
        .select("*", posexplode(candidates).alias("trial", "params"))
        .withColumn("trial", col("trial") + 1)
    )
    # Sum in sorted order so that floating-point rounding cannot break ties between equal trials.
    mean_over_folds = (
        "aggregate(sort_array(collect_list(rmse)), 0d, (a, b) -> a + b) / count(*)"
    )
    return (
        _score_folds(model, train_df, cutoffs, feature_set)
        .withColumnRenamed("rmse_mcm", "rmse")
        .repartition(ZONE)
        .groupBy(ZONE, "trial", "params")
        .agg(expr(mean_over_folds).alias("cv_rmse_mcm"))
        .withColumn("is_best", _is_lowest("cv_rmse_mcm"))
    )


def adaptive_search(
    model: DemandModel,
    history: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    trials: int = SEARCH_TRIALS,
    seed: int = SEED,
    wave_size: int = 10,
) -> DataFrame:
    """Search the model's parameter ranges in waves of trials, with median pruning.

    The first wave is sampled uniformly. Later waves are sampled around the zone's best trials,
    with a shrinking radius. Each trial reports its ``state`` and the ``fold_rmses`` it completed.

    Each wave runs two training jobs: the early folds, then the late folds of unpruned trials.
    Pruning is recomputed over all scores after each job. Pruned trials that pass an updated median
    resume in the next job, until every trial has the state it would get if run sequentially.
    """
    if not model.ranges:
        raise ValueError(f"{model.name} has no ranges to search")
    spark = history.sparkSession
    train_df = training_rows(history)
    cutoffs = materialize(expanding_cutoffs(train_df))
    trials_df = empty_table(spark, _TRIALS_TABLE)
    scores = empty_table(spark, _SCORES_TABLE)
    zones = cutoffs.select(ZONE).distinct()
    states = _apply_median_pruning(scores)
    for wave, start in enumerate(range(1, trials + 1, wave_size)):
        trial_ids = range(start, min(start + wave_size, trials + 1))
        proposals = _propose_trials(
            model.ranges,
            trial_ids,
            _INITIAL_SEARCH_RADIUS / wave if wave else None,
            seed,
        )
        completed = trials_df.join(
            states.filter(col("state") == pruning.COMPLETE), _TRIAL_KEY
        )
        ranked = sort_array(collect_list(struct("running_rmse", "trial", "point")))
        parents = completed.groupBy(ZONE).agg(
            F.slice(ranked, 1, _NUM_PARENTS).alias("_parents")
        )
        new_trials = (parents if wave else zones).select(ZONE, inline(proposals))
        trials_df = materialize(trials_df.union(new_trials))
        for _ in count() if trials in trial_ids else range(2):
            if (
                pending := materialize(_get_pending_folds(trials_df, states, scores))
            ).isEmpty():
                break
            new_scores = _score_folds(
                model, train_df, pending.join(cutoffs, [ZONE, "fold"]), feature_set
            )
            attempts = pending.join(new_scores, pending.columns, "left").select(
                scores.columns
            )
            scores = materialize(scores.union(attempts).hint("rebalance"))
            states = _apply_median_pruning(scores)

    ordered_rmses = sort_array(collect_list(struct("fold", "rmse_mcm")))["rmse_mcm"]
    return (
        trials_df.join(states, _TRIAL_KEY)
        .join(
            scores.groupBy(*_TRIAL_KEY).agg(ordered_rmses.alias("fold_rmses")),
            _TRIAL_KEY,
        )
        .withColumn("fold_rmses", F.slice("fold_rmses", 1, col("folds_run")))
        .withColumn(
            "score", when(col("state") == pruning.COMPLETE, col("running_rmse"))
        )
        .select(
            *_TRIAL_KEY,
            "params",
            "fold_rmses",
            "state",
            _is_lowest("score").alias("is_best"),
        )
    )


def _propose_trials(
    ranges: Mapping[str, ParamRange], trial_ids: range, radius: float | None, seed: int
) -> Column:
    """Build an array of new trials. Sampling is hash-based, so task retries are deterministic."""
    parents = col("_parents")

    def hash_uniform(*keys: Column) -> Column:
        return pmod(xxhash64(lit(seed), *keys), lit(2**30)) / 2**30

    def sample_position(trial: Column, dim: Column) -> Column:
        if radius is None:
            return hash_uniform(trial, dim)
        parent = get(parents, trial % F.size(parents))["point"]
        perturbed = get(parent, dim) + radius * (
            hash_uniform(trial, dim) - hash_uniform(-trial, dim)
        )
        # Reflect out-of-bounds positions back into [0, 1].
        return 1 - F.abs(1 - F.abs(perturbed))

    def with_point(trial: Column) -> Column:
        point = transform(
            lit(list(range(len(ranges)))), lambda dim: sample_position(trial, dim)
        )
        return struct(trial.alias("trial"), point.alias("point"))

    def with_params(proposal: Column) -> Column:
        point = proposal["point"]
        values = [
            bounds.at(point[i]).alias(name)
            for i, (name, bounds) in enumerate(ranges.items())
        ]
        return proposal.withField("params", to_json(struct(*values)))

    return transform(transform(lit(list(trial_ids)), with_point), with_params)


def _apply_median_pruning(scores: DataFrame) -> DataFrame:
    """Apply median pruning per zone. Trials with missing fold scores are marked as failed."""
    states = pruning.prune_trials(
        TUNING_TRIALS.conform(scores.withColumn("study_id", col(ZONE)))
    )
    return materialize(states.withColumnRenamed("study_id", ZONE))


def _get_pending_folds(
    trials_df: DataFrame, states: DataFrame, scores: DataFrame
) -> DataFrame:
    """Return the folds to evaluate next for unfinished trials.

    Early folds run first. Late folds are the most expensive, so only unpruned trials run them.
    """
    awaits_pruning = isnull("state") & (col("trial") > pruning.UNPRUNED_TRIALS)
    last_fold = when(awaits_pruning, pruning.FIRST_PRUNING_FOLD).otherwise(NUM_FOLDS)
    return (
        trials_df.join(states, _TRIAL_KEY, "left")
        .filter(isnull("state") | (col("state") == pruning.FAILED))
        .select(
            *_TRIAL_KEY, "params", explode(sequence(lit(1), last_fold)).alias("fold")
        )
        .join(scores, [*_TRIAL_KEY, "fold"], "left_anti")
    )
