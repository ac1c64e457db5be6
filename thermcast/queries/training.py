"""Queries for model training, hyperparameter tuning and backtesting."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermcast.models import evaluation, pooled, ridge, tuning
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.boosting import BoostedTrees, BoostingParams
from thermcast.models.forest import RandomForest
from thermcast.models.lstm import SequenceModel
from thermcast.models.registry import (
    DEFAULT_MODELS,
    SHARED_MODELS,
    ZONE_MODELS,
    Registry,
)
from thermcast.operators import trials as recorded
from thermcast.operators.daily import get_complete_days
from thermcast.operators.horizon import build_past_horizon_features
from thermcast.operators.splits import held_out_rows, holdout_cutoffs
from thermcast.plans import screening
from thermcast.plans.forecast_inputs import stored_features
from thermcast.plans.model_store import save_models, saved_models
from thermcast.plans.retraining import MAX_AGE_DAYS, retrain_due
from thermcast.plans.training import train
from thermcast.queries.common import RUN_AT, load_history, outbox, read_tables
from thermcast.session import run_concurrently, materialize
from thermcast.settings import MODEL_INPUTS, SEARCH_TRIALS, TARGET, ZONE
from thermcast.sources.schemas import GAS_READINGS, MODEL_FILES, TUNING_TRIALS, WEATHER
from thermcast.sources.tables import read_table
from thermcast.sources.warehouse import Warehouse

_TREE_MODELS = ZONE_MODELS.only(["gbm", "rf"])


def _fit_model(spark: SparkSession, data_dir: str, model: DemandModel) -> DataFrame:
    history = load_history(spark, data_dir)
    return model.fit(history, holdout_cutoffs(history))


def _predict_holdout(
    spark: SparkSession, data_dir: str, model: DemandModel
) -> DataFrame:
    """Fit and save one model per zone, then predict the holdout set with the saved models."""
    history = load_history(spark, data_dir)
    models = Registry(model)
    warehouse = Warehouse.copy_of(spark, data_dir, unseeded=[MODEL_FILES])
    # Importances are not saved, and computing them runs every training row through every tree.
    fitted = evaluation.fit_models(history, models).drop("importances")
    save_models(warehouse, materialize(fitted), RUN_AT, models)
    scoring_df = history if model.context_rows else held_out_rows(history)
    scored = evaluation.score_saved_models(saved_models(warehouse), scoring_df, models)
    return held_out_rows(scored).select(ZONE, "gas_date", TARGET, PREDICTION_COL)


def ridge_alpha_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each candidate ridge alpha per zone and flag the selected one."""
    model = ridge.RidgeModel()
    return model.alpha_scores(_fit_model(spark, data_dir, model))


def ridge_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of each zone's ridge model."""
    return ridge.extract_coefficients(_fit_model(spark, data_dir, ridge.RidgeModel()))


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's holdout set with gradient-boosted trees shared by all zones."""
    return _predict_holdout(spark, data_dir, BoostedTrees())


def boosting_curve(
    spark: SparkSession, data_dir: str, model: BoostingParams = BoostedTrees()
) -> DataFrame:
    """Return each zone's validation error per boosting round and its early stopping point."""
    return model.curves(_fit_model(spark, data_dir, model))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's holdout set with a saved random forest shared by all zones."""
    return _predict_holdout(spark, data_dir, RandomForest())


def sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's holdout set with a per-zone LSTM using a 14-day lookback window."""
    return _predict_holdout(spark, data_dir, SequenceModel())


def pooled_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's holdout set with one ridge model shared by all zones."""
    return pooled.pooled_ridge(load_history(spark, data_dir))


def pooled_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each zone's holdout set natively in MLlib; a template for any MLlib regressor."""
    forest = RandomForest().estimator(len(MODEL_INPUTS))
    return pooled.pooled_estimator(load_history(spark, data_dir), forest)


def walk_forward_cv(
    spark: SparkSession, data_dir: str, models: Registry = DEFAULT_MODELS
) -> DataFrame:
    """Return each model's error on five walk-forward folds of each zone's history."""
    return evaluation.walk_forward_cv(load_history(spark, data_dir), models)


def feature_importance(
    spark: SparkSession, data_dir: str, models: Registry = SHARED_MODELS
) -> DataFrame:
    """Return feature importances per zone and model, with the top four flagged."""
    return evaluation.feature_importance(
        evaluation.fit_models(load_history(spark, data_dir), models)
    )


def screen_demand(
    spark: SparkSession, data_dir: str, max_score: float = screening.MAX_SCORE
) -> DataFrame:
    """Return demand outliers not explained by weather or calendar, with replacement estimates."""
    return screening.screen_demand(Warehouse.copy_of(spark, data_dir), max_score)


def retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backtest errors for each zone's ridge model, refitted at the start of every month."""
    return evaluation.retrain_backtest(load_history(spark, data_dir))


def horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seven-day ridge forecasts using only the data available on each run date."""
    readings, weather = read_tables(spark, data_dir, GAS_READINGS, WEATHER)
    history, horizons = run_concurrently(
        spark,
        [
            lambda: load_history(spark, data_dir),
            lambda: materialize(build_past_horizon_features(readings, weather)),
        ],
    )
    return evaluation.horizon_backtest(
        history, horizons, get_complete_days(readings, TARGET)
    )


def _tune_tree_models(
    spark: SparkSession, data_dir: str, search: tuning.SearchStrategy
) -> DataFrame:
    history = load_history(spark, data_dir)
    return _TREE_MODELS.stack_together(spark, lambda model: search(model, history))


def random_search(
    spark: SparkSession, data_dir: str, trials: int = SEARCH_TRIALS
) -> DataFrame:
    """Return all trials of a randomized grid search over both tree models, per zone."""
    results = _tune_tree_models(
        spark, data_dir, partial(tuning.random_search, trials=trials)
    )
    return results.select(ZONE, "model", "trial", "params", "cv_rmse_mcm", "is_best")


def adaptive_search(
    spark: SparkSession, data_dir: str, trials: int = SEARCH_TRIALS
) -> DataFrame:
    """Return all trials of an adaptive hyperparameter search that prunes poor trials early."""
    results = _tune_tree_models(
        spark, data_dir, partial(tuning.adaptive_search, trials=trials)
    )
    return results.select(
        ZONE, "model", "trial", "params", "fold_rmses", "state", "is_best"
    )


def prune_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which recorded trials the median stopping rule would have pruned."""
    return recorded.prune_trials(read_table(spark, data_dir, TUNING_TRIALS))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best hyperparameters of each recorded search."""
    return recorded.best_trials(read_table(spark, data_dir, TUNING_TRIALS))


def train_models(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    models: Registry = DEFAULT_MODELS,
    search: tuning.SearchStrategy | None = None,
) -> DataFrame:
    """Run the full training job and return the evaluations it recorded."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    features = stored_features(warehouse)
    metrics_outbox = outbox(warehouse, "evaluations")
    run = train(
        warehouse, features, run_at, models, search=search, outbox=metrics_outbox
    )
    return run.evaluations


def train_linear(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the training job for the ridge model only."""
    return train_models(spark, data_dir, run_at, DEFAULT_MODELS.only(["linear"]))


def train_models_tuned(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the training job, tuning each zone's tree models first."""
    return train_models(spark, data_dir, run_at, ZONE_MODELS, tuning.random_search)


def retrain_due_models(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = RUN_AT,
    max_age_days: int = MAX_AGE_DAYS,
    models: Registry = DEFAULT_MODELS,
) -> DataFrame:
    """Retrain only missing or stale models and report the outcome for each."""
    return retrain_due(Warehouse.copy_of(spark, data_dir), run_at, max_age_days, models)
