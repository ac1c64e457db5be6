"""Fit, score and evaluate every model in a registry."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    every,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    row_number,
    stddev_pop,
    when,
)

from thermcast.functions.measures import (
    Evaluator,
    mae,
    alias_columns,
    regression_metrics,
    rmse,
    round_stable,
)
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.models.ridge import RidgeModel, linear_prediction
from thermcast.models.versions import get_current_models
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    as_of_cutoffs,
    expanding_cutoffs,
    holdout_cutoffs,
    monthly_cutoffs,
    validation_rows_for_cutoffs,
)
from thermcast.settings import ZONE

ZONE_MODEL_KEY = [ZONE, "model"]

# Maps a model name to the zones to fit it for, with a ``params`` column if the model was tuned.
TunedParams = Mapping[str, DataFrame]


def _with_tuned_params(
    df: DataFrame, model: DemandModel, tuned: TunedParams | None
) -> DataFrame:
    return df.join(tuned[model.name], ZONE) if tuned and model.name in tuned else df


def fit_models(
    history: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    tuned: TunedParams | None = None,
) -> DataFrame:
    """Fit each model on the training split, returning one row per zone and ``model``."""
    cutoffs = holdout_cutoffs(history)
    return models.stack_together(
        history.sparkSession,
        lambda model: model.fit(
            history, _with_tuned_params(cutoffs, model, tuned), feature_set
        ),
    )


def score_fitted_models(
    fitted: DataFrame,
    df: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Score each row of ``df`` with every model that ``fit_models`` fitted for its zone."""

    def score_model(model: DemandModel) -> DataFrame:
        return model.predict(fitted.filter(col("model") == model.name), df, feature_set)

    return models.stack(score_model)


def score_saved_models(
    model_files: DataFrame,
    df: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Score each row of ``df`` with its zone's current saved models, labelled by ``model_name``."""
    return models.stack(
        lambda model: model.predict(
            get_current_models(model_files, model.name), df, feature_set
        ),
        "model_name",
    )


def holdout_metrics(
    predictions: DataFrame, target: str, evaluator: Evaluator = regression_metrics
) -> DataFrame:
    """Compute the evaluator's test metrics and the training RMSE for each zone and model."""
    eval_cols = col(target), col(PREDICTION_COL)
    metrics = evaluator(*eval_cols)
    train_rmse = F.max(expr("if(split = 'train', _rmse, null)"))
    return (
        predictions.groupBy(*ZONE_MODEL_KEY, "split")
        .agg(*alias_columns(metrics), round_stable(rmse(*eval_cols), 2).alias("_rmse"))
        .withColumn(
            "train_rmse_mcm", train_rmse.over(Window.partitionBy(*ZONE_MODEL_KEY))
        )
        .filter("split = 'test'")
        .select(*ZONE_MODEL_KEY, *metrics, "train_rmse_mcm")
    )


def walk_forward_cv(
    history: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    tuned: TunedParams | None = None,
) -> DataFrame:
    """Compute each model's RMSE per walk-forward fold, with the mean and standard deviation.

    Models are refitted for every fold, and the folds cover the full history, including test rows.
    If a model cannot fit or fully score a fold, that fold's RMSE and both summaries are null.
    """
    cutoffs = expanding_cutoffs(history)
    fold_key = [ZONE, "fold", "train_rows", "valid_rows"]
    fold_ranges = (
        validation_rows_for_cutoffs(history, cutoffs)
        .groupBy(*fold_key)
        .agg(F.min("gas_date").alias("valid_from"), F.max("gas_date").alias("valid_to"))
    )

    def compute_fold_errors(model: DemandModel) -> DataFrame:
        predictions = model.backtest(
            history, _with_tuned_params(cutoffs, model, tuned), feature_set
        )
        is_fully_scored = count(PREDICTION_COL) == col("valid_rows")
        fold_rmse = when(
            is_fully_scored, rmse(col(feature_set.target), col(PREDICTION_COL))
        )
        errors = predictions.groupBy(*fold_key).agg(fold_rmse.alias("rmse_mcm"))
        return _with_tuned_params(fold_ranges, model, tuned).join(
            errors, fold_key, "left"
        )

    model_window = (
        Window.partitionBy(*ZONE_MODEL_KEY)
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    all_folds_scored = every(isnotnull("rmse_mcm")).over(model_window)
    summaries = {"cv_rmse_mcm": avg("rmse_mcm"), "cv_rmse_std": stddev_pop("rmse_mcm")}
    return models.stack_together(history.sparkSession, compute_fold_errors).select(
        *ZONE_MODEL_KEY,
        *fold_ranges.drop(ZONE).columns,
        "rmse_mcm",
        *[
            when(all_folds_scored, round_stable(summary.over(model_window), 4)).alias(
                name
            )
            for name, summary in summaries.items()
        ],
    )


def feature_importance(
    fitted: DataFrame, feature_set: FeatureSet = DEFAULT_FEATURES, top_n: int = 4
) -> DataFrame:
    """Rank each fitted model's features by absolute importance, using zeros if it reports none."""
    importances = lit([0.0] * len(feature_set.inputs))
    if "importances" in fitted.columns:
        importances = coalesce("importances", importances)
    rank_window = Window.partitionBy(*ZONE_MODEL_KEY).orderBy(
        F.abs("importance").desc(), "_position"
    )
    return (
        fitted.dropna(subset=ZONE)
        .select(
            *ZONE_MODEL_KEY, posexplode(importances).alias("_position", "importance")
        )
        .select(
            *ZONE_MODEL_KEY,
            get(lit(list(feature_set.inputs)), col("_position")).alias("feature"),
            "importance",
            row_number().over(rank_window).alias("place"),
        )
        .withColumn("is_top", col("place") <= top_n)
    )


def retrain_backtest(
    history: DataFrame,
    model: RidgeModel = RidgeModel(),
    feature_set: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Backtest monthly retraining of the ridge model, returning RMSE and MAE per zone and month."""
    fitted = model.fit(history, monthly_cutoffs(history), feature_set)
    eval_cols = col(feature_set.target), col(PREDICTION_COL)
    return (
        validation_rows_for_cutoffs(history, fitted)
        .withColumn(PREDICTION_COL, linear_prediction(feature_set.inputs))
        .groupBy(
            ZONE,
            "month_start",
            "train_rows",
            col("valid_rows").alias("test_rows"),
            "alpha",
        )
        .agg(rmse(*eval_cols).alias("rmse_mcm"), mae(*eval_cols).alias("mae_mcm"))
    )


def horizon_backtest(
    history: DataFrame,
    past_horizons: DataFrame,
    actuals: DataFrame,
    model: DemandModel = RidgeModel(),
) -> DataFrame:
    """Replay past forecasts using only the history and weather forecast available at the time.

    Unlike a holdout test, which uses observed weather, this includes the weather
    forecast's own error.
    """
    forecast_key = [ZONE, "as_of"]
    cutoffs = as_of_cutoffs(history, past_horizons)
    horizons_df = past_horizons.join(cutoffs.drop("valid_rows"), forecast_key)
    return (
        model.predict(model.fit(history, cutoffs), horizons_df, on=forecast_key)
        .join(actuals, [ZONE, "gas_date"], "left")
        .select(
            *forecast_key,
            "gas_date",
            "lead_days",
            "train_rows",
            PREDICTION_COL,
            DEFAULT_FEATURES.target,
        )
    )
