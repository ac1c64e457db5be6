"""Examples of plugging in custom models, Spark ML regressors, metrics and features."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, from_json, lit, median

from thermcast.functions.dates import as_utc
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.estimators import EstimatorModel
from thermcast.models.evaluation import score_saved_models
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.models.shared_trees import MAX_BINS
from thermcast.models.versions import model_inventory
from thermcast.operators.features import build_features, lag_by_days
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    chronological_split,
    held_out_rows,
    training_rows_for_cutoffs,
)
from thermcast.plans.forecast_inputs import stored_features
from thermcast.plans.forecasting import run_forecast
from thermcast.plans.model_store import saved_models
from thermcast.plans.training import train
from thermcast.queries.common import RUN_AT, outbox, load_scorable_horizon, read_tables
from thermcast.reports import accuracy
from thermcast.session import materialize
from thermcast.settings import MODEL_INPUTS, SEED, TARGET, ZONE
from thermcast.sources.schemas import (
    FORECASTS,
    GAS_READINGS,
    MODEL_FILES,
    OUTAGES,
    WEATHER,
)
from thermcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class SeasonalMeanModel(DemandModel):
    """Baseline that predicts mean demand by month and weekend flag, or else the overall mean.

    It uses only DataFrame operations and serialises the means as JSON in ``state``.
    """

    name: str = "seasonal_mean"

    _SEASON = "concat(month, '/', is_weekend)"

    def fit(self, history_df, cutoffs_df, feature_set=DEFAULT_FEATURES):
        state_expr = """cast(to_json(struct(
            sum(total) / sum(days) as overall,
            map_from_entries(sort_array(collect_list(struct(season, total / days)))) as seasons
        )) as binary)"""
        return (
            training_rows_for_cutoffs(history_df, cutoffs_df)
            .groupBy(*cutoffs_df.columns, expr(self._SEASON).alias("season"))
            .agg(F.sum(feature_set.target).alias("total"), count("*").alias("days"))
            .groupBy(*cutoffs_df.columns)
            .agg(expr(state_expr).alias("state"))
        )

    def predict(self, fitted_df, df, feature_set=DEFAULT_FEATURES, on=(ZONE,)):
        means = from_json(
            col("state").cast("string"), "overall double, seasons map<string,double>"
        )
        prediction = expr(
            f"coalesce(try_element_at(means.seasons, {self._SEASON}), means.overall)"
        )
        joined_df = df.join(fitted_df.select(*on, means.alias("means")), list(on))
        return joined_df.select(*df.columns, prediction.alias(PREDICTION_COL)).dropna(
            subset=[PREDICTION_COL]
        )


def robust_errors(actual: Column, predicted: Column) -> dict[str, Column]:
    """Custom evaluator that returns the bias, median absolute error and maximum absolute error."""
    error = predicted - actual
    return {
        "bias_mcm": avg(error),
        "median_abs_mcm": median(F.abs(error)),
        "max_abs_mcm": F.max(F.abs(error)),
    }


MARKET_FEATURES = FeatureSet(
    (
        "hdd",
        "avg_wind_ms",
        "is_weekend",
        "ngt_forecast_mcm",
        "umm_capacity_unavailable",
        "demand_lag7",
    )
)


def custom_model(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Train ``SeasonalMeanModel`` with the standard job and score the horizon with the saved model."""
    warehouse = Warehouse.copy_of(spark, data_dir, unseeded=[MODEL_FILES])
    models = DEFAULT_MODELS.register(SeasonalMeanModel()).only([SeasonalMeanModel.name])
    training_run = train(warehouse, stored_features(warehouse), run_at, models)
    horizon_df = load_scorable_horizon(spark, data_dir, as_utc(run_at).date())
    stage_dfs = {
        "test": held_out_rows(training_run.predictions).withColumnRenamed(
            "model", "model_name"
        ),
        "horizon": score_saved_models(warehouse.read(MODEL_FILES), horizon_df, models),
    }
    test_df, forecast_df = (
        df.select(
            ZONE, lit(stage).alias("stage"), "gas_date", "model_name", PREDICTION_COL
        )
        for stage, df in stage_dfs.items()
    )
    return test_df.unionByName(forecast_df)


def build_regressor_registry() -> Registry:
    """Return a registry of two built-in Spark ML regressors: lasso and decision tree."""
    lasso = LinearRegression(
        regParam=0.01, elasticNetParam=1.0, standardization=False, tol=1e-10
    )
    tree = DecisionTreeRegressor(
        maxDepth=8, minInstancesPerNode=5, maxBins=MAX_BINS, seed=SEED
    )
    return Registry(EstimatorModel("lasso", lasso), EstimatorModel("tree", tree))


def plug_in_regressors(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Run the standard training and forecast jobs with the ``build_regressor_registry`` models.

    Reloads the saved models and returns their predictions for the test set and the horizon.
    """
    warehouse = Warehouse.copy_of(spark, data_dir, unseeded=[MODEL_FILES])
    models = build_regressor_registry()
    features_df = materialize(stored_features(warehouse))
    train(warehouse, features_df, run_at, models)
    run_forecast(
        warehouse, run_at, models=models, outbox=outbox(warehouse, "forecasts")
    )
    stage_dfs = {
        "test": held_out_rows(chronological_split(features_df)),
        "horizon": load_scorable_horizon(spark, data_dir, as_utc(run_at).date()),
    }
    test_df, horizon_df = (
        df.select(ZONE, lit(stage).alias("stage"), "gas_date", *MODEL_INPUTS)
        for stage, df in stage_dfs.items()
    )
    model_files_df = saved_models(Warehouse(spark, warehouse.root))
    versions_df = model_inventory(model_files_df, models.names).selectExpr(
        ZONE, "model as model_name", "newest_version as version"
    )
    return (
        score_saved_models(
            model_files_df, materialize(test_df.union(horizon_df)), models
        )
        .join(versions_df, [ZONE, "model_name"])
        .groupBy(ZONE, "stage", "gas_date", "version")
        .pivot("model_name", models.names)
        .max(PREDICTION_COL)
        .withColumnsRenamed({name: f"{name}_mcm" for name in models.names})
    )


def custom_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored forecasts with ``robust_errors``, which the training job also accepts."""
    scores_df = accuracy.forecast_accuracy(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS), robust_errors
    )
    metric_cols = scores_df.drop(*accuracy.ZONE_MODEL_KEY, "days").columns
    return accuracy.unpivot_metrics(scores_df, accuracy.ZONE_MODEL_KEY, metric_cols)


def custom_features(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Train ridge on ``MARKET_FEATURES`` with the standard job and return held-out predictions."""
    features_df = build_features(
        *read_tables(spark, data_dir, GAS_READINGS, WEATHER, OUTAGES)
    )
    training_run = train(
        Warehouse.copy_of(spark, data_dir, unseeded=[MODEL_FILES]),
        features_df.withColumn("demand_lag7", lag_by_days(TARGET, 7)),
        run_at,
        DEFAULT_MODELS.only(["linear"]),
        feature_set=MARKET_FEATURES,
    )
    return held_out_rows(training_run.predictions).select(
        ZONE, "gas_date", TARGET, PREDICTION_COL
    )
