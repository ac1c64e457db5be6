"""Forecast accuracy reports that compare predictions with actuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    percentile_approx,
    row_number,
    sqrt,
    trunc,
    try_divide,
    unix_date,
)

from thermcast.functions.dates import utc_date
from thermcast.functions.measures import (
    Evaluator,
    mae,
    mape,
    alias_columns,
    percentage_error,
    regression_metrics,
    rmse,
    snap_to_zero,
)
from thermcast.operators.asof import as_of_join
from thermcast.operators.daily import daily_weather, get_complete_days
from thermcast.operators.horizon import past_run_weather
from thermcast.settings import ZONE

ZONE_MODEL_KEY = [ZONE, "model_name"]


def _actual_and_forecast_columns() -> tuple[Column, Column]:
    return col("demand_mcm"), col("forecast_demand_mcm")


def join_actuals(
    forecasts: DataFrame, readings: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join non-null predictions to days that have ``demand_mcm`` and all ``extra_columns``."""
    actuals = get_complete_days(readings, "demand_mcm", *extra_columns)
    return forecasts.filter("forecast_demand_mcm is not null").join(
        actuals.withColumnRenamed("gas_date", "forecast_date"), [ZONE, "forecast_date"]
    )


def forecast_accuracy(
    forecasts: DataFrame, readings: DataFrame, evaluator: Evaluator = regression_metrics
) -> DataFrame:
    """Compute the evaluator's metrics and the number of ``days`` scored per zone and model."""
    return (
        join_actuals(forecasts, readings)
        .groupBy(*ZONE_MODEL_KEY)
        .agg(
            count("*").alias("days"),
            *alias_columns(evaluator(*_actual_and_forecast_columns())),
        )
    )


def unpivot_metrics(
    scores: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot metric columns to (``metric``, ``score``) rows, a schema that fits any evaluator."""
    metric_cols = [
        snap_to_zero(col(name).cast("double")).alias(name) for name in metrics
    ]
    return scores.unpivot(list(keys), metric_cols, "metric", "score")


def operator_benchmark(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare each model with the grid operator's forecast on the same days.

    An ``rmse_ratio`` below 1 means the model is more accurate.
    """
    actual, predicted = _actual_and_forecast_columns()
    operator_forecast = col("ngt_forecast_mcm")
    return (
        join_actuals(forecasts, readings, "ngt_forecast_mcm")
        .groupBy(*ZONE_MODEL_KEY)
        .agg(
            count("*").alias("days"),
            rmse(actual, predicted).alias("model_rmse_mcm"),
            mae(actual, predicted).alias("model_mae_mcm"),
            rmse(actual, operator_forecast).alias("ngt_rmse_mcm"),
            mae(actual, operator_forecast).alias("ngt_mae_mcm"),
        )
        .withColumn("rmse_ratio", try_divide("model_rmse_mcm", "ngt_rmse_mcm"))
    )


def accuracy_by_lead(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each model's error by lead time in days, across all zones and runs."""
    distinct_runs = runs.drop("hdd", "avg_wind_ms").distinct()
    lead_days = datediff("forecast_date", utc_date("created_at")).alias("lead_days")
    return (
        join_actuals(distinct_runs, readings)
        .groupBy("model_name", lead_days)
        .agg(
            count("*").alias("pairs"),
            count_distinct(ZONE).alias("zone_count"),
            rmse(*_actual_and_forecast_columns()).alias("rmse_mcm"),
            mae(*_actual_and_forecast_columns()).alias("mae_mcm"),
            mape(*_actual_and_forecast_columns()).alias("mape_pct"),
        )
    )


def compute_percentile_bands(
    df: DataFrame, keys: Sequence[Column | str], value: Column, count_alias: str
) -> DataFrame:
    """Compute each group's size and approximate p05, p50 and p95 from one mergeable sketch."""
    percentiles = percentile_approx(value, [0.05, 0.5, 0.95], 1000)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias(count_alias), percentiles.alias("_bands"))
        .selectExpr(
            "* except (_bands)",
            "_bands[0] as p05",
            "_bands[1] as p50",
            "_bands[2] as p95",
        )
    )


def forecast_error_quantiles(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute signed percentage error quantiles by model and month to size prediction intervals."""
    keys = ["model_name", trunc("forecast_date", "month").alias("month_start")]
    pairs = join_actuals(forecasts, readings)
    return compute_percentile_bands(
        pairs, keys, percentage_error(*_actual_and_forecast_columns()), "pairs"
    )


def model_drift(
    forecasts: DataFrame,
    readings: DataFrame,
    evaluations: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Compute the ratio of each forecast's rolling RMSE to its model's test RMSE at training time.

    A ``drift_ratio`` that keeps rising above 1 indicates that the model needs retraining.
    """
    actual, predicted = _actual_and_forecast_columns()
    rolling_window = (
        Window.partitionBy(*ZONE_MODEL_KEY)
        .orderBy(unix_date("forecast_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_errors = join_actuals(forecasts, readings).select(
        *ZONE_MODEL_KEY,
        "forecast_date",
        "created_at",
        count("*").over(rolling_window).alias("days"),
        sqrt(avg(F.pow(predicted - actual, 2)).over(rolling_window)).alias(
            "recent_rmse_mcm"
        ),
    )
    test_errors = (
        evaluations.filter("rmse_mcm is not null")
        .groupBy(ZONE, col("model").alias("model_name"), "trained_at")
        .agg(F.min("rmse_mcm").alias("test_rmse_mcm"))
    )
    return (
        as_of_join(
            rolling_errors, test_errors, ZONE_MODEL_KEY, "created_at", "trained_at"
        )
        .drop("created_at")
        .withColumn("drift_ratio", try_divide("recent_rmse_mcm", "test_rmse_mcm"))
    )


def weather_error_by_lead(weather: DataFrame) -> DataFrame:
    """Compute the error of stored weather forecasts against observations, by zone and lead time."""

    def observed_and_expected(name: str) -> tuple[Column, Column]:
        return col(f"observed.{name}"), col(f"expected.{name}")

    observed_t2m, expected_t2m = observed_and_expected("avg_t2m")
    return (
        past_run_weather(weather)
        .alias("expected")
        .join(daily_weather(weather).alias("observed"), [ZONE, "gas_date"])
        .groupBy(ZONE, "lead_days")
        .agg(
            count("*").alias("runs"),
            avg(expected_t2m - observed_t2m).alias("t2m_bias"),
            rmse(observed_t2m, expected_t2m).alias("t2m_rmse"),
            rmse(*observed_and_expected("avg_wind_ms")).alias("wind_rmse"),
            mae(*observed_and_expected("hdd")).alias("hdd_mae"),
        )
    )


def forecast_changes(runs: DataFrame) -> DataFrame:
    """Compute the change in each day's prediction between its two most recent runs.

    ``runs`` must already be deduplicated.
    """
    keys = [ZONE, "forecast_date", "model_name"]
    recency_window = Window.partitionBy(*keys).orderBy(desc("created_at"))
    last_two_runs = (
        runs.withColumn("_age", row_number().over(recency_window))
        .filter("_age <= 2")
        .groupBy(*keys)
        .agg(
            F.max("created_at").alias("latest_at"),
            expr("max(if(_age = 1, forecast_demand_mcm, null))").alias("latest_mcm"),
            expr("max(if(_age = 2, forecast_demand_mcm, null))").alias("previous_mcm"),
        )
    )
    return (
        runs.groupBy(*keys)
        .agg(count("*").alias("runs"))
        .join(last_two_runs, keys)
        .withColumn("change_mcm", col("latest_mcm") - col("previous_mcm"))
    )
