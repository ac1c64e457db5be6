"""Report queries: dashboard panels, forecast accuracy, historical analysis and data quality."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from thermcast.queries.common import TODAY, read_tables
from thermcast.reports import (
    accuracy,
    blending,
    dashboard,
    history,
    quality,
    sensitivity,
)
from thermcast.sources.schemas import (
    EVALUATIONS,
    FORECAST_RUNS,
    FORECASTS,
    GAS_READINGS,
    OUTAGES,
    WEATHER,
    ZONES,
)
from thermcast.sources.tables import read_table


def actuals_and_forecasts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return actual demand and operator and model forecasts from 60 days ago onward, in long format."""
    return dashboard.actuals_and_forecasts(
        *read_tables(spark, data_dir, GAS_READINGS, FORECASTS), today
    )


def latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's predictions for its latest forecast date."""
    return dashboard.latest_forecasts(read_table(spark, data_dir, FORECASTS))


def next_day_forecasts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each zone's predictions for tomorrow."""
    tomorrow = today + timedelta(days=1)
    return dashboard.latest_forecasts(
        read_table(spark, data_dir, FORECASTS), on=tomorrow
    )


def outlook(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return predictions from today onward from each zone's latest forecast run."""
    return dashboard.outlook(read_table(spark, data_dir, FORECASTS), today)


def model_range(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the minimum, mean and maximum prediction for each day of the outlook."""
    return dashboard.model_range(read_table(spark, data_dir, FORECASTS), today)


def active_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active outage notices, ranked by unavailable capacity within each zone."""
    return dashboard.active_outages(read_table(spark, data_dir, OUTAGES))


def top_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's eight largest active outages, formatted for display."""
    return dashboard.top_outages(read_table(spark, data_dir, OUTAGES))


def supply_vs_demand(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily supply, demand and linepack for the last 30 days."""
    return dashboard.supply_vs_demand(read_table(spark, data_dir, GAS_READINGS), today)


def hdd_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join heating degree days (HDD) with daily demand over the full history."""
    return dashboard.hdd_vs_demand(*read_tables(spark, data_dir, GAS_READINGS, WEATHER))


def hdd_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of demand on HDD per zone and evaluate it at 100 points."""
    return dashboard.hdd_trend_line(hdd_vs_demand(spark, data_dir))


def hdd_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's rolling 12-month slope of demand on HDD and its year-over-year change."""
    return sensitivity.hdd_sensitivity(
        dashboard.compute_monthly_trend_sums(hdd_vs_demand(spark, data_dir))
    )


def latest_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics from each zone's latest training run."""
    return dashboard.latest_evaluation(read_table(spark, data_dir, EVALUATIONS))


def evaluation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test metrics from each zone's latest training run, formatted for display."""
    return dashboard.evaluation_panel(read_table(spark, data_dir, EVALUATIONS))


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's models by test RMSE, with cross-validation scores and an overfitting flag."""
    return dashboard.leaderboard(read_table(spark, data_dir, EVALUATIONS))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and outage KPIs for each zone."""
    return dashboard.kpi_summary(
        *read_tables(spark, data_dir, ZONES, FORECASTS, OUTAGES)
    )


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPIs as four dashboard cards per zone."""
    return dashboard.kpi_cards(kpi_summary(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE, MAE and MAPE of the stored forecasts per zone and model."""
    return accuracy.forecast_accuracy(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS)
    )


def operator_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each model against the grid operator's forecast over the same days."""
    return accuracy.operator_benchmark(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS)
    )


def accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error metrics by lead time in days."""
    return accuracy.accuracy_by_lead(
        *read_tables(spark, data_dir, FORECAST_RUNS, GAS_READINGS)
    )


def forecast_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each model's percentage error per month."""
    return accuracy.forecast_error_quantiles(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS)
    )


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's rolling RMSE with its test RMSE at training time."""
    return accuracy.model_drift(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS, EVALUATIONS)
    )


def weather_error_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather forecast error against observations by lead time in days."""
    return accuracy.weather_error_by_lead(read_table(spark, data_dir, WEATHER))


def cold_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's periods of three or more consecutive cold days and summarize their demand."""
    return history.cold_spells(hdd_vs_demand(spark, data_dir))


def hdd_demand_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of mean-normalized demand per HDD band across all zones."""
    return history.hdd_demand_bands(hdd_vs_demand(spark, data_dir))


def outages_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily supply with the capacity unavailable due to outages on that day."""
    return history.outages_in_force(
        *read_tables(spark, data_dir, OUTAGES, GAS_READINGS)
    )


def monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate supply and demand per month, with the cumulative imbalance."""
    return history.monthly_balance(read_table(spark, data_dir, GAS_READINGS))


def history_gaps(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Find date ranges with missing demand or weather data that need a backfill."""
    return quality.history_gaps(
        *read_tables(spark, data_dir, GAS_READINGS, WEATHER), today
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of zones and locations reporting weather per month."""
    return quality.weather_coverage(read_table(spark, data_dir, WEATHER))


def blend_forecasts(
    spark: SparkSession, data_dir: str, lookback_days: int = blending.LOOKBACK_DAYS
) -> DataFrame:
    """Blend each day's predictions into an average weighted by the models' recent accuracy."""
    return blending.blend_forecasts(
        *read_tables(spark, data_dir, FORECASTS, GAS_READINGS), lookback_days
    )
