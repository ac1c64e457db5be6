"""Daily feature queries for historical dates and the forecast horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from thermcast.operators import daily, features, horizon, outages
from thermcast.plans.feature_table import (
    FEATURES,
    get_affected_days,
    rebuild_features,
    update_features,
)
from thermcast.plans.loading import load_landed
from thermcast.queries.common import TODAY, read_tables
from thermcast.settings import HORIZON_DAYS
from thermcast.sources.schemas import (
    GAS_READINGS,
    OUTAGES,
    WEATHER,
    WEATHER_PAYLOADS,
    TableSpec,
)
from thermcast.sources.tables import read_table
from thermcast.sources.warehouse import Warehouse

FAILED_LOCATIONS = TableSpec.flat(
    "failed_forecast_locations",
    "zone_id bigint, location string, payload_id bigint, reason string",
)


def daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, the operator's forecast, supply and linepack per zone and day."""
    return daily.pivot_daily_readings(read_table(spark, data_dir, GAS_READINGS))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed temperature, wind and heating degree days per zone and day."""
    return daily.daily_weather(read_table(spark, data_dir, WEATHER))


def daily_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unavailable capacity and count of active notices per zone and start date."""
    return outages.daily_outages(read_table(spark, data_dir, OUTAGES))


def outage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unavailable capacity and count of active notices for each zone that has any."""
    return outages.outage_totals(read_table(spark, data_dir, OUTAGES))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: demand, weather, linepack, outages and calendar per zone and day."""
    return features.build_features(
        *read_tables(spark, data_dir, GAS_READINGS, WEATHER, OUTAGES)
    )


def incremental_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, load the landed API responses, and update only the affected days."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    rebuild_features(warehouse)
    update_features(warehouse, get_affected_days(*load_landed(warehouse)))
    return warehouse.read(FEATURES)


def latest_run_weather(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily weather from each zone's latest stored run."""
    return horizon.latest_run_weather(read_table(spark, data_dir, WEATHER), today).drop(
        "as_of"
    )


def failed_forecast_locations(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the locations whose latest forecast response is unusable.

    Any such location excludes its zone from the fallback weather source.
    """
    payloads_df = read_table(spark, data_dir, WEATHER_PAYLOADS)
    return horizon.failed_forecast_locations(payloads_df, today).drop("as_of")


def pooled_daily_weather(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the fallback weather source, recording excluded zones in ``FAILED_LOCATIONS``."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    warehouse.replace(
        FAILED_LOCATIONS, failed_forecast_locations(spark, data_dir, today)
    )
    return horizon.pooled_daily_weather(warehouse.read(WEATHER_PAYLOADS), today).drop(
        "as_of"
    )


def weather_fallback(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return each zone's weather for the horizon, labelled with its source (stored or fallback)."""
    source_dfs = read_tables(spark, data_dir, WEATHER, WEATHER_PAYLOADS)
    return horizon.horizon_weather(*source_dfs, today).drop("as_of")


def latest_linepack(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest linepack reading, used in each zone's forecast, and its date."""
    return horizon.latest_linepack(
        read_table(spark, data_dir, GAS_READINGS), today
    ).drop("as_of")


def horizon_features(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return the model inputs for each zone's forecast horizon."""
    source_dfs = read_tables(
        spark, data_dir, WEATHER, WEATHER_PAYLOADS, GAS_READINGS, OUTAGES
    )
    return horizon.build_horizon_features(*source_dfs, today, days).drop("as_of")


def next_day_features(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the model inputs for the next day only."""
    return horizon_features(spark, data_dir, today, days=1)


def past_horizon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time model inputs as of the date of each stored weather run."""
    return horizon.build_past_horizon_features(
        *read_tables(spark, data_dir, GAS_READINGS, WEATHER)
    )
