"""Build the daily feature table used for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import last, unix_date

from thermcast.functions.dates import calendar_features
from thermcast.operators.daily import pivot_daily_readings, daily_weather
from thermcast.operators.outages import NO_OUTAGES, daily_outages
from thermcast.settings import HDD_BASE_C, ZONE

FEATURE_COLUMNS = {
    "zone_id": "bigint",
    "gas_date": "date",
    "demand_mcm": "double",
    "linepack": "double",
    "ngt_forecast_mcm": "double",
    "avg_t2m": "double",
    "avg_wind_ms": "double",
    "umm_capacity_unavailable": "double",
    "umm_count": "bigint",
    "hdd": "double",
    "day_of_week": "int",
    "is_weekend": "int",
    "month": "int",
}

ZONE_DAY_KEY = [ZONE, "gas_date"]


def forward_fill(column: str) -> Column:
    """Return the zone's last non-null value of ``column``, with no limit on the lookback."""
    window = (
        Window.partitionBy(ZONE)
        .orderBy("gas_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return last(column, ignorenulls=True).over(window)


def lag_by_days(column: str, days: int) -> Column:
    """Lag ``column`` by exactly ``days`` calendar days per zone; null if that day is missing."""
    window = (
        Window.partitionBy(ZONE)
        .orderBy(unix_date("gas_date"))
        .rangeBetween(-days, -days)
    )
    return F.max(column).over(window)


def build_same_day_features(
    readings: DataFrame,
    weather: DataFrame,
    outages: DataFrame | None = None,
    hdd_base: float = HDD_BASE_C,
) -> DataFrame:
    """Build the features that need only same-day data, for days with both gas and weather data.

    Without ``outages`` the two outage columns, which no built-in model uses, are omitted.
    """
    daily_gas = pivot_daily_readings(
        readings, ["demand_mcm", "linepack", "ngt_forecast_mcm"]
    )
    features = daily_gas.join(daily_weather(weather, hdd_base), ZONE_DAY_KEY)
    if outages is not None:
        features = features.join(daily_outages(outages), ZONE_DAY_KEY, "left").fillna(
            NO_OUTAGES
        )
    features = features.withColumns(calendar_features("gas_date"))
    available_cols = set(features.columns)
    return features.select(
        *[name for name in FEATURE_COLUMNS if name in available_cols]
    )


def build_features(
    readings: DataFrame,
    weather: DataFrame,
    outages: DataFrame | None = None,
    hdd_base: float = HDD_BASE_C,
) -> DataFrame:
    """Build each zone's daily gas, weather, outage and calendar features; forward-fill linepack."""
    features = build_same_day_features(readings, weather, outages, hdd_base)
    return features.withColumn("linepack", forward_fill("linepack"))
