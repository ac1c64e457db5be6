"""Reducing the long tables to one row per zone and day.

Everything else starts from here. These are plain aggregates, combined inside each task before
the shuffle, so a zone with very many locations or items costs no more afterwards than any
other: from now on a zone has at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, date_add, expr

from thermcast.functions.dates import lead_days, parse_compact_date
from thermcast.functions.measures import heating_degree_days, once, snap_to_zero
from thermcast.settings import HDD_BASE_C, ZONE

# The daily gas columns and the item each is taken from.
GAS_COLUMNS = {
    "demand_mcm": "actual_demand",
    "ngt_forecast_mcm": "demand_forecast",
    "supply_mcm": "total_supply",
    "linepack": "linepack",
}


def gas_date() -> Column:
    """The gas day of a reading, which is simply its calendar date."""
    return col("applicable_at").cast("date")


def pivot_daily_readings(
    readings: DataFrame, columns: Sequence[str] = tuple(GAS_COLUMNS)
) -> DataFrame:
    """Each day's greatest value of each item. A day with any reading at all gets a row."""
    return readings.groupBy(ZONE, gas_date().alias("gas_date")).agg(
        *[
            expr(f"max(if(data_item = '{GAS_COLUMNS[name]}', value, null))").alias(name)
            for name in columns
        ]
    )


def get_complete_days(readings: DataFrame, *columns: str) -> DataFrame:
    """The days on which all the given gas columns are known. Other items stop at the scan."""
    wanted = col("data_item").isin([GAS_COLUMNS[name] for name in columns])
    return pivot_daily_readings(readings.filter(wanted), columns).dropna(
        subset=list(columns)
    )


def with_run_day(weather: DataFrame, name: str) -> DataFrame:
    """Add the ``run_date`` text as a date. Rows where it is unreadable drop out."""
    return weather.withColumn(name, once(parse_compact_date("run_date"))).dropna(
        subset=[name]
    )


def _aggregate_weather(
    weather: DataFrame, day_name: str, *more_keys: Column | str
) -> DataFrame:
    return (
        with_run_day(weather, day_name)
        .groupBy(ZONE, day_name, *more_keys)
        .agg(
            count("*").alias("location_count"),
            avg("t2m_c").alias("avg_t2m"),
            avg("wind_ms").alias("avg_wind_ms"),
        )
    )


def daily_weather(weather: DataFrame, hdd_base: float = HDD_BASE_C) -> DataFrame:
    """Observed weather per zone and day. Degree days are taken after averaging the locations."""
    return _aggregate_weather(weather.filter("step_hours = 0"), "gas_date").select(
        ZONE,
        "gas_date",
        "location_count",
        snap_to_zero(col("avg_t2m")).alias("avg_t2m"),
        snap_to_zero(col("avg_wind_ms")).alias("avg_wind_ms"),
        heating_degree_days(col("avg_t2m"), hdd_base).alias("hdd"),
    )


def daily_run_weather(weather: DataFrame, *labels: str) -> DataFrame:
    """Forecast weather per zone, run (``issued_on``) and day, over all locations and steps."""
    lead = lead_days(col("step_hours")).alias("lead_days")
    return _aggregate_weather(
        weather.filter("step_hours > 0"), "issued_on", lead, *labels
    ).select(
        ZONE,
        *labels,
        "issued_on",
        date_add("issued_on", "lead_days").alias("forecast_date"),
        "lead_days",
        "avg_t2m",
        "avg_wind_ms",
    )
