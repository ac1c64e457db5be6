"""Features for the forecast horizon: forecast weather plus the latest known state.

``today`` is a single date or an ``Viewpoint``. Results carry the date in the ``as_of`` column.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    datediff,
    expr,
    last,
    lit,
    max_by,
)

from thermcast.functions.dates import calendar_features, midnight_literal, utc_date
from thermcast.functions.measures import heating_degree_days
from thermcast.operators.asof import Viewpoint
from thermcast.operators.daily import daily_run_weather, gas_date, with_run_day
from thermcast.operators.hourly import validate_hours, with_hours
from thermcast.operators.outages import NO_OUTAGES, outage_totals
from thermcast.operators.ranking import top_n_per_group
from thermcast.session import broadcast_if_small, materialize
from thermcast.settings import HDD_BASE_C, HORIZON_DAYS, ZONE

ISSUE_KEY = [ZONE, "as_of"]
IS_FORECAST_STEP = "step_hours > 0"
IS_KNOWN_LINEPACK = "data_item = 'linepack' and value is not null"


def _forecast_steps_as_of(weather: DataFrame, as_of: Viewpoint) -> DataFrame:
    is_issued = col("run_date") <= as_of.last_day.isoformat().replace("-", "")
    return weather.filter(IS_FORECAST_STEP).filter(is_issued)


def newest_runs(weather: DataFrame, as_of: Viewpoint) -> DataFrame:
    """Return the ``run_date`` of each zone's latest stored run, reading only the key columns."""
    runs = (
        as_of.asked(_forecast_steps_as_of(weather, as_of))
        .select(ZONE, "run_date")
        .distinct()
    )
    latest_runs = as_of.newest(
        with_run_day(runs, "issued_on"), [ZONE], col("issued_on"), ["issued_on"]
    )
    return latest_runs.drop("issued_on")


def latest_run_weather(weather: DataFrame, today: date | Viewpoint) -> DataFrame:
    """Return the daily weather of each zone's latest stored run, even if stale or incomplete."""
    as_of = Viewpoint.of(today)
    latest_runs = broadcast_if_small(materialize(newest_runs(weather, as_of)))
    steps = _forecast_steps_as_of(weather, as_of).join(latest_runs, [ZONE, "run_date"])
    return daily_run_weather(steps, "as_of").select(
        *ISSUE_KEY, "forecast_date", "issued_on", "avg_t2m", "avg_wind_ms"
    )


def _latest_forecast_payloads(
    payloads: DataFrame, today: date | Viewpoint
) -> DataFrame:
    as_of = Viewpoint.of(today)
    return as_of.newest(
        as_of.asked(payloads.filter("kind = 'forecast'")),
        [ZONE, "location"],
        utc_date("fetched_at"),
        ["fetched_at", "payload_id"],
    )


def failed_forecast_locations(
    payloads: DataFrame, today: date | Viewpoint
) -> DataFrame:
    """Return locations whose latest forecast payload is invalid, disabling the zone's fallback."""
    return (
        with_hours(_latest_forecast_payloads(payloads, today))
        .filter("hours is null")
        .selectExpr(
            *ISSUE_KEY,
            "location",
            "payload_id",
            "if(http_status = 200, 'bad_body', 'bad_status') as reason",
        )
    )


def pooled_daily_weather(
    payloads: DataFrame, today: date | Viewpoint, days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the fallback weather: the mean over all locations and hours of each upcoming day.

    Uses each location's latest payload. If any is invalid the zone gets no rows, because a
    mean over the remaining locations would describe a different area.
    """
    return _aggregate_forecast_payloads(
        _latest_forecast_payloads(payloads, today), days
    )


def _aggregate_forecast_payloads(payloads: DataFrame, days: int) -> DataFrame:
    daily = (
        validate_hours(payloads)
        .groupBy(*ISSUE_KEY, col("local_time").cast("date").alias("forecast_date"))
        .agg(
            avg("t2m_c").alias("avg_t2m"),
            avg("wind_ms").alias("avg_wind_ms"),
            count("reason").alias("_failures"),
        )
        .withColumn(
            "_failures", F.sum("_failures").over(Window.partitionBy(*ISSUE_KEY))
        )
        .filter("_failures = 0 and forecast_date > as_of")
    )
    next_days = top_n_per_group(
        daily, ISSUE_KEY, [asc("forecast_date")], days, "_day_no"
    )
    return next_days.drop("_failures", "_day_no")


def _filter_to_horizon(daily: DataFrame, days: int, source: str) -> DataFrame:
    return daily.filter(datediff("forecast_date", "as_of").between(1, days)).select(
        *ISSUE_KEY,
        "forecast_date",
        lit(source).alias("source"),
        "avg_t2m",
        "avg_wind_ms",
    )


def usable_run_weather(
    weather: DataFrame, today: date | Viewpoint, days: int = HORIZON_DAYS
) -> DataFrame:
    """Return horizon weather for zones whose latest stored run has a temperature in the horizon."""
    temperature_count = count("avg_t2m").over(Window.partitionBy(*ISSUE_KEY))
    stored = _filter_to_horizon(latest_run_weather(weather, today), days, "stored")
    return (
        stored.withColumn("_known", temperature_count)
        .filter("_known > 0")
        .drop("_known")
    )


def with_fallback(
    stored: DataFrame,
    payloads: DataFrame,
    today: date | Viewpoint,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add fallback weather for zones not in ``usable_run_weather``, parsing only their payloads."""
    fallback_payloads = _latest_forecast_payloads(payloads, today).join(
        stored, ISSUE_KEY, "left_anti"
    )
    return stored.unionByName(
        _filter_to_horizon(
            _aggregate_forecast_payloads(fallback_payloads, days), days, "fallback"
        )
    )


def horizon_weather(
    weather: DataFrame,
    payloads: DataFrame,
    today: date | Viewpoint,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each zone's weather for the ``days`` after today, and its ``source``.

    Uses the stored run if it has a temperature anywhere in the horizon, and the fallback source
    otherwise. The two are never mixed within a zone.
    """
    return with_fallback(
        usable_run_weather(weather, today, days), payloads, today, days
    )


def _closing_linepack(readings: DataFrame) -> DataFrame:
    return (
        readings.filter(IS_KNOWN_LINEPACK)
        .groupBy(ZONE, gas_date().alias("read_on"))
        .agg(max_by("value", "applicable_at").alias("linepack"))
    )


def latest_linepack(readings: DataFrame, today: date | Viewpoint) -> DataFrame:
    """Return each zone's latest non-null linepack and its reading date (``read_on``)."""
    as_of = Viewpoint.of(today)
    cutoff = midnight_literal(as_of.last_day) + expr("interval 1 day")
    known_readings = as_of.asked(readings.filter(col("applicable_at") < cutoff))
    return as_of.newest(
        _closing_linepack(known_readings), [ZONE], col("read_on"), ["read_on"]
    )


def _derived_inputs(hdd_base: float) -> dict[str, Column]:
    return {
        "hdd": heating_degree_days(col("avg_t2m"), hdd_base),
        **calendar_features("gas_date"),
    }


def build_horizon_features(
    weather: DataFrame,
    payloads: DataFrame,
    readings: DataFrame,
    outages: DataFrame | None,
    today: date | Viewpoint,
    days: int = HORIZON_DAYS,
    hdd_base: float = HDD_BASE_C,
) -> DataFrame:
    """Build one feature row per zone and horizon day that has weather data.

    Linepack and outages cannot be forecast, so they are held at their current values. Without
    ``outages`` the two outage columns are omitted. ``days=1`` returns only the next day.
    """
    forecast_weather = horizon_weather(weather, payloads, today, days).drop("source")
    return with_current_state(forecast_weather, readings, outages, today, hdd_base)


def with_current_state(
    forecast_weather: DataFrame,
    readings: DataFrame,
    outages: DataFrame | None,
    today: date | Viewpoint,
    hdd_base: float = HDD_BASE_C,
) -> DataFrame:
    """Add the current linepack, outage totals and derived features to the forecast weather."""
    features = (
        forecast_weather.withColumnRenamed("forecast_date", "gas_date")
        .join(latest_linepack(readings, today).drop("read_on"), ISSUE_KEY, "left")
        .fillna({"linepack": 0.0})
    )
    if outages is not None:
        features = features.join(outage_totals(outages), ZONE, "left").fillna(
            NO_OUTAGES
        )
    return features.withColumns(_derived_inputs(hdd_base))


def past_run_weather(
    weather: DataFrame, days: int = HORIZON_DAYS, hdd_base: float = HDD_BASE_C
) -> DataFrame:
    """Return the daily forecast of every stored run (``as_of``) for the ``days`` after it."""
    horizon_steps = weather.filter(col("step_hours").between(24, 24 * (days + 1) - 1))
    return (
        daily_run_weather(horizon_steps)
        .withColumnsRenamed({"issued_on": "as_of", "forecast_date": "gas_date"})
        .withColumns(_derived_inputs(hdd_base))
    )


def build_past_horizon_features(
    readings: DataFrame,
    weather: DataFrame,
    days: int = HORIZON_DAYS,
    hdd_base: float = HDD_BASE_C,
) -> DataFrame:
    """Build point-in-time features as of each stored run, for backtests without data leakage."""
    linepack = _closing_linepack(readings).withColumnRenamed("read_on", "as_of")
    fill_window = (
        Window.partitionBy(ZONE)
        .orderBy("as_of", asc_nulls_first("gas_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        past_run_weather(weather, days, hdd_base)
        .unionByName(linepack, allowMissingColumns=True)
        .withColumn(
            "linepack", coalesce(last("linepack", True).over(fill_window), lit(0.0))
        )
        .filter("gas_date is not null")
        .select(
            *ISSUE_KEY,
            "gas_date",
            "lead_days",
            "avg_t2m",
            "avg_wind_ms",
            "linepack",
            "hdd",
            "day_of_week",
            "is_weekend",
            "month",
        )
    )
