"""DuckDB reference queries for the daily features."""

from thermcast.queries.common_sql import (
    ACTIVE_NOTICES,
    RUN_DAY,
    TODAY_SQL,
    calendar_columns,
    heating_degree_days,
    snap_to_zero,
    to_utc,
)
from thermcast.queries.ingest_sql import (
    EXPLODE_HOURLY,
    LOAD_GAS_READINGS,
    LOAD_WEATHER,
    WEATHER_RESPONSES,
)


def _daily_gas_sql(readings_table: str) -> str:
    return f"""
    SELECT zone_id, applicable_at::DATE AS gas_date,
           max(value) FILTER (data_item = 'actual_demand') AS demand_mcm,
           max(value) FILTER (data_item = 'demand_forecast') AS ngt_forecast_mcm,
           max(value) FILTER (data_item = 'total_supply') AS supply_mcm,
           max(value) FILTER (data_item = 'linepack') AS linepack
    FROM {readings_table} GROUP BY ALL
    """


def _daily_weather_sql(weather_table: str) -> str:
    return f"""
    SELECT zone_id, gas_date, count(*) AS location_count, {snap_to_zero("avg(t2m_c)")} AS avg_t2m,
           {snap_to_zero("avg(wind_ms)")} AS avg_wind_ms, {heating_degree_days("avg(t2m_c)")} AS hdd
    FROM (SELECT *, {RUN_DAY} AS gas_date FROM {weather_table})
    WHERE step_hours = 0 AND gas_date IS NOT NULL GROUP BY zone_id, gas_date
    """


DAILY_PIVOT = _daily_gas_sql("gas_readings")
DAILY_WEATHER = _daily_weather_sql("weather")

_OUTAGE_AGGREGATES = """
coalesce(sum(unavailable_capacity), 0) AS umm_capacity_unavailable, count(*) AS umm_count
"""
_COALESCED_OUTAGE_COLUMNS = """
coalesce(umm_capacity_unavailable, 0) AS umm_capacity_unavailable,
coalesce(umm_count, 0) AS umm_count
"""

OUTAGE_TOTALS = (
    f"SELECT zone_id, {_OUTAGE_AGGREGATES} FROM ({ACTIVE_NOTICES}) GROUP BY ALL"
)

DAILY_OUTAGES = f"""
SELECT zone_id, event_start::DATE AS gas_date, {_OUTAGE_AGGREGATES}
FROM ({ACTIVE_NOTICES}) WHERE event_start IS NOT NULL GROUP BY ALL
"""


def _features_sql(readings_table: str, weather_table: str) -> str:
    return f"""
    SELECT zone_id, gas_date, demand_mcm,
           last_value(linepack IGNORE NULLS) OVER (PARTITION BY zone_id ORDER BY gas_date)
               AS linepack,
           ngt_forecast_mcm, avg_t2m, avg_wind_ms, {_COALESCED_OUTAGE_COLUMNS}, hdd, {calendar_columns("gas_date")}
    FROM ({_daily_gas_sql(readings_table)}) JOIN ({_daily_weather_sql(weather_table)}) USING (zone_id, gas_date)
    LEFT JOIN ({DAILY_OUTAGES}) USING (zone_id, gas_date)
    """


BUILD_FEATURES = _features_sql("gas_readings", "weather")
INCREMENTAL_FEATURES = _features_sql(f"({LOAD_GAS_READINGS})", f"({LOAD_WEATHER})")

_DAILY_RUN_WEATHER = f"""
SELECT zone_id, issued_on, (issued_on + to_hours(step_hours))::DATE AS forecast_date,
       avg(t2m_c) AS avg_t2m, avg(wind_ms) AS avg_wind_ms
FROM (SELECT *, {RUN_DAY} AS issued_on FROM weather)
WHERE step_hours > 0 AND issued_on IS NOT NULL GROUP BY ALL
"""

# The queries below are evaluated for each date in a single-column table of ``as_of`` dates.
AS_OF_TODAY = f"(SELECT {TODAY_SQL} AS as_of)"


def _latest_run_weather_sql(as_of_table: str) -> str:
    return f"""
    SELECT * FROM ({_DAILY_RUN_WEATHER}) JOIN {as_of_table} ON issued_on <= as_of
    QUALIFY issued_on = max(issued_on) OVER (PARTITION BY zone_id, as_of)
    """


def _latest_responses_sql(as_of_table: str) -> str:
    return f"""
    SELECT zone_id, as_of, location, payload_id, http_status, usable
    FROM ({WEATHER_RESPONSES}) JOIN {as_of_table} ON {to_utc("fetched_at")}::DATE <= as_of
    WHERE kind = 'forecast'
    QUALIFY row_number() OVER (PARTITION BY zone_id, as_of, location
                               ORDER BY fetched_at DESC, payload_id DESC) = 1
    """


def _pooled_weather_sql(as_of_table: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT zone_id, as_of, local_time::DATE AS forecast_date,
               avg(t2m_c) AS avg_t2m, avg(wind_ms) AS avg_wind_ms
        FROM (SELECT payload_id, as_of FROM ({_latest_responses_sql(as_of_table)})
              QUALIFY bool_and(usable) OVER (PARTITION BY zone_id, as_of))
        JOIN ({EXPLODE_HOURLY}) USING (payload_id)
        WHERE local_time::DATE > as_of GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY zone_id, as_of ORDER BY forecast_date) <= 7
    """


def _weather_fallback_sql(as_of_table: str, horizon_days: int) -> str:
    return f"""
    WITH usable_runs AS (
        SELECT * FROM ({_latest_run_weather_sql(as_of_table)}) WHERE forecast_date - as_of BETWEEN 1 AND {horizon_days}
        QUALIFY count(avg_t2m) OVER (PARTITION BY zone_id, as_of) > 0
    )
    SELECT zone_id, as_of, forecast_date, 'stored' AS source, avg_t2m, avg_wind_ms FROM usable_runs
    UNION ALL
    SELECT zone_id, as_of, forecast_date, 'fallback', avg_t2m, avg_wind_ms
    FROM ({_pooled_weather_sql(as_of_table)}) ANTI JOIN usable_runs USING (zone_id, as_of)
    WHERE forecast_date - as_of <= {horizon_days}
    """


def _latest_linepack_sql(as_of_table: str) -> str:
    return f"""
    SELECT zone_id, as_of, max(applicable_at)::DATE AS read_on,
           arg_max(value, applicable_at) AS linepack
    FROM gas_readings JOIN {as_of_table} ON applicable_at::DATE <= as_of
    WHERE data_item = 'linepack' AND value IS NOT NULL GROUP BY ALL
    """


def horizon_features_sql(as_of_table: str, horizon_days: int = 7) -> str:
    return f"""
    SELECT zone_id, as_of, forecast_date AS gas_date, avg_t2m, avg_wind_ms,
           coalesce(linepack, 0) AS linepack, {_COALESCED_OUTAGE_COLUMNS},
           {heating_degree_days("avg_t2m")} AS hdd, {calendar_columns("forecast_date")}
    FROM ({_weather_fallback_sql(as_of_table, horizon_days)})
    LEFT JOIN ({_latest_linepack_sql(as_of_table)}) USING (zone_id, as_of)
    LEFT JOIN ({OUTAGE_TOTALS}) USING (zone_id)
    """


LATEST_RUN_WEATHER = f"""
SELECT zone_id, forecast_date, issued_on, avg_t2m, avg_wind_ms FROM ({_latest_run_weather_sql(AS_OF_TODAY)})
"""

FAILED_FORECAST_LOCATIONS = f"""
SELECT zone_id, location, payload_id, if(http_status = 200, 'bad_body', 'bad_status') AS reason
FROM ({_latest_responses_sql(AS_OF_TODAY)}) WHERE NOT usable
"""

POOLED_DAILY_WEATHER = (
    f"SELECT * EXCLUDE (as_of) FROM ({_pooled_weather_sql(AS_OF_TODAY)})"
)
WEATHER_FALLBACK = (
    f"SELECT * EXCLUDE (as_of) FROM ({_weather_fallback_sql(AS_OF_TODAY, 7)})"
)
LATEST_LINEPACK = f"SELECT * EXCLUDE (as_of) FROM ({_latest_linepack_sql(AS_OF_TODAY)})"
HORIZON_FEATURES = (
    f"SELECT * EXCLUDE (as_of) FROM ({horizon_features_sql(AS_OF_TODAY)})"
)
NEXT_DAY_FEATURES = (
    f"SELECT * EXCLUDE (as_of) FROM ({horizon_features_sql(AS_OF_TODAY, 1)})"
)

PAST_HORIZON_FEATURES = f"""
SELECT run.zone_id, issued_on AS as_of, forecast_date AS gas_date,
       (forecast_date - issued_on)::INT AS lead_days, avg_t2m, avg_wind_ms,
       coalesce((SELECT arg_max(value, applicable_at) FROM gas_readings reading
                 WHERE reading.zone_id = run.zone_id AND data_item = 'linepack'
                   AND value IS NOT NULL AND applicable_at::DATE <= issued_on), 0) AS linepack,
       {heating_degree_days("avg_t2m")} AS hdd, {calendar_columns("forecast_date")}
FROM ({_DAILY_RUN_WEATHER}) run WHERE forecast_date - issued_on BETWEEN 1 AND 7
"""
