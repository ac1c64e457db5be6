"""DuckDB reference SQL for the output of the streaming jobs once all input is processed."""

from thermcast.queries import reports_sql
from thermcast.queries.common_sql import to_utc
from thermcast.queries.features_sql import horizon_features_sql
from thermcast.queries.forecasts_sql import (
    MERGE_FORECASTS,
    forecasts_sql_for_horizon,
    upsert_forecasts_sql,
)

UPDATE_STREAM = """
SELECT DISTINCT message_id, zone_id, source, sent_at
FROM queue_messages
JOIN (VALUES ('/queue/gas.national', 'gas'), ('/queue/gas.entsog', 'outages'),
             ('/queue/gas.weather', 'weather')) queues(destination, source) USING (destination)
"""

STREAM_FEED_STATUS = f"""
SELECT zone_id, source, count(*) AS messages, min(sent_at) AS first_at, max(sent_at) AS last_at,
       count(DISTINCT clock_hour) AS hours_seen,
       date_diff('hour', min(clock_hour), max(clock_hour)) + 1 - count(DISTINCT clock_hour)
           AS hours_missed
FROM (SELECT *, date_trunc('hour', {to_utc("sent_at")}) AS clock_hour FROM ({UPDATE_STREAM}))
GROUP BY zone_id, source
"""

_REQUESTED_RUNS = f"""
SELECT zone_id, {to_utc("sent_at")}::DATE AS as_of, max(sent_at) AS created_at
FROM ({UPDATE_STREAM}) GROUP BY ALL
"""

_REQUESTED_HORIZONS = f"""
SELECT * FROM ({horizon_features_sql(f"(SELECT DISTINCT as_of FROM ({_REQUESTED_RUNS}))")})
JOIN ({_REQUESTED_RUNS}) USING (zone_id, as_of)
"""

FORECAST_ON_UPDATE = upsert_forecasts_sql(
    f"({forecasts_sql_for_horizon(_REQUESTED_HORIZONS)})"
)

_REPORT_MEASURES = [
    ("actuals_and_forecasts", "value_mcm", reports_sql.ACTUALS_AND_FORECASTS),
    ("latest_forecasts", "forecast_demand_mcm", reports_sql.LATEST_FORECASTS),
    ("outlook", "forecast_demand_mcm", reports_sql.OUTLOOK),
    ("active_outages", "unavailable_capacity", reports_sql.ACTIVE_OUTAGES),
    ("supply_vs_demand", "supply_mcm", reports_sql.SUPPLY_VS_DEMAND),
    ("hdd_vs_demand", "demand_mcm", reports_sql.HDD_VS_DEMAND),
    ("hdd_trend_line", "trend_mcm", reports_sql.HDD_TREND_LINE),
    ("latest_evaluation", "rmse_mcm", reports_sql.LATEST_EVALUATION),
    ("kpi_summary", "linear_mcm", reports_sql.KPI_SUMMARY),
]

_REPORT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, zone_id, {measure} AS measure FROM ({statement})"
    for name, measure, statement in _REPORT_MEASURES
)

REFRESH_REPORTS = f"""
WITH merged AS ({MERGE_FORECASTS})
SELECT report, zone_id, count(*) AS row_count, sum(measure) AS total
FROM (WITH forecasts AS (FROM merged) {_REPORT_ROWS}) GROUP BY ALL
"""

STREAM_FORECAST_CHANGES = """
SELECT zone_id, forecast_date, model_name, len(newest_first) AS runs, latest_at,
       newest_first[1] AS latest_mcm, newest_first[2] AS previous_mcm,
       newest_first[1] - newest_first[2] AS change_mcm
FROM (SELECT zone_id, forecast_date, model_name, max(created_at) AS latest_at,
             list(forecast_demand_mcm ORDER BY created_at DESC) AS newest_first
      FROM (SELECT DISTINCT * FROM forecast_runs WHERE forecast_demand_mcm IS NOT NULL)
      GROUP BY ALL)
"""

DELIVER_FORECASTS = f"""
WITH merged AS ({MERGE_FORECASTS})
SELECT zone_id, created_at, (minute({to_utc("created_at")}) % 3)::INT AS refused, 1 AS copies,
       count(*) AS row_count, sum(forecast_demand_mcm) AS total_mcm,
       count(*) FILTER (is_current) AS current_rows
FROM (SELECT *, true AS is_current FROM (FROM forecast_runs INTERSECT FROM merged)
      UNION ALL
      SELECT *, false FROM (FROM forecast_runs EXCEPT FROM merged))
GROUP BY zone_id, created_at
"""
