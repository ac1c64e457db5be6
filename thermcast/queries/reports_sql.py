"""DuckDB reference SQL for the report queries."""

from thermcast.queries.common_sql import (
    ACTIVE_NOTICES,
    RUN_DAY,
    TODAY_SQL,
    round_decimal,
    snap_to_zero,
    to_utc,
)
from thermcast.queries.features_sql import (
    DAILY_PIVOT,
    DAILY_WEATHER,
    OUTAGE_TOTALS,
    PAST_HORIZON_FEATURES,
)


def _format_decimal(expr: str, places: int) -> str:
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {places})::VARCHAR"


ACTUALS_AND_FORECASTS = f"""
FROM (SELECT zone_id, gas_date, 'Actual' AS series, demand_mcm AS value_mcm
      FROM ({DAILY_PIVOT}) WHERE demand_mcm IS NOT NULL
      UNION ALL
      SELECT zone_id, gas_date, 'NGT Forecast', ngt_forecast_mcm
      FROM ({DAILY_PIVOT}) WHERE ngt_forecast_mcm IS NOT NULL
      UNION ALL
      SELECT zone_id, forecast_date,
             CASE model_name WHEN 'linear' THEN 'Linear Model' WHEN 'gbm' THEN 'GBM Model'
                             ELSE model_name END, forecast_demand_mcm
      FROM forecasts)
WHERE gas_date >= {TODAY_SQL} - 60
"""

LATEST_FORECASTS = """
SELECT * FROM forecasts QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY zone_id)
"""

NEXT_DAY_FORECASTS = f"SELECT * FROM forecasts WHERE forecast_date = {TODAY_SQL} + 1"

OUTLOOK = f"""
SELECT * EXCLUDE (created_at),
       row_number() OVER (PARTITION BY zone_id ORDER BY forecast_date, model_name)::INT AS row_no
FROM (SELECT * FROM forecasts QUALIFY created_at = max(created_at) OVER (PARTITION BY zone_id))
WHERE forecast_date >= {TODAY_SQL}
"""

MODEL_RANGE = f"""
SELECT zone_id, forecast_date, count(*)::INT AS model_count, min(forecast_demand_mcm) AS low_mcm,
       avg(forecast_demand_mcm) AS mean_mcm, max(forecast_demand_mcm) AS high_mcm,
       first(model_name ORDER BY forecast_demand_mcm, model_name) AS low_model,
       first(model_name ORDER BY forecast_demand_mcm DESC, model_name) AS high_model
FROM ({OUTLOOK}) WHERE forecast_demand_mcm IS NOT NULL GROUP BY ALL
"""

ACTIVE_OUTAGES = f"""
SELECT zone_id, notice_id, event_status, unavailable_capacity, event_start, event_stop,
       affected_asset_name, remarks,
       rank() OVER (PARTITION BY zone_id ORDER BY unavailable_capacity DESC NULLS LAST)::INT
           AS capacity_rank
FROM ({ACTIVE_NOTICES})
"""

TOP_OUTAGES = f"""
SELECT zone_id,
       row_number() OVER (PARTITION BY zone_id
                          ORDER BY unavailable_capacity DESC NULLS LAST, notice_id, event_start,
                                   event_stop, affected_asset_name)::INT AS place,
       notice_id, left(affected_asset_name, 30) AS asset,
       {_format_decimal("unavailable_capacity", 1)} AS capacity_text,
       strftime(event_start, '%Y-%m-%d') AS from_text, strftime(event_stop, '%Y-%m-%d') AS to_text
FROM ({ACTIVE_NOTICES}) QUALIFY place <= 8
"""

SUPPLY_VS_DEMAND = f"""
SELECT zone_id, gas_date, demand_mcm, supply_mcm, linepack
FROM ({DAILY_PIVOT}) WHERE gas_date >= {TODAY_SQL} - 30
"""

HDD_VS_DEMAND = f"""
SELECT zone_id, gas_date, avg_t2m, demand_mcm, hdd
FROM ({DAILY_PIVOT}) JOIN ({DAILY_WEATHER}) USING (zone_id, gas_date)
WHERE avg_t2m IS NOT NULL AND demand_mcm IS NOT NULL
"""

HDD_TREND_LINE = f"""
SELECT zone_id, point_no, low + (high - low) * point_no / 99 AS hdd,
       intercept + slope * (low + (high - low) * point_no / 99) AS trend_mcm, slope, intercept
FROM (SELECT zone_id, min(hdd) AS low, max(hdd) AS high, regr_slope(demand_mcm, hdd) AS slope,
             regr_intercept(demand_mcm, hdd) AS intercept, unnest(range(100))::INT AS point_no
      FROM ({HDD_VS_DEMAND}) GROUP BY zone_id HAVING count(*) > 5 AND min(hdd) < max(hdd))
"""

LATEST_EVALUATION = """
SELECT zone_id, model, rmse_mcm, mae_mcm, mape_pct, trained_at, train_rows, test_rows
FROM evaluations QUALIFY trained_at = max(trained_at) OVER (PARTITION BY zone_id)
"""

EVALUATION_PANEL = f"""
SELECT zone_id, model, {_format_decimal("rmse_mcm", 2)} AS rmse_text, {_format_decimal("mae_mcm", 2)} AS mae_text,
       {_format_decimal("mape_pct", 1)} || '%' AS mape_text
FROM ({LATEST_EVALUATION})
"""

LEADERBOARD = f"""
SELECT zone_id, model, trained_at, train_rmse_mcm, rmse_mcm, rmse_mcm - train_rmse_mcm AS gap_mcm,
       mape_pct, {_format_decimal("cv_rmse_mcm", 2)} || ' ± ' || {_format_decimal("cv_rmse_std", 2)} AS cv_text,
       rmse_mcm - train_rmse_mcm > rmse_mcm / 2 AS overfit,
       rank() OVER (PARTITION BY zone_id ORDER BY rmse_mcm NULLS LAST)::INT AS rmse_rank
FROM (SELECT DISTINCT * FROM evaluations
      QUALIFY trained_at = max(trained_at) OVER (PARTITION BY zone_id, model))
"""

KPI_SUMMARY = f"""
WITH cards AS (
    SELECT zone_id, forecast_date, strftime({to_utc("max(created_at)")}, '%Y-%m-%dT%H:%M') AS run_at,
           max(forecast_demand_mcm) FILTER (model_name = 'linear') AS linear_mcm,
           max(hdd) FILTER (model_name = 'linear') AS linear_hdd,
           max(avg_wind_ms) FILTER (model_name = 'linear') AS linear_wind_ms,
           max(forecast_demand_mcm) FILTER (model_name = 'gbm') AS gbm_mcm,
           max(hdd) FILTER (model_name = 'gbm') AS gbm_hdd,
           max(avg_wind_ms) FILTER (model_name = 'gbm') AS gbm_wind_ms
    FROM ({LATEST_FORECASTS}) GROUP BY ALL
)
SELECT zone_id, cards.* EXCLUDE (zone_id), coalesce(umm_count, 0) AS umm_count,
       coalesce(umm_capacity_unavailable, 0) AS umm_capacity_unavailable,
       CASE WHEN umm_capacity_unavailable > 100 THEN 'danger'
            WHEN umm_capacity_unavailable > 0 THEN 'warning' ELSE 'normal' END AS severity
FROM zones LEFT JOIN cards USING (zone_id) LEFT JOIN ({OUTAGE_TOTALS}) USING (zone_id)
"""


def _forecast_card_sql(model: str) -> str:
    return f"""
    SELECT zone_id, '{model}' AS card, {_format_decimal(f"{model}_mcm", 0)} || ' mcm/d' AS headline,
           'HDD ' || {_format_decimal(f"{model}_hdd", 1)} || ', wind ' || {_format_decimal(f"{model}_wind_ms", 1)}
               || ' m/s' AS detail
    FROM summary
    """


KPI_CARDS = f"""
WITH summary AS ({KPI_SUMMARY})
{_forecast_card_sql("linear")} UNION ALL {_forecast_card_sql("gbm")}
UNION ALL
SELECT zone_id, 'outages', umm_count::VARCHAR,
       format('{{:,}} mcm/d unavailable', round(umm_capacity_unavailable)::BIGINT) FROM summary
UNION ALL
SELECT zone_id, 'run', forecast_date::VARCHAR, 'Run at ' || run_at FROM summary
"""


def _forecast_errors_sql(forecasts_sql: str) -> str:
    return f"""
    SELECT *, forecast_demand_mcm - demand_mcm AS miss,
           100 * (forecast_demand_mcm - demand_mcm) / if(demand_mcm = 0, 1, abs(demand_mcm))
               AS miss_pct
    FROM {forecasts_sql}
    JOIN (SELECT *, gas_date AS forecast_date FROM ({DAILY_PIVOT})) USING (zone_id, forecast_date)
    WHERE forecast_demand_mcm IS NOT NULL AND demand_mcm IS NOT NULL
    """


FORECAST_ERRORS = _forecast_errors_sql("forecasts")

FORECAST_ACCURACY = f"""
SELECT zone_id, model_name, count(*) AS days, {round_decimal("sqrt(avg(miss ^ 2))", 2)} AS rmse_mcm,
       {round_decimal("avg(abs(miss))", 2)} AS mae_mcm, {round_decimal("avg(abs(miss_pct))", 1)} AS mape_pct
FROM ({FORECAST_ERRORS}) GROUP BY ALL
"""

OPERATOR_BENCHMARK = f"""
SELECT *, model_rmse_mcm / nullif(ngt_rmse_mcm, 0) AS rmse_ratio
FROM (SELECT zone_id, model_name, count(*) AS days, sqrt(avg(miss ^ 2)) AS model_rmse_mcm,
             avg(abs(miss)) AS model_mae_mcm,
             sqrt(avg((ngt_forecast_mcm - demand_mcm) ^ 2)) AS ngt_rmse_mcm,
             avg(abs(ngt_forecast_mcm - demand_mcm)) AS ngt_mae_mcm
      FROM ({FORECAST_ERRORS}) WHERE ngt_forecast_mcm IS NOT NULL GROUP BY ALL)
"""

ACCURACY_BY_LEAD = f"""
SELECT model_name, (forecast_date - {to_utc("created_at")}::DATE)::INT AS lead_days,
       count(*) AS pairs, count(DISTINCT zone_id) AS zone_count, sqrt(avg(miss ^ 2)) AS rmse_mcm,
       avg(abs(miss)) AS mae_mcm, avg(abs(miss_pct)) AS mape_pct
FROM ({_forecast_errors_sql("(SELECT DISTINCT * FROM forecast_runs)")}) GROUP BY ALL
"""

MODEL_DRIFT = f"""
WITH recent AS (
    SELECT zone_id, model_name, forecast_date, created_at, count(*) OVER last_30 AS days,
           sqrt(avg(miss ^ 2) OVER last_30) AS recent_rmse_mcm
    FROM ({FORECAST_ERRORS})
    WINDOW last_30 AS (PARTITION BY zone_id, model_name ORDER BY forecast_date
                       RANGE INTERVAL 29 DAYS PRECEDING)
)
SELECT recent.* EXCLUDE (created_at), trained_at, rmse_mcm AS test_rmse_mcm,
       recent_rmse_mcm / nullif(rmse_mcm, 0) AS drift_ratio
FROM recent LEFT JOIN (FROM evaluations WHERE rmse_mcm IS NOT NULL) logged
  ON logged.zone_id = recent.zone_id AND model = model_name AND trained_at <= created_at
QUALIFY row_number() OVER (PARTITION BY recent.zone_id, model_name, forecast_date
                           ORDER BY trained_at DESC, rmse_mcm) = 1
"""

WEATHER_ERROR_BY_LEAD = f"""
SELECT zone_id, lead_days, count(*) AS runs, avg(run.avg_t2m - seen.avg_t2m) AS t2m_bias,
       sqrt(avg((run.avg_t2m - seen.avg_t2m) ^ 2)) AS t2m_rmse,
       sqrt(avg((run.avg_wind_ms - seen.avg_wind_ms) ^ 2)) AS wind_rmse,
       avg(abs(run.hdd - seen.hdd)) AS hdd_mae
FROM ({PAST_HORIZON_FEATURES}) run JOIN ({DAILY_WEATHER}) seen USING (zone_id, gas_date)
GROUP BY ALL
"""

COLD_SPELLS = f"""
WITH cold AS (
    SELECT *, lag(gas_date) OVER (PARTITION BY zone_id ORDER BY gas_date)
                  IS DISTINCT FROM gas_date - 1 AS opens
    FROM ({HDD_VS_DEMAND}) WHERE round(hdd, 6) > 10
)
SELECT zone_id, min(gas_date) AS start_date, max(gas_date) AS end_date, count(*)::INT AS days,
       sum(hdd) AS total_hdd, avg(demand_mcm) AS mean_demand_mcm,
       max(demand_mcm) AS peak_demand_mcm,
       first(gas_date ORDER BY demand_mcm DESC, gas_date) AS peak_date
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY zone_id ORDER BY gas_date) AS spell FROM cold)
GROUP BY zone_id, spell HAVING count(*) >= 3
"""

OUTAGES_IN_FORCE = f"""
SELECT supplied.zone_id, gas_date, supply_mcm, count(notice_id) AS notices,
       count(*) FILTER (event_start::DATE = gas_date) AS started,
       coalesce(sum(unavailable_capacity), 0) AS capacity_mcm
FROM ({DAILY_PIVOT}) supplied LEFT JOIN ({ACTIVE_NOTICES}) notice
  ON notice.zone_id = supplied.zone_id AND gas_date >= event_start::DATE
 AND gas_date <= coalesce(event_stop::DATE, DATE 'infinity')
GROUP BY ALL
"""

MONTHLY_BALANCE = f"""
SELECT *, {snap_to_zero("supply_mcm - demand_mcm", 1e-6)} AS balance_mcm,
       {snap_to_zero("sum(supply_mcm - demand_mcm) OVER so_far", 1e-6)} AS running_balance_mcm
FROM (SELECT zone_id, date_trunc('month', gas_date)::DATE AS month_start, count(*)::INT AS days,
             sum(supply_mcm) AS supply_mcm, sum(demand_mcm) AS demand_mcm,
             count(*) FILTER (supply_mcm < demand_mcm)::INT AS short_days
      FROM ({DAILY_PIVOT}) WHERE supply_mcm + demand_mcm IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY zone_id ORDER BY month_start)
"""

HISTORY_GAPS = f"""
WITH known AS (
    SELECT zone_id, 'demand' AS feed, gas_date FROM ({DAILY_PIVOT}) WHERE demand_mcm IS NOT NULL
    UNION ALL
    SELECT zone_id, 'weather', gas_date FROM ({DAILY_WEATHER}) WHERE avg_t2m IS NOT NULL
), expected AS (
    SELECT zone_id, feed, unnest(range(first_day, {TODAY_SQL}, INTERVAL 1 DAY))::DATE AS gas_date
    FROM (SELECT zone_id, min(gas_date) AS first_day, unnest(['demand', 'weather']) AS feed
          FROM known GROUP BY zone_id)
)
SELECT zone_id, feed, min(gas_date) AS gap_start, max(gas_date) AS gap_end, count(*)::INT AS days
FROM (SELECT *, gas_date - row_number() OVER (PARTITION BY zone_id, feed ORDER BY gas_date)::INT
                    AS gap
      FROM (FROM expected EXCEPT FROM known))
GROUP BY zone_id, feed, gap
"""


def _percentile_bounds_sql(expr: str) -> str:
    return ", ".join(
        f"quantile_disc({expr}, [{(p - 1) / 100}, {(p + 1) / 100}]) AS p{p:02d}"
        for p in (5, 50, 95)
    )


# The three approximate reports can't be compared exactly, so these queries provide
# percentile bounds and exact counts for tolerance checks.
ERROR_PERCENTILE_LIMITS = f"""
SELECT model_name, date_trunc('month', forecast_date)::DATE AS month_start, count(*) AS pairs,
       {_percentile_bounds_sql("miss_pct")}
FROM ({FORECAST_ERRORS}) GROUP BY ALL
"""

DEMAND_PERCENTILE_LIMITS = f"""
SELECT floor(round(hdd, 6))::INT AS hdd_band, count(*) AS days,
       {_percentile_bounds_sql("demand_mcm / mean")}
FROM (SELECT *, avg(demand_mcm) OVER (PARTITION BY zone_id) AS mean FROM ({HDD_VS_DEMAND}))
WHERE mean > 0 GROUP BY ALL
"""

EXACT_WEATHER_COVERAGE = f"""
SELECT date_trunc('month', dated)::DATE AS month_start, count(*) AS observations,
       count(DISTINCT zone_id) AS zone_count, count(DISTINCT (zone_id, location)) AS location_count
FROM (SELECT *, {RUN_DAY} AS dated FROM weather)
WHERE step_hours = 0 AND t2m_c IS NOT NULL AND dated IS NOT NULL GROUP BY ALL
"""

BLEND_FORECASTS = f"""
WITH known AS (
    SELECT forecasts.*, demand_mcm, least(
               max({to_utc("created_at")}::DATE) OVER (PARTITION BY zone_id, forecast_date),
               forecast_date) AS cut_off
    FROM forecasts LEFT JOIN (SELECT *, gas_date AS forecast_date FROM ({DAILY_PIVOT}))
                   USING (zone_id, forecast_date)
    WHERE forecast_demand_mcm IS NOT NULL
), weighted AS (
    SELECT *, (SELECT 1 / greatest(avg((past.forecast_demand_mcm - past.demand_mcm) ** 2), 1e-6)
               FROM known past
               WHERE past.zone_id = known.zone_id AND past.model_name = known.model_name
                 AND known.cut_off - past.forecast_date BETWEEN 1 AND 60
               HAVING count(past.demand_mcm) > 0) AS weight
    FROM known
)
SELECT zone_id, forecast_date, count(*)::INT AS model_count, count(weight)::INT AS rated_models,
       coalesce(sum(weight * forecast_demand_mcm) / sum(weight), avg(forecast_demand_mcm))
           AS blend_mcm,
       demand_mcm
FROM weighted GROUP BY ALL
"""

HDD_SENSITIVITY = f"""
WITH scatter AS (
    SELECT *, date_trunc('month', gas_date)::DATE AS own_month FROM ({HDD_VS_DEMAND})
), lines AS (
    SELECT zone_id, month_start, count(*) AS days, regr_slope(demand_mcm, hdd) AS slope,
           regr_intercept(demand_mcm, hdd) AS intercept
    FROM (SELECT DISTINCT zone_id, own_month AS month_start FROM scatter)
    JOIN scatter USING (zone_id)
    WHERE date_diff('month', own_month, month_start) BETWEEN 0 AND 11
    GROUP BY ALL HAVING count(*) >= 30 AND round(max(hdd) - min(hdd), 6) >= 1
)
SELECT later.*, later.slope - earlier.slope AS slope_change
FROM lines AS later LEFT JOIN lines AS earlier
  ON later.zone_id = earlier.zone_id AND later.month_start = earlier.month_start + INTERVAL 1 YEAR
"""
