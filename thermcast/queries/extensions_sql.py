"""DuckDB reference queries for the custom model and custom metric examples."""

from thermcast.queries.common_sql import snap_to_zero
from thermcast.queries.reports_sql import FORECAST_ERRORS
from thermcast.queries.samples_sql import CHRONOLOGICAL_SPLIT, SCORABLE_HORIZON

CUSTOM_MODEL = f"""
WITH history AS ({CHRONOLOGICAL_SPLIT}), asked AS (
    SELECT zone_id, 'test' AS stage, gas_date, month, is_weekend FROM history WHERE split = 'test'
    UNION ALL
    SELECT zone_id, 'horizon', gas_date, month, is_weekend FROM ({SCORABLE_HORIZON})
)
SELECT zone_id, stage, gas_date, 'seasonal_mean' AS model_name,
       coalesce(like_days, all_days) AS predicted_mcm
FROM asked
JOIN (SELECT zone_id, avg(demand_mcm) AS all_days
      FROM history WHERE split = 'train' GROUP BY ALL) USING (zone_id)
LEFT JOIN (SELECT zone_id, month, is_weekend, avg(demand_mcm) AS like_days
           FROM history WHERE split = 'train' GROUP BY ALL) USING (zone_id, month, is_weekend)
"""

CUSTOM_METRIC = f"""
SELECT zone_id, model_name, metric, {snap_to_zero("score")} AS score
FROM (SELECT zone_id, model_name, unnest(['bias_mcm', 'median_abs_mcm', 'max_abs_mcm']) AS metric,
             unnest([avg(miss), median(abs(miss)), max(abs(miss))]) AS score
      FROM ({FORECAST_ERRORS}) GROUP BY zone_id, model_name)
"""
