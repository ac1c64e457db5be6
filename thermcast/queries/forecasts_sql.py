"""DuckDB reference queries for saved models and forecasts."""

from thermcast.queries.common import TODAY
from thermcast.queries.common_sql import RUN_AT_SQL, round_decimal
from thermcast.queries.features_sql import (
    BUILD_FEATURES,
    HORIZON_FEATURES,
    WEATHER_FALLBACK,
)
from thermcast.queries.samples_sql import CHRONOLOGICAL_SPLIT, INPUT_COLUMNS
from thermcast.settings import MODEL_INPUTS


def _feature_value_sql(name_expr: str) -> str:
    return f"x[list_position({list(MODEL_INPUTS)}, {name_expr})]"


def _scoring_ctes(features_query: str) -> str:
    """Build the ``ensembles`` and ``predictions`` CTEs for rows keyed by zone, date and ``created_at``."""
    return f"""
    WITH RECURSIVE days AS (
        SELECT zone_id, gas_date, created_at, [{INPUT_COLUMNS}]::DOUBLE[] AS x
        FROM ({features_query}) WHERE hdd + avg_wind_ms + linepack IS NOT NULL
    ), nodes AS (
        SELECT zone_id, file_name, tree_no, generate_subscripts(tree, 1) - 1 AS node_no,
               unnest(tree) AS node
        FROM (SELECT zone_id, file_name, generate_subscripts(trees, 1) AS tree_no,
                     unnest(trees) AS tree
              FROM model_files WHERE file_name IN ('gbm.pkl', 'rf.pkl'))
    ), walk AS (
        SELECT days.*, file_name, tree_no, node FROM days JOIN nodes USING (zone_id)
        WHERE node_no = 0
        UNION ALL
        SELECT walk.* REPLACE (nodes.node AS node)
        FROM walk JOIN nodes
          ON walk.zone_id = nodes.zone_id AND walk.file_name = nodes.file_name
         AND walk.tree_no = nodes.tree_no
         AND node_no = CASE {_feature_value_sql("walk.node.feature")} <= walk.node.threshold
                       WHEN true THEN walk.node.low WHEN false THEN walk.node.high END
    ), ensembles AS (
        SELECT zone_id, gas_date, created_at, file_name, intercept, tree_count,
               sum(node.leaf) AS total, avg(node.leaf) AS mean_mcm,
               stddev_pop(node.leaf) AS std_mcm, min(node.leaf) AS low_mcm,
               max(node.leaf) AS high_mcm
        FROM walk JOIN (SELECT zone_id, file_name, intercept, len(trees)::INT AS tree_count
                        FROM model_files) USING (zone_id, file_name)
        WHERE node.feature IS NULL GROUP BY ALL HAVING count(node.leaf) = tree_count
    ), contributions AS (
        SELECT *, term.coef * ({_feature_value_sql("term.feature")} - term.mean) / nullif(term.scale, 0) AS part
        FROM days JOIN (SELECT zone_id, intercept, unnest(terms) AS term
                        FROM model_files WHERE file_name = 'linear.pkl') USING (zone_id)
    ), predictions AS (
        FROM (SELECT zone_id, gas_date, created_at, 'linear' AS model_name,
                     max(intercept) + sum(part) AS predicted_mcm
              FROM contributions GROUP BY ALL HAVING count(part) = count(*)
              UNION ALL
              SELECT zone_id, gas_date, created_at, replace(file_name, '.pkl', ''),
                     if(file_name = 'rf.pkl', mean_mcm, intercept + total) FROM ensembles)
        WHERE predicted_mcm IS NOT NULL
    )
    """


def forecasts_sql_for_horizon(horizon_query: str) -> str:
    return f"""
    {_scoring_ctes(horizon_query)}
    SELECT zone_id, gas_date AS forecast_date, model_name,
           {round_decimal("predicted_mcm", 2)} AS forecast_demand_mcm, {round_decimal("x[1]", 2)} AS hdd,
           {round_decimal("x[2]", 2)} AS avg_wind_ms, created_at
    FROM predictions JOIN days USING (zone_id, gas_date, created_at)
    """


def upsert_forecasts_sql(staged_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (staged)
    FROM (SELECT *, 0 AS staged FROM forecasts UNION ALL BY NAME SELECT *, 1 AS staged FROM {staged_table})
    QUALIFY row_number() OVER (PARTITION BY zone_id, forecast_date, model_name
                               ORDER BY created_at DESC, staged DESC) = 1
    """


def _with_created_at(query: str) -> str:
    return f"SELECT *, {RUN_AT_SQL} AS created_at FROM ({query})"


SCORE_MODELS = f"""
{_scoring_ctes(_with_created_at(BUILD_FEATURES))}
SELECT zone_id, gas_date, model_name, predicted_mcm FROM predictions
"""

RUN_FORECAST = forecasts_sql_for_horizon(_with_created_at(HORIZON_FEATURES))

FOREST_SPREAD = f"""
{_scoring_ctes(_with_created_at(HORIZON_FEATURES))}
SELECT zone_id, gas_date AS forecast_date, tree_count, mean_mcm, std_mcm, low_mcm, high_mcm
FROM ensembles WHERE file_name = 'rf.pkl'
"""

MERGE_FORECASTS = upsert_forecasts_sql("forecast_runs")

VERSION_RETENTION = r"""
SELECT *, row_number() OVER newest_first::INT AS age_rank,
       row_number() OVER newest_first > 3 AS expired
FROM (SELECT zone_id, file_name, split_part(file_name, '_', 1) AS model,
             left(split_part(file_name, '_', 2), 15) AS version
      FROM model_files WHERE regexp_full_match(file_name, '(linear|gbm|rf|lstm)_\d{8}T\d{6}\.pkl'))
WINDOW newest_first AS (PARTITION BY zone_id, model ORDER BY version DESC)
"""

MODEL_VERSIONS = f"""
SELECT zone_id, model, coalesce(versions, 0) AS versions, newest_version,
       current_since IS NOT NULL AS has_current, current_since
FROM (SELECT zone_id, model, count(*) AS versions, max(version) AS newest_version
      FROM ({VERSION_RETENTION}) GROUP BY ALL)
FULL JOIN (SELECT zone_id, replace(file_name, '.pkl', '') AS model, modified_at AS current_since
           FROM model_files WHERE file_name IN ('linear.pkl', 'gbm.pkl', 'rf.pkl', 'lstm.pkl'))
USING (zone_id, model)
"""

MISSING_FORECASTS = f"""
WITH horizon AS ({HORIZON_FEATURES})
SELECT zone_id, forecast_date, model_name,
       CASE WHEN (zone_id, model_name || '.pkl')
                 NOT IN (SELECT (zone_id, file_name) FROM model_files) THEN 'no_model'
            WHEN source IS NULL THEN 'no_weather'
            WHEN gas_date IS NULL THEN 'day_missing'
            WHEN hdd + avg_wind_ms IS NULL THEN 'incomplete_weather'
            ELSE 'damaged_model' END AS reason,
       source
FROM (SELECT zone_id, DATE '{TODAY}' + lead::INT AS forecast_date, model_name
      FROM zones, range(1, 8) AS leads(lead), unnest(['linear', 'gbm', 'rf']) AS models(model_name))
ANTI JOIN ({RUN_FORECAST}) USING (zone_id, forecast_date, model_name)
LEFT JOIN (SELECT DISTINCT zone_id, source FROM ({WEATHER_FALLBACK})) USING (zone_id)
LEFT JOIN (SELECT *, gas_date AS forecast_date FROM horizon) USING (zone_id, forecast_date)
"""

# Reuse ``created_at`` as the scenario key, because the scoring CTEs group by that column.
_SCENARIO_FEATURES = f"""
SELECT * REPLACE (
           if(avg_t2m IS NULL, NULL, greatest(0, 15.5 - (avg_t2m + t2m_shift))) AS hdd,
           if(wind_shift != 0 AND avg_wind_ms + wind_shift < 0, 0, avg_wind_ms + wind_shift)
               AS avg_wind_ms),
       [t2m_shift, wind_shift]::INT[] AS created_at
FROM ({HORIZON_FEATURES}), range(-5, 6) AS colder(t2m_shift), range(-5, 6, 5) AS calmer(wind_shift)
"""

WEATHER_SCENARIOS = f"""
{_scoring_ctes(_SCENARIO_FEATURES)}
SELECT zone_id, gas_date AS forecast_date, model_name, created_at[1] AS t2m_shift,
       created_at[2] AS wind_shift, x[1] AS hdd, x[2] AS avg_wind_ms, predicted_mcm,
       predicted_mcm - max(predicted_mcm) FILTER (created_at = [0, 0])
           OVER (PARTITION BY zone_id, gas_date, model_name) AS change_mcm
FROM predictions JOIN days USING (zone_id, gas_date, created_at)
QUALIFY change_mcm IS NOT NULL
"""

_TEST_DAYS = f"""
SELECT *, count(*) OVER (PARTITION BY zone_id)::INT AS test_rows, [{INPUT_COLUMNS}]::DOUBLE[] AS own
FROM ({CHRONOLOGICAL_SPLIT}) WHERE split = 'test'
"""

_PERMUTED_INPUT_COLUMNS = ", ".join(
    f"if(input_no = {position}, other, own)[{position}] AS {name}"
    for position, name in enumerate(MODEL_INPUTS, start=1)
)

_PERMUTED_FEATURES = f"""
SELECT zone_id, gas_date, [turn, input_no]::INT[] AS created_at, {_PERMUTED_INPUT_COLUMNS}
FROM (SELECT *, coalesce(lead(own) OVER ring, first_value(own) OVER ring) AS other
      FROM ({_TEST_DAYS}), range(1, 4) AS turns(turn)
      WINDOW ring AS (PARTITION BY zone_id, turn ORDER BY md5(concat(turn, ' ', gas_date)))),
     range(7) AS numbers(input_no)
WHERE input_no > 0 OR turn = 1
"""

INPUT_RELIANCE = f"""
{_scoring_ctes(_PERMUTED_FEATURES)}, errors AS (
    SELECT zone_id, model_name, test_rows, created_at[2] AS input_no, count(*) AS scored,
           sqrt(avg((predicted_mcm - demand_mcm) ** 2)) AS error
    FROM predictions JOIN ({_TEST_DAYS}) USING (zone_id, gas_date) GROUP BY ALL
), whole AS (
    SELECT zone_id, model_name, arg_min(error, input_no) AS rmse_mcm
    FROM errors GROUP BY ALL HAVING sum(scored) = (1 + 3 * 6) * max(test_rows)
)
SELECT zone_id, model_name, {list(MODEL_INPUTS)}[input_no] AS feature, test_rows AS days, rmse_mcm,
       error AS shuffled_rmse_mcm, error - rmse_mcm AS added_mcm,
       row_number() OVER (PARTITION BY zone_id, model_name
                          ORDER BY round(error - rmse_mcm, 6) DESC, input_no)::INT AS place
FROM errors JOIN whole USING (zone_id, model_name) WHERE input_no > 0
"""
