"""DuckDB reference SQL for the splitting, scaling and windowing queries."""

from thermcast.queries.common_sql import TODAY_SQL, snap_to_zero
from thermcast.queries.features_sql import BUILD_FEATURES, HORIZON_FEATURES
from thermcast.settings import MODEL_INPUTS, TARGET

INPUT_COLUMNS = ", ".join(MODEL_INPUTS)
_COMPLETE_ROW_FILTER = "demand_mcm + hdd + avg_wind_ms + linepack IS NOT NULL"

TRAINING_READINESS = f"""
SELECT zone_id, count(gas_date) AS feature_rows,
       count(gas_date) - count(demand_mcm) AS no_demand, count(gas_date) - count(hdd) AS no_hdd,
       count(gas_date) - count(avg_wind_ms) AS no_wind,
       count(gas_date) - count(linepack) AS no_linepack,
       count(*) FILTER ({_COMPLETE_ROW_FILTER}) AS complete_rows,
       min(gas_date) FILTER ({_COMPLETE_ROW_FILTER}) AS first_date,
       max(gas_date) FILTER ({_COMPLETE_ROW_FILTER}) AS last_date,
       count(*) FILTER ({_COMPLETE_ROW_FILTER}) >= 60 AS ready
FROM zones FULL JOIN ({BUILD_FEATURES}) USING (zone_id) GROUP BY ALL
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT zone_id, gas_date, row_no, if(row_no <= n * 8 // 10, 'train', 'test') AS split,
       {INPUT_COLUMNS}, demand_mcm
FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY gas_date)::INT AS row_no,
             count(*) OVER (PARTITION BY zone_id) AS n
      FROM ({BUILD_FEATURES}) WHERE {_COMPLETE_ROW_FILTER})
WHERE n >= 60
"""

EXPANDING_FOLDS = f"""
SELECT zone_id, fold, gas_date, if(row_no <= n - (6 - fold) * (n // 6), 'train', 'valid') AS role
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold
      FROM (SELECT *, count(*) OVER (PARTITION BY zone_id) AS n FROM ({CHRONOLOGICAL_SPLIT})))
WHERE row_no <= n - (5 - fold) * (n // 6)
"""

CONTIGUOUS_FOLDS = f"""
SELECT zone_id, gas_date, ntile(5) OVER (PARTITION BY zone_id ORDER BY gas_date)::INT AS fold
FROM ({CHRONOLOGICAL_SPLIT}) WHERE split = 'train'
"""


def _z_score_sql(column: str) -> str:
    def train_stat_sql(agg_func: str) -> str:
        return (
            f"{agg_func}({column}) FILTER (split = 'train') OVER (PARTITION BY zone_id)"
        )

    scale = f"if({train_stat_sql('min')} = {train_stat_sql('max')}, 1, {train_stat_sql('stddev_pop')})"
    z_score = f"({column} - {train_stat_sql('avg')}) / {scale}"
    return f"{snap_to_zero(z_score)} AS z_{column}"


STANDARDIZE_FEATURES = f"""
SELECT zone_id, gas_date, split, {", ".join(map(_z_score_sql, (*MODEL_INPUTS, TARGET)))}
FROM ({CHRONOLOGICAL_SPLIT})
"""


def _sliding_windows_sql(source_sql: str) -> str:
    return f"""
    SELECT *, min(gas_date) OVER earlier AS first_date, max(gas_date) OVER earlier AS last_date,
           list([{INPUT_COLUMNS}]::FLOAT[]) OVER earlier AS inputs
    FROM ({source_sql})
    WINDOW earlier AS (PARTITION BY zone_id ORDER BY gas_date
                       ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 14
    """


SLIDING_SEQUENCES = f"""
SELECT zone_id, gas_date, first_date, last_date, inputs, demand_mcm
FROM ({_sliding_windows_sql(CHRONOLOGICAL_SPLIT)}) WHERE split = 'train'
"""

SCORABLE_HORIZON = (
    f"SELECT * FROM ({HORIZON_FEATURES}) WHERE hdd + avg_wind_ms IS NOT NULL"
)

_HISTORY_AND_HORIZON = f"""
SELECT zone_id, gas_date, {INPUT_COLUMNS} FROM ({CHRONOLOGICAL_SPLIT}) WHERE gas_date <= {TODAY_SQL}
UNION ALL
SELECT zone_id, gas_date, {INPUT_COLUMNS} FROM ({SCORABLE_HORIZON})
WHERE zone_id IN (SELECT zone_id FROM ({CHRONOLOGICAL_SPLIT})
                  WHERE row_no = 14 AND gas_date <= {TODAY_SQL})
"""

CONTEXT_SEQUENCES = f"""
SELECT zone_id, 'test' AS stage, gas_date, first_date, last_date, inputs
FROM ({_sliding_windows_sql(CHRONOLOGICAL_SPLIT)}) WHERE split = 'test'
UNION ALL
SELECT zone_id, 'horizon', gas_date, first_date, last_date, inputs
FROM ({_sliding_windows_sql(_HISTORY_AND_HORIZON)}) WHERE gas_date > {TODAY_SQL}
"""
