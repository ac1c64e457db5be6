"""DuckDB reference SQL for the ingest queries."""

from thermcast.queries.common_sql import RUN_DAY, TODAY_SQL, to_utc

_BACKFILL_RANGES = f"""
SELECT zone_id, locations,
       coalesce(CASE WHEN backfill_end IS NOT NULL THEN backfill_start END,
                ({TODAY_SQL} - INTERVAL 3 YEAR)::DATE) AS from_date,
       coalesce(CASE WHEN backfill_start IS NOT NULL THEN backfill_end END,
                {TODAY_SQL} - 1) AS to_date
FROM zones
"""

MONTH_CHUNKS = f"""
SELECT zone_id, first_day::DATE AS from_date, least(last_day(first_day), to_date) AS to_date
FROM (SELECT zone_id, to_date,
             unnest(generate_series(date_trunc('month', from_date)::TIMESTAMP, to_date::TIMESTAMP,
                                    INTERVAL 1 MONTH)) AS first_day
      FROM ({_BACKFILL_RANGES}))
"""


def _json_type_check_sql(path: str, *allowed_types: str) -> str:
    return f"list_has_all({[*allowed_types, 'NULL']}, json_type(doc, '{path}'))"


_GAS_RESPONSES = f"""
SELECT *, coalesce(http_status = 200 AND json_type(doc) = 'ARRAY'
                   AND {_json_type_check_sql("$[*]", "OBJECT")}
                   AND {_json_type_check_sql("$[*].publications", "ARRAY")}
                   AND {_json_type_check_sql("$[*].publications[*]", "OBJECT")}, false) AS usable
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM gas_payloads)
"""

READ_PUBLICATIONS = f"""
WITH tried AS (
    SELECT *, row_number() OVER (PARTITION BY zone_id, from_date, to_date
                                 ORDER BY fetched_at, payload_id) AS try_no
    FROM ({_GAS_RESPONSES}) QUALIFY try_no <= 5
), ended AS (
    SELECT * FROM tried
    QUALIFY row_number() OVER (PARTITION BY zone_id, from_date, to_date
                               ORDER BY if(http_status = 429, 100 - try_no, try_no)) = 1
)
SELECT zone_id, from_date, to_date, coalesce(try_no, 0)::INT AS tries, payload_id,
       CASE WHEN payload_id IS NULL THEN 'missing'
            WHEN http_status = 429 THEN 'rate_limited'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN usable THEN 'ok' ELSE 'bad_body' END AS outcome
FROM ({MONTH_CHUNKS}) LEFT JOIN ended USING (zone_id, from_date, to_date)
"""

_GAS_RECORDS = rf"""
WITH publications AS (
    SELECT payload_id, zone_id, fetched_at, unnest(items) AS publication,
           generate_subscripts(items, 1) AS publication_no
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM ({_GAS_RESPONSES}) WHERE usable)
), records AS (
    SELECT payload_id, zone_id, fetched_at, publication_no, publication_id,
           unnest(items) AS record, generate_subscripts(items, 1) AS inner_no
    FROM (SELECT *, publication ->> 'publicationId' AS publication_id,
                 json_extract(publication, '$.publications[*]') AS items FROM publications)
)
SELECT payload_id, zone_id, fetched_at, publication_id,
       row_number() OVER (PARTITION BY payload_id ORDER BY publication_no, inner_no)::INT
           AS record_no,
       record ->> 'applicableFor' AS applicable_for,
       record ->> 'value' AS value_text,
       CASE WHEN regexp_full_match(applicable_for,
                                   '\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(applicable_for AS TIMESTAMP) END AS applicable_at,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(value_text AS DOUBLE))
            THEN try_cast(value_text AS DOUBLE) END AS value
FROM records
"""

FLATTEN_PUBLICATIONS = f"""
SELECT payload_id, record_no, zone_id, applicable_at,
       CASE publication_id WHEN 'PUBOB637' THEN 'actual_demand'
                           WHEN 'PUBOB28' THEN 'demand_forecast'
                           WHEN 'PUBOB692' THEN 'total_supply'
                           WHEN 'PUBOB693' THEN 'linepack'
                           ELSE coalesce(publication_id, '') END AS data_item,
       value, 'mcm/d' AS unit, fetched_at AS created_at
FROM ({_GAS_RECORDS}) WHERE applicable_at IS NOT NULL AND value IS NOT NULL
"""

REJECTED_READINGS = f"""
SELECT payload_id, record_no, zone_id, publication_id, applicable_for,
       CASE WHEN coalesce(applicable_for, '') = '' THEN 'no_date'
            WHEN value_text IS NULL THEN 'no_value'
            WHEN applicable_at IS NULL THEN 'bad_date' ELSE 'bad_value' END AS reason
FROM ({_GAS_RECORDS}) WHERE applicable_at IS NULL OR value IS NULL
UNION ALL
SELECT payload_id, 0, zone_id, NULL, NULL, if(http_status = 200, 'bad_body', 'bad_status')
FROM ({_GAS_RESPONSES}) WHERE NOT usable
"""

LOAD_GAS_READINGS = f"""
SELECT zone_id, applicable_at, data_item, value, unit, created_at
FROM (FROM gas_readings UNION ALL BY NAME FROM ({FLATTEN_PUBLICATIONS}))
QUALIFY row_number() OVER (PARTITION BY zone_id, applicable_at, data_item
                           ORDER BY created_at DESC, payload_id DESC NULLS LAST, record_no DESC) = 1
"""

READING_REVISIONS = f"""
SELECT zone_id, applicable_at, data_item, was.value AS old_value, loaded.value AS new_value,
       loaded.value - was.value AS change,
       was.created_at AS old_created_at, loaded.created_at AS new_created_at
FROM gas_readings was JOIN ({LOAD_GAS_READINGS}) loaded USING (zone_id, applicable_at, data_item)
WHERE was.value IS DISTINCT FROM loaded.value
"""


def _hourly_array_check_sql(field: str) -> str:
    return f"""(json_type(doc, '$.hourly.{field}') = 'ARRAY'
        AND json_array_length(doc, '$.hourly.{field}') = json_array_length(doc, '$.hourly.time')
        AND {_json_type_check_sql(f"$.hourly.{field}[*]", "DOUBLE", "BIGINT", "UBIGINT")})"""


WEATHER_RESPONSES = f"""
SELECT *, coalesce(http_status = 200 AND json_type(doc, '$.hourly.time') = 'ARRAY'
                   AND {_hourly_array_check_sql("temperature_2m")}
                   AND {_hourly_array_check_sql("windspeed_10m")}
                   AND (kind <> 'archive' OR {_hourly_array_check_sql("precipitation")}),
                   false) AS usable
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM weather_payloads)
"""


def _weather_outcomes_sql(ranges_sql: str, kind: str) -> str:
    return f"""
    WITH requests AS (
        SELECT DISTINCT zone_id, place.location, from_date, to_date
        FROM (SELECT *, unnest(locations) AS place FROM ({ranges_sql})) WHERE place.location IS NOT NULL
    ), answers AS (
        SELECT * FROM ({WEATHER_RESPONSES}) WHERE kind = '{kind}'
        QUALIFY row_number() OVER (PARTITION BY zone_id, location, from_date, to_date
                                   ORDER BY fetched_at, payload_id) = 1
    )
    SELECT zone_id, location, from_date, to_date, payload_id,
           CASE WHEN payload_id IS NULL THEN 'missing'
                WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                WHEN usable THEN 'ok' ELSE 'bad_body' END AS outcome,
           CASE WHEN usable THEN json_array_length(doc, '$.hourly.time')::INT END AS hours
    FROM requests LEFT JOIN answers USING (zone_id, location, from_date, to_date)
    """


READ_WEATHER_PAYLOADS = _weather_outcomes_sql(_BACKFILL_RANGES, "archive")

READ_WEATHER_FORECASTS = _weather_outcomes_sql(
    f"SELECT *, {TODAY_SQL} AS from_date, {TODAY_SQL} + 7 AS to_date FROM zones",
    "forecast",
)

_HOURLY_RECORDS = rf"""
SELECT *, CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d')
               THEN try_strptime(time_text, '%Y-%m-%dT%H:%M') END AS local_time
FROM (SELECT payload_id, zone_id, location, kind, fetched_at,
             generate_subscripts(doc ->> '$.hourly.time[*]', 1)::INT AS hour_no,
             unnest(doc ->> '$.hourly.time[*]') AS time_text,
             unnest(doc ->> '$.hourly.temperature_2m[*]')::DOUBLE AS t2m_c,
             unnest(doc ->> '$.hourly.windspeed_10m[*]')::DOUBLE AS wind_ms,
             unnest(if(kind = 'archive', doc ->> '$.hourly.precipitation[*]', []))::DOUBLE AS tp_mm
      FROM ({WEATHER_RESPONSES}) WHERE usable)
"""

EXPLODE_HOURLY = f"""
SELECT payload_id, hour_no, zone_id, location, kind, local_time, t2m_c, wind_ms, tp_mm
FROM ({_HOURLY_RECORDS}) WHERE local_time IS NOT NULL
"""

HOURLY_TO_DAILY = f"""
SELECT payload_id, zone_id, strftime(local_time, '%Y%m%d') AS run_date, location, 0 AS step_hours,
       avg(t2m_c) AS t2m_c, avg(wind_ms) AS wind_ms, coalesce(sum(tp_mm), 0) AS tp_mm,
       NULL::DOUBLE AS msl_hpa, fetched_at AS created_at
FROM ({_HOURLY_RECORDS}) WHERE kind = 'archive' AND local_time IS NOT NULL GROUP BY ALL
"""

REJECTED_WEATHER = f"""
SELECT payload_id, zone_id, location, 'bad_time' AS reason, count(*)::INT AS hours
FROM ({_HOURLY_RECORDS}) WHERE kind = 'archive' AND local_time IS NULL GROUP BY ALL
UNION ALL
SELECT payload_id, zone_id, location, if(http_status = 200, 'bad_body', 'bad_status'), NULL
FROM ({WEATHER_RESPONSES}) WHERE kind = 'archive' AND NOT usable
"""

LOAD_WEATHER = f"""
SELECT zone_id, run_date, location, step_hours, t2m_c, wind_ms, tp_mm, msl_hpa, created_at
FROM (FROM weather UNION ALL BY NAME FROM ({HOURLY_TO_DAILY}))
QUALIFY row_number() OVER (PARTITION BY zone_id, run_date, location, step_hours
                           ORDER BY created_at DESC, payload_id DESC NULLS LAST) = 1
"""


def _backfill_summary_sql(
    feed: str, outcomes_sql: str, incoming_sql: str, table: str, key: str
) -> str:
    return f"""
    SELECT zone_id, '{feed}' AS feed,
           coalesce(COLUMNS(['requests', 'failed', 'inserted', 'replaced', 'stale']), 0),
           coalesce(rows_before, 0) + coalesce(effects.inserted, 0) AS rows_after
    FROM zones
    LEFT JOIN (SELECT zone_id, count(*) AS requests, count(*) FILTER (outcome <> 'ok') AS failed
               FROM ({outcomes_sql}) GROUP BY ALL) USING (zone_id)
    LEFT JOIN (SELECT zone_id, count(*) FILTER (created_at IS NULL) AS inserted,
                      count(*) FILTER (created_at <= offered_at) AS replaced,
                      count(*) FILTER (created_at > offered_at) AS stale
               FROM (SELECT {key}, max(created_at) AS offered_at FROM ({incoming_sql})
                     WHERE payload_id IN (SELECT payload_id FROM ({outcomes_sql}) WHERE outcome = 'ok')
                     GROUP BY ALL)
               LEFT JOIN {table} USING ({key}) GROUP BY ALL) effects USING (zone_id)
    LEFT JOIN (SELECT zone_id, count(*) AS rows_before FROM {table} GROUP BY ALL) USING (zone_id)
    """


_GAS_KEY = "zone_id, applicable_at, data_item"
_WEATHER_KEY = "zone_id, run_date, location, step_hours"

BACKFILL = f"""
{_backfill_summary_sql("gas", READ_PUBLICATIONS, FLATTEN_PUBLICATIONS, "gas_readings", _GAS_KEY)}
UNION ALL
{_backfill_summary_sql("weather", READ_WEATHER_PAYLOADS, HOURLY_TO_DAILY, "weather", _WEATHER_KEY)}
"""

SCAN_TABLES = f"""
SELECT table_name, zone_id, count(*) AS row_count, count(*) - count(dated) AS undated_rows,
       min(dated) AS first_date, max(dated) AS last_date, max(written) AS last_written
FROM (SELECT 'gas_readings' AS table_name, zone_id, applicable_at::DATE AS dated,
             created_at AS written FROM gas_readings
      UNION ALL SELECT 'weather', zone_id, {RUN_DAY}, created_at FROM weather
      UNION ALL SELECT 'outages', zone_id, event_start::DATE, NULL FROM outages
      UNION ALL SELECT 'forecasts', zone_id, forecast_date, created_at FROM forecasts
      UNION ALL SELECT 'evaluations', zone_id, {to_utc("trained_at")}::DATE, trained_at
                FROM evaluations)
GROUP BY ALL
"""
