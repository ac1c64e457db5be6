"""Parse the weather service's parallel hourly arrays into hourly rows and daily observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit

from thermcast.functions.dates import format_compact_date, parse_local_minute
from thermcast.functions.measures import finite_or_null
from thermcast.functions.text import with_strict_json
from thermcast.settings import ZONE

WEATHER_BODY_SCHEMA = (
    "struct<hourly:struct<time:array<string>,temperature_2m:array<double>,"
    "windspeed_10m:array<double>,precipitation:array<double>>>"
)

# Forecasts have no precipitation. Arrays of unequal length cannot be aligned, so they
# are rejected rather than padded.
_ALIGNED_HOURS_SQL = """
    if(array_size(time) = array_size(t2m_c) and array_size(time) = array_size(wind_ms)
           and (kind != 'archive' or array_size(time) = array_size(tp_mm)),
       arrays_zip(time, t2m_c, wind_ms, tp_mm), null)
"""


def with_hours(payloads: DataFrame) -> DataFrame:
    """Add ``hours``, an array with one struct per hour; null if the payload is invalid."""
    body = expr("if(http_status = 200, body, null)")
    return (
        with_strict_json(payloads, "_answer", body, WEATHER_BODY_SCHEMA)
        .selectExpr(
            "*",
            "_answer.hourly.time",
            "_answer.hourly.temperature_2m as t2m_c",
            "_answer.hourly.windspeed_10m as wind_ms",
            "if(kind = 'archive', _answer.hourly.precipitation, array()) as tp_mm",
        )
        .select(*payloads.columns, expr(_ALIGNED_HOURS_SQL).alias("hours"))
    )


def validate_hours(payloads: DataFrame) -> DataFrame:
    """Explode each payload into one row per hour, keeping all columns except ``body``.

    ``local_time`` is null if the timestamp cannot be parsed. An invalid payload yields one row
    with a ``reason``; a valid but empty one yields one row with neither hour nor reason.
    """
    passthrough_cols = [name for name in payloads.columns if name != "body"]
    return (
        with_hours(payloads)
        .selectExpr(
            *passthrough_cols,
            "case when http_status is distinct from 200 then 'bad_status'"
            "     when hours is null then 'bad_body' end as reason",
            "posexplode_outer(hours) as (position, hour)",
        )
        .select(
            *passthrough_cols,
            "reason",
            expr("position + 1").alias("hour_no"),
            parse_local_minute(col("hour.time")).alias("local_time"),
            *[
                finite_or_null(col(f"hour.{name}")).alias(name)
                for name in ("t2m_c", "wind_ms", "tp_mm")
            ],
        )
    )


def explode_hourly(payloads: DataFrame) -> DataFrame:
    """Return one row per parseable hour of each valid payload. Timestamps stay in local time."""
    return (
        validate_hours(payloads)
        .filter("local_time is not null")
        .select(
            "payload_id",
            "hour_no",
            ZONE,
            "location",
            "kind",
            "local_time",
            "t2m_c",
            "wind_ms",
            "tp_mm",
        )
    )


def filter_archive_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that contain observations rather than forecasts."""
    return payloads.filter("kind = 'archive'")


def validate_days(payloads: DataFrame) -> DataFrame:
    """Aggregate to one row per payload and local ``day``. The payloads must be deduplicated.

    Unparseable data is kept in a row with a null ``day``. Deduplication partitions the payloads
    by id, so the far more numerous hourly rows are averaged without a shuffle.
    """
    day = col("local_time").cast("date").alias("day")
    return (
        validate_hours(payloads)
        .groupBy("payload_id", ZONE, "location", "fetched_at", "reason", day)
        .agg(
            count("hour_no").cast("int").alias("hours"),
            avg("t2m_c").alias("t2m_c"),
            avg("wind_ms").alias("wind_ms"),
            coalesce(F.sum("tp_mm"), lit(0.0)).alias("tp_mm"),
        )
    )


def to_observations(validated_days: DataFrame) -> DataFrame:
    """Convert validated days to the weather table schema, with lead time 0 and null pressure."""
    return validated_days.filter("day is not null").select(
        "payload_id",
        ZONE,
        format_compact_date(col("day")).alias("run_date"),
        "location",
        lit(0).alias("step_hours"),
        "t2m_c",
        "wind_ms",
        "tp_mm",
        lit(None).cast("double").alias("msl_hpa"),
        col("fetched_at").alias("created_at"),
    )


def rejected_weather(validated_days: DataFrame) -> DataFrame:
    """Return invalid payloads, and valid ones with ``hours`` dropped for unparseable timestamps."""
    return validated_days.filter(
        "day is null and (reason is not null or hours > 0)"
    ).selectExpr(
        "payload_id",
        ZONE,
        "location",
        "coalesce(reason, 'bad_time') as reason",
        "if(reason is null, hours, null) as hours",
        "fetched_at",
    )
