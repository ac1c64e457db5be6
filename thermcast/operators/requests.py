"""Build backfill requests and resolve the outcome of each from its responses."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    date_add,
    expr,
    lit,
    min_by,
    posexplode,
    when,
)

from thermcast.functions.dates import years_before
from thermcast.operators.hourly import with_hours
from thermcast.operators.publications import with_gas_answer
from thermcast.operators.ranking import top_n_per_group
from thermcast.settings import BACKFILL_YEARS, HORIZON_DAYS, ZONE

RATE_LIMITED = 429
MAX_GAS_ATTEMPTS = 5

GAS_REQUEST_KEY = (ZONE, "from_date", "to_date")
WEATHER_REQUEST_KEY = (ZONE, "location", "kind", "from_date", "to_date")


def build_backfill_ranges(
    zones_df: DataFrame,
    today: date,
    start: date | None = None,
    end: date | None = None,
    years: int = BACKFILL_YEARS,
) -> DataFrame:
    """Return the ``from_date`` and ``to_date`` to fetch for each zone.

    ``start`` and ``end`` override every zone's configuration. A zone that does not configure both
    bounds defaults to the last ``years`` years, up to yesterday.
    """
    has_configured_range = expr(
        "backfill_start is not null and backfill_end is not null"
    )

    def resolve_bound(override: date | None, config_col: str, default: date):
        return (
            lit(override)
            if override
            else when(has_configured_range, col(config_col)).otherwise(lit(default))
        )

    return zones_df.select(
        ZONE,
        "locations",
        resolve_bound(start, "backfill_start", years_before(today, years)).alias(
            "from_date"
        ),
        resolve_bound(end, "backfill_end", today - timedelta(days=1)).alias("to_date"),
    )


def build_monthly_requests(ranges_df: DataFrame) -> DataFrame:
    """Build one gas request per calendar month. All start on the 1st; the last may end early."""
    return (
        ranges_df.selectExpr(
            ZONE, "trunc(from_date, 'month') as first_month", "to_date as range_end"
        )
        .filter("first_month <= range_end")
        .selectExpr(
            ZONE,
            "range_end",
            "explode(sequence(first_month, range_end, interval 1 month)) as from_date",
        )
        .selectExpr(
            ZONE, "from_date", "least(last_day(from_date), range_end) as to_date"
        )
    )


def build_location_requests(ranges_df: DataFrame, kind: str = "archive") -> DataFrame:
    """Build one weather request per zone and named location, keeping the first of any duplicates."""
    exploded_df = ranges_df.select(
        ZONE,
        lit(kind).alias("kind"),
        "from_date",
        "to_date",
        posexplode("locations").alias("_position", "_place"),
    )
    named_df = exploded_df.withColumn("location", col("_place.location")).dropna(
        subset="location"
    )
    deduped_df = named_df.groupBy(*WEATHER_REQUEST_KEY).agg(
        min_by("_place", "_position").alias("_place")
    )
    return deduped_df.select(*WEATHER_REQUEST_KEY, "_place.lat", "_place.lon")


def build_forecast_requests(
    zones_df: DataFrame, today: date | Column, days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one hourly forecast request per zone and location, for today and ``days`` days ahead."""
    date_range = {"from_date": lit(today), "to_date": date_add(lit(today), days)}
    return build_location_requests(zones_df.withColumns(date_range), "forecast")


def deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``. Duplicates are dropped map-side first, before any parsing."""
    return payloads_df.dropDuplicates(["payload_id"])


def _arrival_order():
    return [asc("fetched_at"), asc("payload_id")]


def resolve_gas_requests(
    requests_df: DataFrame, payloads_df: DataFrame, max_attempts: int = MAX_GAS_ATTEMPTS
) -> DataFrame:
    """Return each request with its ``tries``, its ``outcome`` and its final payload.

    A rate-limited response is retried; any other response is terminal. The final attempt is
    selected without the response bodies, which are then joined back on ``payload_id``.
    """
    responses_df = payloads_df.select(
        *GAS_REQUEST_KEY, "payload_id", "fetched_at", "http_status"
    ).distinct()
    request_window = Window.partitionBy(*GAS_REQUEST_KEY)
    terminal_attempt = when(~col("http_status").eqNullSafe(RATE_LIMITED), col("tries"))
    final_attempt = coalesce(
        F.min(terminal_attempt).over(request_window),
        F.max("tries").over(request_window),
    )
    final_responses_df = (
        top_n_per_group(
            responses_df, GAS_REQUEST_KEY, _arrival_order(), max_attempts, "tries"
        )
        .withColumn("_last_used", final_attempt)
        .filter("tries = _last_used")
        .join(requests_df, list(GAS_REQUEST_KEY), "left_semi")
    )
    bodies_df = deduplicate_payloads(
        payloads_df.filter("http_status = 200").select("payload_id", "body")
    )
    # Force a sort-merge join: JSON compresses so well that Spark would broadcast the bodies.
    resolved_df = with_gas_answer(
        final_responses_df.join(bodies_df.hint("merge"), "payload_id", "left")
    ).selectExpr(
        *payloads_df.columns,
        "tries",
        f"""case when http_status = {RATE_LIMITED} then 'rate_limited'
                 when http_status is distinct from 200 then 'failed'
                 when answer is null then 'bad_body'
                 else 'ok' end as outcome""",
    )
    return _with_missing_requests(
        resolved_df, requests_df.select(*GAS_REQUEST_KEY), payloads_df
    )


def resolve_weather_requests(
    requests_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    """Return each request with its first response, its ``outcome`` and the ``hours`` received."""
    requests_df = requests_df.select(*WEATHER_REQUEST_KEY)
    first_responses_df = top_n_per_group(
        payloads_df, WEATHER_REQUEST_KEY, _arrival_order(), 1, "tries"
    )
    resolved_df = with_hours(
        first_responses_df.hint("merge").join(requests_df, list(WEATHER_REQUEST_KEY))
    ).selectExpr(
        *payloads_df.columns,
        "tries",
        """case when http_status is distinct from 200 then 'failed'
                when hours is null then 'bad_body'
                else 'ok' end as outcome""",
        "array_size(hours) as hours",
    )
    return _with_missing_requests(resolved_df, requests_df, payloads_df)


def _with_missing_requests(
    resolved_df: DataFrame, requests_df: DataFrame, payloads_df: DataFrame
) -> DataFrame:
    response_keys_df = payloads_df.select(*requests_df.columns).distinct()
    missing_df = requests_df.join(response_keys_df, requests_df.columns, "left_anti")
    return resolved_df.unionByName(
        missing_df.selectExpr("*", "0 as tries", "'missing' as outcome"),
        allowMissingColumns=True,
    )
