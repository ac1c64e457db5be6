"""Backfill the warehouse tables with historical data from the gas and weather services."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from thermcast.operators import requests
from thermcast.operators.spans import filter_within_spans, zone_spans
from thermcast.operators.upsert import classify_upsert_effects
from thermcast.plans.loading import GAS_FEED, WEATHER_FEED, Feed, load_distinct
from thermcast.session import run_concurrently, materialize
from thermcast.settings import ZONE
from thermcast.sources.schemas import ZONES, TableSpec
from thermcast.sources.services import Service
from thermcast.sources.warehouse import Warehouse

_FAILURE_SCHEMA = (
    "zone_id bigint, location string, from_date date, to_date date, tries int,"
    " payload_id bigint, http_status int, outcome string"
)

# One table per feed, holding the requests that failed in its latest backfill.
FAILED_REQUEST_TABLES = {
    feed.name: TableSpec.flat(f"failed_{feed.name}_requests", _FAILURE_SCHEMA)
    for feed in (GAS_FEED, WEATHER_FEED)
}

_COUNT_COLUMNS = ("requests", "failed", "inserted", "replaced", "stale", "rows_after")


def fetch_gas(ranges_df: DataFrame, service: Service) -> DataFrame:
    """Return one resolved request per zone and month, with the response body if it is ``ok``."""
    requests_df = requests.build_monthly_requests(ranges_df)
    return requests.resolve_gas_requests(requests_df, service(requests_df))


def fetch_weather(ranges_df: DataFrame, service: Service) -> DataFrame:
    """Return one resolved archive request per zone and location."""
    requests_df = requests.build_location_requests(ranges_df)
    return requests.resolve_weather_requests(requests_df, service(requests_df))


def backfill(
    warehouse: Warehouse,
    gas_service: Service,
    weather_service: Service,
    today: date,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Fetch both feeds, load gas and then weather, and return a summary per zone and feed.

    Failed requests are skipped and recorded in ``FAILED_REQUEST_TABLES``. Loading is an upsert,
    so an interrupted backfill can be completed by rerunning it.
    """
    zones_df = warehouse.read(ZONES)
    ranges_df = requests.build_backfill_ranges(zones_df, today, start, end)
    response_dfs = [
        fetch_gas(ranges_df, gas_service),
        fetch_weather(ranges_df, weather_service),
    ]
    gas_df, weather_df = run_concurrently(
        warehouse.spark, [partial(materialize, df) for df in response_dfs]
    )
    gas_summary_df = _load_responses(warehouse, GAS_FEED, gas_df, zones_df)
    return gas_summary_df.unionByName(
        _load_responses(warehouse, WEATHER_FEED, weather_df, zones_df)
    )


def _load_responses(
    warehouse: Warehouse, feed: Feed, resolved_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    failed_df = resolved_df.filter("outcome != 'ok'")
    payloads_df = resolved_df.filter("outcome = 'ok'").select(*feed.payloads.columns)
    previous_state = warehouse.state(feed.table)
    incoming_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: load_distinct(warehouse, feed, payloads_df),
            lambda: warehouse.replace(FAILED_REQUEST_TABLES[feed.name], failed_df),
        ],
    )
    previous_df = warehouse.read_earlier(feed.table, previous_state, incoming_df)
    date_col = feed.table.dated_by
    previous_df = filter_within_spans(
        previous_df, zone_spans(incoming_df, date_col), date_col
    )
    event_dfs = [
        zones_df.selectExpr(ZONE, "'listed' as effect"),
        resolved_df.selectExpr(ZONE, "'requests' as effect"),
        failed_df.selectExpr(ZONE, "'failed' as effect"),
        classify_upsert_effects(previous_df, incoming_df, feed.table.key).select(
            ZONE, "effect"
        ),
        warehouse.read(feed.table).selectExpr(ZONE, "'rows_after' as effect"),
    ]
    return (
        reduce(DataFrame.unionByName, event_dfs)
        .groupBy(ZONE)
        .agg(
            *[
                count_if(col("effect") == name).alias(name)
                for name in ("listed", *_COUNT_COLUMNS)
            ]
        )
        .filter("listed > 0")
        .select(ZONE, lit(feed.name).alias("feed"), *_COUNT_COLUMNS)
    )
