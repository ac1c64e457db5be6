"""Ingestion queries: build requests, parse responses and upsert the stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermcast.operators import hourly, publications, requests
from thermcast.plans import backfill as backfilling
from thermcast.plans.loading import GAS_FEED, WEATHER_FEED, Feed, load
from thermcast.queries.common import TODAY, read_tables
from thermcast.reports import quality
from thermcast.session import run_concurrently
from thermcast.sources.schemas import (
    GAS_PAYLOADS,
    GAS_READINGS,
    STORED_TABLES,
    WEATHER_PAYLOADS,
    ZONES,
)
from thermcast.sources.services import replay
from thermcast.sources.tables import check_schema, read_table
from thermcast.sources.warehouse import Warehouse

_WEATHER_OUTCOME_COLUMNS = (
    "zone_id",
    "location",
    "from_date",
    "to_date",
    "payload_id",
    "outcome",
    "hours",
)


def _get_backfill_ranges(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    return requests.build_backfill_ranges(read_table(spark, data_dir, ZONES), today)


def month_chunks(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Split each zone's backfill range into one gas request per calendar month."""
    return requests.build_monthly_requests(_get_backfill_ranges(spark, data_dir, today))


def read_publications(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the outcome of each gas request, replaying landed payloads as API responses."""
    service = replay(read_table(spark, data_dir, GAS_PAYLOADS))
    outcomes_df = backfilling.fetch_gas(
        _get_backfill_ranges(spark, data_dir, today), service
    )
    return outcomes_df.select(
        *requests.GAS_REQUEST_KEY, "tries", "payload_id", "outcome"
    )


def read_weather_payloads(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the outcome of each weather archive request, replaying landed payloads as API responses."""
    service = replay(read_table(spark, data_dir, WEATHER_PAYLOADS))
    outcomes_df = backfilling.fetch_weather(
        _get_backfill_ranges(spark, data_dir, today), service
    )
    return outcomes_df.select(*_WEATHER_OUTCOME_COLUMNS)


def read_weather_forecasts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the outcome of each location's request for the coming week's hourly forecast."""
    zones_df, payloads_df = read_tables(spark, data_dir, ZONES, WEATHER_PAYLOADS)
    requests_df = requests.build_forecast_requests(zones_df, today)
    return requests.resolve_weather_requests(requests_df, payloads_df).select(
        *_WEATHER_OUTCOME_COLUMNS
    )


def _validate_payloads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return feed.check(feed.to_load(read_table(spark, data_dir, feed.payloads)))


def flatten_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed gas payloads into one typed reading per valid record."""
    return publications.valid_readings(_validate_payloads(spark, data_dir, GAS_FEED))


def _load_and_read_quarantine(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir)
    warehouse.replace(
        feed.quarantine, feed.rejected(_validate_payloads(spark, data_dir, feed))
    )
    return warehouse.read(feed.quarantine).drop("fetched_at")


def rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid gas payloads and records to the quarantine table and return it."""
    return _load_and_read_quarantine(spark, data_dir, GAS_FEED)


def rejected_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archive payloads that are unusable or have invalid timestamps and return the table."""
    return _load_and_read_quarantine(spark, data_dir, WEATHER_FEED)


def explode_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the landed weather payloads into one row per location and hour."""
    payloads_df = read_table(spark, data_dir, WEATHER_PAYLOADS)
    return hourly.explode_hourly(requests.deduplicate_payloads(payloads_df))


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the landed weather archive payloads into daily observations."""
    return hourly.to_observations(_validate_payloads(spark, data_dir, WEATHER_FEED))


def _load_and_read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir)
    load(warehouse, feed)
    return warehouse.read(feed.table)


def load_gas_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed gas payloads into the readings table and return it."""
    return _load_and_read_table(spark, data_dir, GAS_FEED)


def load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed archive payloads into the weather table and return it."""
    return _load_and_read_table(spark, data_dir, WEATHER_FEED)


def backfill(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Run a full backfill against the landed payloads and return a summary per zone and feed."""
    services = map(replay, read_tables(spark, data_dir, GAS_PAYLOADS, WEATHER_PAYLOADS))
    return backfilling.backfill(
        Warehouse.copy_of(spark, data_dir), *services, today, start, end
    )


def reading_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gas readings that the landed payloads would change, with the difference."""
    stored_df = read_table(spark, data_dir, GAS_READINGS)
    return quality.reading_revisions(stored_df, flatten_publications(spark, data_dir))


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five stored tables' schemas and return row counts and date ranges per zone."""
    run_concurrently(
        spark, [partial(check_schema, spark, data_dir, spec) for spec in STORED_TABLES]
    )
    return quality.table_extents(partial(read_table, spark, data_dir))
