"""Streaming jobs, each run until it has processed all available input."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, minute

from thermcast.functions.dates import to_utc_wall_time
from thermcast.plans import report_tables
from thermcast.plans.delivery import FORECAST_MESSAGES, Courier
from thermcast.plans.loading import GAS_FEED, WEATHER_FEED, Feed, load_landed
from thermcast.queries.common import RUN_AT, TODAY, outbox
from thermcast.settings import ZONE
from thermcast.sources.schemas import (
    FORECAST_RUNS,
    FORECASTS,
    GAS_PAYLOADS,
    QUEUE_MESSAGES,
    WEATHER,
    WEATHER_PAYLOADS,
)
from thermcast.sources.services import replay
from thermcast.sources.tables import empty_table, stream_table
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming import drill, feeds, forecast_runs
from thermcast.streaming.listener import LAST_RUNS, Landing, ForecastListener
from thermcast.streaming.payloads import start_payload_ingestion


def update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated gas, outage and weather update messages, tagged with their source."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    messages = stream_table(spark, data_dir, QUEUE_MESSAGES)
    feeds.record_updates(warehouse, messages).awaitTermination()
    return warehouse.read(feeds.FEED_UPDATES)


def stream_feed_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last message time and number of missed hours for each zone and feed."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    feeds.watch_feeds(
        warehouse, stream_table(spark, data_dir, QUEUE_MESSAGES)
    ).awaitTermination()
    return warehouse.read(feeds.FEED_STATUS)


def _stream_feed_to_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.copy_of(spark, data_dir)
    payloads = stream_table(spark, data_dir, feed.payloads)
    start_payload_ingestion(warehouse, feed, payloads).awaitTermination()
    return warehouse.read(feed.table)


def stream_gas_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the gas payloads into the readings table and return the table."""
    return _stream_feed_to_table(spark, data_dir, GAS_FEED)


def stream_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weather archive payloads into the weather table and return the table."""
    return _stream_feed_to_table(spark, data_dir, WEATHER_FEED)


def forecast_on_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast listener on all update messages and return the forecasts table."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    messages = stream_table(spark, data_dir, QUEUE_MESSAGES)
    listener = ForecastListener(warehouse, outbox=outbox(warehouse, "forecasts"))
    listener.on_messages(messages).awaitTermination()
    return warehouse.read(FORECASTS)


def live_forecast(
    spark: SparkSession, data_dir: str, run_at: datetime = RUN_AT
) -> DataFrame:
    """Stream gas payloads, weather and update messages together and return each zone's last run.

    Zones without a usable run call the weather service, which is stubbed by replaying the
    landed weather payloads.
    """
    warehouse = Warehouse.copy_of(spark, data_dir, unseeded=[WEATHER, FORECASTS])
    warehouse.replace(WEATHER, empty_table(spark, WEATHER))
    stream = partial(stream_table, spark, data_dir)
    listener = ForecastListener(
        warehouse,
        outbox=outbox(warehouse, "forecasts"),
        landed=[
            Landing(GAS_FEED, stream(GAS_PAYLOADS)),
            Landing(WEATHER, stream(WEATHER)),
        ],
        weather_service=replay(warehouse.read(WEATHER_PAYLOADS)),
    )
    listener.live(stream(QUEUE_MESSAGES), lambda: run_at).awaitTermination()
    return warehouse.read(LAST_RUNS).select(ZONE, inline("forecasts"))


def stream_forecast_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each day's prediction between its two most recent runs."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    runs = stream_table(spark, data_dir, FORECAST_RUNS)
    forecast_runs.track_forecast_changes(warehouse, runs).awaitTermination()
    return warehouse.read(forecast_runs.FORECAST_CHANGES)


def deliver_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the staged runs with fault injection and summarize what was received. The receiver
    rejects up to two attempts per run, and the job then replays the stream from the beginning.
    """
    warehouse = Warehouse.copy_of(spark, data_dir)
    receiver = drill.make_flaky_receiver(
        warehouse, minute(to_utc_wall_time("run_at")) % 3
    )
    for name in ("delivery", "replay"):
        courier = Courier(
            Warehouse(spark, warehouse.root, data_dir), FORECAST_MESSAGES, receiver
        )
        runs = stream_table(spark, data_dir, FORECAST_RUNS)
        forecast_runs.start_run_delivery_stream(
            courier, runs, name=name
        ).awaitTermination()
    return drill.summarize_deliveries(
        warehouse.read(drill.RECEIVED), warehouse.read(FORECASTS)
    )


def refresh_reports(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Stream the staged runs into the nine report tables and return their totals."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    forecast_runs.refresh_reports_once(
        warehouse, stream_table(spark, data_dir, FORECAST_RUNS), today
    )
    return report_tables.compute_report_totals(
        partial(report_tables.read_report, warehouse)
    )


def export_reports(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Export the reports before and after a day's loads and return the final export's totals."""
    warehouse = Warehouse.copy_of(spark, data_dir)
    writer = report_tables.ReportWriter(warehouse)
    exporter = report_tables.ReportExport(
        warehouse, destination or f"{warehouse.root}/exported"
    )
    writer.refresh(today)
    exporter.update()
    load_landed(warehouse)
    warehouse.upsert(FORECASTS, warehouse.read(FORECAST_RUNS))
    writer.refresh(today)
    exporter.update()
    return report_tables.compute_report_totals(exporter.read)
