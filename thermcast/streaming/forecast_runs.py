"""Streaming jobs that process incoming forecast runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermcast.functions.dates import utc_now
from thermcast.operators.messages import build_forecast_messages
from thermcast.plans.delivery import Courier
from thermcast.plans.report_tables import ReportExport, ReportWriter
from thermcast.reports.accuracy import forecast_changes
from thermcast.session import materialize
from thermcast.settings import REFRESH_SECONDS, ZONE
from thermcast.sources.schemas import FORECAST_RUNS, FORECASTS, TableSpec
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming.runner import start, start_with_batch_id, add_heartbeat_rows

SEEN_RUNS = TableSpec(
    "seen_runs", FORECAST_RUNS.columns, key=FORECAST_RUNS.key, dated_by="forecast_date"
)
FORECAST_CHANGES = TableSpec.flat(
    "forecast_changes",
    """zone_id bigint, forecast_date date, model_name string, runs bigint, latest_at timestamp,
    latest_mcm double, previous_mcm double, change_mcm double""",
    key=FORECASTS.key,
    dated_by="forecast_date",
    optional=True,
)


def start_report_refresh_stream(
    warehouse: Warehouse,
    runs: DataFrame,
    get_today: Callable[[], date] = lambda: utc_now().date(),
    every_seconds: float = REFRESH_SECONDS,
    exporter: ReportExport | None = None,
) -> StreamingQuery:
    """Upsert incoming runs into ``FORECASTS`` and refresh all report tables on every trigger.

    A stream only triggers on new rows, but reports also go stale when other tables or the date
    change. Heartbeat rows force a trigger; they have a null zone and are dropped before the upsert.
    """
    writer = ReportWriter(warehouse)

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.upsert(FORECASTS, batch_df.filter(f"{ZONE} is not null"))
        writer.refresh(get_today())
        if exporter:
            exporter.update()

    return start(
        warehouse, "reports", add_heartbeat_rows(runs), process_batch, every_seconds
    )


def start_run_delivery_stream(
    courier: Courier,
    runs: DataFrame,
    every_seconds: float | None = None,
    name: str = "delivery",
) -> StreamingQuery:
    """Upsert incoming runs into ``FORECASTS``, then deliver each run's message to its receiver.

    A run must arrive in a single batch, but may be late or redelivered. It is sent even if newer
    rows have superseded it. Pending messages are retried at startup and then on every trigger.
    """
    warehouse = courier.warehouse

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.dropna(subset=ZONE)
        if incoming_df.isEmpty():
            courier.resend()
        else:
            warehouse.upsert(FORECASTS, incoming_df)
            courier.post(build_forecast_messages(incoming_df), batch_id)

    courier.resend()
    events_df = runs if every_seconds is None else add_heartbeat_rows(runs)
    return start_with_batch_id(warehouse, name, events_df, process_batch, every_seconds)


def refresh_reports_once(warehouse: Warehouse, runs: DataFrame, today: date) -> None:
    """Upsert the runs that have arrived since the last call, then refresh the reports once."""
    start(
        warehouse, "merge_runs", runs, partial(warehouse.upsert, FORECASTS)
    ).awaitTermination()
    ReportWriter(warehouse).refresh(today)


def track_forecast_changes(
    warehouse: Warehouse, runs: DataFrame, every_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``FORECAST_CHANGES``, the change in each prediction between its two latest runs.

    Runs are ordered by creation time, not arrival time.
    """

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.insert_new(SEEN_RUNS, batch_df)
        key_cols = list(FORECASTS.key)
        changes_df = forecast_changes(warehouse.read_around(SEEN_RUNS, batch_df))
        affected_df = changes_df.join(
            batch_df.select(*key_cols).distinct(), key_cols, "left_semi"
        )
        warehouse.upsert(FORECAST_CHANGES, materialize(affected_df))

    predictions_df = runs.filter("forecast_demand_mcm is not null")
    return start(
        warehouse, "forecast_changes", predictions_df, process_batch, every_seconds
    )
