"""Test that streaming results are unaffected by ordering, duplicates, batching and restarts."""

import time
from functools import partial
from pathlib import Path

import pytest

from tests import made_up
from tests.helpers import assert_same_rows, collect_sorted, run_sql, table
from thermcast.plans import report_tables
from thermcast.queries import streams_sql
from thermcast.queries.common import TODAY
from thermcast.sources import schemas
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming import feeds, forecast_runs
from thermcast.streaming.listener import ForecastListener
from thermcast.streaming.payloads import start_payload_ingestion
from thermcast.streaming.runner import await_streams


def forecast_on_update(warehouse, messages, **listener_kwargs):
    return ForecastListener(warehouse, **listener_kwargs).on_messages(messages)


def split_into_batches(rows):
    """Split distinct rows alternately into two batches in reverse order, redelivering one row."""
    reversed_rows = list(dict.fromkeys(rows))[::-1]
    return [reversed_rows[0::2], reversed_rows[1::2] + reversed_rows[:1]]


MESSAGES = schemas.QUEUE_MESSAGES, made_up.queue_messages()
RUNS = schemas.FORECAST_RUNS, made_up.forecast_runs()


class CrashAfterWriteWarehouse(Warehouse):
    def upsert(self, spec, df):
        super().upsert(spec, df)
        raise ConnectionError("lost before the batch was acknowledged")

    def insert_new(self, spec, df):
        super().insert_new(spec, df)
        raise ConnectionError("lost before the batch was acknowledged")


@pytest.mark.parametrize(
    "job, source, result, statement",
    [
        (feeds.record_updates, MESSAGES, feeds.FEED_UPDATES, streams_sql.UPDATE_STREAM),
        (
            feeds.watch_feeds,
            MESSAGES,
            feeds.FEED_STATUS,
            streams_sql.STREAM_FEED_STATUS,
        ),
        (
            forecast_on_update,
            MESSAGES,
            schemas.FORECASTS,
            streams_sql.FORECAST_ON_UPDATE,
        ),
        (
            forecast_runs.track_forecast_changes,
            RUNS,
            forecast_runs.FORECAST_CHANGES,
            streams_sql.STREAM_FORECAST_CHANGES,
        ),
    ],
    ids=["updates", "status", "listener", "changes"],
)
def test_mid_batch_crash_does_not_lose_or_duplicate_rows(
    spark, land, odd_dir, odd_warehouse, job, source, result, statement
):
    spec, rows = source
    first_batch, second_batch = split_into_batches(rows)
    with pytest.raises(Exception, match="lost before"):
        await_streams(
            [
                job(
                    CrashAfterWriteWarehouse(spark, odd_warehouse.root, odd_dir),
                    land(spec, first_batch),
                )
            ]
        )
    await_streams([job(odd_warehouse, land(spec, second_batch))])
    assert_same_rows(odd_warehouse.read(result), run_sql(odd_dir, statement))


def test_reports_refresh_incrementally(land, odd_dir, odd_warehouse):
    for batch in split_into_batches(made_up.forecast_runs()):
        forecast_runs.refresh_reports_once(
            odd_warehouse, land(schemas.FORECAST_RUNS, batch), TODAY
        )
    totals_df = report_tables.compute_report_totals(
        partial(report_tables.read_report, odd_warehouse)
    )
    assert_same_rows(totals_df, run_sql(odd_dir, streams_sql.REFRESH_REPORTS))


def test_reports_refresh_on_schedule_without_optional_tables(
    spark, land, odd_dir, tmp_path
):
    warehouse = Warehouse(
        spark,
        tmp_path / "warehouse",
        odd_dir,
        unseeded=[schemas.OUTAGES, schemas.EVALUATIONS],
    )
    get_today = partial(next, iter([TODAY]), made_up.day(100))
    query = forecast_runs.start_report_refresh_stream(
        warehouse, land(*RUNS), get_today, every_seconds=1
    )
    second_commit_path = Path(warehouse.root, "streams/reports/commits/1")
    deadline = time.monotonic() + 120
    try:
        while not second_commit_path.exists() and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert report_tables.read_report(warehouse, "outlook").isEmpty()
    kpi_summary_df = report_tables.read_report(warehouse, "kpi_summary")
    assert set(collect_sorted(kpi_summary_df, "severity")) == {"normal"}
