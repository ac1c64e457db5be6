"""Tests for incremental refreshes of the report tables."""

import re
from pathlib import Path

import duckdb
import pytest

from tests import made_up
from tests.helpers import assert_same_rows, table
from thermcast import session
from thermcast.plans.report_tables import (
    REPORTS,
    ReportExport,
    ReportWriter,
    read_report,
)
from thermcast.queries.common import TODAY
from thermcast.reports import dashboard
from thermcast.sources.folders import ScratchDirectory
from thermcast.sources.schemas import (
    FORECAST_RUNS,
    FORECASTS,
    GAS_READINGS,
    WEATHER,
    ZONES,
)


def test_trend_line_updates_without_reading_unchanged_scatter_partitions(
    spark, odd_warehouse
):
    def upsert_and_refresh(value):
        reading = (1, made_up.at(-90), "actual_demand", value, None, made_up.LATER)
        odd_warehouse.upsert(GAS_READINGS, table(spark, GAS_READINGS, [reading]))
        writer.refresh(TODAY)

    writer = ReportWriter(odd_warehouse)
    upsert_and_refresh(1.0)
    for file in Path(odd_warehouse.root).glob("report_hdd_vs_demand/*/*/*.parquet"):
        file.write_text("made-up bytes that fail any reader")
    upsert_and_refresh(5_000.0)
    scatter_df = dashboard.hdd_vs_demand(
        *map(odd_warehouse.read, (GAS_READINGS, WEATHER))
    )
    assert_same_rows(
        read_report(odd_warehouse, "hdd_trend_line"),
        dashboard.hdd_trend_line(scatter_df),
    )


def test_failed_export_rename_preserves_previous_export(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_report(report, zone_id):
        warehouse.replace(
            report.table, spark.range(zone_id, zone_id + 1).toDF("zone_id")
        )

    for report in REPORTS.values():
        write_report(report, 1)
    exporter = ReportExport(warehouse, f"{tmp_path}/out")
    original_claim = ScratchDirectory.claim
    exporter.update()
    write_report(REPORTS["outlook"], 2)
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(
            ScratchDirectory,
            "claim",
            lambda self, name: self.name[:5] != "draft" and original_claim(self, name),
        )
        exporter.update()
    assert exporter.read("outlook").first().zone_id == 1
    exporter.update()
    assert exporter.read("outlook").first().zone_id == 2


def test_refresh_skips_unchanged_seeded_tables_and_picks_up_new_runs(
    spark, odd_warehouse
):
    odd_warehouse.upsert(FORECASTS, odd_warehouse.read(FORECAST_RUNS))
    writer = ReportWriter(odd_warehouse)
    writer.refresh(TODAY)
    initial_states = [odd_warehouse.state(report.table) for report in REPORTS.values()]
    writer.refresh(TODAY)
    assert [
        odd_warehouse.state(report.table) for report in REPORTS.values()
    ] == initial_states

    new_run = (1, made_up.day(40), "gbm", 5.0, 1.0, 1.0, made_up.utc(2025, 2, 15))
    odd_warehouse.upsert(FORECASTS, table(spark, FORECASTS, [new_run]))
    writer.refresh(TODAY)
    forecasts_df = odd_warehouse.read(FORECASTS)
    assert_same_rows(
        read_report(odd_warehouse, "outlook"), dashboard.outlook(forecasts_df, TODAY)
    )
    latest_df = read_report(odd_warehouse, "latest_forecasts")
    assert_same_rows(latest_df, dashboard.latest_forecasts(forecasts_df))


def test_shuffle_partitions_scale_with_history_size(spark, odd_warehouse, monkeypatch):
    readings_df = odd_warehouse.read(GAS_READINGS)
    weather_df = odd_warehouse.read(WEATHER)
    rows_per_partition = (readings_df.count() + weather_df.count()) // 20
    monkeypatch.setattr(
        session, "ROWS_PER_PARTITION", rows_per_partition, raising=False
    )
    partition_counts = {}
    original_replace = odd_warehouse.replace

    def get_shuffle_partition_counts(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return set(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))

    def spy_replace(spec, df, *args):
        partition_counts[spec.name] = get_shuffle_partition_counts(df)
        original_replace(spec, df, *args)

    monkeypatch.setattr(odd_warehouse, "replace", spy_replace)
    ReportWriter(odd_warehouse).refresh(TODAY)
    assert min(partition_counts["report_hdd_vs_demand"]) >= 20

    expected_df = dashboard.hdd_vs_demand(readings_df, weather_df)
    assert get_shuffle_partition_counts(expected_df) == {
        int(spark.conf.get("spark.sql.shuffle.partitions"))
    }
    assert_same_rows(read_report(odd_warehouse, "hdd_vs_demand"), expected_df)
