"""Precompute the dashboard reports as tables, so that viewers never wait for a query."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, xxhash64

from thermcast.functions.measures import snap_to_zero
from thermcast.reports import dashboard
from thermcast.session import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    scale_shuffle_partitions,
)
from thermcast.settings import ZONE
from thermcast.sources.commits import Commit
from thermcast.sources.folders import PathStats, Directory, ScratchDirectory
from thermcast.sources.schemas import (
    EVALUATIONS,
    FORECASTS,
    GAS_READINGS,
    OUTAGES,
    STORED_TABLES,
    WEATHER,
    ZONES,
    TableSpec,
)
from thermcast.sources.warehouse import Warehouse


class Report(NamedTuple):
    """A report table definition, including the measure column used for its control totals."""

    name: str
    measure: str
    columns: str
    dated_by: str | None = None

    @property
    def table(self) -> TableSpec:
        schema = f"zone_id bigint, {self.columns}"
        return TableSpec.flat(f"report_{self.name}", schema, dated_by=self.dated_by)


_PREDICTION_SCHEMA = """forecast_date date, model_name string, forecast_demand_mcm double, hdd double,
    avg_wind_ms double"""

_REPORTS = (
    Report(
        "actuals_and_forecasts",
        "value_mcm",
        "gas_date date, series string, value_mcm double",
    ),
    Report(
        "latest_forecasts",
        "forecast_demand_mcm",
        f"{_PREDICTION_SCHEMA}, created_at timestamp",
    ),
    Report("outlook", "forecast_demand_mcm", f"{_PREDICTION_SCHEMA}, row_no int"),
    Report(
        "active_outages",
        "unavailable_capacity",
        """notice_id string, event_status string, unavailable_capacity double,
        event_start timestamp_ntz, event_stop timestamp_ntz, affected_asset_name string,
        remarks string, capacity_rank int""",
    ),
    Report(
        "supply_vs_demand",
        "supply_mcm",
        "gas_date date, demand_mcm double, supply_mcm double, linepack double",
    ),
    Report(
        "hdd_vs_demand",
        "demand_mcm",
        "gas_date date, avg_t2m double, demand_mcm double, hdd double",
        dated_by="gas_date",
    ),
    Report(
        "hdd_trend_line",
        "trend_mcm",
        "point_no int, hdd double, trend_mcm double, slope double, intercept double",
    ),
    Report(
        "latest_evaluation",
        "rmse_mcm",
        """model string, rmse_mcm double, mae_mcm double, mape_pct double, trained_at timestamp,
        train_rows int, test_rows int""",
    ),
    Report(
        "kpi_summary",
        "linear_mcm",
        """forecast_date date, run_at string, linear_mcm double, linear_hdd double,
        linear_wind_ms double, gbm_mcm double, gbm_hdd double, gbm_wind_ms double,
        umm_count bigint, umm_capacity_unavailable double, severity string""",
    ),
)
REPORTS = {report.name: report for report in _REPORTS}

# Monthly partial aggregates for the trend line, so a changed day only rescans its own month.
TREND_SUMS = TableSpec.flat(
    "trend_sums",
    """zone_id bigint, month_start date, days bigint, mildest double, coldest double,
    mean_hdd double, mean_mcm double, squares double, products double""",
    dated_by="month_start",
)

# Dependency key for reports that depend on the run date as well as on source tables.
_RUN_DATE_KEY = "the date"


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    return warehouse.read(REPORTS[name].table)


class ReportWriter:
    """Refreshes the report tables incrementally.

    The first refresh writes every report. Later ones skip reports whose sources are unchanged,
    prune reads to each chart's date range, and scan only changed partitions for full-history reports.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._seen: dict[str, Commit | PathStats | None] = {}
        self._seen_on: date | None = None
        self._newest_forecasts: DataFrame | None = None

    def refresh(self, today: date) -> None:
        warehouse = self._warehouse
        states = {spec.name: self._state(spec) for spec in (*STORED_TABLES, ZONES)}
        changed_sources = {
            name
            for name, state in states.items()
            if (name, state) not in self._seen.items()
        }
        if today != self._seen_on:
            changed_sources.add(_RUN_DATE_KEY)
        if FORECASTS.name in changed_sources:
            self._newest_forecasts = self._find_newest_forecasts(states)
        latest_df = self._newest_forecasts
        read = warehouse.read

        def read_recent(
            spec: TableSpec, days: int = dashboard.DEMAND_CHART_DAYS
        ) -> DataFrame:
            return read(spec, since=today - timedelta(days=days))

        gas = GAS_READINGS.name
        forecasts = FORECASTS.name
        outages = OUTAGES.name
        panels = {
            "actuals_and_forecasts": (
                {gas, forecasts, _RUN_DATE_KEY},
                lambda: dashboard.actuals_and_forecasts(
                    read_recent(GAS_READINGS), read_recent(FORECASTS), today
                ),
            ),
            "latest_forecasts": (
                {forecasts},
                lambda: dashboard.latest_forecasts(latest_df),
            ),
            "outlook": (
                {forecasts, _RUN_DATE_KEY},
                lambda: dashboard.outlook(latest_df, today),
            ),
            "active_outages": (
                {outages},
                lambda: dashboard.active_outages(read(OUTAGES)),
            ),
            "supply_vs_demand": (
                {gas, _RUN_DATE_KEY},
                lambda: build_supply_chart(warehouse, today),
            ),
            "latest_evaluation": (
                {EVALUATIONS.name},
                lambda: dashboard.latest_evaluation(read(EVALUATIONS)),
            ),
            "kpi_summary": (
                {ZONES.name, forecasts, outages},
                lambda: dashboard.kpi_summary(read(ZONES), latest_df, read(OUTAGES)),
            ),
        }
        write_tasks = [
            partial(self._write_panel, name, build_df)
            for name, (sources, build_df) in panels.items()
            if sources & changed_sources
        ]
        if changed_sources & {gas, WEATHER.name}:
            write_tasks.append(partial(self._write_scatter, states))
        run_concurrently(warehouse.spark, write_tasks)
        self._seen, self._seen_on = states, today

    def _state(self, spec: TableSpec) -> Commit | PathStats | None:
        commit = self._warehouse.state(spec)
        return commit if commit.number else self._warehouse.seed_extent(spec)

    def _days_written(self, spec: TableSpec, states: dict) -> set[date] | None:
        """Return the dates in partitions written since the last refresh, or None if unknown."""
        if spec.name not in self._seen:
            return None
        previous = self._seen[spec.name]
        current = states[spec.name]
        if isinstance(previous, Commit):
            return current.days_changed_since(previous)
        return set() if previous == current else None

    def _find_newest_forecasts(self, states: dict) -> DataFrame:
        """Return each zone's rows for its latest forecast date or latest run, used by three panels.

        Upserts only increase both maximums, so any matching rows in unchanged partitions are
        already cached.
        """
        changed_dates = self._days_written(FORECASTS, states)
        forecasts_df = self._warehouse.read(FORECASTS, changed_dates)
        if changed_dates is not None:
            forecasts_df = forecasts_df.unionByName(
                self._newest_forecasts.filter(~col("forecast_date").isin(changed_dates))
            )
        zone_max_df = forecasts_df.groupBy(ZONE).agg(
            F.max("forecast_date").alias("furthest"),
            F.max("created_at").alias("newest"),
        )
        joined_df = forecasts_df.join(
            broadcast_if_small(materialize(zone_max_df)), ZONE
        )
        latest_df = joined_df.filter("forecast_date = furthest or created_at = newest")
        return materialize(latest_df.select(*forecasts_df.columns))

    def _write_panel(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        self._warehouse.replace(REPORTS[name].table, build_df())

    def _write_scatter(self, states: dict) -> None:
        warehouse = self._warehouse
        sources = (GAS_READINGS, WEATHER)
        scatter_spec = REPORTS["hdd_vs_demand"].table
        trend_spec = REPORTS["hdd_trend_line"].table
        gas_dates, weather_dates = (
            self._days_written(spec, states) for spec in sources
        )
        dates = None
        if gas_dates is not None and weather_dates is not None:
            dates = warehouse.state(scatter_spec).whole_periods(
                gas_dates | weather_dates
            )
        source_dfs = [warehouse.read(spec, dates) for spec in sources]
        with scale_shuffle_partitions(
            warehouse.spark, sum(df.count() for df in source_dfs)
        ):
            warehouse.replace(
                scatter_spec,
                _filter_by_days(dashboard.hdd_vs_demand(*source_dfs), dates),
                dates,
            )
        self._write_trend_sums(scatter_spec, dates)
        sums_df = dashboard.merge_trend_sums(warehouse.read(TREND_SUMS))
        warehouse.replace(trend_spec, dashboard.trend_line_from_sums(sums_df))

    def _write_trend_sums(
        self, scatter_spec: TableSpec, changed_dates: set[date] | None
    ) -> None:
        """Recompute the trend sums for the months of ``changed_dates``, or all months if None."""
        months = dates = None
        if changed_dates is not None:
            months = {day.replace(day=1) for day in changed_dates}
            dates = Commit(0, "month", []).whole_periods(months)
        scatter_df = _filter_by_days(self._warehouse.read(scatter_spec, dates), dates)
        self._warehouse.replace(
            TREND_SUMS, dashboard.compute_monthly_trend_sums(scatter_df), months
        )


def _filter_by_days(df: DataFrame, dates: set[date] | None) -> DataFrame:
    return df if dates is None else df.filter(col("gas_date").isin(dates))


def build_supply_chart(warehouse: Warehouse, today: date) -> DataFrame:
    """Build the supply vs. demand report, reading only the partitions in the chart's date range."""
    since = today - timedelta(days=dashboard.SUPPLY_CHART_DAYS)
    return dashboard.supply_vs_demand(warehouse.read(GAS_READINGS, since=since), today)


class ReportExport:
    """Exports each report's current rows as plain Parquet to ``destination/NAME``.

    Each export is written to a staging directory and then renamed into place. The previous export
    is deleted last, so it stays readable after a failure. Only exports created by this instance
    are replaced. An export from an earlier run is kept if it is up to date, and raises
    ``FileExistsError`` once it is stale.
    """

    def __init__(self, warehouse: Warehouse, destination: str):
        self._warehouse = warehouse
        self._destination = Directory(warehouse.spark, destination)
        self._copies: dict[str, tuple[Commit, ScratchDirectory | None]] = {}

    def update(self) -> None:
        """Export the report tables that have been written since the last call."""
        run_concurrently(
            self._warehouse.spark, [partial(self._copy, report) for report in _REPORTS]
        )

    def read(self, name: str) -> DataFrame:
        return self._warehouse.spark.read.parquet(f"{self._destination.uri}/{name}")

    def _is_current(self, report: Report) -> bool:
        if not self._destination.names(f"{report.name}/*.parquet"):
            return False
        exported_df = self.read(report.name)
        source_df = self._warehouse.read(report.table)
        return exported_df.dtypes == source_df.dtypes and _compute_checksum(
            exported_df
        ) == _compute_checksum(source_df)

    def _copy(self, report: Report) -> None:
        state = self._warehouse.state(report.table)
        exported_state, previous_dir = self._copies.get(report.name, (None, None))
        if state == exported_state:
            return
        conflict_error = FileExistsError(
            f"{self._destination.uri}/{report.name} was made by someone else"
        )
        if previous_dir is None and self._destination.has(report.name):
            if not self._is_current(report):
                raise conflict_error
            self._copies[report.name] = state, None
            return
        staging_dir = ScratchDirectory(
            self._warehouse.spark, self._destination, "draft"
        )
        try:
            self._warehouse.read(report.table).write.parquet(staging_dir.uri)
            if previous_dir is not None and not previous_dir.claim(
                f"replaced-{staging_dir.name}"
            ):
                raise OSError(f"{previous_dir.uri} cannot make way")
            if not staging_dir.claim(report.name):
                raise conflict_error
        except Exception:
            staging_dir.discard()
            if previous_dir is not None and previous_dir.name != report.name:
                previous_dir.claim(report.name)
            raise
        if previous_dir is not None:
            previous_dir.discard()
        self._copies[report.name] = state, staging_dir


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum.

    Doubles are cast to float (about seven significant digits), because floating-point sums vary
    in their last digits.
    """
    double_cols = (name for name, dtype in df.dtypes if dtype == "double")
    rounded_df = df.withColumns(
        {name: snap_to_zero(col(name)).cast("float") for name in double_cols}
    )
    row_hash = xxhash64(to_json(struct(*df.columns))).cast("decimal(28)")
    return rounded_df.agg(count("*"), F.sum(row_hash)).first()


def compute_report_totals(read: Callable[[str], DataFrame]) -> DataFrame:
    """Return the row count and measure total per report and zone, for validating a refresh."""
    measure_dfs = [
        read(report.name).select(
            lit(report.name).alias("report"), ZONE, col(report.measure).alias("measure")
        )
        for report in _REPORTS
    ]
    return (
        reduce(DataFrame.unionByName, measure_dfs)
        .groupBy("report", ZONE)
        .agg(count("*").alias("row_count"), F.sum("measure").alias("total"))
    )
