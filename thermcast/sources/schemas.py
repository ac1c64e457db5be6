"""Explicit schemas for every table. Schemas are never inferred from the files."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from thermcast.functions.dates import parse_compact_date, utc_date


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, primary key, deduplication order and partitioning.

    ``key`` is the primary key. Among rows with the same key, the highest ``version`` is kept.
    ``dated_by`` is the column from which the partition date is derived. ``lineage`` columns are
    stored but hidden from readers: they record each row's source payload, so that ties are broken
    deterministically regardless of batch order. A missing ``optional`` table reads as empty.
    Rows with different values of the SQL expression ``piece`` are written to separate files.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    dated_by: str | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    optional: bool = False
    piece: str | None = None

    @classmethod
    def flat(cls, name: str, schema: str, **kwargs) -> TableSpec:
        """Build a spec from a DDL string without nested types, such as ``"a bigint, b date"``."""
        return cls(name, dict(column.split() for column in schema.split(",")), **kwargs)

    @property
    def stored_columns(self) -> dict[str, str]:
        return {**self.columns, **self.lineage}

    def row_date(self) -> Column:
        """Return an expression for each row's partition date, or null if it has none."""
        if self.dated_by is None:
            return lit(None).cast("date")
        column = col(self.dated_by)
        dtype = self.columns[self.dated_by]
        if dtype == "string":
            return parse_compact_date(self.dated_by)
        return utc_date(column) if dtype == "timestamp" else column.cast("date")

    def spanning(self, days: Collection[date | None]) -> Column:
        """Return a pushdown predicate that matches all rows in ``days``, and possibly others."""
        dtype = self.columns.get(self.dated_by)
        if not days or None in days or dtype not in ("date", "timestamp"):
            return lit(True)
        start, end = min(days), max(days)
        if dtype == "timestamp":
            start = datetime.combine(start, time.min, timezone.utc)
            end = datetime.combine(end, time.max, timezone.utc)
        return col(self.dated_by).between(start, end)

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the stored schema, filling missing columns with null."""
        input_cols = set(df.columns)
        return df.selectExpr(
            *[
                f"cast({f'`{name}`' if name in input_cols else 'null'} as {dtype}) as `{name}`"
                for name, dtype in self.stored_columns.items()
            ]
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


ZONES = TableSpec(
    "zones",
    {
        "zone_id": "bigint",
        "zone_name": "string",
        "backfill_start": "date",
        "backfill_end": "date",
        "locations": "array<struct<location:string,lat:double,lon:double>>",
    },
    key=("zone_id",),
)

GAS_PAYLOADS = TableSpec(
    "gas_payloads",
    {
        "payload_id": "bigint",
        "zone_id": "bigint",
        "from_date": "date",
        "to_date": "date",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    dated_by="fetched_at",
)

WEATHER_PAYLOADS = TableSpec(
    "weather_payloads",
    {
        "payload_id": "bigint",
        "zone_id": "bigint",
        "location": "string",
        "kind": "string",
        "from_date": "date",
        "to_date": "date",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    dated_by="fetched_at",
    optional=True,
)

GAS_READINGS = TableSpec(
    "gas_readings",
    {
        "zone_id": "bigint",
        "applicable_at": "timestamp_ntz",
        "data_item": "string",
        "value": "double",
        "unit": "string",
        "created_at": "timestamp",
    },
    key=("zone_id", "applicable_at", "data_item"),
    version=("created_at", "payload_id", "record_no"),
    dated_by="applicable_at",
    lineage={"payload_id": "bigint", "record_no": "int"},
)

WEATHER = TableSpec(
    "weather",
    {
        "zone_id": "bigint",
        "run_date": "string",
        "location": "string",
        "step_hours": "int",
        "t2m_c": "double",
        "wind_ms": "double",
        "tp_mm": "double",
        "msl_hpa": "double",
        "created_at": "timestamp",
    },
    key=("zone_id", "run_date", "location", "step_hours"),
    version=("created_at", "payload_id"),
    dated_by="run_date",
    lineage={"payload_id": "bigint"},
)

OUTAGES = TableSpec(
    "outages",
    {
        "notice_id": "string",
        "zone_id": "bigint",
        "event_status": "string",
        "is_archived": "string",
        "unavailable_capacity": "double",
        "event_start": "timestamp_ntz",
        "event_stop": "timestamp_ntz",
        "affected_asset_name": "string",
        "remarks": "string",
    },
    dated_by="event_start",
    optional=True,
)

FORECASTS = TableSpec(
    "forecasts",
    {
        "zone_id": "bigint",
        "forecast_date": "date",
        "model_name": "string",
        "forecast_demand_mcm": "double",
        "hdd": "double",
        "avg_wind_ms": "double",
        "created_at": "timestamp",
    },
    key=("zone_id", "forecast_date", "model_name"),
    version=("created_at",),
    dated_by="forecast_date",
    optional=True,
)

FORECAST_RUNS = TableSpec(
    "forecast_runs",
    FORECASTS.columns,
    key=(*FORECASTS.key, "created_at"),
    dated_by="forecast_date",
)

EVALUATIONS = TableSpec(
    "evaluations",
    {
        "zone_id": "bigint",
        "model": "string",
        "rmse_mcm": "double",
        "mae_mcm": "double",
        "mape_pct": "double",
        "train_rmse_mcm": "double",
        "cv_rmse_mcm": "double",
        "cv_rmse_std": "double",
        "trained_at": "timestamp",
        "train_rows": "int",
        "test_rows": "int",
    },
    dated_by="trained_at",
    optional=True,
)

# Each saved model populates a subset: ridge terms, explicit tree nodes, or serialised state.
MODEL_CONTENT_COLUMNS = {
    "intercept": "double",
    "terms": "array<struct<feature:string,mean:double,scale:double,coef:double>>",
    "trees": "array<array<struct<feature:string,threshold:double,low:int,high:int,leaf:double>>>",
    "state": "binary",
    "ensemble": "string",
}

MODEL_FILES = TableSpec(
    "model_files",
    {
        "zone_id": "bigint",
        "file_name": "string",
        "modified_at": "timestamp",
        **MODEL_CONTENT_COLUMNS,
    },
    key=("zone_id", "file_name"),
    optional=True,
    # Partition each model's current files separately from its versions and from other models.
    piece="pmod(hash(regexp_replace(file_name, '[0-9]', '')), 256)",
)

# Tree ensembles shared by several zones' saved models, which reference them by ensemble name.
ENSEMBLES = TableSpec.flat(
    "ensembles",
    "ensemble string, model string, shared binary",
    key=("ensemble", "model"),
    optional=True,
    piece="hash(ensemble)",
)

TUNING_TRIALS = TableSpec(
    "tuning_trials",
    {
        "study_id": "bigint",
        "zone_id": "bigint",
        "model": "string",
        "trial": "int",
        "fold": "int",
        "rmse_mcm": "double",
        "params": "string",
    },
    key=("study_id", "trial", "fold"),
)

QUEUE_MESSAGES = TableSpec(
    "queue_messages",
    {
        "message_id": "bigint",
        "zone_id": "bigint",
        "destination": "string",
        "sent_at": "timestamp",
        "body": "string",
    },
    key=("message_id",),
    dated_by="sent_at",
)

REJECTED_READINGS = TableSpec(
    "rejected_readings",
    {
        "payload_id": "bigint",
        "record_no": "int",
        "zone_id": "bigint",
        "publication_id": "string",
        "applicable_for": "string",
        "reason": "string",
        "fetched_at": "timestamp",
    },
    key=("payload_id", "record_no"),
    dated_by="fetched_at",
    optional=True,
)

REJECTED_WEATHER = TableSpec(
    "rejected_weather",
    {
        "payload_id": "bigint",
        "zone_id": "bigint",
        "location": "string",
        "reason": "string",
        "hours": "int",
        "fetched_at": "timestamp",
    },
    key=("payload_id",),
    dated_by="fetched_at",
    optional=True,
)

STORED_TABLES = (GAS_READINGS, WEATHER, OUTAGES, FORECASTS, EVALUATIONS)
