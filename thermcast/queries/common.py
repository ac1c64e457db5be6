"""Shared helpers for the query entry points."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from thermcast.operators.features import build_features
from thermcast.operators.horizon import build_horizon_features
from thermcast.operators.splits import chronological_split
from thermcast.session import materialize
from thermcast.settings import MODEL_INPUTS
from thermcast.sources.outbox import Outbox, folder_outbox
from thermcast.sources.schemas import GAS_READINGS, WEATHER, WEATHER_PAYLOADS, TableSpec
from thermcast.sources.tables import read_table
from thermcast.sources.warehouse import Warehouse

# Default run timestamp. Queries never read the system clock, so their results are reproducible.
RUN_AT = datetime(2025, 2, 14, 18, tzinfo=timezone.utc)
TODAY = RUN_AT.date()


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_table(spark, data_dir, spec) for spec in specs]


def load_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily features without the outage columns."""
    return build_features(*read_tables(spark, data_dir, GAS_READINGS, WEATHER))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's complete days, materialised so the raw tables are scanned only once."""
    return materialize(chronological_split(load_model_features(spark, data_dir)))


def load_scorable_horizon(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    """Return the forecast horizon rows that have no null model inputs."""
    source_dfs = read_tables(spark, data_dir, WEATHER, WEATHER_PAYLOADS, GAS_READINGS)
    return build_horizon_features(*source_dfs, None, today).dropna(
        subset=list(MODEL_INPUTS)
    )


def outbox(warehouse: Warehouse, topic: str) -> Outbox:
    return folder_outbox(f"{warehouse.root}/outbox/{topic}")
