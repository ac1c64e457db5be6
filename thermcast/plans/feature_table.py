"""Materialize the daily feature table and update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from thermcast.functions.dates import format_compact_date
from thermcast.operators.daily import gas_date
from thermcast.operators.features import (
    FEATURE_COLUMNS,
    ZONE_DAY_KEY,
    forward_fill,
    build_same_day_features,
)
from thermcast.operators.ranking import latest_row_per_group
from thermcast.operators.spans import filter_within_spans, zone_spans
from thermcast.session import materialize
from thermcast.settings import ZONE
from thermcast.sources.schemas import GAS_READINGS, OUTAGES, WEATHER, TableSpec
from thermcast.sources.warehouse import Warehouse, collect_distinct_days

# ``own_linepack`` is the day's linepack before forward filling. Storing it lets a change
# propagate to later days without rereading their gas readings.
FEATURES = TableSpec(
    "features",
    FEATURE_COLUMNS,
    key=tuple(ZONE_DAY_KEY),
    dated_by="gas_date",
    lineage={"own_linepack": "double"},
)


def _with_own_linepack(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("own_linepack", col("linepack"))


def rebuild_features(warehouse: Warehouse) -> None:
    """Rebuild the feature table from scratch."""
    features_df = build_same_day_features(
        *map(warehouse.read, (GAS_READINGS, WEATHER, OUTAGES))
    )
    warehouse.replace(
        FEATURES,
        _with_own_linepack(features_df).withColumn(
            "linepack", forward_fill("linepack")
        ),
    )


def get_affected_days(readings_df: DataFrame, observations_df: DataFrame) -> DataFrame:
    """Return the distinct zones and days covered by a load's gas and weather rows."""
    gas_days_df = readings_df.select(ZONE, GAS_READINGS.row_date().alias("gas_date"))
    weather_days_df = observations_df.select(ZONE, WEATHER.row_date().alias("gas_date"))
    return gas_days_df.unionByName(weather_days_df).distinct()


def update_features(warehouse: Warehouse, changed_days_df: DataFrame) -> None:
    """Incrementally update the feature table for the zones and days whose source data changed.

    Only those days are recomputed, reading only the partitions that contain them. Later days in
    the same zones are rewritten if their forward-filled linepack changes. Rows before a zone's
    first changed day are not shuffled.
    """
    days_df = materialize(changed_days_df)
    dates = collect_distinct_days(days_df, "gas_date")
    run_dates_df = days_df.withColumn("run_date", format_compact_date(col("gas_date")))
    spans_df = zone_spans(days_df, "gas_date")
    run_spans_df = zone_spans(run_dates_df, "run_date")
    readings_df = warehouse.read(GAS_READINGS, dates).withColumn("gas_date", gas_date())
    weather_df = filter_within_spans(
        warehouse.read(WEATHER, dates), run_spans_df, "run_date"
    )
    recomputed_df = build_same_day_features(
        filter_within_spans(readings_df, spans_df, "gas_date").join(
            days_df, ZONE_DAY_KEY, "left_semi"
        ),
        weather_df.join(run_dates_df, [ZONE, "run_date"], "left_semi"),
        warehouse.read(OUTAGES),
    )
    stored_df = _features_since_first_change(
        warehouse.read_or_empty(FEATURES), spans_df
    )
    combined_df = (
        _with_own_linepack(recomputed_df)
        .withColumn("_fresh", lit(True))
        .unionByName(stored_df.withColumn("_fresh", lit(False)))
        .repartition(ZONE)
    )
    updates_df = (
        latest_row_per_group(combined_df, ZONE_DAY_KEY, ["_fresh"])
        .withColumn("_carried", forward_fill("own_linepack"))
        .filter("_fresh or _carried is distinct from linepack")
        .withColumn("linepack", col("_carried"))
    )
    warehouse.upsert(FEATURES, materialize(updates_df))


def _features_since_first_change(
    features_df: DataFrame, spans_df: DataFrame
) -> DataFrame:
    """Return each changed zone's rows from its first change on, plus a forward-fill seed row."""
    changed_zones_df = features_df.join(spans_df, ZONE)
    last_linepack = max_by("own_linepack", "gas_date").alias("linepack")
    seed_df = (
        changed_zones_df.filter("gas_date < _first and own_linepack is not null")
        .groupBy(ZONE)
        .agg(F.max("gas_date").alias("gas_date"), last_linepack)
    )
    since_change_df = changed_zones_df.filter("gas_date >= _first").select(
        *features_df.columns
    )
    return since_change_df.unionByName(
        _with_own_linepack(seed_df), allowMissingColumns=True
    )
