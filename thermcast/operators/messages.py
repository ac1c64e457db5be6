"""Tag incoming queue messages and build outgoing JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct, to_json

from thermcast.functions.text import lookup
from thermcast.settings import QUEUE_SOURCES, ZONE

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def tag_updates(messages_df: DataFrame) -> DataFrame:
    """Return scraper notifications tagged by ``source``. Bodies carry no data and are not read."""
    destination = col("destination")
    return messages_df.filter(destination.isin(*QUEUE_SOURCES)).select(
        "message_id",
        ZONE,
        lookup(destination, QUEUE_SOURCES).alias("source"),
        "sent_at",
    )


def _collect_json_array(fields: Sequence[str]) -> Column:
    """Aggregate a group's rows into a JSON array sorted by ``fields``."""
    return to_json(sort_array(collect_list(struct(*fields))), _JSON_OPTIONS)


def build_forecast_messages(forecasts_df: DataFrame) -> DataFrame:
    """Build one JSON ``message`` per forecast run, identified by zone and ``created_at``.

    Rows are deduplicated first, so a message holds at most one entry per horizon day and model.
    """
    fields = [
        "forecast_date",
        "model_name",
        "forecast_demand_mcm",
        "hdd",
        "avg_wind_ms",
        "created_at",
    ]
    return (
        forecasts_df.select(ZONE, *fields)
        .distinct()
        .groupBy(ZONE, "created_at")
        .agg(
            count("*").alias("row_count"),
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            _collect_json_array(fields).alias("message"),
        )
    )


def build_evaluation_messages(metrics_df: DataFrame) -> DataFrame:
    """Build one JSON ``message`` per zone and training run, with one object per model."""
    fields = [
        "model",
        *[name for name in metrics_df.columns if name not in (ZONE, "model")],
    ]
    return metrics_df.groupBy(ZONE, "trained_at").agg(
        count("*").alias("row_count"), _collect_json_array(fields).alias("message")
    )
