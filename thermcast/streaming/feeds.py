"""Record the scrapers' update notifications and monitor the feeds for missed hours."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from thermcast.functions.dates import utc_date, utc_hour_number
from thermcast.operators.messages import tag_updates
from thermcast.session import materialize
from thermcast.settings import ZONE
from thermcast.sources.schemas import TableSpec
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming.runner import start

_MESSAGE_SCHEMA = "message_id bigint, zone_id bigint, source string, sent_at timestamp"
_FEED_STATE_SCHEMA = (
    "messages bigint, first_at timestamp, last_at timestamp, hours_seen bigint"
)

FEED_UPDATES = TableSpec.flat(
    "updates", _MESSAGE_SCHEMA, key=("message_id",), dated_by="sent_at", optional=True
)

# The status job has its own message table so that it can run concurrently with ``record_updates``.
FEED_MESSAGES = TableSpec.flat(
    "feed_messages", _MESSAGE_SCHEMA, key=("message_id",), dated_by="sent_at"
)
FEED_DAILY_STATS = TableSpec.flat(
    "feed_days",
    f"zone_id bigint, source string, day date, {_FEED_STATE_SCHEMA}",
    key=(ZONE, "source", "day"),
    dated_by="day",
)
FEED_STATUS = TableSpec.flat(
    "feed_status",
    f"zone_id bigint, source string, {_FEED_STATE_SCHEMA}, hours_missed bigint",
    key=(ZONE, "source"),
    version=("messages",),
    optional=True,
)


def record_updates(
    warehouse: Warehouse, messages: DataFrame, every_seconds: float | None = None
) -> StreamingQuery:
    """Write source-tagged messages to ``FEED_UPDATES``, dropping duplicates however late."""
    process_batch = partial(warehouse.insert_new, FEED_UPDATES)
    return start(
        warehouse, "updates", tag_updates(messages), process_batch, every_seconds
    )


def aggregate_daily_feed_stats(updates_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated messages per feed and UTC day, counting hours with a 24-bit mask."""
    return (
        updates_df.withColumn(
            "_hour", pmod(utc_hour_number("sent_at"), lit(24)).cast("int")
        )
        .groupBy(ZONE, "source", utc_date("sent_at").alias("day"))
        .agg(
            count("*").alias("messages"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
            expr("bit_count(bit_or(shiftleft(1, _hour)))").alias("hours_seen"),
        )
    )


def feed_status(daily_stats_df: DataFrame) -> DataFrame:
    """Roll up daily stats per feed, counting hours missed between its first and last message."""
    hours_spanned = utc_hour_number("last_at") - utc_hour_number("first_at") + 1
    return (
        daily_stats_df.groupBy(ZONE, "source")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("hours_seen").alias("hours_seen"),
        )
        .withColumn("hours_missed", hours_spanned - col("hours_seen"))
    )


def watch_feeds(
    warehouse: Warehouse, messages: DataFrame, every_seconds: float | None = None
) -> StreamingQuery:
    """Maintain ``FEED_STATUS``. Affected days are fully recomputed to avoid double counting."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.insert_new(FEED_MESSAGES, batch_df)
        affected_df = warehouse.read_around(FEED_MESSAGES, batch_df)
        warehouse.upsert(
            FEED_DAILY_STATS, materialize(aggregate_daily_feed_stats(affected_df))
        )
        feed_keys_df = batch_df.select(*FEED_STATUS.key).distinct()
        daily_stats_df = warehouse.read(FEED_DAILY_STATS).join(
            feed_keys_df, list(FEED_STATUS.key), "left_semi"
        )
        warehouse.upsert(FEED_STATUS, materialize(feed_status(daily_stats_df)))

    return start(
        warehouse, "feed_status", tag_updates(messages), process_batch, every_seconds
    )
