"""Streaming ingestion of service response payloads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermcast.plans.loading import Feed, load
from thermcast.sources.warehouse import Warehouse
from thermcast.streaming.runner import start


def start_payload_ingestion(
    warehouse: Warehouse,
    feed: Feed,
    payloads: DataFrame,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Stream payloads into a feed's table, with the same result as a single batch load.

    Stored rows record their source payload, so tie-breaking is consistent across micro-batches.
    """
    return start(
        warehouse,
        f"load_{feed.name}",
        payloads,
        partial(load, warehouse, feed),
        every_seconds,
    )
