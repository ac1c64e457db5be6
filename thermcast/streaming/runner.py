"""Helpers for running streaming queries that write micro-batches to a warehouse."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from thermcast.sources.warehouse import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Process each micro-batch; without ``every_seconds``, stop once available data is consumed.

    The checkpoint is stored in the warehouse under ``name``, so the same call resumes after a stop.
    """
    return start_with_batch_id(
        warehouse,
        name,
        stream_df,
        lambda batch_df, _: process_batch(batch_df),
        every_seconds,
    )


def start_with_batch_id(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Like ``start``, but ``process_batch`` also receives the batch ID, which a replay reuses."""
    if every_seconds is None:
        trigger = {"availableNow": True}
    else:
        trigger = {"processingTime": f"{round(every_seconds * 1000)} milliseconds"}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
        .start()
    )


def add_heartbeat_rows(stream_df: DataFrame) -> DataFrame:
    """Add all-null heartbeat rows so that micro-batches trigger even when the source is idle."""
    heartbeat_df = (
        stream_df.sparkSession.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
    )
    return stream_df.unionByName(heartbeat_df.select(), allowMissingColumns=True)


def await_streams(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    Polls from Python because Ctrl-C cannot cleanly interrupt a blocking call into the JVM.
    """
    active_queries = list(queries)
    try:
        while active_queries:
            time.sleep(0.2)
            for terminated_query in [
                query for query in active_queries if not query.isActive
            ]:
                active_queries.remove(terminated_query)
                terminated_query.awaitTermination()
    finally:
        for query in active_queries:
            query.stop()
