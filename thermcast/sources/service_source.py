"""A Spark data source for web services, with one partition per request.

A retried task therefore re-fetches only its own month or location.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


@dataclass
class _RequestPartition(InputPartition):
    request: dict
    not_before: float


@dataclass
class ServiceReader(DataSourceReader):
    """Reads rows by calling ``answers`` on each of ``requests``.

    For rate limiting, requests are scheduled ``interval_seconds`` apart regardless of free cores.
    """

    requests: Sequence[dict]
    answers: Callable[[dict], Iterator[tuple]]
    interval_seconds: float
    sleep: Callable[[float], None] = time.sleep

    def partitions(self) -> list[_RequestPartition]:
        start = time.time()
        interval = self.interval_seconds
        return [
            _RequestPartition(request, start + i * interval)
            for i, request in enumerate(self.requests)
        ]

    def read(self, partition: _RequestPartition) -> Iterator[tuple]:
        self.sleep(max(0.0, partition.not_before - time.time()))
        yield from self.answers(partition.request)


def read_service(
    spark: SparkSession, reader: ServiceReader, schema_ddl: str
) -> DataFrame:
    """Load a DataFrame from ``reader``, bound by closure as options cannot hold a transport."""
    # Each read re-registers the source, under a per-thread name to avoid collisions.
    source_name = f"thermcast_service_{threading.get_ident()}"

    class ServiceSource(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return schema_ddl

        def reader(self, schema):
            return reader

    spark.dataSource.register(ServiceSource)
    return spark.read.format(source_name).load()
