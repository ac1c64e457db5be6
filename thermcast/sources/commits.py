"""Atomic partition overwrites for Parquet tables.

Plain Parquet cannot be overwritten safely: concurrent readers fail, and a crash loses rows. Each
write therefore goes to a new directory, and a numbered commit lists the table's partitions::

    forecasts/commit-0000000002/table.json
    forecasts/data-1f0c.../period=2025-01-01/part-....parquet
    forecasts/data-9b7e.../period=2025-02-01/part-....parquet

In a large table each period is also bucketed by a hash of the zone, as in
``period=2025-02-01/bucket=7``. An upsert rewrites whole (period, bucket) partitions.
"""

from __future__ import annotations

import json
import re
import time
from collections import Counter
from collections.abc import Callable, Collection
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from thermcast.sources.folders import Directory, ScratchDirectory

PERIOD = "period"
BUCKET = "bucket"
PIECE = "piece"

# The partition value Spark writes for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# For each partition granularity, a function that truncates a date to the start of its period.
PERIODS: dict[str, Callable[[date], date]] = {
    "month": lambda day: day.replace(day=1),
    "week": lambda day: day - timedelta(days=day.weekday()),
    "day": lambda day: day,
}

# None represents rows with a null date.
Days = Collection[date | None]

# (period start date, bucket number)
PartitionKey = tuple[date | None, int]

# How long replaced files are retained, so that queries already running can finish.
GRACE_SECONDS = 6 * 3600

_MANIFEST_FILE = "table.json"


def _parse_period_start(partition: str) -> date | None:
    value = re.search(f"{PERIOD}=([^/]+)", partition)[1]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _parse_partition_key(partition: str) -> PartitionKey:
    return _parse_period_start(partition), int(
        partition.partition(f"{BUCKET}=")[2] or 0
    )


class Commit(NamedTuple):
    """A table snapshot. Commit number 0 represents a table that has never been written."""

    number: int
    period: str
    partitions: list[str]
    buckets: int = 1

    @property
    def name(self) -> str:
        return f"commit-{self.number:010d}"

    def folders(self) -> set[str]:
        """Return the directories needed to read this snapshot."""
        return {
            self.name,
            *(partition.partition("/")[0] for partition in self.partitions),
        }

    def holding(self, days: Days | None) -> Commit:
        """Prune the snapshot to the periods containing any of ``days``; None keeps all periods."""
        if days is None:
            return self
        period_starts = {day and PERIODS[self.period](day) for day in days}
        return self._only(
            lambda partition: _parse_period_start(partition) in period_starts
        )

    def inside(self, partition_keys: Collection[PartitionKey]) -> Commit:
        return self._only(
            lambda partition: _parse_partition_key(partition) in partition_keys
        )

    def without(self, other: Commit) -> list[str]:
        return sorted(set(self.partitions) - set(other.partitions))

    def _only(self, predicate: Callable[[str], object]) -> Commit:
        return self._replace(partitions=list(filter(predicate, self.partitions)))

    def between(self, since: date | None, until: date | None) -> Commit:
        """Prune the snapshot to the periods overlapping a date range. None means unbounded."""
        if since is None and until is None:
            return self
        start = PERIODS[self.period](since or date.min)
        end = until or date.max
        return self._only(
            lambda partition: (day := _parse_period_start(partition))
            and start <= day <= end
        )

    def most_pieces(self) -> int:
        """Return the maximum number of directories for any (period, bucket) partition."""
        return max(
            Counter(map(_parse_partition_key, self.partitions)).values(), default=0
        )

    def whole_periods(self, days: Days) -> set[date]:
        """Expand ``days`` to all dates in the periods that contain them."""
        truncate = PERIODS[self.period]
        period_starts = {truncate(day) for day in days if day}
        candidate_ordinals = {
            min(start.toordinal() + offset, date.max.toordinal())
            for start in period_starts
            for offset in range(31)
        }
        return {
            day
            for day in map(date.fromordinal, candidate_ordinals)
            if truncate(day) in period_starts
        }

    def days_changed_since(self, previous: Commit | None) -> set[date]:
        """Return all dates in the periods changed since ``previous``, or in all periods if None."""
        changed_partitions = set(self.partitions) ^ set(
            previous.partitions if previous else ()
        )
        return self.whole_periods(set(map(_parse_period_start, changed_partitions)))


class CommitConflictError(RuntimeError):
    """Another writer committed first, so this write was based on a stale snapshot."""


class TableDirectory:
    """Manages the commits and data files of one table."""

    def __init__(
        self, spark: SparkSession, uri: str, period: str = "month", buckets: int = 1
    ):
        self.uri = uri
        self._folder = Directory(spark, uri)
        self._unwritten = Commit(0, period, [], buckets)
        self._own: list[ScratchDirectory] = []
        self._unused_since: dict[str, float] = {}

    def current(self) -> Commit:
        name = self._folder.last("commit-*")
        return self._unwritten if name is None else self._read(name)

    def _read(self, name: str) -> Commit:
        return Commit(**json.loads(self._folder.read_text(f"{name}/{_MANIFEST_FILE}")))

    def commit(
        self, base: Commit, rows: DataFrame, retained_partitions: list[str], **layout
    ) -> None:
        """Commit a snapshot consisting of ``rows`` and the ``retained_partitions`` of ``base``.

        If no partitions are retained, ``layout`` may change the period or number of buckets.
        """
        data_dir, staging_dir = (
            ScratchDirectory(rows.sparkSession, self._folder, prefix)
            for prefix in ("data", "draft")
        )
        partition_cols = [
            name for name in (PIECE, PERIOD, BUCKET) if name in rows.columns
        ]
        try:
            rows.write.partitionBy(*partition_cols).parquet(data_dir.uri)
        except Exception:
            data_dir.discard()
            raise
        pattern = "/".join(f"{column}=*" for column in partition_cols)
        new_partitions = [f"{data_dir.name}/{name}" for name in data_dir.names(pattern)]
        commit = base._replace(
            number=base.number + 1,
            partitions=retained_partitions + new_partitions,
            **layout,
        )
        staging_dir.write_text(_MANIFEST_FILE, json.dumps(commit._asdict(), indent=1))
        if self.current() != base or not staging_dir.claim(commit.name):
            staging_dir.discard()
            data_dir.discard()
            raise CommitConflictError(self.uri)
        self._own += [data_dir, staging_dir]
        self._tidy(commit)

    def replaced_folders(self, grace_seconds: float) -> list[str]:
        """List directories referenced only by commits superseded at least ``grace_seconds`` ago."""
        commit_names = self._folder.names("commit-*")
        cutoff_millis = 1000 * (time.time() - grace_seconds)
        old_commits = [
            name
            for name in commit_names
            if self._folder.extent(name).modified_millis <= cutoff_millis
        ]
        dirs_per_commit = [self._read(name).folders() for name in old_commits]
        expired_dirs = (
            set().union(*dirs_per_commit) - dirs_per_commit[-1]
            if dirs_per_commit
            else set()
        )
        return [
            f"{self.uri}/{name}"
            for name in sorted(expired_dirs)
            if self._folder.has(name)
        ]

    def _tidy(self, commit: Commit) -> None:
        """Delete this writer's expired directories so a long-running job does not fill storage."""
        now = time.monotonic()
        referenced_dirs = commit.folders()
        for directory in [
            directory
            for directory in self._own
            if directory.name not in referenced_dirs
        ]:
            if (
                now - self._unused_since.setdefault(directory.name, now)
                >= GRACE_SECONDS
            ):
                directory.discard()
                self._own.remove(directory)
                del self._unused_since[directory.name]
