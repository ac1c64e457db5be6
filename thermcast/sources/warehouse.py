"""Parquet tables written by jobs, with read, upsert, append and overwrite operations."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, expr, lit, regexp_extract, trunc

from thermcast.operators.upsert import upsert, upsert_few
from thermcast.session import broadcast_if_small, materialize, new_scratch_path
from thermcast.settings import ZONE
from thermcast.sources.commits import (
    BUCKET,
    GRACE_SECONDS,
    PERIOD,
    PERIODS,
    PIECE,
    PartitionKey,
    Commit,
    Days,
    CommitConflictError,
    TableDirectory,
)
from thermcast.sources.folders import PathStats, Directory
from thermcast.sources.schemas import TableSpec, to_ddl
from thermcast.sources.tables import empty_table, table_exists, read_table

# An upsert of up to this many rows broadcasts their key hashes instead of shuffling the table.
BROADCAST_KEYS = 1_000_000

# Each insert adds a data directory to the partitions it touches. At this many, they are compacted.
MAX_PIECES = 100

# An upsert rewrites whole partitions, so tables whose seed exceeds these sizes get shorter periods.
PERIOD_THRESHOLD_BYTES = {"day": 200 << 30, "week": 20 << 30}

# Target partition size, used to choose the bucket count. Assumes three years of data.
CELL_BYTES = 64 << 20
MAX_BUCKETS = 256
_PERIODS_IN_THREE_YEARS = {"day": 1096, "week": 157, "month": 36}

_MAX_WRITE_ATTEMPTS = 5


def collect_distinct_days(rows: DataFrame, day: Column | str) -> set[date | None]:
    """Collect the distinct dates in ``rows``. Low cardinality makes this safe at any row count."""
    return {row[0] for row in rows.select(day).distinct().collect()}


def _retry_on_conflict(write_fn: Callable) -> Callable:
    @functools.wraps(write_fn)
    def wrapper(*args, **kwargs):
        for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
            try:
                return write_fn(*args, **kwargs)
            except CommitConflictError:
                if not attempts_left:
                    raise

    return wrapper


class Warehouse:
    """Manages the tables under ``root``. New ones are partitioned by ``period``: month, week or day.

    If the zone is part of a table's key, each period is also hash-partitioned by zone into
    ``buckets``. If either setting is omitted, it is chosen per table from the seed data size.
    Writes are atomic: readers never see a partial write, and a failed write changes nothing. A
    table with no commits is read from the ``seed`` directory, unless it is listed in ``unseeded``.
    Its first write copies the seed rows; the seed itself is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        unseeded: Iterable[TableSpec] = (),
        period: str | None = None,
        buckets: int | None = None,
    ):
        _validate_layout(period, buckets)
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seed = seed
        self._unseeded = {spec.name for spec in unseeded}
        self._period = period
        self._buckets = buckets
        self._folders: dict[str, TableDirectory] = {}

    @classmethod
    def copy_of(
        cls, spark: SparkSession, seed: str, unseeded: Iterable[TableSpec] = ()
    ) -> Warehouse:
        """Create an isolated, writable copy of the ``seed`` tables in shared scratch storage."""
        return cls(spark, new_scratch_path(spark), seed, unseeded)

    def state(self, spec: TableSpec) -> Commit:
        """Return the table's current commit, which jobs can use to detect later changes."""
        return self._folder(spec).current()

    def has(self, spec: TableSpec) -> bool:
        return self.state(spec).number > 0 or self._is_seeded(spec)

    def seed_extent(self, spec: TableSpec) -> PathStats | None:
        """Return the seed's size and modification time, which jobs can use to detect new data."""
        if not self._is_seeded(spec):
            return None
        return Directory(self.spark, self._seed).extent(f"{spec.name}.parquet")

    def read(
        self,
        spec: TableSpec,
        days: Days | None = None,
        since: date | None = None,
        until: date | None = None,
        zones: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, pruning committed periods that contain none of ``days`` or
        fall outside the range ``since`` to ``until``, and buckets that contain none of ``zones``.
        The remaining partitions are returned in full, with no row-level filtering.
        """
        commit = self._existing(spec).between(since, until).holding(days)
        df = self._partitioned(spec, commit)
        if commit.partitions and (since or until):
            first_period = PERIODS[commit.period](since or date.min)
            df = df.filter(
                f"{PERIOD} between date'{first_period}' and date'{until or date.max}'"
            )
        if commit.partitions and commit.buckets > 1 and zones is not None:
            zone_buckets = zones.select(_bucket_expr(commit)).distinct().collect()
            df = df.filter(col(BUCKET).isin([bucket for (bucket,) in zone_buckets]))
        return df.select(*spec.columns)

    def scan(self, spec: TableSpec) -> DataFrame:
        """Read the full table with its ``period`` column and, if bucketed, its ``bucket`` column.

        Filters and joins on these columns let Spark prune partitions.
        """
        return self._partitioned(spec, self._existing(spec)).drop(*spec.lineage, PIECE)

    def read_earlier(
        self, spec: TableSpec, state: Commit, rows: DataFrame
    ) -> DataFrame:
        """Read the partitions of ``rows`` as of a recent commit ``state``, with lineage columns."""
        return self._stored(
            spec, state.inside(_count_rows_by_partition(spec, state, rows))
        )

    def read_around(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        """Read the table from the earliest to the latest date in ``rows``, inclusive."""
        days = collect_distinct_days(rows, spec.row_date())
        return self.read(spec, days).filter(spec.spanning(days))

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Like ``read``, but include lineage columns and return no rows if the table is missing."""
        return self._stored(spec, self.state(spec))

    @_retry_on_conflict
    def upsert(self, spec: TableSpec, rows: DataFrame) -> None:
        """Upsert ``rows`` by key, creating the table if needed.

        Only the affected partitions are read and rewritten. ``rows`` is scanned more than once,
        so materialize it first if it is expensive to compute.
        """
        base = self.state(spec)
        partition_counts = _count_rows_by_partition(spec, base, rows)
        if base.number and not partition_counts:
            return
        affected = base.inside(partition_counts)
        existing_df = _add_partition_columns(spec, base, self._stored(spec, affected))
        incoming_df = _add_partition_columns(spec, base, rows)
        # The first write copies the entire seed, regardless of the incoming row count.
        row_count = sum(partition_counts.values()) + (
            0 if base.number else existing_df.count()
        )
        if row_count > BROADCAST_KEYS:
            merged_df = upsert(
                existing_df,
                incoming_df,
                spec.key,
                spec.version,
                _get_partition_columns(incoming_df),
            )
        else:
            unchanged_df, upserted_df = upsert_few(
                existing_df, incoming_df, spec.key, spec.version
            )
            # Committed files are already grouped by partition; seed files are not.
            if base.number:
                merged_df = unchanged_df.unionByName(
                    _rebalance_by_partition(upserted_df)
                )
            else:
                merged_df = _rebalance_by_partition(
                    unchanged_df.unionByName(upserted_df)
                )
        self._folder(spec).commit(base, merged_df, base.without(affected))

    @_retry_on_conflict
    def insert_new(self, spec: TableSpec, rows: DataFrame) -> None:
        """Insert rows whose key does not exist yet; a cheaper ``upsert`` for immutable rows.

        Reads only the keys in the date range of ``rows``, and rewrites files only to compact them.
        """
        base = self.state(spec)
        days = collect_distinct_days(rows, spec.row_date())
        if base.holding(days).most_pieces() >= MAX_PIECES:
            self.upsert(spec, rows)
        elif days or not base.number:
            existing_df = self._stored(spec, base.holding(days)).filter(
                spec.spanning(days)
            )
            key_cols = list(spec.key)
            self._add(
                spec,
                base,
                rows.dropDuplicates(key_cols).join(existing_df, key_cols, "left_anti"),
            )

    @_retry_on_conflict
    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append ``rows`` without deduplicating or rewriting existing files."""
        self._add(spec, self.state(spec), rows)

    @_retry_on_conflict
    def replace(
        self, spec: TableSpec, rows: DataFrame, days: Days | None = None
    ) -> None:
        """Overwrite the table with ``rows``, or only the whole periods that contain ``days``."""
        base = self.state(spec)
        retained_partitions = base.without(base.holding(days))
        self._folder(spec).commit(
            base, _prepare_for_write(spec, base, rows), retained_partitions
        )

    @_retry_on_conflict
    def rearrange(
        self, spec: TableSpec, period: str | None = None, buckets: int | None = None
    ) -> None:
        """Repartition a table with a new period or bucket count, leaving its data unchanged."""
        _validate_layout(period, buckets)
        base = self.state(spec)
        layout = {
            "period": period or base.period,
            "buckets": buckets if buckets and ZONE in spec.key else base.buckets,
        }
        df = _prepare_for_write(spec, base._replace(**layout), self._stored(spec, base))
        self._folder(spec).commit(base, df, [], **layout)

    @_retry_on_conflict
    def exchange(
        self,
        spec: TableSpec,
        select_keys_to_delete: Callable[[DataFrame], DataFrame],
        insert_df: DataFrame | None = None,
    ) -> None:
        """Delete the stored keys chosen by ``select_keys_to_delete`` and insert ``insert_df``.

        Only partially deleted data directories are rewritten. Those with no deletes are retained,
        and fully deleted ones are dropped without reading their non-key columns.
        """
        base, key_cols = self.state(spec), list(spec.key)
        existing_df = self._stored(spec, base)
        delete_keys_df = materialize(
            select_keys_to_delete(existing_df.select(*key_cols))
            .select(*key_cols)
            .distinct()
        )
        retained_partitions = []
        if base.partitions:
            path_col = regexp_extract("_metadata.file_path", r".*/(data-.*)/", 1).alias(
                "place"
            )
            delete_ratios = (
                existing_df.select(*key_cols, path_col)
                .join(delete_keys_df.withColumn("lost", lit(1)), key_cols, "left")
                .groupBy("place")
                .agg(F.count("lost") / F.count("*"))
                .collect()
            )
            retained_partitions = sorted(
                path for path, ratio in delete_ratios if not ratio
            )
            partitions_to_rewrite = [
                path for path, ratio in delete_ratios if 0 < ratio < 1
            ]
            existing_df = self._stored(
                spec, base._replace(partitions=partitions_to_rewrite)
            )
        df = _prepare_for_write(
            spec,
            base,
            existing_df.join(broadcast_if_small(delete_keys_df), key_cols, "left_anti"),
        )
        if spec.piece:
            # Put the remaining rows in a separate sub-partition to avoid rewriting them again.
            df = df.withColumn(PIECE, bitwise_not(PIECE))
        if insert_df is not None:
            df = df.unionByName(_prepare_for_write(spec, base, insert_df))
        self._folder(spec).commit(base, df, retained_partitions)

    def replaced_folders(self, grace_seconds: float = GRACE_SECONDS) -> list[str]:
        """List superseded data directories that have been unreferenced for ``grace_seconds``.

        A job deletes only its own output, so these are left for storage-level cleanup. They are
        safe to delete while jobs run: the list never includes seed data or in-progress writes.
        """
        commit_paths = Directory(self.spark, self.root).names("*/commit-*")
        table_names = sorted({path.partition("/")[0] for path in commit_paths})
        tables = (
            TableDirectory(self.spark, f"{self.root}/{name}") for name in table_names
        )
        return [
            path for table in tables for path in table.replaced_folders(grace_seconds)
        ]

    def _add(self, spec: TableSpec, base: Commit, rows: DataFrame) -> None:
        if not base.number:
            rows = self._stored(spec, base).unionByName(spec.conform(rows))
        self._folder(spec).commit(
            base, _prepare_for_write(spec, base, rows), base.partitions
        )

    def _folder(self, spec: TableSpec) -> TableDirectory:
        if spec.name not in self._folders:
            uri = f"{self.root}/{spec.name}"
            self._folders[spec.name] = TableDirectory(
                self.spark, uri, *self._first_layout(spec)
            )
        return self._folders[spec.name]

    def _first_layout(self, spec: TableSpec) -> tuple[str, int]:
        seed_bytes = stats.size if (stats := self.seed_extent(spec)) else 0
        candidates = (
            name
            for name, threshold in PERIOD_THRESHOLD_BYTES.items()
            if seed_bytes > threshold
        )
        period = self._period or next(candidates, "month")
        num_periods = _PERIODS_IN_THREE_YEARS[period] if spec.dated_by else 1
        num_buckets = min(MAX_BUCKETS, math.ceil(seed_bytes / num_periods / CELL_BYTES))
        return period, (self._buckets or num_buckets or 1) if ZONE in spec.key else 1

    def _existing(self, spec: TableSpec) -> Commit:
        commit = self.state(spec)
        if not (commit.number or spec.optional or self._is_seeded(spec)):
            raise FileNotFoundError(
                f"no table {spec.name} in {self.root} or its seed folder"
            )
        return commit

    def _is_seeded(self, spec: TableSpec) -> bool:
        seed_enabled = self._seed is not None and spec.name not in self._unseeded
        return seed_enabled and table_exists(self.spark, self._seed, spec)

    def _stored(self, spec: TableSpec, commit: Commit) -> DataFrame:
        return self._partitioned(spec, commit).select(*spec.stored_columns)

    def _partitioned(self, spec: TableSpec, commit: Commit) -> DataFrame:
        """Read a commit's rows along with the partition columns encoded in the directory names."""
        if not commit.number and self._is_seeded(spec):
            return _add_partition_columns(
                spec, commit, read_table(self.spark, self._seed, spec)
            )
        if not commit.partitions:
            return _add_partition_columns(spec, commit, empty_table(self.spark, spec))
        uri = self._folder(spec).uri
        # Each write nests its partitions in its own directory, which is not a valid partition path.
        reader = self.spark.read.options(basePath=uri, ignoreInvalidPartitionPaths=True)
        paths = [f"{uri}/{partition}" for partition in commit.partitions]
        return reader.schema(to_ddl({**spec.stored_columns, PERIOD: "date"})).parquet(
            *paths
        )


def _validate_layout(period: str | None, buckets: int | None) -> None:
    if period and period not in PERIODS:
        raise ValueError(f"period must be one of {list(PERIODS)}, not {period!r}")
    if buckets is not None and buckets < 1:
        raise ValueError(f"a period needs at least one bucket, not {buckets}")


def _period(spec: TableSpec, commit: Commit) -> Column:
    return (
        spec.row_date()
        if commit.period == "day"
        else trunc(spec.row_date(), commit.period)
    )


def _bucket_expr(commit: Commit) -> Column:
    return expr(f"int(pmod(xxhash64(bigint({ZONE})), {commit.buckets}))")


def _count_rows_by_partition(
    spec: TableSpec, commit: Commit, rows: DataFrame
) -> dict[PartitionKey, int]:
    """Count rows per (period, bucket). Low cardinality makes this safe at any row count."""
    bucket = _bucket_expr(commit) if commit.buckets > 1 else lit(0)
    counts = rows.groupBy(_period(spec, commit), bucket.alias(BUCKET)).count().collect()
    return {(period_start, bucket): count for period_start, bucket, count in counts}


def _add_partition_columns(
    spec: TableSpec, commit: Commit, rows: DataFrame
) -> DataFrame:
    partition_exprs = {PERIOD: _period(spec, commit)}
    if commit.buckets > 1:
        partition_exprs[BUCKET] = _bucket_expr(commit)
    if spec.piece:
        partition_exprs[PIECE] = expr(spec.piece)
    return spec.conform(rows).withColumns(partition_exprs)


def _get_partition_columns(rows: DataFrame) -> list[str]:
    return [name for name in (PERIOD, BUCKET) if name in rows.columns]


def _rebalance_by_partition(rows: DataFrame) -> DataFrame:
    """Shuffle by the partition columns; Spark splits large partitions and coalesces small ones."""
    return rows.hint("rebalance", *_get_partition_columns(rows))


def _prepare_for_write(spec: TableSpec, commit: Commit, rows: DataFrame) -> DataFrame:
    rows = _add_partition_columns(spec, commit, rows)
    return (
        _rebalance_by_partition(rows) if spec.dated_by or commit.buckets > 1 else rows
    )
