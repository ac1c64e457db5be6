"""Upsert by key, keeping the row with the highest ``version`` and the incoming row on a tie.

The result does not depend on row order or duplicates, so writes are idempotent. ``upsert`` and
``upsert_few`` produce the same rows and differ only in cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, when, xxhash64

from thermcast.operators.ranking import latest_row_per_group

# Target number of rows sorted per task, regardless of table size.
ROWS_PER_TASK = 1_000_000

# Incoming rows are counted per hash bucket. A bucket's count is an upper bound for each key in it.
_NUM_KEY_BUCKETS = 4096


def _union_with_source_flag(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.withColumn("_incoming", lit(False)).unionByName(
        incoming.withColumn("_incoming", lit(True))
    )


def _keep_latest_per_key(
    combined_df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    return latest_row_per_group(combined_df, key, [*version, "_incoming"]).drop(
        "_incoming"
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert an incoming batch of any size into ``stored``.

    All rows are shuffled once by range, which keeps partitions balanced despite skew between zones.
    Both sides are counted, so a larger table gets more partitions rather than larger ones. If a hot
    key could overfill a partition, the incoming rows are deduplicated by key first. The result can
    be written partitioned by ``partition_cols`` without another sort. Those columns must be
    functionally dependent on the key.
    """
    bucket_counts_df = incoming.groupBy(
        pmod(xxhash64(*key), lit(_NUM_KEY_BUCKETS))
    ).count()
    bucket_sizes = [size for _, size in bucket_counts_df.collect()]
    if max(bucket_sizes, default=0) > ROWS_PER_TASK:
        incoming = latest_row_per_group(incoming, key, version or key)
    parallelism = stored.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil((stored.count() + sum(bucket_sizes)) / ROWS_PER_TASK)
    )
    partitioned_df = _union_with_source_flag(stored, incoming).repartitionByRange(
        num_partitions, *partition_cols, *key
    )
    return _keep_latest_per_key(partitioned_df, [*partition_cols, *key], version)


def upsert_few(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Upsert an incoming batch that the caller has verified is small enough to broadcast.

    Returns the unmatched stored rows, which are neither shuffled nor sorted, and the latest row
    for each remaining key. Only key hashes are broadcast, so the size is bounded by the row count.
    A hash collision is harmless: the stored row goes through deduplication and is retained.
    """
    key_hashes_df = broadcast(incoming.select(xxhash64(*key).alias("_hash")))
    join_condition = xxhash64(*key) == col("_hash")
    matched_df = stored.join(key_hashes_df, join_condition, "left_semi")
    unmatched_df = stored.join(key_hashes_df, join_condition, "left_anti")
    return unmatched_df, _keep_latest_per_key(
        _union_with_source_flag(matched_df, incoming), key, version
    )


def classify_upsert_effects(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    timestamp_col: str = "created_at",
) -> DataFrame:
    """Return each incoming key's ``effect``: ``inserted``, ``replaced``, or ``stale`` if outdated."""
    incoming_versions_df = incoming.groupBy(*key).agg(
        F.max(timestamp_col).alias("_offered_at")
    )
    stored_versions_df = stored.select(*key, col(timestamp_col).alias("_held_at"))
    effect = (
        when(col("_held_at").isNull(), "inserted")
        .when(col("_held_at") > col("_offered_at"), "stale")
        .otherwise("replaced")
    )
    return incoming_versions_df.join(
        stored_versions_df.hint("merge"), list(key), "left"
    ).select(*key, effect.alias("effect"))
