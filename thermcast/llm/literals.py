"""Bounded-size lookup tables for use inside higher-order functions, where joins are unavailable.

Spark map lookups are linear scans, so a large map is hash-bucketed into an array of small maps.
A deeply nested literal is rendered again at every level whenever the plan is converted to a string,
and each task rebuilds its objects. To avoid this, a map is evaluated once and sent to the tasks as
the flat value of a scalar subquery. Assign the subquery to its own column and reference it once;
the optimiser then inlines it into the function.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    crc32,
    from_json,
    get,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
)

from thermcast.llm.workspace import checkpoint_result


def _json_literal(value: object, schema: str) -> Column:
    """Build a literal from a single JSON string, which the optimiser parses once."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=(",", ":"))), schema
    )


def look_up(bucketed_map: Column, buckets: int, key: Column) -> Column:
    """Return the value for a binary key, or null if the key is missing."""
    return bucketed_map[crc32(key).bitwiseAND(buckets - 1)][key]


def literal_map(
    spark: SparkSession, entries: Mapping[str, str], buckets: int
) -> Column:
    """Build a bucketed map with UTF-8 binary keys and values. ``buckets`` must be a power of 2."""
    maps = defaultdict(dict)
    for key, value in entries.items():
        maps[zlib.crc32(key.encode()) % buckets][key] = value
    lookup_table = _json_literal(
        list(map(maps.get, range(buckets))), "array<map<string, string>>"
    )
    maps = lookup_table.cast("array<map<binary, binary>>").alias("maps")
    return checkpoint_result(spark.range(1, numPartitions=1).select(maps)).scalar()


def computed_map(entries: DataFrame, buckets: int) -> Column:
    """Build a bucketed map like ``literal_map`` from a bounded DataFrame of (key, value, count).

    Keys within a bucket are sorted by descending count, so most lookups terminate early.
    """
    bucket_id = (crc32("key") % buckets).alias("id")
    sorted_entries = sort_array(
        collect_list(struct("count", "key", "value")), asc=False
    )
    nonempty_buckets = entries.groupBy(bucket_id).agg(
        sorted_entries.key.alias("keys"), sorted_entries.value.alias("values")
    )
    all_buckets = entries.sparkSession.range(buckets).join(
        nonempty_buckets.hint("merge"), "id", "left"
    )
    sorted_buckets = sort_array(collect_list(struct("id", "keys", "values")))
    maps = transform(
        sorted_buckets, lambda bucket: map_from_arrays(bucket["keys"], bucket["values"])
    )
    return checkpoint_result(all_buckets.agg(maps.alias("maps"))).scalar()


def concat_pieces(
    indices: Column, pieces: Sequence[bytes | None], default: str
) -> Column:
    """Concatenate the ``pieces`` at ``indices``, substituting ``default`` for missing ones."""
    encoded = [
        None if piece is None else base64.b64encode(piece).decode() for piece in pieces
    ]
    # Use binary values: a higher-order function copies strings it returns, but not binary values.
    lookup_table = _json_literal(encoded, "array<binary>")
    selected = transform(indices, lambda index: get(lookup_table, index))
    # array_join only accepts strings, but neither it nor the casts inspect the bytes.
    return array_join(selected.cast("array<string>"), "", default).cast("binary")
