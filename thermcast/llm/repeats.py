"""Exact substring deduplication, using suffix arrays over candidate segments of the corpus.

A suffix array over the whole corpus would not fit in one task. Identical windows share an anchor
(see ``anchors``), so the array can be partitioned into one small bucket per anchor:

1. Count the anchors. If an anchor occurs once, its windows are unique and their text is never
   shuffled.
2. Extract the remaining segments and deduplicate them before the shuffle.
3. Sort the suffixes of each anchor's segments. A window is unique if it differs from both of its
   neighbours in sort order and its segment occurs once.
4. Treat all other windows as repeated. Each unique window has a single location, so no result
   has to be joined back to the many occurrences of a common passage.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    decode,
    encode,
    lag,
    lead,
    lit,
    octet_length,
    regexp_replace,
    size,
    sort_array,
    stack,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from thermcast.llm.anchors import MIN_WINDOW, anchor_lengths, iter_segments
from thermcast.llm.arrays import (
    Batches,
    slice_batches,
    concat_bytes,
    lengths_to_offsets,
    ranges,
    find_runs,
)
from thermcast.llm.suffix_array import build_suffix_arrays
from thermcast.llm.texts import deduplicate_texts, text_digest
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result

# A run of consecutive windows within one text.
_RUN_SCHEMA = "text_id long, start long, windows long"
_SEGMENT_SCHEMA = "anchor long, segment binary, text_id long, start long, count long"
_SORT_BATCH_BYTES = 1 << 19

# Matches a truncated UTF-8 sequence at either end of a byte string decoded as Latin-1.
_TRUNCATED_UTF8_PATTERN = (
    r"\A[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
)


def find_repeated_spans(
    docs: DataFrame, window: int = 200, segments_per_sort: int = 32
) -> DataFrame:
    """Add ``spans``, the (start, end) ranges of repeated UTF-8 bytes, to ``docs`` (doc_id, text).

    A byte is repeated if it lies in a substring of ``window`` bytes that also occurs at another
    position, in the same document or any other. All occurrences count, including the first. Spans
    are maximal, sorted and end-exclusive. Texts that are null, empty or shorter than ``window``
    have no spans, and duplicate rows count as repeats. Texts are never truncated, and empty input
    produces empty output.

    An anchor with more than ``segments_per_sort`` distinct segments is split recursively using
    longer anchors, and the resulting buckets are sorted as usual. This setting does not affect
    the result.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"the window must be at least {MIN_WINDOW} bytes")
    shortest_anchor, *longer_anchors = sorted(set(anchor_lengths(window)))
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.table(
            deduplicate_texts(docs.filter(octet_length("text") >= window))
        )
        texts = texts.withColumn("windows", col("n_bytes").cast("long") - (window - 1))
        candidate_runs = workspace.table(
            _runs_with_shared_anchors(texts, window, shortest_anchor)
        )
        runs_by_text = candidate_runs.groupBy("text_id").agg(
            collect_list(struct("start", "windows")).alias("runs")
        )
        segments = (
            texts.select("text_id", "text")
            .join(runs_by_text, "text_id")
            .mapInArrow(
                partial(_segment_texts, window, shortest_anchor), _SEGMENT_SCHEMA
            )
        )
        unique_runs = _find_unique_runs(
            workspace,
            workspace.table(segments),
            window,
            segments_per_sort,
            longer_anchors,
        )
        duplicate_texts = texts.filter(col("copies") > 1).withColumn("start", lit(0))
        spans = _runs_to_byte_spans(
            [(candidate_runs, 1), (unique_runs, -1), (duplicate_texts, 1)], window
        )
        spans_by_digest = checkpoint_result(
            texts.join(spans, "text_id").select("digest", "spans")
        )
    docs_with_spans = left_join_results(docs, text_digest(), spans_by_digest, "digest")
    return docs_with_spans.withColumn("spans", coalesce("spans", array()))


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. The result may not be valid UTF-8."""
    return concat_ws("", _slices_outside_spans(text, spans).cast("array<string>")).cast(
        "binary"
    )


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text outside the spans, dropping characters split by a span boundary."""

    def strip_partial_characters(chunk: Column) -> Column:
        stripped = regexp_replace(
            decode(chunk, "ISO-8859-1"), _TRUNCATED_UTF8_PATTERN, ""
        )
        return encode(stripped, "ISO-8859-1").cast("string")

    remaining_text = concat_ws(
        "", transform(_slices_outside_spans(text, spans), strip_partial_characters)
    )
    return when(size(spans) > 0, remaining_text).otherwise(text)


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    return zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], octet_length(text)),
        lambda start, end: substring(text.cast("binary"), start + 1, end - start),
    )


def _runs_with_shared_anchors(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Return runs of windows with shared anchors, as the gaps between unique-anchor segments."""
    anchor_runs = texts.select("text_id", "text").mapInArrow(
        partial(_extract_anchor_runs, window, anchor), f"anchor long, {_RUN_SCHEMA}"
    )
    unique_anchors = _count_occurrences(
        anchor_runs.withColumn("count", lit(1)), "anchor"
    ).filter(col("count") == 1)
    text_ends = texts.select(
        "text_id", col("windows").alias("start"), lit(0).alias("windows")
    )
    window_spec = Window.partitionBy("text_id").orderBy("start")
    gap_start = lag(col("start") + col("windows"), 1, 0).over(window_spec)
    gaps = (
        unique_anchors.select(text_ends.columns)
        .union(text_ends)
        .withColumns({"start": gap_start, "windows": col("start") - gap_start})
    )
    return gaps.filter(col("windows") > 0)


def _count_occurrences(df: DataFrame, *keys: str) -> DataFrame:
    """Sum ``count`` by key. The other columns are only meaningful when the total is 1."""
    other_aggs = [F.min(name).alias(name) for name in df.drop("count", *keys).columns]
    return df.groupBy(*keys).agg(F.sum("count").alias("count"), *other_aggs)


def _find_unique_runs(
    workspace: Workspace,
    segments: DataFrame,
    window: int,
    segments_per_sort: int,
    longer_anchors: list[int],
) -> DataFrame:
    """Return runs of unique windows, re-splitting oversized buckets using longer anchors."""
    distinct_segments = workspace.table(
        _count_occurrences(segments, "anchor", "segment")
    )
    candidate_anchors = (
        distinct_segments.groupBy("anchor")
        .agg(count("*").alias("variants"), F.min("count").alias("rarest"))
        .filter(col("rarest") == 1)
    )
    candidates = workspace.table(distinct_segments.join(candidate_anchors, "anchor"))
    variants = col("variants")
    # Once an anchor spans the whole window, only a hash collision can produce a second variant.
    is_oversized = (variants > max(1, segments_per_sort)) & lit(bool(longer_anchors))
    n_windows = (octet_length("segment") - (window - 1)).alias("windows")
    single_variant_runs = candidates.filter(variants == 1).select(
        "text_id", "start", n_windows
    )
    sortable = candidates.filter((variants > 1) & ~is_oversized)
    oversized = candidates.filter(is_oversized)
    unique_runs = _find_unique_runs_by_sorting(sortable, window).union(
        single_variant_runs
    )
    if oversized.isEmpty():
        return unique_runs
    subsegments = oversized.mapInArrow(
        partial(_resplit_segments, window, longer_anchors[0]), _SEGMENT_SCHEMA
    )
    return unique_runs.union(
        _find_unique_runs(
            workspace, subsegments, window, segments_per_sort, longer_anchors[1:]
        )
    )


def _find_unique_runs_by_sorting(segments: DataFrame, window: int) -> DataFrame:
    location = struct(
        "text_id", "start", "count", octet_length("segment").alias("size")
    )
    member = struct(
        col("segment").cast("string").alias("segment"), location.alias("place")
    )
    buckets = segments.groupBy("anchor").agg(collect_list(member).alias("members"))
    buckets = buckets.select(
        concat_ws("", "members.segment").cast("binary").alias("joined"),
        col("members.place").alias("places"),
    )
    # Batch buckets of similar length: the vectorized sort runs as many steps as the longest needs.
    sorted_buckets = buckets.sortWithinPartitions(octet_length("joined"))
    return sorted_buckets.mapInArrow(partial(_sort_buckets, window), _RUN_SCHEMA)


def _runs_to_byte_spans(
    signed_runs: list[tuple[DataFrame, int]], window: int
) -> DataFrame:
    """Return (text_id, spans) covering the windows whose runs have a positive sum of signs."""
    boundaries, *other_boundaries = (
        runs.select(
            "text_id",
            stack(
                lit(2),
                col("start").cast("long"),
                lit(sign),
                col("start") + col("windows"),
                lit(-sign),
            ).alias("start", "change"),
        )
        for runs, sign in signed_runs
    )
    for other in other_boundaries:
        boundaries = boundaries.union(other)
    window_spec = Window.partitionBy("text_id").orderBy("start")
    repeated = (
        boundaries.groupBy("text_id", "start")
        .agg(F.sum("change").alias("change"))
        .withColumn("depth", F.sum("change").over(window_spec))
        .withColumn("end", lead("start").over(window_spec) + (window - 1))
        .filter(col("depth") > 0)
    )
    merged = (
        repeated.withColumn("apart", col("start") > lag("end").over(window_spec))
        .withColumn("span", count_if("apart").over(window_spec))
        .groupBy("text_id", "span")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.max("end").cast("int").alias("end"),
        )
    )
    spans = sort_array(collect_list(struct("start", "end")))
    return merged.groupBy("text_id").agg(spans.alias("spans"))


def _extract_anchor_runs(window: int, anchor: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = concat_bytes(batch["text"])
        text_ids = batch["text_id"].to_numpy()
        for segments in iter_segments(data, offsets, window, anchor):
            yield pa.record_batch(
                {
                    "anchor": segments.anchors,
                    "text_id": text_ids[segments.texts],
                    "start": segments.starts - offsets[segments.texts],
                    "windows": segments.windows,
                }
            )


def _extract_segment_bytes(
    data: bytes, starts: np.ndarray, window_counts: np.ndarray, window: int
) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + window_counts + window - 1).tolist())
    return pa.array([data[start:end] for start, end in bounds], pa.binary())


def _segment_texts(window: int, anchor: int, batches: Batches) -> Batches:
    """Extract each text's ``runs`` and split them into segments by anchor."""
    for batch in batches:
        data, offsets = concat_bytes(batch["text"])
        row_indices = batch["runs"].value_parent_indices().to_numpy()
        starts, window_counts = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        columns = {
            "segment": _extract_segment_bytes(
                data, offsets[row_indices] + starts, window_counts, window
            ),
            "text_id": batch["text_id"].take(row_indices),
            "start": starts,
            "count": np.ones(len(starts), dtype=np.int64),
        }
        yield from _resplit_segments(window, anchor, [pa.record_batch(columns)])


def _resplit_segments(window: int, anchor: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = concat_bytes(batch["segment"])
        shifts = batch["start"].to_numpy() - offsets[:-1]
        for segments in iter_segments(data, offsets, window, anchor):
            yield pa.record_batch(
                {
                    "anchor": segments.anchors,
                    "segment": _extract_segment_bytes(
                        data, segments.starts, segments.windows, window
                    ),
                    "text_id": batch["text_id"].take(segments.texts),
                    "start": segments.starts + shifts[segments.texts],
                    "count": batch["count"].take(segments.texts),
                }
            )


def _sort_buckets(window: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "joined", _SORT_BATCH_BYTES):
        data, bucket_offsets = concat_bytes(batch["joined"])
        location_fields = batch["places"].flatten().flatten()
        text_ids, starts, counts, sizes = (
            field.to_numpy() for field in location_fields
        )
        segment_offsets = lengths_to_offsets(sizes)[:-1]
        byte_to_segment = np.arange(len(sizes)).repeat(sizes)
        is_window_start = np.zeros(len(data), dtype=bool)
        is_window_start[ranges(segment_offsets, sizes - window + 1)] = True

        suffixes = build_suffix_arrays(np.frombuffer(data, np.uint8), bucket_offsets)
        suffixes = suffixes[is_window_start[suffixes]]
        differs = _differs_from_previous(data, suffixes, window)
        unique_positions = np.sort(
            suffixes[
                differs[:-1] & differs[1:] & (counts[byte_to_segment[suffixes]] == 1)
            ]
        )

        run_starts, run_lengths = find_runs(
            unique_positions - np.arange(len(unique_positions))
        )
        segment_indices = byte_to_segment[unique_positions[run_starts]]
        yield pa.record_batch(
            {
                "text_id": text_ids[segment_indices],
                "start": starts[segment_indices]
                + unique_positions[run_starts]
                - segment_offsets[segment_indices],
                "windows": run_lengths,
            }
        )


def _differs_from_previous(
    data: bytes, suffixes: np.ndarray, window: int
) -> np.ndarray:
    """Flag suffixes whose first ``window`` bytes differ from those of the previous suffix.

    The mask has one extra trailing element, and its first and last elements are always true.
    """
    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    differs = np.ones(len(suffixes) + 1, dtype=bool)
    chunk_size = max(1, _SORT_BATCH_BYTES // window)
    for start in range(1, len(suffixes), chunk_size):
        chunk = windows[suffixes[start - 1 : start + chunk_size]]
        differs[start : start + len(chunk) - 1] = chunk[1:] != chunk[:-1]
    return differs
