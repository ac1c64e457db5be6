"""Hard negative mining: build (anchor, positive, negative) triplets for retriever training.

Scores use exact integer arithmetic, so results do not depend on hardware or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from thermcast.llm.arrays import ranges, find_runs
from thermcast.llm.residue_gemm import ResidueSystem
from thermcast.llm.workspace import Workspace, checkpoint_result, write_table
from thermcast.session import get_task_count

# Approximate number of vector components per task, for each of the candidate and anchor sides.
TILE_COMPONENTS = 1 << 22

# Scores are bounded by the largest squared norm, so this limit prevents int64 overflow.
_MAX_SCORE = 2**62
_NO_SCORE = np.iinfo(np.int64).min

_SCORES_PER_BATCH = 1 << 20
_MIN_ROWS_PER_TASK = 2_000

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor_row", "window", "vec_id", "score")]
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
    scale: float = 256,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Mine triplets from ``vectors`` (vec_id, embedding, label) for rows matching ``is_anchor``.

    Each component x is quantised to ``floor(scale * x)``. Candidates are ranked by descending
    inner product with the anchor (their score), then by ascending vec_id. An anchor's positives are
    the top ``positives`` other rows with the same label. Each positive is paired with the top
    ``negatives`` rows that have a different label and a score within ``window``, an inclusive range
    of fractions of the positive's score. A positive that scores below zero gets no negatives.
    Returns anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    Rows are dropped if their id, label, vector or any component is null, if any component is not
    finite, or if their squared norm would reach 2**62. Shorter vectors, including empty ones, are
    zero-padded. Rows are not deduplicated, so duplicates are positives for each other. The result
    is empty if the input has no rows or no anchors.

    Anchor blocks are scored against candidate shards in tiles of about ``tile_components`` per
    side. Partitioning is independent of row content, so frequent labels or vectors cause no skew.
    Blocks run sequentially, so the shuffle never holds more than one copy of the candidates.
    """
    if positives < 1 or negatives < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "need one or more positives and negatives, and a window within 0 and 1"
        )
    with Workspace(vectors.sparkSession) as workspace:
        quantised_df = workspace.table(_quantise(vectors, is_anchor, scale))
        search = _TopKSearch.over(quantised_df, tile_components, workspace)
        anchors_df = quantised_df.filter("is_anchor").selectExpr(
            "row as anchor_row", "vec_id as anchor_id", "label", "vector"
        )
        unbounded_windows = array(
            _bounds_struct(lit(_NO_SCORE + 1), lit(-(_NO_SCORE + 1)))
        )
        positives_df = search.best(
            anchors_df.withColumn("windows", unbounded_windows), True, positives
        )
        windows = transform(
            sort_array(collect_list("score"), asc=False),
            lambda score: _relative_score_bounds(score, window),
        )
        windows_df = positives_df.groupBy("anchor_row").agg(windows.alias("windows"))
        negatives_df = search.best(
            workspace.table(anchors_df.join(windows_df, "anchor_row")), False, negatives
        )
        pairs_df = positives_df.selectExpr(
            "anchor_row",
            "rank - 1 as window",
            "vec_id as positive_id",
            "score as positive_score",
        ).join(anchors_df.select("anchor_row", "anchor_id"), "anchor_row")
        return checkpoint_result(
            negatives_df.join(pairs_df, ["anchor_row", "window"]).selectExpr(
                "anchor_id",
                "positive_id",
                "rank",
                "vec_id as negative_id",
                "positive_score",
                "score as negative_score",
            )
        )


def _quantise(vectors: DataFrame, is_anchor: Column, scale: float) -> DataFrame:
    def quantise_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**32, floor(scaled))

    self_score = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.select(
            col("vec_id").cast("long"),
            "label",
            transform("embedding", quantise_component).alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .dropna(subset=["vec_id", "label"])
        .withColumns({"row": monotonically_increasing_id(), "self_score": self_score})
        .filter(col("self_score") < float(_MAX_SCORE))
    )


def _bounds_struct(low: Column, high: Column) -> Column:
    return struct(low.cast("long").alias("low"), high.cast("long").alias("high"))


def _relative_score_bounds(score: Column, ratios: tuple[float, float]) -> Column:
    """Return the exact, inclusive integer bounds of the range between two fractions of a score."""

    def floor_product(value: Column, ratio: float) -> Column:
        numerator, denominator = (
            Fraction(ratio).limit_denominator(10**6).as_integer_ratio()
        )
        product = value.cast("decimal(19)") * numerator
        return (product - pmod(product, lit(denominator))) / denominator

    return _bounds_struct(
        -floor_product(-score, ratios[0]), floor_product(score, ratios[1])
    )


@dataclass(frozen=True)
class _TopKSearch:
    """Top-k search within score windows over the materialised ``rows``."""

    rows: DataFrame
    system: ResidueSystem
    shards: int
    blocks: int
    work: Workspace

    @classmethod
    def over(
        cls, df: DataFrame, tile_components: int, workspace: Workspace
    ) -> _TopKSearch:
        num_rows, num_anchors, max_dim, max_score = df.agg(
            count("*"),
            count_if("is_anchor"),
            F.max(size("vector")),
            F.max("self_score"),
        ).first()
        tile_rows = max(1, tile_components // max(max_dim or 0, 16))
        min_shards = min(
            get_task_count(df.sparkSession), num_rows // _MIN_ROWS_PER_TASK
        )
        return cls(
            df,
            # max_score was summed in floating point, so add a margin for rounding error.
            ResidueSystem.covering(math.ceil(1.001 * (max_score or 0))),
            max(1, min_shards, math.ceil(num_rows / tile_rows)),
            max(1, math.ceil(num_anchors / tile_rows)),
            workspace,
        )

    def best(self, anchors_df: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Return the top ``k`` rows and their ``rank`` for each of an anchor's ``windows``."""
        shard = pmod(xxhash64("row"), lit(self.shards)).cast("int").alias("shard")
        all_shards = explode(sequence(lit(0), lit(self.shards - 1))).alias("shard")
        candidate_groups = self._by_shard(
            self.rows.select(shard, "row", "vec_id", "label", "vector")
        )
        rank_window = Window.partitionBy("anchor_row", "window").orderBy(
            desc("score"), "vec_id"
        )
        system, path = self.system, self.work.path()
        for block in range(self.blocks):
            in_block = pmod(xxhash64("anchor_row"), lit(self.blocks)) == block
            anchor_struct = struct("anchor_row", "label", "vector", "windows").alias(
                "anchor"
            )
            anchor_groups = self._by_shard(
                anchors_df.filter(in_block).select(all_shards, anchor_struct)
            )
            matches_df = anchor_groups.cogroup(candidate_groups).applyInArrow(
                lambda anchors, candidates: _top_k_in_tile(
                    system, same_label, k, anchors, candidates
                ),
                ", ".join(f"{name} long" for name in _MATCH_SCHEMA.names),
            )
            ranked_df = matches_df.withColumn("rank", row_number().over(rank_window))
            top_k_df = write_table(ranked_df.filter(col("rank") <= k), path, "append")
        return top_k_df

    def _by_shard(self, df: DataFrame) -> GroupedData:
        # Set the partition count explicitly, or Spark sizes tasks by bytes rather than compute cost.
        return df.repartition(4 * self.shards, "shard").groupBy("shard")


def _top_k_in_tile(
    system: ResidueSystem,
    same_label: bool,
    k: int,
    anchors: pa.Table,
    candidates: pa.Table,
) -> pa.Table:
    if not (anchors.num_rows and candidates.num_rows):
        return _MATCH_SCHEMA.empty_table()
    anchor_row_array, labels, vectors, windows = (
        anchors["anchor"].combine_chunks().flatten()
    )
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    candidate_rows = candidates["row"].to_numpy()
    anchor_rows = anchor_row_array.to_numpy()
    dim = pc.max(pc.list_value_length(vectors)).as_py()
    anchor_residues, candidate_residues = (
        system.residues(_to_matrix(v, dim)) for v in (vectors, candidates["vector"])
    )
    anchor_labels, candidate_labels = (
        pc.index_in(column, labels).fill_null(-1).to_numpy()
        for column in (labels, candidates["label"])
    )
    matches = []
    batch_size = max(1, _SCORES_PER_BATCH // len(vec_ids))
    for offset in range(0, len(labels), batch_size):
        batch = slice(offset, offset + batch_size)
        scores = system.inner_products(anchor_residues[:, batch], candidate_residues)
        excluded = (anchor_labels[batch, None] == candidate_labels) != same_label
        scores[excluded | (anchor_rows[batch, None] == candidate_rows)] = _NO_SCORE
        for window_index, anchor_indices, low, high in _iter_window_bounds(
            windows[batch]
        ):
            row, column = _top_k_within_bounds(scores[anchor_indices], low, high, k)
            matched_anchors = anchor_indices[row]
            window_indices = np.full(len(row), window_index)
            columns = [
                anchor_rows[offset + matched_anchors],
                window_indices,
                vec_ids[column],
                scores[matched_anchors, column],
            ]
            matches.append(pa.record_batch(columns, schema=_MATCH_SCHEMA))
    return pa.Table.from_batches(matches, _MATCH_SCHEMA).combine_chunks()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``dim``.

    Truncation does not affect scores: the dropped components would only be multiplied by padding.
    """
    vectors = pc.list_slice(vectors, 0, max(dim, 1))
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dim, 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _iter_window_bounds(windows: pa.ListArray) -> Iterator[tuple]:
    """Yield each window index, the anchors that have that window, and their low and high bounds."""
    lengths = pc.list_value_length(windows).to_numpy()
    anchor_indices = np.arange(len(lengths)).repeat(lengths)
    window_indices = ranges(0, lengths)
    low, high = (field.to_numpy() for field in windows.flatten().flatten())
    for window_index in range(lengths.max()):
        mask = window_indices == window_index
        yield window_index, anchor_indices[mask], low[mask, None], high[mask, None]


def _top_k_within_bounds(
    scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``k`` in-bounds scores; lower columns win ties."""
    scores = np.where(scores <= high, scores, _NO_SCORE)
    kth = max(0, scores.shape[1] - k)
    threshold = np.maximum(low, np.partition(scores, kth, axis=1)[:, kth, None])
    row, column = np.nonzero(scores >= threshold)
    order = np.lexsort((-scores[row, column], row))
    top_k = order[ranges(0, find_runs(row)[1]) < k]
    return row[top_k], column[top_k]
