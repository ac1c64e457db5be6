"""Approximate nearest neighbours by query-aware LSH with collision counting (Huang et al., 2015).

Each hash function is a random projection of the unit vectors, stored as a sorted array. A query
centres a window on its own projection in each array and widens all windows incrementally. This is
virtual rehashing: buckets grow without rebuilding the index. A vector that falls in enough windows
becomes a candidate and is verified exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from thermcast.llm.workspace import Workspace, checkpoint_result
from thermcast.session import get_task_count

_DIAMETER = 2.0


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters. ``recall`` is the probability of verifying a vector at the search radius."""

    projections: int = 64
    recall: float = 0.97
    half_width: float = 1.4
    first_radius: float = 0.125
    growth: float = 2.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        normal = NormalDist()
        collision_prob = 2 * normal.cdf(self.half_width) - 1
        stddev = math.sqrt(self.projections * collision_prob * (1 - collision_prob))
        return math.floor(
            self.projections * collision_prob - normal.inv_cdf(self.recall) * stddev
        )


class _Shard:
    """An LSH index for one shard, with all projections offset into a single sorted array."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._hashing = config
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        rng = np.random.default_rng(config.seed)
        self._directions = rng.standard_normal((config.projections, vectors.shape[1]))
        max_extent = (
            np.linalg.norm(self._directions, axis=1).max()
            + _DIAMETER * config.half_width
        )
        self._origins = 2 * max_extent * np.arange(config.projections)
        projected = (
            self._directions @ (vectors / self._norms[:, None]).T
            + self._origins[:, None]
        )
        order = projected.argsort(axis=1)
        self._line = np.take_along_axis(projected, order, 1).ravel()
        self._rows = order.ravel()

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` IDs and cosine scores, stopping once ``k`` are within the radius."""
        config = self._hashing
        threshold = self._hashing.threshold
        norm = np.sqrt((query * query).sum())
        centres = self._directions @ (query / norm) + self._origins
        low = high = self._line.searchsorted(centres).tolist()
        collisions = np.zeros(len(self._ids), dtype=np.int64)
        unverified = self._ids != query_id
        ids, scores = self._ids[:0], np.empty(0)
        radius = config.first_radius
        while True:
            half_window = config.half_width * radius
            new_low = self._line.searchsorted(centres - half_window).tolist()
            new_high = self._line.searchsorted(centres + half_window).tolist()
            new_rows = [
                self._rows[start:end]
                for start, end in zip(new_low + high, low + new_high)
            ]
            collisions += np.bincount(
                np.concatenate(new_rows), minlength=len(collisions)
            )
            low, high = new_low, new_high

            candidates = np.flatnonzero(
                unverified & ((collisions >= threshold) | (radius >= _DIAMETER))
            )
            unverified[candidates] = False
            cosines = (self._vectors[candidates] * query).sum(axis=1) / (
                self._norms[candidates] * norm
            )
            ids = np.append(ids, self._ids[candidates])
            scores = np.append(scores, cosines)
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]

            required_radius = (
                math.sqrt(np.clip(2 - 2 * scores[-1], 0, 4))
                if len(ids) == k
                else _DIAMETER
            )
            if required_radius <= radius:
                return ids, scores
            radius = min(required_radius, radius * config.growth)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: LshConfig = LshConfig(),
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return query_id, rank, vec_id and score for each query's ``k`` approximate neighbours.

    Both inputs have ``vec_id`` and ``embedding`` columns. The score is the exact cosine similarity,
    with ties broken by the smaller ID. Every vector is indexed. Vectors are hash-partitioned into
    shards and queries into blocks of about ``block_values`` elements. The hash includes the ID, so
    identical vectors do not cause skew. Each block searches every shard.

    Rows with a null ID and vectors that are null, zero or contain non-finite values are ignored.
    Duplicate rows count once. A query never matches its own ID or a vector of a different
    dimension, and queries with the same ID share one ranking. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("ask for at least one neighbour")

    def search_shard(shard_vectors: pa.Table, block_queries: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard_vectors.num_rows and block_queries.num_rows:
            shard = _Shard(*_to_ids_and_matrix(shard_vectors), config)
            for query_id, query in zip(*_to_ids_and_matrix(block_queries)):
                ids, scores = shard.search(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    spark = vectors.sparkSession
    with Workspace(spark) as workspace:
        vectors, queries = workspace.table(
            _filter_valid_vectors(vectors)
        ), workspace.table(_filter_valid_vectors(queries))
        shard_id, all_shard_ids = _assign_blocks(vectors, block_values)
        block_id, all_block_ids = _assign_blocks(queries, block_values)
        grouped_vectors, grouped_queries = (
            df.withColumns({"shard": shard, "length": size("vector")})
            .withColumn("block", block)
            .repartition(get_task_count(spark), "length", "shard", "block")
            .groupBy("length", "shard", "block")
            for df, shard, block in (
                (vectors, shard_id, all_block_ids),
                (queries, all_shard_ids, block_id),
            )
        )
        candidates = grouped_vectors.cogroup(grouped_queries).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", row_number().over(rank_window))
        return checkpoint_result(
            ranked.filter(col("rank") <= k).select(
                "query_id", "rank", "vec_id", "score"
            )
        )


def measure_recall(
    retrieved: DataFrame, vectors: DataFrame, queries: DataFrame, k: int = 5
) -> float:
    """Return the fraction of true neighbours present in ``retrieved``, or 1 if there are none.

    The ground truth comes from an exhaustive search that verifies every vector.
    """
    exhaustive_config = LshConfig(projections=1, first_radius=_DIAMETER)
    ground_truth = nearest_neighbours(vectors, queries, k, exhaustive_config)
    missed = ground_truth.join(retrieved, ["query_id", "vec_id"], "left_anti")
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    return df.filter(
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < math.inf)
    ).distinct()


def _assign_blocks(df: DataFrame, block_values: int) -> tuple[Column, Column]:
    """Return a column with each row's block ID and a column that explodes to all block IDs."""
    n_blocks = math.ceil((df.agg(F.sum(size("vector"))).first()[0] or 1) / block_values)
    block_id = pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")
    return block_id, explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
