"""Pooled models that are fitted once across many zones.

State common to all zones is stored once, as ``shared`` bytes in a row with a null zone. Each zone's
row references it by ``ensemble`` ID and holds only zone-specific state, such as scaling statistics.
"""

from __future__ import annotations

import hashlib
import json
import math
from abc import abstractmethod
from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, to_json

from thermcast.models.base import DemandModel
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet
from thermcast.session import run_concurrently, materialize
from thermcast.settings import ZONE
from thermcast.sources.schemas import MODEL_CONTENT_COLUMNS

# Maximum size of shared parts to load and broadcast at once. A larger part gets its own batch.
SHARED_BYTES = 128 << 20

# MLlib runs many Spark jobs per fit. This partition size keeps them short.
_ROWS_PER_TASK = 40_000

# A running fit caches copies of its rows in memory and on disk, so limit concurrency for large fits.
_ROWS_PER_CORE = 500_000
_MAX_FITS = 12

_FIT_RESULT_COLUMNS = {
    **MODEL_CONTENT_COLUMNS,
    "shared": "binary",
    "importances": "array<double>",
    "curve": "array<double>",
}


class PooledModel(DemandModel):
    """A model that shares one fit among cutoffs with the same keys, such as fold or ``params``."""

    @abstractmethod
    def with_params(self, params: Mapping[str, object]) -> PooledModel:
        """Return a copy of this model with the given hyperparameter overrides, for tuning."""

    @abstractmethod
    def fit_pool(
        self, history: DataFrame, cutoffs: DataFrame, feature_set: FeatureSet
    ) -> tuple[DataFrame, bytes]:
        """Fit one model on ``cutoffs`` (one per zone). Return per-zone rows and the shared state."""

    def tasks_for(self, count: int) -> int:
        return max(1, math.ceil(count / _ROWS_PER_TASK))

    def sorted_in_tasks(self, rows: DataFrame, count: int) -> DataFrame:
        return rows.sortWithinPartitions(ZONE, "row_no")

    def in_fixed_order(self, rows: DataFrame, count: int) -> DataFrame:
        """Deterministically partition and sort ``count`` training rows for MLlib.

        MLlib samples per partition. The layout depends only on the data, so a rerun on any cluster
        draws the same samples.
        """
        repartitioned_df = rows.repartition(self.tasks_for(count), ZONE, "row_no")
        return materialize(self.sorted_in_tasks(repartitioned_df, count))

    def fit(self, history, cutoffs, feature_set=DEFAULT_FEATURES):
        spark = history.sparkSession
        key_cols = [
            name
            for name in cutoffs.columns
            if name not in (ZONE, "train_rows", "valid_rows")
        ]
        keyed_df = materialize(cutoffs.withColumn("_pool", to_json(struct(*key_cols))))

        def fit_one(pool_key: str) -> DataFrame:
            model = self.with_params(
                json.loads(json.loads(pool_key).get("params", "{}"))
            )
            pool_cutoffs = keyed_df.filter(col("_pool") == pool_key).drop("_pool")
            zones, shared = model.fit_pool(history, pool_cutoffs, feature_set)
            rows = _union_by_name(
                zones, spark.createDataFrame(pa.table({"shared": [shared]}))
            )
            return rows.withColumn("ensemble", lit(hashlib.sha256(shared).hexdigest()))

        pool_sizes = dict(keyed_df.groupBy("_pool").agg(F.sum("train_rows")).collect())
        row_budget = _ROWS_PER_CORE * spark.sparkContext.defaultParallelism
        concurrency = (
            min(
                row_budget // max(filter(None, pool_sizes.values()), default=1),
                _MAX_FITS,
            )
            or 1
        )
        null_cols = {
            name: lit(None).cast(dtype) for name, dtype in _FIT_RESULT_COLUMNS.items()
        }
        fits = run_concurrently(
            spark, [partial(fit_one, key) for key in sorted(pool_sizes)], concurrency
        )
        return reduce(_union_by_name, fits, cutoffs.limit(0).withColumns(null_cols))


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def apply_with_shared_parts(
    fitted: DataFrame, func: Callable[[DataFrame, Mapping[str, bytes]], DataFrame]
) -> DataFrame:
    """Apply ``func`` to the per-zone model rows and the shared parts they reference.

    Each partial retraining adds a part. If the referenced parts exceed ``SHARED_BYTES``, they are
    processed in batches, and each batch's result is materialized before the next batch is loaded.
    """
    if "shared" not in fitted.columns:
        return func(fitted, {})
    zones = fitted.dropna(subset=ZONE)
    ensemble_id = col("ensemble")
    parts = fitted.dropna(subset="shared").select(ensemble_id, "shared")
    sizes_df = parts.select(ensemble_id, octet_length("shared")).distinct()
    referenced_sizes = dict(
        sizes_df.join(
            zones.select(ensemble_id).distinct(), "ensemble", "left_semi"
        ).collect()
    )

    def load_parts(ids: list[str]) -> dict[str, bytes]:
        return dict(parts.filter(ensemble_id.isin(ids)).collect())

    *earlier_batches, last_batch = _batch_parts_by_size(referenced_sizes)
    results = [
        materialize(func(zones.filter(ensemble_id.isin(ids)), load_parts(ids)))
        for ids in earlier_batches
    ]
    remaining_zones = zones.filter(
        ensemble_id.isNull() | ~ensemble_id.isin(sum(earlier_batches, []))
    )
    return reduce(
        DataFrame.unionByName, results, func(remaining_zones, load_parts(last_batch))
    )


def _batch_parts_by_size(sizes: Mapping[str, int]) -> Iterator[list[str]]:
    batch, batch_bytes = [], 0
    for ensemble_id, size in sorted(sizes.items()):
        if batch and batch_bytes + size > SHARED_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(ensemble_id)
        batch_bytes += size
    yield batch
