"""Tree ensembles trained with MLlib across all zones, on data standardised per zone.

Each zone's model row stores its scaling statistics and the number of trees it uses.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    floor,
    lit,
    stddev_pop,
    try_divide,
)

from thermcast.models.series import (
    DOUBLE_LIST_TYPE,
    Arrays,
    repartition_jobs,
    deserialize_arrays,
    pack_series,
    series_to_matrix,
    to_bytes,
)
from thermcast.models.sharing import PooledModel
from thermcast.models.trees import (
    LEAF,
    TreeModel,
    TreeEnsemble,
    compute_error_reduction,
)
from thermcast.operators.splits import FeatureSet, training_rows_for_cutoffs
from thermcast.session import materialize, get_shared_dir
from thermcast.settings import CALENDAR_INPUTS, ZONE
from thermcast.sources.folders import Directory, ScratchDirectory

MAX_BINS = 256


class SharedTrees(TreeModel, PooledModel):
    """Base class for tree ensembles shared across zones.

    Calendar features mean the same in every zone and are left unscaled; other columns are z-scored.
    """

    # Fraction of a cutoff's training rows used to fit the trees. The rest are held out.
    fit_share: float = 1.0

    @abstractmethod
    def estimator(self, num_features: int) -> Estimator:
        """Create the MLlib estimator for the given number of features."""

    @abstractmethod
    def grow(self, pool: TrainingPool) -> Arrays:
        """Train the ensemble and return the node arrays of all its trees."""

    def best_length(
        self, outputs: np.ndarray, target: np.ndarray
    ) -> tuple[int, np.ndarray | None]:
        """Return a zone's tree count and validation curve, given tree outputs on its holdout rows."""
        return outputs.shape[1], None

    def with_params(self, params):
        return replace(self, **params)

    def fit_pool(self, history, cutoffs, feature_set):
        pool = TrainingPool.of(self, history, cutoffs, feature_set)
        nodes = self.grow(pool)
        return pool.adapted(nodes).drop("_series"), to_bytes(nodes, feature_set.inputs)


@dataclass(frozen=True)
class TrainingPool:
    """Training data for a pooled fit: ``zones`` with their series, and the ``rows`` for MLlib."""

    model: SharedTrees
    feature_set: FeatureSet
    zones: DataFrame
    rows: DataFrame

    @classmethod
    def of(
        cls,
        model: SharedTrees,
        history: DataFrame,
        cutoffs: DataFrame,
        feature_set: FeatureSet,
    ) -> TrainingPool:
        series_df = cutoffs.hint("merge").join(pack_series(history, feature_set), ZONE)
        train_series_df = series_df.withColumn(
            "_series", F.slice("_series", 1, col("train_rows"))
        )
        input_cols = [f"input_{i}" for i in range(len(feature_set.inputs))]
        scaled_df = (
            training_rows_for_cutoffs(
                history, cutoffs.select(ZONE, _fit_row_count(model).alias("train_rows"))
            )
            .select(ZONE, "row_no", *map(_zone_z_score, feature_set.columns))
            .toDF(ZONE, "row_no", *input_cols, "label")
        )
        rows = VectorAssembler(inputCols=input_cols, outputCol="features").transform(
            scaled_df
        )
        zones = materialize(repartition_jobs(train_series_df, "train_rows", 1))
        return cls(
            model, feature_set, zones, _prepare_training_rows(model, rows, zones)
        )

    def narrowed(self, zones: DataFrame, rows: DataFrame) -> TrainingPool:
        """Return a pool restricted to ``zones``, with their matching ``rows`` as training data."""
        matching_df = rows.join(zones.select(ZONE), ZONE, "left_semi")
        return replace(
            self,
            zones=zones,
            rows=_prepare_training_rows(self.model, matching_df, zones),
        )

    def adapted(self, nodes: Arrays) -> DataFrame:
        """Return the zones with their state, validation curve and importances for these trees.

        Importances are computed in a separate UDF, so Spark can prune it when they are not used.
        """
        nodes_bc = self.zones.sparkSession.sparkContext.broadcast(nodes)
        model = self.model
        inputs = self.feature_set.inputs
        is_scaled = ~np.isin(self.feature_set.columns, CALENDAR_INPUTS)

        def split_holdout(series: pa.ListScalar) -> list[np.ndarray]:
            matrix = series_to_matrix(series)
            return np.split(matrix, [int(len(matrix) * model.fit_share)])

        @arrow_udf("state binary, curve array<double>")
        def fit_zone_states(series_batch: pa.Array) -> pa.Array:
            states, curves = [], []
            for train, holdout in map(split_holdout, series_batch):
                zone_state = _compute_scaling_stats(train, is_scaled) | {
                    "count": len(nodes_bc.value["roots"])
                }
                outputs = np.empty((0, zone_state["count"]))
                if len(holdout):
                    outputs = TreeEnsemble.from_shared(
                        nodes_bc.value, zone_state
                    ).outputs(holdout[:, :-1])
                zone_state["count"], curve = model.best_length(outputs, holdout[:, -1])
                states.append(to_bytes(zone_state, inputs))
                curves.append(curve)
            columns = [
                pa.array(states, pa.binary()),
                pa.array(curves, DOUBLE_LIST_TYPE),
            ]
            return pa.StructArray.from_arrays(columns, ["state", "curve"])

        @arrow_udf("array<double>")
        def compute_importances(series_batch: pa.Array, states: pa.Array) -> pa.Array:
            importances = []
            for (train, _), state in zip(
                map(split_holdout, series_batch), states.to_pylist()
            ):
                gains = compute_error_reduction(
                    model, nodes_bc.value, deserialize_arrays(state), train
                ).clip(0)
                importances.append(gains / (gains.sum() or 1.0))
            return pa.array(importances, DOUBLE_LIST_TYPE)

        return (
            self.zones.withColumn("_own", fit_zone_states("_series"))
            .select(*self.zones.columns, "_own.*")
            .withColumn("importances", compute_importances("_series", "state"))
        )


def _fit_row_count(model: SharedTrees) -> Column:
    return floor(col("train_rows") * model.fit_share).cast("int")


def _prepare_training_rows(
    model: SharedTrees, rows: DataFrame, zones: DataFrame
) -> DataFrame:
    row_count = zones.agg(F.sum(_fit_row_count(model))).first()[0]
    train_df = rows.select(ZONE, "row_no", "features", "label")
    return model.in_fixed_order(train_df, row_count)


def _compute_scaling_stats(
    matrix: np.ndarray, is_scaled: np.ndarray
) -> dict[str, np.ndarray]:
    has_variance = np.ptp(matrix, axis=0) > 0
    return {
        "centre": np.where(has_variance, matrix.mean(axis=0), matrix[0]) * is_scaled,
        "spread": np.where(is_scaled, matrix.std(axis=0) * has_variance, 1.0),
    }


def _zone_z_score(name: str) -> Column:
    """Return a column's per-zone z-score, aggregated in date order, or 0 where it is constant."""
    value = col(f"`{name}`").cast("double")
    if name in CALENDAR_INPUTS:
        return value
    zone_window = (
        Window.partitionBy(ZONE)
        .orderBy("gas_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    z_score = try_divide(
        value - avg(value).over(zone_window), stddev_pop(value).over(zone_window)
    )
    return coalesce(z_score, lit(0.0)).cast("float")


def extract_nodes(spark: SparkSession, model: Model) -> Arrays:
    """Save an MLlib ensemble and read its nodes back as arrays, ordered by tree and node ID."""
    scratch_dir = ScratchDirectory(
        spark, Directory(spark, get_shared_dir(spark)), "ensemble"
    )
    try:
        model.save(scratch_dir.uri)
        nodes_df = spark.read.parquet(f"{scratch_dir.uri}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = nodes_df.selectExpr(
            "treeID",
            "id",
            f"if(leftChild < 0, {LEAF}, split.featureIndex)",
            "if(leftChild < 0, 0, split.leftCategoriesOrThreshold[0])",
            "prediction",
            "if(leftChild < 0, id, leftChild)",
            "if(leftChild < 0, id, rightChild)",
        ).toArrow()
    finally:
        scratch_dir.discard()
    nodes = nodes.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, feature, threshold, mean, left, right = (
        column.to_numpy() for column in nodes.columns
    )
    roots = np.flatnonzero(node_id == 0)
    weights = np.array(model.treeWeights)
    return {
        "roots": roots,
        "feature": feature.astype(np.int16),
        "value": np.where(feature == LEAF, mean * weights[tree_id], threshold),
        "children": (np.column_stack([left, right]) + roots[tree_id, None]).astype(
            np.int32
        ),
        # The value each node would predict if it were a leaf.
        "output": (mean * weights[tree_id]).astype(np.float32),
        # Trees with weight 1 predict the target itself; the others predict residuals.
        "holds_mean": weights == 1,
    }


def with_trees(nodes: Arrays, new_nodes: Arrays) -> Arrays:
    """Return one ensemble with the trees in ``new_nodes`` appended to those in ``nodes``."""
    offset = len(nodes["feature"])
    new_nodes = {
        **new_nodes,
        **{name: new_nodes[name] + offset for name in ("roots", "children")},
    }
    return {name: np.concatenate([nodes[name], new_nodes[name]]) for name in nodes}


def append_residual_trees(nodes: Arrays, new_nodes: Arrays) -> Arrays:
    """Append the trees in ``new_nodes``, which were trained on the residuals of ``nodes``."""
    return with_trees(
        nodes, {**new_nodes, "holds_mean": np.zeros_like(new_nodes["holds_mean"])}
    )
