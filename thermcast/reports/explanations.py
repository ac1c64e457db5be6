"""Explain forecasts with exact Shapley values (Shapley 1953).

Each zone's history is the background dataset. The value of a coalition (a subset of features) is
the model's mean prediction over the background, with those features replaced by the forecast
day's. Coalitions are encoded as bitmasks with one bit per feature, and the ``worths`` column holds
their values, indexed by bitmask.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    flatten,
    getbit,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from thermcast.functions.measures import snap_to_zero
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.models.ridge import RidgeModel
from thermcast.models.trees import LEAF, TreeModel, TreeEnsemble
from thermcast.models.versions import get_current_models
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet
from thermcast.settings import ZONE

_ZONE_DAY_KEY = [ZONE, "gas_date"]


def explain_forecasts(
    horizon: DataFrame,
    history: DataFrame,
    model_files: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
) -> DataFrame:
    """Compute each feature's Shapley contribution to each forecast in ``horizon``.

    A forecast's contributions sum to ``predicted_mcm`` minus ``base_mcm``, the value of the empty
    coalition. Unused features contribute 0. A zone is omitted if it has no complete rows in
    ``history``, and a forecast is omitted if any hybrid of its features with those rows cannot be
    scored. Raises ``ValueError`` for models that need earlier days as context.
    """
    if unsupported := [model.name for model in models if model.context_rows]:
        raise ValueError(
            f"the forecasts of {unsupported} do not follow from their own day's inputs"
        )
    features = list(feature_set.inputs)
    days = horizon.select(*_ZONE_DAY_KEY, *features).dropna()
    past = history.select(ZONE, *features).dropna()

    def compute_coalition_values(model: DemandModel) -> DataFrame:
        value_fn = (
            _coalition_values_by_leaf
            if isinstance(model, TreeModel)
            else _coalition_values_by_scoring
        )
        # A linear model's mean prediction equals its prediction at the feature means.
        feature_means = past.groupBy(ZONE).agg(
            *[avg(name).alias(name) for name in features]
        )
        background = feature_means if isinstance(model, RidgeModel) else past
        return value_fn(
            model,
            get_current_models(model_files, model.name),
            days,
            background,
            feature_set,
        )

    def build_contribution(feature_index: int, name: str) -> Column:
        return struct(
            lit(name).alias("feature"),
            col(name).cast("double").alias("input_value"),
            _shapley_value(col("worths"), feature_index, len(features)).alias(
                "contribution_mcm"
            ),
        )

    numeric_cols = ("input_value", "contribution_mcm", "base_mcm", PREDICTION_COL)
    return (
        models.stack(compute_coalition_values, "model_name")
        .select(
            ZONE,
            col("gas_date").alias("forecast_date"),
            "model_name",
            inline(array(*[build_contribution(*item) for item in enumerate(features)])),
            element_at("worths", 1).alias("base_mcm"),
            element_at("worths", -1).alias(PREDICTION_COL),
        )
        .withColumns({name: snap_to_zero(col(name)) for name in numeric_cols})
    )


def _shapley_value(values: Column, feature_index: int, num_features: int) -> Column:
    """Return the Shapley-weighted sum of a feature's marginal contributions to each coalition."""
    bit = 1 << feature_index
    weights = lit(
        [
            1 / (num_features * math.comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    return aggregate(
        lit([mask for mask in range(1 << num_features) if not mask & bit]),
        lit(0.0),
        lambda acc, mask: acc
        + weights[bit_count(mask)] * (values[mask + bit] - values[mask]),
    )


def _coalition_values_by_scoring(
    model: DemandModel,
    fitted: DataFrame,
    days: DataFrame,
    past: DataFrame,
    feature_set: FeatureSet,
) -> DataFrame:
    """Compute coalition values for any model by scoring each distinct hybrid sample.

    A hybrid sample takes the coalition's features from a forecast row and the rest from a
    background row.
    """
    features = feature_set.inputs
    num_coalitions = 1 << len(feature_set.inputs)
    masked_cols = [
        when(getbit("_set", lit(feature_index)) == 0, col(name)).alias(name)
        for feature_index, name in enumerate(features)
    ]
    masked_background = (
        past.withColumn("_set", explode(sequence(lit(0), lit(num_coalitions - 1))))
        .groupBy(ZONE, "_set", struct(*masked_cols).alias("_past"))
        .agg(count("*").alias("_days"))
    )
    hybrid_samples = masked_background.join(days, ZONE).withColumns(
        {name: coalesce(col("_past")[name], name) for name in features}
    )
    return (
        model.predict(fitted, hybrid_samples.drop("_past"), feature_set)
        .groupBy(*_ZONE_DAY_KEY, "_set")
        .agg(
            F.sum(col("_days") * col(PREDICTION_COL)).alias("total"),
            F.sum("_days").alias("count"),
        )
        .join(past.groupBy(ZONE).count(), [ZONE, "count"])
        .groupBy(*_ZONE_DAY_KEY)
        .agg(
            expr(
                "sort_array(collect_list((_set, total / count as worth))).worth as worths"
            )
        )
        .filter(F.size("worths") == num_coalitions)
        .join(days, _ZONE_DAY_KEY)
    )


def _coalition_values_by_leaf(
    model: TreeModel,
    fitted: DataFrame,
    days: DataFrame,
    past: DataFrame,
    feature_set: FeatureSet,
) -> DataFrame:
    """Compute coalition values for tree models from leaf counts, without materializing samples."""
    feature_array = array(*feature_set.inputs).cast("array<double>")
    flat_background = past.groupBy(ZONE).agg(
        flatten(collect_list(feature_array)).alias("past")
    )

    def load_scorer(saved_model, features, shared):
        intercept, trees = model.ensemble(saved_model, features, shared)
        background = saved_model["past"].values.to_numpy().reshape(-1, len(features))

        def compute_coalition_values(x: np.ndarray) -> np.ndarray:
            tree_values = map(
                partial(_tree_coalition_values, trees, x, background), trees.roots
            )
            return model.combine(
                intercept, np.column_stack([values.ravel() for values in tree_values])
            )

        return compute_coalition_values

    scored = model.outputs(
        fitted, days, feature_set, [ZONE], load_scorer, beside=flat_background
    )
    return scored.select(*days.columns, col("outputs").alias("worths"))


def _tree_coalition_values(
    trees: TreeEnsemble, x: np.ndarray, background: np.ndarray, root: int
) -> np.ndarray:
    """Return one tree's mean output for each row of ``x`` and each coalition.

    For each node and row, ``violations`` is a bitmask of the features on which the row fails a
    split condition along the path to that node. A hybrid sample reaches a leaf if the forecast row
    has no violations inside the coalition and the background row has none outside it.
    """
    columns = np.vstack([x, background]).T.copy()
    coalitions = np.arange(1 << x.shape[1])
    is_subset = (coalitions[:, None] & ~coalitions) == 0
    is_disjoint = (coalitions[:, None] & coalitions) == 0
    nodes = np.array([root])
    violations = np.zeros((1, columns.shape[1]), np.intp)
    totals = np.zeros((len(x), len(coalitions)))
    while len(nodes):
        is_leaf = trees.feature[nodes] == LEAF
        x_masks, background_masks = np.split(violations[is_leaf], [len(x)], axis=1)
        bin_indices = (
            background_masks
            + len(coalitions) * np.arange(len(background_masks))[:, None]
        )
        counts = np.bincount(
            bin_indices.ravel(), minlength=len(background_masks) * len(coalitions)
        )
        leaf_counts = (
            counts.reshape(-1, 1, len(coalitions)) @ is_subset.astype(float)
        ) * is_disjoint[x_masks]
        leaf_values = trees.value[nodes[is_leaf], None, None]
        totals += np.sum(leaf_values * leaf_counts, axis=0, where=leaf_counts > 0)

        nodes = nodes[~is_leaf]
        violations = violations[~is_leaf]
        bit = 1 << trees.feature[nodes, None].astype(np.intp)
        goes_right = columns[trees.feature[nodes]] > trees.value[nodes, None]
        violations = np.vstack(
            [violations | bit * goes_right, violations | bit * ~goes_right]
        )
        nodes = trees.children[nodes].T.ravel()
    return totals / len(background)
