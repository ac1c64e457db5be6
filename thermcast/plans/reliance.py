"""Permutation feature importance for any saved model (Breiman 2001).

Built-in importances reflect the training data, are not comparable across models, and are unavailable
for the neural network and most plug-in pipelines. Permutation importance needs only predictions, is
measured on held-out days, and is in mcm for every model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    first,
    get,
    lead,
    lit,
    md5,
    row_number,
    sequence,
    struct,
    when,
)

from thermcast.functions.measures import rmse, snap_to_zero
from thermcast.models.base import ERROR, PREDICTION_COL, DemandModel
from thermcast.models.registry import DEFAULT_MODELS, Registry
from thermcast.models.versions import get_current_models
from thermcast.operators.splits import DEFAULT_FEATURES, FeatureSet, held_out_rows
from thermcast.plans.isolation import score_apart
from thermcast.session import get_task_count
from thermcast.settings import ZONE

DEFAULT_NUM_SHUFFLES = 3

# Features are numbered from 1; this ``input_no`` marks the unpermuted baseline.
_BASELINE_VARIANT = 0

# Target number of variant rows per task, small enough to sort in memory.
_VARIANTS_PER_TASK = 250_000


def permutation_importance(
    history_df: DataFrame,
    model_files_df: DataFrame,
    models: Registry = DEFAULT_MODELS,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    shuffles: int = DEFAULT_NUM_SHUFFLES,
) -> DataFrame:
    """Return the test RMSE before and after permuting each feature, per zone and current model.

    ``added_mcm`` is the increase in RMSE over all ``shuffles``. It is 0 for a feature that is
    constant or ignored by the model, and negative for one that hurts accuracy. ``place`` ranks
    features by that increase, largest first, with ties broken by input order. A model that raises
    for a zone, or cannot score all its days, has no rows for that zone.
    """
    if shuffles < 1:
        raise ValueError("shuffle at least once")
    history_df = _repartition_for_variants(
        history_df, 1 + shuffles * len(feature_set.inputs)
    )

    def build_scoring_inputs(model: DemandModel) -> tuple[DataFrame, DataFrame]:
        variants_df = _build_permuted_variants(
            _test_rows_with_context(history_df, model.context_rows),
            feature_set,
            shuffles,
        )
        # Spark's size estimate ignores the explode, so it might otherwise broadcast the variants.
        return get_current_models(model_files_df, model.name), variants_df.hint("merge")

    def compute_rmse_by_feature(scored_df: DataFrame) -> DataFrame:
        rmse_expr = rmse(col(feature_set.target), col(PREDICTION_COL))
        return (
            held_out_rows(scored_df)
            .groupBy(ZONE, "days", "input_no", ERROR)
            .agg(count("*").alias("scored"), rmse_expr.alias("shuffled_rmse_mcm"))
        )

    passthrough_cols = [ZONE, "split", "days", "input_no", feature_set.target]
    rmse_df = score_apart(
        models,
        build_scoring_inputs,
        passthrough_cols,
        feature_set,
        compute_rmse_by_feature,
    ).predictions
    model_window = Window.partitionBy(ZONE, "model_name")
    is_baseline = col("input_no") == _BASELINE_VARIANT
    expected_count = col("days") * (1 + shuffles * len(feature_set.inputs))
    rank_window = model_window.orderBy(F.round("added_mcm", 6).desc(), "input_no")
    return (
        rmse_df.withColumn(
            "is_whole", F.sum("scored").over(model_window) == expected_count
        )
        .withColumn(
            "rmse_mcm",
            F.max(when(is_baseline, col("shuffled_rmse_mcm"))).over(model_window),
        )
        .filter(col("is_whole") & ~is_baseline)
        .withColumn(
            "added_mcm", snap_to_zero(col("shuffled_rmse_mcm") - col("rmse_mcm"))
        )
        .select(
            ZONE,
            "model_name",
            get(lit(list(feature_set.inputs)), col("input_no") - 1).alias("feature"),
            "days",
            "rmse_mcm",
            "shuffled_rmse_mcm",
            "added_mcm",
            row_number().over(rank_window).alias("place"),
        )
    )


def _repartition_for_variants(history_df: DataFrame, num_variants: int) -> DataFrame:
    """Repartition for the exploded test row count, since Spark only sees the pre-explode size."""
    spark = history_df.sparkSession
    num_partitions = math.ceil(
        held_out_rows(history_df).count() * num_variants / _VARIANTS_PER_TASK
    )
    return (
        history_df.repartition(max(num_partitions, get_task_count(spark)), ZONE)
        if num_partitions > 1
        else history_df
    )


def _test_rows_with_context(history_df: DataFrame, context_rows: int) -> DataFrame:
    """Return each zone's test rows and preceding ``context_rows``, with its count of test ``days``."""
    zone_window = Window.partitionBy(ZONE)
    return (
        history_df.withColumn(
            "days", count_if(col("split") == "test").over(zone_window).cast("int")
        )
        .withColumn("_later", F.max("row_no").over(zone_window) - col("row_no"))
        .filter(col("_later") < col("days") + context_rows)
    )


def _build_permuted_variants(
    days_df: DataFrame, feature_set: FeatureSet, shuffles: int
) -> DataFrame:
    """Return the baseline rows, plus a copy per shuffle and feature with that feature permuted.

    Within each zone and split, rows are ordered by a hash and the values are rotated by one row.
    This needs no join, moves every value to another row, and is independent of partitioning.
    """
    rotation_window = Window.partitionBy(ZONE, "split", "_turn").orderBy(
        md5(concat_ws(" ", "_turn", "gas_date"))
    )
    feature_struct = struct(*feature_set.inputs)
    permuted_cols = {
        name: when(col("input_no") == input_no, col("_next")[name]).otherwise(col(name))
        for input_no, name in enumerate(feature_set.inputs, start=1)
    }
    return (
        days_df.withColumn("_turn", explode(sequence(lit(1), lit(shuffles))))
        .withColumn(
            "_next",
            coalesce(
                lead(feature_struct).over(rotation_window),
                first(feature_struct).over(rotation_window),
            ),
        )
        .withColumn(
            "input_no",
            explode(sequence(lit(_BASELINE_VARIANT), lit(len(permuted_cols)))),
        )
        .filter((col("input_no") != _BASELINE_VARIANT) | (col("_turn") == 1))
        .withColumns(permuted_cols)
        # Sequence models never mix rows with different ``as_of`` values, so variants stay separate.
        .withColumn("as_of", struct("_turn", "input_no"))
        .select(
            ZONE, "gas_date", "as_of", "split", "days", "input_no", *feature_set.columns
        )
    )
