"""Quarantine meter faults: demand outliers that weather and calendar features cannot explain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, median, when

from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.models.ridge import RidgeModel
from thermcast.operators.features import FEATURE_COLUMNS, ZONE_DAY_KEY
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    chronological_split,
    holdout_cutoffs,
    training_rows,
)
from thermcast.plans.forecast_inputs import stored_features
from thermcast.session import run_concurrently, materialize
from thermcast.settings import TARGET, ZONE
from thermcast.sources.schemas import TableSpec
from thermcast.sources.warehouse import Warehouse

MAX_SCORE = 5.0

SUSPECT_DEMAND = TableSpec.flat(
    "suspect_demand",
    """zone_id bigint, gas_date date, split string, demand_mcm double, expected_mcm double,
    score double, estimate_mcm double""",
)

SCREENED_FEATURES = TableSpec(
    "screened_features",
    {
        name: FEATURE_COLUMNS[name]
        for name in (*ZONE_DAY_KEY, *DEFAULT_FEATURES.columns)
    },
)

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_SCALE_FACTOR = 1.4826
_MIN_SCALE = 1e-6


def screen_demand(
    warehouse: Warehouse,
    max_score: float = MAX_SCORE,
    model: DemandModel = RidgeModel(),
) -> DataFrame:
    """Write the outliers among each zone's complete days to ``SUSPECT_DEMAND`` and return them.

    The remaining rows are written to ``SCREENED_FEATURES`` for the training job. Each outlier gets
    an ``estimate_mcm`` from the model refitted without the outliers. Neither fit uses test rows,
    and the stored readings are not modified.
    """
    history_df = materialize(chronological_split(stored_features(warehouse)))
    predictions_df = model.predict(
        model.fit(history_df, holdout_cutoffs(history_df)), history_df
    )
    scored_df = materialize(
        add_robust_scores(
            predictions_df.withColumnRenamed(PREDICTION_COL, "expected_mcm")
        )
    )
    is_suspect = F.round(F.abs("score"), 6) > max_score
    suspect_df = scored_df.filter(is_suspect)
    valid_df = scored_df.filter(~is_suspect)

    def quarantine_outliers() -> None:
        row_number = F.row_number().over(Window.partitionBy(ZONE).orderBy("gas_date"))
        train_df = (
            training_rows(valid_df)
            .join(suspect_df, ZONE, "left_semi")
            .select(history_df.columns)
        )
        train_df = train_df.withColumn("row_no", row_number)
        estimates_df = model.predict(
            model.fit(train_df, holdout_cutoffs(train_df)), suspect_df
        )
        warehouse.replace(
            SUSPECT_DEMAND,
            estimates_df.withColumnRenamed(PREDICTION_COL, "estimate_mcm"),
        )

    run_concurrently(
        warehouse.spark,
        [quarantine_outliers, lambda: warehouse.replace(SCREENED_FEATURES, valid_df)],
    )
    return warehouse.read(SUSPECT_DEMAND)


def add_robust_scores(df: DataFrame) -> DataFrame:
    """Add ``score``, the robust z-score of the residual against ``expected_mcm``.

    Centre and scale come from the exact median and MAD of each zone's training residuals, so the
    outliers themselves cannot skew them.
    """
    zone_window = Window.partitionBy(ZONE)
    residual = col(TARGET) - col("expected_mcm")
    is_train = col("split") == "train"
    deviation = col("_off_centre")
    scale = _MAD_SCALE_FACTOR * median(when(is_train, F.abs(deviation))).over(
        zone_window
    )
    return (
        df.withColumn(
            "_off_centre", residual - median(when(is_train, residual)).over(zone_window)
        )
        .withColumn("score", deviation / greatest(scale, lit(_MIN_SCALE)))
        .drop("_off_centre")
    )
