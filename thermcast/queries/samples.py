"""Queries that build the training and evaluation datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from thermcast.operators import scaling, sequences, splits
from thermcast.queries.common import (
    TODAY,
    load_history,
    load_model_features,
    load_scorable_horizon,
)
from thermcast.session import materialize
from thermcast.settings import ZONE
from thermcast.sources.schemas import ZONES, TableSpec
from thermcast.sources.tables import read_table
from thermcast.sources.warehouse import Warehouse

_WINDOW_COLUMNS = ("gas_date", "first_date", "last_date", "inputs")


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each zone has enough complete rows to train, with missing-value counts."""
    zones_df = read_table(spark, data_dir, ZONES)
    return splits.training_readiness(load_model_features(spark, data_dir), zones_df)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's complete rows by date: the first 80% for training, the rest for testing."""
    return splits.chronological_split(load_model_features(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign days to the training or validation set in each of five walk-forward folds."""
    return splits.expanding_folds(chronological_split(spark, data_dir))


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training day to a contiguous cross-validation fold for tuning the ridge penalty."""
    return splits.contiguous_folds(chronological_split(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert features and target to z-scores, writing each zone's means and scales to a table."""
    history_df = load_history(spark, data_dir)
    columns = splits.DEFAULT_FEATURES.columns
    scales_df = scaling.fit_scales(splits.training_rows(history_df), columns)
    warehouse = Warehouse.copy_of(spark, data_dir)
    table = TableSpec("scales", dict(scales_df.dtypes))
    warehouse.replace(table, scales_df)
    scaled_df = scaling.standardize(history_df, warehouse.read(table), columns)
    return scaled_df.select(
        ZONE, "gas_date", "split", *[f"z_{name}" for name in columns]
    )


def sliding_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 14-day sliding windows and targets used to train the sequence model."""
    train_df = splits.training_rows(chronological_split(spark, data_dir))
    return sequences.with_windows(train_df).select(ZONE, *_WINDOW_COLUMNS, "demand_mcm")


def context_sequences(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the input window for each test and forecast horizon day, using history as context."""
    history_df = load_history(spark, data_dir)
    extended_df = sequences.prepend_history(
        materialize(load_scorable_horizon(spark, data_dir, today)), history_df
    )
    windows_by_stage = {
        "test": splits.held_out_rows(sequences.with_windows(history_df)),
        "horizon": sequences.with_windows(extended_df),
    }
    test_df, horizon_df = (
        df.select(ZONE, lit(stage).alias("stage"), *_WINDOW_COLUMNS)
        for stage, df in windows_by_stage.items()
    )
    return test_df.unionByName(horizon_df)
