"""Time-series splits, based on row counts rather than days and always in chronological order.

Every model is trained on the first rows of a zone's history and validated on the rows that
follow. A *cutoff* defines the boundary: ``zone_id``, ``train_rows`` and ``valid_rows``, plus any
identifying columns, such as a fold number. Models take a table of cutoffs, so holdouts, folds
and backtests differ only in that small table, and history is never duplicated per fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    least,
    ntile,
    row_number,
    trunc,
    when,
)

from thermcast.settings import (
    NUM_FOLDS,
    MIN_TRAINING_ROWS,
    MODEL_INPUTS,
    TARGET,
    TRAIN_FRACTION,
    ZONE,
)


@dataclass(frozen=True)
class FeatureSet:
    """A model's ordered input columns and target column in a daily table."""

    inputs: tuple[str, ...] = MODEL_INPUTS
    target: str = TARGET

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.inputs, self.target)

    def is_complete(self) -> Column:
        return expr(" and ".join(f"`{name}` is not null" for name in self.columns))


DEFAULT_FEATURES = FeatureSet()


def training_readiness(
    features_df: DataFrame, zones_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Report each zone's complete days, null counts, and whether it has enough data to train."""
    null_count_cols = {
        "no_demand": "demand_mcm",
        "no_hdd": "hdd",
        "no_wind": "avg_wind_ms",
        "no_linepack": "linepack",
    }
    complete_day = when(DEFAULT_FEATURES.is_complete(), col("gas_date"))
    counts_df = features_df.groupBy(ZONE).agg(
        count("*").alias("feature_rows"),
        *[
            count_if(isnull(column)).alias(name)
            for name, column in null_count_cols.items()
        ],
        count(complete_day).alias("complete_rows"),
        F.min(complete_day).alias("first_date"),
        F.max(complete_day).alias("last_date"),
    )
    return (
        counts_df.join(zones_df.select(ZONE), ZONE, "full")
        .fillna(0, ["feature_rows", *null_count_cols, "complete_rows"])
        .withColumn("ready", col("complete_rows") >= min_rows)
    )


def chronological_split(
    features_df: DataFrame,
    feature_set: FeatureSet = DEFAULT_FEATURES,
    train_fraction: float = TRAIN_FRACTION,
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Build a *history*: each zone's complete days, numbered from 1 and split into train and test.

    Zones with fewer than ``min_rows`` complete days are excluded.
    """
    date_window = Window.partitionBy(ZONE).orderBy("gas_date")
    zone_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_train = col("row_no") <= floor(col("_rows") * train_fraction)
    return (
        features_df.dropna(subset=list(feature_set.columns))
        .withColumns(
            {
                "row_no": row_number().over(date_window),
                "_rows": count("*").over(zone_window),
            }
        )
        .filter(col("_rows") >= min_rows)
        .select(
            ZONE,
            "gas_date",
            "row_no",
            when(is_train, "train").otherwise("test").alias("split"),
            *feature_set.columns,
        )
    )


def training_rows(history_df: DataFrame) -> DataFrame:
    return history_df.filter("split = 'train'")


def held_out_rows(history_df: DataFrame) -> DataFrame:
    return history_df.filter("split = 'test'")


def holdout_cutoffs(history_df: DataFrame) -> DataFrame:
    """Return one cutoff per zone, at its train/test boundary."""
    return history_df.groupBy(ZONE).agg(
        expr("cast(count_if(split = 'train') as int)").alias("train_rows"),
        expr("cast(count_if(split = 'test') as int)").alias("valid_rows"),
    )


def expanding_cutoffs(history_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return walk-forward cutoffs with equal validation blocks, ending on the zone's last row."""
    return (
        history_df.groupBy(ZONE)
        .agg(F.max("row_no").alias("_rows"))
        .selectExpr(
            "*",
            f"cast(_rows div {num_folds + 1} as int) as valid_rows",
            f"explode(sequence(1, {num_folds})) as fold",
        )
        .selectExpr(
            ZONE,
            "fold",
            f"_rows - ({num_folds + 1} - fold) * valid_rows as train_rows",
            "valid_rows",
        )
    )


def monthly_cutoffs(
    history_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return a cutoff at each ``month_start`` with enough prior rows, validated on that month."""
    return (
        history_df.groupBy(ZONE, trunc("gas_date", "month").alias("month_start"))
        .agg(
            (F.min("row_no") - 1).alias("train_rows"),
            count("*").cast("int").alias("valid_rows"),
        )
        .filter(col("train_rows") >= min_rows)
    )


def as_of_cutoffs(
    history_df: DataFrame, days_df: DataFrame, min_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Return a cutoff for each zone and ``as_of`` in ``days_df`` with enough earlier rows."""
    cumulative_window = (
        Window.partitionBy(ZONE)
        .orderBy("as_of", asc_nulls_first("row_no"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history_df.selectExpr(ZONE, "gas_date as as_of", "row_no")
        .unionByName(days_df.select(ZONE, "as_of").distinct(), allowMissingColumns=True)
        .withColumn("train_rows", F.max("row_no").over(cumulative_window))
        .filter(col("row_no").isNull() & (col("train_rows") >= min_rows))
        .selectExpr(ZONE, "as_of", "train_rows", "0 as valid_rows")
    )


def _join_rows_between(
    history_df: DataFrame, cutoffs_df: DataFrame, lower_expr: str, upper_expr: str
) -> DataFrame:
    """Join each cutoff to the history rows whose ``row_no`` is within the given SQL bounds.

    Joining on zone alone avoids exploding cutoffs before the shuffle, and is safe because a zone
    has at most one row per day. If the caller has broadcast the cutoffs, nothing is shuffled.
    """
    joined_df = cutoffs_df.join(history_df.hint("merge"), ZONE).filter(
        f"row_no between {lower_expr} and {upper_expr}"
    )
    other_cols = [
        f"`{name}`" for name in joined_df.columns if name not in (ZONE, "row_no")
    ]
    return joined_df.select(ZONE, "row_no", *other_cols)


def training_rows_for_cutoffs(
    history_df: DataFrame, cutoffs_df: DataFrame
) -> DataFrame:
    """Join each cutoff to its training rows."""
    return _join_rows_between(history_df, cutoffs_df, "1", "train_rows")


def validation_rows_for_cutoffs(
    history_df: DataFrame, cutoffs_df: DataFrame, context_rows: int = 0
) -> DataFrame:
    """Join each cutoff to its validation rows and the preceding ``context_rows`` training rows."""
    lower_expr = f"train_rows + 1 - {context_rows}"
    upper_expr = "train_rows + valid_rows"
    return _join_rows_between(
        history_df, cutoffs_df.filter("valid_rows > 0"), lower_expr, upper_expr
    )


def expanding_folds(history_df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return each day's ``role`` (train or valid) in every walk-forward fold that uses it."""
    return (
        history_df.withColumn("_rows", F.max("row_no").over(Window.partitionBy(ZONE)))
        .selectExpr(
            "*",
            f"_rows div {num_folds + 1} as valid_rows",
            f"explode(sequence(1, {num_folds})) as fold",
        )
        .selectExpr("*", f"_rows - ({num_folds + 1} - fold) * valid_rows as train_rows")
        .filter("row_no <= train_rows + valid_rows")
        .selectExpr(
            ZONE,
            "fold",
            "gas_date",
            "if(row_no <= train_rows, 'train', 'valid') as role",
        )
    )


def block_end(row_count: Column, block: Column, num_blocks: int = NUM_FOLDS) -> Column:
    """Return a block's last row number in an even split. The first blocks take the remainder."""
    return (
        floor(row_count / num_blocks) * block + least(block, row_count % num_blocks)
    ).cast("int")


def contiguous_folds(history_df: DataFrame, num_blocks: int = NUM_FOLDS) -> DataFrame:
    """Assign each training day to a contiguous fold, with the same boundaries as ``block_end``."""
    fold = ntile(num_blocks).over(Window.partitionBy(ZONE).orderBy("gas_date"))
    return training_rows(history_df).select(ZONE, "gas_date", fold.alias("fold"))
