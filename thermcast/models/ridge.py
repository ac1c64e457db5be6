"""Ridge regression from Gram matrices.

A Gram matrix (the sums of pairwise column products) is enough both to fit least squares and to
compute the error on any block of rows. Spark accumulates these sums over each zone's history and
reads them at every fit and cross-validation block boundary. Any number of fits per zone, each
with its own alpha search, therefore costs one pass and one shuffle. Python only solves the small
linear systems.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_first,
    col,
    collect_list,
    explode,
    expr,
    first,
    flatten,
    inline,
    last,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from thermcast.functions.measures import is_finite, alias_columns, once
from thermcast.models.base import PREDICTION_COL, DemandModel
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    FeatureSet,
    block_end,
    validation_rows_for_cutoffs,
)
from thermcast.settings import NUM_FOLDS, ZONE

_SOLUTION_SCHEMA = (
    "alpha double, mean_r2 array<double>, means array<double>, scales array<double>,"
    " coefs array<double>"
)


def gram_product_exprs(columns: Sequence[str]) -> list[str]:
    """Return SQL for the pairwise products of ``1, *columns`` (upper triangle, row-major)."""
    return [f"{a} * {b}" for a, b in combinations_with_replacement(["1d", *columns], 2)]


def to_gram_matrices(sums: np.ndarray, num_columns: int) -> np.ndarray:
    """Build symmetric Gram matrices from the ``gram_product_exprs`` sums along the last axis."""
    upper = np.triu_indices(num_columns + 1)
    matrices = np.zeros((*sums.shape[:-1], num_columns + 1, num_columns + 1))
    matrices[..., upper[0], upper[1]] = matrices[..., upper[1], upper[0]] = sums
    return matrices


def solve_ridge_weights(grams: np.ndarray, alpha: np.ndarray | float) -> np.ndarray:
    """Solve for the intercept and coefficients from Gram matrices of ``1, *inputs, target``."""
    penalty_mask = np.diag([0.0] + [1.0] * (grams.shape[-1] - 2))
    lhs = grams[..., :-1, :-1] + np.asarray(alpha)[..., None, None] * penalty_mask
    return np.linalg.solve(lhs, grams[..., :-1, -1:])[..., 0]


def _block_markers(cutoffs: DataFrame, num_blocks: int) -> DataFrame:
    """Return one marker row per cutoff and block, positioned at the block's last row."""
    train_rows = col("train_rows")
    block = col("_block")
    last_row = block_end(train_rows, block, num_blocks)
    marker = struct(
        last_row.alias("ends_at"),
        (block_end(train_rows, block - 1, num_blocks) + 1).alias("starts_at"),
        struct(*cutoffs.columns).alias("cut"),
    )
    blocks_df = cutoffs.withColumn(
        "_block", explode(lit(list(range(1, num_blocks + 1))))
    )
    return blocks_df.select(ZONE, last_row.alias("row_no"), marker.alias("_marker"))


def _stretches(
    history: DataFrame, markers: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    """Tag each history row with the preceding marker and the values of the zone's first row.

    ``_changed_at`` is the row number if the target differs from the previous row, otherwise 0.
    """
    values = array(*feature_set.columns).cast("array<double>")
    target = col("_values")[len(feature_set.inputs)]
    zone_window = Window.partitionBy(ZONE).orderBy("row_no", asc_nulls_first("_marker"))
    running_window = zone_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_target = last(target, True).over(
        zone_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        history.select(ZONE, "row_no", values.alias("_values"))
        .unionByName(markers, allowMissingColumns=True)
        .select(
            ZONE,
            "_values",
            last("_marker", True).over(running_window).alias("_marker"),
            first("_values").over(running_window).alias("_origin"),
            when(target != prev_target, col("row_no"))
            .otherwise(0)
            .alias("_changed_at"),
        )
    )


def _cumulative_block_sums(
    history: DataFrame, markers: DataFrame, feature_set: FeatureSet
) -> DataFrame:
    """Compute, per cutoff, the cumulative sums at each block end and a constant-target flag.

    Rows between consecutive markers are aggregated into segments, and each marker takes the total
    of the preceding segments. Values are offset by the zone's first row, which preserves numerical
    precision and makes the sums of a constant column exactly zero.
    """
    offsets = [f"_offset{i}" for i in range(len(feature_set.columns))]
    sums = {
        f"_sum{i}": expr(f"sum({term})")
        for i, term in enumerate(gram_product_exprs(offsets)[1:])
    }
    preceding = (
        Window.partitionBy(ZONE)
        .orderBy("_marker")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("_marker.ends_at").cast("double")
    return (
        _stretches(history, markers, feature_set)
        .selectExpr(
            "*", *[f"_values[{i}] - _origin[{i}] as {x}" for i, x in enumerate(offsets)]
        )
        .groupBy(ZONE, "_marker", "_origin")
        .agg(F.max("_changed_at").alias("_changed_at"), *alias_columns(sums))
        .select(
            ZONE,
            "_origin",
            "_marker.*",
            array(row_count, *[F.sum(name).over(preceding) for name in sums]).alias(
                "_sums"
            ),
            (F.max("_changed_at").over(preceding) <= col("_marker.starts_at")).alias(
                "_flat"
            ),
        )
        .where("cut is not null")
        .groupBy(ZONE, "cut", "_origin")
        .agg(
            sort_array(collect_list(struct("ends_at", "_flat", "_sums"))).alias("_ends")
        )
        .select("cut.*", "_origin", "_ends")
    )


def _fit_ridge_cv(
    cum_grams: np.ndarray, is_constant: np.ndarray, alphas: np.ndarray
) -> pd.DataFrame:
    """Select alpha by cross-validation and refit, vectorised over many fits.

    ``cum_grams`` holds the cumulative Gram matrix at the end of each block of each fit, and
    ``is_constant`` flags the blocks that have a constant target.
    """
    total = cum_grams[:, -1]
    row_counts = total[:, 0, :1]
    means = total[:, 0, 1:] / row_counts
    variances = np.einsum("fii->fi", total)[:, 1:] / row_counts - means**2
    scales = np.sqrt(np.where(variances > 0, variances, 1.0))
    scales[:, -1] = 1.0

    # Standardisation is a linear map of the columns, so it can be applied to the Gram matrices.
    scaling = np.tile(np.eye(total.shape[-1]), (len(total), 1, 1))
    scaling[:, 1:, 0] = -means
    scaling[:, 1:] /= scales[:, :, None]
    scaling = scaling[:, None]
    block_grams = (
        scaling @ np.diff(cum_grams, axis=1, prepend=0) @ scaling.swapaxes(-1, -2)
    )
    full_gram = block_grams.sum(axis=1)

    ss_tot = (
        block_grams[..., -1, -1] - block_grams[..., 0, -1] ** 2 / block_grams[..., 0, 0]
    )
    is_constant = is_constant | (ss_tot <= 0)
    scores = []
    for alpha in alphas:
        weights = solve_ridge_weights(full_gram[:, None] - block_grams, alpha)
        residual_coefs = np.concatenate(
            [-weights, np.ones_like(weights[..., :1])], axis=-1
        )
        ss_res = np.einsum(
            "fbi,fbij,fbj->fb", residual_coefs, block_grams, residual_coefs
        )
        is_exact = ss_res <= 1e-14 * full_gram[:, -1, -1:]
        scores.append(
            np.where(
                is_constant, is_exact, 1 - ss_res / np.where(is_constant, 1, ss_tot)
            ).mean(axis=1)
        )
    mean_r2 = np.stack(scores, axis=1)
    best_alphas = alphas[mean_r2.argmax(axis=1)]
    return pd.DataFrame(
        {
            "alpha": best_alphas,
            "mean_r2": list(mean_r2),
            "means": list(means),
            "scales": list(scales),
            "coefs": list(solve_ridge_weights(full_gram, best_alphas)[:, 1:] + 0.0),
        }
    )


def linear_prediction(inputs: Sequence[str]) -> Column:
    """Return ``intercept`` plus the ``terms`` evaluated on a row, or null if any part is invalid."""
    value = (
        "case t.feature "
        + " ".join(f"when '{name}' then `{name}`" for name in inputs)
        + " end"
    )
    term = f"t.coef * try_divide({value} - t.mean, t.scale)"
    return expr(
        f"if(size(terms) > 0, aggregate(terms, intercept, (y, t) -> y + {term}), null)"
    )


@dataclass(frozen=True)
class RidgeModel(DemandModel):
    """Ridge on standardised inputs, with alpha selected by mean R-squared over contiguous folds."""

    name: str = "linear"
    alphas: tuple[float, ...] = (0.01, 0.1, 1.0, 10.0, 100.0)
    blocks: int = NUM_FOLDS

    def __post_init__(self):
        if list(self.alphas) != sorted(self.alphas) or self.alphas[0] <= 0:
            raise ValueError("alphas must be positive and ascending")

    def fit(self, history, cutoffs, feature_set=DEFAULT_FEATURES):
        """Fit each cutoff, also returning the best ``alpha`` and each candidate's ``mean_r2``."""
        alphas = np.array(self.alphas)
        num_blocks = self.blocks
        num_columns = len(feature_set.columns)

        @pandas_udf(_SOLUTION_SCHEMA)
        def solve(sums: pd.Series, is_constant: pd.Series) -> pd.DataFrame:
            cum_grams = to_gram_matrices(
                np.stack(sums).reshape(len(sums), num_blocks, -1), num_columns
            )
            return _fit_ridge_cv(cum_grams, np.stack(is_constant), alphas)

        terms = ", ".join(
            f"struct('{name}' as feature, _origin[{i}] + _fit.means[{i}] as mean,"
            f" _fit.scales[{i}] as scale, _fit.coefs[{i}] as coef)"
            for i, name in enumerate(feature_set.inputs)
        )
        return (
            _cumulative_block_sums(
                history, _block_markers(cutoffs, num_blocks), feature_set
            )
            .withColumn("_fit", once(solve(flatten("_ends._sums"), col("_ends._flat"))))
            .selectExpr(
                *cutoffs.columns,
                "_fit.alpha",
                "_fit.mean_r2",
                f"_origin[{num_columns - 1}] + _fit.means[{num_columns - 1}] as intercept",
                f"array({terms}) as terms",
                "_fit.coefs as importances",
            )
        )

    def predict(self, fitted, rows, feature_set=DEFAULT_FEATURES, on=(ZONE,)):
        joined_df = rows.join(fitted.select(*on, "intercept", "terms"), list(on))
        prediction = once(linear_prediction(feature_set.inputs)).alias(PREDICTION_COL)
        return joined_df.select(*rows.columns, prediction).where(
            is_finite(col(PREDICTION_COL))
        )

    def backtest(self, history, cutoffs, feature_set=DEFAULT_FEATURES):
        fitted = self.fit(history, cutoffs, feature_set).select(
            *cutoffs.columns, "intercept", "terms"
        )
        prediction = linear_prediction(feature_set.inputs).alias(PREDICTION_COL)
        return validation_rows_for_cutoffs(history, fitted).select(
            *cutoffs.columns, "gas_date", feature_set.target, prediction
        )

    def alpha_scores(self, fitted: DataFrame) -> DataFrame:
        """Return one row per fit and candidate alpha, with its score and a ``chosen`` flag."""
        candidates = arrays_zip(lit(list(self.alphas)).alias("candidate"), "mean_r2")
        return fitted.select(ZONE, "alpha", inline(candidates)).selectExpr(
            ZONE, "candidate as alpha", "mean_r2", "candidate = alpha as chosen"
        )


def extract_coefficients(fitted: DataFrame) -> DataFrame:
    """Return one row per zone and feature of a ridge fit, enough to reproduce its predictions."""
    return fitted.select(ZONE, inline("terms"), "alpha", "intercept")
