"""Test the ridge queries against a NumPy least-squares reference fitted on the individual rows."""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
import pytest

from tests.helpers import run_sql
from thermcast.models.ridge import RidgeModel
from thermcast.operators.splits import FeatureSet, chronological_split, holdout_cutoffs
from thermcast.queries import extensions, features_sql, samples_sql, training
from thermcast.settings import MODEL_INPUTS

ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
INPUTS = list(MODEL_INPUTS)


def solve_ridge(z, y, alpha):
    """Solve ridge regression as ordinary least squares on a penalty-augmented design matrix."""
    design = np.column_stack([np.ones(len(z)), z])
    penalty = np.sqrt(alpha) * np.eye(design.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([design, penalty]), np.append(y, np.zeros(len(penalty)))
    )[0]


def compute_scaling(x):
    has_variance = np.ptp(x, axis=0) > 0
    return np.where(has_variance, x.mean(axis=0), x[0]), np.where(
        has_variance, x.std(axis=0), 1.0
    )


class ReferenceFit(NamedTuple):
    inputs: list
    mean: np.ndarray
    scale: np.ndarray
    scores: list
    alpha: float
    weights: np.ndarray

    def predict(self, pdf):
        z = (pdf[self.inputs].to_numpy(float) - self.mean) / self.scale
        return self.weights[0] + z @ self.weights[1:]

    def errors(self, pdf):
        return self.predict(pdf) - pdf.demand_mcm.to_numpy()


def fit(pdf, feature_cols=INPUTS):
    x = pdf[feature_cols].to_numpy(float)
    y = pdf.demand_mcm.to_numpy()
    mean, scale = compute_scaling(x)
    z = (x - mean) / scale

    def r_squared(fold, alpha):
        weights = solve_ridge(np.delete(z, fold, 0), np.delete(y, fold), alpha)
        sse = np.sum((weights[0] + z[fold] @ weights[1:] - y[fold]) ** 2)
        return (
            1 - sse / np.sum((y[fold] - y[fold].mean()) ** 2)
            if np.ptp(y[fold])
            else sse < 1e-20
        )

    folds = np.array_split(np.arange(len(y)), 5)
    scores = [np.mean([r_squared(fold, alpha) for fold in folds]) for alpha in ALPHAS]
    alpha = ALPHAS[np.argmax(scores)]
    return ReferenceFit(
        feature_cols, mean, scale, scores, alpha, solve_ridge(z, y, alpha)
    )


def root_mean_square(errors):
    return np.sqrt(np.mean(errors**2))


def group_by_zone(data, *sort_cols):
    pdf = data.toArrow().to_pandas() if hasattr(data, "toArrow") else data.to_pandas()
    return dict(list(pdf.sort_values(["zone_id", *sort_cols]).groupby("zone_id")))


def assert_close(actual, expected, atol=1e-7):
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), 1e-7, atol
    )


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def histories(data_dir):
    return group_by_zone(run_sql(data_dir, samples_sql.CHRONOLOGICAL_SPLIT), "gas_date")


def pair_with_histories(results_by_zone, histories):
    assert results_by_zone.keys() == histories.keys()
    return [(results_by_zone[zone], history) for zone, history in histories.items()]


def test_alpha_scores_match_reference(spark, data_dir, histories):
    for actual, history in pair_with_histories(
        group_by_zone(training.ridge_alpha_scores(spark, data_dir), "alpha"), histories
    ):
        expected = fit(history[history.split == "train"])
        assert_close(actual.mean_r2, expected.scores)
        assert list(actual.alpha[actual.chosen]) == [expected.alpha]


def test_coefficients_match_reference(spark, data_dir, histories):
    for actual, history in pair_with_histories(
        group_by_zone(training.ridge_cv(spark, data_dir)), histories
    ):
        expected = fit(history[history.split == "train"])
        actual = actual.set_index("feature").loc[INPUTS]
        assert_close(
            actual[["mean", "scale", "coef"]].T,
            [expected.mean, expected.scale, expected.weights[1:]],
        )
        assert_close(
            actual[["alpha", "intercept"]], [[expected.alpha, expected.weights[0]]] * 6
        )


def test_training_metrics_match_reference(spark, data_dir, histories):
    for actual, history in pair_with_histories(
        group_by_zone(training.train_linear(spark, data_dir)), histories
    ):
        train = history[history.split == "train"]
        test = history[history.split == "test"]
        model, fold_size, actual = fit(train), len(history) // 6, actual.iloc[0]
        abs_errors = np.abs(model.errors(test))
        fold_rmses = [
            root_mean_square(
                fit(history[:cutoff]).errors(history[cutoff : cutoff + fold_size])
            )
            for cutoff in range(len(history) - 5 * fold_size, len(history), fold_size)
        ]
        assert (actual.train_rows, actual.test_rows) == (len(train), len(test))
        assert_close(
            actual[["rmse_mcm", "mae_mcm", "train_rmse_mcm"]],
            [
                root_mean_square(abs_errors),
                abs_errors.mean(),
                root_mean_square(model.errors(train)),
            ],
            0.005,
        )
        assert_close(
            actual.mape_pct,
            100 * np.mean(abs_errors / test.demand_mcm.abs().replace(0, 1)),
            0.05,
        )
        assert_close(
            actual[["cv_rmse_mcm", "cv_rmse_std"]],
            [np.mean(fold_rmses), np.std(fold_rmses)],
            0.00005,
        )


def test_monthly_retrain_backtest_matches_reference(spark, data_dir, histories):
    expected = []
    for zone, history in histories.items():
        for month, test in history.groupby(
            [day.replace(day=1) for day in history.gas_date]
        ):
            train = history[history.gas_date < month]
            if len(train) >= 60:
                model = fit(train)
                abs_errors = np.abs(model.errors(test))
                expected.append(
                    (
                        zone,
                        month,
                        len(train),
                        len(test),
                        model.alpha,
                        root_mean_square(abs_errors),
                        abs_errors.mean(),
                    )
                )
    actual = sorted(training.retrain_backtest(spark, data_dir).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert_close([row[5:] for row in actual], [row[5:] for row in expected])


def test_horizon_backtest_matches_reference(spark, data_dir, histories):
    horizons = (
        run_sql(data_dir, features_sql.PAST_HORIZON_FEATURES)
        .to_pandas()
        .dropna(subset=INPUTS)
    )
    daily_rows = run_sql(data_dir, features_sql.DAILY_PIVOT).to_pylist()
    demand = {
        (row["zone_id"], row["gas_date"]): row["demand_mcm"] for row in daily_rows
    }
    expected_rows, expected_predictions = [], []
    for (zone, as_of), horizon in horizons.sort_values("gas_date").groupby(
        ["zone_id", "as_of"]
    ):
        if (
            zone in histories
            and len(train := histories[zone][histories[zone].gas_date < as_of]) >= 60
        ):
            expected_predictions += list(fit(train).predict(horizon))
            expected_rows += [
                (
                    zone,
                    as_of,
                    day,
                    (day - as_of).days,
                    len(train),
                    demand.get((zone, day)),
                )
                for day in horizon.gas_date
            ]
    actual = sorted(training.horizon_backtest(spark, data_dir).collect())
    assert [(*row[:5], row.demand_mcm) for row in actual] == expected_rows
    assert_close([row.predicted_mcm for row in actual], expected_predictions)


def test_pooled_ridge_matches_reference(spark, data_dir, histories):
    scaled_zones = []
    for actual, history in pair_with_histories(
        group_by_zone(training.pooled_ridge(spark, data_dir), "gas_date"), histories
    ):
        values = history[[*INPUTS, "demand_mcm"]].to_numpy(float)
        is_train = (history.split == "train").to_numpy()
        mean, scale = compute_scaling(values[is_train])
        z = (values - mean) / scale
        scaled_zones.append(
            (z[is_train], z[~is_train], mean[-1], scale[-1], actual.predicted_mcm)
        )
    pooled_train = np.vstack([zone[0] for zone in scaled_zones])
    weights = solve_ridge(pooled_train[:, :-1], pooled_train[:, -1], 1.0)
    for _, test, mean, scale, actual in scaled_zones:
        assert_close(actual, (weights[0] + test[:, :-1] @ weights[1:]) * scale + mean)


def test_custom_features_match_reference(spark, data_dir):
    feature_cols = list(extensions.MARKET_FEATURES.inputs)
    histories = {}
    for zone, features in group_by_zone(
        run_sql(data_dir, features_sql.BUILD_FEATURES), "gas_date"
    ).items():
        demand = dict(zip(features.gas_date, features.demand_mcm))
        features = features.assign(
            demand_lag7=[
                demand.get(day - timedelta(days=7)) for day in features.gas_date
            ]
        )
        if (
            len(complete_rows := features.dropna(subset=[*feature_cols, "demand_mcm"]))
            >= 60
        ):
            histories[zone] = complete_rows
    for actual, history in pair_with_histories(
        group_by_zone(extensions.custom_features(spark, data_dir), "gas_date"),
        histories,
    ):
        cutoff = len(history) * 8 // 10
        assert list(actual.gas_date) == list(history.gas_date[cutoff:])
        assert_close(
            actual.predicted_mcm,
            fit(history[:cutoff], feature_cols).predict(history[cutoff:]),
        )


def test_constant_demand_fold_has_zero_r2_unless_predicted_exactly(spark):
    pdf = pd.DataFrame(
        {"zone_id": 1, "cold": np.random.default_rng(1).uniform(0, 9, 75)}
    )
    pdf["gas_date"] = [date(2024, 1, 1) + timedelta(days=i) for i in pdf.index]
    pdf["demand_mcm"] = np.where(
        (pdf.index >= 12) & (pdf.index < 24), 0.7, 3 * pdf.cold
    )
    feature_set = FeatureSet(("cold",))
    history_df = chronological_split(spark.createDataFrame(pdf), feature_set)
    actual = (
        RidgeModel().fit(history_df, holdout_cutoffs(history_df), feature_set).first()
    )
    assert_close(actual.mean_r2, fit(pdf[:60], ["cold"]).scores)
    assert max(actual.mean_r2) < 0.8
