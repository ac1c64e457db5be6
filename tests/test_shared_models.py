"""Tests for models shared across zones: staged boosting, feature importances, MLlib estimators."""

import json
import threading
from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql.functions import array, col, lit, pmod, substring, xxhash64

from tests import made_up
from tests.helpers import assert_same_rows, collect_sorted, shuffled_rows
from thermcast.models import sharing
from thermcast.models.boosting import BoostedTrees
from thermcast.models.estimators import EstimatorModel
from thermcast.models.evaluation import score_saved_models
from thermcast.models.forest import RandomForest
from thermcast.models.shared_trees import TrainingPool
from thermcast.models.tuning import random_search
from thermcast.operators.splits import (
    DEFAULT_FEATURES,
    chronological_split,
    expanding_cutoffs,
    holdout_cutoffs,
)
from thermcast.queries import common, extensions
from thermcast.session import materialize
from thermcast.settings import MODEL_INPUTS


def make_history(spark, *demands):
    """Build 400 days of random features for each demand (values or a function), from zone 1 up."""
    rng, zone_pdfs = np.random.default_rng(3), []
    for zone, demand in enumerate(demands, start=1):
        pdf = pd.DataFrame(rng.random((400, 6)), columns=MODEL_INPUTS)
        dates = [made_up.day(-400) + timedelta(days=n) for n in range(400)]
        zone_pdfs.append(pdf.assign(zone_id=zone, gas_date=dates, demand_mcm=demand))
    return materialize(
        chronological_split(spark.createDataFrame(pd.concat(zone_pdfs)).coalesce(1))
    )


def fit(model, history_df):
    return materialize(model.fit(history_df, holdout_cutoffs(history_df)))


@pytest.fixture
def stages(monkeypatch):
    """Record the number of trees and the zone IDs of every ``GBTRegressor.fit`` call."""
    calls, original_fit = [], GBTRegressor.fit

    def spy_fit(estimator, df):
        calls.append(
            (estimator.getMaxIter(), sorted(set(collect_sorted(df, "zone_id"))))
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    return calls


def test_boosting_ends_once_all_zones_stop_early(spark, stages):
    noise = np.random.default_rng(4).random(400)
    model = BoostedTrees(max_depth=3, learning_rate=0.9, patience=3)
    curves = model.curves(fit(model, make_history(spark, 5.0, noise))).collect()
    assert stages == [(6, [1, 2])]
    assert [curve.rounds - curve.best_round for curve in curves] == [3, 3]


def test_later_stages_fit_residuals_of_zones_still_improving(spark, stages):
    history_df = make_history(
        spark, 5.0, lambda pdf: 50 + 9 * pdf.hdd + 7 * pdf.linepack
    )
    model = BoostedTrees(n_estimators=16, max_depth=2, learning_rate=0.3, patience=3)
    fitted_df = fit(model, history_df)
    assert stages == [(6, [1, 2]), (6, [2]), (4, [2])]

    constant_zone, linear_zone = model.curves(fitted_df).orderBy("zone_id").collect()
    assert (constant_zone.best_round, constant_zone.rounds, linear_zone.rounds) == (
        1,
        4,
        16,
    ) and linear_zone.best_round > 12
    validation_df = history_df.where(
        f"zone_id = 2 and split = 'train' and row_no > {linear_zone.fit_rows}"
    )
    errors = (
        model.predict(fitted_df, validation_df)
        .toPandas()
        .eval("predicted_mcm - demand_mcm")
    )
    assert np.sqrt(np.mean(errors**2)) == pytest.approx(min(linear_zone.valid_rmses))
    assert min(linear_zone.valid_rmses) < 0.8 * min(linear_zone.valid_rmses[:6])


@pytest.mark.parametrize(
    "model",
    [
        RandomForest(n_estimators=10, max_depth=4),
        BoostedTrees(n_estimators=5, max_depth=3),
    ],
    ids=lambda model: model.name,
)
def test_shared_ensemble_reports_feature_importances_per_zone(spark, model):
    history_df = make_history(
        spark, lambda pdf: 90 * pdf.hdd, lambda pdf: 4 * pdf.avg_wind_ms
    )
    fitted_df = fit(model, history_df).dropna(subset="zone_id")
    assert len(set(collect_sorted(fitted_df, "ensemble"))) == 1
    hdd_zone, wind_zone = (
        importances
        for _, importances in collect_sorted(fitted_df, "zone_id", "importances")
    )
    assert (
        hdd_zone[0] > 0.8 and wind_zone[1] > 0.8 and sum(hdd_zone) == pytest.approx(1)
    )


def test_forest_averages_all_trees_across_subforests(spark):
    history_df = make_history(spark, lambda pdf: 50 + 9 * pdf.hdd + 7 * pdf.linepack)
    model = RandomForest(n_estimators=82, max_depth=2)
    subforests = model.groves(len(MODEL_INPUTS))
    assert [subforest.getNumTrees() for subforest in subforests] == [28, 27, 27]

    pool_df = TrainingPool.of(
        model, history_df, holdout_cutoffs(history_df), DEFAULT_FEATURES
    ).rows
    prediction_dfs = (
        subforest.fit(pool_df).transform(pool_df).orderBy("row_no")
        for subforest in subforests
    )
    predictions = np.array(
        [df.select("prediction").toPandas().prediction for df in prediction_dfs]
    )
    assert len(np.unique(predictions, axis=0)) == 3

    train_df = history_df.where("split = 'train'")
    actual = (
        model.predict(fit(model, history_df), train_df).orderBy("row_no").toPandas()
    )
    mean = actual.demand_mcm.mean()
    std = actual.demand_mcm.std(ddof=0)
    expected = mean + std * np.average(predictions, axis=0, weights=[28, 27, 27])
    np.testing.assert_allclose(actual.predicted_mcm, expected, rtol=1e-6)


def test_shared_parts_are_batched_when_over_size_limit(spark, monkeypatch):
    history_df = make_history(spark, lambda pdf: pdf.hdd, lambda pdf: pdf.month)
    model = RandomForest(n_estimators=2, max_depth=2)
    zone1_df, zone2_df = (
        fit(model, history_df.where(f"zone_id = {zone}")) for zone in (1, 2)
    )
    unbatched = model.predict(zone1_df.union(zone2_df), history_df).toArrow()
    assert unbatched.num_rows == 800

    monkeypatch.setattr(sharing, "SHARED_BYTES", 100)
    assert_same_rows(model.predict(zone1_df.union(zone2_df), history_df), unbatched)
    part_counts_df = sharing.apply_with_shared_parts(
        zone1_df.union(zone2_df),
        lambda zones_df, parts: zones_df.withColumn("parts", lit(len(parts))),
    )
    assert collect_sorted(part_counts_df, "zone_id", "parts") == [(1, 1), (2, 1)]


def test_mllib_lasso_matches_coordinate_descent(spark, odd_dir):
    history_pdf = common.load_history(spark, odd_dir).toPandas()
    columns = list(DEFAULT_FEATURES.columns)
    train_by_zone = history_pdf[history_pdf.split == "train"].groupby("zone_id")[
        columns
    ]
    stds = train_by_zone.std(ddof=0).where(
        train_by_zone.max() > train_by_zone.min(), 1.0
    )
    mean, scale = (
        stat.loc[history_pdf.zone_id].to_numpy()
        for stat in (train_by_zone.mean(), stds)
    )
    z = (history_pdf[columns].to_numpy(float) - mean) / scale
    z_train = z[history_pdf.split == "train"]
    x = z_train[:, :-1]
    y = z_train[:, -1]
    weights = np.zeros(6)
    for i in 500 * list(range(6)):
        weights[i] = 0
        rho = np.mean(x[:, i] * (y - x @ weights))
        weights[i] = np.sign(rho) * max(abs(rho) - 0.01, 0) / np.mean(x[:, i] ** 2)
    history_pdf["exact"] = z[:, :-1] @ weights * scale[:, -1] + mean[:, -1]

    actual = extensions.plug_in_regressors(spark, odd_dir).toPandas()
    assert (
        set(actual.version) == {"20250214T180000"}
        and np.isfinite(actual.tree_mcm).all()
    )
    assert dict(actual.stage.value_counts()) == {
        "test": sum(history_pdf.split == "test"),
        "horizon": 17,
    }
    test_pdf = actual[actual.stage == "test"].merge(
        history_pdf, on=["zone_id", "gas_date"]
    )
    np.testing.assert_allclose(test_pdf.lasso_mcm, test_pdf.exact, rtol=1e-4)


def test_pipeline_is_supported_and_corrupt_model_yields_no_predictions(spark):
    history_df = make_history(spark, lambda pdf: 10 + 5 * pdf.hdd * pdf.avg_wind_ms)
    poly_expansion = PolynomialExpansion(inputCol="features", outputCol="products")
    pipeline = Pipeline(
        stages=[poly_expansion, LinearRegression(featuresCol="products")]
    )
    model = EstimatorModel("curved", pipeline)
    fitted_df = fit(model, history_df)
    predictions = model.predict(fitted_df, history_df).toPandas()
    assert len(predictions) == 400
    np.testing.assert_allclose(predictions.predicted_mcm, predictions.demand_mcm)
    truncated_df = fitted_df.withColumn("shared", substring("shared", 1, 99))
    assert model.predict(truncated_df, history_df).isEmpty()
    assert model.predict(fit(model, history_df.limit(0)), history_df).isEmpty()


def test_estimator_shuffles_only_training_rows(spark):
    history_df = make_history(spark, lambda pdf: pdf.hdd)
    cutoffs_df = materialize(expanding_cutoffs(history_df).where("fold = 1"))
    with shuffled_rows(spark) as counts:
        EstimatorModel("plain", LinearRegression()).fit(history_df, cutoffs_df)
    assert max(counts) == cutoffs_df.first().train_rows == 70 and sum(counts) < 3 * 70


def test_large_fits_run_sequentially(spark, monkeypatch):
    thread_ids = []

    def fake_fit_pool(model, history_df, cutoffs_df, feature_set):
        thread_ids.append(threading.get_ident())
        return materialize(cutoffs_df), b""

    monkeypatch.setattr(EstimatorModel, "fit_pool", fake_fit_pool)
    cutoffs_df = spark.range(3).selectExpr(
        "1L as zone_id", "id as fold", "2000000000 as train_rows"
    )
    EstimatorModel("plain", LinearRegression()).fit(cutoffs_df, cutoffs_df)
    assert len(thread_ids) == 3 and len(set(thread_ids)) == 1


def test_subforests_fit_sequentially_when_one_saturates_cluster(spark, monkeypatch):
    history_df = make_history(spark, lambda pdf: pdf.hdd)
    thread_ids = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, df):
        thread_ids.append(threading.get_ident())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    model = RandomForest(n_estimators=41, max_depth=1)
    pool = TrainingPool.of(
        model, history_df, holdout_cutoffs(history_df), DEFAULT_FEATURES
    )
    repartitioned_df = materialize(
        pool.rows.repartition(2 * spark.sparkContext.defaultParallelism)
    )
    assert len(model.grow(replace(pool, rows=repartitioned_df))["roots"]) == 41
    assert len(thread_ids) == 2 and len(set(thread_ids)) == 1


def test_boosting_fills_initial_partitions_before_adding_more(spark):
    daily_df = spark.range(300_000).selectExpr(
        "id div 500 as zone_id", "id % 500 as row_no"
    )
    features_df = daily_df.withColumn(
        "features", array_to_vector(array(col("row_no") / 500))
    )
    ordered_df = BoostedTrees().in_fixed_order(features_df, 300_000)
    assert (ordered_df.rdd.getNumPartitions(), ordered_df.count()) == (6, 300_000)
    row_counts = [0, 100_000, 1_000_000, 60_000_000]
    assert [BoostedTrees().tasks_for(count) for count in row_counts] == [1, 3, 6, 300]


def test_large_pool_is_clustered_by_features_in_deterministic_order(spark):
    def collect_ordered(num_partitions):
        ids_df = spark.range(0, 210_000, 1, num_partitions)
        hdd = pmod(xxhash64("id"), lit(6000)) / 1000 - 3
        df = ids_df.withColumn("features", array_to_vector(array(hdd, col("id") % 2)))
        df = df.selectExpr("id div 500 as zone_id", "id % 500 as row_no", "features")
        df = RandomForest().in_fixed_order(df, 210_000)
        return (
            df.withColumn("hdd", vector_to_array("features")[0])
            .drop("features")
            .toPandas()
        )

    pdf = collect_ordered(3)
    assert list(pdf.columns) == ["zone_id", "row_no", "hdd"]
    assert len(pdf) == len(pdf.drop_duplicates(["zone_id", "row_no"])) == 210_000
    assert (pdf.hdd.diff().abs() < 0.1).mean() > 0.99
    assert pdf.equals(collect_ordered(7))
