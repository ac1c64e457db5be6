"""Test permutation importance and rolling HDD sensitivity against reference calculations."""

import hashlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from tests.helpers import collect_sorted, table
from thermcast.models.lstm import SequenceModel
from thermcast.models.registry import Registry
from thermcast.models.ridge import RidgeModel
from thermcast.models.series import to_bytes
from thermcast.operators.splits import chronological_split
from thermcast.plans.reliance import permutation_importance
from thermcast.reports.dashboard import compute_monthly_trend_sums
from thermcast.reports.sensitivity import hdd_sensitivity
from thermcast.session import materialize
from thermcast.settings import MODEL_INPUTS
from thermcast.sources.schemas import MODEL_FILES

SEQUENCE_MODEL = SequenceModel(context_rows=3, units=4, epochs=5)


def rotate_feature(pdf, feature, seed):
    def hash_date(day):
        return hashlib.md5(f"{seed} {day}".encode()).hexdigest()

    shuffled = pdf.sort_values("gas_date", key=lambda dates: dates.map(hash_date))
    return shuffled.assign(**{feature: np.roll(shuffled[feature], -1)}).sort_index()


def test_permutation_importance_matches_reference_for_linear_and_lstm_models(spark):
    history = pd.DataFrame(
        np.random.default_rng(1).integers(0, 9, (100, 6)), columns=MODEL_INPUTS
    )
    history = history.assign(
        gas_date=pd.date_range("2024-01-01", periods=100).date,
        demand_mcm=50.0 + 9 * history.hdd + 2 * history.linepack,
    )
    matrix = history[[*MODEL_INPUTS, "demand_mcm"]].to_numpy(float)
    [fitted] = SEQUENCE_MODEL.learn([SEQUENCE_MODEL.problem(matrix, 80, None)])
    terms = [("hdd", 0.0, 1.0, 9.0), ("linepack", 0.0, 1.0, 2.0)]
    files = [
        {"zone_id": 1, "file_name": "linear.pkl", "intercept": 50.0, "terms": terms},
        {
            "zone_id": 1,
            "file_name": "lstm.pkl",
            "state": to_bytes(fitted.arrays, MODEL_INPUTS),
        },
        {"zone_id": 2, "file_name": "lstm.pkl"},
    ]
    features_df = spark.createDataFrame(history).withColumn(
        "zone_id", explode(lit([1, 2, 3]))
    )

    importances = permutation_importance(
        materialize(chronological_split(features_df.coalesce(1))),
        table(spark, MODEL_FILES, files),
        Registry(RidgeModel(), SEQUENCE_MODEL),
        shuffles=2,
    ).collect()

    def compute_residuals(model_name, context, test):
        if model_name == "linear":
            return 50 + 9 * test.hdd + 2 * test.linepack - test.demand_mcm
        x = pd.concat([context, test])[list(MODEL_INPUTS)].to_numpy(float)
        windows = np.array([x[start : start + 3].ravel() for start in range(len(test))])
        return SEQUENCE_MODEL.apply(fitted.arrays, windows) - test.demand_mcm

    splits = history[77:80], history[80:]
    assert len(importances) == 12 and {
        (row.zone_id, row.days) for row in importances
    } == {(1, 20)}
    for row in importances:
        variants = (
            [rotate_feature(split, row.feature, seed) for split in splits]
            for seed in (1, 2)
        )
        permuted_rmse = np.sqrt(
            np.mean(
                [
                    compute_residuals(row.model_name, *variant) ** 2
                    for variant in variants
                ]
            )
        )
        baseline_rmse = np.sqrt(
            np.mean(compute_residuals(row.model_name, *splits) ** 2)
        )
        assert row[4:7] == pytest.approx(
            (baseline_rmse, permuted_rmse, permuted_rmse - baseline_rmse), abs=1e-4
        )
    linear_ranks = sorted(
        (row.place, row.feature) for row in importances if row.model_name == "linear"
    )
    unused_features = [name for name in MODEL_INPUTS if name not in ("hdd", "linepack")]
    assert linear_ranks == list(
        enumerate(["hdd", "linepack", *unused_features], start=1)
    )


def test_hdd_sensitivity_tracks_slope_changes(spark):
    slopes = {1: 2.0, 2: 2.0, 3: 5.0, 4: 5.0, 6: 7.0}
    rows = [
        (1, date(2024, month, day), float(day), 100 + slope * day)
        for month, slope in slopes.items()
        for day in (1, 2, 3)
    ]
    zero_hdd_rows = [(2, date(2024, 1, day), 0.0, 9.0 + day) for day in (1, 2, 3)]
    short_history_rows = [(3, date(2024, 1, day), 5.0 * day, 9.0) for day in (1, 2)]
    daily_df = spark.createDataFrame(
        rows + zero_hdd_rows + short_history_rows,
        "zone_id long, gas_date date, hdd double, demand_mcm double",
    ).coalesce(1)

    sensitivity_df = hdd_sensitivity(
        compute_monthly_trend_sums(daily_df), months=2, min_days=3
    )

    rounded_cols = (F.round(name, 9) for name in ("slope", "intercept", "slope_change"))
    assert collect_sorted(
        sensitivity_df, "zone_id", F.month("month_start"), "days", *rounded_cols
    ) == [
        (1, 1, 3, 2.0, 100.0, None),
        (1, 2, 6, 2.0, 100.0, None),
        (1, 3, 6, 3.5, 100.0, 1.5),
        (1, 4, 6, 5.0, 100.0, 3.0),
        (1, 6, 3, 7.0, 100.0, 2.0),
    ]
    assert hdd_sensitivity(compute_monthly_trend_sums(daily_df.limit(0))).isEmpty()
