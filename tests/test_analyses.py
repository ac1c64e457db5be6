"""Test explanations, blending and screening against reference implementations and known values."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.helpers import table, utc
from thermcast.plans.screening import SCREENED_FEATURES, screen_demand
from thermcast.queries.common import RUN_AT
from thermcast.reports.blending import blend_forecasts
from thermcast.reports.explanations import explain_forecasts
from thermcast.settings import MODEL_INPUTS
from thermcast.sources.schemas import FORECASTS, GAS_READINGS, MODEL_FILES, WEATHER


def make_leaf(output):
    return None, None, None, None, output


HDD_WIND_TREE = [
    ("hdd", 1.0, 1, 2, None),
    make_leaf(1.0),
    ("avg_wind_ms", 2.0, 3, 4, None),
    make_leaf(5.0),
    ("hdd", 3.0, 5, 6, None),
    make_leaf(9.0),
    make_leaf(30.0),
]
MONTH_TREE = [("month", 2.0, 1, 2, None), make_leaf(-2.0), make_leaf(6.0)]


def traverse_tree(tree, row, node=0):
    feature, threshold, left, right, output = tree[node]
    if feature is None:
        return output
    return traverse_tree(tree, row, left if row[feature] <= threshold else right)


def test_contributions_match_brute_force_shapley_values(spark):
    trees = [HDD_WIND_TREE, MONTH_TREE]
    predictors = {
        "linear": lambda row: 3 + 2 * (row["hdd"] - 1) / 4,
        "gbm": lambda row: 3 + sum(traverse_tree(tree, row) for tree in trees),
        "rf": lambda row: sum(traverse_tree(tree, row) for tree in trees) / 2,
    }
    base_model = {
        "zone_id": 1,
        "intercept": 3.0,
        "terms": [("hdd", 1.0, 4.0, 2.0)],
        "trees": trees,
    }
    files = [{**base_model, "file_name": f"{name}.pkl"} for name in predictors]
    # In zone 2, only historical rows (not forecast rows) reach a null leaf. Zone 3 has no history.
    corrupt_trees = [[("linepack", 4.5, 1, 2, None), make_leaf(None), make_leaf(1.0)]]
    files += [
        {**files[2], "zone_id": 2, "trees": corrupt_trees},
        {**files[2], "zone_id": 3},
    ]
    history = pd.DataFrame(
        np.random.default_rng(1).integers(0, 5, (9, 6)), columns=MODEL_INPUTS
    )
    horizon = pd.DataFrame(
        [[4, 3, 9, 1, 0, 2], [2, 0, 9, 2, 0, 3]], columns=MODEL_INPUTS
    )
    horizon["gas_date"] = [made_up.day(1), made_up.day(2)]

    def copy_to_zones(pdf, *zones):
        return spark.createDataFrame(
            pd.concat(pdf.assign(zone_id=zone) for zone in zones)
        )

    result = explain_forecasts(
        copy_to_zones(horizon, 1, 2, 3),
        copy_to_zones(history, 1, 2),
        table(spark, MODEL_FILES, files),
    ).toPandas()

    assert len(result) == 2 * 3 * 6 and set(result.zone_id) == {1}
    background = history.to_dict("records")
    for (date, name), rows in result.groupby(["forecast_date", "model_name"]):
        inputs = horizon.set_index("gas_date").loc[date].to_dict()
        shapley_values = dict.fromkeys(MODEL_INPUTS, 0.0)
        for order in permutations(MODEL_INPUTS):
            coalitions = [
                {key: inputs[key] for key in order[:size]} for size in range(7)
            ]
            means = [
                sum(predictors[name](row | fixed) for row in background) / 9
                for fixed in coalitions
            ]
            for feature, marginal in zip(order, np.diff(means)):
                shapley_values[feature] += marginal / 720
        assert dict(zip(rows.feature, rows.contribution_mcm)) == pytest.approx(
            shapley_values
        )
        assert dict(zip(rows.feature, rows.input_value)) == inputs
        np.testing.assert_allclose(
            rows[["base_mcm", "predicted_mcm"]], 6 * [means[::6]]
        )


def test_blend_weights_use_only_data_available_at_forecast_time(spark):
    def make_forecast(offset, model, value, issue_offset):
        return (
            1,
            made_up.day(offset),
            model,
            value,
            None,
            None,
            utc(2025, 2, 14 + issue_offset),
        )

    predictions = [
        *(make_forecast(-3, "gbm", 101.0, -4), make_forecast(-3, "rf", 102.0, -4)),
        *(
            make_forecast(-2, "gbm", 10.0, -3),
            make_forecast(-2, "rf", 20.0, -3),
            make_forecast(-2, "linear", None, 0),
        ),
        *(
            make_forecast(1, "gbm", 10.0, -2),
            make_forecast(1, "rf", 20.0, -2),
            make_forecast(1, "linear", 99.0, -2),
        ),
    ]
    actuals = [
        (1, made_up.at(day), "actual_demand", 100.0, None, RUN_AT) for day in (-3, -2)
    ]
    readings = table(spark, GAS_READINGS, actuals)
    blends = blend_forecasts(table(spark, FORECASTS, predictions), readings)
    assert [row[2:] for row in blends.orderBy("forecast_date").collect()] == [
        (2, 0, 101.5, 100.0),
        (2, 0, 15.0, 100.0),
        (3, 2, (10 / 1 + 20 / 4) / (1 / 1 + 1 / 4), None),
    ]
