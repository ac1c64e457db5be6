"""Model accuracy tests on held-out days of the sample tables, using the full training settings."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from thermcast.queries import common, training

DAYS_PER_YEAR = 365
QUERIES = [
    training.boosted_trees,
    training.random_forest,
    training.pooled_forest,
    training.walk_forward_cv,
    training.sequence_model,
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Run the queries concurrently, since MLlib leaves most cores idle on so few rows."""

    def run_query(query):
        return query(spark, sample_dir).toPandas()

    with ThreadPoolExecutor(3) as pool:
        yield {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.fixture(scope="module")
def history(spark, sample_dir):
    return common.load_history(spark, sample_dir).toPandas().sort_values("row_no")


@pytest.fixture(scope="module")
def long_zones(history):
    """Return training demand statistics for zones with at least a year of training data."""
    demand = history[history.split == "train"].groupby("zone_id").demand_mcm
    return demand.agg(["mean", "min", "max", "size"]).query(f"size >= {DAYS_PER_YEAR}")


def rmse(errors):
    return np.sqrt(np.mean(errors**2))


@pytest.mark.parametrize(
    "query, bar",
    [
        (training.random_forest, 0.7),
        (training.pooled_forest, 0.7),
        (training.sequence_model, 0.9),
        (training.boosted_trees, 0.7),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_models_beat_mean_baseline_on_held_out_days(
    results, history, long_zones, query, bar
):
    predictions = results[query].result()
    assert (
        np.isfinite(predictions.predicted_mcm).sum() == (history.split == "test").sum()
    )
    for _, zone_rows in predictions.join(long_zones, "zone_id", "inner").groupby(
        "zone_id"
    ):
        assert rmse(zone_rows.predicted_mcm - zone_rows.demand_mcm) < bar * rmse(
            zone_rows["mean"] - zone_rows.demand_mcm
        )


def test_most_folds_with_a_year_of_training_data_beat_mean_baseline(results, history):
    def compute_baseline_rmse(fold):
        demand = history[history.zone_id == fold.zone_id].demand_mcm.to_numpy()
        return rmse(
            demand[fold.train_rows :][: fold.valid_rows]
            - demand[: fold.train_rows].mean()
        )

    folds = (
        results[training.walk_forward_cv]
        .result()
        .query(f"train_rows >= {DAYS_PER_YEAR}")
    )
    beats_baseline = folds.rmse_mcm < folds.apply(compute_baseline_rmse, axis=1)
    assert (beats_baseline.groupby(folds.model).mean() >= 0.8).sum() == 3


def test_tuned_training_records_hyperparameters_only_for_tree_models(spark, odd_dir):
    tuned_rows = training.train_models_tuned(spark, odd_dir).collect()
    assert len(tuned_rows) == 4 * 3 and all(
        (row.params is None) == (row.model == "linear") for row in tuned_rows
    )
    linear_rows = sorted(row[:-1] for row in tuned_rows if row.model == "linear")
    assert linear_rows == sorted(
        map(tuple, training.train_linear(spark, odd_dir).collect())
    )
