"""Test executor-side learners against exhaustive search, numerical gradients and holdout error."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from thermcast.models import series, zone_trees
from thermcast.models.growth import RankedInputs, TreeConstraints, grow
from thermcast.models.lstm import LstmNetwork, SequenceModel
from thermcast.models.series import FitTask
from thermcast.models.trees import LEAF, TreeEnsemble, get_zone_trees
from thermcast.models.zone_trees import ZoneBoostedTrees, ZoneForest


def make_noisy_linear_data(seed=42, rows=200):
    """Return six uniform random features and a noisy target that depends only on the first."""
    rng = np.random.default_rng(seed)
    x = rng.random((rows, 6))
    return x, 300 * x[:, 0] + 20 * rng.random(rows)


def learn(model, x, y):
    return next(iter(model.learn([FitTask(model, x, y)])))


def measure_peak_bytes(func, *args):
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def brute_force_tree(x, y, weight, depth, min_leaf=1, l1=0.0, l2=0.0):
    """Return per-row predictions from a tree built by evaluating every possible split."""

    def soft_threshold_sum(rows):
        total = np.sum(weight[rows] * y[rows])
        return np.sign(total) * max(abs(total) - l1, 0)

    def score_node(rows):
        return soft_threshold_sum(rows) ** 2 / (weight[rows].sum() + l2)

    def split_node(rows, depth):
        candidates = [
            (rows[column <= threshold], rows[column > threshold])
            for column in x[rows].T
            for threshold in np.unique(column)
        ]
        valid_splits = [
            pair for pair in candidates if min(map(len, pair)) >= min_leaf and depth
        ]
        best = max(
            valid_splits, key=lambda pair: sum(map(score_node, pair)), default=None
        )
        if best is not None and sum(map(score_node, best)) > score_node(rows) * (
            1 + 1e-6
        ):
            for child_rows in best:
                split_node(child_rows, depth - 1)
        else:
            predictions[rows] = soft_threshold_sum(rows) / (weight[rows].sum() + l2)

    predictions = np.empty(len(y))
    split_node(np.arange(len(y)), depth)
    return predictions


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    rows=st.integers(1, 60),
    depth=st.integers(0, 5),
    min_leaf=st.integers(1, 6),
    l1=st.sampled_from([0.0, 0.5]),
    l2=st.sampled_from([0.0, 2.0]),
    allowed=st.lists(st.booleans(), min_size=4, max_size=4),
)
def test_grown_tree_matches_exhaustive_search(
    seed, rows, depth, min_leaf, l1, l2, allowed
):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.integers(0, high, rows) for high in (200, 1, 2, 7)]) / 10
    y = rng.normal(0, 3, rows) + x[:, 0]
    weight = rng.integers(1, 4, rows)
    inputs = RankedInputs(x)
    row_ids = np.arange(rows)
    root_ids = np.zeros(rows, int)
    constraints = TreeConstraints(
        *[np.array([limit]) for limit in (depth, min_leaf, l1, l2)]
    )
    nodes, leaf_ids = grow(
        inputs,
        root_ids,
        row_ids,
        y,
        weight,
        constraints,
        lambda trees: np.tile(allowed, (len(trees), 1)),
    )
    predictions = TreeEnsemble.from_levels(1, nodes.feature, nodes.value).outputs(x)[
        :, 0
    ]
    np.testing.assert_array_equal(predictions, nodes.value[leaf_ids])
    np.testing.assert_allclose(
        predictions,
        brute_force_tree(x[:, allowed], y, weight, depth, min_leaf, l1, l2),
        atol=1e-5,
    )


def test_split_search_avoids_sorted_copies_for_low_cardinality_features():
    rng, rows = np.random.default_rng(5), 20_000
    x = np.column_stack(
        [rng.integers(0, high, rows) for high in 2 * (7, 2, 12)]
    ).astype(float)
    samples = np.zeros(rows, int), np.arange(rows), x.sum(axis=1), np.ones(rows, int)
    constraints = TreeConstraints(*[np.array([limit]) for limit in (4, 1, 0.0, 0.0)])
    peak_bytes = measure_peak_bytes(
        grow,
        RankedInputs(x),
        *samples,
        constraints,
        lambda trees: np.ones((len(trees), 6), bool),
    )
    assert peak_bytes < 4 * x.nbytes


def test_boosting_matches_sequential_brute_force_trees():
    x, y = make_noisy_linear_data(rows=100)
    x = np.round(x * 12)
    model = ZoneBoostedTrees(
        n_estimators=8, max_depth=2, subsample=1.0, colsample_bytree=1.0
    )
    expected = np.full(85, y[:85].mean())
    for _ in range(8):
        expected += 0.05 * brute_force_tree(
            x[:85], y[:85] - expected, np.ones(85), 2, l1=0.1, l2=1.0
        )
    np.testing.assert_allclose(
        model.apply(learn(model, x, y).arrays, x[:85]), expected, atol=1e-4
    )


@pytest.mark.parametrize(
    "model", [ZoneBoostedTrees(), ZoneForest()], ids=lambda model: model.name
)
def test_trees_have_low_holdout_error_and_rank_informative_feature_first(model):
    fitted = learn(model, *make_noisy_linear_data())
    x, y = make_noisy_linear_data(seed=1)
    assert np.sqrt(np.mean((model.apply(fitted.arrays, x) - y) ** 2)) < 0.15 * y.std()
    assert fitted.importances.argmax() == 0
    assert fitted.importances.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "model", [ZoneBoostedTrees(), ZoneForest()], ids=lambda model: model.name
)
def test_constant_demand_produces_no_splits(model):
    x, _ = make_noisy_linear_data()
    fitted = learn(model, x, np.full(len(x), 12.3))
    assert (fitted.arrays["feature"] == LEAF).all() and not fitted.importances.any()
    np.testing.assert_allclose(model.apply(fitted.arrays, x), 12.3)


def test_forest_contains_trees_from_every_batch(monkeypatch):
    (x, y), tree_batches = make_noisy_linear_data(), []

    def spy_grow(*args):
        nodes, leaf_ids = grow(*args)
        tree_batches.append(
            TreeEnsemble.from_levels(sum(nodes.depth == 0), nodes.feature, nodes.value)
        )
        return nodes, leaf_ids

    monkeypatch.setattr(zone_trees, "grow", spy_grow)
    monkeypatch.setattr(zone_trees, "_DRAWS_PER_GROVE", 4 * len(x))
    outputs = get_zone_trees(learn(ZoneForest(n_estimators=10), x, y).arrays).outputs(x)
    assert len(tree_batches) == 3 and np.unique(outputs, axis=1).shape[1] == 10
    expected = np.hstack([batch.outputs(x) for batch in tree_batches]) + y.mean()
    np.testing.assert_allclose(outputs, expected, atol=1e-4)


def test_boosting_stops_early_and_keeps_best_iteration():
    model, (x, y) = ZoneBoostedTrees(), make_noisy_linear_data()
    fitted = learn(model, x, y)
    assert fitted.arrays["count"] == fitted.curve.argmin() + 1 == len(fitted.curve) - 50
    residuals = model.apply(fitted.arrays, x[170:]) - y[170:]
    assert np.sqrt(np.mean(residuals**2)) == pytest.approx(fitted.curve.min())
    assert len(learn(replace(model, n_estimators=7), x, y).curve) == 7


@pytest.mark.parametrize(
    "variants",
    [
        [
            ZoneBoostedTrees(),
            ZoneBoostedTrees(max_depth=6, reg_alpha=0.0),
            ZoneBoostedTrees(subsample=0.6, n_estimators=9),
        ],
        [
            ZoneForest(),
            ZoneForest(n_estimators=40, max_depth=3),
            ZoneForest(max_depth=None, max_features="sqrt"),
        ],
    ],
    ids=["gbm", "rf"],
)
def test_batched_fits_match_individual_fits(variants):
    datasets = [make_noisy_linear_data(1, 130), make_noisy_linear_data(2, 9)]
    tasks = [FitTask(variant, *dataset) for dataset in datasets for variant in variants]
    x_test = make_noisy_linear_data(3)[0]
    for (model, x, y), batched_fit in zip(tasks, variants[0].learn(tasks), strict=True):
        individual_fit = learn(model, x, y)
        np.testing.assert_array_equal(
            model.apply(batched_fit.arrays, x_test),
            model.apply(individual_fit.arrays, x_test),
        )


def test_long_boosting_fit_does_not_block_next_batch(monkeypatch):
    long_model, short_model = (
        ZoneBoostedTrees(n_estimators=n_trees, patience=n_trees)
        for n_trees in (100, 20)
    )
    tasks = [
        FitTask(model, *make_noisy_linear_data(n, 60))
        for n in range(4)
        for model in (long_model, short_model)
    ]
    individual_fits = [learn(*task) for task in tasks]
    grow_calls = []

    def spy_grow(*args):
        grow_calls.append(1)
        return grow(*args)

    monkeypatch.setattr(zone_trees, "grow", spy_grow)
    monkeypatch.setattr(series, "_ROWS_PER_BATCH", 2 * 60)
    monkeypatch.setattr(zone_trees, "_ROWS_PER_STEP", 4 * 60, raising=False)
    for batched_fit, expected in zip(
        long_model.learn_in_batches(tasks), individual_fits, strict=True
    ):
        np.testing.assert_equal(tuple(batched_fit), tuple(expected))
    assert len(grow_calls) == 2 * 20 + 100


def test_forest_respects_max_depth_and_min_samples_leaf():
    x, y = make_noisy_linear_data()
    arrays = learn(
        ZoneForest(n_estimators=20, max_depth=3, min_samples_leaf=11), x, y
    ).arrays
    outputs = TreeEnsemble.from_levels(
        arrays["count"], arrays["feature"], arrays["value"]
    ).outputs(x)
    assert len({tuple(tree) for tree in outputs.T}) == 20
    for tree in outputs.T:
        leaf_sizes = np.unique(tree, return_counts=True)[1]
        assert len(leaf_sizes) <= 2**3 and leaf_sizes.min() >= 11


def test_trees_split_high_cardinality_features_accurately():
    x = np.arange(70_000.0)[:, None]
    model = ZoneForest(n_estimators=3, max_depth=1)
    arrays = learn(model, x, 1.0 * (x[:, 0] >= 69_980)).arrays
    np.testing.assert_allclose(
        model.apply(arrays, x[[69_970, 69_990]]), [0, 1], atol=1e-4
    )


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        matrix.astype(float)
        for matrix in SequenceModel(units=3).initial_weights(2, rng)
    ]
    network = LstmNetwork(weights, rng.normal(size=(5, 4, 2)))
    targets = rng.normal(size=5)
    masks = [rng.integers(0, 2, (4, 3, 5)) * 2.0]
    _, gradients = network.loss_and_gradients(targets, masks)
    for matrix, gradient in zip(weights, gradients, strict=True):
        for index in np.ndindex(matrix.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                matrix[index] += delta
                losses.append(network.loss_and_gradients(targets, masks)[0])
            matrix[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_lstm_epoch_avoids_full_sequence_copies_and_is_repeatable():
    rng = np.random.default_rng(0)
    weights = SequenceModel(units=8).initial_weights(2, rng)
    network = LstmNetwork(weights, rng.normal(size=(300, 60, 2)))
    targets = rng.random(300, np.float32)
    masks = [rng.random((60, 8, 300), np.float32)]
    first_result = network.loss_and_gradients(targets, masks)
    assert (
        measure_peak_bytes(network.loss_and_gradients, targets, masks) < masks[0].nbytes
    )
    np.testing.assert_equal(network.loss_and_gradients(targets, masks), first_result)


def test_lstm_learns_lagged_dependency():
    x, y = make_noisy_linear_data(rows=400)
    y = np.roll(y, 2)
    model = SequenceModel(context_rows=4, units=16, learning_rate=0.02, epochs=80)
    fitted = learn(model, x[:300], y[:300])
    windows = np.stack([x[row - 4 : row] for row in range(300, 400)])
    assert (
        np.sqrt(np.mean((model.apply(fitted.arrays, windows) - y[300:]) ** 2))
        < 0.3 * y.std()
    )


def test_lstm_stops_early_when_loss_plateaus():
    model = SequenceModel(units=4, learning_rate=0.0, dropout=0.0)
    assert len(learn(model, *make_noisy_linear_data()).curve) == 1 + model.patience
