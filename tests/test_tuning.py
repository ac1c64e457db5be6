"""Test hyperparameter search and median pruning against a sequential reference implementation."""

import json
import statistics
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pytest

from tests.helpers import assert_same_rows, run_sql
from thermcast.models.forest import RandomForest
from thermcast.models.series import FitTask
from thermcast.models.tuning import (
    ParamRange,
    adaptive_search,
    sample_grid,
    random_search,
)
from thermcast.models.zone_trees import ZoneBoostedTrees, ZoneForest
from thermcast.operators.splits import DEFAULT_FEATURES
from thermcast.queries import common, training


def reference_median_pruning(trials):
    """Return (state, folds run, last running mean) per trial, in order, given its five scores."""
    completed, results = [], []
    for scores in trials:
        state, running_means = "complete", []
        for fold in range(5):
            if scores[fold] is None:
                state = "failed"
                break
            running_means.append(sum(scores[: fold + 1]) / (fold + 1))
            prior_means = [means[fold] for means in completed]
            if (
                fold >= 2
                and len(prior_means) >= 5
                and min(running_means) > statistics.median(prior_means)
            ):
                state = "pruned"
                break
        if state == "complete":
            completed.append(running_means)
        results.append(
            (state, len(running_means), running_means[-1] if running_means else None)
        )
    return results


def compute_fold_errors(model, params_json, matrix):
    model = replace(model, **json.loads(params_json))
    fold_size = len(matrix) // 6
    errors = []
    for cutoff in range(len(matrix) - 5 * fold_size, len(matrix), fold_size):
        [fitted] = model.learn(
            [FitTask(model, matrix[:cutoff, :-1], matrix[:cutoff, -1])]
        )
        validation = matrix[cutoff : cutoff + fold_size]
        errors.append(
            np.sqrt(
                np.mean(
                    (model.apply(fitted.arrays, validation[:, :-1]) - validation[:, -1])
                    ** 2
                )
            )
        )
    return errors


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return common.load_history(spark, odd_dir)


def collect_studies(trials_df, history_df):
    """Yield each zone's ordered trials together with its training matrix."""
    trials = trials_df.orderBy("trial").collect()
    train_pdf = history_df.where("split = 'train'").orderBy("gas_date").toPandas()
    assert {trial.zone_id for trial in trials} == set(train_pdf.zone_id)
    for zone, zone_pdf in train_pdf.groupby("zone_id"):
        yield [t for t in trials if t.zone_id == zone], zone_pdf[
            list(DEFAULT_FEATURES.columns)
        ].to_numpy(float)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_pruning_recorded_studies_matches_sequential_reference(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    scores = run_sql(
        data_dir, "SELECT study_id, trial, fold, rmse_mcm FROM tuning_trials"
    )
    scores_by_study = defaultdict(lambda: defaultdict(lambda: [None] * 5))
    for study, trial, fold, score in map(dict.values, scores.to_pylist()):
        if 1 <= fold <= 5:
            scores_by_study[study][trial][fold - 1] = score
    expected = [
        (study, trial, *result)
        for study, trials in sorted(scores_by_study.items())
        for trial, result in zip(
            sorted(trials),
            reference_median_pruning([trials[t] for t in sorted(trials)]),
        )
    ]
    assert {row[2] for row in expected} == {"complete", "pruned", "failed"}
    assert sorted(training.prune_trials(spark, data_dir).collect()) == expected


@pytest.mark.parametrize(
    "model", [ZoneBoostedTrees(), ZoneForest()], ids=lambda model: model.name
)
def test_sample_grid_returns_distinct_grid_points(model):
    samples = sample_grid(model.grid, 30)
    assert len(set(map(json.dumps, samples))) == 30
    assert all(
        sample[name] in values
        for sample in samples
        for name, values in model.grid.items()
    )
    assert len(sample_grid({"a": (1, 2), "b": (3,)}, 30)) == 2


def test_random_search_cross_validates_each_trial_on_training_rows(history):
    model = ZoneForest()
    for trials, matrix in collect_studies(
        random_search(model, history, trials=4), history
    ):
        expected = [
            np.mean(compute_fold_errors(model, trial.params, matrix))
            for trial in trials
        ]
        actual = [trial.cv_rmse_mcm for trial in trials]
        assert actual == pytest.approx(expected)
        assert [trial.trial for trial in trials if trial.is_best] == [
            np.argmin(actual) + 1
        ]


def test_adaptive_search_pruning_matches_sequential_reference(history):
    model = ZoneBoostedTrees(n_estimators=12)
    trials_df = adaptive_search(model, history, trials=17, wave_size=6)
    assert {row.state for row in trials_df.collect()} == {"complete", "pruned"}
    for trials, matrix in collect_studies(trials_df, history):
        assert [trial.trial for trial in trials] == list(range(1, 18))
        scores = [compute_fold_errors(model, trial.params, matrix) for trial in trials]
        for trial, errors, (state, num_folds, _) in zip(
            trials, scores, reference_median_pruning(scores)
        ):
            assert (trial.state, trial.fold_rmses) == (
                state,
                pytest.approx(errors[:num_folds]),
            )
            params = json.loads(trial.params)
            assert all(
                bounds.low <= params[name] <= bounds.high
                for name, bounds in model.ranges.items()
            )
        best_trial = min(
            (t for t in trials if t.state == "complete"),
            key=lambda t: sum(t.fold_rmses),
        )
        assert [trial for trial in trials if trial.is_best] == [best_trial]
    assert_same_rows(
        adaptive_search(model, history.repartition(3), trials=17, wave_size=6),
        trials_df,
    )


def test_adaptive_search_converges_towards_better_params(history):
    @dataclass(frozen=True)
    class LearningRateOnlyModel(ZoneBoostedTrees):
        ranges = {"learning_rate": ParamRange(0.001, 0.3)}

    trials = (
        adaptive_search(
            LearningRateOnlyModel(n_estimators=5), history.where("zone_id = 1")
        )
        .orderBy("trial")
        .collect()
    )
    learning_rates = [json.loads(trial.params)["learning_rate"] for trial in trials]
    assert min(learning_rates[20:]) > np.median(learning_rates[:10])


@pytest.mark.parametrize("query", [training.random_search, training.adaptive_search])
def test_full_search_runs_thirty_trials_and_selects_one_best(spark, odd_dir, query):
    studies = query(spark, odd_dir).toPandas().groupby(["zone_id", "model"])
    assert len(studies) == 4 * 2
    for _, study in studies:
        assert sorted(study.trial) == list(range(1, 31)) and study.is_best.sum() == 1


def test_random_search_supports_models_shared_across_zones(history):
    @dataclass(frozen=True)
    class MaxDepthOnlyModel(RandomForest):
        grid = {"max_depth": (0, 3)}

    best_df = random_search(MaxDepthOnlyModel(n_estimators=5), history).where(
        "is_best and zone_id = 1"
    )
    assert json.loads(best_df.first().params) == {"max_depth": 3}
