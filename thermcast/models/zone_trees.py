"""Gradient-boosted trees and random forests, trained and tuned separately for each zone.

MLlib fits one model with one set of hyperparameters at a time, and runs several jobs per tree.
Tuning takes 150 fits per zone and model, so these small models are trained inside tasks instead.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np

from thermcast.models.boosting import BoostingParams
from thermcast.models.forest import ForestParams
from thermcast.models.growth import RankedInputs, TreeNodes, TreeConstraints, grow
from thermcast.models.series import (
    Arrays,
    FitResult,
    FitTask,
    SeriesModel,
    batch_fit_tasks,
)
from thermcast.models.trees import LEAF, gather, get_zone_trees, split_importances
from thermcast.models.tuning import ParamRange

# Boosting steps between checks for finished fits. Trees past a fit's last round are discarded.
_STEPS_PER_CHECK = 20

# Each step has a high fixed cost, so new fits start whenever the running ones total fewer rows.
_ROWS_PER_STEP = 28_000

# Approximate bootstrap samples (trees * rows) per batch of trees, sized to fit the CPU cache.
_DRAWS_PER_GROVE = 40_000


@dataclass(frozen=True)
class ZoneForest(ForestParams, SeriesModel):
    """One random forest per zone. ``min_samples_leaf`` counts distinct days."""

    def learn(self, fit_tasks):
        return (params._grow_forest(x, y) for params, x, y in fit_tasks)

    def apply(self, arrays: Arrays, x: np.ndarray) -> np.ndarray:
        return self.combine(0.0, get_zone_trees(arrays).outputs(x))

    def _grow_forest(self, x: np.ndarray, y: np.ndarray) -> FitResult:
        (n_rows, n_features), n_trees = x.shape, self.n_estimators
        feature_mask = np.arange(n_features) < self.inputs_tried(n_features)
        max_depth = n_rows if self.max_depth is None else self.max_depth
        limits = (max_depth, self.min_samples_leaf, 0.0, 0.0)
        inputs = RankedInputs(x)
        rng = np.random.default_rng(self.seed)

        def sample_features(nodes: np.ndarray) -> np.ndarray:
            return rng.permuted(np.tile(feature_mask, (len(nodes), 1)), axis=1)

        def grow_batch(size: int) -> TreeNodes:
            bootstrap = (
                rng.integers(n_rows, size=(size, n_rows))
                + n_rows * np.arange(size)[:, None]
            )
            counts = np.bincount(bootstrap.reshape(-1))
            in_bag = np.flatnonzero(counts > 0)
            tree, row = np.divmod(in_bag, n_rows)
            constraints = TreeConstraints(*[np.full(size, limit) for limit in limits])
            return grow(
                inputs,
                tree,
                row,
                y[row] - y.mean(),
                counts[in_bag],
                constraints,
                sample_features,
            )[0]

        batch_size = max(1, _DRAWS_PER_GROVE // n_rows)
        batches = [
            grow_batch(min(batch_size, n_trees - start))
            for start in range(0, n_trees, batch_size)
        ]
        nodes = TreeNodes(*map(np.concatenate, zip(*batches)))
        level_order = nodes.depth.argsort(kind="stable")
        arrays = {
            "count": n_trees,
            "leaf_offset": y.mean(),
            "feature": nodes.feature[level_order],
            "value": nodes.value[level_order],
        }
        return FitResult(
            arrays, split_importances(nodes.feature, nodes.gain, n_features)
        )


@dataclass(frozen=True)
class ZoneBoostedTrees(BoostingParams, SeriesModel):
    """Boosted trees per zone. ``reg_alpha`` and ``reg_lambda`` are the L1 and L2 leaf penalties."""

    reg_alpha: float = 0.1
    reg_lambda: float = 1.0

    # Hyperparameter search spaces.
    grid = {
        **BoostingParams.grid,
        "reg_alpha": (0.0, 0.01, 0.1, 1.0),
        "reg_lambda": (0.5, 1.0, 2.0, 5.0),
    }
    ranges = {
        **BoostingParams.ranges,
        "reg_alpha": ParamRange(0.001, 2.0, log=True),
        "reg_lambda": ParamRange(0.1, 5.0, log=True),
    }

    # Fits run in lockstep and share each step's overhead, so fewer, larger tasks are faster.
    tasks_per_core = 1
    paced_by = "learning_rate"

    def learn(self, fit_tasks: Iterable[FitTask]) -> Iterator[FitResult]:
        """Add one tree per step to every running fit, starting queued fits as others finish."""
        batches, started, running = batch_fit_tasks(fit_tasks), deque(), []
        while True:
            while sum(len(fit.x) for fit in running) < _ROWS_PER_STEP:
                if not (
                    new_fits := [_BoostingState(*task) for task in next(batches, [])]
                ):
                    break
                started += new_fits
                running += new_fits
            if not running:
                return
            _run_boosting_steps(running, self.seed)
            running = [fit for fit in running if fit.result is None]
            while started and started[0].result is not None:
                yield started.popleft().result

    def learn_in_batches(self, fit_tasks):
        return self.learn(fit_tasks)

    def apply(self, arrays: Arrays, x: np.ndarray) -> np.ndarray:
        return self.combine(arrays["intercept"], get_zone_trees(arrays).outputs(x))


class _BoostingState:
    """Training state of one fit: its residuals, trees and validation errors."""

    def __init__(self, params: ZoneBoostedTrees, x: np.ndarray, y: np.ndarray):
        self.settings, self.x = params, x
        self.rows = int(len(y) * params.fit_share)
        self.intercept = y[: self.rows].mean()
        self.residual = y - self.intercept
        self.nodes: list[TreeNodes] = []
        self.curve = np.empty(0)
        self.result: FitResult | None = None

    def record(self, errors: np.ndarray) -> None:
        """Append the new trees' validation errors, and finalize the fit at its last round."""
        curve = np.append(self.curve, errors)
        last_round = self.settings.last_round(curve)
        self.curve = curve[:last_round]
        if last_round is not None:
            self.result, self.nodes = self._best_trees(), []

    def _best_trees(self) -> FitResult:
        step, depth, feature, value, gain = map(np.concatenate, zip(*self.nodes))
        best_n_trees = self.curve.argmin() + 1
        node_idx = depth[step < best_n_trees].argsort(kind="stable")
        arrays = {
            "count": best_n_trees,
            "intercept": self.intercept,
            "feature": feature[node_idx],
            "value": value[node_idx],
        }
        importances = split_importances(
            feature[node_idx], gain[node_idx], self.x.shape[1]
        )
        return FitResult(arrays, importances, self.curve)


def _run_boosting_steps(fits: list[_BoostingState], seed: int) -> None:
    """Add ``_STEPS_PER_CHECK`` trees to each of ``fits``."""

    def get_param(name: str) -> np.ndarray:
        return np.array([getattr(fit.settings, name) for fit in fits])

    learning_rate = get_param("learning_rate")
    min_leaf_size = np.ones(len(fits), int)
    constraints = TreeConstraints(
        get_param("max_depth"),
        min_leaf_size,
        get_param("reg_alpha"),
        get_param("reg_lambda"),
    )
    sizes, train_sizes = np.array([(len(fit.x), fit.rows) for fit in fits]).T
    max_features = np.array([fit.settings.inputs_tried(fit.x.shape[1]) for fit in fits])

    # Concatenate the rows of all fits.
    inputs = RankedInputs(np.concatenate([fit.x for fit in fits]))
    residual = np.concatenate([fit.residual for fit in fits])
    fit_idx = np.arange(len(fits)).repeat(sizes)
    day_idx = np.arange(len(fit_idx)) - (sizes.cumsum() - sizes).repeat(sizes)
    is_train = day_idx < train_sizes.repeat(sizes)
    sample_prob = get_param("subsample").repeat(sizes) * is_train
    val_idx = np.flatnonzero(~is_train)

    # Random draws depend only on a fit's own step and the day index, never on the other fits.
    start_steps, start_idx = np.unique(
        [len(fit.curve) for fit in fits], return_inverse=True
    )
    max_size = sizes.max()
    draw_idx = (start_idx * max_size).repeat(sizes) + day_idx

    steps = np.arange(_STEPS_PER_CHECK, dtype=np.int32)
    step_nodes = []
    squared_errors = []
    for step in steps:
        rngs = [np.random.default_rng([seed, start + step]) for start in start_steps]
        permutations = np.array([rng.permutation(len(inputs.ranks)) for rng in rngs])
        draws = np.concatenate([rng.random(max_size) for rng in rngs])
        feature_mask = permutations[start_idx] < max_features[:, None]
        is_sampled = gather(draws, draw_idx) < sample_prob
        sample_idx = is_sampled.nonzero()[0]
        row_order = np.concatenate([sample_idx, (~is_sampled).nonzero()[0]])
        entries = (
            gather(fit_idx, row_order),
            row_order,
            gather(residual, sample_idx),
            None,
        )
        nodes, leaf_idx = grow(
            inputs, *entries, constraints, partial(feature_mask.take, axis=0)
        )
        nodes.value[:] *= np.where(nodes.feature == LEAF, learning_rate[nodes.tree], 1)
        residual[row_order] -= gather(nodes.value, leaf_idx)
        squared_errors.append(
            np.bincount(gather(fit_idx, val_idx), gather(residual, val_idx) ** 2)
        )
        step_nodes.append(nodes)

    nodes = TreeNodes(*map(np.concatenate, zip(*step_nodes)))
    by_fit = np.split(
        nodes.tree.argsort(kind="stable"), np.bincount(nodes.tree).cumsum()
    )
    nodes = nodes._replace(tree=steps.repeat([len(batch.tree) for batch in step_nodes]))
    curves = np.sqrt(np.array(squared_errors) / (sizes - train_sizes)).T
    for fit, node_idx, fit_residual, curve in zip(
        fits, by_fit, np.split(residual, sizes.cumsum()), curves
    ):
        step, *other_fields = (field[node_idx] for field in nodes)
        fit.nodes.append(TreeNodes(step + len(fit.curve), *other_fields))
        fit.residual = fit_residual
        fit.record(curve)
