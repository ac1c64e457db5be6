"""Scoring for tree ensembles, whether trained by this package or saved as explicit node lists."""

from __future__ import annotations

from abc import abstractmethod
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermcast.models.base import InvalidModelError
from thermcast.models.series import ArrayModel, Arrays, load_saved_arrays

LEAF = -1


def gather(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """``take`` for indices known to be valid. Skipping the bounds check is three times as fast."""
    return values.take(indices, axis, mode="wrap")


class TreeEnsemble(NamedTuple):
    """An ensemble stored as flat node arrays. ``value`` is a split threshold or a leaf output.

    A leaf is its own child, so rows that reach one early stay there for the rest of the traversal.
    """

    roots: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    children: np.ndarray

    @classmethod
    def from_levels(
        cls, num_trees: int, feature: np.ndarray, value: np.ndarray
    ) -> TreeEnsemble:
        """Build an ensemble from nodes in level order, which determines the child indices."""
        is_split = feature != LEAF
        left = np.where(
            is_split, num_trees + 2 * np.cumsum(is_split) - 2, np.arange(len(feature))
        )
        children = np.column_stack([left, left + is_split])
        return cls(np.arange(num_trees), feature.astype(np.intp), value, children)

    @classmethod
    def from_shared(cls, nodes: Arrays, zone_state: Arrays) -> TreeEnsemble:
        """Rescale the first ``count`` shared trees from z-scores to a zone's original units."""
        roots = nodes["roots"]
        feature = nodes["feature"]
        z_score = nodes["value"]
        centre = zone_state["centre"].take(feature)
        scale = zone_state["spread"].take(feature)
        is_leaf = feature == LEAF
        value = z_score * scale + centre * (~is_leaf | _holds_mean_mask(nodes))
        # A feature that was constant in the zone has a z-score of 0, regardless of its value.
        is_constant = ~is_leaf & (scale == 0)
        value[is_constant] = np.where(z_score[is_constant] < 0, -np.inf, np.inf)
        return cls(roots[: zone_state["count"]], feature, value, nodes["children"])

    @classmethod
    def from_lists(cls, trees: pa.ListArray, inputs: Sequence[str]) -> TreeEnsemble:
        """Build an ensemble from per-tree node lists. Missing or invalid nodes yield NaN if reached."""
        sizes = pc.list_value_length(trees).fill_null(0).to_numpy()
        nodes = trees.flatten()
        feature_names, *numeric_fields = nodes.flatten()
        threshold, left, right, leaf_value = (
            field.cast(pa.float64()).to_numpy(zero_copy_only=False)
            for field in numeric_fields
        )
        sentinel = len(nodes)
        starts = np.cumsum(sizes) - sizes
        start = starts.repeat(sizes)
        size = sizes.repeat(sizes)
        node_idx = np.arange(sentinel)

        feature = (
            pc.index_in(feature_names, pa.array(inputs)).fill_null(LEAF).to_numpy()
        )
        is_split = (feature != LEAF) & ~np.isnan(threshold)
        is_leaf = feature_names.is_null().to_numpy(zero_copy_only=False)
        child_idx = np.stack([left, right]) + start
        children = np.where(
            (child_idx > node_idx) & (child_idx < start + size), child_idx, sentinel
        )
        return cls(
            np.where(sizes > 0, starts, sentinel),
            np.append(np.where(is_split, feature, LEAF), LEAF),
            np.append(
                np.select([is_split, is_leaf], [threshold, leaf_value], np.nan), np.nan
            ),
            np.vstack(
                [np.where(is_split, children, node_idx).T, [sentinel, sentinel]]
            ).astype(np.intp, "C"),
        )

    def outputs(self, x: np.ndarray) -> np.ndarray:
        """Return each tree's output for each row, with one column per tree."""
        (leaves,) = deque(self.descent(x), maxlen=1)
        return gather(self.value, leaves)

    def descent(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each row's current node in each tree, level by level from the roots."""
        x_flat = x.reshape(-1)
        row_offsets = np.arange(0, x.size, x.shape[1])[:, None]
        yield (node := np.tile(self.roots, (len(x), 1)))
        while (feature := gather(self.feature, node)).max(initial=LEAF) != LEAF:
            go_right = gather(x_flat, row_offsets + feature) > gather(self.value, node)
            yield (node := gather(self.children, node + node + go_right))


def _holds_mean_mask(nodes: Arrays) -> np.ndarray:
    return nodes["holds_mean"].repeat(
        np.diff(nodes["roots"], append=len(nodes["feature"]))
    )


def compute_error_reduction(
    model: TreeModel, nodes: Arrays, zone_state: Arrays, matrix: np.ndarray
) -> np.ndarray:
    """Compute the squared error reduction per feature from shared tree splits on one zone's data.

    A split changes a row's prediction from the node's output to its child's. A split that helps
    other zones may increase this zone's error, in which case its contribution is negative.
    Features that are constant in this zone get 0.
    """
    trees = TreeEnsemble.from_shared(nodes, zone_state)
    x = matrix[:, :-1]
    output = nodes["output"] * zone_state["spread"][-1] + zone_state["centre"][
        -1
    ] * _holds_mean_mask(nodes)
    levels = list(trees.descent(x))
    targets = model.targets(matrix[:, -1], gather(trees.value, levels[-1]))
    errors = ((targets - gather(output, node)) ** 2 for node in levels)
    gains = np.zeros(x.shape[1] + 1)
    for node, (parent_error, child_error) in zip(levels, pairwise(errors)):
        feature_bins = gather(trees.feature, node).reshape(-1) - LEAF
        gains += np.bincount(
            feature_bins, (parent_error - child_error).reshape(-1), len(gains)
        )
    return gains[1:] * (np.ptp(x, axis=0) > 0)


def split_importances(
    feature: np.ndarray, gain: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's fraction of the total split gain, or all zeros if there are no splits."""
    totals = np.bincount(feature - LEAF, gain, num_features + 1)[1:]
    return totals / (totals.sum() or 1.0)


def get_zone_trees(arrays: Arrays) -> TreeEnsemble:
    """Build the ensemble from the arrays of a model trained on a single zone."""
    feature = arrays["feature"]
    value = arrays["value"] + (feature == LEAF) * np.float64(
        arrays.get("leaf_offset", 0.0)
    )
    return TreeEnsemble.from_levels(int(arrays["count"]), feature, value)


class TreeModel(ArrayModel):
    """Base class for ensembles that predict by combining an intercept with per-tree outputs."""

    @abstractmethod
    def combine(self, intercept: float, outputs: np.ndarray) -> np.ndarray:
        """Combine the per-tree ``outputs`` into one prediction per row."""

    @abstractmethod
    def targets(self, actual: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return each tree's training target for each row, aligned with ``outputs``."""

    def restore(self, model_row, inputs, shared):
        intercept, trees = self.ensemble(model_row, inputs, shared)
        return lambda x: self.combine(intercept, trees.outputs(x))

    def ensemble(
        self,
        model_row: pa.StructScalar,
        inputs: Sequence[str],
        shared: Mapping[str, Arrays],
    ) -> tuple[float, TreeEnsemble]:
        """Load the intercept and trees from a shared ensemble, per-zone state or node lists."""
        if "ensemble" in model_row and (ensemble_id := model_row["ensemble"].as_py()):
            if ensemble_id not in shared:
                raise InvalidModelError(f"the shared trees {ensemble_id} are missing")
            return 0.0, TreeEnsemble.from_shared(
                shared[ensemble_id], load_saved_arrays(model_row, inputs)
            )
        if "state" in model_row and model_row["state"].is_valid:
            arrays = load_saved_arrays(model_row, inputs)
            return float(arrays.get("intercept", 0.0)), get_zone_trees(arrays)
        node_lists = model_row["trees"].values
        intercept = model_row["intercept"].as_py()
        if node_lists is None or not len(node_lists):
            raise InvalidModelError("the model has no trees")
        return np.nan if intercept is None else intercept, TreeEnsemble.from_lists(
            node_lists, inputs
        )
