"""Vectorized training of many small regression trees, for the models that are tuned per zone.

The splittable nodes of all trees are processed together, level by level, and every threshold
between two distinct values is evaluated. Targets are summed as integers, so a tree's result
does not depend on which other trees are in the batch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np

from thermcast.models.trees import LEAF, gather

# The target and weight are packed into one integer (weight in the low bits), so one pass sums both.
# This is enough bits to count every calendar day, and a tree's sums still fit a double exactly.
_WEIGHT_BITS = 22
_WEIGHT_MASK = (1 << _WEIGHT_BITS) - 1

# Batch features up to about this many values, for few passes that each fit in the CPU cache.
_VALUES_PER_PASS = 16_000

_ADJACENT_OFFSETS = np.array([[0], [1]])


class RankedInputs:
    """Training data in columnar layout, with each feature's distinct values and dense ranks."""

    def __init__(self, x: np.ndarray):
        self.exact = np.ascontiguousarray(x.T)
        # Use single precision so that floating-point noise in a daily mean cannot change a split.
        self.values = self.exact.astype(np.float32)
        distinct, ranks = zip(
            *[np.unique(column, return_inverse=True) for column in self.values]
        )
        self.ranks = np.array(ranks)
        self.widths = np.array([len(values) for values in distinct])
        self.distinct = np.zeros((len(ranks), self.widths.max()), np.float32)
        np.put_along_axis(self.distinct, self.ranks, self.values, axis=1)


class TreeConstraints(NamedTuple):
    """Size limits and leaf regularization, with one value per tree."""

    max_depth: np.ndarray
    min_leaf_rows: np.ndarray
    l1: np.ndarray
    l2: np.ndarray


class TreeNodes(NamedTuple):
    """Fitted nodes in level order. ``value`` is a split's threshold or a leaf's output."""

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    gain: np.ndarray


class _TreeLevel(NamedTuple):
    """The training entries at one tree level, with each entry's node (``home``) and packed sums."""

    entry: np.ndarray
    home: np.ndarray
    sums: np.ndarray
    is_weighted: bool

    def summed(
        self, group: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's entry count and packed sums. ``group`` has one row per feature."""
        tiled_sums = _tile(self.sums, len(group))
        group = group.reshape(-1)
        sums = np.bincount(group, tiled_sums, num_groups).astype(np.int64)
        return (
            np.bincount(group, None, num_groups)
            if self.is_weighted
            else sums & _WEIGHT_MASK
        ), sums


class _Steps(NamedTuple):
    """The distinct values of a batch of features, as one sorted run per feature and node.

    With the entries in the same order, ``last`` is the index of the last entry with each value and
    ``running`` the cumulative sums through it. ``around`` maps steps to their value and the next.
    """

    last: np.ndarray
    running: np.ndarray
    around: Callable[[np.ndarray], np.ndarray]


def _select_entries(values: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Select ``values`` at the ``entry`` indices, which must be sorted."""
    return values if len(entry) == values.shape[-1] else gather(values, entry, axis=-1)


def _tile(values: np.ndarray, repeats: int) -> np.ndarray:
    return values if repeats == 1 else np.concatenate([values] * repeats)


class _InputColumns:
    """A batch of features for the training entries, with one row per feature."""

    def __init__(
        self,
        inputs: RankedInputs,
        feature_ids: np.ndarray,
        row: np.ndarray,
        sums: np.ndarray,
    ):
        self.numbers = feature_ids
        self.sums = sums
        self.width = int(inputs.widths[feature_ids].max())
        self.distinct = inputs.distinct[feature_ids, : self.width]
        self.rank = gather(inputs.ranks[feature_ids], row, axis=1)
        self.bits = self.rank.size.bit_length()
        self.each = np.arange(len(feature_ids))[:, None]

    def steps(self, level: _TreeLevel, allowed: np.ndarray) -> _Steps:
        """Find split candidates by sorting, or by histogram for low-cardinality features."""
        num_features, num_nodes = allowed.shape
        run = (
            level.home + num_nodes * self.each if num_features > 1 else level.home[None]
        )
        use_histogram = (
            self.width * num_nodes <= len(level.entry)
            and not np.isnan(self.distinct).any()
        )
        search = self._by_counting if use_histogram else self._by_sorting
        return search(level, run, allowed)

    def _by_counting(
        self, level: _TreeLevel, run: np.ndarray, allowed: np.ndarray
    ) -> _Steps:
        bins = run * self.width
        bins += _select_entries(self.rank, level.entry)
        row_counts, sums = level.summed(bins, allowed.size * self.width)
        nonempty_bins = ((row_counts > 0) & allowed.repeat(self.width)).nonzero()[0]
        last = gather(row_counts, nonempty_bins).cumsum() - 1
        cum_sums = gather(sums, nonempty_bins).cumsum()
        values = self.distinct.repeat(allowed.shape[1], axis=0)
        return _Steps(
            last,
            cum_sums,
            lambda step: gather(values, nonempty_bins[step + _ADJACENT_OFFSETS]),
        )

    def _by_sorting(
        self, level: _TreeLevel, run: np.ndarray, allowed: np.ndarray
    ) -> _Steps:
        positions, values, sums = self._in_order
        keys = self._keys(run, allowed.size, _select_entries(positions, level.entry))
        if not allowed.all():
            keys = keys.compress(gather(allowed, run.reshape(-1)))
        run, order = self._sorted_pairs(keys)
        values, is_last = gather(values, order), np.ones(len(order), bool)
        np.logical_or(values[:-1] < values[1:], run[:-1] < run[1:], out=is_last[:-1])
        last = is_last.nonzero()[0]
        cum_sums = gather(gather(sums, order).cumsum(), last)
        return _Steps(
            last, cum_sums, lambda step: values[last[step] + _ADJACENT_OFFSETS]
        )

    @cached_property
    def _in_order(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each entry's sorted position per feature, and the values and sums in sorted order."""
        indices = np.arange(self.rank.size, dtype=np.uint32).reshape(self.rank.shape)
        keys = self._keys(
            self.rank + self.width * self.each, self.distinct.size, indices
        )
        (bins, order), positions = self._sorted_pairs(keys), np.empty_like(indices)
        positions.reshape(-1)[order] = indices.reshape(-1)
        sums = gather(_tile(self.sums, len(positions)), order)
        return positions, gather(self.distinct, bins), sums

    def _keys(
        self, group: np.ndarray, num_groups: int, index: np.ndarray
    ) -> np.ndarray:
        """Pack (group, index) pairs into integer sort keys. 32-bit keys sort twice as fast."""
        keys = group.astype(np.uint32 if num_groups << self.bits <= 2**32 else np.int64)
        keys <<= self.bits
        keys |= index
        return keys.reshape(-1)

    def _sorted_pairs(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys.sort()
        return keys >> self.bits, (keys & (1 << self.bits) - 1).astype(np.intp)


def _soft_threshold(target_sum: np.ndarray, l1: np.ndarray) -> np.ndarray:
    return (
        target_sum - np.minimum(np.maximum(target_sum, -l1), l1)
        if l1.any()
        else target_sum
    )


def _leaf_gain(
    sums: np.ndarray, l1: np.ndarray | None, l2: np.ndarray | None
) -> np.ndarray:
    """Return the squared-error reduction for leaves with the given packed sums and penalties."""
    gain = (sums >> _WEIGHT_BITS).astype(float)
    weight_sum = (sums & _WEIGHT_MASK).astype(float)
    if l1 is not None:
        np.maximum(np.abs(gain, out=gain), l1, out=gain)
        gain -= l1
    if l2 is not None:
        weight_sum += l2
    gain *= gain
    # Splitting at a node's last value leaves the right side empty (0 / 0), but is never selected.
    with np.errstate(invalid="ignore"):
        gain /= weight_sum
    return gain


def _find_best_thresholds(
    steps: _Steps,
    row_counts: np.ndarray,
    sums: np.ndarray,
    constraints: TreeConstraints,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the splittable runs with their best score and threshold (the lowest on ties)."""
    run_ends = row_counts.cumsum()
    min_rows = constraints.min_leaf_rows
    stops = steps.last.searchsorted(run_ends)
    starts = np.concatenate([[0], stops[:-1]])
    step_counts = stops - starts
    if min_rows.max() > 1:
        starts = steps.last.searchsorted(run_ends - row_counts + min_rows - 1)
        stops = steps.last.searchsorted(run_ends - min_rows)
    else:
        stops -= 1
    runs = (starts < stops).nonzero()[0]

    left_sums = sums.repeat(step_counts)
    right_sums = sums.cumsum().repeat(step_counts)
    right_sums -= steps.running
    left_sums -= right_sums
    l1, l2 = (
        penalty.repeat(step_counts) if penalty.any() else None
        for penalty in (constraints.l1, constraints.l2)
    )
    score = _leaf_gain(left_sums, l1, l2)
    score += _leaf_gain(right_sums, l1, l2)

    bounds = np.empty(2 * len(runs), np.intp)
    bounds[::2], bounds[1::2] = starts[runs], stops[runs]
    best_score = np.full(len(row_counts), np.inf)
    best_score[runs] = np.maximum.reduceat(score, bounds)[::2]
    top_steps = (~(score < best_score.repeat(step_counts))).nonzero()[0]
    best_step = top_steps[top_steps.searchsorted(bounds[::2])]
    lower, upper = steps.around(best_step)
    return runs, best_score[runs], lower / 2 + upper / 2


def _find_best_splits(
    batches: list[_InputColumns],
    level: _TreeLevel,
    allowed: np.ndarray,
    row_counts: np.ndarray,
    sums: np.ndarray,
    constraints: TreeConstraints,
) -> tuple[np.ndarray, ...]:
    """Return the nodes with enough gain to split, and the feature, threshold and gain of each."""
    best_score = np.full(allowed.shape, -np.inf)
    threshold = np.zeros(allowed.shape, np.float32)
    for batch in batches:
        batch_allowed = gather(allowed.T, batch.numbers, axis=0)
        feature_idx, node = batch_allowed.nonzero()
        if len(node):
            steps = batch.steps(level, batch_allowed)
            run_constraints = TreeConstraints(*[field[node] for field in constraints])
            runs, *best = _find_best_thresholds(
                steps, row_counts[node], sums[node], run_constraints
            )
            indices = node[runs], batch.numbers[feature_idx[runs]]
            best_score[indices], threshold[indices] = best
    feature = best_score.argmax(axis=1)
    parent_score = _leaf_gain(sums, constraints.l1, constraints.l2)
    gain = best_score[np.arange(len(best_score)), feature] - parent_score
    nodes = (gain > 1e-6 * parent_score).nonzero()[0]
    return nodes, feature[nodes], threshold[nodes, feature[nodes]], gain[nodes]


def grow(
    inputs: RankedInputs,
    tree: np.ndarray,
    row: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray | None,
    constraints: TreeConstraints,
    candidates: Callable[[np.ndarray], np.ndarray],
) -> tuple[TreeNodes, np.ndarray]:
    """Grow trees on samples, given as one entry per ``tree`` and ``row`` of ``inputs``.

    Only the first ``len(target)`` entries are used for training, with a default ``weight`` of 1.
    ``candidates`` maps the tree index of each node to a mask of the features it may split on.
    Returns the nodes and the leaf index of every entry, including those not used for training.
    """
    num_trees = len(constraints.max_depth)
    num_train = len(target)
    sample_weight = 1 if weight is None else weight
    scale = (
        np.bincount(tree[:num_train], np.abs(target) * sample_weight, num_trees) / 2**30
    )
    scale[scale == 0] = 1
    quantized = np.rint(target / gather(scale, tree[:num_train])).astype(np.int64)
    packed = (quantized << _WEIGHT_BITS | 1) * sample_weight
    packed_float = packed.astype(float)
    scaled_constraints = constraints._replace(l1=constraints.l1 / scale)
    by_cardinality = inputs.widths.argsort()
    num_batches = (
        min(
            math.ceil(num_train * len(by_cardinality) / _VALUES_PER_PASS),
            len(by_cardinality),
        )
        or 1
    )
    feature_groups = np.array_split(by_cardinality, num_batches)
    batches = [
        _InputColumns(inputs, feature_ids, row[:num_train], packed)
        for feature_ids in feature_groups
    ]

    levels, leaf = [], np.empty(len(tree), np.intp)
    node_tree, entry, entry_node = np.arange(num_trees), np.arange(len(tree)), tree
    while len(node_tree):
        train_entry = entry[: entry.searchsorted(num_train)]
        train_node = entry_node[: len(train_entry)]
        level = _TreeLevel(
            train_entry,
            train_node,
            _select_entries(packed_float, train_entry),
            weight is not None,
        )
        row_counts, sums = level.summed(train_node[None], len(node_tree))
        target_sum = sums >> _WEIGHT_BITS
        weight_sum = sums & _WEIGHT_MASK
        node_constraints = TreeConstraints(
            *[field[node_tree] for field in scaled_constraints]
        )
        output = (
            _soft_threshold(target_sum, node_constraints.l1)
            * scale[node_tree]
            / np.maximum(weight_sum + node_constraints.l2, 1e-9)
        )
        feature = np.full(len(node_tree), LEAF, np.min_scalar_type(-len(inputs.ranks)))
        value = output.astype(np.float32)
        gain = np.zeros(len(node_tree))

        can_split = (row_counts >= 2 * node_constraints.min_leaf_rows) & (
            node_constraints.max_depth > len(levels)
        )
        if can_split.any():
            allowed = candidates(node_tree) & can_split[:, None]
            split_nodes, *best_splits = _find_best_splits(
                batches, level, allowed, row_counts, sums, node_constraints
            )
            feature[split_nodes], value[split_nodes], gain[split_nodes] = best_splits

        is_split = feature != LEAF
        if not is_split.all():
            is_active = gather(is_split, entry_node)
            finished = (~is_active).nonzero()[0]
            active = is_active.nonzero()[0]
            node_offset = sum(len(nodes.tree) for nodes in levels)
            leaf[gather(entry, finished)] = gather(entry_node, finished) + node_offset
            entry = gather(entry, active)
            entry_node = gather(entry_node, active)
        depth = np.full(len(node_tree), len(levels), np.min_scalar_type(len(levels)))
        levels.append(
            TreeNodes(node_tree, depth, feature, value, gain * scale[node_tree] ** 2)
        )

        flat_idx = gather(
            feature * np.intp(inputs.exact.shape[1]), entry_node
        ) + _select_entries(row, entry)
        goes_right = gather(inputs.exact, flat_idx) > gather(
            value.astype(float), entry_node
        )
        node_tree, entry_node = (
            node_tree[is_split].repeat(2),
            gather(2 * is_split.cumsum() - 2, entry_node) + goes_right,
        )
    return TreeNodes(*map(np.concatenate, zip(*levels))), leaf
