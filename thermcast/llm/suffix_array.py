"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The algorithm processes one group of suffixes at a time. This implementation vectorizes it across
texts: each step processes the next group of every text at once using array operations. No
comparison sort is used, so the running time is linear in the length of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from thermcast.llm.arrays import ranges, find_runs


class _LyndonStep(NamedTuple):
    """One finalized group per text. All suffixes in a group start with the same Lyndon word."""

    slots: np.ndarray
    members: np.ndarray
    precedence: np.ndarray  # the group's first slot plus the Lyndon word's repeat count
    after: np.ndarray  # the suffix that follows those repeats


def _radix_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, using NumPy's counting sort on 16-bit digits."""
    order = keys.astype(np.uint16).argsort(kind="stable")
    for shift in range(16, int(keys.max(initial=0)).bit_length(), 16):
        order = order[(keys[order] >> shift).astype(np.uint16).argsort(kind="stable")]
    return order


class _SuffixGroups:
    """Ordered groups of suffixes. Each group is a range of slots, identified by its first slot."""

    def __init__(self, initial_keys: np.ndarray):
        self.suffix = _radix_argsort(initial_keys)
        self.slot, self.group, self.end = np.empty(
            (3, len(initial_keys)), dtype=np.int64
        )
        self.slot[self.suffix] = np.arange(len(initial_keys))
        self._form(self.suffix, *find_runs(initial_keys[self.suffix]))

    def _form(self, members: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        self.group[members] = starts.repeat(sizes)
        self.end[starts] = starts + sizes

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current one, ordered by ``repeats``."""
        new_groups = self.group[suffixes] * (repeats.max(initial=0) + 1) + repeats
        order = _radix_argsort(new_groups)
        suffixes = suffixes[order]
        new_groups = new_groups[order]
        old_groups = self.group[suffixes]
        starts, counts = find_runs(old_groups)
        self.end[old_groups[starts]] -= counts
        split_points = self.end[old_groups]
        targets = split_points + ranges(0, counts)
        starts, sizes = find_runs(new_groups)
        self._form(suffixes, targets[starts], sizes)

        free_slots = self.slot[suffixes]
        target_suffixes = self.suffix[targets]
        free_slots = free_slots[free_slots < split_points]
        displaced = target_suffixes[self.group[target_suffixes] < split_points]
        self.suffix[free_slots], self.slot[displaced] = displaced, free_slots
        self.suffix[targets], self.slot[suffixes] = suffixes, targets


def _iter_lyndon_groups(data: np.ndarray, offsets: np.ndarray) -> Iterator[_LyndonStep]:
    """Yield each text's groups in descending order.

    Suffixes of unprocessed groups form a doubly linked list in text order, so the left neighbour
    of a finalized suffix is its previous smaller suffix (its parent). The parent's prefix is
    extended by the finalized Lyndon word, which makes it sort after the rest of its group.
    """
    sentinel = len(data)
    low, high = offsets[:-1], offsets[1:]
    groups = _SuffixGroups(256 * np.arange(len(low)).repeat(high - low) + data)
    left = np.arange(-1, sentinel)
    right = np.arange(1, sentinel + 2)
    left[low] = right[high - 1] = sentinel
    while (is_active := high > low).any():
        low, group_ends = low[is_active], high[is_active]
        high = groups.group[groups.suffix[group_ends - 1]]
        slots = ranges(high, group_ends - high)
        members = groups.suffix[slots]
        members = members[_radix_argsort(members)]

        is_run_start = np.ones(len(members), dtype=bool)
        is_run_start[1:] = left[members[1:]] != members[:-1]
        run_starts, repeats = find_runs(is_run_start.cumsum())
        parents = left[members[run_starts]]
        successors = right[members[run_starts + repeats - 1]]
        right[parents], left[successors] = successors, parents

        precedence = groups.group[members] - ranges(1 - repeats, repeats)
        yield _LyndonStep(slots, members, precedence, successors.repeat(repeats))
        groups.promote(parents[parents != sentinel], repeats[parents != sentinel])


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text ``data[offsets[i]:offsets[i + 1]]``.

    Each suffix array occupies the same range of the result, and its entries are positions in
    ``data``. Groups are emitted in ascending order: the suffix that follows a group's Lyndon word
    is in a lower group, so its rank is already known and can be used as the sort key.
    """
    size = len(data)
    rank = np.full(size + 1, -1)
    suffix_arrays = np.empty(size, dtype=np.int64)
    for step in reversed(list(_iter_lyndon_groups(data, offsets))):
        members = step.members[
            _radix_argsort(step.precedence * (size + 1) + rank[step.after] + 1)
        ]
        rank[members], suffix_arrays[step.slots] = step.slots, members
    return suffix_arrays
