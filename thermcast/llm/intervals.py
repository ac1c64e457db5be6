"""Align two tokenisations, A and B, of the same bytes by merging overlapping intervals."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Sweep(NamedTuple):
    """Sweep line over the tokens of both sides, sorted by start offset with A before B on ties.

    Texts can be concatenated: both sides have a token boundary at the end of each text, so no
    group spans two texts.
    """

    is_b: np.ndarray
    opens_group: np.ndarray

    @classmethod
    def of(cls, a_lengths: np.ndarray, b_lengths: np.ndarray) -> Sweep:
        """Build a sweep from token lengths, which must all be positive.

        A token starts a new group if it does not overlap any earlier token.
        """
        ends = np.concatenate(
            [a_lengths.cumsum(dtype=np.int32), b_lengths.cumsum(dtype=np.int32)]
        )
        starts = ends - np.concatenate([a_lengths, b_lengths])
        is_b = np.repeat([False, True], [len(a_lengths), len(b_lengths)])
        order = np.lexsort((is_b, starts))
        opens_group = np.ones(len(order), bool)
        opens_group[1:] = starts.take(order[1:]) >= np.maximum.accumulate(
            ends.take(order[:-1])
        )
        return cls(is_b.take(order), opens_group)

    def groups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the first A token and the first B token in each group."""
        a_indices, b_indices = self._latest(self.opens_group)
        return a_indices, b_indices + 1

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token indices of each overlapping pair, in order.

        Within a group, every token after the first starts inside the other side's most recent
        token. A group of n tokens therefore has n - 1 overlaps, and no other pairs are generated.
        """
        return self._latest(~self.opens_group)

    def _latest(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the most recently started A and B tokens at each selected position."""
        positions = np.flatnonzero(mask)
        b_counts = self.is_b.cumsum(dtype=np.int32).take(positions)
        return positions - b_counts, b_counts - 1
