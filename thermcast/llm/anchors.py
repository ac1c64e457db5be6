"""Minimizer-based text segmentation, in which identical windows always get the same anchor.

A window's anchor is its minimizer: the fixed-length substring with the smallest hash (Schleimer,
Wilkerson and Aiken, 2003). It depends only on the window's bytes. A segment is a run of
consecutive windows that share one occurrence of an anchor. Each of its windows contains the anchor
at a different offset, so a segment has no duplicate windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from thermcast.llm.arrays import GOLDEN_RATIO_64, mix64, sliding_uint64, find_runs

MIN_WINDOW = 8
_TILE_SIZE = 1 << 16
_LOW_32_MASK = np.uint64(2**32 - 1)


class Segments(NamedTuple):
    anchors: np.ndarray
    texts: np.ndarray
    starts: np.ndarray  # offset of the first window in the concatenated bytes
    windows: np.ndarray


def _sliding_reduce(
    values: np.ndarray, span: int, width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``span`` to ``width`` positions by repeated doubling."""
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (first >> 29)) * GOLDEN_RATIO_64 + second


def anchor_lengths(window: int) -> tuple[int, ...]:
    """Return anchor lengths from coarse (few segments) to fine (separates all distinct windows)."""
    return (
        max(MIN_WINDOW, 2 * window // 5),
        window - window // 16,
        window - window // 64,
        window,
    )


def iter_segments(
    data: bytes, offsets: np.ndarray, window: int, anchor: int
) -> Iterator[Segments]:
    """Yield segments that cover every window of each text exactly once.

    The data is processed in fixed-size tiles, regardless of text length.
    """
    for tile_start in range(0, len(data) - window + 1, _TILE_SIZE):
        tile = data[tile_start : tile_start + _TILE_SIZE + window - 1]
        hashes = _sliding_reduce(
            mix64(sliding_uint64(tile)[:-7].copy()), 8, anchor, _combine_hashes
        )
        indexed_hashes = (hashes & ~_LOW_32_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_reduce(indexed_hashes, 1, window - anchor + 1, np.minimum)
        starts, lengths = find_runs(minimizers)
        anchor_positions = (minimizers[starts] & _LOW_32_MASK).astype(np.int64)

        text_indices = (
            np.searchsorted(offsets, tile_start + anchor_positions, "right") - 1
        )
        ends = np.minimum(
            tile_start + starts + lengths, offsets[text_indices + 1] - window + 1
        )
        starts = np.maximum(tile_start + starts, offsets[text_indices])
        segments = Segments(
            hashes[anchor_positions].view(np.int64), text_indices, starts, ends - starts
        )
        yield Segments(*(column[ends > starts] for column in segments))
