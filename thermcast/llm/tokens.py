"""Vectorized tokenization and token hashing, without creating a Python object per token."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from thermcast.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
)

_SPACES = string.whitespace.encode()
_PUNCTUATION = string.punctuation.encode()

# Lookup tables from byte to character class. A token is a run of one class; class 0 is dropped.
NON_WHITESPACE_CLASSES = bytes(byte not in _SPACES for byte in range(256))
WORD_CLASSES = bytes(byte not in _SPACES + _PUNCTUATION for byte in range(256))
WORD_AND_PUNCTUATION_CLASSES = bytes(
    2 if byte in _PUNCTUATION else WORD_CLASSES[byte] for byte in range(256)
)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


class Tokens(NamedTuple):
    """A batch's tokens in order, stored as spans of ``data``, with the token count per text."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the row index of the text that each token belongs to."""
        return np.arange(len(self.per_text)).repeat(self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's bytes."""
        windows = sliding_uint64(self.data)
        sums = windows[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        long_tokens = np.flatnonzero(self.lengths > 8)
        if len(long_tokens):
            extra_chunks = (self.lengths[long_tokens] - 1) // 8
            token_idx = long_tokens.repeat(extra_chunks)
            byte_offsets = 8 * ranges(1, extra_chunks)
            chunks = windows[self.starts[token_idx] + byte_offsets]
            chunks &= _PREFIX_MASKS[
                np.minimum(self.lengths[token_idx] - byte_offsets, 8)
            ]
            chunks = mix64(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
            sums[long_tokens] += np.add.reduceat(
                chunks, lengths_to_offsets(extra_chunks)[:-1]
            )
        return mix64(sums + self.lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def tokenize(texts: pa.Array, class_table: bytes, lower: bool = False) -> Tokens:
    """Tokenize texts using one of the class tables above. ``lower`` lowercases A-Z."""
    data, offsets = concat_bytes(texts)
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    in_token = byte_classes != 0
    starts = np.flatnonzero(is_boundary[:-1] & in_token)
    ends = np.flatnonzero(is_boundary[1:] & in_token)
    token_counts = np.diff(np.searchsorted(starts, offsets))
    return Tokens(
        data.lower() if lower else data, starts, ends + 1 - starts, token_counts
    )
