"""Varint encoding of integer lists: seven bits per byte, with the high bit set on a value's last.

Encoding is vectorized over whole columns, so the cost per value is independent of list length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from thermcast.llm.arrays import concat_bytes, lengths_to_offsets


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative ``values`` as one binary value per list, split by ``lengths``."""
    byte_counts = np.ones(len(values), dtype=np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    offsets = lengths_to_offsets(byte_counts)
    data = np.empty(offsets[-1], dtype=np.uint8)
    positions = offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8) & 127
        pending = np.flatnonzero(values > 127)
        positions = positions[pending] + 1
        values = values[pending] >> 7
    data[offsets[1:] - 1] |= 128
    buffers = map(
        pa.py_buffer, (offsets[lengths_to_offsets(lengths)].astype(np.int32), data)
    )
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])


def unpack(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all encoded lists into a single flat array."""
    if isinstance(encoded, pa.ChunkedArray):
        encoded = encoded.combine_chunks()
    data = np.frombuffer(concat_bytes(encoded)[0], np.uint8)
    positions = np.flatnonzero(data > 127)
    values = (data[positions] & 127).astype(np.int64)
    pending = np.arange(len(positions))
    while len(pending):
        unfinished = np.flatnonzero(data[positions - 1] <= 127)
        positions = positions[unfinished] - 1
        pending = pending[unfinished]
        values[pending] = (values[pending] << 7) | data[positions]
    return values
