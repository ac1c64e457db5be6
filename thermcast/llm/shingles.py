"""Executor-side shingle set operations: segment signatures and exact Jaccard comparison.

For two sets with Jaccard similarity of at least t, the symmetric difference is at most
(1 - t) / (1 + t) of their combined size. Both sets are hash-partitioned into segments, and the
segment count depends on the size band of the smaller set. Each set is therefore a member of its
own band, and also probes the band below if that band could contain a match. A "visit" is one such
(text, band) pair. A signature is the sum of a segment's hashes, so deleting a shingle takes a
single subtraction.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from thermcast.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_batches,
    to_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
)
from thermcast.llm.tokens import NON_WHITESPACE_CLASSES, tokenize

VISIT_SCHEMA = (
    "text_id long, size long, band long, member boolean, reach long, spare long,"
    " signatures array<long>"
)
ENTRY_SCHEMA = (
    "visit long, member boolean, segment long, deleted boolean, signature long"
)

_MAX_SET_SIZE = 2**31
_SHINGLES_PER_PRODUCT = 4096


class ShingleSets:
    """Builds sets of ``words``-word shingles and compares them at a Jaccard ``threshold``."""

    def __init__(self, words: int, threshold: float):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a threshold above 0 and up to 1"
            )
        self.words = words
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                math.ceil((upper_bounds[-1] + 1) * max(1.2, threshold**-2))
            )
        self._tops = np.array(upper_bounds)
        # The pigeonhole principle requires distance + 1 segments; the rest need not be probed.
        self._segments = self._distance_to_larger(self._tops) * 11 // 10 + 3

    def _distance_to_larger(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * (self._whole - self._part) // self._part

    def _distance_to_smaller(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        total_sizes = sizes + np.minimum(sizes, self._tops[bands])
        return total_sizes * (self._whole - self._part) // (self._whole + self._part)

    def _hashed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        tokens = tokenize(texts, NON_WHITESPACE_CLASSES, lower=True)
        word_hashes = np.concatenate((tokens.hashes(), np.zeros(self.words, np.uint64)))
        counts = np.maximum(tokens.per_text - self.words + 1, tokens.per_text > 0)
        starts = ranges(lengths_to_offsets(tokens.per_text)[:-1], counts)
        word_counts = tokens.per_text.repeat(counts)
        hashes = word_hashes[starts]
        for shift in range(1, self.words):
            hashes = hashes * GOLDEN_RATIO_64 + word_hashes[shift:][starts] * (
                word_counts > shift
            )
        hashes = mix64(hashes)

        offsets = lengths_to_offsets(counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first = np.ones(len(hashes), dtype=bool)
        is_first[1:] = hashes[1:] != hashes[:-1]
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], np.diff(lengths_to_offsets(is_first)[offsets])

    def _sign(
        self, hashes: np.ndarray, sizes: np.ndarray, bands: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all segment signatures, concatenated, and each shingle's index into them."""
        counts = self._segments[bands]
        segments = ((hashes >> 32) * counts.astype(np.uint64).repeat(sizes)) >> 32
        segment_idx = lengths_to_offsets(counts)[:-1].repeat(sizes) + segments.view(
            np.int64
        )
        signatures = mix64((bands.repeat(counts) << 40) + ranges(1, counts))
        np.add.at(signatures, segment_idx, hashes)
        return signatures, segment_idx

    def visits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a ``VISIT_SCHEMA`` row for each band that a text belongs to or probes.

        Texts without words are skipped. ``reach`` is the maximum distance to a match in that band,
        and ``signatures`` covers the non-empty segments. Each segment provides two probes, and
        ``spare`` is the total number of probes that can be skipped.
        """
        for batch in slice_batches(batches, "text"):
            hashes, all_sizes = self._hashed(batch["text"])
            own_bands = np.searchsorted(self._tops, all_sizes)
            min_bands = np.searchsorted(
                self._tops, -(-all_sizes * self._part // self._whole)
            )
            roles = (True, own_bands, all_sizes > 0), (
                False,
                min_bands,
                min_bands < own_bands,
            )
            for is_member, bands, mask in roles:
                sizes, bands = all_sizes[mask], bands[mask]
                signatures, segment_idx = self._sign(
                    hashes[mask.repeat(all_sizes)], sizes, bands
                )
                non_empty = np.bincount(segment_idx, minlength=len(signatures)) > 0
                counts = np.diff(
                    lengths_to_offsets(non_empty)[
                        lengths_to_offsets(self._segments[bands])
                    ]
                )
                probe_distance = self._distance_to_smaller(sizes, bands)
                yield pa.record_batch(
                    {
                        "text_id": batch["text_id"].filter(mask),
                        "size": sizes,
                        "band": bands,
                        "member": np.full(len(sizes), is_member),
                        "reach": (
                            self._distance_to_larger(sizes)
                            if is_member
                            else probe_distance
                        ),
                        "spare": 2 * self._segments[bands] - (probe_distance + 1),
                        "signatures": to_list_array(
                            signatures[non_empty].view(np.int64), counts
                        ),
                    }
                )

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``ENTRY_SCHEMA`` rows for each visit's segments and their 1-deletion variants."""
        for batch in slice_batches(batches, "text", 1 << 20):
            hashes, sizes = self._hashed(batch["text"])
            bands = batch["band"].to_numpy()
            signatures, segment_idx = self._sign(hashes, sizes, bands)
            counts = self._segments[bands]
            entry_segments = np.concatenate((np.arange(len(signatures)), segment_idx))
            rows = np.arange(len(bands)).repeat(counts)[entry_segments]
            variants = np.concatenate((signatures, signatures[segment_idx] - hashes))
            yield pa.record_batch(
                {
                    "visit": batch["visit"].take(rows),
                    "member": batch["member"].take(rows),
                    "segment": ranges(0, counts)[entry_segments],
                    "deleted": np.arange(len(entry_segments)) >= len(signatures),
                    "signature": variants.view(np.int64),
                }
            )

    def exact(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.words, len(words)))))
        )

    def _reaches(
        self, overlap: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        return self._whole * overlap >= self._part * (total_size - overlap)

    def linked(self, left: bytes, right: bytes) -> bool:
        left_set = self.exact(left)
        right_set = self.exact(right)
        return self._reaches(len(left_set & right_set), len(left_set) + len(right_set))

    def link_matrix(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Compute ``linked`` for all left/right pairs as a matrix product over common shingles."""
        vocab: dict[tuple[bytes, ...], int] = {}
        sets = [
            np.array(
                [vocab.setdefault(shingle, len(vocab)) for shingle in self.exact(text)]
            )
            for text in left + right
        ]
        num_left = len(left)
        sizes = np.array([len(shingle_ids) for shingle_ids in sets])
        rows = np.arange(len(sets)).repeat(sizes)
        shingles = np.concatenate(sets)
        common = np.intersect1d(shingles[rows < num_left], shingles[rows >= num_left])
        columns = np.full(len(vocab), -1)
        columns[common] = np.arange(len(common))
        columns = columns[shingles]

        overlap = np.zeros((num_left, len(right)), dtype=np.int64)
        for start in range(0, len(common), _SHINGLES_PER_PRODUCT):
            in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
            incidence = np.zeros((len(sets), _SHINGLES_PER_PRODUCT), dtype=np.float32)
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            overlap += (incidence[:num_left] @ incidence[num_left:].T).astype(np.int64)
        return self._reaches(overlap, sizes[:num_left, None] + sizes[num_left:])
