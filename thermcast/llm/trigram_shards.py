"""Task-side trigram operations: map words to IDs, assign shards, and count and score n-grams.

A shard holds all the bigram and trigram counts for its contexts, so scoring a token takes a single
join. An n-gram is a row of three word IDs, with columns ordered so that sorting groups equal
contexts. N-grams are shuffled as packed binary values, one per batch and shard.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from thermcast.llm.arrays import mix64, lengths_to_offsets, ranges, find_runs
from thermcast.llm.packs import pack, unpack
from thermcast.llm.tokens import WORD_AND_PUNCTUATION_CLASSES, tokenize

UNKNOWN, BOUNDARY, FIRST_WORD = range(3)

# Column indices of an n-gram array.
MIDDLE, FIRST, LAST = range(3)


class TailWords:
    """Lookup for a batch's ``tail`` column: words that are in the vocabulary but not broadcast."""

    def __init__(self, batch: pa.RecordBatch):
        self._words = (
            pc.list_flatten(batch["tail"]) if "tail" in batch.column_names else []
        )

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        return self._look_up("hash", hashes, "number", UNKNOWN)

    def predecessors(self, word_ids: np.ndarray) -> np.ndarray:
        return self._look_up("number", word_ids, "predecessors", 0)

    def _look_up(
        self, key_field: str, queries: np.ndarray, field: str, default: int
    ) -> np.ndarray:
        if not len(self._words):
            return np.full(len(queries), default)
        keys, rows = np.unique(
            self._words.field(key_field).to_numpy(), return_index=True
        )
        indices = pd.Index(keys).get_indexer(queries)
        return np.where(
            indices < 0, default, self._words.field(field).to_numpy()[rows[indices]]
        )


class Vocabulary:
    """Maps words to IDs and contexts to shards of about ``shard_tokens`` training tokens.

    Shards are range partitions of a key space in which each common word has a range as long as its
    count. A context maps into the range of its last word, salted by a hash of the preceding word,
    so a very common word spans several shards. Tail words have higher IDs, and each hashes to a
    single position in a final range of length ``tail_tokens``.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        tail_tokens: int,
        shard_tokens: int,
    ):
        self._numbers = pd.Index(hashes[FIRST_WORD:])
        self._lengths = np.maximum(np.append(counts, tail_tokens), 1)
        self._starts = lengths_to_offsets(self._lengths)
        self._shard_tokens = shard_tokens
        self.first_of_tail = len(hashes)

    def uncommon(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text row index of each token that is not a common word."""
        tokens = tokenize(texts, WORD_AND_PUNCTUATION_CLASSES)
        hashes = tokens.hashes().view(np.int64)
        is_uncommon = self._numbers.get_indexer(hashes) < 0
        return hashes[is_uncommon], tokens.texts()[is_uncommon]

    def trigrams(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the trigram ending at each token and end of text, its shard and its row index."""
        tokens = tokenize(batch["text"], WORD_AND_PUNCTUATION_CLASSES)
        hashes = tokens.hashes().view(np.int64)
        word_ids = self._numbers.get_indexer(hashes) + FIRST_WORD
        uncommon_indices = np.flatnonzero(word_ids < FIRST_WORD)
        word_ids[uncommon_indices] = TailWords(batch).numbers(hashes[uncommon_indices])
        counts = tokens.per_text + 1
        stream = np.full(2 + counts.sum(), BOUNDARY)
        stream[ranges(2 + lengths_to_offsets(counts)[:-1], tokens.per_text)] = word_ids
        middle, last = stream[1:-1], stream[2:]
        first = np.where(middle == BOUNDARY, BOUNDARY, stream[:-2])
        starts, lengths = self._stretches(middle)
        shards = (starts + mix64(first).view(np.int64) % lengths) // self._shard_tokens
        return (
            np.column_stack((middle, first, last)),
            shards,
            np.arange(len(counts)).repeat(counts),
        )

    def shards_of(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the number of shards for the contexts ending in each word."""
        starts, lengths = self._stretches(word_ids)
        first_shard = starts // self._shard_tokens
        return (
            first_shard,
            (starts + lengths - 1) // self._shard_tokens - first_shard + 1,
        )

    def _stretches(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word's range in the key space."""
        range_indices = np.minimum(word_ids, self.first_of_tail)
        starts = self._starts[range_indices]
        lengths = self._lengths[range_indices]
        tail_indices = np.flatnonzero(range_indices == self.first_of_tail)
        starts[tail_indices] += (
            mix64(word_ids[tail_indices]).view(np.int64) % lengths[tail_indices]
        )
        lengths[tail_indices] = 1
        return starts, lengths


def drop_first_word(trigrams: np.ndarray) -> np.ndarray:
    bigrams = trigrams.copy()
    bigrams[:, FIRST] = 0
    return bigrams


def encode_sort_keys(ngrams: np.ndarray) -> tuple[np.ndarray, int]:
    """Return integer sort keys for the n-grams and the number of low bits used by the last word.

    IDs too large to fit in one integer together are replaced by their ranks, so keys are only
    comparable within a single call.
    """
    keys = ngrams[:, MIDDLE]
    for words in (ngrams[:, FIRST], ngrams[:, LAST]):
        if _max_bit_length(keys) + (bits := _max_bit_length(words)) > 63:
            keys, words = (
                np.unique(values, return_inverse=True)[1] for values in (keys, words)
            )
            bits = _max_bit_length(words)
        keys = keys << bits
        keys |= words
    return keys, bits


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def distinct(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index and the count for each distinct n-gram, in ascending n-gram order."""
    keys, _ = encode_sort_keys(ngrams)
    order = keys.argsort()
    starts, counts = find_runs(keys[order])
    return order[starts], counts


def argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort entries by shard."""
    return np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )


def pack_ngrams(ngrams: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack n-grams as individual word IDs, which is compact because common words have small IDs."""
    return pack(ngrams.reshape(-1), 3 * lengths)


def unpack_ngrams(packed: pa.Array) -> np.ndarray:
    return unpack(packed).reshape(-1, 3)


class NgramCounts(NamedTuple):
    """Distinct n-grams in ascending order, with their counts."""

    ngrams: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, batches: Iterable[pa.RecordBatch]) -> NgramCounts:
        """Sum packed counts one batch at a time, so memory use scales with the result size."""
        total = cls(np.empty((0, 3), np.int64), np.empty(0, np.int64))
        for batch in filter(len, batches):
            ngrams = np.concatenate((total.ngrams, unpack_ngrams(batch["ngrams"])))
            counts = np.concatenate((total.counts, unpack(batch["counts"])))
            keys, _ = encode_sort_keys(ngrams)
            order = keys.argsort(kind="stable")
            starts, _ = find_runs(keys[order])
            total = cls(
                ngrams.take(order[starts], axis=0),
                np.add.reduceat(counts[order], starts),
            )
        return total

    def packed(self, shards: np.ndarray) -> pa.RecordBatch:
        """Pack the n-grams into one (shard, ngrams, counts) row per target shard in ``shards``."""
        order = argsort_by_shard(shards)
        starts, sizes = find_runs(shards[order])
        return pa.record_batch(
            {
                "shard": shards[order[starts]],
                "ngrams": pack_ngrams(self.ngrams.take(order, axis=0), sizes),
                "counts": pack(self.counts[order], sizes),
            }
        )


def counts_of_counts(counts: np.ndarray) -> list[int]:
    """Return the number of n-grams with a count of 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(histogram: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more from ``counts_of_counts``.

    Falls back to half the count if there is too little text for a usable modified Kneser-Ney
    estimate (Chen and Goodman, 1998).
    """
    if all(histogram):
        ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimate = [
            k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
        ]
        if min(estimate) > 0:
            return np.array([0, *estimate])
    return np.arange(4) / 2


class UnigramModel:
    """Unigram continuation probabilities, interpolated with the uniform distribution.

    A word's continuation count is its number of distinct predecessors. ``common_counts`` holds
    these counts for the common words. Over the whole vocabulary, ``histogram`` gives the number of
    words with a count of 0, 1, 2, 3, 4 and more, and ``total`` is the sum of the counts.
    """

    def __init__(self, common_counts: np.ndarray, histogram: list[int], total: int):
        self._discount = discounts(histogram[1:5])
        self._total = max(total, 1)
        total_discount = (
            self._discount[np.minimum(np.arange(len(histogram)), 3)] @ histogram
        )
        self._uniform = (total_discount / total if total else 1) / sum(histogram)
        self._common = self._chances(common_counts)

    def of(self, word_ids: np.ndarray, tail_predecessors: np.ndarray) -> np.ndarray:
        """Return each word's probability, given the tail words' counts in order of occurrence."""
        probs = self._common.take(word_ids, mode="clip")
        probs[word_ids >= len(self._common)] = self._chances(tail_predecessors)
        return probs

    def _chances(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts - self._discount[np.minimum(counts, 3)]
        ) / self._total + self._uniform


class NgramOrder:
    """One order of an interpolated model, for the contexts whose counts are all in ``table``."""

    def __init__(self, table: NgramCounts, discount: np.ndarray):
        self._ngrams = table.ngrams
        keys, bits = encode_sort_keys(table.ngrams)
        starts, sizes = find_runs(keys >> bits)
        ngram_discounts = discount[np.minimum(table.counts, 3)]
        totals = np.add.reduceat(table.counts, starts).repeat(sizes)
        self._own = (table.counts - ngram_discounts) / totals
        self._handed_down = (
            np.add.reduceat(ngram_discounts, starts).repeat(sizes) / totals
        )

    def interpolate(self, ngrams: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the lower order."""
        if not len(self._ngrams):
            return lower_probs
        keys, bits = encode_sort_keys(np.concatenate((self._ngrams, ngrams)))
        table_keys, query_keys = np.split(keys, [len(self._ngrams)])
        indices = np.minimum(
            np.searchsorted(table_keys, query_keys), len(table_keys) - 1
        )
        contexts = query_keys >> bits
        indices -= table_keys[indices] >> bits != contexts
        nearest_keys = table_keys[indices]
        backoff_weights = np.where(
            nearest_keys >> bits == contexts, self._handed_down[indices], 1
        )
        return (
            self._own[indices] * (nearest_keys == query_keys)
            + backoff_weights * lower_probs
        )
