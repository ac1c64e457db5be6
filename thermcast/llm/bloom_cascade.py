"""A Bloom filter cascade (Larisch et al., 2017), built and queried with DataFrame functions.

The first level holds the member keys. Each subsequent level holds the false positives of the
previous one, until none remain. Lookups are exact only for the member keys and for keys in the
universe that the cascade was built against.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from thermcast.llm.workspace import Workspace

_BITS_PER_WORD = 64
_LATER_LEVEL_ERROR_RATE = 1 / 8


@dataclass(frozen=True)
class _BloomFilter:
    seed: int
    probes: int
    words: tuple[int, ...]

    def admits(self, key: Column) -> Column:
        bits = from_json(lit(str(list(self.words))), "array<long>")

        def is_set(position: Column) -> Column:
            word = bits[shiftright(position, 6).cast("int")]
            return getbit(word, (position % _BITS_PER_WORD).cast("int")) == 1

        return forall(
            _bit_positions(key, self.seed, self.probes, len(self.words)), is_set
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter using a few bits per member, logarithmic in the size of the universe."""

    levels: tuple[_BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade for ``members`` against ``universe``.

        Both need a string ``key`` column, which may contain duplicates. The universe is scanned
        once and never shuffled: only keys that pass the first level are processed further. The
        levels are embedded in the query plan, so build one cascade per hash shard for large sets.
        """
        levels: list[_BloomFilter] = []
        with Workspace(members.sparkSession) as workspace:
            included, excluded = (
                workspace.table(members.select("key").dropna().distinct()),
                universe,
            )
            n_included, n_excluded = included.count(), universe.count()
            while n_included:
                error_rate = min(
                    _LATER_LEVEL_ERROR_RATE, n_included / max(n_excluded, 1)
                )
                levels.append(
                    _build_filter(included, n_included, error_rate, seed=len(levels))
                )
                positives = excluded.select("key").filter(levels[-1].admits(col("key")))
                included, excluded = (
                    workspace.table(positives.dropna().distinct().subtract(included)),
                    included,
                )
                n_included, n_excluded = included.count(), n_included
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership, as decided by the first level that rejects ``key``. False for null."""
        level_results = (
            when(~level.admits(key), depth % 2 == 1)
            for depth, level in enumerate(self.levels)
        )
        return key.isNotNull() & coalesce(
            *level_results, lit(len(self.levels) % 2 == 1)
        )


def _bit_positions(key: Column, seed: int, n_probes: int, n_words: int) -> Column:
    hashes = (xxhash64(lit(seed), lit(probe), key) for probe in range(n_probes))
    return array(*(pmod(value, lit(n_words * _BITS_PER_WORD)) for value in hashes))


def _build_filter(
    keys: DataFrame, n_keys: int, error_rate: float, seed: int
) -> _BloomFilter:
    bits_per_key = -math.log(error_rate) / math.log(2) ** 2
    n_probes = max(1, round(bits_per_key * math.log(2)))
    words = [0] * math.ceil(n_keys * bits_per_key / _BITS_PER_WORD)
    positions = keys.select(
        explode(_bit_positions(col("key"), seed, n_probes, len(words))).alias("at")
    )
    set_bits = positions.groupBy(shiftright("at", 6)).agg(
        expr(f"bit_or(shiftleft(1L, int(at % {_BITS_PER_WORD})))")
    )
    for index, word in set_bits.collect():
        words[index] = word
    return _BloomFilter(seed, n_probes, tuple(words))
