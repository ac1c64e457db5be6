"""Byte-level byte-pair encoding (Radford et al., 2019) using Spark's higher-order functions.

During merging, a word is represented as a byte array with one four-byte *symbol* per token: the
character whose code point is a base offset plus the token's rank. A pair is then a slice of that
array, symbols sort by rank, and a merge is a string replacement. No Python runs on the executors.
"""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby, pairwise
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    overlay,
    position,
    regexp_extract_all,
    replace,
    sequence,
    substring,
    transform,
    when,
)

from thermcast.llm.literals import computed_map, concat_pieces, literal_map, look_up
from thermcast.llm.texts import text_or_empty
from thermcast.llm.workspace import unique_column_name, checkpoint_result
from thermcast.session import get_task_count

# The GPT-2 family's pre-tokenization pattern, with the most likely alternative tried first.
SPLIT_PATTERN = (
    r""" ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits on the cache of encoded words sent to every task: number of words and bytes per word.
COMMON_WORDS = 200_000
_MAX_COMMON_WORD_BYTES = 48

_SYMBOL_BASE = 0x10000
_SYMBOL_BYTES = 4
_SYMBOLS = 0x100000

# Appended to a word's symbols when no merges remain, so an odd length marks the word as finished.
_FINISHED_MARKER = b"\0"


class _MergeRules(NamedTuple):
    """Merge rules derived from a vocabulary's ranks.

    ``pairs`` maps two adjacent tokens to their merged token. ``whole_words`` holds the tokens that
    no merge produces. ``ordered`` is true if no merge enables another with a lower rank.
    """

    pairs: dict[tuple[int, int], int]
    whole_words: dict[str, list[int]]
    ordered: bool


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        ids = set(self.ranks.values())
        if len(ids) < len(self.ranks) or min(ids) < 0 or max(ids) >= _SYMBOLS:
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {_SYMBOLS - 1}"
            )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has a Base64-encoded token and its rank on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def words(self, text: Column) -> Column:
        """Pre-tokenize ``text`` into matches of the split pattern, which are encoded separately."""
        pattern = self.pattern
        for category in "LN":
            pattern = pattern.replace(rf"\p{{{category}}}", _unicode_class(category))
        return regexp_extract_all(text, lit(f"(?U){pattern}"), 0)

    def merges(self) -> _MergeRules:
        """Derive the merge rules by running BPE on each token.

        In any context, a token is merged from the same two parts as it is in isolation.
        """
        pairs, whole_words, ordered = {}, {}, True
        for token, rank in self.ranks.items():
            parts, max_rank = self._parts_of(token)
            if len(parts) == 2:
                pairs[self.ranks[parts[0]], self.ranks[parts[1]]] = rank
                ordered &= max_rank < rank
            elif (
                len(parts) > 2
                and (word := token.decode(errors="ignore")).encode() == token
            ):
                whole_words[word] = [rank]
        return _MergeRules(pairs, whole_words, ordered)

    def _parts_of(self, token: bytes) -> tuple[list[bytes], int]:
        """Return a token's parts before its final merge, and the highest rank merged so far."""
        parts = [bytes([byte]) for byte in token]
        max_rank = -1
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, _SYMBOLS)
                for left, right in pairwise(parts)
            ]
            if (rank := min(ranks)) == _SYMBOLS:
                break
            idx = ranks.index(rank)
            max_rank = max(max_rank, rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts, max_rank


def encode(
    docs: DataFrame, vocabulary: Vocabulary, common_words: int = COMMON_WORDS
) -> DataFrame:
    """Add ``token_ids`` to ``docs`` (text), matching tiktoken's output without special tokens.

    The ``common_words`` most frequent words in the corpus are encoded once and cached in a lookup
    table. Cache misses are encoded inline by the same expression, so the limit affects only
    performance. Neither texts nor word occurrences are shuffled.

    Null or empty texts get no ids, duplicate rows get the same ids, and empty input gives empty
    output. Among pairs of equal rank, the leftmost merges first. Texts and words are never
    truncated; a word takes one pass for each distinct rank merged in it.
    """
    merges = vocabulary.merges()
    apply_bpe = _MergeExpression(
        docs.sparkSession, vocabulary, merges, unique_column_name(docs, "rank_map")
    )
    frequent_words = checkpoint_result(
        _most_frequent_words(docs, vocabulary, common_words)
    ).withColumns(apply_bpe.needs)
    cached_words = checkpoint_result(
        frequent_words.select("word", apply_bpe(col("word")).alias("ids"), "count")
    )
    if merges.whole_words:
        whole_word_rows = [(word, ids, 0) for word, ids in merges.whole_words.items()]
        whole_words = docs.sparkSession.createDataFrame(
            whole_word_rows, cached_words.schema
        )
        cached_words = whole_words.union(
            cached_words.join(whole_words, "word", "left_anti")
        )
    n_buckets = 1 << (cached_words.count() // 4).bit_length()
    entries = cached_words.selectExpr("binary(word) as key", "ids as value", "count")

    # Each temporary column is referenced only once, so the optimizer inlines it.
    cache_col = unique_column_name(docs, "known_words")
    words_col = unique_column_name(docs, "words")
    words = vocabulary.words(text_or_empty()).cast("array<binary>")
    temp_cols = {
        cache_col: computed_map(entries, n_buckets),
        words_col: words,
        **apply_bpe.needs,
    }

    def encode_words(word_cache: Column) -> Column:
        return transform(
            words_col,
            lambda w: coalesce(look_up(word_cache, n_buckets, w), apply_bpe(w)),
        )

    token_ids = flatten(_let(col(cache_col), encode_words))
    return (
        docs.withColumns(temp_cols).withColumn("token_ids", token_ids).drop(*temp_cols)
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes, which may end in an incomplete character.

    A null array returns null. A null or unknown id decodes to the ASCII substitute character, 0x1A.
    """
    tokens = {rank: token for token, rank in vocabulary.ranks.items()}
    return concat_pieces(
        token_ids, [tokens.get(i) for i in range(max(tokens) + 1)], "\x1a"
    )


def as_uint32(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize token ids as little-endian uint32 values, the layout that trainers memory-map."""
    ids = range(max(vocabulary.ranks.values()) + 1)
    return concat_pieces(token_ids, [i.to_bytes(4, "little") for i in ids], "")


class _MergeExpression:
    """Builds the expression that encodes one word by applying BPE merges, lowest rank first.

    The input DataFrame must include the rank map column defined in ``needs``.
    """

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Vocabulary,
        merges: _MergeRules,
        rank_map_col: str,
    ):
        self._byte_symbols = _ranks_to_symbols(
            *(vocabulary.ranks[bytes([byte])] for byte in range(256))
        )
        self._ordered = merges.ordered
        # Encode each merge as its result followed by its pair, so the minimum is the next to apply.
        merge_by_pair = {
            _ranks_to_symbols(*pair): _ranks_to_symbols(rank, *pair)
            for pair, rank in merges.pairs.items()
        }
        self._rank_map = col(rank_map_col)
        self._buckets = 2 << len(merge_by_pair).bit_length()
        self.needs = {rank_map_col: literal_map(spark, merge_by_pair, self._buckets)}

    def __call__(self, word: Column) -> Column:
        latin1_word = F.decode(word.cast("binary"), "ISO-8859-1")
        # Appending an empty slice of the word prevents constant folding into a string literal.
        empty_slice = substring(word.cast("binary"), 1, 0)
        byte_symbols = concat(lit(self._byte_symbols.encode()), empty_slice).cast(
            "string"
        )
        latin1_chars = lit(bytes(range(256)).decode("latin-1"))
        symbols = call_function("translate", latin1_word, latin1_chars, byte_symbols)
        steps = array_repeat(lit(0), octet_length(word) - 1)

        def apply_merges(rank_map: Column) -> Column:
            return aggregate(
                steps, symbols.cast("binary"), partial(self._step, rank_map), _ids
            )

        return _let(self._rank_map, apply_merges)

    def _step(self, rank_map: Column, symbols: Column, _: Column) -> Column:
        candidates = _map_windows(symbols, 2, partial(look_up, rank_map, self._buckets))
        merged = _let(
            array_min(candidates).cast("string"), partial(self._merged, symbols)
        )
        next_symbols = coalesce(
            merged.cast("binary"), concat(symbols, lit(_FINISHED_MARKER))
        )
        return when(octet_length(symbols).bitwiseAND(1) == 0, next_symbols).otherwise(
            symbols
        )

    def _merged(self, symbols: Column, merge: Column) -> Column:
        text = symbols.cast("string")
        result = merge.substr(1, 1)
        pair = merge.substr(2, 2)
        if self._ordered:
            # This merge cannot enable a lower-ranked one, so replace all occurrences at once.
            return replace(text, pair, result)
        return overlay(text, result, position(pair, text), 2)


def _ranks_to_symbols(*ranks: int) -> str:
    return "".join(chr(_SYMBOL_BASE + rank) for rank in ranks)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` and resolving its type only once."""
    return aggregate(array(), value, lambda acc, _: acc, func)


def _map_windows(
    symbols: Column, size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``size`` symbols, or to all if there are fewer."""
    window_bytes = size * _SYMBOL_BYTES
    last_start = greatest(octet_length(symbols) - (window_bytes - 1), lit(1))
    starts = sequence(lit(1), last_start, lit(_SYMBOL_BYTES))
    return transform(
        starts, lambda start: func(substring(symbols, start, window_bytes))
    )


def _ids(symbols: Column) -> Column:
    return _map_windows(
        symbols, 1, lambda symbol: F.ascii(symbol.cast("string")) - _SYMBOL_BASE
    )


def _most_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> DataFrame:
    return (
        docs.select(explode(vocabulary.words(text_or_empty())).alias("word"))
        .groupBy("word")
        .count()
        .filter((col("count") > 1) & (octet_length("word") <= _MAX_COMMON_WORD_BYTES))
        .orderBy(desc("count"))
        .limit(max_words)
        .repartition(get_task_count(docs.sparkSession))
    )


@cache
def _unicode_class(category: str) -> str:
    """Build a Java regex class for a Unicode category, including characters newer than the JVM."""
    spans = []
    for run_category, run in groupby(
        range(0x40000), lambda code: unicodedata.category(chr(code))[0]
    ):
        if run_category == category:
            codes = list(run)
            spans.append(rf"\x{{{codes[0]:X}}}-\x{{{codes[-1]:X}}}")
    return rf"[\p{{{category}}}[\p{{Cn}}&&[{''.join(spans)}]]]"
