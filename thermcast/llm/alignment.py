"""Token alignment between two tokenizers, per document and aggregated over a corpus.

Used to distil a model into one with a different vocabulary, or to transfer its embeddings or
token labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from thermcast.llm.arrays import (
    Batches,
    slice_batches,
    concat_bytes,
    lengths_to_offsets,
    find_runs,
)
from thermcast.llm.intervals import Sweep
from thermcast.llm.subwords import Encoder, TokenizerFile
from thermcast.llm.workspace import Workspace, write_table
from thermcast.session import new_scratch_path

# Target number of token id pairs per broadcast, at 17 bytes each.
BROADCAST_PAIRS = 4_000_000

_PACKED_BYTES_PER_BATCH = 1 << 17
_MAX_BUFFERED_PAIRS = 1 << 21

# Ids stay packed in binary columns until the last step, to avoid per-element overhead in Spark.
_TOKENS_SCHEMA = "a_ids binary, b_ids binary"
_LINK_STATS_SCHEMA = "n_best long, count_sum long"
_ALIGNMENT_SCHEMA = """a_ids array<int>, b_ids array<int>, n_groups long, groups string,
    link_a array<int>, link_b array<int>"""


class TokenAlignment(NamedTuple):
    """Per-document alignments and corpus-level token pair counts.

    ``documents`` has the input columns, plus:

    - ``a_ids``, ``b_ids``: the token ids from each tokenizer.
    - ``groups``: the ids split at shared token boundaries, formatted as ``a1,a2|b1;a3|b2,b3``.
      ``n_groups`` is the number of groups.
    - ``link_a``, ``link_b``: the zero-based positions of each token pair whose bytes overlap.
    - ``count_sum``: the sum of the pair's ``documents`` count over all links. ``n_best`` counts the
      links whose pair has ``is_best`` set.

    ``pairs`` has a_id, b_id, the number of ``documents`` in which they are linked, and ``is_best``,
    which is true for the pair with the highest count for its a_id, including ties.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame,
    a: TokenizerFile,
    b: TokenizerFile,
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> TokenAlignment:
    """Tokenize ``docs`` (text) with ``a`` and ``b``, adding a prefix space, and align the tokens.

    A text that is null, empty or not reproduced exactly by both tokenizers gets no tokens, empty
    groups and zero counts. Texts are never truncated. Duplicate rows count as separate documents,
    and empty input returns two empty DataFrames.

    Texts are encoded once and never shuffled. Pair counts are pre-aggregated within each task, so
    a pair that occurs in every text shuffles one row per task. The counts are then broadcast in
    passes of about ``broadcast_pairs`` pairs; the vocabulary sizes bound the number of passes. Both
    results are backed by tables in the shared checkpoint directory.
    """
    spark = docs.sparkSession
    output_dir = new_scratch_path(docs.sparkSession)
    token_lengths = _TokenLengths(
        *(np.array(list(map(len, f.open().pieces())), np.int32) for f in (a, b))
    )
    rows = write_table(
        _encode_documents(docs, [a, b], token_lengths), f"{output_dir}/tokens"
    )
    with Workspace(spark) as workspace:
        pair_counts = workspace.table(_count_token_pairs(rows, token_lengths))
        max_counts = pair_counts.groupBy("a_id").agg(
            F.max("documents").alias("highest")
        )
        flagged_pairs = pair_counts.join(max_counts, "a_id").withColumn(
            "is_best", expr("documents = highest")
        )
        pairs = write_table(flagged_pairs.drop("highest"), f"{output_dir}/pairs")
        n_passes = max(1, math.ceil(pairs.count() / broadcast_pairs))
        rows = rows.withColumns(
            {name: lit(0).cast("long") for name in ("n_best", "count_sum")}
        )
        for pass_idx in range(n_passes):
            if pass_idx:
                rows = write_table(
                    rows,
                    (
                        workspace.path()
                        if pass_idx < n_passes - 1
                        else f"{output_dir}/tallied"
                    ),
                )
            in_pass = pmod(xxhash64("a_id", "b_id"), lit(n_passes)) == pass_idx
            rows = _accumulate_link_stats(
                rows,
                pairs.where(in_pass),
                token_lengths,
                describe=pass_idx == n_passes - 1,
            )
    return TokenAlignment(rows, pairs)


class _TokenLengths(NamedTuple):
    """Token lengths in bytes for both vocabularies, indexed by token id."""

    a_lengths: np.ndarray
    b_lengths: np.ndarray

    def pair_keys(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return a_ids.astype(np.int64) * len(self.b_lengths) + b_ids

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self)))

    def packed(self, ids: pa.ListArray) -> pa.Array:
        buffers = ids.offsets.to_numpy() * self.id_type.itemsize, np.array(
            ids.values, self.id_type
        )
        return pa.Array.from_buffers(
            pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
        )

    def unpacked(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of all rows and the row offsets."""
        data, offsets = concat_bytes(ids)
        return (
            np.frombuffer(data, self.id_type).astype(np.intp),
            offsets // self.id_type.itemsize,
        )


class _AlignedBatch:
    """Flattened token ids and alignment links for a batch of documents."""

    def __init__(self, rows: pa.RecordBatch, token_lengths: _TokenLengths):
        self.rows = rows
        self.a_ids, self.a_starts = token_lengths.unpacked(rows["a_ids"])
        self.b_ids, self.b_starts = token_lengths.unpacked(rows["b_ids"])
        self.sweep = Sweep.of(
            token_lengths.a_lengths.take(self.a_ids),
            token_lengths.b_lengths.take(self.b_ids),
        )
        self.link_a, self.link_b = self.sweep.links()
        self.link_starts = self.link_a.searchsorted(self.a_starts)
        self.keys = token_lengths.pair_keys(
            self.a_ids.take(self.link_a), self.b_ids.take(self.link_b)
        )

    @classmethod
    def each(
        cls, batches: Batches, token_lengths: _TokenLengths
    ) -> Iterator[_AlignedBatch]:
        return (
            cls(rows, token_lengths)
            for rows in slice_batches(batches, "a_ids", _PACKED_BYTES_PER_BATCH)
        )

    def per_link(self, doc_values: np.ndarray) -> np.ndarray:
        return doc_values.repeat(np.diff(self.link_starts))

    def totals(self, link_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(link_values)[self.link_starts])

    def structure(self, id_strings: np.ndarray) -> dict[str, pa.Array]:
        a_group_starts, b_group_starts = self.sweep.groups()
        return {
            "a_ids": _to_list_array(self.a_ids, self.a_starts),
            "b_ids": _to_list_array(self.b_ids, self.b_starts),
            "n_groups": pa.array(np.diff(a_group_starts.searchsorted(self.a_starts))),
            "groups": self._spelled(a_group_starts, b_group_starts, id_strings),
            "link_a": _to_list_array(
                self.link_a - self.per_link(self.a_starts[:-1]), self.link_starts
            ),
            "link_b": _to_list_array(
                self.link_b - self.per_link(self.b_starts[:-1]), self.link_starts
            ),
        }

    def _spelled(
        self,
        a_group_starts: np.ndarray,
        b_group_starts: np.ndarray,
        id_strings: np.ndarray,
    ) -> pa.Array:
        """Format each document's groups as a string.

        Each id takes eight bytes: a leading delimiter, its digits, and padding that is stripped.
        """
        a_counts = np.diff(a_group_starts, append=len(self.a_ids))
        b_counts = np.diff(b_group_starts, append=len(self.b_ids))
        slots = np.empty(len(self.a_ids) + len(self.b_ids), id_strings.dtype)
        slots[np.arange(len(self.a_ids)) + b_group_starts.repeat(a_counts)] = (
            id_strings.take(self.a_ids)
        )
        n_preceding_a = (a_group_starts + a_counts).repeat(b_counts)
        slots[np.arange(len(self.b_ids)) + n_preceding_a] = id_strings.take(self.b_ids)
        delimiters = slots.view(np.uint8)[:: id_strings.itemsize]
        (
            delimiters[a_group_starts + b_group_starts],
            delimiters[a_group_starts + b_group_starts + a_counts],
        ) = b";|"
        by_document = np.split(slots, (self.a_starts + self.b_starts)[1:-1])
        return pa.array(
            [doc.tobytes()[1:].translate(None, b"\0") for doc in by_document],
            pa.string(),
        )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _extend_schema(
    rows: DataFrame, new_columns_ddl: str
) -> tuple[list[str], StructType]:
    """Return the passthrough column names and output schema. New columns replace same-named ones."""
    new_fields = StructType.fromDDL(new_columns_ddl).fields
    new_names = {field.name for field in new_fields}
    passthrough_fields = [
        field for field in rows.schema if field.name.lower() not in new_names
    ]
    return [field.name for field in passthrough_fields], StructType(
        passthrough_fields + new_fields
    )


def _append_columns(
    batch: pa.RecordBatch, passthrough: list[str], new_cols: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*map(batch.column, passthrough), *new_cols.values()],
        names=[*passthrough, *new_cols],
    )


def _encode_documents(
    docs: DataFrame, files: list[TokenizerFile], token_lengths: _TokenLengths
) -> DataFrame:
    broadcast_files = docs.sparkSession.sparkContext.broadcast(files)
    passthrough, schema = _extend_schema(docs, _TOKENS_SCHEMA)

    def encode_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or Encoder(broadcast_files.value)
            a_ids, b_ids = map(token_lengths.packed, encoder.encode(batch["text"]))
            yield _append_columns(batch, passthrough, {"a_ids": a_ids, "b_ids": b_ids})

    return docs.mapInArrow(encode_partition, schema)


def _count_token_pairs(tokens: DataFrame, token_lengths: _TokenLengths) -> DataFrame:
    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]],
    ) -> list[pa.RecordBatch]:
        table = pa.table(list(map(np.concatenate, zip(*buffer))), ["key", "documents"])
        totals = table.group_by("key", use_threads=False).aggregate(
            [("documents", "sum")]
        )
        return totals.rename_columns(table.column_names).to_batches()

    def count_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in _AlignedBatch.each(batches, token_lengths):
            n_docs = batch.rows.num_rows
            pair_doc_keys = np.sort(
                batch.keys * n_docs + batch.per_link(np.arange(n_docs))
            )
            keys = pair_doc_keys[find_runs(pair_doc_keys)[0]] // n_docs
            run_starts, counts = find_runs(keys)
            buffer.append((keys[run_starts], counts))
            if sum(len(counts) for _, counts in buffer) > _MAX_BUFFERED_PAIRS:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    b_vocab_size = len(token_lengths.b_lengths)
    return (
        tokens.select("a_ids", "b_ids")
        .mapInArrow(count_partition, "key long, documents long")
        .groupBy("key")
        .agg(F.sum("documents").alias("documents"))
        .selectExpr(
            f"int(key div {b_vocab_size}) as a_id",
            f"int(key % {b_vocab_size}) as b_id",
            "documents",
        )
    )


def _accumulate_link_stats(
    rows: DataFrame, pairs: DataFrame, token_lengths: _TokenLengths, describe: bool
) -> DataFrame:
    """Add the links matching ``pairs`` to the running ``n_best`` and ``count_sum`` totals.

    If ``describe`` is set, also output the unpacked ids and the group and link columns.
    """
    table = pairs.select("a_id", "b_id", "documents", "is_best").toArrow()
    a_ids, b_ids, doc_counts, is_best = (column.to_numpy() for column in table.columns)
    broadcast_stats = rows.sparkSession.sparkContext.broadcast(
        (
            token_lengths.pair_keys(a_ids, b_ids),
            np.append(doc_counts, 0),
            np.append(is_best, False),
        )
    )
    passthrough, schema = _extend_schema(
        rows,
        (
            f"{_LINK_STATS_SCHEMA}, {_ALIGNMENT_SCHEMA}"
            if describe
            else _LINK_STATS_SCHEMA
        ),
    )

    def accumulate_partition(batches: Batches) -> Batches:
        keys, counts, best_flags = broadcast_stats.value
        index = pd.Index(keys)
        ids = np.arange(max(map(len, token_lengths)))
        id_strings = np.strings.add(b",", ids.astype("S7")).view(np.uint64)
        for batch in _AlignedBatch.each(batches, token_lengths):
            # Pairs from other passes get index -1, which selects the trailing 0/False sentinel.
            pair_indices = index.get_indexer(batch.keys)
            stats = {
                "n_best": batch.totals(best_flags.take(pair_indices))
                + batch.rows["n_best"].to_numpy(),
                "count_sum": batch.totals(counts.take(pair_indices))
                + batch.rows["count_sum"].to_numpy(),
            }
            yield _append_columns(
                batch.rows,
                passthrough,
                stats | batch.structure(id_strings) if describe else stats,
            )

    return rows.mapInArrow(accumulate_partition, schema)
