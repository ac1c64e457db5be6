"""Test tokenizer alignment against a reference that encodes whole texts and aligns byte by byte."""

import hashlib
import os
import re
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm import made_up
from thermcast.llm import queries, subwords
from thermcast.llm.alignment import align_tokenizers
from thermcast.llm.byte_bpe import Vocabulary
from thermcast.llm.intervals import Sweep
from thermcast.llm.subwords import Encoder, TokenizerFile


def path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def files():
    return [
        TokenizerFile.read(path(name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    ]


def reference_alignment(texts):
    """Return the expected columns per text, and the document count and best flag per ID pair."""
    tokenizer_a = tokenizers.Tokenizer.from_file(path("byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = sentencepiece.SentencePieceProcessor(
        model_file=path("piece_bpe_32k.model")
    )
    a_bytes_by_id = {
        i: t for t, i in Vocabulary.read(path("byte_bpe_50k.tiktoken")).ranks.items()
    }

    def piece_to_bytes(piece):
        byte_match = re.fullmatch("<0x(..)>", piece)
        return (
            bytes.fromhex(byte_match[1])
            if byte_match
            else piece.replace("▁", " ").encode()
        )

    rows = []
    for text in (text or "" for text in texts):
        ids = tokenizer_a.encode(
            " " + text, add_special_tokens=False
        ).ids, tokenizer_b.encode(text)
        pieces = [a_bytes_by_id[i] for i in ids[0]], [
            piece_to_bytes(tokenizer_b.id_to_piece(i)) for i in ids[1]
        ]
        if any(b"".join(side) != f" {text}".encode() for side in pieces):
            ids = pieces = [], []
        byte_to_token = (
            [index for index, piece in enumerate(side) for _ in piece]
            for side in pieces
        )
        links = sorted(set(zip(*byte_to_token)))
        boundaries = [
            {e: n for n, e in enumerate(accumulate(map(len, s), initial=0))}
            for s in pieces
        ]
        groups = [
            "|".join(
                ",".join(map(str, side[index_at[start] : index_at[end]]))
                for side, index_at in zip(ids, boundaries)
            )
            for start, end in pairwise(
                sorted(boundaries[0].keys() & boundaries[1].keys())
            )
        ]
        rows.append(
            {
                "a_ids": ids[0],
                "b_ids": ids[1],
                "n_groups": len(groups),
                "groups": ";".join(groups),
                "link_a": [i for i, _ in links],
                "link_b": [j for _, j in links],
                "pairs": [(ids[0][i], ids[1][j]) for i, j in links],
            }
        )
    counts = Counter(pair for row in rows for pair in set(row["pairs"]))
    max_counts = {a_id: count for (a_id, _), count in reversed(counts.most_common())}
    for row in rows:
        pairs = row.pop("pairs")
        row["n_best"] = sum(counts[pair] == max_counts[pair[0]] for pair in pairs)
        row["count_sum"] = sum(counts[pair] for pair in pairs)
    return rows, sorted(
        (*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()
    )


@given(st.sets(st.integers(1, 29)), st.sets(st.integers(1, 29)))
def test_sweep_finds_all_overlaps_and_shared_boundaries(a_boundaries, b_boundaries):
    a, b = ([0, *sorted(boundaries), 30] for boundaries in (a_boundaries, b_boundaries))
    sweep = Sweep.of(np.diff(a), np.diff(b))
    assert list(zip(*sweep.links())) == [
        (i, j)
        for i in range(len(a) - 1)
        for j in range(len(b) - 1)
        if a[i] < b[j + 1] and b[j] < a[i + 1]
    ]
    shared = [0, *sorted(a_boundaries & b_boundaries)]
    assert list(zip(*sweep.groups())) == [
        (a.index(offset), b.index(offset)) for offset in shared
    ]


@pytest.mark.parametrize("broadcast_pairs", [10**6, 600])
def test_edge_cases_match_reference_for_any_broadcast_size(
    spark, files, broadcast_pairs
):
    texts = made_up.make_tokenizer_texts()
    docs = made_up.documents(spark, list(enumerate(texts)))
    docs = docs.withColumns(
        {name: lit("mine") for name in ("A_ids", "groups", "n_best")}
    )
    aligned = align_tokenizers(docs, *files, broadcast_pairs)
    expected_rows, expected_pairs = reference_alignment(texts)
    assert len(expected_pairs) > 2 * 600
    rows = aligned.documents.orderBy("doc_id").toArrow().to_pylist()
    assert [(row["text"], row["key"]) for row in rows] == [
        (text, "mine") for text in texts
    ]
    assert [
        {name: row[name] for name in expected_rows[0]} for row in rows
    ] == expected_rows
    assert sorted(map(tuple, aligned.pairs.collect())) == expected_pairs


def test_texts_without_tokens_yield_zero_counts_and_no_pairs(spark, files):
    docs = made_up.documents(spark, [(None, None), (2, ""), (3, "▁")])
    aligned_df, pairs_df = align_tokenizers(docs, *files)
    result_df = aligned_df.select(
        "a_ids", "groups", "link_b", "n_groups", "n_best", "count_sum"
    )
    assert (
        made_up.sorted_tuples(result_df.collect()) == 3 * [([], "", [], 0, 0, 0)]
        and pairs_df.isEmpty()
    )


def test_word_cache_eviction_does_not_change_token_ids(files, monkeypatch):
    texts = pa.array(made_up.make_tokenizer_texts())
    expected = [ids.to_pylist() for ids in Encoder(files).encode(texts)]
    monkeypatch.setattr(subwords, "REMEMBERED_BYTES", 500)
    encoder = Encoder(files)
    batches = [
        encoder.encode(texts[start : start + 7]) for start in range(0, len(texts), 7)
    ]
    assert [pa.concat_arrays(side).to_pylist() for side in zip(*batches)] == expected


def test_token_alignment_query_matches_reference_on_sample_data(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet").sort_values("doc_id")
    expected = [
        (
            doc_id,
            len(row["a_ids"]),
            len(row["b_ids"]),
            row["n_groups"],
            len(row["link_a"]),
            row["n_best"],
            row["count_sum"],
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest(),
        )
        for doc_id, row in zip(docs.doc_id, reference_alignment(docs.text)[0])
    ]
    assert (
        sorted(map(tuple, queries.token_alignment(spark, sample_dir).collect()))
        == expected
    )
