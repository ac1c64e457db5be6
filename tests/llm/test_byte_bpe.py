"""Test byte-level BPE against the tiktoken library."""

import hashlib
import itertools
import os
import random
import struct
from pathlib import Path

import pandas as pd
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, lower, map_entries

from tests.llm import made_up
from thermcast.llm import queries
from thermcast.llm.byte_bpe import (
    Vocabulary,
    _most_frequent_words,
    as_uint32,
    decode,
    encode,
)
from thermcast.llm.literals import computed_map

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(
        Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_multi_50k.tiktoken"
    )


def make_tiktoken_encoder(vocabulary):
    options = {"pat_str": vocabulary.pattern, "special_tokens": {}}
    return tiktoken.Encoding(
        "test", mergeable_ranks=vocabulary.ranks, **options
    ).encode_ordinary


def assert_matches_tiktoken(spark, vocabulary, texts, **encode_kwargs):
    docs = made_up.documents(spark, list(enumerate(texts))).withColumn(
        "token_ids", lit("mine")
    )
    encoded_df = encode(docs, vocabulary, **encode_kwargs)
    rows = encoded_df.withColumn(
        "decoded", decode(col("token_ids"), vocabulary)
    ).collect()
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert len(rows) == len(texts) and encoded_df.columns == docs.columns
    for row in rows:
        assert row.token_ids == reference_encode(row.text or ""), row.text[:80]
        assert row.decoded == (row.text or "").encode() and row["count"] == "mine"


@pytest.mark.parametrize("common_words", [0, 40])
def test_edge_cases_round_trip_with_and_without_word_lookup(
    spark, vocabulary, common_words
):
    assert_matches_tiktoken(
        spark, vocabulary, made_up.make_tokenizer_texts(), common_words=common_words
    )


@pytest.mark.parametrize("seed", range(3))
def test_handles_unordered_ranks_and_tokens_unreachable_by_merges(spark, seed):
    rng = random.Random(seed)
    candidates = [
        bytes(t) for size in (2, 3, 4) for t in itertools.product(b"abc", repeat=size)
    ]
    tokens = rng.sample(candidates, 45)
    shuffled_vocab = Vocabulary(
        BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=300)}
    )
    merges = shuffled_vocab.merges()
    assert merges.whole_words and not merges.ordered
    texts = ["".join(rng.choices("aaabbc", k=rng.randint(1, 30))) for _ in range(400)]
    assert_matches_tiktoken(
        spark, shuffled_vocab, texts + [token.decode() for token in tokens]
    )


def test_decode_preserves_invalid_utf8_and_replaces_unknown_ids(spark):
    sparse_vocab = Vocabulary(BYTE_RANKS | {b"ab": 258})
    rows = [([0xC3],), ([258, None, 257, -1, 9999, 0],), ([],), (None,)]
    df = spark.createDataFrame(rows, "ids array<int>").coalesce(1)
    decoded = [
        row[0]
        for row in df.select(decode(col("ids"), sparse_vocab).alias("d")).collect()
    ]
    assert decoded == [b"\xc3", b"ab" + 4 * b"\x1a" + b"\0", b"", None]
    packed = (
        spark.range(1)
        .select(as_uint32(lit([258, 0, 255]), sparse_vocab).alias("p"))
        .first()[0]
    )
    assert packed == struct.pack("<3I", 258, 0, 255)


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 7}, BYTE_RANKS | {b"ab": 1 << 20}]
)
def test_rejects_invalid_ranks(ranks):
    with pytest.raises(ValueError):
        Vocabulary(ranks)


def test_encode_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "text", lower("text")
    )
    plan = (
        encode(docs, Vocabulary(BYTE_RANKS), 10)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    # A lookup table materialized as a column would be copied into every row.
    assert "Subquery" in plan and "known_words" not in plan and "rank_map" not in plan
    assert max(plan) <= "\xff"


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, vocabulary):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    rows = queries.token_digests(spark, sample_dir).collect()
    reference_encode = make_tiktoken_encoder(vocabulary)
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        ids = reference_encode(texts[doc_id])
        payloads = struct.pack(f"<{len(ids)}I", *ids), texts[doc_id].encode()
        assert actual == [
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ]


def test_most_frequent_words_are_counted_without_sampling(spark):
    docs = made_up.documents(
        spark, list(enumerate(["a b b", "a b c", "d c b", None, "a"]))
    )
    top_words_df = _most_frequent_words(docs, Vocabulary(BYTE_RANKS), 2)
    assert dict(top_words_df.collect()) == {" b": 4, "a": 3}
    assert "Sample" not in top_words_df._jdf.queryExecution().analyzed().toString()


def test_bucket_entries_are_sorted_by_descending_frequency(spark):
    rows = [(b"a", [1], 2), (b"the", [2], 90), (b"zebra", [3, 4], 5)]
    entries_df = spark.createDataFrame(
        rows, "key binary, value array<int>, count long"
    ).coalesce(1)
    [bucket] = (
        spark.range(1).select(map_entries(computed_map(entries_df, 1)[0])).first()
    )
    assert bucket == [(b"the", [2]), (b"zebra", [3, 4]), (b"a", [1])]
