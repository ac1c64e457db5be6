import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from tests.llm.made_up import (
    documents,
    apply_random_edits,
    sorted_tuples,
    make_text,
    make_vocabulary,
)
from thermcast.llm.anchors import anchor_lengths, iter_segments
from thermcast.llm.arrays import lengths_to_offsets
from thermcast.llm.repeats import (
    bytes_outside_spans,
    text_outside_spans,
    find_repeated_spans,
)
from thermcast.llm.suffix_array import build_suffix_arrays

small_alphabet_bytes = st.lists(st.sampled_from(b"\0ab\xff"), max_size=70).map(bytes)
periodic_bytes = st.builds(
    lambda unit, repeats: unit[:5] * repeats, small_alphabet_bytes, st.integers(1, 12)
)
text_lists = st.lists(
    small_alphabet_bytes | periodic_bytes | st.binary(max_size=40), max_size=6
)


def concat_with_offsets(texts):
    return b"".join(texts), lengths_to_offsets(
        np.array([len(text) for text in texts], dtype=int)
    )


@given(text_lists)
@settings(max_examples=300, deadline=None)
def test_suffix_arrays_match_naive_sort(texts):
    data, offsets = concat_with_offsets(texts)
    expected = [
        start
        for low, high in pairwise(offsets)
        for _, start in sorted((data[start:high], start) for start in range(low, high))
    ]
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected
    )


def test_suffix_arrays_handle_input_exceeding_one_radix_digit():
    rng = random.Random(5)
    data, offsets = concat_with_offsets(
        [bytes(rng.choices(b"ab", k=300)) for _ in range(400)]
    )
    expected = [
        start
        for low, high in pairwise(offsets)
        for start in sorted(range(low, high), key=lambda start: data[start:high])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(data, np.uint8), offsets).tolist() == expected
    )


@given(text_lists, st.integers(8, 30), st.integers(0, 3))
@settings(deadline=None)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, window, level
):
    data, offsets = concat_with_offsets(texts + texts[:1])
    anchor_by_window, starts = {}, []
    batches = iter_segments(data, offsets, window, anchor_lengths(window)[level])
    for anchor, _, first_start, count in (
        row for batch in batches for row in zip(*batch)
    ):
        for start in range(first_start, first_start + count):
            assert (
                anchor_by_window.setdefault(data[start : start + window], anchor)
                == anchor
            )
            starts.append(start)
    assert starts == [
        s for low, high in pairwise(offsets) for s in range(low, high - window + 1)
    ]


def brute_force_remove_repeats(docs, window):
    encoded = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    for (doc_id, text), data in zip(docs, encoded):
        is_repeated = np.zeros(len(data), dtype=bool)
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                is_repeated[start : start + window] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_repeated.__getitem__)
            if removed
        ]
        remaining_bytes = np.frombuffer(data, np.uint8)[~is_repeated].tobytes()
        masked_bytes = np.where(
            is_repeated, np.uint8(255), np.frombuffer(data, np.uint8)
        ).tobytes()
        spans = [(run[0], run[-1] + 1) for run in runs]
        yield doc_id, spans, remaining_bytes, text and masked_bytes.decode(
            errors="ignore"
        )


def make_corpus(window):
    rng = random.Random(2)
    vocab = make_vocabulary(2, 400, "abcdeéè漢𝄞")
    base = make_text(rng, vocab, 300)
    passage = make_text(rng, vocab, 40)
    exact, short = (
        "".join(rng.choices("vwxyz", k=size)) for size in (window, window - 1)
    )
    texts = [apply_random_edits(rng, base, num_edits) for num_edits in range(6)]
    texts += [
        make_text(rng, vocab, n) + passage + make_text(rng, vocab, 20)
        for n in range(40)
    ]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        short,
        short,
        "",
        None,
    ]
    texts += [
        f"é{exact[::-1]}é",
        f"©{exact[::-1]}è",
        "k" * window,
        "m" * (window + 1),
        "no " * 900,
    ]
    texts += [
        exact[: window // 2],
        exact[window // 2 :],
        make_text(rng, vocab, 15_000) + passage,
    ]
    duplicate_row = (90, make_text(rng, vocab, 80))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, base),
        (0, make_text(rng, vocab, 80)),
    ]


@pytest.mark.parametrize("window, segments_per_sort", [(200, 1000), (200, 2), (24, 3)])
def test_repeated_spans_match_brute_force_on_edge_cases(
    spark, window, segments_per_sort
):
    docs = make_corpus(window)
    text_col = col("text")
    spans_col = col("spans")
    result_df = find_repeated_spans(
        documents(spark, docs), window, segments_per_sort
    ).select(
        "doc_id",
        spans_col,
        bytes_outside_spans(coalesce(text_col, lit("")), spans_col),
        text_outside_spans(text_col, spans_col),
    )
    actual = [
        (doc_id, list(map(tuple, spans)), bytes(data), text)
        for doc_id, spans, data, text in result_df.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        brute_force_remove_repeats(docs, window)
    )
