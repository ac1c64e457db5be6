"""Tests for the query entry points on sample and empty tables."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, run_sql
from thermcast.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
    queries.archived_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.url_verdicts: queries_sql.URL_VERDICTS_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
}
QUERIES_WITHOUT_SQL = [
    queries.page_texts,
    queries.repeated_passages,
    queries.similar_embeddings,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.balanced_mix,
    queries.token_digests,
    queries.token_alignment,
]


def sample(sample_dir, table_name):
    return pd.read_parquet(f"{sample_dir}/{table_name}.parquet")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, SQL_BY_QUERY[query]))


@pytest.mark.parametrize(
    "query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, sample_dir, tmp_path, query):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        empty_table = pq.read_schema(f"{sample_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_repeated_passages_match_brute_force_window_counts(spark, sample_dir):
    texts = sample(sample_dir, "documents").set_index("doc_id").text.str.encode("utf-8")
    window_counts = Counter(
        hash(text[i : i + 200]) for text in texts for i in range(len(text) - 199)
    )
    rows = queries.repeated_passages(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *actual in rows:
        text = texts[doc_id]
        is_repeated = np.zeros(len(text) + 1, dtype=bool)
        for start in (
            i
            for i in range(len(text) - 199)
            if window_counts[hash(text[i : i + 200])] > 1
        ):
            is_repeated[start : start + 200] = True
        digest = hashlib.sha256(
            np.frombuffer(text, np.uint8)[~is_repeated[:-1]]
        ).hexdigest()
        assert actual == [
            len(text),
            is_repeated.sum(),
            (is_repeated[:-1] & ~is_repeated[1:]).sum(),
            digest,
        ]


def test_page_texts_extract_title_and_strip_markup(spark, sample_dir):
    pages = queries.page_texts(spark, sample_dir).toPandas()
    assert len(pages) == len(sample(sample_dir, "pages")) and pages.title.notna().all()
    assert not pages.text.str.contains(r"</|&\w+;|track\(|margin:").any()


def test_classifiers_agree_with_labels(spark, sample_dir):
    labels = sample(sample_dir, "labels")
    classified = queries.quality_scores(spark, sample_dir).toPandas().merge(labels)
    keep_by_quality = classified.groupby("quality").keep
    assert keep_by_quality.mean()[1] > 0.98 and keep_by_quality.mean()[0] < 0.4

    held_out = (
        queries.toxicity_scores(spark, sample_dir)
        .toPandas()
        .merge(labels)
        .query("held_out")
    )
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[1] > 0.6 and positive_rate[0] < 0.02


def test_balanced_mix_matches_reference_raking_with_no_dominant_topic(
    spark, sample_dir
):
    mix = queries.balanced_mix(spark, sample_dir).toPandas()
    assert len(mix) == len(sample(sample_dir, "documents"))
    assert (
        mix.topic.nunique() == 8 and mix.topic.value_counts(normalize=True).max() < 0.3
    )

    share = mix.n_tokens.astype(float)
    for column in 100 * ["source", "lang", "topic"]:
        target = mix.groupby(column).n_tokens.sum() ** 0.7
        share *= mix[column].map(
            target / target.sum() / share.groupby(mix[column]).sum()
        )
    rates = share / mix.n_tokens
    np.testing.assert_allclose(mix.probability, rates / rates.max(), rtol=1e-3)
