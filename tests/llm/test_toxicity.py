import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.llm.made_up import documents, make_text, make_vocabulary
from thermcast.llm.block_max import BlockMaxIndex
from thermcast.llm.toxicity import KnnConfig, score_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for toxic terms.
INSULTS = ["grumbleworth", "snarfle", "blörk", "zonk"]


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_block_max_search_matches_brute_force(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 5, (3000, 40)) * (
        rng.random((3000, 40)) < np.linspace(0.3, 0, 40)
    )
    index = BlockMaxIndex(*matrix.nonzero(), matrix[matrix.nonzero()].astype(float), 40)
    queries = np.vstack(
        [matrix[:30], np.eye(40)[39], np.zeros(40), matrix[30:90], np.eye(40)[38]]
    )
    query_ids, *matches = index.top(*queries.nonzero(), queries[queries > 0], k)
    for query_id, query in enumerate(queries):
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        rows, actual_scores = (values[query_ids == query_id] for values in matches)
        assert (rows.tolist(), actual_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    vocab = make_vocabulary(9, 800)
    docs = []
    for doc_id in range(500):
        insults = rng.choices(INSULTS, k=rng.randint(1, 5) * (doc_id % 4 == 0))
        docs.append(
            (doc_id, f"{make_text(rng, vocab, 120)}, {'! '.join(insults).capitalize()}")
        )
    return [
        *docs,
        (501, None),
        (502, ""),
        (None, "zonk"),
        (504, f"{'calm ' * 50_000}snarfle"),
        docs[0],
    ]


def reference_cosines(corpus, labels):
    """Return each document's cosine similarity to the first ``len(labels)`` (labeled) documents."""
    term_counts = [
        Counter(re.findall(r"\w+", (text or "").lower())) for _, text in corpus
    ]
    counts = pd.DataFrame(term_counts).fillna(0).to_numpy()
    has_term = counts[: len(labels)] > 0
    base_rate = labels.mean()
    n = np.maximum(has_term.sum(axis=0), 1)
    n_toxic = has_term[labels].sum(axis=0)
    class_counts = (n_toxic, n * base_rate), (n - n_toxic, n * (1 - base_rate))
    g_statistic = 2 * sum(
        observed * np.log(np.maximum(observed, 1) / expected)
        for observed, expected in class_counts
    )
    toxicity_weight = (
        (n_toxic > n * base_rate)
        * (n_toxic / n) ** 6
        * np.minimum(g_statistic / 30, 1) ** 4
    )
    idf = 1 + np.log((1 + len(corpus)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * idf
        * (1 + 100 * toxicity_weight)
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors @ vectors[: len(labels)].T


def reference_votes(cosines, labels):
    neighbors = np.argsort(-cosines, axis=1)[:, :15]
    weights = np.take_along_axis(cosines, neighbors, axis=1) ** 2
    return (weights * labels[neighbors]).sum(axis=1) / (weights.sum(axis=1) + 0.5)


def reference_scores(cosines, labels):
    """Return Platt-scaled scores, fitting the sigmoid by gradient descent on leave-one-out votes."""
    votes = reference_votes(
        cosines[: len(labels)] * (1 - np.eye(len(labels))), labels
    ).round(3)
    targets = np.where(
        labels, (sum(labels) + 1) / (sum(labels) + 2), 1 / (sum(~labels) + 2)
    )
    slope = intercept = 0.0
    for _ in range(30_000):
        residuals = targets - 1 / (1 + np.exp(-slope * votes - intercept))
        slope = slope + 4 * np.mean(residuals * votes)
        intercept = intercept + 4 * np.mean(residuals)
    return 1 / (1 + np.exp(-slope * reference_votes(cosines, labels) - intercept))


@pytest.mark.parametrize("broadcast_terms", [0, 10**6])
def test_held_out_documents_are_scored_by_exact_nearest_neighbors(
    spark, corpus, broadcast_terms
):
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 1),
        (None, 1),
        (401, None),
    ]
    config = KnnConfig(broadcast_terms=broadcast_terms)
    scored = score_toxicity(
        documents(spark, corpus), spark.createDataFrame(labels, LABELS_SCHEMA), config
    ).collect()

    assert len(scored) == len(corpus)
    for row in scored:
        assert row.score > 0.9 if (row.doc_id or 0) % 4 == 0 else row.score < 0.02

    is_toxic = np.arange(400) % 4 == 0
    cosines = reference_cosines(corpus, is_toxic)
    expected = dict(zip(corpus, zip(cosines, reference_scores(cosines, is_toxic))))
    for row in scored:
        similarities, score = expected[row.doc_id, row.text]
        actual = [neighbor.similarity for neighbor in row.evidence]
        assert actual == pytest.approx(
            sorted(filter(None, similarities), reverse=True)[:15]
        )
        assert actual == pytest.approx(
            [similarities[neighbor.doc_id] for neighbor in row.evidence]
        )
        assert len(actual) == (15 if row.text else 0) and row.score == pytest.approx(
            score
        )


def test_index_limits_cap_examples_but_all_documents_are_scored(spark, corpus):
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(500)], LABELS_SCHEMA
    )
    config = KnnConfig(max_examples=300, max_postings=4_000)
    scored = score_toxicity(documents(spark, corpus), labels_df, config).collect()
    assert (
        0 < len({neighbor.doc_id for row in scored for neighbor in row.evidence}) <= 60
    )
    assert [row.score >= 0.5 for row in scored] == [
        (row.doc_id or 0) % 4 == 0 for row in scored
    ]


def test_score_is_zero_without_labels(spark):
    scored_df = score_toxicity(
        documents(spark, [(1, "zonk")]), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert scored_df.select("score", "evidence").collect() == [(0.0, [])]
