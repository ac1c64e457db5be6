import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.made_up import documents
from thermcast.llm.mixing import Tempered, materialize_sample, compute_mixture


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(12), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "spam", None], [6, 2, 1, 1])[0]
        lang = rng.choices(["en", "de", None], [8 if source == "web" else 4, 2, 1])[0]
        rows.append((doc_id, "word\n " * rng.randint(0, 40), lang, source))
    return documents(spark, [*rows, (None, None, "fr", "web"), rows[0]])


def compute_shares(rows, column, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_rates_and_sample_match_target_marginals(docs):
    source_weights = {"web": 2, "books": 1, None: 1, "absent": 5}
    rows = compute_mixture(
        docs, {"source": source_weights, "lang": Tempered(0)}
    ).collect()

    assert len(rows) == 6002 and max(row.rate for row in rows) == 1
    source_shares = {"web": 0.5, "books": 0.25, None: 0.25}
    lang_shares = dict.fromkeys(["en", "de", None], 1 / 3)
    for column, expected in (("source", source_shares), ("lang", lang_shares)):
        assert compute_shares(rows, column, lambda row: row.rate) == pytest.approx(
            expected, rel=1e-4
        )
        assert compute_shares(rows, column, lambda row: row.copies) == pytest.approx(
            expected, abs=0.03
        )

    rates = {(row.source, row.lang): row.rate for row in rows}
    assert rates["web", "en"] / rates["web", "de"] == pytest.approx(
        rates[None, "en"] / rates[None, "de"]
    )


def test_budget_above_corpus_size_upsamples_independently_of_partitioning(docs):
    mixtures = [
        compute_mixture(df, {"lang": Tempered(0.5)}, 300_000)
        for df in (docs, docs.repartition(5))
    ]
    samples = [
        sorted(materialize_sample(df).select("doc_id", "copy", "n_tokens").collect())
        for df in mixtures
    ]
    assert samples[0] == samples[1]
    assert sum(row.n_tokens for row in samples[0]) == pytest.approx(300_000, rel=0.02)


def test_conflicting_targets_warn_and_satisfy_last_target(spark, caplog):
    docs = documents(spark, [(1, "a b", "en", "web"), (2, "c", "de", "books")])
    targets = {"source": {"web": 9, "books": 1}, "lang": Tempered(0)}
    rows = compute_mixture(docs, targets).collect()
    assert compute_shares(rows, "lang", lambda row: row.rate) == pytest.approx(
        {"en": 0.5, "de": 0.5}
    )
    assert "contradict" in caplog.text and all(row.miss > 0.5 for row in rows)


def test_three_dimensions_match_reference_raking_with_very_long_texts(spark):
    token_counts = np.random.default_rng(0).integers(1, 90, (2, 3, 2))
    token_counts[0] *= 2_000
    targets = {"source": [0.3, 0.7], "lang": [0.2, 0.3, 0.5], "topic": [0.6, 0.4]}
    rows = [
        (n, "w " * int(token_counts[cell]), *cell)
        for n, cell in enumerate(np.ndindex(token_counts.shape))
    ]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *targets]).coalesce(2)
    mixture_df = compute_mixture(
        docs, {name: dict(enumerate(shares)) for name, shares in targets.items()}
    ).sort("doc_id")

    fitted = token_counts.astype(float)
    for axis, target in 500 * list(enumerate(targets.values())):
        view = np.moveaxis(fitted, axis, -1)
        view *= target / view.sum(axis=(0, 1))
    rates, residuals = zip(*mixture_df.select("rate", "miss").collect())
    assert rates == pytest.approx(
        (fitted / token_counts).ravel() / (fitted / token_counts).max(), rel=1e-3
    )
    assert max(residuals) <= 1e-4
