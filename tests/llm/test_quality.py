import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, concat, lit, sequence, transform

from tests.llm.made_up import documents, make_text, make_vocabulary
from thermcast.llm.kneser_ney import TrigramModel
from thermcast.llm.quality import classify_quality
from thermcast.llm.trigram_shards import NgramCounts, NgramOrder, discounts, distinct

PUNCTUATION = r"!-/:-@\[-`{-~"


def split(text):
    return re.findall(rf"[{PUNCTUATION}]+|[^{PUNCTUATION} \t-\r]+", text or "")


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in split(text))
        self.words = {word for word, count in word_counts.items() if count > 1} | {
            "<unk>",
            "<s>",
        }
        self.rare = len(word_counts.keys() - self.words)
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            self.discounts[order] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimate = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimate) > 0:
                    self.discounts[order] = [0, *estimate]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def trigrams(self, text):
        words = [
            "<s>",
            "<s>",
            *(w if w in self.words else "<unk>" for w in split(text)),
            "<s>",
        ]
        return list(zip(words, words[1:], words[2:]))

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / len(self.words)
        )
        followers = self.followers.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        count = followers.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in followers.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(followers.values())

    def perplexity(self, text):
        probs = [
            self.chance(g) / (self.rare + 1 if g[2] == "<unk>" else 1)
            for g in self.trigrams(text)
        ]
        return math.exp(-sum(map(math.log, probs)) / len(probs))


def test_sharded_model_matches_reference(spark, tmp_path):
    rng = random.Random(6)
    vocab = ["the", "a,", "It", "end."] + make_vocabulary(6, 2500)
    train_texts = [make_text(rng, vocab, rng.randint(0, 200)) for _ in range(90)] + [
        None,
        "the " * 900,
    ]
    texts = [make_text(rng, vocab, 60) for _ in range(10)] + train_texts[:3] * 2
    texts += [None, "", "unseen!! words", "the " * 3000] + ["the the a, " * 50] * 150
    reference = ReferenceKneserNey(train_texts)
    assert sum(
        reference.chance(("the", "a", word)) for word in reference.words
    ) == pytest.approx(1)

    TrigramModel.train(
        documents(spark, list(enumerate(train_texts))), str(tmp_path), shard_tokens=400
    )
    scored_df = TrigramModel(spark, str(tmp_path)).score(
        documents(spark, list(enumerate(texts)))
    )

    expected = {text: reference.perplexity(text) for text in set(texts)}
    actual = dict(scored_df.select("doc_id", "perplexity").collect())
    assert actual == pytest.approx(
        {n: expected[text] for n, text in enumerate(texts)}, rel=1e-5
    )


@pytest.mark.parametrize("broadcast_words", [0, 40])
def test_scores_match_reference_for_non_broadcast_words(
    spark, tmp_path, broadcast_words
):
    rng = random.Random(9)
    vocab = make_vocabulary(9, 1500)
    train_texts = [make_text(rng, vocab, rng.randint(0, 200)) for _ in range(60)] + [
        None
    ]
    texts = (
        [make_text(rng, vocab, 60) for _ in range(10)]
        + train_texts[:3] * 2
        + [None, "", "unseen!!"]
    )
    train_df = documents(spark, list(enumerate(train_texts)))
    reference = ReferenceKneserNey(train_texts)

    TrigramModel.train(
        train_df, str(tmp_path), shard_tokens=400, broadcast_words=broadcast_words
    )
    scored_df = TrigramModel(spark, str(tmp_path)).score(
        documents(spark, list(enumerate(texts)))
    )

    expected = {n: reference.perplexity(text) for n, text in enumerate(texts)}
    actual = dict(scored_df.select("doc_id", "perplexity").collect())
    assert actual == pytest.approx(expected, rel=1e-5)


def test_large_vocabulary_retains_every_word_seen_twice(spark, tmp_path):
    start = col("id") % 2100 * 1000
    words = transform(sequence(start, start + 999), lambda n: concat(lit("w"), n))
    train_df = spark.range(2 * 2100).select(array_join(words, " ").alias("text"))

    model = TrigramModel.train(train_df, str(tmp_path))
    scored_df = model.score(
        documents(spark, [(1, "w5 w6 w7 w8 w9"), (2, "x5 x6 x7 x8 x9")])
    )

    seen_perplexity, unseen_perplexity = (
        row.perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    assert 100 * seen_perplexity < unseen_perplexity
    assert (
        spark.read.parquet(f"{tmp_path}/words").filter("count = 2").count() == 2_100_000
    )


def test_probabilities_are_independent_of_word_id_magnitude():
    train_ngrams, query_ngrams = np.random.default_rng(3).integers(20, size=(2, 500, 3))

    def compute_probabilities(scale):
        rows, counts = distinct(train_ngrams * scale)
        packed = NgramCounts(train_ngrams[rows] * scale, counts).packed(
            np.zeros(len(rows), dtype=np.int64)
        )
        order = NgramOrder(NgramCounts.merged([packed, packed]), discounts([0] * 4))
        return order.interpolate(
            query_ngrams * scale, np.full(len(query_ngrams), 1 / 20)
        ).tolist()

    assert (
        compute_probabilities(2**58 + 1)
        == compute_probabilities(2**20 + 1)
        == compute_probabilities(1)
    )


def test_keeps_unseen_clean_text_and_rejects_corrupted_text_per_language(spark):
    rng = random.Random(7)
    vocabs = {"en": make_vocabulary(7, 100), None: make_vocabulary(8, 900)}
    clean = [
        (make_text(rng, vocab, 150), lang)
        for _ in range(200)
        for lang, vocab in vocabs.items()
    ]
    # Deliberately corrupted copies of the synthetic text.
    corrupted = [(text.upper().replace(" ", "!! "), lang) for text, lang in clean[:20]]
    docs = [
        (n, *row) for n, row in enumerate([*clean, (clean[0][0], "rare"), *corrupted])
    ]
    trusted_ids_df = spark.range(300).union(spark.range(5)).toDF("doc_id")

    classified = (
        classify_quality(documents(spark, docs), trusted_ids_df)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.keep for row in classified] == [True] * 401 + [False] * 20
    thresholds = {row.lang: row.max_perplexity for row in classified}
    assert 2 * thresholds["en"] < thresholds[None] == thresholds["rare"]


def test_keeps_all_documents_without_trusted_text(spark):
    docs_df = documents(spark, [(1, "any text"), (None, None)])
    classified_df = classify_quality(docs_df, spark.range(0).toDF("doc_id"))
    assert (
        classified_df.select("keep", "max_perplexity").collect() == [(True, None)] * 2
    )


def test_vocabulary_is_not_built_as_a_local_relation(spark, tmp_path, monkeypatch):
    train_df = spark.range(2, numPartitions=1).select(lit("b a b c b a").alias("text"))
    monkeypatch.setattr(
        type(spark), "createDataFrame", lambda *_: pytest.fail("a local table")
    )

    TrigramModel.train(train_df, str(tmp_path))

    words_df = spark.read.parquet(f"{tmp_path}/words").select("number", "count")
    assert sorted(words_df.collect()) == list(enumerate([0, 2, 6, 4, 2]))
