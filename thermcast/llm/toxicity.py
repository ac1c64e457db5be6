"""Toxicity scoring with a k-nearest-neighbours classifier over TF-IDF vectors.

A few abusive words can make a long text toxic, but under plain TF-IDF its neighbours are mostly
texts on the same subject. The labels are therefore used to boost terms associated with toxic
examples (supervised term weighting; Debole and Sebastiani, 2003). No terms are pruned from the
vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    exp,
    floor,
    inline,
    least,
    lit,
    log,
    log1p,
    log2,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from thermcast.llm.arrays import Batches, slice_batches, to_list_array, find_runs
from thermcast.llm.block_max import BlockMaxIndex
from thermcast.llm.texts import text_digest, text_or_empty
from thermcast.llm.tokens import WORD_CLASSES, tokenize
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result
from thermcast.session import broadcast_if_small

_SEARCH_RESULT_SCHEMA = """digest binary, ids array<long>, labels array<int>, products array<double>,
    known_squares double, rare array<struct<term: long, frequency: double>>"""
_VOTE_DECIMALS = 3

# Weight of a non-toxic pseudo-neighbour, so that distant examples alone cannot flag a text.
_VOTE_SMOOTHING = 0.5


@dataclass(frozen=True)
class KnnConfig:
    """Configuration for the k-NN toxicity classifier.

    A term's weight is boosted by up to ``emphasis`` times. The full boost applies if every example
    containing the term is toxic and its G-test statistic against the base rate reaches
    ``full_evidence``; otherwise the boost falls off steeply. Weights and calibration are fitted on
    up to ``max_examples`` labelled rows. From those, whole examples totalling about
    ``max_postings`` terms, half per label, are indexed as candidate neighbours. The weights of up
    to ``broadcast_terms`` terms are broadcast and the rest are joined, which does not affect the
    results.
    """

    neighbours: int = 15
    emphasis: float = 100.0
    full_evidence: float = 30.0
    max_examples: int = 200_000
    max_postings: int = 300_000
    broadcast_terms: int = 1_000_000


class _ExampleIndex(NamedTuple):
    """Ids and labels of the indexed examples, with unit vectors as (row, term, weight) triples."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Add ``score`` and ``evidence`` to ``docs`` (doc_id, text), using ``labels`` (doc_id, toxic).

    ``evidence`` lists the nearest examples by exact cosine similarity, each with its doc_id,
    similarity and label. Ties (to seven digits) go to non-toxic examples first, then to smaller
    ids. Votes are weighted by squared similarity. ``score`` is the vote calibrated to a probability
    by Platt scaling, fitted on the examples' leave-one-out votes. Document frequencies are computed
    over all documents, texts are never truncated, and identical texts get the same score.

    Examples are sampled by hash when they exceed the limits in ``config``. Label rows with a null
    label or id are ignored, duplicate examples count once, and a text with conflicting labels is
    treated as toxic. A text that shares no word with any indexed example, including a null or empty
    text, has no evidence and a vote of 0. If there are no examples, every score is 0. Empty input
    produces empty output.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), text_digest().alias("digest")
    )
    with Workspace(docs.sparkSession) as workspace:
        labels = workspace.table(
            labels.orderBy(xxhash64("doc_id")).limit(config.max_examples)
        )
        examples = texts.join(broadcast_if_small(labels), "doc_id").groupBy("text")
        examples = examples.agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
        examples = workspace.table(examples.withColumn("digest", text_digest()))

        terms = workspace.table(_compute_term_weights(texts, examples, config))
        example_index, example_terms = _build_example_index(
            examples, terms, config, workspace
        )
        vocab = (
            _select_most_frequent_terms(terms, config.broadcast_terms)
            .union(example_terms)
            .distinct()
            .toArrow()
        )
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            (example_index, vocab)
        )
        search = partial(_search_neighbours, index_broadcast, config.neighbours + 1)
        search_results = (
            texts.drop("doc_id")
            .mapInArrow(search, _SEARCH_RESULT_SCHEMA)
            .dropDuplicates(["digest"])
        )
        nearest = workspace.table(
            _with_cosine_similarities(workspace.table(search_results), terms)
        )
        index_broadcast.destroy()

        other_neighbours = F.filter("evidence", lambda x: x["doc_id"] != col("doc_id"))
        leave_one_out_vote = _weighted_vote(
            F.slice(other_neighbours, 1, config.neighbours)
        ).alias("vote")
        votes = examples.join(nearest, "digest", "left").select(
            leave_one_out_vote, "toxic"
        )
        slope, intercept = _fit_platt_scaling(votes)
        top_k = checkpoint_result(
            nearest.withColumn("evidence", F.slice("evidence", 1, config.neighbours))
        )
    return (
        left_join_results(docs, text_digest(), top_k, "digest")
        .withColumn("evidence", coalesce("evidence", array()))
        .withColumn(
            "score", 1 / (1 + exp(-slope * _weighted_vote(col("evidence")) - intercept))
        )
    )


def _compute_term_frequencies(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the distinct terms, then the row, term index and log-scaled TF of each posting."""
    tokens = tokenize(texts, WORD_CLASSES, lower=True)
    term_idx, terms = pd.factorize(tokens.hashes().view(np.int64))
    pairs = np.sort((tokens.texts() << 32) | term_idx)
    starts, counts = find_runs(pairs)
    return terms, pairs[starts] >> 32, pairs[starts] & (2**32 - 1), 1 + np.log(counts)


def _compute_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``texts`` (text, toxic) containing each term, overall (``n``) and ``toxic``."""

    def count_terms(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            terms, rows, term_idx, _ = _compute_term_frequencies(batch["text"])
            toxic_term_idx = term_idx[batch["toxic"].to_numpy()[rows] == 1]
            counts = (
                np.bincount(idx, minlength=len(terms))
                for idx in (term_idx, toxic_term_idx)
            )
            yield pa.record_batch([terms, *counts], names=["term", "n", "toxic"])

    batch_counts = texts.select("text", "toxic").mapInArrow(
        count_terms, "term long, n long, toxic long"
    )
    return batch_counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )


def _compute_term_weights(
    texts: DataFrame, examples: DataFrame, config: KnnConfig
) -> DataFrame:
    """Return each term's ``documents`` count and ``weight`` (smoothed IDF, boosted by labels)."""
    weight = 1 + math.log(1 + texts.count()) - log1p("documents")
    terms = _compute_document_frequencies(texts.withColumn("toxic", lit(0))).selectExpr(
        "term", "n as documents"
    )
    if (base_rate := examples.agg(avg("toxic")).first()[0]) not in (None, 0, 1):
        n, toxic = col("n"), col("toxic")
        g_statistic = 2 * sum(
            when(count > 0, count * log(count / (n * rate))).otherwise(0)
            for count, rate in ((toxic, base_rate), (n - toxic, 1 - base_rate))
        )
        boost = (toxic / n) ** 6 * least(
            g_statistic / config.full_evidence, lit(1.0)
        ) ** 4
        terms = terms.join(
            _compute_document_frequencies(examples).where(toxic > base_rate * n),
            "term",
            "left",
        )
        weight *= 1 + config.emphasis * coalesce(boost, lit(0.0))
    return terms.select("term", "documents", weight.alias("weight"))


def _select_most_frequent_terms(terms: DataFrame, max_terms: int) -> DataFrame:
    """Select up to ``max_terms`` most frequent terms, using a histogram to avoid a global sort."""
    bucket = floor(4 * log2("documents"))
    histogram = sorted(terms.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(size for _, size in histogram)
    top_buckets = [
        b for (b, _), total in zip(histogram, running_totals) if total <= max_terms
    ]
    return terms.where(bucket.isin(top_buckets)).select("term", "weight")


def _build_example_index(
    examples: DataFrame, terms: DataFrame, config: KnnConfig, workspace: Workspace
) -> tuple[_ExampleIndex, DataFrame]:
    """Sample and index the examples, returning the index and the weights of its terms."""

    @arrow_udf("array<struct<term: long, frequency: double>>")
    def to_term_bag(texts: pa.Array) -> pa.Array:
        distinct_terms, rows, term_idx, frequencies = _compute_term_frequencies(texts)
        return _build_term_bags(rows, distinct_terms[term_idx], frequencies, len(texts))

    sizes = (
        examples.select("toxic", F.size(to_term_bag("text")).alias("size"))
        .groupBy("toxic")
        .sum("size")
    )
    totals = {0: 0, 1: 0} | dict(sizes.collect())
    label_total = lit([max(1, totals[label]) for label in (0, 1)])[col("toxic")]
    sampled = examples.where(
        2 * pmod(xxhash64("digest"), label_total) < config.max_postings
    )
    postings = sampled.select(
        "toxic", col("doc_id").cast("long"), "digest", inline(to_term_bag("text"))
    )
    postings = workspace.table(postings.join(terms, "term"))

    tfidf = col("frequency") * col("weight")
    normalized = tfidf / sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("digest")))
    table = (
        postings.withColumn("unit", normalized)
        .orderBy("toxic", "doc_id", "digest")
        .toArrow()
    )
    rows = table["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    ids, labels, *vectors = (
        table[name].to_numpy() for name in ("doc_id", "toxic", "term", "unit")
    )
    starts, _ = find_runs(rows)
    return _ExampleIndex(ids[starts], labels[starts], rows, *vectors), postings.select(
        "term", "weight"
    )


def _build_term_bags(
    rows: np.ndarray, terms: np.ndarray, frequencies: np.ndarray, num_rows: int
) -> pa.Array:
    entries = pa.StructArray.from_arrays([terms, frequencies], ["term", "frequency"])
    return to_list_array(entries, np.bincount(rows, minlength=num_rows))


def _search_neighbours(index_broadcast: Broadcast, k: int, batches: Batches) -> Batches:
    """Find each text's ``k`` nearest examples. The ranking does not depend on the text's own norm.

    ``known_squares`` is the squared norm over terms whose weights were broadcast. The remaining
    terms are returned in ``rare`` so that the norm can be completed with a join.
    """
    examples, vocab = index_broadcast.value
    vocab_index = pd.Index(vocab["term"].to_numpy())
    vocab_weights = vocab["weight"].to_numpy()
    example_columns = vocab_index.get_indexer(examples.terms)
    index = BlockMaxIndex(
        examples.rows, example_columns, examples.weights, len(vocab_index)
    )
    for batch in slice_batches(batches, "text"):
        terms, rows, term_idx, frequencies = _compute_term_frequencies(batch["text"])
        columns = vocab_index.get_indexer(terms)[term_idx]
        is_rare = columns < 0
        rare_terms = _build_term_bags(
            rows[is_rare], terms[term_idx[is_rare]], frequencies[is_rare], len(batch)
        )
        rows, columns = rows[~is_rare], columns[~is_rare]
        weights = frequencies[~is_rare] * vocab_weights[columns]

        query_rows, neighbour_rows, dot_products = index.top(rows, columns, weights, k)
        neighbour_counts = np.bincount(query_rows, minlength=len(batch))
        yield pa.record_batch(
            {
                "digest": batch["digest"],
                "ids": to_list_array(examples.ids[neighbour_rows], neighbour_counts),
                "labels": to_list_array(
                    examples.labels[neighbour_rows], neighbour_counts
                ),
                "products": to_list_array(dot_products, neighbour_counts),
                "known_squares": np.bincount(rows, weights**2, len(batch)).astype(
                    float
                ),
                "rare": rare_terms,
            }
        )


def _with_cosine_similarities(search_results: DataFrame, terms: DataFrame) -> DataFrame:
    """Return digest and ``evidence``, joining rare-term weights to complete each vector's norm."""
    rare_squares = (
        search_results.select("digest", inline("rare"))
        .join(terms, "term")
        .groupBy("digest")
        .agg(F.sum((col("frequency") * col("weight")) ** 2).alias("rare_squares"))
    )
    evidence_expr = """transform(ids, (id, n) -> (
        id as doc_id,
        products[n] / sqrt(known_squares + coalesce(rare_squares, 0)) as similarity,
        labels[n] as toxic)) as evidence"""
    return search_results.join(rare_squares, "digest", "left").selectExpr(
        "digest", evidence_expr
    )


def _weighted_vote(evidence: Column) -> Column:
    def sum_weights(neighbours: Column) -> Column:
        return aggregate(neighbours["similarity"], lit(0.0), lambda acc, x: acc + x * x)

    toxic_neighbours = F.filter(evidence, lambda x: x["toxic"] == 1)
    return sum_weights(toxic_neighbours) / (sum_weights(evidence) + _VOTE_SMOOTHING)


def _fit_platt_scaling(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression of ``toxic`` on binned ``vote``; return (slope, intercept)."""
    vote = F.round(coalesce("vote", lit(0.0)), _VOTE_DECIMALS)
    histogram = sorted(examples.groupBy(vote, "toxic").count().collect())
    if not histogram:
        return 0.0, -np.inf
    votes, labels, counts = np.array(histogram, dtype=float).T
    num_toxic = counts @ labels
    num_non_toxic = counts @ (1 - labels)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_non_toxic + 2)
    )
    design = np.column_stack((votes, np.ones(len(votes))))
    coefficients = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T @ (design * (counts * probs * (1 - probs))[:, None])
        step = np.linalg.lstsq(hessian, design.T @ (counts * (targets - probs)))[0]
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
