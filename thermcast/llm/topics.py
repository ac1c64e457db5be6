"""Assign topics to an unlabelled corpus by clustering texts with similar vocabulary.

Each text's vocabulary is projected onto 64 random directions, and each bit of its SimHash signature
records whether that projection exceeds the mean for its language (Charikar, 2002). Signatures are
clustered by k-means in Hamming space, where a centroid is the bitwise majority (Grana et al.,
2013). No sampling is used, all sums are integers, and no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    bit_count,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    split,
    to_json,
    transform,
    xxhash64,
)

from thermcast.llm.texts import sha256, text_or_empty
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result

DEFAULT_NUM_TOPICS = 8

_SIGNATURE_BITS = 64
_SIGNATURE_MASK = 2**_SIGNATURE_BITS - 1
_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CANDIDATES_PER_CENTROID = 32

# K-means has converged once an update reduces the total distance by at most this fraction.
_CONVERGENCE_TOLERANCE = 0.005


def with_topics(docs: DataFrame, num_topics: int = DEFAULT_NUM_TOPICS) -> DataFrame:
    """Add a ``topic`` column, from 1 to ``num_topics``, to ``docs`` (text, lang).

    Projections are centred per language, so the topics do not simply reproduce ``lang``. However,
    languages share few words, so a topic id may represent different subjects in different ones.

    The result does not depend on partitioning. Texts are not truncated, a null text is treated as
    empty, and a null ``lang`` is treated as a separate language. Duplicate rows get the same topic,
    ties between centroids go to the lowest topic id, and empty input produces empty output.
    """
    if num_topics < 1:
        raise ValueError("ask for at least one topic")
    language = to_json(array("lang"))
    join_key = sha256(concat(language, text_or_empty()))
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select(join_key.alias("key"), language.alias("language"), "text")
        signatures = workspace.table(
            _compute_signatures(workspace.table(_compute_projections(texts)))
        )
        topic = _nearest_centroid(_fit_centroids(signatures, num_topics))
        return left_join_results(
            docs,
            join_key,
            checkpoint_result(signatures.select("key", topic.alias("topic"))),
            "key",
        )


def _set_bit_counts(col_name: str) -> Column:
    """Count, for each bit position of a column, the rows in a group that have that bit set."""
    sums = ", ".join(
        f"sum(shiftright({col_name}, {bit}) & 1)" for bit in range(_SIGNATURE_BITS)
    )
    return expr(f"array({sums})").alias("ones")


def _compute_projections(texts: DataFrame) -> DataFrame:
    """Count each text's distinct words (``words``) and the set bits of their hashes (``ones``).

    Counts are summed across duplicate rows.
    """
    words = array_distinct(split(lower(text_or_empty()), _WORD_SEPARATOR_PATTERN))
    exploded = texts.select("key", "language", explode(words).alias("word"))
    hashed = exploded.withColumn("hash", xxhash64("word"))
    return hashed.groupBy("key", "language").agg(
        F.count("*").alias("words"), _set_bit_counts("hash")
    )


def _compute_signatures(projections: DataFrame) -> DataFrame:
    mean_exprs = ", ".join(
        f"sum(ones[{bit}]) / sum(words)" for bit in range(_SIGNATURE_BITS)
    )
    averages = projections.groupBy("language").agg(
        expr(f"array({mean_exprs})").alias("usual")
    )
    signature_expr = """aggregate(
        zip_with(ones, usual, (own, share) -> bigint(own / words > share)),
        0L, (bits, bit) -> shiftleft(bits, 1) | bit) as signature"""
    return projections.join(averages, "language").selectExpr("key", signature_expr)


def _nearest_centroid(centroids: Sequence[int]) -> Column:
    signed_centroids = [
        c - (c >> (_SIGNATURE_BITS - 1) << _SIGNATURE_BITS) for c in centroids
    ]
    distances = transform(
        lit(signed_centroids).cast("array<long>"),
        lambda centroid: bit_count(centroid.bitwiseXOR(col("signature"))),
    )
    return array_position(distances, array_min(distances)).cast("int")


def _init_centroids(signatures: DataFrame, num_topics: int) -> list[int]:
    """Choose initial centroids by farthest-first traversal of a small hash-based sample."""
    sample = (
        signatures.orderBy("key").limit(num_topics * _CANDIDATES_PER_CENTROID).collect()
    )
    min_dists, centroids = {
        row.signature & _SIGNATURE_MASK: _SIGNATURE_BITS for row in sample
    }, []
    while len(centroids) < min(num_topics, len(min_dists)):
        centroids.append(max(min_dists, key=min_dists.get))
        min_dists = {
            sig: min(d, (sig ^ centroids[-1]).bit_count())
            for sig, d in min_dists.items()
        }
    return centroids


def _fit_centroids(signatures: DataFrame, num_topics: int) -> list[int]:
    """Run Lloyd's algorithm on all signatures. Each iteration collects one row per topic."""
    centroids = _init_centroids(signatures, num_topics)
    while centroids:
        cluster_stats = signatures.groupBy(_nearest_centroid(centroids)).agg(
            F.count("*"), _set_bit_counts("signature")
        )
        total_distance = improvement = 0
        for topic, size, bit_counts in cluster_stats.collect():
            for bit, count in enumerate(bit_counts):
                mismatches = size - count if centroids[topic - 1] >> bit & 1 else count
                total_distance += mismatches
                if 2 * mismatches > size:
                    centroids[topic - 1] ^= 1 << bit
                    improvement += 2 * mismatches - size
        if improvement <= _CONVERGENCE_TOLERANCE * total_distance:
            break
    return centroids
