"""Test residue arithmetic and hard-negative mining against exact Python integer arithmetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from tests.llm import made_up
from thermcast.llm.hard_negatives import mine_hard_negatives
from thermcast.llm.residue_gemm import ResidueSystem

ANCHOR_FILTER = "vec_id % 10 = 0"


@pytest.mark.parametrize(
    "largest, width", [(1, 1), (150, 64), (125, 5_000), (2**30, 7)]
)
def test_residue_products_are_exact_up_to_the_bound(largest, width):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (12, width))
    matrix[:2] = [[largest], [-largest]]
    system = ResidueSystem.covering(largest**2 * width)
    residues = system.residues(matrix)
    assert residues.dtype == np.float32
    expected = matrix.astype(object) @ matrix.astype(object).T
    assert system.inner_products(residues, residues).tolist() == expected.tolist()


def reference_hard_negatives(rows):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows = [row for row in valid_rows if sum(x * x for x in row[1]) < 2**62]
    triplets = []
    for anchor in (row for row in valid_rows if row[0] % 10 == 0):
        scored = [
            (
                -sum(x * y for x, y in zip(anchor[1], row[1])),
                row[0],
                row[2] == anchor[2],
            )
            for row in valid_rows
            if row is not anchor
        ]
        ranked = [
            (vec_id, -sort_key, same_label)
            for sort_key, vec_id, same_label in sorted(scored)
        ]
        for positive_id, pos_score, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                (i, s)
                for i, s, same_label in ranked
                if not same_label and 3 * pos_score <= 10 * s <= 9 * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(negatives[:10], start=1):
                triplets.append(
                    (anchor[0], positive_id, rank, negative_id, pos_score, neg_score)
                )
    return sorted(triplets)


def collect_hard_negatives(spark, rows, **kwargs):
    df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label string"
    )
    conflicting_cols = {
        name: lit("mine") for name in ("row", "vector", "shard", "score", "is_anchor")
    }
    triplets_df = mine_hard_negatives(
        df.withColumns(conflicting_cols), expr(ANCHOR_FILTER), **kwargs
    )
    return sorted(map(tuple, triplets_df.collect()))


@pytest.mark.parametrize("tile_components", [1 << 22, 200])
def test_edge_cases_and_ties_match_reference_for_any_tile_size(spark, tile_components):
    rng = random.Random(5)
    labels = made_up.make_vocabulary(5, 3)
    rows = [
        (i, [rng.randint(-4, 4) / 256 for _ in range(4)], rng.choice(labels))
        for i in range(-20, 180)
    ]
    rows += [
        rows[20],
        rows[20],
        rows[23],
        (200, [0.01] * 4, "alone"),
        (210, [0.0] * 4, labels[0]),
    ]
    edge_cases = [
        None,
        [],
        [0.01],
        [0.01] * 9,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e300],
        [2.0**23],
    ]
    rows += [(300 + 10 * n, vector, labels[1]) for n, vector in enumerate(edge_cases)]
    rows += [(None, [1.0] * 4, labels[0]), (400, [1.0] * 4, None)]
    expected = reference_hard_negatives(rows)
    assert len(expected) > 1_000
    assert (
        collect_hard_negatives(spark, rows, tile_components=tile_components) == expected
    )


def test_scores_beyond_double_precision_are_exact(spark):
    rng = random.Random(6)
    rows = [
        (i, [rng.uniform(-4e6, 4e6) for _ in range(4)], str(i % 3)) for i in range(60)
    ]
    expected = reference_hard_negatives(rows)
    assert max(triplet[4] for triplet in expected) > 2**60
    assert collect_hard_negatives(spark, rows) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a")], [(0, [1.0], "a"), (1, [-1.0], "a")]]
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert collect_hard_negatives(spark, rows) == []
