import math

import numpy as np
import pytest

from tests.llm.made_up import with_conflicting_columns
from thermcast.llm.neighbours import measure_recall, nearest_neighbours


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )


@pytest.mark.parametrize("block_values", [1 << 20, 4000])
def test_recall_on_random_vectors(spark, block_values):
    rng = np.random.default_rng(10)
    matrix = (rng.standard_normal((3000, 48)) * rng.uniform(0.1, 9, (3000, 1))).astype(
        np.float32
    )
    vectors = make_embeddings_df(spark, list(enumerate(matrix.tolist())))

    queries = vectors.filter("vec_id % 20 = 0")
    neighbours_df = nearest_neighbours(vectors, queries, block_values=block_values)

    normalized = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    similarities = normalized @ normalized.T - 9 * np.eye(3000)
    ground_truth = {
        (q, n) for q in range(0, 3000, 20) for n in np.argsort(-similarities[q])[:5]
    }
    rows = neighbours_df.collect()
    assert len(rows) == len(ground_truth)
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
    assert (
        0.95 <= recall == pytest.approx(measure_recall(neighbours_df, vectors, queries))
    )
    assert [r.score for r in rows] == pytest.approx(
        [similarities[r.query_id, r.vec_id] for r in rows], 1e-12
    )


def test_handles_ties_and_edge_cases(spark):
    rows = [(n, [1.0, 2.0, 3.0]) for n in range(10, 300)] + [(11, [1.0, 2.0, 3.0])]
    rows += [
        (1, None),
        (2, [0.0] * 3),
        (3, [1.0, None, 3.0]),
        (4, [1.0, math.nan, 3.0]),
        (5, []),
    ]
    rows += [
        (6, [math.inf, 2.0, 3.0]),
        (None, [1.0, 2.0, 3.0]),
        (7, [1.0, 0.0]),
        (8, [-2.0, 0.0]),
    ]
    vectors = make_embeddings_df(spark, [*rows, (9, [4.0])])

    neighbours_df = nearest_neighbours(
        vectors, vectors.filter("vec_id <= 10"), k=3, block_values=200
    )

    expected = [
        (7, 1, 8, -1),
        (8, 1, 7, -1),
        (10, 1, 11, 1),
        (10, 2, 12, 1),
        (10, 3, 13, 1),
    ]
    assert [
        (*row[:3], round(row.score, 12)) for row in sorted(neighbours_df.collect())
    ] == expected
