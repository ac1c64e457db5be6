import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.made_up import (
    documents,
    apply_random_edits,
    sorted_tuples,
    make_text,
    make_vocabulary,
)
from thermcast.llm.components import connected_components
from thermcast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from thermcast.llm.workspace import Workspace


def brute_force_clusters(docs, shingle_size, threshold):
    shingle_sets = []
    for _, text in docs:
        words = (text or "").encode().lower().split()
        count = max(len(words) - shingle_size + 1, 1) if words else 0
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in range(count)})
    clusters = [{n} for n in range(len(docs))]
    degrees = [0] * len(docs)
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and len(shingles_a & shingles_b) >= Fraction(
            str(threshold)
        ) * len(shingles_a | shingles_b):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    for (doc_id, _), shingles, members, count in zip(
        docs, shingle_sets, clusters, degrees
    ):
        ids = {docs[member][0] for member in members} - {None}
        yield doc_id, len(shingles), min(ids, default=None), count


def make_corpus():
    rng = random.Random(3)
    vocabulary = make_vocabulary(3, 3000)
    texts = []
    for length in (3, 8, 14, 25, 40, 70, 110, 200, 330, 1500):
        base_text = make_text(rng, vocabulary, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + length // 35))
            for _ in range(12)
        ]
    unique_words = [f"w{n}" for n in range(400)]
    texts += [" ".join(unique_words[start : start + 100]) for start in range(0, 200, 5)]
    texts += [" ".join(unique_words[300 : 300 + length]) for length in range(1, 45)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two\x0bWORDS",
        "two  words",
        "École",
        "école",
        "go " * 9,
        "go " * 70,
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    return [
        *docs,
        docs[0],
        (None, texts[1]),
        (None, "on its own"),
        (2, "another text under one id"),
    ]


@pytest.mark.parametrize(
    "size, threshold, count_links, block_bytes",
    [(3, 0.9, True, 5000), (5, 0.8, False, 5000), (1, 0.6, True, 1)],
)
def test_matches_brute_force_on_edge_cases(
    spark, size, threshold, count_links, block_bytes
):
    docs = make_corpus()
    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    clusters_df = cluster_near_duplicates(
        documents(spark, docs), size, threshold, count_links, block_bytes
    )
    expected = (
        row[: len(columns)] for row in brute_force_clusters(docs, size, threshold)
    )
    assert sorted_tuples(clusters_df.select(columns).collect()) == sorted_tuples(
        expected
    )


def test_keeps_one_row_per_cluster(spark):
    text = make_text(random.Random(4), make_vocabulary(4, 500), 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = documents(
        spark, [*rows, (None, "alone"), (None, "also alone"), (3, "other")]
    )

    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    expected = [
        rows[1],
        (7, None),
        (8, None),
        (None, "alone"),
        (None, "also alone"),
        (3, "other"),
    ]
    assert sorted_tuples(
        deduped_df.select("doc_id", "text").collect()
    ) == sorted_tuples(expected)


def test_connected_components_handles_paths_stars_and_cycles(spark):
    path = random.Random(5).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(100, 400)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    with Workspace(spark) as workspace:
        roots = connected_components(
            workspace, spark.createDataFrame(edges, "a long, b long")
        ).collect()
    expected = (
        dict.fromkeys(range(1, 60), 0)
        | dict.fromkeys([*range(101, 400), 999], 100)
        | {81: 80}
    )
    assert sorted(roots) == sorted(expected.items())
