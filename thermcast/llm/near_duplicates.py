"""Near-duplicate clustering with an exact n-gram Jaccard similarity self-join.

``segment_index`` assigns texts to candidate lists. Whole groups of near duplicates land in the same
list, so lists are never expanded into pairs:

1. Each text is compared with its leader, its most central candidate. This links most of a group
   into a preliminary cluster (a family) with one comparison per member.
2. Texts are packed into blocks of bounded size. Two blocks are compared in one task if they hold
   candidate pairs that are not already in the same cluster. This finds all remaining links.

All comparisons are verified on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from thermcast.llm.components import connected_components, with_root
from thermcast.llm.segment_index import build_candidate_lists, build_band_signatures
from thermcast.llm.shingles import ShingleSets
from thermcast.llm.texts import deduplicate_texts, text_digest
from thermcast.llm.workspace import (
    Workspace,
    left_join_results,
    unique_column_name,
    checkpoint_result,
)
from thermcast.session import get_task_count

BLOCK_BYTES = 1 << 19

# Each text counts as at least this many bytes, which also bounds the number of texts per block.
_MIN_WEIGHT = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id`` to ``docs`` (doc_id, text).

    Each text is split on ASCII whitespace, with A-Z lowercased, into a set of shingles of ``words``
    consecutive words; a shorter text is a single shingle. Two documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest doc_id in
    the connected component.

    ``count_links`` also adds ``n_links``, the number of other rows each row is linked to. Unlike
    clustering alone, this requires comparing all blocks within a family.
    ``block_bytes`` sets the workload per task and does not affect the result.

    Null texts and texts without words are never linked. Rows with duplicate IDs are evaluated on
    their own texts. Rows with a null ID are linked normally but never supply a cluster's ID. Texts
    are never truncated, and empty input produces empty output.
    """
    clusters = _cluster_distinct_texts(
        docs, ShingleSets(words, threshold), count_links, block_bytes
    )
    clustered_docs = left_join_results(
        docs, text_digest(), clusters.drop("label"), "digest"
    )
    return clustered_docs.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest doc_id from each ``cluster_near_duplicates`` cluster."""
    label_col = unique_column_name(docs, "label")
    canonical_id_col = unique_column_name(docs, "keeper")
    clusters = _cluster_distinct_texts(
        docs, ShingleSets(words, threshold), False, BLOCK_BYTES
    )
    clusters = clusters.select("digest", "label", "component_id").toDF(
        "digest", label_col, canonical_id_col
    )
    return (
        left_join_results(docs, text_digest(), clusters, "digest")
        .filter(
            col(canonical_id_col).isNull() | (col(canonical_id_col) == col("doc_id"))
        )
        .dropDuplicates([label_col, "doc_id"])
        .drop(label_col, canonical_id_col)
    )


def _cluster_distinct_texts(
    docs: DataFrame, shingle_sets: ShingleSets, count_links: bool, block_bytes: int
) -> DataFrame:
    """Return the digest, n_shingles, component_id and cluster ``label`` of each distinct text."""
    with Workspace(docs.sparkSession) as workspace:
        texts = workspace.table(
            deduplicate_texts(docs).withColumn("text", col("text").cast("binary"))
        )
        with Workspace(docs.sparkSession) as index_workspace:
            signatures = index_workspace.table(
                build_band_signatures(texts, shingle_sets)
            )
            shingle_counts = workspace.table(
                signatures.filter("member").selectExpr("text_id", "size as n_shingles")
            )
            candidates = workspace.table(
                build_candidate_lists(index_workspace, texts, signatures, shingle_sets)
            )

        leaders = workspace.table(_select_leaders(candidates))
        candidate_texts = workspace.table(texts.join(leaders, "text_id", "left_semi"))
        families = connected_components(
            workspace, _link_to_leaders(leaders, candidate_texts, shingle_sets)
        )
        blocks = workspace.table(
            _blocks(leaders, families, candidate_texts, block_bytes)
        )
        block_pairs = workspace.table(
            _candidate_block_pairs(candidates, blocks, within_families=count_links)
        )
        matches = workspace.table(
            _compare_blocks(block_pairs, blocks, candidate_texts, shingle_sets)
        )
        edges = families.union(matches.select("text_id", "linked_to")).toDF("a", "b")

        labelled = with_root(
            texts, "text_id", connected_components(workspace, edges), "label"
        )
        labelled = labelled.join(shingle_counts, "text_id", "left").fillna(
            {"n_shingles": 0}
        )
        has_shingles = col("n_shingles") > 0
        component_ids = labelled.groupBy("label").agg(
            F.min(when(has_shingles, col("first_id"))).alias("component_id")
        )
        clusters = labelled.join(component_ids, "label")
        columns = ["digest", "label", "n_shingles", "component_id"]
        if count_links:
            link_counts = matches.groupBy("text_id").agg(F.sum("links").alias("links"))
            clusters = clusters.join(link_counts, "text_id", "left").fillna(
                {"links": 0}
            )
            n_exact_duplicates = when(has_shingles, col("copies") - 1).otherwise(0)
            columns.append((col("links") + n_exact_duplicates).alias("n_links"))
        return checkpoint_result(clusters.select(columns))


def _select_leaders(candidates: DataFrame) -> DataFrame:
    """Return (text_id, leader): the most central text in its candidate lists, per ``visit``."""
    most_central = F.max(struct("centrality", "text_id")).alias("best")
    pivots = candidates.filter(~col("probing")).groupBy("list").agg(most_central)
    by_visit = candidates.join(pivots, "list").groupBy("visit", "text_id")
    return (
        by_visit.agg(F.max("best")["text_id"].alias("leader")).drop("visit").distinct()
    )


def _link_to_leaders(
    leaders: DataFrame, texts: DataFrame, shingle_sets: ShingleSets
) -> DataFrame:
    def filter_linked_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_linked = map(
                shingle_sets.linked,
                batch["ours"].to_pylist(),
                batch["theirs"].to_pylist(),
            )
            yield batch.select(["a", "b"]).filter(pa.array(is_linked, pa.bool_()))

    texts = texts.select("text_id", "text")
    pairs = leaders.toDF("a", "b").filter(col("a") != col("b"))
    pairs = pairs.join(texts.toDF("a", "ours"), "a").join(
        texts.toDF("b", "theirs"), "b"
    )
    return pairs.mapInArrow(filter_linked_pairs, "a long, b long")


def _blocks(
    leaders: DataFrame, families: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Assign each text_id to a ``block``, a struct of (family, inside, part).

    Texts not yet in a family are grouped by their leader's family, with ``inside`` set to false.
    """
    roots = families.select("root").distinct().select(col("root").alias("node"), "root")
    assignments = leaders.groupBy("text_id").agg(F.max("leader").alias("leader"))
    assignments = (
        with_root(assignments, "leader", families, "around")
        .join(families.union(roots).toDF("text_id", "own"), "text_id", "left")
        .join(texts.select("text_id", "n_bytes"), "text_id")
        .withColumns(
            {"family": coalesce("own", "around"), "inside": col("own").isNotNull()}
        )
    )
    total_bytes = F.sum(greatest("n_bytes", lit(_MIN_WEIGHT)))
    part_counts = assignments.groupBy("family", "inside").agg(
        ceil(total_bytes / block_bytes).alias("parts")
    )
    part = pmod(xxhash64("text_id"), col("parts")).alias("part")
    block = struct("family", "inside", part).alias("block")
    return assignments.join(part_counts, ["family", "inside"]).select("text_id", block)


def _candidate_block_pairs(
    candidates: DataFrame, blocks: DataFrame, within_families: bool
) -> DataFrame:
    """Return distinct (low, high) block pairs where one block probes a list holding the other."""
    list_blocks = (
        candidates.join(blocks, "text_id").select("list", "block", "probing").distinct()
    )
    probe_blocks = list_blocks.filter("probing").select(
        "list", col("block").alias("ours")
    )
    indexed_blocks = list_blocks.filter(~col("probing")).select(
        "list", col("block").alias("theirs")
    )
    pairs = probe_blocks.join(indexed_blocks, "list")
    if not within_families:
        left, right = col("ours"), col("theirs")
        pairs = pairs.filter(
            ~left["inside"] | ~right["inside"] | (left["family"] != right["family"])
        )
    low = least("ours", "theirs")
    high = greatest("ours", "theirs")
    return pairs.select(low.alias("low"), high.alias("high")).distinct()


def _compare_blocks(
    block_pairs: DataFrame,
    blocks: DataFrame,
    texts: DataFrame,
    shingle_sets: ShingleSets,
) -> DataFrame:
    """Return each linked text's link count and smallest reachable text_id, per block pair."""
    required_blocks = block_pairs.select(
        explode(array("low", "high")).alias("block")
    ).distinct()
    block_texts = (
        texts.join(blocks.join(required_blocks, "block"), "text_id")
        .groupBy("block")
        .agg(collect_list(struct("text_id", "copies", "text")))
    )
    left_blocks = block_texts.toDF("low", "left")
    right_blocks = block_texts.toDF("high", "right")
    pairs_with_texts = block_pairs.join(left_blocks, "low").join(right_blocks, "high")
    repartitioned = pairs_with_texts.repartition(
        get_task_count(block_pairs.sparkSession), "low", "high"
    )
    return repartitioned.select(
        "left", "right", (col("low") == col("high")).alias("same")
    ).mapInArrow(
        partial(_compare_tiles, shingle_sets),
        "text_id long, linked_to long, links long",
    )


def _compare_tiles(
    shingle_sets: ShingleSets, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right, is_same_block in zip(*batch.columns):
            left_ids, left_copies, left_texts = left.values.flatten()
            right_ids, right_copies, right_texts = right.values.flatten()
            left_ids = left_ids.to_numpy()
            right_ids = right_ids.to_numpy()
            adjacency = shingle_sets.link_matrix(
                left_texts.to_pylist(), right_texts.to_pylist()
            )
            adjacency &= left_ids[:, None] != right_ids
            left_links = adjacency @ right_copies.to_numpy()
            right_links = (
                left_copies.to_numpy() @ adjacency * (not is_same_block.as_py())
            )
            result = pa.record_batch(
                {
                    "text_id": np.concatenate((left_ids, right_ids)),
                    "linked_to": _min_reachable_ids(adjacency, left_ids, right_ids),
                    "links": np.concatenate((left_links, right_links)),
                }
            )
            yield result.filter(
                np.concatenate((adjacency.any(axis=1), adjacency.any(axis=0)))
            )


def _min_reachable_ids(
    adjacency: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray
) -> np.ndarray:
    """Return the smallest ID reachable from each row, then each column, of an adjacency matrix."""
    while True:
        col_ids = np.minimum(
            col_ids, np.where(adjacency, row_ids[:, None], col_ids).min(axis=0)
        )
        new_row_ids = np.where(adjacency, col_ids, row_ids[:, None]).min(axis=1)
        if np.array_equal(new_row_ids, row_ids):
            return np.concatenate((row_ids, col_ids))
        row_ids = new_row_ids
