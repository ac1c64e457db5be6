"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
)

from thermcast.llm.phrase_index import PhraseIndex, split_words
from thermcast.llm.texts import text_digest, text_or_empty
from thermcast.llm.workspace import Workspace, left_join_results, checkpoint_result


def extract_item_ngrams(items: DataFrame, window: int) -> DataFrame:
    """Return (item_id, phrase) for each n-gram of ``window`` words. A shorter item is one phrase."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    tokenized = items.select("item_id", split_words(text_or_empty()).alias("words"))
    starts = sequence(lit(1), greatest(lit(1), size("words") - (window - 1)))
    return (
        tokenized.filter(size("words") > 0)
        .withColumn("first", explode(starts))
        .select("item_id", F.slice("words", col("first"), lit(window)).alias("phrase"))
    )


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Annotate ``docs`` (doc_id, text) with their overlap with benchmark ``items`` (item_id, text).

    ``n_words`` is the document's word count and ``n_hit`` the number of words that are part of a
    matching item n-gram; ``slop`` allows that many extra words within a match. ``item_ids`` lists
    the distinct matched items in sorted order, and ``contaminated`` flags documents with any match.
    Pass a stored ``index`` of the same documents to check more benchmarks without rebuilding it.

    Texts and items that are null or have no words match nothing. An item with a null id counts
    towards ``n_hit`` but is omitted from ``item_ids``. Duplicate documents get the same result.
    Texts are never truncated, and empty input gives empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = index or PhraseIndex.build(docs, workspace.path())
        ngrams = extract_item_ngrams(items, window).distinct()
        matches = index.search(ngrams, slop)
        hit_positions = matches.select("digest", explode("positions")).distinct()
        matched_items = (
            matches.select("digest", "phrase").distinct().join(ngrams, "phrase")
        )
        overlap_stats = checkpoint_result(
            index.word_counts()
            .join(
                hit_positions.groupBy("digest").agg(count("*").alias("n_hit")),
                "digest",
                "left",
            )
            .join(
                matched_items.groupBy("digest").agg(
                    collect_set("item_id").alias("item_ids")
                ),
                "digest",
                "left",
            )
        )
    return left_join_results(docs, text_digest(), overlap_stats, "digest").withColumns(
        {
            "n_words": coalesce("n_words", lit(0)),
            "n_hit": coalesce("n_hit", lit(0)),
            "item_ids": sort_array(coalesce("item_ids", array())),
            "contaminated": col("n_hit").isNotNull(),
        }
    )
