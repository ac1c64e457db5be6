"""Candidate generation for set similarity joins by partitioning and allocation (Deng et al., 2015).

If two sets differ in at most H shingles, any H + 1 segment probes yield at least one match. Each
segment supports two probes: first for identical segments, then for segments that differ by one
shingle, found via one-deletion neighbourhoods. Each set uses the probes with the shortest posting
lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from thermcast.llm.shingles import ENTRY_SCHEMA, VISIT_SCHEMA, ShingleSets
from thermcast.llm.workspace import Workspace


def build_band_signatures(texts: DataFrame, shingle_sets: ShingleSets) -> DataFrame:
    """Return one row of signatures per (text, band) pair, keyed by a compact ``visit`` ID."""
    band_signatures = texts.select("text_id", "text").mapInArrow(
        shingle_sets.visits, VISIT_SCHEMA
    )
    return band_signatures.withColumn(
        "visit", 2 * col("text_id") + col("member").cast("long")
    )


def build_candidate_lists(
    workspace: Workspace,
    texts: DataFrame,
    band_signatures: DataFrame,
    shingle_sets: ShingleSets,
) -> DataFrame:
    """Return the probed posting lists as (list, visit, text_id, centrality, probing).

    For any two similar texts, one is ``probing`` a list that contains the other. The lists are not
    expanded into pairs. ``centrality`` is high when many other texts share a text's segments.
    """
    candidates = workspace.table(_drop_isolated_visits(band_signatures))
    candidate_texts = candidates.join(texts, "text_id").select(
        "visit", "member", "band", "text"
    )
    entries = workspace.table(
        candidate_texts.mapInArrow(shingle_sets.entries, ENTRY_SCHEMA)
    )
    shared_entries = workspace.table(
        entries.join(workspace.table(_posting_list_lengths(entries)), "signature")
    )
    shared_entries = shared_entries.join(
        candidates.select("visit", "text_id", "spare"), "visit"
    )
    centrality = F.sum(when(~col("deleted"), col("wholes")).otherwise(0))
    shared_entries = workspace.table(
        shared_entries.withColumn(
            "centrality", centrality.over(Window.partitionBy("visit"))
        )
    )

    columns = ["list", "visit", "text_id", "centrality"]
    probes = workspace.table(
        _select_cheapest_probes(shared_entries).select(
            *columns, lit(True).alias("probing")
        )
    )
    postings = shared_entries.filter("member").withColumn(
        "list", _posting_list_id(col("deleted"))
    )
    probed_postings = postings.join(
        probes.select("list").distinct(), "list", "left_semi"
    )
    return probes.union(probed_postings.select(*columns, lit(False).alias("probing")))


def _drop_isolated_visits(band_signatures: DataFrame) -> DataFrame:
    """Drop (text, band) rows with more unique segments than a similar text could differ in.

    This applies the pigeonhole principle to zero-cost probes, and avoids generating one-deletion
    neighbourhoods for most of the corpus.
    """
    signatures = band_signatures.select(
        "visit", explode("signatures").alias("signature")
    )
    signature_counts = signatures.groupBy("signature").agg(
        count("*").alias("n"), F.min("visit").alias("visit")
    )
    unique_segment_counts = (
        signature_counts.filter(col("n") == 1).groupBy("visit").count()
    )
    return (
        band_signatures.drop("signatures")
        .join(unique_segment_counts, "visit", "left")
        .filter(coalesce("count", lit(0)) <= col("reach"))
    )


def _posting_list_lengths(entries: DataFrame) -> DataFrame:
    """Count band members' whole-segment and one-deletion entries for each signature.

    Only signatures that can produce a match are kept: those with at least two entries, including
    at least one whole segment.
    """
    is_member = col("member")
    is_deletion = col("deleted")
    counts = entries.groupBy("signature").agg(
        count_if(is_member & ~is_deletion).alias("wholes"),
        count_if(is_member & is_deletion).alias("deletions"),
        ((count("*") > 1) & bool_or(~is_deletion)).alias("meets"),
    )
    return counts.filter("meets").drop("meets")


def _posting_list_id(is_deletion: Column) -> Column:
    return xxhash64("signature", is_deletion)


def _select_cheapest_probes(shared_entries: DataFrame) -> DataFrame:
    """Select the posting lists to probe per ``visit``, skipping its ``spare`` costliest probes."""

    def build_lookup(distance: int, in_deletion_list: bool, cost: Column) -> Column:
        list_id = _posting_list_id(lit(in_deletion_list)).alias("list")
        return struct(lit(distance).alias("distance"), list_id, cost.alias("cost"))

    exact_lookup = build_lookup(0, False, col("wholes") - col("member").cast("long"))
    superset_lookup = build_lookup(1, True, col("deletions"))
    subset_lookup = build_lookup(1, False, col("wholes"))
    entry_lookups = when(col("deleted"), array(subset_lookup)).otherwise(
        array(exact_lookup, superset_lookup)
    )
    lookups = shared_entries.repartition("visit").select("*", inline(entry_lookups))

    def segment_cost_at(distance: int) -> Column:
        cost = when(col("distance") == distance, col("cost")).otherwise(0)
        return F.sum(cost).over(Window.partitionBy("visit", "segment"))

    # A segment's distance-1 probe requires its exact probe, so it must never rank as cheaper.
    probe_cost = greatest(segment_cost_at(0), col("distance") * segment_cost_at(1))
    cost_desc_window = Window.partitionBy("visit").orderBy(
        desc("price"), desc("segment"), desc("distance")
    )
    return (
        lookups.withColumn("price", probe_cost)
        .filter(col("price") > 0)
        .withColumn("rank", dense_rank().over(cost_desc_window))
        .filter((col("rank") > col("spare")) & (col("cost") > 0))
    )
