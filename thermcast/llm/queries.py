"""Entry points that run each corpus operator on a directory of tables with production settings."""

from __future__ import annotations

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from thermcast.llm import byte_bpe, mixing, repeats, urls, warc
from thermcast.llm.alignment import align_tokenizers
from thermcast.llm.archive import ContentArchive, build_page_inventory
from thermcast.llm.decontamination import detect_contamination
from thermcast.llm.html_text import extract_text
from thermcast.llm.near_duplicates import cluster_near_duplicates
from thermcast.llm.neighbours import nearest_neighbours
from thermcast.llm.quality import classify_quality
from thermcast.llm.subwords import TokenizerFile
from thermcast.llm.tables import read_repartitioned_documents, read, read_trusted_ids
from thermcast.llm.texts import text_or_empty
from thermcast.llm.toxicity import score_toxicity
from thermcast.llm.workspace import Workspace

URL_RULES = [
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
]


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's matched words and benchmark items, using 10-gram overlap."""
    flagged = detect_contamination(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark")
    )
    item_list = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of every page."""
    return extract_text(read(spark, sf_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, export the archive as WARC files, and return an inventory of them."""
    records = warc.build_warc_records(
        read(spark, sf_dir, "pages"), datetime.now(timezone.utc)
    )
    with Workspace(spark) as workspace:
        archive = ContentArchive(spark, workspace.path())
        export_dir = workspace.path()
        archive.add(records)
        warc.write_warc(archive.records(), export_dir)
        return build_page_inventory(warc.read_warc(spark, export_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's removed and kept bytes after dropping all repeats of 200+ bytes."""
    spans = col("spans")
    n_removed = aggregate(
        spans, lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    return repeats.find_repeated_spans(read(spark, sf_dir, "documents")).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.cast("long").alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(repeats.bytes_outside_spans(text_or_empty(), spans), 256).alias(
            "kept_sha256"
        ),
    )


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of every 50th embedding."""
    vectors = read(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 50 == 0), k=5)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether ``URL_RULES`` allow or block each page, and by which rule."""
    verdicts = urls.apply_url_rules(
        read(spark, sf_dir, "pages"), urls.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels for testing."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    train_labels = read(spark, sf_dir, "labels").filter(~is_held_out)
    return score_toxicity(
        read_repartitioned_documents(spark, sf_dir), train_labels
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's perplexity and keep flag under a model of the trusted documents."""
    classified = classify_quality(
        read(spark, sf_dir, "documents"), read_trusted_ids(spark, sf_dir)
    )
    return classified.select("doc_id", "lang", "perplexity", "max_perplexity", "keep")


def balanced_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling probabilities that balance sources, languages and topics."""
    return mixing.balance_mixture(read_repartitioned_documents(spark, sf_dir)).select(
        "doc_id",
        "source",
        "lang",
        "topic",
        "n_tokens",
        col("rate").alias("probability"),
        (col("copies") > 0).alias("sampled"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents linked by at least 90% Jaccard similarity of three-word shingles."""
    clusters = cluster_near_duplicates(
        read(spark, sf_dir, "documents"), words=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its IDs and decoded text."""
    path = _tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    vocabulary = byte_bpe.Vocabulary.read(path)
    token_ids = col("token_ids")
    return byte_bpe.encode(
        read_repartitioned_documents(spark, sf_dir), vocabulary
    ).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(byte_bpe.as_uint32(token_ids, vocabulary), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def token_alignment(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, with alignment frequency stats."""
    tokenizer_a, tokenizer_b = (
        TokenizerFile.read(_tokenizer_path(tokenizer_dir, filename))
        for filename in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    docs = read_repartitioned_documents(spark, sf_dir).select("doc_id", "text")
    return align_tokenizers(docs, tokenizer_a, tokenizer_b).documents.select(
        "doc_id",
        size("a_ids").cast("long").alias("n_a"),
        size("b_ids").cast("long").alias("n_b"),
        "n_groups",
        size("link_a").cast("long").alias("n_links"),
        "n_best",
        "count_sum",
        when(col("groups") == "", "")
        .otherwise(sha2("groups", 256))
        .alias("groups_sha256"),
    )
