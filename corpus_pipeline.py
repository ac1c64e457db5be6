"""Build a training mix from raw documents: filter, deduplicate, decontaminate and balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from thermcast.llm.decontamination import detect_contamination
from thermcast.llm.mixing import balance_mixture, materialize_sample
from thermcast.llm.near_duplicates import drop_near_duplicates
from thermcast.llm.quality import classify_quality
from thermcast.llm.repeats import text_outside_spans, find_repeated_spans
from thermcast.llm.tables import read, read_trusted_ids
from thermcast.llm.workspace import write_table
from thermcast.session import new_scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on trusted documents.

    Texts are scored in full and null text is treated as empty. Duplicate rows are all kept or
    all dropped.
    """
    return (
        classify_quality(docs, read_trusted_ids(spark, sf_dir))
        .filter("keep")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest doc_id per cluster of exact and near duplicates.

    Texts are compared in full, and identical rows count as duplicates.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), words=5, threshold=0.8
    ).select(DOCUMENT_COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes, and drop documents left blank as a result.

    Null, empty and shorter texts are unchanged. Spans shared by duplicate rows count as repeated.
    """
    has_repeats = size("spans") > 0
    return (
        find_repeated_spans(docs)
        .withColumn("text", text_outside_spans(col("text"), col("spans")))
        .withColumn(
            "n_chars", when(has_repeats, length("text")).otherwise(col("n_chars"))
        )
        .filter(~has_repeats | col("text").rlike(r"\S"))
        .select(DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item.

    Texts are searched in full. Null and empty texts are kept, and duplicate rows are all kept or
    all dropped.
    """
    flagged_df = detect_contamination(docs, read(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~col("contaminated")).select(DOCUMENT_COLUMNS)


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance sources, languages and topics. Adds topic, n_tokens and rate.

    Texts are counted in full, a null source or language is its own category, and duplicate rows
    get the same sampling decision.
    """
    return materialize_sample(balance_mixture(docs)).select(
        *DOCUMENT_COLUMNS, "topic", "n_tokens", "rate"
    )


STAGES = [
    ("quality_filter", keep_fluent),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("mixing", draw_mix),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the training mix.

    Each stage's result is written as Parquet to ``output_dir/NAME``, by default under the shared
    checkpoint directory, and the next stage reads it from there. Every stage accepts null values
    and empty tables, and treats null text as empty. Identical rows are deduplicated.
    """
    output_dir = output_dir or new_scratch_path(spark)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
