"""Column expressions for document text, and exact deduplication of texts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    translate,
    unhex,
    when,
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def sha256(value: Column) -> Column:
    return unhex(sha2(value, 256))


def text_digest() -> Column:
    """Return the join key between documents and the output of ``deduplicate_texts``."""
    return sha256(text_or_empty())


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster, but equivalent only for ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text: text_id, digest, text, n_bytes, copies and first_id.

    ``first_id`` is the smallest doc_id with that text. Duplicates are aggregated before the
    shuffle, so a group of any size shuffles one row per task. ``text_id`` is compact and unique
    but non-deterministic, so materialize the result before using it.
    """
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return texts.withColumns(
        {
            "text_id": monotonically_increasing_id(),
            "digest": text_digest(),
            "n_bytes": octet_length("text"),
        }
    )
