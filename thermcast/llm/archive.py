"""A content-addressed store for WARC records that deduplicates payloads and preserves headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    sha1,
    when,
)

from thermcast.llm.texts import sha256
from thermcast.llm.warc import field
from thermcast.llm.workspace import checkpoint_result, write_table
from thermcast.sources.folders import Directory

_TABLE_SCHEMAS = {
    "payloads": "address binary, payload binary",
    "headers": "file string, position long, header binary, address binary",
}


class ContentArchive:
    """A directory with ``payloads`` and ``headers`` Parquet tables, joined on SHA-256 address."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Directory(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read the ``payloads`` or ``headers`` table. Both are empty in a new archive."""
        paths = [f"{self._folder.uri}/{name}"] if self._folder.has(name) else []
        return self._spark.read.schema(_TABLE_SCHEMAS[name]).parquet(*paths)

    def add(self, records: DataFrame) -> None:
        """Append ``records`` (header, payload), including their file and position if present.

        Payloads are deduplicated by byte comparison before the shuffle. They are written first, so
        an interrupted job leaves no orphaned headers and can be rerun. Rows with a null header are
        dropped, null payloads are stored as empty, and duplicate records are preserved.
        Concurrent writers are not supported.
        """
        dtypes = dict(records.dtypes)
        source_cols = (
            (col(name) if dtypes.get(name) == dtype else lit(None).cast(dtype)).alias(
                name
            )
            for name, dtype in (("file", "string"), ("position", "bigint"))
        )
        payload = coalesce("payload", lit(b"")).alias("payload")
        records = records.dropna(subset="header").select(
            *source_cols, "header", payload
        )
        address = sha256(col("payload")).alias("address")

        payloads = records.select(address, "payload").distinct()
        if self._folder.has("payloads"):
            payloads = payloads.join(self.table("payloads"), "address", "left_anti")
        write_table(payloads, f"{self._folder.uri}/payloads", "append")
        headers = records.select("file", "position", "header", address)
        write_table(headers, f"{self._folder.uri}/headers", "append")

    def records(self) -> DataFrame:
        """Return the file, position, header and payload of every record, byte for byte as added.

        Payloads are verified against their address. A missing or corrupt payload raises an error.
        """
        joined = self.table("headers").join(self.table("payloads"), "address", "left")
        integrity_error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("address"))
        )
        checksum_matches = sha256(col("payload")) == col("address")
        payload = (
            when(checksum_matches, col("payload"))
            .otherwise(integrity_error)
            .alias("payload")
        )
        return joined.select("file", "position", "header", payload)


def build_page_inventory(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type, refers_to and url for each page.

    Size and SHA-1 are computed from the payload itself. A revisit record takes them from the
    response it ``refers_to``, and they are null if that response is not in ``records``.
    """
    pages = checkpoint_result(
        records.select(
            field("Page-ID").try_cast("long").alias("page_id"),
            field("WARC-Type").alias("record_type"),
            field("WARC-Target-URI").alias("url"),
            coalesce(field("WARC-Refers-To"), field("WARC-Record-ID")).alias("holder"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = pages.filter(~is_revisit).select(
        "holder", col("page_id").alias("original"), *payload_cols
    )
    return (
        pages.drop(*payload_cols)
        .join(originals.distinct(), "holder", "left")
        .withColumn("refers_to", when(is_revisit, col("original")))
        .select("page_id", *payload_cols, "record_type", "refers_to", "url")
    )
