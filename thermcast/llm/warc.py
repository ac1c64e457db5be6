"""Build WARC records (ISO 28500) as rows, and read and write gzipped WARC files.

A record has two binary columns. ``header`` holds every byte before the payload: the WARC headers
and, for an HTTP message, the HTTP headers. ``payload`` holds the rest of the record's block.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring_index,
    when,
)

from thermcast.llm.texts import sha256
from thermcast.llm.workspace import checkpoint_result, step_settings
from thermcast.session import broadcast_if_small

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_HTTP_FIELDS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n\r?\n|\Z")
_BATCH_BYTES = 4 << 20


def build_warc_records(
    pages: DataFrame, fetched_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one record per row of ``pages`` (page_id, url, html), with the UTF-8 HTML as payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    page_id becomes a response, and the others become revisits that refer to it and have no payload.
    Rows tied on that ID are all responses, and a null ID sorts lowest. Null HTML becomes an empty
    payload, a null URL becomes ``about:blank``, and line breaks in URLs are escaped. Pages are
    never truncated, and empty input produces no records.
    """
    pages = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("html")
    ).withColumn("address", sha256(col("html")))
    duplicates_df = (
        pages.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("address")
        .agg(F.max("page_id").alias("original"), count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    pages = pages.join(
        broadcast_if_small(checkpoint_result(duplicates_df)), "address", "left"
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    payload = when(is_revisit, lit(b"")).otherwise(col("html"))
    http_header = concat(
        lit(_HTTP_FIELDS), octet_length("html").cast("string"), lit(2 * _LINE_END)
    )
    target_uri = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("page_id")),
        "WARC-Date": lit(f"{fetched_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(target_uri, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("html")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("original"))),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(payload),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws(_LINE_END, lit("WARC/1.1"), *lines, lit(""), http_header)
    return pages.select(header.cast("binary").alias("header"), payload.alias("payload"))


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID so that a retried task writes the same record."""
    digest = sha1(concat_ws(" ", page_id.cast("string"), F.hex("address")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def field(name: str) -> Column:
    """Extract a WARC field's value from the ``header`` column, or null if missing or empty."""
    warc_fields = substring_index(col("header").cast("string"), 2 * _LINE_END, 1)
    return nullif(
        regexp_extract(warc_fields, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), lit("")
    )


def write_warc(
    records: DataFrame, output_dir: str, records_per_file: int = 5000, level: int = 1
) -> None:
    """Write records to a new directory of WARC files, with one gzip member per record.

    Spark's text writer commits the files, so any storage backend works and a failed task leaves no
    partial file. The files are named ``part-*.txt`` but are in ``.warc.gz`` format.
    """

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["header"].to_pylist(), batch["payload"].to_pylist())
            members = [
                _gzip_without_last_byte(header + (payload or b""), level)
                for header, payload in rows
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    valid_df = records.select("header", "payload").dropna(subset="header")
    lines_df = valid_df.mapInArrow(compress_batches, "member binary").select(
        col("member").cast("string")
    )
    with step_settings(records.sparkSession):
        lines_df.write.option("maxRecordsPerFile", records_per_file).text(
            output_dir, lineSep="\0"
        )


def _gzip_without_last_byte(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. If that byte is nonzero, an
    empty member is appended first.
    """
    member = gzip.compress(record + _RECORD_END, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as (file, position, header, payload, problem) rows.

    A task holds one file's raw bytes in memory and decompresses them record by record. A truncated
    or corrupt file yields the records read so far, then one row with a ``problem`` and no content.
    """

    def parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _read_file_batches(file_path, content.as_py())

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(
        parse_files,
        "file string, position long, header binary, payload binary, problem string",
    )


def _read_file_batches(file_path: str, content: bytes) -> Iterator[pa.RecordBatch]:
    record_types = {
        "header": pa.binary(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
    schema = pa.schema({"file": pa.string(), "position": pa.int64(), **record_types})
    rows, buffered_bytes = [], 0
    for position, record in enumerate(_iter_records_or_error(content)):
        rows.append({"file": file_path, "position": position, **record})
        buffered_bytes += sum(map(len, record.values()))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _iter_records_or_error(content: bytes) -> Iterator[dict[str, bytes | str]]:
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.strip():
                yield _read_record(line, stream)
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}


def _read_record(version_line: bytes, stream: BinaryIO) -> dict[str, bytes]:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    lines = [version_line]
    while lines[-1].rstrip(b"\r\n"):
        lines.append(stream.readline())
    warc_header = b"".join(lines)
    if not (length_match := _CONTENT_LENGTH_PATTERN.search(warc_header)):
        raise ValueError("a record has no Content-Length")
    chunks, remaining_bytes = [], int(length_match[1])
    while remaining_bytes:
        chunks.append(stream.read(min(remaining_bytes, _BATCH_BYTES)))
        if not chunks[-1]:
            raise ValueError("the file ends inside a record")
        remaining_bytes -= len(chunks[-1])
    block = b"".join(chunks)
    payload_start = (
        _BLANK_LINE_PATTERN.search(block).end()
        if _HTTP_CONTENT_TYPE_PATTERN.search(warc_header)
        else 0
    )
    return {
        "header": warc_header + block[:payload_start],
        "payload": block[payload_start:],
    }
