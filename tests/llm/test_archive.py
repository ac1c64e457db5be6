import gzip
import hashlib
import zlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull, lit

from tests.llm.made_up import sorted_tuples, with_conflicting_columns
from thermcast.llm.archive import ContentArchive, build_page_inventory
from thermcast.llm.warc import build_warc_records, read_warc, write_warc

NOON = datetime(2025, 2, 14, 12, tzinfo=timezone.utc)


def record(block, content_type=b"application/http"):
    """Build a synthetic third-party WARC record with non-canonical header formatting."""
    header = (
        b"WARC/1.0\r\ncontent-type:  %b\r\nX-Odd: \xff\r\ncontent-length: %d\r\n"
        % (content_type, len(block))
    )
    return header + b"\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "s" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nPage-ID: 7\r\n\r\n\0"
    htmls = [
        (1, large_html),
        (9, large_html),
        (9, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
        (4, None),
        (5, warc_like_html),
    ]
    rows = [
        (page_id, None if page_id == 4 else "http://a/\r\nPage-ID: 0", html)
        for page_id, html in htmls
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    archive = ContentArchive(spark, f"{tmp_path}/store")

    archive.add(build_warc_records(pages, NOON))
    write_warc(archive.records(), f"{tmp_path}/out")
    actual = (
        build_page_inventory(read_warc(spark, f"{tmp_path}/out")).drop("url").collect()
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        type_and_ref = ("revisit", 9) if page_id in (1, None) else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    assert sorted_tuples(actual) == sorted_tuples(
        build_expected_row(*row) for row in htmls
    )
    assert archive.table("payloads").count() == 4


def test_third_party_warc_files_round_trip_byte_for_byte(spark, tmp_path):
    binary = bytes(range(256))
    records = [
        record(b"HTTP/1.0 200 OK\nA: b\n\n" + binary),
        record(binary, b"image/png"),
        record(b"GET / HTTP/1.1\r\n"),
        record(b"\0" * (17 << 20), b"application/octet-stream"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[:3]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    archive = ContentArchive(spark, f"{tmp_path}/store")
    assert archive.records().isEmpty()

    for name in ("a.warc", "b.warc.gz"):
        archive.add(read_warc(spark, f"{tmp_path}/{name}"))
    write_warc(
        archive.records().repartition(1).sortWithinPartitions("file", "position"),
        f"{tmp_path}/out",
    )

    (written,) = (path.read_bytes() for path in (tmp_path / "out").glob("part-*"))
    assert gzip.decompress(written) == b"".join(records[:3] + records)
    assert zlib.decompressobj(wbits=31).decompress(written) == records[0]
    assert archive.table("payloads").count() == 3


def test_corrupt_file_yields_valid_records_and_an_error_row(spark, tmp_path):
    valid_record = record(b"payload", b"text/plain")
    corrupt_suffixes = [valid_record[:-7], b"no record", b"WARC/1.1\r\n\r\n"]
    for i, suffix in enumerate(corrupt_suffixes):
        (tmp_path / f"{i}.warc").write_bytes(valid_record + suffix)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:30]
    )

    rows = (
        read_warc(spark, str(tmp_path))
        .select("position", "payload", isnull("problem"))
        .collect()
    )

    assert sorted_tuples(rows) == [(0, b"payload", True)] * 4 + [(1, None, False)] * 4


def test_payload_checksum_mismatch_raises(spark, tmp_path):
    archive = ContentArchive(spark, f"{tmp_path}/sound")
    archive.add(
        spark.createDataFrame([(b"h", b"payload")], "header binary, payload binary")
    )
    archive.table("headers").write.parquet(f"{tmp_path}/rotten/headers")
    corrupt_df = archive.table("payloads").withColumn("payload", lit(b"paylaod"))
    corrupt_df.write.parquet(f"{tmp_path}/rotten/payloads")

    with pytest.raises(PySparkException, match="damaged payload"):
        ContentArchive(spark, f"{tmp_path}/rotten").records().collect()
