from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tablewright.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import make_df
from tests.support import collect_multiset, fail_first_attempt

COLUMNS = "page_id bigint, url string, payload binary"
SHARED_PAYLOAD = "<p>é</p>".encode() * 20
# Synthetic payload that mimics the boundary between two WARC records.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00\x1f\x8b\xff"


def list_archive_files(archive_dir: str) -> list[Path]:
    return sorted(Path(archive_dir.removeprefix("file:")).glob("*.warc.gz"))


def read_resolved_records(spark, archive_dir: str) -> Counter:
    return collect_multiset(
        resolve_revisits(read_archives(spark, archive_dir)).select(
            "page_id", "record_type", "refers_to", "payload"
        )
    )


def test_duplicates_become_revisits_and_payloads_round_trip(
    spark, tmp_path, either_join
):
    responses = [
        (2, SHARED_PAYLOAD),
        (2, SHARED_PAYLOAD),
        (30, b"a" * 99),
        (31, b"a" * 99),
        (32, b"b" * 100),
    ]
    responses += [(34, b""), (35, WARC_LIKE_PAYLOAD)]
    revisits = [
        *((page_id, 2, SHARED_PAYLOAD) for page_id in (*range(3, 20), None)),
        (33, 32, b"b" * 100),
    ]
    rows = [(row[0], "http://a.test/", row[-1], 0) for row in responses + revisits]
    rows += [(40, None, None, 0), (41, "http://a.test/\r\nWARC-Type: revisit", b"x", 0)]
    archive_dir = write_archives(
        fail_first_attempt(make_df(spark, rows, f"{COLUMNS}, digest int")),
        str(tmp_path),
    )
    expected = [
        (page_id, "response", None, payload)
        for page_id, payload in [*responses, (40, b""), (41, b"x")]
    ]
    assert read_resolved_records(spark, archive_dir) == Counter(
        expected + [(page_id, "revisit", *rest) for page_id, *rest in revisits]
    )


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    pages_df = make_df(
        spark,
        [(page_id, f"http://a.test/{page_id}", SHARED_PAYLOAD) for page_id in range(7)],
        COLUMNS,
    )
    files = list_archive_files(
        write_archives(pages_df.coalesce(1), str(tmp_path), records_per_file=3)
    )
    records = {}
    for file in files:
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                decompressor.eof
                and version == "WARC/1.1"
                and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            )
            assert re.fullmatch(
                r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
            )
            assert (
                fields["WARC-Payload-Digest"]
                == f"sha256:{hashlib.sha256(SHARED_PAYLOAD).hexdigest()}"
            )
            assert (SHARED_PAYLOAD in block) == (fields["WARC-Type"] == "response")
            records[fields["WARC-Record-ID"]] = fields
    original_ids = [
        records[record["WARC-Refers-To"]]["WARC-Page-ID"]
        for record in records.values()
        if "WARC-Refers-To" in record
    ]
    assert (len(files), len(records), original_ids) == (3, 7, ["0"] * 6)


def test_payload_larger_than_one_gzip_member_round_trips(spark, tmp_path):
    pages_df = spark.sql(
        "SELECT id AS page_id, 'u' AS url, repeat(id || '123456789', 1700000) AS payload FROM range(1)"
    )
    records_df = read_archives(spark, write_archives(pages_df, str(tmp_path)))
    assert collect_multiset(records_df.selectExpr("md5(payload)")) == collect_multiset(
        pages_df.selectExpr("md5(payload)")
    )


def make_external_record(
    page_id: int, record_type: str, payload: bytes, digest: str = "sha1:SAME"
) -> bytes:
    block = b"HTTP/1.1 404 Not Found\r\n\r\n" + payload
    header = (
        f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Page-ID: {page_id}\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Type: application/http;\r\n msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_external_archives_are_deduplicated_across_files(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(
        make_external_record(9, "request", b"")
        + make_external_record(5, "response", SHARED_PAYLOAD)
    )
    warc_bytes = make_external_record(1, "revisit", b"") + make_external_record(
        7, "response", SHARED_PAYLOAD, "md5:OTHER"
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(warc_bytes))
    output_dir = deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))
    expected = [
        (1, "response", None, SHARED_PAYLOAD),
        (5, "revisit", 1, SHARED_PAYLOAD),
        (7, "revisit", 1, SHARED_PAYLOAD),
    ]
    assert read_resolved_records(spark, output_dir) == Counter(expected)
    metadata = collect_multiset(
        read_archives(spark, output_dir).select("date", "http_head")
    )
    assert metadata == {("2020-01-02T03:04:05Z", b"HTTP/1.1 404 Not Found\r\n\r\n"): 3}


def test_missing_payloads_and_truncated_files_raise_errors(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(make_external_record(1, "revisit", b""))
    assert read_resolved_records(spark, str(tmp_path)) == {
        (1, "revisit", None, None): 1
    }
    with pytest.raises(PySparkException, match="no response for the revisit"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "out"))
    (tmp_path / "b.warc").write_bytes(
        make_external_record(2, "response", SHARED_PAYLOAD)[:-30]
    )
    with pytest.raises(PySparkException, match="cut short"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_table_writes_empty_archive(spark, tmp_path):
    assert not read_resolved_records(
        spark, write_archives(make_df(spark, [], COLUMNS), str(tmp_path))
    )
