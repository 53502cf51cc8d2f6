"""Read and write WARC 1.1 archives, storing each payload once and its duplicates as revisit records.

Each page is a row with ``page_id``, ``url`` and a binary ``payload``. Optional columns are ``date`` (a string in
``WARC-Date`` format) and ``http_head`` (the binary HTTP headers that precede the payload). Each record is a separate
gzip member, as the standard recommends, and stores its page ID in the extension field ``WARC-Page-ID``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    md5,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.llm.batches import SLICE_BYTES, to_record_batch, map_slices, store
from tablewright.operators.joins import lookup_join
from tablewright.schema import runtime_schema
from tablewright.storage import Location

# Below this payload size, a revisit record's extra headers take more space than the payload itself.
MIN_REVISIT_PAYLOAD_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
COMPRESSION_LEVEL = 3

# Spark's text writer provides atomic task commits on any file system, but appends a line separator to each row. A gzip
# member under 16 MiB ends with a zero byte, so that byte is stripped and written back as the separator.
_MAX_GZIP_MEMBER_BYTES = (1 << 24) - 1
_GZIP_MEMBER_TERMINATOR = "\0"

_PARSED_COLUMNS = "fields map<string, string>, http_head binary, payload binary"


def write_archives(
    pages_df: DataFrame, output_dir: str, records_per_file: int = 5000
) -> str:
    """Write one record per row to ``.warc.gz`` files in a new subdirectory of ``output_dir`` and return its URI.

    Among pages that share a payload of at least ``MIN_REVISIT_PAYLOAD_BYTES``, the one with the smallest ID (nulls
    last, ties broken by URL and date) is written as a response and the rest as revisits. Duplicate rows produce
    identical records. A null payload defaults to empty, a null URL to ``about:blank`` and a null date to the current
    time. Extra columns are ignored. Payloads are never truncated, and empty input produces an archive with no records.

    To find the originals, only headers are shuffled by digest, after map-side aggregation.
    """
    pages_df = _fill_page_defaults(pages_df)
    capture = struct(isnull("page_id").alias("unnamed"), "page_id", "url", "date")
    eligible_df = pages_df.where(octet_length("payload") >= MIN_REVISIT_PAYLOAD_BYTES)
    digests_df = eligible_df.groupBy("digest").agg(
        F.min(capture).alias("original"), count("*").alias("copies")
    )
    originals_df = store(digests_df.where("copies > 1").drop("copies"))
    joined_df = lookup_join(
        pages_df.withColumn("capture", capture), originals_df, ["digest"], "left"
    )

    members_df = map_slices(
        joined_df.select(_record()), _compress_records, "member binary"
    )
    archive_dir = Location(pages_df.sparkSession, output_dir).new_folder("archive")
    writer = members_df.select(col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.mode("append").text(
        archive_dir.uri, compression="none", lineSep=_GZIP_MEMBER_TERMINATOR
    )
    for name in archive_dir.file_names():
        if name.endswith(".txt"):
            (archive_dir / name).publish_as(
                archive_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )
    return archive_dir.uri


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read response and revisit records from all ``.warc`` and ``.warc.gz`` files. A corrupt file fails the job.

    Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``refers_to_record``, the declared
    ``payload_digest``, ``http_head`` and ``payload`` (empty for revisits). Each task holds the raw bytes of an
    entire file in memory.
    """
    schema = runtime_schema(_PARSED_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for records in _iter_record_batches(path.as_py(), content.as_buffer()):
                    yield to_record_batch(
                        list(zip(*records, strict=True)), arrow_schema
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    records_df = files_df.select("path", "content").mapInArrow(parse_files, schema)
    return records_df.selectExpr(
        "fields['warc-record-id'] AS record_id",
        "fields['warc-type'] AS record_type",
        "try_cast(fields['warc-page-id'] AS bigint) AS page_id",
        "fields['warc-target-uri'] AS url",
        "fields['warc-date'] AS date",
        "fields['warc-refers-to'] AS refers_to_record",
        "fields['warc-payload-digest'] AS payload_digest",
        "http_head",
        "payload",
    ).where("record_type IN ('response', 'revisit')")


def resolve_revisits(records: DataFrame, **exprs: Column) -> DataFrame:
    """Join each revisit to a response on payload digest and add the response's ``page_id`` as ``refers_to``.

    Each keyword argument defines a column computed from a response's ``payload`` and copied to its revisits. The
    default is the payload itself. Only the requested values are retained, so requesting sizes or digests avoids
    transferring payloads. If several responses match, the one with the smallest page ID is used. Unmatched
    revisits get nulls.
    """
    exprs = exprs or {"payload": col("payload")}
    is_response = col("record_type") == "response"
    computed_df = records.withColumns(
        {name: when(is_response, expr) for name, expr in exprs.items()}
    )
    materialized_df = store(
        computed_df if "payload" in exprs else computed_df.drop("payload")
    )
    responses_df = materialized_df.where(is_response)
    revisits_df = materialized_df.where(~is_response).drop(*exprs)

    matched_df = lookup_join(
        responses_df,
        store(revisits_df.select("payload_digest").distinct()),
        ["payload_digest"],
    )
    first = F.min(
        struct(
            isnull("page_id").alias("unnamed"),
            col("page_id").alias("refers_to"),
            *exprs,
        )
    )
    originals_df = (
        matched_df.groupBy("payload_digest")
        .agg(first.alias("first"))
        .select("payload_digest", "first.*")
    )
    resolved_df = lookup_join(
        revisits_df, store(originals_df.drop("unnamed")), ["payload_digest"], "left"
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def deduplicate_archives(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Rewrite archives with new record IDs, deduplicating payloads across all of them.

    The job fails if a revisit has no matching response in the input, since its payload would be lost.
    """
    error = raise_error(
        concat_ws(" ", lit("no response for the revisit record"), "record_id")
    )
    pages_df = resolve_revisits(read_archives(spark, input_dir)).withColumn(
        "payload", coalesce("payload", error)
    )
    return write_archives(pages_df, output_dir)


def _fill_page_defaults(pages_df: DataFrame) -> DataFrame:
    def column_or_default(name: str, default: Column) -> Column:
        return (coalesce(name, default) if name in pages_df.columns else default).alias(
            name
        )

    payload = coalesce(col("payload").cast("binary"), lit(b""))
    header_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    # Percent-encode line breaks in the URL, which would otherwise terminate the header field.
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return pages_df.select(
        "page_id",
        coalesce(url, lit(UNKNOWN_URL)).alias("url"),
        column_or_default(
            "date", lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
        ),
        column_or_default(
            "http_head",
            format_string(header_template, octet_length(payload)).cast("binary"),
        ),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )


def _record() -> Column:
    capture = col("capture")
    original = col("original")
    is_revisit = coalesce(capture != original, lit(False))
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original.url),
        "WARC-Refers-To-Date": when(is_revisit, original.date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines)
    return concat(
        header.cast("binary"), lit(b"\r\n\r\n"), block, lit(b"\r\n\r\n")
    ).alias("record")


def _record_id(capture: Column) -> Column:
    """Derive a name-based UUID so revisits can reference their original and task retries write the same IDs."""
    hex_digest = md5(concat(to_json(capture), "digest"))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _compress_records(records: pa.Array) -> list[list[bytes]]:
    def gzip_record(record: bytes) -> bytes:
        chunks = (
            record[start : start + _MAX_GZIP_MEMBER_BYTES]
            for start in range(0, len(record), _MAX_GZIP_MEMBER_BYTES)
        )
        return b"".join(
            gzip.compress(chunk, COMPRESSION_LEVEL, mtime=0) for chunk in chunks
        )

    return [
        [
            gzip_record(record).removesuffix(_GZIP_MEMBER_TERMINATOR.encode())
            for record in records.to_pylist()
        ]
    ]


def _iter_record_batches(path: str, content: pa.Buffer) -> Iterator[list[tuple]]:
    raw_stream = pa.BufferReader(content)
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=raw_stream, mode="rb")
        if path.endswith(".gz")
        else raw_stream
    )
    records, batch_bytes = [], 0
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
        fields = _read_header_fields(stream)
        content_length = int(fields.get("content-length", -1))
        if (
            content_length < 0
            or len(block := stream.read(content_length)) < content_length
        ):
            raise ValueError(
                f"{path}: record {fields.get('warc-record-id')} is cut short"
            )
        records.append((fields, *_split_content_block(fields, block)))
        batch_bytes += content_length + 1000
        if batch_bytes >= SLICE_BYTES:
            yield records
            records, batch_bytes = [], 0
    if records:
        yield records


def _read_header_fields(stream: io.BufferedReader) -> dict[str, str]:
    """Parse header fields up to the first blank line, lowercasing names and unfolding continuation lines."""
    fields, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _split_content_block(
    fields: dict[str, str], block: bytes
) -> tuple[bytes | None, bytes]:
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    headers, separator, payload = block.partition(b"\r\n\r\n")
    return headers + separator, payload
