"""Read and write WARC archives, with support for segmented records and chunked payloads.

A large record may be split into an initial segment and continuation records spread across files. The reader groups
segments by origin ID, sorts them by segment number, and checks that none are missing before it decodes the payload's
transfer encoding.
"""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from flagfall.errors import MissingInputError
from flagfall.llm.parcels import Batches
from flagfall.llm.tables import deduplicate_by_id, settled, with_group_totals
from flagfall.llm.texts import SLICE_BYTES, bounded_slices
from flagfall.llm.warc_format import (
    FormatError,
    decode_chunks,
    encode_chunks,
    format_record,
    parse_http,
    parse_records,
)
from flagfall.operators.joins import broadcast_if_small
from flagfall.session import run_concurrently
from flagfall.sources import filesystem

PAGE_URN = "urn:flagfall:page:"
URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n%b\r\n\r\n"
# Maximum record content per archive, since a single task reads each archive in full.
ARCHIVE_BYTES = 128 << 20
# Matches entries that only exist until a write completes: uncommitted task output and part files not yet renamed.
UNCOMMITTED_FILE_PATTERN = re.compile(r"_temporary|part-\d+-[0-9a-f-]{36}-c\d+\.txt")

SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "n_segments": pa.int32(),
        "status": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class ArchiveLayout(NamedTuple):
    """Maximum block size per record, HTTP chunk size, and minimum payload size for deduplication."""

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 4 << 10
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    output_dir: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``*.warc.gz`` files in a new directory.

    Payloads of at least ``layout.min_revisit_bytes`` are deduplicated: the page with the lowest ID is written as a
    response record and the rest as revisit records. Each record ID is ``PAGE_URN`` followed by the page ID. Null HTML
    becomes an empty payload and a null URL becomes ``about:blank``. Rows with a null ``page_id`` are dropped, and for
    duplicate IDs the row with the greatest (HTML, URL) is kept. Long pages are segmented, never truncated. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    date = (
        (captured or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = deduplicate_by_id(pages, "page_id", "html", "url").select(
        "page_id", col("url").cast("string"), payload
    )
    dedup_candidates = pages.filter(length("payload") >= layout.min_revisit_bytes)
    digests = settled(
        dedup_candidates.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals = with_group_totals(
        digests, ["digest"], ["page_id"], original=(F.min, "page_id")
    )
    revisits = settled(
        originals.filter("original != page_id").select("page_id", "original")
    )
    pages_with_originals = pages.join(
        broadcast_if_small(revisits, revisits.count()), "page_id", "left"
    )

    def serialize(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["payload"]):
                members = (
                    member
                    for page in batch[row_slice].to_pylist()
                    for member in _format_page_records(layout, date, **page)
                )
                yield pa.record_batch(
                    {
                        "member": pa.array(
                            [member[:-1] for member in members], pa.binary()
                        )
                    }
                )

    # Spark's text writer supports any file system, commits each task once, and writes string bytes unchanged.
    # Its mandatory line separator restores the last byte of each gzip member, which is 0 for records under 16 MiB.
    members = pages_with_originals.mapInArrow(serialize, "member binary").select(
        col("member").cast("string")
    )
    members.write.option(
        "maxRecordsPerFile", ARCHIVE_BYTES // layout.segment_bytes
    ).text(output_dir, "none", lineSep="\0")
    spark = pages.sparkSession
    part_paths = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in filesystem.list_data_files(spark, output_dir)
    ]
    run_concurrently(
        spark,
        lambda path: filesystem.rename(spark, f"{path}.txt", f"{path}.warc.gz"),
        part_paths,
    )


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``*.warc`` and ``*.warc.gz`` files into one ``RECORD_SCHEMA`` row per logical record.

    ``status`` is ``ok`` for valid records. Invalid records have no payload and one of these codes: ``missing_segment``,
    ``conflicting_segments``, ``wrong_total_length``, ``broken_chunks`` or ``wrong_digest``. Duplicate segments count
    once. A corrupt file produces a ``broken_archive`` row with its path in ``url``. Revisit records have no payload
    but report their declared size and digest. A segment without an origin ID is treated as a separate record.

    Files are scanned twice, once for unsegmented records and once for segments, so that only segments are shuffled.
    One compressed file and one record must fit in task memory. Raises ``MissingInputError`` if the directory contains
    incomplete output from ``write_archives``.
    """
    if any(
        map(UNCOMMITTED_FILE_PATTERN.fullmatch, filesystem.list_names(spark, input_dir))
    ):
        raise MissingInputError(
            f"The archives in {input_dir} were not written to the end."
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(filesystem.literal_path(input_dir)).select("path", "content")
    unsegmented = files.mapInArrow(
        lambda batches: _to_batches(_read_unsegmented_records(batches), RECORD_SCHEMA),
        from_arrow_schema(RECORD_SCHEMA),
    )
    segments = files.mapInArrow(
        lambda batches: _to_batches(_read_segments(batches), SEGMENT_SCHEMA),
        from_arrow_schema(SEGMENT_SCHEMA),
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    return unsegmented.union(
        sorted_segments.mapInArrow(
            lambda batches: _to_batches(_reassemble_records(batches), RECORD_SCHEMA),
            unsegmented.schema,
        )
    )


def _format_page_records(
    layout: ArchiveLayout,
    date: str,
    page_id: int,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> Iterator[bytes]:
    record_id = f"<{PAGE_URN}{page_id}>"
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_PUNCTUATION),
    }
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    block = HTTP_HEAD % (b"Content-Length: %d" % len(payload))
    if original is not None:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{original}>"
    elif len(payload) > layout.chunk_bytes:
        block = HTTP_HEAD % b"Transfer-Encoding: chunked" + encode_chunks(
            payload, layout.chunk_bytes
        )
    else:
        block += payload

    segment_starts = range(0, len(block), layout.segment_bytes)
    for number, start in enumerate(segment_starts, 1):
        if number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{PAGE_URN}{page_id}:{number}>",
                **common_fields,
            }
            fields["WARC-Segment-Origin-ID"] = record_id
        if len(segment_starts) > 1:
            fields["WARC-Segment-Number"] = number
        if number == len(segment_starts) > 1:
            fields["WARC-Segment-Total-Length"] = len(block)
        member = format_record(fields, block[start : start + layout.segment_bytes])
        if member[-1]:
            raise ValueError(
                f"A record of page {page_id} exceeds 16 MiB; choose smaller segments."
            )
        yield member


def _iter_rows(batches: Batches) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _to_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, assuming the schema's last column dominates the row size."""
    buffer = []
    buffered_bytes = 0
    blob_column = schema.names[-1]
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get(blob_column) or b"") + 1024
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_unsegmented_records(files: Batches) -> Iterator[dict]:
    for path, content in _iter_rows(files):
        try:
            for fields, block in parse_records(content):
                if not _segment_origin_id(fields):
                    yield _build_record([(_segment_number(fields), fields, block)])
        except FormatError as error:
            yield {"url": path, "status": str(error)}


def _read_segments(files: Batches) -> Iterator[dict]:
    for _, content in _iter_rows(files):
        try:
            for fields, block in parse_records(content):
                if origin_id := _segment_origin_id(fields):
                    number = _segment_number(fields)
                    yield {
                        "origin": origin_id,
                        "number": number,
                        "fields": list(fields.items()),
                        "block": block,
                    }
        except FormatError:
            # Corrupt files are reported by _read_unsegmented_records.
            continue


def _segment_number(fields: dict[str, str]) -> int | None:
    """Return the segment number, 0 if it cannot be parsed, or None for an unsegmented record."""
    return (
        (_parse_int(fields["warc-segment-number"]) or 0)
        if "warc-segment-number" in fields
        else None
    )


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the ID used to group a record's segments, or None for an unsegmented record."""
    if "warc-segment-number" not in fields:
        return None
    return _strip_angle_brackets(
        fields.get("warc-segment-origin-id", fields.get("warc-record-id"))
    )


def _reassemble_records(batches: Batches) -> Iterator[dict]:
    for origin_id, rows in groupby(_iter_rows(batches), key=lambda row: row[0]):
        segments = []
        for number, candidates in groupby(rows, key=lambda row: row[1]):
            # Keep at most two distinct blocks per segment number, which is enough to detect a conflict.
            for block, duplicates in islice(
                groupby(candidates, key=lambda row: row[3]), 2
            ):
                segments.append((number, dict(next(duplicates)[2]), block))
        yield _build_record(segments) | {"record_id": origin_id}


def _build_record(segments: list[tuple[int | None, dict[str, str], bytes]]) -> dict:
    """Build a ``RECORD_SCHEMA`` row from (number, fields, block) tuples. Unsegmented records have no number."""
    fields = segments[0][1]
    row = {
        "record_id": _strip_angle_brackets(fields.get("warc-record-id")),
        "record_type": fields.get("warc-type"),
        "url": _strip_angle_brackets(fields.get("warc-target-uri")),
        "date": fields.get("warc-date"),
        "refers_to": _strip_angle_brackets(fields.get("warc-refers-to")),
        "n_segments": len(segments),
    }
    try:
        return (
            row
            | _extract_payload(fields, _concat_segments(segments))
            | {"status": "ok"}
        )
    except FormatError as error:
        return row | {"status": str(error)}


def _concat_segments(segments: list[tuple[int | None, dict[str, str], bytes]]) -> bytes:
    numbers, fields, blocks = zip(*segments)
    if numbers != (None,):
        total_length = _parse_int(fields[-1].get("warc-segment-total-length"))
        if len(set(numbers)) < len(numbers):
            raise FormatError("conflicting_segments")
        if total_length is None or numbers != tuple(range(1, len(numbers) + 1)):
            raise FormatError("missing_segment")
        if total_length != sum(map(len, blocks)):
            raise FormatError("wrong_total_length")
    return b"".join(blocks)


def _extract_payload(fields: dict[str, str], block: bytes) -> dict:
    headers, body = (
        parse_http(block)
        if fields.get("content-type", "").startswith("application/http")
        else ({}, block)
    )
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    if fields.get("warc-type") == "revisit":
        digest = (
            declared_digest
            if algorithm == "sha256" and len(declared_digest) == 64
            else None
        )
        return {
            "payload_bytes": _parse_int(headers.get("content-length")),
            "payload_digest": digest,
        }
    payload = (
        decode_chunks(body)
        if headers.get("transfer-encoding", "").lower().endswith("chunked")
        else body
    )
    # Some crawlers compute the digest before decoding the chunked body, so accept either form.
    if algorithm in ("sha1", "sha256") and not any(
        declared_digest in _digest_encodings(algorithm, data)
        for data in (payload, body)
    ):
        raise FormatError("wrong_digest")
    return {
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload,
    }


def _digest_encodings(algorithm: str, data: bytes) -> Iterator[str]:
    digest = hashlib.new(algorithm, data).digest()
    yield digest.hex()
    yield base64.b32encode(digest).decode().lower()


def _strip_angle_brackets(uri: str | None) -> str | None:
    return uri and uri.removeprefix("<").removesuffix(">")


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() and len(text) < 19 else None
