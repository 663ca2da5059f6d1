import gzip
import hashlib
import random
from datetime import datetime, timezone

import pytest

from flagfall.errors import MissingInputError
from flagfall.llm import jobs, jobs_sql
from flagfall.llm.warc import PAGE_URN, ArchiveLayout, read_archives, write_archives
from flagfall.llm.warc_format import FormatError, decode_chunks
from tests.builders import values
from tests.compare import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_random_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
# A synthetic chunked HTTP response with a chunk extension and a trailer.
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADER += b"4;x=1\r\nWiki\r\nA\r\npedia\r\n0\r\n\r\n0\r\nA: b\r\n\r\n"


def record(block, **fields):
    """Build a raw WARC record, converting underscores in header field names to hyphens."""
    headers = "".join(
        f"{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n" % (
        headers.encode(),
        len(block),
        block,
    )


def make_segmented_response(
    record_id, block=CHUNKED_RESPONSE_HEADER, total=None, **fields
):
    """Build a three-segment response, split mid-header and mid-chunk."""
    response_headers = {
        "WARC_Type": "response",
        "WARC_Record_ID": f"<{record_id}>",
        "Content_Type": "application/http",
        **fields,
    }
    continuation_headers = {
        "WARC_Type": "continuation",
        "warc_segment_origin_id": f"<{record_id}>",
    }
    return [
        record(block[:20], **response_headers, WARC_Segment_Number=1),
        record(block[20:56], **continuation_headers, WARC_Segment_Number=2),
        record(
            block[56:],
            **continuation_headers,
            WARC_Segment_Number=3,
            WARC_Segment_Total_Length=total or len(block),
        ),
    ]


@pytest.mark.parametrize(
    "layout", [ArchiveLayout(), ArchiveLayout(segment_bytes=61, chunk_bytes=7)]
)
def test_pages_round_trip(spark, tmp_path, layout):
    long_body = make_random_text(random.Random(1), 100 * layout.segment_bytes // 6)
    # The third body after the edge cases mimics the end of a chunked body and the start of another record.
    bodies = [
        *EDGE_CASE_TEXTS,
        long_body,
        long_body,
        "\r\n0\r\n\r\n\r\n\r\nWARC/1.1\r\n" * 9,
        *["é" * 50] * 3,
        *["x" * 99] * 2,
    ]
    rows = [(i - 5, f"https://example.com/{i}", body) for i, body in enumerate(bodies)]
    write_archives(
        spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path / "out"), layout
    )

    records_by_id = {
        row.record_id: row
        for row in read_archives(spark, str(tmp_path / "out")).collect()
    }
    assert len(records_by_id) == len(rows)
    for page_id, url, body in rows:
        row, payload, first_page_id = (
            records_by_id[f"{PAGE_URN}{page_id}"],
            (body or "").encode(),
            bodies.index(body) - 5,
        )
        assert (row.status, row.url, row.payload_bytes) == ("ok", url, len(payload))
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        if len(payload) >= 100 and first_page_id != page_id:
            assert (row.record_type, row.refers_to, row.payload) == (
                "revisit",
                f"{PAGE_URN}{first_page_id}",
                None,
            )
        else:
            assert (row.record_type, row.refers_to, row.payload) == (
                "response",
                None,
                payload,
            )
    assert max(row.n_segments for row in records_by_id.values()) > 90


def test_writes_standard_gzip_and_handles_edge_case_rows(spark, tmp_path):
    rows = [(1, "http://example.com/ä b\r\nX: y", "hi")] * 2 + [
        (None, "http://example.com/", "lost"),
        (2, None, None),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    write_archives(
        pages_df,
        str(tmp_path / "out"),
        captured=datetime(2020, 1, 2, tzinfo=timezone.utc),
    )
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("part-*.warc.gz")
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\n")
        == content.count(b"2020-01-02T00:00:00Z")
        == 2
    )
    assert b"Content-Length: 2\r\n\r\nhi\r\n\r\n" in content
    urls = values(read_archives(spark, str(tmp_path / "out")), "url")
    assert urls == ["about:blank", "http://example.com/%C3%A4%20b%0D%0AX:%20y"]
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, str(tmp_path / "out"))


def test_reassembles_segments_across_files_and_reports_error_statuses(spark, tmp_path):
    # All cases after the first three are deliberately corrupted.
    records = [
        *make_segmented_response(
            "whole",
            WARC_Payload_Digest="sha1:"
            + hashlib.sha1(b"Wikipedia\r\n0\r\n").hexdigest(),
        ),
        *make_segmented_response("twice") * 2,
        record(b"plain", WARC_Type="resource", WARC_Record_ID="<single>"),
        *make_segmented_response("headless")[1:],
        *make_segmented_response("gap")[::2],
        *make_segmented_response("tailless")[:2],
        *make_segmented_response("short", total=5),
        *make_segmented_response("forked")
        + make_segmented_response("forked", CHUNKED_RESPONSE_HEADER.upper()),
        *make_segmented_response(
            "misframed", CHUNKED_RESPONSE_HEADER.replace(b"4;", b"5;")
        ),
        *make_segmented_response("altered", WARC_Payload_Digest="sha256:00"),
    ]
    random.Random(2).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + record(b"cut off", WARC_Type="resource")[:-8]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records[1::2])))
    assert values(
        read_archives(spark, str(tmp_path)), "record_id", "status", "payload"
    ) == [
        (None, "broken_archive", None),
        ("altered", "wrong_digest", None),
        ("forked", "conflicting_segments", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("misframed", "broken_chunks", None),
        ("short", "wrong_total_length", None),
        ("single", "ok", b"plain"),
        ("tailless", "missing_segment", None),
        ("twice", "ok", b"Wikipedia\r\n0\r\n"),
        ("whole", "ok", b"Wikipedia\r\n0\r\n"),
    ]


def test_conflicting_and_orphan_segments_do_not_accumulate_in_one_record(
    spark, tmp_path
):
    # Deliberately corrupted: many blocks share an origin ID and segment number, and three segments have no origin ID.
    conflicting_segments = [
        record(b"%d" % n, WARC_Segment_Origin_ID="<hot>", WARC_Segment_Number=2)
        for n in range(500)
    ]
    orphan_segments = [
        record(b"%d" % n, WARC_Type="continuation", WARC_Segment_Number=n)
        for n in (1, 2, 3)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(conflicting_segments + orphan_segments))
    rows = values(
        read_archives(spark, str(tmp_path)), "record_id", "status", "n_segments"
    )
    assert rows == [
        *[(None, "missing_segment", 1)] * 3,
        ("hot", "conflicting_segments", 2),
    ]


def test_rejects_archives_from_interrupted_write(spark, tmp_path, monkeypatch):
    def fail_rename(*_):
        raise OSError("stopped")

    monkeypatch.setattr("flagfall.sources.filesystem.rename", fail_rename)
    with pytest.raises(OSError, match="stopped"):
        write_archives(
            spark.createDataFrame([(1, None, "hi")], PAGE_SCHEMA), str(tmp_path / "out")
        )
    with pytest.raises(MissingInputError, match="not written to the end"):
        read_archives(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"-2\r\nab\r\n0\r\n\r\n", b"ff\r\nab\r\n0\r\n\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(FormatError):
        decode_chunks(body)


def test_empty_input_round_trips(spark, tmp_path):
    write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "out"))
    assert read_archives(spark, str(tmp_path / "out")).collect() == []


def test_archive_pages_job_matches_sql(spark, data_dir):
    records_df = jobs.archive_pages(spark, data_dir)
    assert_matches_sql(
        records_df.select(records_df.columns[:5]), data_dir, jobs_sql.ARCHIVED_PAGES
    )
