"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

CRLF = b"\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CHUNK_SIZE_LINE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class FormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is a short error code."""


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek to any record."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return gzip.compress(
        b"".join(["\r\n".join(lines).encode(), 2 * CRLF, block, 2 * CRLF]),
        compresslevel=1,
        mtime=0,
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each record in a plain or gzipped archive. Field names are lowercased."""
    stream = io.BytesIO(archive)
    if archive.startswith(GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
    try:
        while line := stream.readline():
            if line == CRLF:
                continue
            fields = _parse_fields(stream)
            length = int(fields["content-length"])
            block = stream.read(length)
            if not line.startswith(b"WARC/") or len(block) != length:
                raise EOFError
            yield fields, block
    except (
        EOFError,
        KeyError,
        ValueError,
        OverflowError,
        gzip.BadGzipFile,
        zlib.error,
    ) as error:
        raise FormatError("broken_archive") from error


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers."""
    chunks, position = [], 0
    while size_line := CHUNK_SIZE_LINE.match(body, position):
        end = size_line.end() + int(size_line[1], 16)
        if end == size_line.end():
            return b"".join(chunks)
        if body[end : end + 2] != CRLF:
            break
        chunks.append(body[size_line.end() : end])
        position = end + 2
    raise FormatError("broken_chunks")


def parse_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Parse an HTTP message into its headers and body. Header names are lowercased."""
    stream = io.BytesIO(block)
    stream.readline()
    return _parse_fields(stream), stream.read()


def _parse_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    """Parse header fields up to an empty line. A line with leading whitespace continues the previous field."""
    fields, name = {}, None
    while line := stream.readline().rstrip(CRLF).decode(errors="replace"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields
