"""Serialization and parsing of individual WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - (1 << 26)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
# Maps output column names to WARC header fields.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "content_type": "content-type",
}


def serialize_record(headers: dict[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    header_bytes = (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        b"".join([header_bytes, block, b"\r\n\r\n"]), level=1, wbits=31
    )


def parse_records(file: BinaryIO) -> Iterator[dict[str, Any]]:
    """Stream records from a plain or gzipped archive. On corrupt input, yield an ``error`` row and stop."""
    stream = io.BufferedReader(file, 1 << 20)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("expected the start of a record")
    except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _parse_record(stream: BinaryIO) -> dict[str, Any]:
    header_pairs = []
    while (
        line := stream.readline(_MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and header_pairs:
            header_pairs[-1] = (
                header_pairs[-1][0],
                f"{header_pairs[-1][1]} {line.strip()}".strip(),
            )
        else:
            name, _, value = line.partition(":")
            header_pairs.append((name.lower(), value.strip()))
    headers = dict(header_pairs)
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or int(content_length) > _MAX_BLOCK_BYTES:
        raise ValueError("a record has no usable Content-Length")
    block = stream.read(int(content_length))
    if len(block) < int(content_length):
        raise EOFError("the archive ends inside a record")

    record = {column: headers.get(name) for column, name in _HEADER_FIELDS.items()}
    record["concurrent_to"] = [
        value for name, value in header_pairs if name == "warc-concurrent-to"
    ]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, *body = _BLANK_LINE.split(block, maxsplit=1)
        return record | {
            "http_head": http_head.decode("latin-1"),
            "payload": b"".join(body),
        }
    return record | {"payload": block}
