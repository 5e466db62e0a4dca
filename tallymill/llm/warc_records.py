"""Parse WARC records (ISO 28500): a header of named fields, a content block and two CRLFs."""

import re
from collections.abc import Iterator
from typing import BinaryIO

CRLF = "\r\n"
RECORD_END = b"\r\n\r\n"
MAX_HEAD_BYTES = 64 << 20

_CHUNK_BYTES = 1 << 20
_EMPTY_LINE = re.compile(rb"\n\r?\n")
_LINE_CONTINUATION = re.compile(r"\r?\n[ \t]+")


class CorruptArchiveError(ValueError):
    """Raised when the input is not a sequence of complete WARC records."""


def stream_records(
    stream: BinaryIO,
) -> Iterator[tuple[dict[str, str], Iterator[bytes]]]:
    """Yield each record's header fields and an iterator over its bytes in chunks.

    The chunks must be fully consumed before advancing to the next record. Records are framed by
    Content-Length, so a block may contain arbitrary bytes, including other records.
    """
    while line := stream.readline(MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a record but found {line[:20]!r}")
        header = bytearray(line)
        while line not in (b"\r\n", b"\n"):
            header += (line := stream.readline(MAX_HEAD_BYTES))
            if not line or len(header) > MAX_HEAD_BYTES:
                raise CorruptArchiveError("a record's head does not end")
        fields = parse_fields(header)
        if not fields.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record states no length")
        yield fields, _read_chunks(stream, bytes(header), int(fields["content-length"]))


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into header fields and body at the first empty line."""
    separator = _EMPTY_LINE.search(message)
    header_end = separator.end() if separator else len(message)
    return parse_fields(message[:header_end]), message[header_end:]


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name.

    If a field is repeated, the last value is kept.
    """
    lines = _LINE_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    split_lines = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }


def _read_chunks(stream: BinaryIO, header: bytes, length: int) -> Iterator[bytes]:
    yield header
    while length:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise CorruptArchiveError("a record is shorter than it states")
        length -= len(chunk)
        yield chunk
    yield RECORD_END
