"""Reading and writing WARC 1.1 records (ISO 28500), with one gzip member per record."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"

_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_MAX_HEAD_BYTES = 16 * 2**20
_CHUNK_BYTES = 2**20


class CorruptArchiveError(ValueError):
    """Raised when a stream contains a malformed or truncated WARC record."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes, and its parsed fields keyed by lowercase name."""

    raw: bytes
    fields: Mapping[str, str]

    @property
    def block_bytes(self) -> int:
        length = parse_content_length(self.fields.get("content-length"))
        if length is None:
            raise CorruptArchiveError("A record has no valid Content-Length")
        return length


def parse_content_length(text: str | None) -> int | None:
    """Parse a Content-Length value, returning None unless it is 1 to 18 ASCII digits."""
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    header = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""])
    return b"".join([header.encode(), block, RECORD_END])


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse fields after a WARC or HTTP header's first line. Indented lines continue a value."""
    fields: dict[str, str] = {}
    name = None
    for line in header.decode(errors="replace").split("\n")[1:]:
        if name and line[:1] in (" ", "\t"):
            fields[name] += f" {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record's header, skipping leading blank lines. Return None at end of stream."""
    while (line := stream.readline(_MAX_HEAD_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"Expected a WARC record, found {line[:20]!r}")
    raw = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        raw += (line := stream.readline(_MAX_HEAD_BYTES))
        if not line or len(raw) > _MAX_HEAD_BYTES:
            raise CorruptArchiveError("A record's header doesn't end")
    return RecordHeader(bytes(raw), parse_fields(raw))


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the record's content in chunks, relying on Content-Length rather than delimiters."""
    remaining_bytes = header.block_bytes
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError("A record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def gzip_compressor(level: int):
    """Return a compressor for one gzip member. Output has no timestamp, so it is deterministic."""
    return zlib.compressobj(level, wbits=_GZIP_FRAMING)


def copy_as_member(
    stream: BinaryIO, header: RecordHeader, target: BinaryIO, level: int
) -> None:
    """Write the record whose header was just read as a separate gzip member."""
    compressor = gzip_compressor(level)
    target.write(compressor.compress(header.raw))
    for chunk in read_block(stream, header):
        target.write(compressor.compress(chunk))
    target.write(compressor.compress(RECORD_END) + compressor.flush())


def decompress_member(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_FRAMING)
