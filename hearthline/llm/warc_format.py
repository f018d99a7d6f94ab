"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple

from hearthline.errors import HearthlineError

_CRLF = b"\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_GZIP_WINDOW_BITS = 31
# A gzip member ends with its little-endian uncompressed size, so below 16 MiB the last byte is 0.
_MEMBER_BYTES = 2**24 - 1


class CorruptArchiveError(HearthlineError):
    """Raised when an archive contains anything other than complete WARC records."""


class Record(NamedTuple):
    """A WARC record with its ordered header ``fields`` and content ``block``."""

    fields: list[tuple[str, str]]
    block: bytes


def sha1_base32(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC files, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def compressed(record: Record) -> bytes:
    """Serialize a record as one gzip member, or several if oversized. The last byte is zero."""
    header = serialize_fields([*record.fields, ("Content-Length", len(record.block))])
    data = b"".join([b"WARC/1.1", _CRLF, header, _CRLF, record.block, _CRLF, _CRLF])
    chunks = (
        data[start : start + _MEMBER_BYTES]
        for start in range(0, len(data), _MEMBER_BYTES)
    )
    return b"".join(
        zlib.compress(chunk, _GZIP_LEVEL, _GZIP_WINDOW_BITS) for chunk in chunks
    )


def _read_fields(stream: BinaryIO) -> list[tuple[str, str]]:
    fields = []
    while (line := stream.readline().decode(errors="replace")).strip():
        if line[0] in " \t" and fields:
            name, value = fields.pop()
            fields.append((name, f"{value} {line.strip()}".lstrip()))
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    return fields


def _read_record(stream: BinaryIO, first_line: bytes) -> Record:
    if not first_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a version")
    fields = _read_fields(stream)
    length = int(dict(fields).get("content-length", ""))
    block = stream.read(length)
    if len(block) != length:
        raise EOFError("the last record is cut off")
    return Record(fields, block)


def iter_records(archive: bytes, name: str) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive, with lowercased field names."""
    stream = (
        gzip.open(BytesIO(archive))
        if archive.startswith(_GZIP_MAGIC)
        else BytesIO(archive)
    )
    try:
        while line := stream.readline():
            if line.strip():
                yield _read_record(stream, line)
    except (ValueError, EOFError, OSError, zlib.error) as error:
        raise CorruptArchiveError(f"The archive {name} is damaged: {error}.") from error
