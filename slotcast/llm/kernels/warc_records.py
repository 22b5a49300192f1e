"""Read and write individual records in the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID

# Values defined by the WARC standard.
VERSION = b"WARC/1.1"
HTTP_RESPONSE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGE_ID = "X-Page-ID"
NO_URL = "urn:slotcast:no-url"

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(ValueError):
    """A file is cut off, or does not match its digests or its manifest."""


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in web archives."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def record_id(name: bytes, copy_index: int = 0) -> str:
    """Return a deterministic record id, so that a retried task writes identical bytes."""
    uuid_bytes = hashlib.sha1(b"%d %b" % (copy_index, name)).digest()[:16]
    return f"<{UUID(bytes=uuid_bytes, version=5).urn}>"


def encode_target_uri(url: bytes | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII bytes."""
    return NO_URL if url is None else quote(url, safe=string.punctuation)


def build_http_header(content_length: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % content_length
    )


def build_gzip_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as one gzip member.

    Adds the block's digest and length to the header, and omits null fields.
    """
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([VERSION, header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF]),
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and verified block of each record in an uncompressed stream."""
    while first_line := stream.readline():
        if first_line.rstrip() != VERSION:
            raise CorruptArchiveError(f"a record starts with {first_line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields.get("Content-Length", 0)))
        if (
            stream.read(4) != _DOUBLE_CRLF
            or fields.get("WARC-Block-Digest") != f"sha1:{digest(block)}"
        ):
            raise CorruptArchiveError(
                f"record {fields.get('WARC-Record-ID')} does not match its digest"
            )
        yield fields, block


def extract_payload(block: bytes) -> bytes:
    return block.partition(_DOUBLE_CRLF)[2]
