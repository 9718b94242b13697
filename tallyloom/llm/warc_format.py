"""Serialize and parse WARC 1.1 records, each stored as an independently readable gzip member."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INVALID_URI_CHARS = re.compile(r"[^\x21-\x7E]+")


def base32(digest: bytes) -> str:
    """Encode a digest in base32, as used in WARC headers."""
    return base64.b32encode(digest).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection, defaulting to ``about:blank``."""
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def format_record(
    fields: Mapping[str, object], payload_size: int, payload: bytes
) -> bytes:
    """Serialize an HTTP response as a gzipped WARC record, omitting ``fields`` that are None.

    A revisit has the HTTP headers of the full response and an empty ``payload``.
    """
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (payload_size, payload)
    )
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = {**fields, **content_fields}
    lines = [f"{name}: {value}" for name, value in header.items() if value is not None]
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def parse_record(gzip_member: bytes) -> tuple[dict[str, str], bytes | None]:
    """Parse a gzipped record into its header fields and payload (None for a revisit).

    Corrupt records raise an error. A base32 SHA-1 payload digest is verified, and a missing digest
    is computed and added to the fields.
    """
    return _parse_decompressed(gzip.decompress(gzip_member))


def scan_records(chunks: Iterable[bytes]) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Yield the offset, length and header fields of each record in a file streamed in chunks."""
    start = 0
    end = 0
    parts = []
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, end - start, _parse_decompressed(b"".join(parts))[0]
                start = end
                parts = []
                decompressor = zlib.decompressobj(_GZIP_WBITS)
    if parts:
        raise ValueError(f"The archive ends within the record at offset {start}")


def _parse_decompressed(record: bytes) -> tuple[dict[str, str], bytes | None]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    fields = {
        name: value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("Content-Length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a whole WARC record: {header_bytes[:200]!r}")
    if fields["WARC-Type"] == "revisit":
        return fields, None
    payload = body[:length]
    if fields.get("Content-Type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    actual_digest = f"sha1:{base32(hashlib.sha1(payload).digest())}"
    expected_digest = fields.setdefault("WARC-Payload-Digest", actual_digest)
    if expected_digest != actual_digest and re.fullmatch(
        "sha1:[A-Z2-7]+", expected_digest
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} doesn't match its digest"
        )
    return fields, payload
