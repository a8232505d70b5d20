"""Encode and decode WARC 1.1 records (ISO 28500). Each is a separate gzip member, so it can be read by offset."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from typing import NamedTuple
from urllib.parse import quote

# The standard WARC profile for a record whose payload duplicates another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"


class CorruptRecordError(ValueError):
    """Raised when a record is unreadable or does not match its index entry."""


class Capture(NamedTuple):
    page_id: int | None
    url: str | None


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def encode_record(
    capture: Capture,
    payload: bytes,
    digest: str,
    original: Capture | None,
    date: str,
    gzip_level: int,
) -> bytes:
    """Encode a response record or, if `original` is given, a revisit record with HTTP headers but no payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        block += payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(capture.url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original.url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def decode_record(gzip_member: bytes, expected_digest: str) -> dict:
    """Parse one record and validate its checksum, content lengths and payload digest."""
    try:
        warc_header, _, body = zlib.decompress(gzip_member, _GZIP_WBITS).partition(
            _HEADER_TERMINATOR
        )
        fields = _parse_headers(warc_header)
        length = int(fields["content-length"])
        http_header, _, payload = body[:length].partition(_HEADER_TERMINATOR)
        n_bytes = int(_parse_headers(http_header)["content-length"])
        record_type = fields["warc-type"]
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecordError(f"not a readable record: {error}") from error
    is_response = record_type == "response"
    if body[length:] != _HEADER_TERMINATOR or digest != expected_digest:
        raise CorruptRecordError("the record is not the one in the index")
    if is_response and (len(payload), sha1_base32(payload)) != (n_bytes, digest):
        raise CorruptRecordError("the payload does not match its digest")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id,
        "url": fields.get("warc-target-uri"),
        "record_type": record_type,
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload_bytes": n_bytes,
        "payload": payload if is_response else None,
    }


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _encode_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _make_record_id(capture: Capture, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {capture.page_id} {capture.url}').urn}>"
