"""Serialise individual WARC 1.1 response and revisit records, and parse records of any type."""

import base64
import hashlib
import uuid
import zlib
from urllib.parse import quote

GZIP_WBITS = 16 + zlib.MAX_WBITS

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, without an algorithm prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return ``about:blank`` if it is missing."""
    return quote(url, safe=_URI_PUNCTUATION) if url else "about:blank"


def format_record(capture: dict, date: str) -> bytes:
    """Serialise a capture to its own gzip member, as a revisit if ``refers_to`` has a record key."""
    is_revisit = capture["refers_to"] is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % capture["payload_bytes"]
        + _BLANK_LINE
        + (b"" if is_revisit else capture["payload"])
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture["record_key"]),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(capture["url"]),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['sha1']).decode()}",
        "WARC-Refers-To": _record_id(capture["refers_to"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    return zlib.compress(record, _GZIP_LEVEL, GZIP_WBITS)


def parse_record(data: bytes) -> dict:
    """Parse one plain or gzipped record into fields. Raise ``ValueError`` if it is corrupt."""
    try:
        data = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
    except zlib.error as error:
        raise ValueError(f"damaged gzip member: {error}") from error
    version, headers, body = _split_message(data)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("not a whole WARC record")
    payload = body[:length]
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = _split_message(payload)
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    is_revisit = headers.get("warc-type") == "revisit"
    page_id = headers.get("warc-page-id", "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": headers.get("warc-refers-to") if is_revisit else None,
        "payload": None if is_revisit else payload,
        "payload_bytes": None if is_revisit else len(payload),
        "payload_digest": None if is_revisit else payload_digest(payload),
    }


def _record_id(key: bytes) -> str:
    return f"<{uuid.UUID(bytes=key[:16], version=5).urn}>"


def _split_message(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, headers (keyed by lowercase name) and body."""
    head, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    start_line, *lines = unfolded.split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {name.lower(): value.strip() for name, _, value in fields}, body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding."""
    chunks, pos = [], 0
    while (line_end := body.find(b"\r\n", pos)) > pos:
        size = int(body[pos:line_end].partition(b";")[0], 16)
        if size <= 0:
            break
        chunks.append(body[line_end + 2 : line_end + 2 + size])
        pos = line_end + size + 4
    return b"".join(chunks)
