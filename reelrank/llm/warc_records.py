"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Non-alphanumeric characters allowed in a URI.
URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"
GZIP_WBITS = 16 + zlib.MAX_WBITS
HEADER_TERMINATOR = b"\r\n\r\n"


@dataclass(frozen=True)
class WarcRecord:
    """A fetched page. Revisit records omit ``payload`` but keep the payload length and digest of page ``refers_to``."""

    page_id: int | None
    url: str | None
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    payload: bytes | None
    refers_to_url: str | None = None


def encode(record: WarcRecord, date: str, unique_key: str, compression: int) -> bytes:
    """Serialize a record as a gzip member. ``unique_key`` determines a distinct record id, even for duplicates."""
    warc_headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{unique_key} {date} {record.payload_digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _as_uri(record.url),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(record.payload_digest)).decode(),
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if record.record_type == "revisit":
        warc_headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To-Target-URI": _as_uri(record.refers_to_url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": record.refers_to,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        record.payload or b""
    )
    serialized = (
        _serialize_headers("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + HEADER_TERMINATOR
    )
    return zlib.compress(serialized, compression, GZIP_WBITS)


def decode(member: bytes | memoryview) -> WarcRecord:
    """Parse a record from a gzip member. Corrupt data fails the checksum and raises ``zlib.error``."""
    warc_headers, body = _parse_headers(zlib.decompress(member, GZIP_WBITS))
    http_headers, payload = _parse_headers(body[: int(warc_headers["Content-Length"])])
    page_id, refers_to = (
        int(warc_headers[name]) if name in warc_headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    return WarcRecord(
        page_id=page_id,
        url=warc_headers["WARC-Target-URI"],
        record_type=warc_headers["WARC-Type"],
        payload_bytes=int(http_headers["Content-Length"]),
        payload_digest=base64.b32decode(
            warc_headers["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        refers_to=refers_to,
        payload=None if is_revisit else payload,
        refers_to_url=warc_headers.get("WARC-Refers-To-Target-URI"),
    )


def _as_uri(url: str | None) -> str:
    return quote(url or "about:blank", URI_SAFE_CHARS)


def _serialize_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + HEADER_TERMINATOR


def _parse_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = data.partition(HEADER_TERMINATOR)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
