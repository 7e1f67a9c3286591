"""Deterministic serialization and parsing of individual WARC 1.1 (ISO 28500) records."""

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_VERSION = b"WARC/1.1"
_CRLF = b"\r\n"
_BLANK_LINE = 2 * _CRLF
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DIGEST_LABEL = "sha256:"
_NULL_URL_PLACEHOLDER = "about:invalid"
_UNSAFE_HEADER_PATTERN = r"[\x00-\x20\x7f]"


class Capture(NamedTuple):
    """The key that identifies a page. ``digest`` is the hex-encoded SHA-256 of the payload."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self, copy_index: int = 0) -> str:
        """Return the capture's record id. ``copy_index`` distinguishes duplicate rows."""
        return _record_id(repr((*self, copy_index)))

    def target_uri(self) -> str:
        """Return the URL with spaces and control characters percent-encoded."""
        if self.url is None:
            return _NULL_URL_PLACEHOLDER
        return re.sub(_UNSAFE_HEADER_PATTERN, lambda match: quote(match[0]), self.url)


class Record(NamedTuple):
    """A parsed page record. A revisit omits the payload but carries its size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    record_id: str
    payload: bytes | None
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    refers_to_record: str | None


def build_warcinfo_record(file_key: str, date: str) -> bytes:
    """Build a file's warcinfo record. Its id derives from ``file_key``, which must be unique."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_key),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers,
        _serialize_fields({"software": "ledgerlake", "format": "WARC File Format 1.1"}),
    )


def page_record(
    capture: Capture,
    copy_index: int,
    payload: bytes,
    refers_to: Capture | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit with only HTTP headers if ``refers_to`` is set."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": capture.record_id(copy_index),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri(),
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _DIGEST_LABEL + capture.digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK" + _CRLF + _serialize_fields(http_headers) + _CRLF
    if not refers_to:
        return _serialize_record(headers, http_head + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to.record_id(),
        "WARC-Refers-To-Target-URI": refers_to.target_uri(),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": refers_to.page_id,
    }
    return _serialize_record(headers, http_head)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield page records from an uncompressed stream, raising on a block digest mismatch."""
    while version := stream.readline():
        if version.rstrip() != _VERSION:
            raise ValueError(f"a WARC record can't start with {version[:40]!r}")
        headers = _parse_fields(
            iter(lambda: stream.readline().removesuffix(_CRLF), b"")
        )
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(4) != _BLANK_LINE
            or _digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(f"WARC record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_record(headers, block)


def _parse_record(headers: dict[str, str], block: bytes) -> Record:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_head, _, payload = block.partition(_BLANK_LINE)
    n_bytes, digest = len(payload), _digest(payload)
    if headers["WARC-Type"] == "revisit":
        http_headers = _parse_fields(iter(http_head.split(_CRLF)[1:]))
        payload = None
        n_bytes = int(http_headers["Content-Length"])
        digest = headers["WARC-Payload-Digest"]
    return Record(
        page_id=get_int_header("WARC-Page-ID"),
        url=(
            None
            if headers["WARC-Target-URI"] == _NULL_URL_PLACEHOLDER
            else headers["WARC-Target-URI"]
        ),
        record_type=headers["WARC-Type"],
        record_id=headers["WARC-Record-ID"],
        payload=payload,
        payload_bytes=n_bytes,
        payload_digest=digest.removeprefix(_DIGEST_LABEL),
        refers_to=get_int_header("WARC-Refers-To-Page-ID"),
        refers_to_record=headers.get("WARC-Refers-To"),
    )


def _serialize_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    return b"".join(
        [_VERSION, _CRLF, _serialize_fields(headers), _CRLF, block, _BLANK_LINE]
    )


def _serialize_fields(fields: dict) -> bytes:
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return "".join(lines).encode()


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(data: bytes) -> str:
    return _DIGEST_LABEL + sha256(data).hexdigest()


def _record_id(name: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"
