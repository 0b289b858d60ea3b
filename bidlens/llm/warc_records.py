"""Build and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member for random access."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Placeholder for a null or empty URL, because the standard requires a target URI.
NO_URL = "about:blank"

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BLANK_LINE = b"\r\n\r\n"
_SCAN_BYTES = 64 * 2**10


class CorruptRecord(ValueError):
    """Raised when a record cannot be read or does not match its index entry."""


@dataclass(frozen=True)
class Capture:
    """The identity of a page record: its optional id and URL, and its payload's SHA-1 hex digest."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def record_id(self) -> str:
        """A deterministic id, so that a revisit can reference a record written by another task."""
        return _urn(f"{self.page_id} {self.digest} {self.url}")

    @property
    def target(self) -> str:
        """The URL with spaces, line breaks and non-ASCII characters percent-encoded for use in a header."""
        return quote(self.url or NO_URL, safe=string.punctuation)


def _urn(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_gzip_member(
    headers: dict[str, object], block: bytes, gzip_level: int
) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_bytes = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, gzip_level, _GZIP_WBITS
    )


def build_warcinfo_record(file_name: str, date: str, gzip_level: int) -> bytes:
    """Build the ``warcinfo`` record that starts an archive file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _urn(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: bidlens\r\nformat: WARC File Format 1.1\r\n", gzip_level
    )


def build_page_record(
    capture: Capture,
    payload: bytes,
    original: Capture | None,
    date: str,
    gzip_level: int,
) -> bytes:
    """Build a response record with the payload or, if ``original`` is given, a revisit with only HTTP headers."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    return _build_gzip_member(
        headers, http_headers + _BLANK_LINE + (b"" if original else payload), gzip_level
    )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _parse_payload_digest(headers: dict[str, str]) -> str | None:
    """Return the record's declared SHA-1 payload digest as hex. Crawlers write it in either Base32 or hex."""
    algorithm, _, value = headers.get("warc-payload-digest", "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return value if len(value) == 40 else base64.b32decode(value, casefold=True).hex()


def _parse_page_fields(record: bytes) -> dict[str, object] | None:
    """Parse the page fields of a decompressed response or revisit. Return None for other record types."""
    headers, body = _split_headers(record)
    length = int(headers["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError("a gzip member must hold exactly one record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    is_response = headers["warc-type"] == "response"
    is_http = "application/http" in headers.get("content-type", "")
    http_headers, payload = (
        _split_headers(body[:length]) if is_http else ({}, body[:length])
    )
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers["warc-target-uri"].strip("<>"),
        "record_type": headers["warc-type"],
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_int(http_headers.get("content-length"))
        ),
        "payload_digest": (
            hashlib.sha1(payload).hexdigest()
            if is_response
            else _parse_payload_digest(headers)
        ),
        "payload": payload if is_response else None,
    }


def parse_page_record(
    gzip_member: bytes | memoryview, expected_digest: str | None
) -> dict[str, object]:
    """Parse one response or revisit, validating its gzip checksum and payload digest."""
    try:
        page = _parse_page_fields(zlib.decompress(gzip_member, _GZIP_WBITS))
    except (zlib.error, KeyError, ValueError) as error:
        raise CorruptRecord(
            f"the record with digest {expected_digest} cannot be read: {error}"
        ) from error
    if page is None or page["payload_digest"] != expected_digest:
        raise CorruptRecord(
            f"the record with digest {expected_digest} holds another payload"
        )
    return page


def scan_page_records(
    file: BinaryIO, file_name: str, max_record_bytes: int
) -> Iterator[dict[str, object]]:
    """Yield the fields and location of each response and revisit in a file, decompressing one record at a time."""
    offset, pending = 0, b""
    while pending := pending or file.read(_SCAN_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        length = 0
        try:
            while not decompressor.eof:
                if not (pending := pending or file.read(_SCAN_BYTES)):
                    raise ValueError("the file ends within it")
                record += decompressor.decompress(pending)
                if len(record) > max_record_bytes:
                    raise ValueError(f"it has more than {max_record_bytes} bytes")
                length, pending = (
                    length + len(pending) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            page = _parse_page_fields(bytes(record))
        except (zlib.error, KeyError, ValueError) as error:
            raise CorruptRecord(
                f"the record at byte {offset} of {file_name} cannot be read: {error}"
            ) from error
        if page:
            yield page | {
                "file": file_name,
                "offset": offset,
                "length": length,
                "payload": None,
            }
        offset += length
