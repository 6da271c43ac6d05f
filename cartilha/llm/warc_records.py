"""Build and parse the subset of WARC 1.1 (ISO 28500) records needed for web pages."""

import base64
import hashlib
import string
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_CRLF = b"\r\n"
RECORD_END = _CRLF * 2
_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 1 << 24
_COPY_BYTES = 1 << 20


class ArchiveError(ValueError):
    """Raised when an archive is truncated or malformed."""


class RecordHeader(NamedTuple):
    """A header's raw bytes and its parsed fields, keyed by lower-case name."""

    raw: bytes
    fields: dict[str, str]


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    captured: str,
) -> bytes:
    """Build a response record, or a revisit record without a payload if `refers_to` is set."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_fields) + (
        payload if refers_to is None else b""
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(refers_to, digest),
        }
    return _encode_header("WARC/1.1", fields) + block + RECORD_END


def split_records(stream: BinaryIO) -> Iterator[tuple[RecordHeader, Iterator[bytes]]]:
    """Yield each record's header and block chunks. Consume the chunks before advancing.

    Records are delimited by Content-Length, so a payload may safely contain WARC-like content.
    """
    while header := _read_header(stream):
        content_length = header.fields.get("content-length", "")
        if not header.raw.startswith(b"WARC/") or not content_length.isdecimal():
            raise ArchiveError(f"not the head of a record: {header.raw[:80]!r}")
        yield header, _read_block(stream, int(content_length))


def parse_record(record: bytes) -> dict[str, object]:
    """Parse a complete record into page fields. Page ids are null for third-party archives."""
    header, chunks = next(split_records(BytesIO(record)))
    fields = header.fields
    block = BytesIO(b"".join(chunks))
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header = _read_header(block) if is_http else None
    if fields.get("warc-type") == "revisit":
        payload = None
        digest = _hex_digest(fields.get("warc-payload-digest", ""))
        content_length = (
            http_header.fields.get("content-length", "") if http_header else ""
        )
        payload_size = int(content_length) if content_length.isdecimal() else None
    else:
        payload = block.read()
        payload_size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _parse_page_id(fields.get("warc-record-id", "")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_page_id(fields.get("warc-refers-to", "")),
        "payload_bytes": payload_size,
        "payload_digest": digest,
        "payload": payload,
    }


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *[f"{name}: {value}" for name, value in fields.items()]]
    return _CRLF.join(map(str.encode, lines)) + RECORD_END


def _read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next header, skipping leading blank lines. Return None at end of stream."""
    raw, fields, name = b"", {}, None
    while line := stream.readline(_MAX_HEADER_BYTES):
        if not line.strip(_CRLF):
            if raw:
                return RecordHeader(raw + line, fields)
            continue
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif raw:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
        raw += line
        if len(raw) >= _MAX_HEADER_BYTES:
            raise ArchiveError(f"a header does not end: {raw[:80]!r}")
    return RecordHeader(raw, fields) if raw else None


def _read_block(stream: BinaryIO, remaining_bytes: int) -> Iterator[bytes]:
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _COPY_BYTES))
        if not chunk:
            raise ArchiveError(f"the last record lacks {remaining_bytes} bytes")
        remaining_bytes -= len(chunk)
        yield chunk


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<{_PAGE_URN}{'' if page_id is None else page_id}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    raw_id = record_id.partition(_PAGE_URN)[2].partition(":")[0]
    return int(raw_id) if raw_id else None


def _hex_digest(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value
