"""Serialization and parsing of individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_LINE_BYTES = 2**24
_COPY_CHUNK_BYTES = 2**20


class RecordHeader(NamedTuple):
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    date: str,
    revisits: int | None,
) -> bytes:
    """Build a response record, or a revisit record with no payload if ``revisits`` is a page id."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    block = (
        "\r\n".join([*http_lines, f"Content-Length: {len(payload)}"]).encode()
        + _RECORD_TERMINATOR
    )
    fields = {
        "WARC-Type": "response" if revisits is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if page_id is not None:
        fields["WARC-Page-ID"] = str(page_id)
    if revisits is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(revisits, digest),
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + _RECORD_TERMINATOR + block + _RECORD_TERMINATOR


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, or return ``None`` if ``stream`` ends at a record boundary."""
    line = b"\n"
    while line.isspace():
        line = stream.readline(_MAX_LINE_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")
    lines, fields, name = [line], {}, ""
    while (line := stream.readline(_MAX_LINE_BYTES)).strip():
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".lstrip()
        else:
            name = text.partition(":")[0].lower()
            fields[name] = text.partition(":")[2].strip()
    if not line or not fields.get("content-length", "").isdecimal():
        raise ValueError("a WARC header is cut short or has no Content-Length")
    return RecordHeader(b"".join([*lines, line]), fields)


def read_record_body(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block after ``header`` in bounded chunks, then the record terminator."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        chunk = stream.read(min(remaining_bytes, _COPY_CHUNK_BYTES))
        if not chunk:
            raise ValueError("a WARC record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk
    yield _RECORD_TERMINATOR


def read_payload(stream: BinaryIO, header: RecordHeader) -> bytes:
    """Read the content block after ``header``, stripping the HTTP headers if present."""
    block = stream.read(int(header.fields["content-length"]))
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(_RECORD_TERMINATOR)[2] if is_http else block


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"
