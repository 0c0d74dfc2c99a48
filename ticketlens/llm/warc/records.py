"""WARC 1.1 response and revisit records, each compressed as a separate gzip member to allow random access."""

from __future__ import annotations

import gzip
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

RESPONSE, REVISIT = "response", "revisit"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_READ_BYTES = 1 << 14


class WarcRecord(NamedTuple):
    """``payload_bytes`` and ``payload_digest`` describe the full payload; a revisit's ``payload`` is null."""

    page_id: int | None
    url: str
    fetched_at: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def encode_record(record: WarcRecord) -> bytes:
    """Serialize a record as a gzip member, with a percent-encoded URI and the page ids in two extension fields."""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": record.payload_bytes,
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_headers) + (record.payload or b"")
    is_revisit = record.record_type == REVISIT
    fields = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": _record_id(record.page_id, record.payload_digest),
        "WARC-Date": record.fetched_at,
        "WARC-Target-URI": quote(record.url, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(record.refers_to, record.payload_digest) if is_revisit else None
        ),
        "Page-ID": record.page_id,
        "Refers-To-Page-ID": record.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _encode_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def decode_records(archive: memoryview) -> Iterator[tuple[int, int, WarcRecord]]:
    """Yield the offset, compressed length and record of each capture. Raises ``ValueError`` on a corrupt record."""
    for offset, length, member in _iter_gzip_members(archive):
        fields, body = _parse_message(member)
        if fields.get("warc-type") not in (RESPONSE, REVISIT):
            continue
        size = int(fields["content-length"])
        http, payload = _parse_message(body[:size])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        is_response = fields["warc-type"] == RESPONSE
        if (
            body[size:] != _BLANK_LINE
            or is_response
            and hashlib.sha1(payload).hexdigest() != digest
        ):
            raise ValueError(
                f"the record at byte {offset} does not match its length or its digest"
            )
        page_id, refers_to = (
            int(fields[key]) if key in fields else None
            for key in ("page-id", "refers-to-page-id")
        )
        meta = (
            page_id,
            fields["warc-target-uri"],
            fields["warc-date"],
            fields["warc-type"],
            refers_to,
        )
        yield offset, length, WarcRecord(
            *meta, int(http["content-length"]), digest, payload if is_response else None
        )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _iter_gzip_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    position = 0
    while position < len(archive):
        start = position
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        while not decompressor.eof:
            if not (data := archive[position : position + _READ_BYTES]):
                raise ValueError(f"the record at byte {start} is cut off")
            try:
                parts.append(decompressor.decompress(data))
            except zlib.error as error:
                raise ValueError(
                    f"the record at byte {start} cannot be decompressed"
                ) from error
            position += len(data) - len(decompressor.unused_data)
        yield start, position - start, b"".join(parts)
