"""Serialize and parse WARC 1.1 records (ISO 28500), and locate their gzip members from any file offset."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
# Maximum size of a stored (uncompressed) deflate block.
STORED_BLOCK_BYTES = 0xFFFF
READ_BYTES = 1 << 20
INFLATE_BYTES = 16 << 10
BLANK_LINE = b"\r\n\r\n"
VERSION_PREFIX = b"WARC/"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a complete gzip member containing a WARC record."""


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload, but carries the size and digest of the original payload."""

    page_id: int | None
    url: str | None
    date: str | None
    record_type: str | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None
    payload: bytes | None


def serialize(page: dict, date: str) -> bytes:
    """Serialize a page as a response record, or as a revisit if it has an ``original`` (``page_id`` and ``url``)."""
    original = page["original"]
    digest = page["digest"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_headers("WARC/1.1", fields) + block + BLANK_LINE


def _serialize_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _record_id(page: dict, digest: bytes, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {date} {digest.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return (
        UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url) if url else NO_URL
    )


def parse(member: bytes) -> Iterator[Record]:
    """Yield the records in a decompressed gzip member; usually there is only one."""
    position = 0
    while position < len(member):
        header_end = member.find(BLANK_LINE, position)
        fields = _parse_headers(member[position : max(header_end, 0)])
        length = _parse_int(fields.get("content-length"))
        start = header_end + len(BLANK_LINE)
        if (
            length is None
            or length < 0
            or not member.startswith(BLANK_LINE, start + length)
        ):
            raise CorruptArchiveError(
                "A record does not have the length that its header states."
            )
        yield _build_record(fields, member[start : start + length])
        position = start + length + len(BLANK_LINE)


def _build_record(fields: dict[str, str], block: bytes) -> Record:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        payload_fields = (
            _parse_int(_parse_headers(http_header).get("content-length")),
            _parse_sha1_digest(fields),
            None,
        )
    else:
        payload_fields = len(payload), hashlib.sha1(payload).hexdigest(), payload
    url = fields.get("warc-target-uri")
    return Record(
        _parse_int(fields.get("page-id")),
        None if url == NO_URL else url,
        fields.get("warc-date"),
        fields.get("warc-type"),
        _parse_int(fields.get("refers-to-page-id")),
        *payload_fields,
    )


def _parse_headers(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _parse_sha1_digest(fields: dict[str, str]) -> str | None:
    match = re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))",
        fields.get("warc-payload-digest", "").upper(),
    )
    if not match:
        return None
    return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()


class ArchiveReader:
    """Buffered reader for the gzip members of an open file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_at = b"", 0

    def records(self, start: int, end: int) -> Iterator[tuple[int, Record]]:
        """Yield the member offset and record for each record whose gzip member starts in ``[start, end)``.

        The members just after the range are validated too, because the reader of the next range would treat
        a corrupt member there as a false match on the gzip magic bytes and skip it.
        """
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < min(end, self._size):
            member, next_offset = self._inflate(offset)
            yield from ((offset, record) for record in parse(member))
            offset = next_offset
        self._follow_chain(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for window_start in range(start, min(end, self._size), INFLATE_BYTES):
            window = self._read(
                window_start,
                min(INFLATE_BYTES, end - window_start) + len(GZIP_MAGIC) - 1,
            )
            for candidate in re.finditer(GZIP_MAGIC, window):
                try:
                    self._follow_chain(window_start + candidate.start())
                except CorruptArchiveError:
                    continue
                return window_start + candidate.start()
        return None

    def _follow_chain(self, start: int) -> None:
        """Validate consecutive members until they span more than one stored deflate block or the file ends.

        This rules out false matches from an archive embedded uncompressed in a payload.
        """
        offset = start
        while offset < self._size and offset - start <= STORED_BLOCK_BYTES:
            _, offset = self._inflate(offset)

    def _inflate(self, start: int) -> tuple[bytes, int]:
        """Decompress the member at ``start`` and return its content and end offset."""
        inflater = zlib.decompressobj(GZIP_WINDOW)
        content = bytearray()
        offset = start
        while (
            not inflater.eof
            and offset < self._size
            and VERSION_PREFIX.startswith(content[: len(VERSION_PREFIX)])
        ):
            data = self._read(offset, INFLATE_BYTES)
            offset += len(data)
            try:
                content += inflater.decompress(data)
            except zlib.error:
                break
        if not inflater.eof or not content.startswith(VERSION_PREFIX):
            raise CorruptArchiveError(f"There is no whole record at offset {start:,}.")
        return bytes(content), offset - len(inflater.unused_data)

    def _read(self, offset: int, length: int) -> bytes:
        if offset < self._buffer_at or min(
            offset + length, self._size
        ) > self._buffer_at + len(self._buffer):
            self._buffer, self._buffer_at = (
                self._file.read_at(READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_at : offset - self._buffer_at + length
        ]
