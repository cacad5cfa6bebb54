"""Web archive record formats: parsing ARC versions 1 and 2, and serialising and parsing WARC 1.1."""

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from hashlib import sha1
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# ARC record header patterns, by version. Legacy crawlers wrote unescaped spaces in URLs and truncated timestamps.
_ARC_CAPTURE_PATTERN = rb"(?P<url>\w.*?) (?P<ip>[\dA-Fa-f.:]+|-) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>\S+(?: \S+=\S+)*)"
_ARC_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n?"
ARC_HEADERS = {
    b"1": re.compile(_ARC_CAPTURE_PATTERN + _ARC_LENGTH_PATTERN),
    b"2": re.compile(
        _ARC_CAPTURE_PATTERN
        + rb" (?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) \d+ (?P<file>\S+)"
        + _ARC_LENGTH_PATTERN
    ),
}
VERSION_BLOCK_PREFIX = "filedesc://"

_WARC_VERSION = re.compile(rb"WARC/\d+\.\d+\s*")
_WARC_LENGTH = re.compile(r"[0-9]{1,18}")
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\r?\n\r?\n", re.DOTALL)
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_READ_CHUNK_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """An ARC record at ``offset`` in the uncompressed file. ``url`` is None for unparsed bytes outside any record."""

    offset: int
    url: str | None
    ip: str | None
    date: str
    content_type: str
    content: bytes
    truncated: bool = False


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. Non-HTTP data is all payload."""
    head = _HTTP_HEAD.match(block)
    return (head[0], block[head.end() :]) if head else (b"", block)


def parse_arc_records(segments: Iterable[BinaryIO]) -> Iterator[ArcRecord]:
    """Parse ARC records, using each header's declared length and the format of the most recent version block.

    If an expected header is malformed, the lines up to the next valid header are yielded as a record without a URL.
    Records never span two of the file's ``segments``.
    """
    header_pattern = ARC_HEADERS[b"1"]
    date = "1970-01-01T00:00:00Z"
    offset = 0
    unparsed = bytearray()
    for stream in segments:
        while (line := stream.readline()) or unparsed:
            is_version_block = line.startswith(VERSION_BLOCK_PREFIX.encode())
            patterns = (
                reversed(ARC_HEADERS.values()) if is_version_block else [header_pattern]
            )
            fields = next(
                filter(None, (pattern.fullmatch(line) for pattern in patterns)), None
            )
            capture_time = fields and _parse_arc_timestamp(fields["date"].decode())
            if unparsed and (
                capture_time or not line or len(unparsed) >= _READ_CHUNK_BYTES
            ):
                yield ArcRecord(
                    offset - len(unparsed),
                    None,
                    None,
                    date,
                    "application/octet-stream",
                    bytes(unparsed),
                )
                unparsed.clear()
            if capture_time:
                date, length = capture_time, int(fields["length"])
                content = _read(stream, length)
                if is_version_block:
                    header_pattern = ARC_HEADERS.get(
                        content.partition(b" ")[0], fields.re
                    )
                ip = (
                    None
                    if fields["ip"] in (b"-", b"0.0.0.0")
                    else fields["ip"].decode()
                )
                url = quote(fields["url"], _URL_SAFE_CHARS)
                content_type = quote(fields["content_type"], _URL_SAFE_CHARS + ' "')
                yield ArcRecord(
                    offset, url, ip, date, content_type, content, len(content) < length
                )
                offset += len(content)
            elif unparsed or line.strip():
                unparsed += line
            offset += len(line)


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a WARC record, omitting ``fields`` that are None and adding the digest and length of ``block``."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def parse_warc_records(
    segments: Iterable[BinaryIO],
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each WARC record, with lowercase field names. Unparsed bytes have no fields."""
    unparsed = bytearray()
    for stream in segments:
        while (line := stream.readline()) or unparsed:
            version_match = _WARC_VERSION.fullmatch(line)
            if unparsed and (
                version_match or not line or len(unparsed) >= _READ_CHUNK_BYTES
            ):
                yield {}, bytes(unparsed)
                unparsed.clear()
            if version_match:
                fields = dict(_parse_warc_fields(stream))
                length_match = _WARC_LENGTH.fullmatch(fields.get("content-length", ""))
                yield fields, _read(stream, int(length_match[0]) if length_match else 0)
            elif unparsed or line.strip():
                unparsed += line


def _parse_warc_fields(stream: BinaryIO) -> Iterator[tuple[str, str]]:
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        yield name.lower(), value.strip()


def _parse_arc_timestamp(digits: str) -> str | None:
    try:
        return (
            datetime.fromisoformat(f"{digits[:8]}T{digits[8:]:0<6}").isoformat() + "Z"
        )
    except ValueError:
        return None


def _read(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so that a corrupt length allocates no more than the file contains."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
