"""Read multi-member gzip files, such as web archives, so that a corrupt member does not affect the others."""

import zlib
from collections.abc import Iterator
from io import SEEK_CUR, BufferedReader, RawIOBase
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

from ovenbird.llm.task_files import open_file

# The magic bytes that start a gzip member, and the zlib wbits value that selects the gzip format.
GZIP_MAGIC = b"\x1f\x8b\x08"
GZIP_WBITS = 16 + zlib.MAX_WBITS

# A member's content is buffered until its checksum is verified. Larger members, such as a file that was compressed
# as a whole, are emitted in chunks of this size before verification.
MAX_BUFFERED_BYTES = 1 << 24

_READ_CHUNK_BYTES = 1 << 13


def read_segments(path: str) -> Iterator[BinaryIO]:
    """Open a file and yield its segments using :func:`decompress_segments`."""
    with BufferedReader(open_file(path), 1 << 20) as stream:
        yield from decompress_segments(stream)


def decompress_segments(stream: BinaryIO) -> Iterator[BinaryIO]:
    """Yield the decompressed content as streams, split at corrupt data. Consume each before advancing to the next.

    Bytes that cannot be decompressed are yielded unchanged in a separate segment. A truncated file yields all
    recoverable content, and an uncompressed file is a single segment.
    """
    is_compressed = stream.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    stream.seek(0)
    if not is_compressed:
        yield stream
        return
    for _, chunks in groupby(_portions(stream), itemgetter(0)):
        yield BufferedReader(_ChunkStream(chunk for _, chunk in chunks if chunk))


def _portions(stream: BinaryIO) -> Iterator[tuple[bool, bytes]]:
    """Yield ``(is_decompressed, chunk)`` pairs, passing through the raw bytes where decompression fails."""
    while data := stream.read(_READ_CHUNK_BYTES):
        start = stream.tell() - len(data)
        decompressor = zlib.decompressobj(GZIP_WBITS)
        buffer = bytearray()
        try:
            while data:
                if len(buffer) >= MAX_BUFFERED_BYTES:
                    yield True, buffer
                    buffer = bytearray()
                buffer += decompressor.decompress(data)
                data = b"" if decompressor.eof else stream.read(_READ_CHUNK_BYTES)
        except zlib.error:
            stream.seek(start)
            yield from ((False, chunk) for chunk in _read_until_next_member(stream))
        else:
            stream.seek(-len(decompressor.unused_data), SEEK_CUR)
            yield True, buffer


def _read_until_next_member(stream: BinaryIO) -> Iterator[bytes]:
    data = stream.read(_READ_CHUNK_BYTES)
    while (magic_offset := data.find(GZIP_MAGIC, 1)) < 0 and (
        next_chunk := stream.read(_READ_CHUNK_BYTES)
    ):
        yield data[: -len(GZIP_MAGIC)]
        data = data[-len(GZIP_MAGIC) :] + next_chunk
    end = len(data) if magic_offset < 0 else magic_offset
    stream.seek(end - len(data), SEEK_CUR)
    yield data[:end]


class _ChunkStream(RawIOBase):
    """A readable stream backed by an iterator of non-empty byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._portions = chunks
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        remaining = self._rest or memoryview(next(self._portions, b""))
        size = min(len(buffer), len(remaining))
        buffer[:size], self._rest = remaining[:size], remaining[size:]
        return size
