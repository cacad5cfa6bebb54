"""Token shard files: token IDs stored in patched frame-of-reference (PFOR) blocks (Zukowski et al., 2006).

Each block stores 256 IDs as offsets from its minimum. The offsets are packed into consecutive bit planes, using the
bit width of a given percentile. Wider offsets are *exceptions*, whose positions and high bits are stored separately.

Shard layout (little-endian): the bit planes of all blocks, exception positions, exception high bits, block index,
document table and footer. The index records where each block's planes and exceptions start, allowing random access to
any range of IDs. It ends with a sentinel entry. The last block is padded with its last ID.
"""

import struct

import numpy as np
import pyarrow as pa

BLOCK_SIZE = 256
PLANE_BYTES = BLOCK_SIZE // 8
MAGIC = b"PFORIDS1"

INDEX_ENTRY = np.dtype(
    [("minimum", "<u4"), ("first_plane", "<u4"), ("first_exception", "<u4")]
)
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("end", "<i8")])

# Plane count, exception count, byte width of an exception's high bits, block count, document count, magic bytes.
FOOTER_FORMAT = "<5Q8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)

_IDS_PER_CHUNK = 512 * BLOCK_SIZE


class ShardWriter:
    """Streams bit planes to a file, buffering only the much smaller exceptions and metadata until :meth:`finish`."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self.size = 0
        self._stream = stream
        self._rank = max(int(np.ceil(percentile / 100 * BLOCK_SIZE)) - 1, 0)
        self._waiting = np.empty(0, np.uint32)
        self._documents = [np.empty(0, DOCUMENT_ENTRY)]
        self._lists = [(np.empty(0, np.uint32),) * 3 + (np.empty(0, np.uint8),) * 2]

    def add(
        self, doc_ids: np.ndarray, end_offsets: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and their ``end_offsets`` into that array."""
        self._documents.append(
            np.rec.fromarrays([doc_ids, self.size + end_offsets], DOCUMENT_ENTRY)
        )
        self.size += len(token_ids)
        token_ids = np.concatenate([self._waiting, token_ids.astype(np.uint32)])
        aligned_ids, self._waiting = np.split(
            token_ids, [len(token_ids) // BLOCK_SIZE * BLOCK_SIZE]
        )
        for start in range(0, len(aligned_ids), _IDS_PER_CHUNK):
            self._pack(
                aligned_ids[start : start + _IDS_PER_CHUNK].reshape(-1, BLOCK_SIZE)
            )

    def finish(self) -> None:
        """Flush the last block, then write the exceptions, block index, document table and footer."""
        if len(self._waiting):
            self._pack(
                np.pad(self._waiting, (0, BLOCK_SIZE - len(self._waiting)), "edge")[
                    None
                ]
            )
        minima, widths, counts, positions, high_bits = map(
            np.concatenate, zip(*self._lists)
        )
        index = np.zeros(len(minima) + 1, INDEX_ENTRY)
        index["minimum"][:-1] = minima
        index["first_plane"][1:], index["first_exception"][1:] = np.cumsum(
            widths
        ), np.cumsum(counts)
        documents = np.concatenate(self._documents)
        for section in (
            positions,
            high_bits.astype(f"<u{high_bits.itemsize}"),
            index,
            documents,
        ):
            self._stream.write(section.tobytes())
        sizes = (
            widths.sum(),
            len(positions),
            high_bits.itemsize,
            len(minima),
            len(documents),
        )
        self._stream.write(struct.pack(FOOTER_FORMAT, *sizes, MAGIC))

    def _pack(self, blocks: np.ndarray) -> None:
        minima = blocks.min(axis=1)
        offsets = blocks - minima[:, None]
        widths = np.frexp(np.partition(offsets, self._rank, axis=1)[:, self._rank])[
            1
        ].astype(np.uint32)
        planes = np.empty((len(blocks), widths.max(), PLANE_BYTES), np.uint8)
        for bit in range(planes.shape[1]):
            planes[:, bit] = np.packbits(offsets & np.uint32(1 << bit) != 0).reshape(
                -1, PLANE_BYTES
            )
        self._stream.write(
            planes[np.arange(planes.shape[1]) < widths[:, None]].tobytes()
        )
        high_bits = (offsets >> widths[:, None]).ravel()
        exception_indices = np.flatnonzero(high_bits)
        counts = np.bincount(
            exception_indices // BLOCK_SIZE, minlength=len(blocks)
        ).astype(np.uint32)
        positions = (exception_indices % BLOCK_SIZE).astype(np.uint8)
        min_dtype = np.min_scalar_type(high_bits.max())
        self._lists.append(
            (
                minima,
                widths,
                counts,
                positions,
                high_bits[exception_indices].astype(min_dtype),
            )
        )


class ShardReader:
    """Reads any range of token IDs from a shard, and exposes its ``doc_ids`` and their token offsets (``bounds``)."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(FOOTER_BYTES, max(file.size() - FOOTER_BYTES, 0))
        if len(footer) < FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("not a complete token shard")
        num_planes, num_exceptions, high_bits_itemsize, num_blocks, num_docs, _ = (
            struct.unpack(FOOTER_FORMAT, footer)
        )
        self._places_at = num_planes * PLANE_BYTES
        self._uppers_at = self._places_at + num_exceptions
        self._upper_type = np.dtype(f"<u{high_bits_itemsize}")
        index_offset = self._uppers_at + num_exceptions * high_bits_itemsize
        self._index = self._read(index_offset, INDEX_ENTRY, 0, num_blocks + 1)
        doc_table = self._read(
            index_offset + self._index.nbytes, DOCUMENT_ENTRY, 0, num_docs
        )
        self.doc_ids = doc_table["doc_id"].copy()
        self.bounds = np.append(0, doc_table["end"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs at positions ``[start, stop)``."""
        first = start // BLOCK_SIZE
        last = -(-stop // BLOCK_SIZE)
        step = _IDS_PER_CHUNK // BLOCK_SIZE
        chunks = [
            self._unpack(self._index[block : min(block + step, last) + 1])
            for block in range(first, last, step)
        ]
        return np.concatenate([np.empty(0, np.uint32), *chunks])[
            start - first * BLOCK_SIZE : stop - first * BLOCK_SIZE
        ]

    def _read(
        self, section_offset: int, dtype: np.dtype, start: int, stop: int
    ) -> np.ndarray:
        data = self._file.read_at(
            int(stop - start) * dtype.itemsize,
            section_offset + int(start) * dtype.itemsize,
        )
        return np.frombuffer(data, dtype)

    def _unpack(self, index: np.ndarray) -> np.ndarray:
        widths = np.diff(index["first_plane"])
        exception_bounds = index["first_exception"]
        planes = np.zeros((len(widths), widths.max(), PLANE_BYTES), np.uint8)
        stored_planes = self._read(
            0, np.dtype((np.uint8, PLANE_BYTES)), *index["first_plane"][[0, -1]]
        )
        planes[np.arange(planes.shape[1]) < widths[:, None]] = stored_planes
        offsets = np.zeros((len(widths), BLOCK_SIZE), np.uint32)
        for bit in reversed(range(planes.shape[1])):
            offsets <<= 1
            offsets |= np.unpackbits(planes[:, bit]).reshape(-1, BLOCK_SIZE)
        block_indices = np.repeat(np.arange(len(widths)), np.diff(exception_bounds))
        positions = self._read(
            self._places_at, np.dtype(np.uint8), *exception_bounds[[0, -1]]
        )
        high_bits = self._read(
            self._uppers_at, self._upper_type, *exception_bounds[[0, -1]]
        )
        offsets[block_indices, positions] |= high_bits << widths[block_indices]
        return (offsets + index["minimum"][:-1, None]).ravel()
