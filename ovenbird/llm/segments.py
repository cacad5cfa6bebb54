"""Tokenisation with a segment cache, to avoid re-encoding repeated text."""

import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ovenbird.llm.batches import get_offsets, get_data_buffer, to_binary_array

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# A worker's cache is cleared when it exceeds this size. Clearing affects performance but never the token ids.
MAX_CACHE_BYTES = 64 << 20


def get_tokenizer_path(filename: str) -> Path:
    """Return the path to ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], filename)


def enclose(
    ids: pa.ListArray, before: Sequence[int] = (), after: Sequence[int] = ()
) -> pa.ListArray:
    """Prepend ``before`` and append ``after`` to each list of token ids."""
    offsets = get_offsets(ids)
    special_ids = [*before, *after]
    positions = np.repeat(
        np.column_stack([offsets[:-1], offsets[1:]]), [len(before), len(after)], axis=1
    )
    values = np.insert(
        ids.flatten().to_numpy(),
        positions.ravel(),
        np.tile(np.int32(special_ids), len(ids)),
    )
    return pa.ListArray.from_arrays(
        offsets + len(special_ids) * np.arange(len(offsets)), values
    )


class SegmentEncoder:
    """Encoder that splits texts at guaranteed token boundaries and encodes only uncached segments.

    ``safe_splits[a, b]`` is true if splitting between bytes ``a`` and ``b`` leaves the tokenisation unchanged.
    """

    def __init__(
        self, safe_splits: np.ndarray, encode: Callable[[list[str]], list[list[int]]]
    ):
        self._cuts = safe_splits.ravel()
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data = get_data_buffer(texts)
        text_offsets = get_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        cache_indices = self._remember(segments.dictionary)
        ids = self._ids.take(cache_indices).take(segments.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(segment_offsets, text_offsets)), ids.values
        )

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _remember(self, unique_segments: pa.BinaryArray) -> np.ndarray:
        """Encode and cache any missing segments, then return the cache index of every segment."""
        if self._segments.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._segments, unique_segments)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._segments) + np.arange(len(misses))
        uncached = unique_segments.take(misses)
        batches = (
            uncached[start : start + 4096].cast(pa.string()).to_pylist()
            for start in range(0, len(uncached), 4096)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), TOKEN_IDS_TYPE) for batch in batches),
            ]
        )
        self._segments = pa.concat_arrays([self._segments, uncached])
        return cache_indices
