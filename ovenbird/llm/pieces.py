"""SentencePiece BPE encoding and decoding, using backtracking instead of applying merges to the full text.

Exactly one segmentation of a text has only *compatible* adjacent pieces, meaning that re-encoding their concatenation
yields the same two pieces. That segmentation is the standard BPE result. The encoder therefore takes the longest match
at each position, tries shorter ones until one is compatible with the previous piece, and backtracks if none is. A
bitset of dead-end positions keeps the running time linear in the text length.
"""

import math
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, isnotnull

from ovenbird.llm.batches import (
    get_offsets,
    get_data_buffer,
    map_documents,
    pack_ids,
    cache_per_worker,
)
from ovenbird.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
    read_piece_model,
)
from ovenbird.llm.segments import SegmentEncoder, enclose
from ovenbird.llm.texts import select_texts_with_id

_PAIR_CACHE_SIZE = 1 << 18


def encode_documents(
    docs: DataFrame, model_file: str | Path, add_special_tokens: bool = True
) -> DataFrame:
    """Return each document's ``doc_id`` and token ``ids``, adding the model's BOS and EOS if ``add_special_tokens``.

    Null or empty text produces no content tokens. Duplicate rows are preserved.
    """
    get_codec = _make_codec_loader(docs, model_file)
    texts_df = select_texts_with_id(docs)
    return map_documents(
        texts_df,
        "text",
        lambda texts: [get_codec().encode(texts, add_special_tokens)],
        "ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, model_file: str | Path) -> DataFrame:
    """Decode each document's token ``ids`` and return ``doc_id`` and ``text``.

    Null arrays, null ids and control tokens produce no text. Out-of-vocabulary ids decode as the unknown piece, and
    each fallback byte that is not part of a valid UTF-8 sequence decodes as U+FFFD.
    """
    get_codec = _make_codec_loader(encoded_df, model_file)
    ids = array_compact(coalesce(col("ids").cast("array<int>"), array())).alias("ids")
    ids_df = encoded_df.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"), ids
    )
    return map_documents(
        ids_df, "ids", lambda id_lists: [get_codec().decode(id_lists)], "text string"
    )


def encode_and_decode(
    docs: DataFrame, model_file: str | Path, add_special_tokens: bool = True
) -> DataFrame:
    """Round-trip texts in one pass, returning ``doc_id``, ``packed_ids`` (little-endian 32-bit) and ``decoded``."""
    get_codec = _make_codec_loader(docs, model_file)

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        ids = get_codec().encode(texts, add_special_tokens)
        return pack_ids(ids), get_codec().decode(ids)

    return map_documents(
        select_texts_with_id(docs),
        "text",
        round_trip,
        "packed_ids binary, decoded string",
    )


def _make_codec_loader(
    df: DataFrame, model_file: str | Path
) -> Callable[[], "PieceCodec"]:
    return cache_per_worker(
        df.sparkSession, partial(PieceCodec, read_piece_model(model_file))
    )


class PieceCodec:
    """Per-worker SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._kinds = np.array([piece.kind for piece in model.pieces], np.uint8)
        self._surfaces = pa.array(
            [self._surface(piece) for piece in model.pieces], pa.binary()
        )
        self._ids = {
            piece.text: id_
            for id_, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        }
        self._scores = {
            piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL
        }
        self._byte_ids = {
            self._surface(piece)[0]: id_
            for id_, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        self._matcher = ahocorasick.Automaton()
        self._next_shorter = {}
        safe_splits = np.ones((256, 256), bool)
        safe_splits[:, 0x80:0xC0] = False
        for text in (text for text in self._ids if len(text) > 1):
            self._matcher.add_word(text, text)
            prefixes = (text[:length] for length in range(len(text) - 1, 1, -1))
            self._next_shorter[text] = next(
                filter(self._ids.__contains__, prefixes), text[0]
            )
            for byte_pair in pairwise(text.encode()):
                safe_splits[byte_pair] = False
        self._matcher.make_automaton()
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._merges_back)
        self._encode_segments = SegmentEncoder(
            safe_splits, lambda segments: list(map(self._ids_of, segments))
        )

    def encode(self, texts: pa.Array, add_special_tokens: bool = True) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        ids = self._encode_segments(texts)
        return (
            enclose(ids, self._model.begin_ids, self._model.end_ids)
            if add_special_tokens
            else ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            np.int32(np.argmax(self._kinds == UNKNOWN)),
        )
        return pa.array(
            [
                self._text_of(ids[start:stop])
                for start, stop in pairwise(get_offsets(id_lists))
            ],
            pa.string(),
        )

    def _surface(self, piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text.removeprefix("<0x").removesuffix(">"))
        return {NORMAL: piece.text, UNKNOWN: self._model.unknown_surface, CONTROL: ""}[
            piece.kind
        ].encode()

    def _text_of(self, ids: np.ndarray) -> str:
        kinds = self._kinds[ids]
        # Fallback bytes do not combine across control tokens, so decode each span between them separately.
        boundaries = [-1, *np.flatnonzero(kinds == CONTROL), len(ids)]
        spans = [
            slice(left + 1, right)
            for left, right in pairwise(boundaries)
            if left + 1 < right
        ]
        text = "".join(
            _decode_utf8_lossy(
                get_data_buffer(self._surfaces.take(ids[span])).tobytes()
            )
            for span in spans
        )
        starts_with_normal_piece = spans and kinds[spans[0].start] == NORMAL
        return (
            text.removeprefix(" ")
            if self._model.leading_space and starts_with_normal_piece
            else text
        )

    def _ids_of(self, segment: str) -> list[int]:
        ids = []
        for piece in self._backtrack(segment):
            ids += (
                [self._ids[piece]]
                if piece in self._ids
                else map(self._byte_ids.get, piece.encode())
            )
        return ids

    def _backtrack(self, text: str) -> list[str]:
        longest_matches = list(text)
        for last_index, piece in self._matcher.iter(text):
            longest_matches[last_index + 1 - len(piece)] = piece
        dead_ends = bytearray(len(text) // 8 + 1)
        stack, start, piece = [""], 0, longest_matches[0]
        while True:
            end = start + len(piece)
            if not dead_ends[end >> 3] >> (end & 7) & 1 and self._compatible(
                stack[-1], piece
            ):
                stack.append(piece)
                if end == len(text):
                    return stack[1:]
                start, piece = end, longest_matches[end]
            elif len(piece) > 1:
                piece = self._next_shorter[piece]
            else:
                dead_ends[start >> 3] |= 1 << (start & 7)
                piece = stack.pop()
                start -= len(piece)

    def _merges_back(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` (highest score first, leftmost on ties) yields the same two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            scores = [
                self._scores.get(first + second, -math.inf)
                for first, second in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return symbols == ([left, right] if left else [right])


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
