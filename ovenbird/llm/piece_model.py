"""Parser for SentencePiece model files (protobuf format)."""

import struct
from collections.abc import Iterator
from io import BytesIO
from pathlib import Path
from typing import NamedTuple

# Piece type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "▁"

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_BPE_MODEL_TYPE = 2


class Piece(NamedTuple):
    """A vocabulary entry, with space markers replaced by plain spaces. Higher-scoring merges are applied first."""

    text: str
    score: float
    kind: int


class PieceModel(NamedTuple):
    """The vocabulary, indexed by token id, and the settings needed for encoding and decoding."""

    pieces: list[Piece]
    leading_space: bool
    begin_ids: list[int]
    end_ids: list[int]
    unknown_surface: str


def read_piece_model(path: str | Path) -> PieceModel:
    """Load a SentencePiece model. Only BPE models with byte fallback and no text normalisation are supported."""
    fields = list(_parse_protobuf_fields(Path(path).read_bytes()))
    trainer, normaliser = (
        dict(_parse_protobuf_fields(dict(fields).get(spec, b"")))
        for spec in (_TRAINER, _NORMALISER)
    )
    pieces = [
        _parse_piece(dict(_parse_protobuf_fields(value)))
        for field_number, value in fields
        if field_number == _PIECE
    ]
    violations = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "normalises text": normaliser.get(_CHARACTER_MAP)
        or normaliser.get(_SQUEEZE_SPACES, True),
        "has user-defined or unused pieces": {piece.kind for piece in pieces}
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if any(violations.values()):
        raise ValueError(
            f"{path} is not supported: it {', '.join(reason for reason, failed in violations.items() if failed)}"
        )
    # A model without a BOS or EOS token stores -1, which is parsed as a large unsigned integer.
    bos_ids, eos_ids = (
        [id_] if id_ < len(pieces) else []
        for id_ in (trainer.get(_BEGIN_ID, 1), trainer.get(_END_ID, 2))
    )
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces,
        bool(normaliser.get(_LEADING_SPACE, True)),
        bos_ids,
        eos_ids,
        unknown_surface,
    )


def _parse_piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            read_varint()
            if wire_type == 0
            else stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
        )
