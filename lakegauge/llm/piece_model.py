"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

# SentencePiece whitespace marker.
SPACE_MARK = "▁"

# Enum values and field numbers from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_MARK_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, as (text, score, kind) tuples in id order, and its normalisation settings."""

    pieces: tuple[tuple[str, float, int], ...]
    is_bpe: bool
    adds_leading_space: bool = True
    removes_extra_spaces: bool = False
    character_map: bytes = b""

    @property
    def user_defined(self) -> list[str]:
        return [text for text, _, kind in self.pieces if kind == USER_DEFINED]

    @classmethod
    def read(cls, path: str | Path) -> "PieceModel":
        """Load a local model file on the driver; executors receive the model with their tasks."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raise ``ValueError`` for unsupported features that would encode incorrectly."""
        fields = list(_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == section
                    )
                )
            )
            for section in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = tuple(
            _parse_piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARK_SPACES, 1)
        ):
            raise ValueError(
                "only unigram and BPE models that mark leading spaces are supported"
            )
        if denormalizer.get(_CHARACTER_MAP):
            raise ValueError("a character map for decoding is not supported")
        if any(
            kind not in (NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE)
            for _, _, kind in pieces
        ):
            raise ValueError("unused pieces are not supported")
        options = (
            bool(normalizer.get(option, True))
            for option in (_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES)
        )
        return cls(
            pieces, model_type == _BPE, *options, normalizer.get(_CHARACTER_MAP, b"")
        )


def _parse_piece(fields: dict) -> tuple[str, float, int]:
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return fields[_PIECE_TEXT].decode(), score, fields.get(_PIECE_KIND, NORMAL)


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field: varint, 64-bit, length-delimited or 32-bit."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("this is not a SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        shift += 7
        if byte[0] < 0x80:
            return value
    raise ValueError("the model file is cut off")
