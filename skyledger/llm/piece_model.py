"""Parse the vocabulary from a SentencePiece model file (a Protocol Buffers message)."""

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

SPACE_MARKER = "▁"

# Field numbers and enum values from the published schema, sentencepiece_model.proto.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_TEXT = 44
_START_ID, _END_ID = 41, 42
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

# Later protobuf fields override earlier ones, so appending these bytes to a serialized model
# disables its leading space (add_dummy_prefix).
NO_LEADING_SPACE = bytes([_NORMALIZER << 3 | 2, 2, _LEADING_SPACE << 3, 0])


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with byte fallback. A piece's id is its index in the lists."""

    spellings: list[str]
    scores: list[float]
    kinds: list[int]
    leading_space: bool
    unknown_text: str
    start_id: int
    end_id: int

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse a model, raising ``ValueError`` if its encoding depends on more than BPE merges."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(content):
            if field_number == _PIECE:
                pieces.append(dict(_iter_protobuf_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer, normalizer, denormalizer = specs.values()
        kinds = [piece.get(_KIND, NORMAL) for piece in pieces]
        violations = {
            "is not of the BPE type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "ends its words in spaces": trainer.get(_SPACE_AS_SUFFIX),
            "rewrites characters": any(
                spec.get(_CHARACTER_MAP) for spec in (normalizer, denormalizer)
            ),
            "drops spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "doesn't mark spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if any(violations.values()):
            raise ValueError(
                f"the model {', '.join(reason for reason in violations if violations[reason])}"
            )
        return cls(
            spellings=[piece[_SPELLING].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
            ],
            kinds=kinds,
            leading_space=bool(normalizer.get(_LEADING_SPACE, True)),
            unknown_text=trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode(),
            start_id=trainer.get(_START_ID, 1),
            end_id=trainer.get(_END_ID, 2),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read({1: 8, 5: 4}.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )
