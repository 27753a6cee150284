"""Parser for the vocabulary and settings in a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values from the SentencePiece protobuf schema: piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2

# Protobuf field numbers used by this parser, grouped by message.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer", 5: "denormalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {
    3: "model_type",
    24: "space_as_suffix",
    35: "byte_fallback",
    41: "begin_id",
    42: "end_id",
    44: "unknown_text",
}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "dummy_prefix",
    4: "squeeze_spaces",
    5: "mark_spaces",
}
_VARINT, _FIXED_SIZES = 0, {1: 8, 5: 4}


def _read_varint(data: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while data[position] & 0x80:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | data[position] << shift, position + 1


def _parse_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_SIZES:
            value = _FIXED_SIZES[wire_type]
        else:
            value, position = _read_varint(message, position)
        if wire_type != _VARINT:
            value, position = message[position : position + value], position + value
        if field_number in field_names:
            yield field_names[field_number], value


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary with the text, merge score and piece type of each id."""

    texts: list[str]
    scores: list[float]
    kinds: list[int]
    begin_id: int = 1
    end_id: int = 2
    unknown_text: str = " ⁇ "
    dummy_prefix: bool = True

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a BPE model that uses byte fallback and does not normalize its input.

        Raises ``ValueError`` for any other model, since encoding with it would be incorrect.
        """
        fields = list(_parse_fields(Path(path).read_bytes(), _MODEL_FIELDS))
        pieces = [
            dict(_parse_fields(value, _PIECE_FIELDS))
            for name, value in fields
            if name == "piece"
        ]
        settings = dict(fields)
        trainer = dict(_parse_fields(settings.get("trainer", b""), _TRAINER_FIELDS))
        normalizer = dict(
            _parse_fields(settings.get("normalizer", b""), _NORMALIZER_FIELDS)
        )
        model = cls(
            texts=[piece["text"].decode() for piece in pieces],
            scores=[
                struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
            ],
            kinds=[piece.get("kind", NORMAL) for piece in pieces],
            begin_id=trainer.get("begin_id", cls.begin_id),
            end_id=trainer.get("end_id", cls.end_id),
            unknown_text=trainer.get(
                "unknown_text", cls.unknown_text.encode()
            ).decode(),
            dummy_prefix=bool(normalizer.get("dummy_prefix", True)),
        )
        tokens = {
            text for text, kind in zip(model.texts, model.kinds) if kind == NORMAL
        }
        unsupported = {
            "is not a byte-pair model": trainer.get("model_type") != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get("byte_fallback"),
            "has no begin or end id": max(model.begin_id, model.end_id) >= len(pieces),
            "has pieces of other kinds": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "merges characters that it lacks": set("".join(tokens)) - tokens,
            "rewrites characters": normalizer.get("character_map")
            or settings.get("denormalizer"),
            "removes spaces": normalizer.get("squeeze_spaces", True),
            "leaves spaces unmarked": not normalizer.get("mark_spaces", True),
            "ends its pieces with spaces": trainer.get("space_as_suffix"),
        }
        reasons = [reason for reason, applies in unsupported.items() if applies]
        if reasons:
            raise ValueError(f"cannot use {path}: it {' and '.join(reasons)}")
        return model
