"""Parse the vocabulary and encoding settings from a SentencePiece model file."""

from collections.abc import Iterator
from dataclasses import dataclass

from sentencepiece import SentencePieceProcessor

# The character SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 3, 24
_DUMMY_PREFIX, _TRIMS_SPACES = 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary stored as plain Python values.

    ``pieces`` maps the UTF-8 bytes of each normal piece, with literal spaces, to its id.
    ``surfaces`` holds the decoded bytes of each id. ``byte_ids`` holds the id of each byte value if
    the model uses byte fallback.
    """

    is_bpe: bool
    pieces: dict[bytes, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    hides_first_space: bool


def parse_model(proto: bytes) -> PieceModel:
    """Parse a unigram or BPE model, rejecting models with user-defined or unused pieces."""
    processor = SentencePieceProcessor(model_proto=proto)
    types, trainer, normalizer = [], {}, {}
    for field_number, value in _iter_proto_fields(proto):
        if field_number == _PIECE:
            types.append(dict(_iter_proto_fields(value)).get(_PIECE_TYPE, _NORMAL))
        elif field_number in (_TRAINER, _NORMALIZER):
            (trainer if field_number == _TRAINER else normalizer).update(
                _iter_proto_fields(value)
            )
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
    types_supported = set(types) <= {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
    if (
        model_type not in (_UNIGRAM, _BPE)
        or trainer.get(_SPACE_AS_SUFFIX)
        or not types_supported
    ):
        raise ValueError(
            "need a unigram or BPE model with leading spaces and no custom pieces"
        )

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if types[piece_id] == _NORMAL:
            return piece.replace(SPACE_MARK, " ").encode()
        if types[piece_id] == _BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return processor.decode([piece_id]).encode()

    ids = range(len(types))
    surfaces = list(map(decode_piece, ids))
    return PieceModel(
        is_bpe=model_type == _BPE,
        pieces={surfaces[i]: i for i in ids if types[i] == _NORMAL},
        scores=[processor.get_score(i) for i in ids],
        surfaces=surfaces,
        byte_ids=sorted(
            (i for i in ids if types[i] == _BYTE), key=surfaces.__getitem__
        ),
        unknown_id=processor.unk_id(),
        hides_first_space=any(
            normalizer.get(field, 1) for field in (_DUMMY_PREFIX, _TRIMS_SPACES)
        ),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message.

    Used to read the few settings that the SentencePiece library does not expose.
    """
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]
