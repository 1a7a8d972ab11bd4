"""Load a SentencePiece byte-pair encoding (BPE) model from its protobuf file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Piece types, the BPE model type and field numbers, as defined in sentencepiece_model.proto.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
BYTE_PAIR = 2
PIECE = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
TEXT, SCORE, KIND = 1, 2, 3
MODEL_TYPE = 3
SPACE_AS_SUFFIX = 24
BYTE_FALLBACK = 35
UNKNOWN_SURFACE = 44
BEGIN = 46
END = 47
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZES_SPACES = 4
ESCAPES_SPACES = 5


@dataclass(frozen=True)
class PieceModel:
    """The text, score and type of each token id. `adds_space` prepends a space before encoding."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_id: int
    end_id: int
    unknown_surface: str
    adds_space: bool


def read_model(path: str | None = None) -> PieceModel:
    """Load the model at `path`, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.

    Only lossless BPE models are supported: they need byte fallback and BOS and EOS pieces, with no
    normalisation or disabled pieces. Other models raise an error, as they would produce wrong ids.
    """
    model_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    fields = list(_iter_protobuf_fields(model_path.read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for number, value in fields
        if number == PIECE
    ]
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
        for number in (TRAINER, NORMALIZER, DENORMALIZER)
    )
    kinds = tuple(entry.get(KIND, NORMAL) for entry in entries)
    violations = {
        "is not a byte-pair model": trainer.get(MODEL_TYPE) != BYTE_PAIR,
        "has no byte fallback": not trainer.get(BYTE_FALLBACK),
        "puts spaces after words": trainer.get(SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(CHARACTER_MAP)
        or denormalizer.get(CHARACTER_MAP),
        "squeezes spaces": normalizer.get(SQUEEZES_SPACES, True),
        "leaves spaces unmarked": not normalizer.get(ESCAPES_SPACES, True),
        "has disabled pieces": UNUSED in kinds,
    }
    if any(violations.values()):
        raise ValueError(
            f"{model_path.name} {' and '.join(filter(violations.get, violations))}"
        )
    pieces = tuple(entry[TEXT].decode() for entry in entries)
    return PieceModel(
        pieces,
        tuple(struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries),
        kinds,
        begin_id=pieces.index(trainer.get(BEGIN, b"<s>").decode()),
        end_id=pieces.index(trainer.get(END, b"</s>").decode()),
        unknown_surface=trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        adds_space=bool(normalizer.get(DUMMY_PREFIX, True)),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
