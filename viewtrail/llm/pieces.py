"""SentencePiece encoding and decoding that match the reference library's output.

Both run in a single pass with no shuffle. Each task applies BPE merges to all distinct words in an
Arrow batch at once, in vectorised rounds. The model is serialised in the task closure, so executors
need neither the model file nor the library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, lit, struct

from viewtrail.llm.common import batch_by_size, with_fields
from viewtrail.llm.merge_rounds import Merger, Ragged
from viewtrail.llm.piece_model import BYTE, CONTROL, SPACE_MARK, UNKNOWN, PieceModel

BATCH_CHARS = 4 * 2**20
# Python's surrogateescape handler maps each invalid UTF-8 byte to one of these surrogates.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    documents: DataFrame,
    model: PieceModel,
    add_begin: bool = True,
    add_end: bool = True,
) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text` and optional BOS and EOS ids.

    Null text is treated as empty and produces no content tokens. Out-of-vocabulary characters fall
    back to their UTF-8 bytes, and invalid UTF-8 bytes are treated as U+FFFD. Runtime is linear in
    text length, even for text without spaces. Rows are encoded independently, so duplicates are
    preserved. Other columns pass through, but an existing `ids` column is replaced. User-defined
    pieces are never split or merged.
    """

    @arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger, byte_ids = Merger(model), _byte_ids(model)
        for batch in batches:
            texts = (_decode_utf8(raw.as_py() or b"") for raw in batch)
            prefixed_texts = (
                " " + text if text and model.adds_space else text for text in texts
            )
            for chunk in batch_by_size(prefixed_texts, BATCH_CHARS):
                ids, offsets = _apply_byte_fallback(
                    merger.encode(chunk), len(model.pieces), byte_ids
                )
                yield pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    bos, eos = (
        lit([token_id] if enabled else []).cast("array<int>")
        for token_id, enabled in ((model.begin_id, add_begin), (model.end_id, add_end))
    )
    ids = concat(bos, to_ids(col("text").cast("binary")), eos)
    return with_fields(documents, struct(ids.alias("ids")))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token `ids` to text, returning null for a null array.

    BOS and EOS ids produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and
    each byte piece that is not part of a valid UTF-8 sequence decodes as U+FFFD.
    """

    @arrow_udf("string")
    def to_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = np.array(model.kinds)
        unknown_id = model.kinds.index(UNKNOWN)
        piece_bytes = np.array(
            [_piece_to_bytes(model, i) for i in range(len(kinds))], object
        )

        def decode_row(row: np.ndarray) -> str:
            row = np.where((row >= 0) & (row < len(kinds)), row, unknown_id)
            is_control = kinds[row] == CONTROL
            spans = np.split(row, np.flatnonzero(is_control))
            text = "".join(
                _decode_utf8(b"".join(piece_bytes[span].tolist())) for span in spans
            )
            first_token = row[~is_control][:1]
            has_space_prefix = any(
                model.pieces[i].startswith(SPACE_MARK) for i in first_token
            )
            return text[1:] if has_space_prefix and model.adds_space else text

        for batch in batches:
            yield pa.array(
                [
                    None if row is None else decode_row(row)
                    for row in _iter_id_arrays(batch)
                ],
                "string",
            )

    return to_text(ids)


def as_bytes(ids: Column | str) -> Column:
    """Pack `ids` as little-endian unsigned 32-bit integers, the format used in training shards."""

    @arrow_udf("binary")
    def pack(batch: pa.Array) -> pa.Array:
        rows = (
            None if row is None else row.astype("<u4").tobytes()
            for row in _iter_id_arrays(batch)
        )
        return pa.array(rows, pa.binary())

    return pack(ids)


def _iter_id_arrays(batch: pa.Array) -> Iterator[np.ndarray | None]:
    """Yield each row's ids with nulls replaced by -1, or None for a null row."""
    ids = Ragged(batch.values.fill_null(-1).to_numpy(), batch.offsets.to_numpy())
    return (
        ids.row(i) if valid else None
        for i, valid in enumerate(batch.is_valid().to_pylist())
    )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(_SURROGATE_REPLACEMENTS)


def _piece_to_bytes(model: PieceModel, piece_id: int) -> bytes:
    piece = model.pieces[piece_id]
    kind = model.kinds[piece_id]
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)])
    special_token_text = {UNKNOWN: model.unknown_surface, CONTROL: ""}
    return special_token_text.get(kind, piece.replace(SPACE_MARK, " ")).encode()


def _byte_ids(model: PieceModel) -> np.ndarray:
    ids = (piece_id for piece_id, kind in enumerate(model.kinds) if kind == BYTE)
    return np.array(
        sorted(ids, key=lambda piece_id: _piece_to_bytes(model, piece_id)), np.int32
    )


def _apply_byte_fallback(encoded: Ragged, size: int, byte_ids: np.ndarray) -> Ragged:
    """Replace each out-of-vocabulary symbol (id >= `size`) with the ids of its UTF-8 bytes."""
    is_oov = encoded.values >= size
    oov_symbols, oov_indices = np.unique(encoded.values[is_oov], return_inverse=True)
    oov_bytes = [chr(symbol - size).encode() for symbol in oov_symbols.tolist()]
    fallback_ids = byte_ids[np.frombuffer(b"".join(oov_bytes), np.uint8)]
    lookup = Ragged.of_sizes(
        np.concatenate([np.arange(size, dtype=np.int32), fallback_ids]),
        [1] * size + list(map(len, oov_bytes)),
    )
    lookup_indices = encoded.values.copy()
    lookup_indices[is_oov] = size + oov_indices
    ids = lookup.take(lookup_indices)
    return Ragged(ids.values, ids.offsets[encoded.offsets])
