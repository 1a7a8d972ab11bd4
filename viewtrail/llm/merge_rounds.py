"""Vectorized byte-pair encoding (BPE) of many words, in merge rounds over a flat symbol array.

Each round uses a segmented minimum to find the best-ranked pair in every word, leftmost on ties.
These pairs are merged simultaneously, the array is compacted, and finished words are removed.

A *word* ends between any two characters that are never adjacent in a piece, so no merge can cross
a word boundary. A *symbol* is a piece id or, for an out-of-vocabulary character, the vocabulary
size plus its code point. A user-defined piece, such as a chat marker, is a single-symbol word.
"""

import re
import sys
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewtrail.llm.piece_model import NORMAL, SPACE_MARK, USER_DEFINED, PieceModel
from viewtrail.llm.seams import merge_encoded_chunks

NO_PAIR = 2**30
# A word can take one round per symbol, so longer words are encoded in chunks and then recombined.
CHUNK_SYMBOLS = 128
BOUNDARY_CACHE_SIZE = 4096


class Ragged(NamedTuple):
    """A ragged array in which row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        selected = pa.LargeListArray.from_arrays(self.offsets, self.values).take(
            indices
        )
        return Ragged(selected.values.to_numpy(), selected.offsets.to_numpy())


class Merger:
    """A BPE encoder backed by a model's lookup tables, which are built once per task."""

    def __init__(self, model: PieceModel):
        self.pieces = model.pieces
        self.size = len(model.pieces)
        ids = {
            piece: i for i, piece in enumerate(model.pieces) if model.kinds[i] == NORMAL
        }
        bigrams = {pair for piece in ids for pair in pairwise(piece)}
        if not all(character in ids for pair in bigrams for character in pair):
            raise ValueError("some piece holds a character that is not a piece itself")

        self.symbol_of = np.arange(
            self.size, self.size + sys.maxunicode + 1, dtype=np.int32
        )
        characters = [piece for piece in ids if len(piece) == 1]
        self.symbol_of[list(map(ord, characters))] = [
            ids[piece] for piece in characters
        ]
        self.symbol_of[ord(" ")] = self.symbol_of[ord(SPACE_MARK)]

        # Few characters occur in multi-character pieces. Index those from 1 and map the rest to 0.
        bigram_ids = np.array([[ids[a], ids[b]] for a, b in bigrams], int).reshape(
            -1, 2
        )
        letters = np.unique(bigram_ids)
        self.letter_of = np.zeros(
            self.size + sys.maxunicode + 1, np.min_scalar_type(len(letters))
        )
        self.letter_of[letters] = np.arange(1, len(letters) + 1)
        self.may_join = np.zeros((len(letters) + 1,) * 2, bool)
        self.may_join[tuple(self.letter_of[bigram_ids].T)] = True

        merges = sorted(
            (ids[piece[:split]] << 32 | ids[piece[split:]], merged_id)
            for piece, merged_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self.pairs, self.merged = np.array([*merges, (2**62, self.size)]).T.copy()
        _, ranks = np.unique(-np.array(model.scores), return_inverse=True)
        self.rank_of = np.append(ranks, NO_PAIR)
        self._merge_again = lru_cache(BOUNDARY_CACHE_SIZE)(self._merge_again)

        self.defined = {
            p: i for i, p in enumerate(model.pieces) if model.kinds[i] == USER_DEFINED
        }
        longest_first = sorted(self.defined, key=len, reverse=True)
        self.any_defined = re.compile("|".join(map(re.escape, longest_first)))

    def encode(self, texts: list[str]) -> Ragged:
        """Return the fully merged symbols of each text, encoding each distinct word only once."""
        symbols, offsets = self._unmerged(texts)
        if not len(symbols):
            return Ragged(symbols, offsets)
        letters = self.letter_of[symbols]
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self.may_join[letters[:-1], letters[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        unique_words, inverse_indices = _deduplicate_words(Ragged(symbols, boundaries))
        words = self._merge_words(unique_words).take(inverse_indices)
        return Ragged(words.values, words.offsets[np.searchsorted(boundaries, offsets)])

    def _unmerged(self, texts: list[str]) -> Ragged:
        """Return the initial symbols: one per character or longest matching user-defined piece."""
        symbols, offsets = Ragged.of_sizes(
            self._symbols("".join(texts)), list(map(len, texts))
        )
        if not self.defined:
            return Ragged(symbols, offsets)
        keep_mask = np.ones(len(symbols), bool)
        for text, offset in zip(texts, offsets.tolist()):
            for match in self.any_defined.finditer(text.replace(" ", SPACE_MARK)):
                symbols[offset + match.start()] = self.defined[match[0]]
                keep_mask[offset + match.start() + 1 : offset + match.end()] = False
        return Ragged(
            symbols[keep_mask], np.searchsorted(np.flatnonzero(keep_mask), offsets)
        )

    def _symbols(self, text: str) -> np.ndarray:
        return self.symbol_of[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's merged piece id, or the vocabulary size if it has none."""
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[indices] == keys, self.merged[indices], self.size)

    def _rounds(self, words: Ragged) -> Ragged:
        """Run merge rounds on non-empty words. Symbols i and i + 1 merge into `pair_ids[i]`."""
        symbols = words.values.copy()
        sizes = np.diff(words.offsets)
        pair_ids = self._pair(symbols, np.roll(symbols, -1))
        pair_ids[words.offsets[1:] - 1] = self.size
        word_ids, finished = np.arange(len(sizes)), []
        while len(symbols):
            ends = np.cumsum(sizes)
            starts = ends - sizes
            best = np.minimum.reduceat(
                self.rank_of[pair_ids] << 32 | np.arange(len(symbols)), starts
            )
            has_pair = best >> 32 != NO_PAIR
            keep_mask = np.repeat(has_pair, sizes)
            finished.append(
                (symbols[~keep_mask], sizes[~has_pair], word_ids[~has_pair])
            )

            pos = best[has_pair] & (2**32 - 1)
            symbols[pos], pair_ids[pos], keep_mask[pos + 1] = (
                pair_ids[pos],
                self.size,
                False,
            )
            left = pos[pos > starts[has_pair]]
            right = pos[pos + 2 < ends[has_pair]]
            pair_ids[left - 1] = self._pair(symbols[left - 1], symbols[left])
            pair_ids[right] = self._pair(symbols[right], symbols[right + 2])
            symbols = symbols[keep_mask]
            pair_ids = pair_ids[keep_mask]
            sizes = sizes[has_pair] - 1
            word_ids = word_ids[has_pair]
        symbols, sizes, word_ids = map(np.concatenate, zip(*finished))
        return Ragged.of_sizes(symbols, sizes).take(np.argsort(word_ids))

    def _merge_words(self, words: Ragged) -> Ragged:
        offsets = words.offsets
        long_words = np.flatnonzero(np.diff(offsets) > CHUNK_SYMBOLS)
        splits = (
            np.arange(offsets[i], offsets[i + 1], CHUNK_SYMBOLS) for i in long_words
        )
        boundaries = np.unique(np.concatenate([offsets, *splits]))
        chunks = self._rounds(Ragged(words.values, boundaries))

        starts = np.searchsorted(boundaries, offsets)
        merged = [
            self._stitch(chunks, range(starts[i], starts[i + 1])) for i in long_words
        ]
        starts[long_words] = len(boundaries) - 1 + np.arange(len(long_words))
        sizes = np.append(
            np.diff(chunks.offsets), np.fromiter(map(len, merged), np.int64)
        )
        return Ragged.of_sizes(np.concatenate([chunks.values, *merged]), sizes).take(
            starts[:-1]
        )

    def _stitch(self, chunks: Ragged, indices: range) -> np.ndarray:
        rows = (chunks.row(index).tolist() for index in indices)
        return np.array(merge_encoded_chunks(rows, self._merge_again), np.int32)

    def _merge_again(self, ids: tuple[int, ...]) -> list[int]:
        symbols = self._symbols("".join(self.pieces[piece_id] for piece_id in ids))
        return self._rounds(Ragged.of_sizes(symbols, [len(symbols)])).values.tolist()


def _deduplicate_words(words: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the distinct `words` and each input word's index into them."""
    itemsize = words.values.itemsize
    buffers = [None, pa.py_buffer(words.offsets * itemsize), pa.py_buffer(words.values)]
    binary_words = pa.Array.from_buffers(
        pa.large_binary(), len(words.offsets) - 1, buffers
    )
    encoded = binary_words.dictionary_encode()
    _, offsets, values = encoded.dictionary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1) // itemsize
    values = np.frombuffer(values, words.values.dtype, offsets[-1])
    return Ragged(values, offsets), encoded.indices.to_numpy()
