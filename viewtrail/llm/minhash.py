"""Column functions for word shingles and their one-permutation MinHash sketches.

Each shingle is hashed once and assigned to one bin, which keeps its minimum (Li, Owen and Zhang,
"One Permutation Hashing", 2012). An empty bin probes the others in its own random order and copies
the first non-empty one (Shrivastava, "Optimal Densification for Fast and Accurate Minwise
Hashing", 2017). Two texts then match in a bin with a probability equal to their Jaccard similarity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, bit_count, col
from pyspark.sql.pandas.types import from_arrow_type

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB

HASHES = pa.list_(pa.int64())
SKETCH = pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("buckets", HASHES)])
PARITY_WORDS = 8
HASHED_SET = pa.struct([("hashes", HASHES), ("parity", HASHES)])
OVERLAP = pa.struct([("intersection", pa.int64()), ("union", pa.int64())])


@dataclass(frozen=True)
class MinHash:
    """MinHash over shingles of `width` words, with `bands` LSH buckets of `rows` bins each.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than
    `width` words has one shingle, and a null or blank text has none. Texts with similarity s share
    no bucket with a probability of about (1 - s**rows)**bands: by default 5e-6 at 0.8 and 6e-9 at
    0.85.
    """

    width: int = 5
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def sketch(self, text: Column | str) -> Column:
        """Return the shingle set's `size`, 128-bit `digest` and LSH `buckets`."""
        n_bins = self.bands * self.rows
        probe_ranks = np.tile(np.arange(n_bins, dtype=np.uint16), (n_bins, 1))
        probe_ranks = (
            np.random.default_rng(self.seed).permuted(probe_ranks, axis=1).T.copy()
        )
        return _map_tokenized_texts(
            lambda words: self._sketch(words, probe_ranks), SKETCH, text
        )

    def hashed_set(self, text: Column | str) -> Column:
        """Return distinct 64-bit shingle `hashes` and `parity` for `min_symmetric_difference`."""

        def hash_with_parity(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            hashes = self._hashes(words).view(np.int64)
            n_bits = 64 * PARITY_WORDS
            is_odd = np.bincount(hashes % n_bits, minlength=n_bits) % 2
            return hashes, np.packbits(is_odd).view(np.int64)

        return _map_tokenized_texts(hash_with_parity, HASHED_SET, text)

    def overlap(self, left: Column | str, right: Column | str) -> Column:
        """Return the exact `intersection` and `union` sizes of two texts' unhashed shingle sets."""

        def count_overlap(
            left_words: list[bytes], right_words: list[bytes]
        ) -> tuple[int, int]:
            left_shingles = self._shingles(left_words)
            right_shingles = self._shingles(right_words)
            n_shared = len(left_shingles & right_shingles)
            return n_shared, len(left_shingles) + len(right_shingles) - n_shared

        return _map_tokenized_texts(count_overlap, OVERLAP, left, right)

    def _shingles(self, words: list[bytes]) -> set[tuple[bytes, ...]]:
        return set(
            zip(*(words[start:] for start in range(min(self.width, len(words)))))
        )

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        if not words:
            return word_hashes
        width = min(self.width, len(words))
        count = len(words) - width + 1
        hashes = np.sort(
            _combine_hashes(
                [word_hashes[i : i + count] for i in range(width)], self.seed
            )
        )
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def _sketch(self, words: list[bytes], probe_ranks: np.ndarray) -> tuple:
        """Sketch one text. `probe_ranks[j, i]` is the step at which an empty bin i probes bin j."""
        hashes = self._hashes(words)
        if not words:
            return 0, None, None
        bins = (hashes >> 32) * len(probe_ranks) >> 32
        is_bin_min = np.concatenate([[True], bins[1:] != bins[:-1]])
        filled_bins = bins[is_bin_min]
        min_hashes = hashes[is_bin_min]
        source_indices = np.full(len(probe_ranks), -1)
        source_indices[filled_bins] = np.arange(len(filled_bins))
        empty_bins = np.flatnonzero(source_indices < 0)
        source_indices[empty_bins] = probe_ranks[filled_bins][:, empty_bins].argmin(
            axis=0
        )
        bands = min_hashes[source_indices].reshape(self.rows, self.bands)
        buckets = _combine_hashes(bands, np.arange(self.bands, dtype=np.uint64))
        return len(hashes), xxhash.xxh3_128_digest(hashes), buckets.view(np.int64)


def min_symmetric_difference(left: Column, right: Column) -> Column:
    """Return a lower bound on two sets' symmetric difference size, given their parity bitmaps.

    Each shingle flips one bit of its set's bitmap, so shared ones cancel (Sandes, Teodoro and Melo,
    "Bitmap filter: Speeding up exact set similarity joins with bitwise operations", 2020).
    """
    return sum(bit_count(left[i].bitwiseXOR(right[i])) for i in range(PARITY_WORDS))


def _combine_hashes(
    columns: list[np.ndarray] | np.ndarray, seed: int | np.ndarray
) -> np.ndarray:
    """Combine equal-length `columns` of hashes into one well-mixed hash per position."""
    value = columns[0] ^ seed
    for column in columns[1:]:
        value = value * GOLDEN + column
    value = (value ^ value >> 30) * MIX_1
    value = (value ^ value >> 27) * MIX_2
    return value ^ value >> 31


def _map_tokenized_texts(
    func: Callable, return_type: pa.DataType, *texts: Column | str
) -> Column:
    """Apply `func` to `texts`, tokenized as bytes so that ASCII case and whitespace rules apply."""

    def tokenize(column: pa.Array) -> Iterator[list[bytes]]:
        return ((text.as_py() or b"").lower().split() for text in column)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(tokenize, columns))), return_type)

    encoded = (
        (col(text) if isinstance(text, str) else text).cast("binary") for text in texts
    )
    return arrow_udf(apply, from_arrow_type(return_type))(*encoded)
