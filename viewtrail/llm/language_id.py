"""Language identification using rank-order profiles of character n-grams.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent 1-, 2- and 3-grams of lowercased words, which are runs of letters padded with a space on
each side. A text is assigned the language whose profile has the smallest out-of-place distance to
the text's most frequent n-grams.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, row_number, struct

from viewtrail.llm.common import batch_by_size, with_fields

UNDETERMINED = "und"
MAX_PROFILE_GRAMS = 1_000_000

SPACE = ord(" ")
CODE_POINT_BITS = 21
CHUNK_CHARS = 2**18

Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Profiles:
    """Up to `size` n-grams per language, most frequent first, encoded as packed code points."""

    grams: dict[str, list[int]]
    size: int


def fit_profiles(labelled_documents: DataFrame, size: int = 1000) -> Profiles:
    """Count the n-grams of each full `text` by `lang`, and keep the top `size` per language.

    Rows with no language or no letters are ignored. Frequency ties are broken by length, then by
    code point. Counts are pre-aggregated in each task, so a dominant language does not cause skew.
    Profiles are held in memory, so exceeding `MAX_PROFILE_GRAMS` in total raises `ValueError`.
    """
    texts = labelled_documents.select("lang", "text").dropna()
    counts = texts.mapInArrow(
        _count_by_language, "lang string, gram bigint, count bigint"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_grams = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", rank.alias("rank"), "gram")
        .filter(col("rank") <= size)
    )
    ranked = top_grams.take(MAX_PROFILE_GRAMS + 1)
    if len(ranked) > MAX_PROFILE_GRAMS:
        raise ValueError(f"lang has too many values for profiles of {size} n-grams")
    grams = {}
    for language, _, gram in sorted(ranked):
        grams.setdefault(language, []).append(gram)
    return Profiles(grams, size)


def identify(documents: DataFrame, profiles: Profiles, top_k: int = 300) -> DataFrame:
    """Add `lang_pred` and `score`, using only the `top_k` most frequent n-grams of the full `text`.

    An n-gram's out-of-place distance is the difference between its two ranks, or the profile size
    if it is missing from the profile. The score is 1 - distance / maximum possible distance. Ties
    are broken by language name. Text that is null or has no letters gets `und` and 0, as does all
    text if there are no profiles. Rows are scored independently. Other columns are preserved unless
    an output column has the same name.
    """
    return with_fields(documents, _nearest_language(profiles, top_k))


def filter_identified(
    documents: DataFrame, profiles: Profiles, min_score: float, top_k: int = 300
) -> DataFrame:
    """Keep rows identified with at least `min_score`, filling null `lang` with the prediction."""
    return (
        identify(documents.select(struct("*").alias("row"), "text"), profiles, top_k)
        .filter((col("lang_pred") != UNDETERMINED) & (col("score") >= min_score))
        .select(
            col("row").withField("lang", coalesce("row.lang", "lang_pred")).alias("row")
        )
        .select("row.*")
    )


def _nearest_language(profiles: Profiles, top_k: int) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _ProfileMatcher(profiles, top_k)
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        for texts in batches:
            yield pa.array(
                [matcher.nearest(text.as_py() or "") for text in texts], result_type
            )

    return predict("text")


class _ProfileMatcher:
    """Match text to profiles using a rank matrix with a row per n-gram and a column per language."""

    def __init__(self, profiles: Profiles, top_k: int):
        self.size, self.top = profiles.size, top_k
        self.languages = sorted(profiles.grams)
        self.letters = _letter_table()
        vocabulary = {gram for grams in profiles.grams.values() for gram in grams}
        self.grams = np.array([*sorted(vocabulary), np.iinfo(np.int64).max])
        self.ranks = np.full((len(self.grams), len(self.languages)), self.size + top_k)
        for column, language in enumerate(self.languages):
            rows = np.searchsorted(self.grams, profiles.grams[language])
            self.ranks[rows, column] = np.arange(len(rows))

    def nearest(self, text: str) -> tuple[str, float]:
        grams, counts = _count_grams(text, self.letters)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.top]]
        rows = np.searchsorted(self.grams, grams)
        ranks = self.ranks[np.where(self.grams[rows] == grams, rows, -1)]
        distances = np.minimum(np.abs(ranks.T - np.arange(len(grams))), self.size).sum(
            axis=1
        )
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (len(grams) * self.size)


def _letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(codes.view("U1")), codes, SPACE).astype(np.int64)


def _count_grams(text: str, letter_table: np.ndarray) -> Counts:
    """Return the distinct n-grams of `text` in ascending order, with their counts."""
    padded = f" {text.lower()}  "
    chunks = (
        padded[i : i + CHUNK_CHARS + 2] for i in range(0, len(padded) - 2, CHUNK_CHARS)
    )
    return _merge_counts(_count_chunk(chunk, letter_table) for chunk in chunks)


def _count_chunk(chunk: str, letter_table: np.ndarray) -> Counts:
    """Count the n-grams that start before the chunk's last two characters."""
    codes = letter_table[np.frombuffer(chunk.encode("utf-32-le"), np.uint32)]
    first = codes[:-2]
    second = codes[1:-1]
    third = codes[2:]
    first_is_letter = first != SPACE
    second_is_letter = second != SPACE
    bigrams = first << CODE_POINT_BITS | second
    trigrams = bigrams << CODE_POINT_BITS | third
    grams = (
        first[first_is_letter],
        bigrams[first_is_letter | second_is_letter],
        trigrams[second_is_letter],
    )
    return np.unique(np.concatenate(grams), return_counts=True)


def _merge_counts(parts: Iterable[Counts]) -> Counts:
    parts = iter(parts)
    grams, counts = next(parts)
    for part_grams, part_counts in parts:
        grams, inverse = np.unique(
            np.concatenate([grams, part_grams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, part_counts])).astype(
            np.int64
        )
    return grams, counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letter_table = _letter_table()
    for batch in batches:
        grouped = pa.table(batch).group_by("lang", use_threads=False)
        by_language = grouped.aggregate([("text", "list")])
        for language, texts in zip(by_language["lang"], by_language["text_list"]):
            chunks = map(
                " ".join,
                batch_by_size(
                    (text.as_py() for text in texts.values), CHUNK_CHARS // 2
                ),
            )
            grams, counts = _merge_counts(
                _count_grams(chunk, letter_table) for chunk in chunks
            )
            columns = [pa.repeat(language, len(grams)), grams, counts]
            yield pa.record_batch(columns, names=["lang", "gram", "count"])
