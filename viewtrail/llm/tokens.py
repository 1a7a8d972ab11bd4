"""Token counting with a published byte-pair encoding (BPE) vocabulary."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from viewtrail.llm.seams import merge_encoded_chunks

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Byte-level BPE splits text into pieces with this pattern, then merges bytes within each piece.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
WORD_CACHE_SIZE = 2**20
MAX_CACHED_WORD_CHARS = 32
# The encoder fails or takes quadratic time on very long pieces, so encode them in chunks.
CHUNK_SIZE = 2**10


def count_tokens(text: Column | str, vocabulary_path: str | None = None) -> Column:
    """Count the tokens in `text`, returning 0 for null.

    `vocabulary_path` points to a tiktoken rank file and defaults to `DEFAULT_VOCABULARY` in the
    directory set by the TOKENIZER_DIR environment variable. It is read on the driver and serialized
    with the tasks. Counts are exact for texts of any length, with or without spaces.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _TokenCountCache(ranks)
        for batch in batches:
            yield pa.array(
                [cache.of_text(value.as_py() or "") for value in batch], pa.int64()
            )

    return count(text)


class _TokenCountCache(dict):
    """Bounded cache of token counts per word, including the word's leading space.

    A leading space always starts a new piece, so a text's token count is the sum over its words.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding(
            "bpe", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, word: str) -> int:
        count = self.of_run(" " + word)
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_CHARS:
            self[word] = count
        return count

    def of_run(self, segment: str) -> int:
        if len(segment) <= CHUNK_SIZE:
            return len(self.encoding.encode_ordinary(segment))
        return sum(
            self.of_piece(match[0].encode())
            for match in regex.finditer(PRETOKENIZE_PATTERN, segment)
        )

    def of_piece(self, piece: bytes) -> int:
        encode = self.encoding._encode_single_piece
        decode = self.encoding.decode_bytes
        if len(piece) <= CHUNK_SIZE:
            return len(encode(piece))
        chunks = (
            encode(piece[start : start + CHUNK_SIZE])
            for start in range(0, len(piece), CHUNK_SIZE)
        )
        return len(
            merge_encoded_chunks(chunks, lambda token_ids: encode(decode(token_ids)))
        )

    def of_text(self, text: str) -> int:
        first_word, *words = SPACE_BEFORE_WORD.split(text)
        return self.of_run(first_word) + sum(map(self.__getitem__, words))
