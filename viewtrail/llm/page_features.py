"""Feature extraction for the block labeller: tag paths, hashed names and words, and block shape."""

import zlib

import numpy as np

from viewtrail.llm.lstm import SequenceFeatures
from viewtrail.llm.page_blocks import BLOCK_TAGS, Element, Page, name_words

WORD_BUCKETS = 128
NAME_BUCKETS = 2**15
# Maximum number of enclosing named elements that contribute name features to a block.
NAMED_STEPS = 4
SENTENCE_ENDS = tuple('.!?。"”')

_TAG_BITS = {tag: 1 << position for position, tag in enumerate(BLOCK_TAGS)}
_PATH_BYTES = -(-3 * len(BLOCK_TAGS) // 8)
_SHAPE_SIZE = 9

FEATURES = 8 * _PATH_BYTES + WORD_BUCKETS + _SHAPE_SIZE


def block_vectors(page: Page) -> SequenceFeatures:
    """Return each block's dense vector of length `FEATURES` and the hashed names on its path."""
    if not page.blocks:
        return SequenceFeatures(np.zeros((0, FEATURES), np.float32), [])
    counts = _word_counts(page)
    word_freqs = counts / (counts.sum(axis=1, keepdims=True) + 4)
    dense = np.hstack(
        [_tag_paths(page), word_freqs, _shape_features(page)], dtype=np.float32
    )
    return SequenceFeatures(dense, _name_buckets(page))


def _tag_paths(page: Page) -> np.ndarray:
    """Multi-hot encode the block tags on each block's path and one-hot encode the two innermost."""
    paths, n_tags = [(0, 0, 0)], len(BLOCK_TAGS)
    for element in page.elements[1:]:
        mask, outer, inner = paths[element.parent]
        tag_bit = _TAG_BITS.get(element.tag)
        paths.append(
            (mask | tag_bit, inner, tag_bit) if tag_bit else (mask, outer, inner)
        )
    packed = b"".join(
        ((mask << n_tags | outer) << n_tags | inner).to_bytes(_PATH_BYTES)
        for mask, outer, inner in (paths[block.element] for block in page.blocks)
    )
    return np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(page.blocks), -1)


def _name_buckets(page: Page) -> list[list[int]]:
    """Return each block's name buckets: even for its innermost named element, odd for the rest."""
    paths, buckets = [[]], [[]]
    for element in page.elements[1:]:
        path, path_buckets = paths[element.parent], buckets[element.parent]
        if element.names:
            path = [_element_buckets(element), *path[: NAMED_STEPS - 1]]
            path_buckets = [
                *path[0],
                *{bucket + 1 for ancestor in path[1:] for bucket in ancestor},
            ]
        paths.append(path)
        buckets.append(path_buckets)
    return [buckets[block.element] for block in page.blocks]


def _element_buckets(element: Element) -> set[int]:
    """Hash an element's full names and their individual words into buckets.

    Keys are namespaced by tag for `article`, `main` and `section`, where their meaning can differ.
    """
    namespace = element.tag if element.tag in ("article", "main", "section") else ""
    keys = [
        key for name in element.names for key in (f"={name.lower()}", *name_words(name))
    ]
    return {
        2 * zlib.crc32(f"{namespace} {key}".encode()) % NAME_BUCKETS for key in keys
    }


def _word_counts(page: Page) -> np.ndarray:
    block_words = [block.text.encode().lower().split() for block in page.blocks]
    hashes = np.array(
        [crc for words in block_words for crc in map(zlib.crc32, words)], np.int64
    )
    rows = np.repeat(np.arange(len(block_words)), [len(words) for words in block_words])
    indices = rows * WORD_BUCKETS + hashes % WORD_BUCKETS
    return np.bincount(indices, minlength=len(block_words) * WORD_BUCKETS).reshape(
        len(block_words), -1
    )


def _shape_features(page: Page) -> np.ndarray:
    """Compute each block's length, link density, sentence-ending, depth and container features."""
    nearest_block, depths = [0], [0]
    for index, element in enumerate(page.elements[1:], 1):
        is_block = element.tag in _TAG_BITS
        nearest_block.append(index if is_block else nearest_block[element.parent])
        depths.append(depths[element.parent] + is_block)
    block_stats = [
        (
            len(block.text),
            block.link_chars,
            block.text.endswith(SENTENCE_ENDS),
            depths[block.element],
            nearest_block[page.elements[nearest_block[block.element]].parent],
        )
        for block in page.blocks
    ]
    length, link_chars, is_sentence, depth, container = np.array(block_stats).T
    non_link_chars = np.bincount(container, length - link_chars)
    is_first = np.diff(container, prepend=-1) != 0
    return np.column_stack(
        [
            np.minimum(np.log1p(length), 7) / 4,
            link_chars / length,
            is_sentence,
            np.tanh(np.diff(depth, prepend=depth[0]) / 2),
            np.tanh((depth - depth[np.argmax(non_link_chars[container])]) / 2),
            is_first,
            np.append(is_first[1:], True),
            non_link_chars[container] / max(non_link_chars.sum(), 1),
            non_link_chars[container] == non_link_chars.max(),
        ]
    )
