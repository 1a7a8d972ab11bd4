"""Compute the exact byte-pair encoding of a very long word from its separately encoded chunks."""

from collections.abc import Callable, Iterable


def merge_encoded_chunks(
    chunks: Iterable[list[int]], reencode: Callable[[tuple[int, ...]], list[int]]
) -> list[int]:
    """Return the token ids of the whole word. `reencode` encodes the text of the given ids.

    A token sequence is correctly encoded if every adjacent pair is the encoding of its own text.
    A window around each chunk boundary is therefore re-encoded, and widened until its first and
    last tokens are unchanged.
    """
    merged = []
    for chunk in chunks:
        n_left, n_right = 2, 2
        while True:
            window = (*merged[-n_left:], *chunk[:n_right])
            reencoded = reencode(window)
            left_stable = n_left >= len(merged) or reencoded[0] == window[0]
            right_stable = n_right >= len(chunk) or reencoded[-1] == window[-1]
            if left_stable and right_stable:
                break
            n_left = n_left * (1 if left_stable else 2)
            n_right = n_right * (1 if right_stable else 2)
        merged[-n_left:] = reencoded + chunk[n_right:]
    return merged
