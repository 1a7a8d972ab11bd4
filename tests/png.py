"""Minimal PNG encoder for building test thumbnails with known pixel values."""

import struct
import zlib

import numpy as np


def encode_png(pixels: np.ndarray, first_filter: int = 0, interlace: int = 0) -> bytes:
    """Encode `pixels` as an 8-bit RGB PNG, cycling through the five scanline filter types."""
    height, width, _ = pixels.shape
    rows = np.pad(pixels.reshape(height, -1).astype(int), ((1, 0), (3, 0))).tolist()
    data = bytearray()
    for row_index, (prev_row, row) in enumerate(zip(rows, rows[1:])):
        data.append(filter_type := (first_filter + row_index) % 5)
        for value, left, up, upper_left in zip(row[3:], row, prev_row[3:], prev_row):
            paeth = min(
                (left, up, upper_left), key=lambda x: abs(left + up - upper_left - x)
            )
            data.append(
                (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )
    header = b"IHDR" + struct.pack(">II5B", width, height, 8, 2, 0, 0, interlace)
    compressed = zlib.compress(data)
    chunks = (header, b"IDAT" + compressed[:5], b"IDAT" + compressed[5:], b"IEND")
    framed = ((len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks)
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)
