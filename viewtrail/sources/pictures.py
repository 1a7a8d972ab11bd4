"""Extract image features from the thumbnail PNG files landed by a fetcher.

An image is *readable* if it is a complete, non-interlaced 8-bit RGB PNG file with valid checksums.
The `picture` column holds the features of each URL's most recently fetched readable image.
"""

import hashlib
import struct
import sys
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, max_by, when
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth 8, colour type RGB, the only defined compression and filter methods, and no interlacing.
RGB8_HEADER_FIELDS = bytes([8, 2, 0, 0, 0])
# The weights of red, green and blue in a pixel's luma.
LUMA_WEIGHTS = (0.299, 0.587, 0.114)
BATCH_BYTES = 2**23

IMAGE_FEATURES_TYPE = pa.struct(
    [
        ("width", pa.int32()),
        ("height", pa.int32()),
        ("brightness", pa.float64()),
        ("contrast", pa.float64()),
        ("colour", pa.list_(pa.float64())),
        ("pixel_digest", pa.binary()),
    ]
)


def extract_thumbnail_features(images: DataFrame) -> DataFrame:
    """Return the features of the latest readable image for each fetched `thumbnail_url`.

    `picture` is an `IMAGE_FEATURES_TYPE` struct, or null if no image is readable. Its `colour`
    field holds the mean RGB values. Only the features are shuffled, never the images.
    """
    features_udf = arrow_udf(
        _compute_image_features, from_arrow_type(IMAGE_FEATURES_TYPE)
    )
    fetch_order = when(col("picture").isNotNull(), F.struct("fetched_at", "fetch_id"))
    features = images.withColumn("picture", features_udf("image"))
    return features.groupBy("thumbnail_url").agg(
        max_by("picture", fetch_order).alias("picture")
    )


def _compute_image_features(images: pa.Array) -> pa.Array:
    features = [None] * len(images)
    for batch in _iter_readable_batches(images):
        for _, shape_group in groupby(
            sorted(batch, key=_get_scanline_shape), _get_scanline_shape
        ):
            indices, scanlines = zip(*shape_group)
            for index, pixels in zip(indices, _unfilter(np.stack(scanlines))):
                luma = pixels @ LUMA_WEIGHTS
                digest = hashlib.sha256(pixels.tobytes()).digest()
                mean_rgb = pixels.mean(axis=(0, 1))
                features[index] = (
                    *luma.shape[::-1],
                    luma.mean(),
                    np.ptp(luma),
                    mean_rgb,
                    digest,
                )
    return pa.array(features, IMAGE_FEATURES_TYPE)


def _get_scanline_shape(entry: tuple[int, np.ndarray]) -> tuple[int, ...]:
    return entry[1].shape


def _iter_readable_batches(images: pa.Array) -> Iterator[list[tuple[int, np.ndarray]]]:
    batch, num_bytes = [], 0
    for index, image in enumerate(images):
        scanlines = _decode_scanlines(image.as_py() or b"")
        if scanlines is not None:
            batch.append((index, scanlines))
            num_bytes += scanlines.size
        if num_bytes >= BATCH_BYTES:
            yield batch
            batch, num_bytes = [], 0
    yield batch


def _decode_scanlines(png_bytes: bytes) -> np.ndarray | None:
    """Return each scanline's filter type and filtered bytes, or None if the PNG is unreadable."""
    chunks, offset = [], len(PNG_SIGNATURE)
    while offset + 12 <= len(png_bytes) and chunks[-1:] != [b"IEND"]:
        data_end = offset + 8 + int.from_bytes(png_bytes[offset : offset + 4])
        chunks.append(png_bytes[offset + 4 : data_end])
        if zlib.crc32(chunks[-1]).to_bytes(4) != png_bytes[data_end : data_end + 4]:
            return None
        offset = data_end + 4
    if not png_bytes.startswith(PNG_SIGNATURE) or chunks[-1:] != [b"IEND"]:
        return None
    if chunks[0][:4] != b"IHDR" or chunks[0][12:] != RGB8_HEADER_FIELDS:
        return None
    width, height = struct.unpack_from(">II", chunks[0], 4)
    expected_size = height * (1 + 3 * width)
    decompressor = zlib.decompressobj()
    try:
        data = decompressor.decompress(
            b"".join(c[4:] for c in chunks if c[:4] == b"IDAT"), expected_size + 1
        )
    except (zlib.error, OverflowError):
        return None
    if not (width and height and decompressor.eof and len(data) == expected_size):
        return None
    scanlines = np.frombuffer(data, np.uint8).reshape(height, -1)
    return scanlines if scanlines[:, 0].max() <= 4 else None


def _unfilter(scanlines: np.ndarray) -> np.ndarray:
    """Reverse PNG filtering for a batch of same-sized images and return their pixels.

    Each anti-diagonal depends only on earlier ones, so it is decoded in one vectorized step.
    """
    num_images, height, _ = scanlines.shape
    filter_types = scanlines[:, :, :1]
    residuals = scanlines[:, :, 1:].reshape(num_images, height, -1, 3)
    width = residuals.shape[2]
    padded = np.zeros((num_images, height + 1, width + 1, 3), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, upper_left = neighbours = np.stack(
            [padded[:, y + 1, x], padded[:, y, x + 1], padded[:, y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
        )
        predicted = np.choose(
            filter_types[:, y], [0, left, up, (left + up) // 2, paeth]
        )
        padded[:, y + 1, x + 1] = (residuals[:, y, x] + predicted) % 256
    return padded[:, 1:, 1:].astype(np.uint8)
