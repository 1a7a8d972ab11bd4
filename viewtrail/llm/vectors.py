"""Shared helpers for embedding operators: validation, quantization and distributed array sums."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, count, desc, floor, forall, size, transform
from pyspark.sql.pandas.types import from_arrow_schema


@dataclass(frozen=True)
class Grid:
    """Quantization grid for finite vectors of length `dimensions`; maps x to floor(`scale` * x)."""

    dimensions: int
    scale: int

    def usable(self, embeddings: DataFrame) -> DataFrame:
        """Filter to rows whose `embedding` is finite and has the expected length."""
        return embeddings.where(_is_finite() & (size("embedding") == self.dimensions))

    def integers(self) -> Column:
        return transform("embedding", lambda x: floor(x.cast("double") * self.scale))


def choose_grid(embeddings: DataFrame, scale: int) -> tuple[Grid, float]:
    """Return the grid for the most common `embedding` length and a bound on quantized magnitudes.

    Ignores vectors that are null, empty, or have a null or non-finite component. Ties are broken by
    the greater length. If there are no valid vectors, the grid has zero dimensions.
    """
    magnitude = array_max(transform("embedding", lambda x: F.abs(x.cast("double"))))
    most_common = (
        embeddings.where(_is_finite())
        .groupBy(size("embedding").alias("length"))
        .agg(count("*").alias("vectors"), F.max(magnitude).alias("magnitude"))
        .orderBy(desc("vectors"), desc("length"))
        .first()
    )
    if most_common is None:
        return Grid(0, scale), 0
    return Grid(most_common.length, scale), most_common.magnitude * scale + 1


def lists_to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list and `width` columns."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def array_sum(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], zero: np.ndarray
) -> np.ndarray:
    """Sum `batch_fn` over all batches of `df` into an array with the shape and dtype of `zero`.

    Each task sums its own batches and a shuffle combines the partial sums element-wise, so the
    driver collects a single array regardless of the number of tasks.
    """
    schema = pa.schema(
        [("cell", pa.int64()), ("value", pa.from_numpy_dtype(zero.dtype))]
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(batch_fn, batches), zero).ravel()
        nonzero_indexes = np.flatnonzero(values)
        yield pa.record_batch([nonzero_indexes, values[nonzero_indexes]], schema=schema)

    partial_sums = df.mapInArrow(sum_partition, from_arrow_schema(schema))
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = zero.copy()
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total


def _is_finite() -> Column:
    """Check that `embedding` is non-empty and all its components are finite.

    Spark orders NaN above infinity, so a single comparison rejects both.
    """
    return (size("embedding") > 0) & forall("embedding", lambda x: F.abs(x) < inf)
