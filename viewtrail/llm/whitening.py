"""PCA whitening: project embeddings onto their leading principal components at unit variance.

The covariance matrix is never materialized, so the cost scales with dimensions times components.
Spark deduplicates the vectors and writes them to the shared folder as packed integer blocks. Each
matrix product in the Chebyshev-filtered subspace iteration is then one pass over those blocks, in
which each task accumulates X^T X Q for its centred rows X and the tall, thin matrix Q.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from viewtrail.llm.common import temporary_folder, with_fields
from viewtrail.llm.subspace import leading_eigenpairs
from viewtrail.llm.vectors import (
    Grid,
    array_sum,
    choose_grid,
    matrix_to_lists,
    lists_to_matrix,
)

BLOCK_SCHEMA = "n bigint, sums array<bigint>, kind string, integers binary"
WHITENING_SCHEMA = (
    "dimensions int, scale bigint, n bigint, sums array<decimal(38)>, axes array<double>, "
    "variances array<double>, total_variance double, residual double, passes int, "
    "identity_error double"
)
ROWS_PER_BLOCK = 512
MAX_MAGNITUDE = 2**53


@dataclass(frozen=True, eq=False)
class Whitening:
    """A whitening transform fitted to `n` distinct vectors quantized on `grid`.

    The exact per-dimension `sums` define the mean. `axes` has one unit column for each of the
    `variances`, in descending order. `residual` is the eigenpair residual after `passes` passes
    over the data. `identity_error` is the maximum absolute difference between the identity matrix
    and the measured covariance of the whitened vectors.
    """

    grid: Grid
    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    passes: int = 0
    identity_error: float = 0.0

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [float(variance / self.total_variance) for variance in self.variances]

    def centred(self, quantized: np.ndarray) -> np.ndarray:
        """Subtract the mean, exact integer part first, so a large mean does not lose precision."""
        quotient, remainder = np.array([divmod(total, self.n) for total in self.sums]).T
        return (quantized - quotient) - remainder / self.n

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return centred @ (self.axes / np.sqrt(self.variances))


def fit_whitening(
    embeddings: DataFrame,
    components: int = 4,
    scale: int = 256,
    oversampling: int = 20,
    degree: int = 6,
    tolerance: float = 1e-13,
    seed: int = 0,
) -> Whitening:
    """Fit the leading principal `components` of the distinct vectors floor(`scale` * `embedding`).

    Chebyshev filters of the given `degree` are applied to a block with `oversampling` extra columns
    (guard vectors) until every residual is within `tolerance`, relative to the largest variance.
    Each axis is signed so that its largest-magnitude loading is positive; tied variances may yield
    any orthogonal axes. Zero-variance directions cannot be whitened, so a small input yields fewer
    components, and a single vector or an empty table yields none.

    Vectors are deduplicated. A vector is skipped if it is null, empty, not of the most common
    length, or has a null or non-finite element. Other columns are ignored.
    """
    if components < 1 or oversampling < 1 or degree < 1:
        raise ValueError("components, guard and degree must be positive")
    spark = embeddings.sparkSession
    grid, magnitude = choose_grid(embeddings, scale)
    if magnitude >= MAX_MAGNITUDE:
        raise ValueError(
            f"some components are too large for exact integers at a scale of {scale}"
        )
    distinct_vectors = (
        grid.usable(embeddings).select(grid.integers().alias("vector")).distinct()
    )

    with temporary_folder(spark) as folder:
        distinct_vectors.mapInArrow(
            partial(_pack_blocks, grid.dimensions), BLOCK_SCHEMA
        ).write.parquet(folder)
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
        centre = _fit_centre(blocks, grid)
        if centre.n < 2:
            return centre
        compute_mean = partial(_mean_over_blocks, blocks, centre)

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            return compute_mean(lambda rows: rows.T @ (rows @ block), block.shape)

        eigenpairs = leading_eigenpairs(
            multiply_by_covariance,
            grid.dimensions,
            components,
            oversampling,
            degree,
            tolerance,
            seed,
        )
        has_variance = eigenpairs.values > 10 * tolerance * eigenpairs.values[0]
        axes = eigenpairs.vectors[:, has_variance]
        largest_loadings = axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])]
        fitted = replace(
            centre,
            axes=axes * np.sign(largest_loadings),
            variances=eigenpairs.values[has_variance],
            total_variance=compute_mean(lambda rows: np.vdot(rows, rows), (1,)).item(),
            residual=eigenpairs.residual,
            passes=eigenpairs.products,
        )
        return replace(fitted, identity_error=_identity_error(blocks, fitted))


def whiten(embeddings: DataFrame, whitening: Whitening) -> DataFrame:
    """Add a `whitened` array column with one value per component, without a shuffle.

    Rows whose `embedding` would be skipped during fitting are dropped; duplicates are kept. Other
    columns pass through, except that an existing `whitened` column is replaced.
    """
    grid = whitening.grid

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return matrix_to_lists(
            whitening.apply(
                whitening.centred(lists_to_matrix(vectors, grid.dimensions))
            )
        )

    whitened = project(grid.integers()).alias("whitened")
    return with_fields(grid.usable(embeddings), struct(whitened))


def unwhiten(whitened: Column | str, whitening: Whitening) -> Column:
    """Reconstruct an approximate embedding from `whitened`, using only the retained components.

    Returns null if the array is null, contains a null, or has the wrong length.
    """
    num_components = len(whitening.variances)
    scale = whitening.grid.scale
    loadings = (whitening.axes * np.sqrt(whitening.variances)).T
    mean = np.array([total / whitening.n for total in whitening.sums])

    @arrow_udf("array<double>")
    def restore(values: pa.Array) -> pa.Array:
        return matrix_to_lists(
            (lists_to_matrix(values, num_components) @ loadings + mean + 0.5) / scale
        )

    is_valid = (size(whitened) == num_components) & forall(whitened, isnotnull)
    valid_values = when(is_valid, F.slice(whitened, 1, num_components))
    return when(
        is_valid,
        restore(valid_values.otherwise(array_repeat(lit(0.0), num_components))),
    )


def write_whitening(spark: SparkSession, whitening: Whitening, path: str) -> None:
    """Save a fitted transform to a new Parquet directory at `path` for reuse on new embeddings."""
    row = vars(whitening) | vars(whitening.grid)
    row |= {
        "sums": list(map(Decimal, whitening.sums)),
        "axes": whitening.axes.ravel().tolist(),
        "variances": whitening.variances.tolist(),
    }
    spark.createDataFrame([row], WHITENING_SCHEMA).repartition(1).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> Whitening:
    """Load a transform saved by `write_whitening`."""
    row = spark.read.schema(WHITENING_SCHEMA).parquet(path).first().asDict()
    grid = Grid(row.pop("dimensions"), row.pop("scale"))
    row |= {
        "sums": list(map(int, row["sums"])),
        "axes": np.reshape(row["axes"], (grid.dimensions, len(row["variances"]))),
        "variances": np.array(row["variances"]),
    }
    return Whitening(grid, **row)


def _pack_blocks(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize vectors into binary blocks, using the narrowest integer dtype that fits each."""

    def pack(rows: np.ndarray) -> dict:
        dtype = np.min_scalar_type(-int(np.abs(rows).max()) - 1)
        payload = rows.astype(dtype).tobytes()
        return {
            "n": len(rows),
            "sums": rows.sum(axis=0),
            "kind": dtype.str,
            "integers": payload,
        }

    for batch in filter(len, batches):
        rows = lists_to_matrix(batch["vector"], dimensions)
        blocks = np.split(rows, range(ROWS_PER_BLOCK, len(rows), ROWS_PER_BLOCK))
        yield pa.RecordBatch.from_pylist(list(map(pack, blocks)))


def _fit_centre(blocks: DataFrame, grid: Grid) -> Whitening:
    """Return a `Whitening` with the count and exact sums of the vectors, but no components."""
    totals = sorted(
        blocks.select("n", posexplode("sums").alias("dimension", "total"))
        .groupBy("dimension")
        .agg(
            F.sum("n").alias("n"),
            F.sum(col("total").cast("decimal(28)")).alias("total"),
        )
        .collect()
    )
    n = totals[0].n if totals else 0
    sums = [int(row.total) for row in totals]
    return Whitening(grid, n, sums, np.zeros((grid.dimensions, 0)), np.zeros(0))


def _mean_over_blocks(
    blocks: DataFrame,
    centre: Whitening,
    term: Callable[[np.ndarray], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Sum `term` over all blocks of centred rows in one pass and divide by the total row count."""

    def sum_batch(batch: pa.RecordBatch) -> np.ndarray:
        packed_blocks = zip(batch["integers"], batch["kind"].to_pylist())
        flat_blocks = (
            np.frombuffer(payload.as_buffer(), dtype)
            for payload, dtype in packed_blocks
        )
        return sum(
            term(centre.centred(block.reshape(-1, len(centre.sums))))
            for block in flat_blocks
        )

    return (
        array_sum(blocks.select("integers", "kind"), sum_batch, np.zeros(shape))
        / centre.n
    )


def _identity_error(blocks: DataFrame, whitening: Whitening) -> float:
    def compute_gram_matrix(rows: np.ndarray) -> np.ndarray:
        whitened = whitening.apply(rows)
        return whitened.T @ whitened

    identity = np.eye(len(whitening.variances))
    return float(
        np.abs(
            _mean_over_blocks(blocks, whitening, compute_gram_matrix, identity.shape)
            - identity
        ).max()
    )
