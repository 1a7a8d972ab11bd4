"""Product quantization of embeddings to one byte per subvector, with ball k-means codebooks.

Follows Xia et al., "Ball k-Means: Fast Adaptive Clustering With No Bounds" (2020). The points
assigned to a centroid form a ball around it. They can only be reassigned to a neighbour, meaning a
centroid within twice the ball's radius. The half-distances to the neighbours divide the ball into
rings: points in the core keep their assignment without any comparison, and points in ring i are
compared only with the i nearest neighbours.

All arithmetic uses integers, so the codes match plain k-means regardless of partitioning. Vectors
are never shuffled. Each iteration writes them with their assignments to shared storage for the next
iteration to read, and only the codebooks leave the executors.
"""

from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    isnotnull,
    lit,
    struct,
    when,
)

from viewtrail.llm.common import checkpoint_and_cleanup, temporary_folder
from viewtrail.llm.vectors import (
    Grid,
    array_sum,
    choose_grid,
    matrix_to_lists,
    lists_to_matrix,
)

MAX_ENTRIES = 256
MAX_LONG = 2**63 - 1
RESULT_COLUMNS = ["code", "error", "n_compared"]
CODEBOOKS_SCHEMA = (
    "dimensions int, scale bigint, shape array<int>, entries array<bigint>"
)


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subvector; `entries[part, index]` is a centroid in `grid` coordinates."""

    grid: Grid
    entries: np.ndarray


class CompressionResult(NamedTuple):
    rows: DataFrame
    codebooks: Codebooks


def compress(
    embeddings: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> CompressionResult:
    """Fit codebooks on all of `embeddings` (vec_id, embedding) and encode each row.

    Components are quantized to floor(`scale` * x). Vectors are zero-padded if needed and split into
    `parts` equal subvectors. Centroids are initialized from the first `entries` vectors in id order
    (nulls last, ties broken by vector), so fewer rows yield fewer centroids. Each iteration assigns
    every subvector to its nearest centroid (lowest index on ties) and updates each non-empty
    cluster's centroid to the floor of its mean.

    `embedding` is replaced by `code` (one byte per subvector), `error` (squared distance to the
    assigned centroids) and `n_compared` (other centroids compared in the final assignment). Other
    columns are preserved unless an output column has the same name, and rows are not deduplicated.
    A row is dropped if its vector is null, empty, not of the most common length, or has a null or
    non-finite component. Components too large for exact 64-bit distances raise an error.
    """
    if parts < 1 or rounds < 0 or not 1 <= entries <= MAX_ENTRIES:
        raise ValueError(
            f"needs a part, 1 to {MAX_ENTRIES} entries and no negative rounds"
        )
    spark = embeddings.sparkSession
    grid, magnitude = choose_grid(embeddings, scale)
    _check_range(grid, magnitude)

    state = _init_assignments(embeddings, grid, parts)
    seeds = state.select("row.vec_id", "vector").orderBy(
        asc_nulls_last("vec_id"), "vector"
    )
    seed_vectors = [seed.vector for seed in seeds.take(entries)]
    seed_vectors = np.array(seed_vectors, np.int64).reshape(
        len(seed_vectors), grid.dimensions
    )
    codebooks = Codebooks(grid, _split_subvectors(seed_vectors, parts))

    with ExitStack() as cleanup_stack:
        for _ in range(rounds if len(seed_vectors) else 0):
            # Delete the previous iteration's folder as soon as the new one is written.
            with cleanup_stack.pop_all():
                folder = cleanup_stack.enter_context(temporary_folder(spark))
                assigned = _assign_to_centroids(state, codebooks).select(*state.columns)
                assigned.write.parquet(folder)
            state = spark.read.schema(assigned.schema).parquet(folder)
            codebooks = _update_centroids(codebooks, state)
        return CompressionResult(
            checkpoint_and_cleanup(
                _build_encoded_rows(state, codebooks, embeddings.columns)
            ),
            codebooks,
        )


def encode(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode new `embeddings` with fitted codebooks, returning the same columns as `compress`.

    Vectors whose length differs from the fitted length are dropped. A component too large for exact
    distances fails the job, since it would produce an incorrect code.
    """
    state = _init_assignments(embeddings, codebooks.grid, len(codebooks.entries))
    return _build_encoded_rows(state, codebooks, embeddings.columns)


def decode(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct a vector from `code` as its grid cell midpoint, or null if `code` is null."""
    grid = codebooks.grid
    centroids = codebooks.entries
    parts, _, width = centroids.shape

    @arrow_udf("array<double>")
    def decode_batch(codes: pa.Array) -> pa.Array:
        subvectors = centroids[
            np.arange(parts), _codes_to_indexes(codes.fill_null(bytes(parts)), parts).T
        ]
        vectors = subvectors.reshape(len(codes), parts * width)[:, : grid.dimensions]
        return matrix_to_lists((vectors + 0.5) / grid.scale)

    return when(isnotnull(code), decode_batch(code))


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write `codebooks` to a new Parquet folder at `path`. Codes cannot be decoded without them."""
    grid = codebooks.grid
    centroids = codebooks.entries
    row = grid.dimensions, grid.scale, centroids.shape, centroids.ravel().tolist()
    spark.createDataFrame([row], CODEBOOKS_SCHEMA).repartition(1).write.parquet(path)


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read codebooks written by `write_codebooks`."""
    row = spark.read.schema(CODEBOOKS_SCHEMA).parquet(path).first()
    centroids = np.array(row.entries, np.int64).reshape(row.shape)
    return Codebooks(Grid(row.dimensions, row.scale), centroids)


def reassign(
    points: np.ndarray, own: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index, squared distance and comparison count.

    `own` holds the current assignments as indexes into `entries`. Ball radii are computed from the
    given points only, which avoids an extra pass and never exceeds the radii over the full dataset.
    Points on a boundary belong to the outer ring so that ties are detected.
    """
    nearest = own.astype(np.intp)
    errors = _squared_norms(points - entries[own])
    # Distances are squared, so doubling one means multiplying by 4.
    search_radii = 4 * errors
    diameters = np.full(len(entries), -1)
    np.maximum.at(diameters, own, search_radii)
    centroid_distances = _squared_norms(entries[:, None] - entries)
    is_neighbour = (centroid_distances <= diameters[:, None]) & ~np.eye(
        len(entries), dtype=bool
    )
    boundaries = np.where(is_neighbour, centroid_distances, MAX_LONG)
    neighbours = np.argsort(boundaries)
    boundaries = np.sort(boundaries)

    active = np.arange(len(points))
    n_compared = np.zeros(len(points), np.int64)
    for ring in range(is_neighbour.sum(axis=1).max()):
        active = active[search_radii[active] >= boundaries[own[active], ring]]
        candidate = neighbours[own[active], ring]
        distance = _squared_norms(points[active] - entries[candidate])
        best_distance = errors[active]
        is_better = (distance < best_distance) | (distance == best_distance) & (
            candidate < nearest[active]
        )
        nearest[active[is_better]], errors[active[is_better]] = (
            candidate[is_better],
            distance[is_better],
        )
        n_compared[active] += 1
    return nearest, errors, n_compared


def _check_range(grid: Grid, magnitude: float) -> None:
    if 4 * grid.dimensions * (2 * magnitude) * (2 * magnitude) >= MAX_LONG:
        raise ValueError(f"squared distances could overflow at a scale of {grid.scale}")


def _init_assignments(embeddings: DataFrame, grid: Grid, parts: int) -> DataFrame:
    """Pair each valid `row` with its quantized `vector` and assign all subvectors to centroid 0."""
    return grid.usable(embeddings).select(
        struct("*").withField("embedding", lit(0)).alias("row"),
        grid.integers().alias("vector"),
        lit(bytes(parts)).alias("code"),
    )


def _assign_to_centroids(state: DataFrame, codebooks: Codebooks) -> DataFrame:
    centroids = codebooks.entries
    dimensions = codebooks.grid.dimensions

    @arrow_udf("code binary, error bigint, n_compared bigint")
    def assign(vectors: pa.Array, codes: pa.Array) -> pa.Array:
        points = _split_subvectors(lists_to_matrix(vectors, dimensions), len(centroids))
        _check_range(
            codebooks.grid, max(int(points.max(initial=0)), -int(points.min(initial=0)))
        )
        subvector_results = map(
            reassign, points, _codes_to_indexes(codes, len(centroids)), centroids
        )
        nearest, errors, n_compared = map(np.array, zip(*subvector_results))
        codes = pa.array(map(bytes, nearest.T.astype(np.uint8, order="C")), pa.binary())
        return pa.StructArray.from_arrays(
            [codes, errors.sum(0), n_compared.sum(0)], RESULT_COLUMNS
        )

    results = assign("vector", "code").alias("results")
    return state.select("row", "vector", results).select("row", "vector", "results.*")


def _update_centroids(codebooks: Codebooks, state: DataFrame) -> Codebooks:
    dimensions = codebooks.grid.dimensions
    parts, n_centroids, width = codebooks.entries.shape
    zero = np.zeros((parts, n_centroids, width + 1), np.int64)

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        points = _split_subvectors(lists_to_matrix(batch["vector"], dimensions), parts)
        totals = zero.copy()
        points_with_counts = np.pad(points, ((0, 0), (0, 0), (0, 1)), constant_values=1)
        np.add.at(
            totals,
            (np.arange(parts)[:, None], _codes_to_indexes(batch["code"], parts)),
            points_with_counts,
        )
        return totals

    totals = array_sum(state.select("vector", "code"), compute_sums_and_counts, zero)
    sums = totals[..., :width]
    counts = totals[..., width:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means)


def _build_encoded_rows(
    state: DataFrame, codebooks: Codebooks, columns: list[str]
) -> DataFrame:
    passthrough_columns = (
        name for name in columns if name.lower() not in ("embedding", *RESULT_COLUMNS)
    )
    return _assign_to_centroids(state, codebooks).select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *RESULT_COLUMNS
    )


def _split_subvectors(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Zero-pad and split `vectors` into an array of shape (parts, rows, subvector width)."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return (
        padded.reshape(len(vectors), parts, padded.shape[1] // parts)
        .swapaxes(0, 1)
        .copy()
    )


def _codes_to_indexes(codes: pa.Array, parts: int) -> np.ndarray:
    """Unpack `codes` into centroid indexes of shape (parts, rows)."""
    return (
        np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        .reshape(len(codes), parts)
        .T
    )


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)
