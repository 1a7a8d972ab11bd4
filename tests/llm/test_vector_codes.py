from collections import Counter
from hashlib import sha256
from math import floor, inf, isfinite, nan
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import EMBEDDINGS_SCHEMA, make_arrow_table, table
from tests.rows import values
from viewtrail.llm import queries, vector_codes
from viewtrail.llm.vectors import Grid
from viewtrail.session import get_shared_dir

COLUMNS = ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def brute_force_codes(rows: list[dict]) -> list[tuple]:
    """Compute the expected product quantization rows using brute-force k-means per subspace."""
    rows = [row for row in rows if row["embedding"]]
    rows = [
        row
        for row in rows
        if all(x is not None and isfinite(x) for x in row["embedding"])
    ]
    rows.sort(key=lambda row: row["vec_id"])
    sub_dim = len(rows[0]["embedding"]) // 8
    codes = [""] * len(rows)
    errors = [0] * len(rows)
    flat_codebooks = []

    def find_nearest(point: list[int], codebook: list[list[int]]) -> tuple[int, int]:
        distances = [
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in codebook
        ]
        return min(distances), distances.index(min(distances))

    for start in range(0, 8 * sub_dim, sub_dim):
        points = [
            [floor(4096 * x) for x in row["embedding"][start:][:sub_dim]]
            for row in rows
        ]
        codebook = points[:16]
        for _ in range(6):
            assignments = [find_nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        for n, (error, index) in enumerate(
            find_nearest(point, codebook) for point in points
        ):
            codes[n], errors[n] = f"{codes[n]}{index:02x}", errors[n] + error
        flat_codebooks += [x for centroid in codebook for x in centroid]
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    digest = sha256(",".join(map(str, flat_codebooks)).encode()).hexdigest()
    return [
        (row["vec_id"], code, error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]


def test_query_matches_brute_force_k_means(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    assert values(
        queries.embedding_codes(spark, sample_dir), *COLUMNS
    ) == brute_force_codes(rows)


@pytest.mark.parametrize("count", [3, 90])
def test_handles_ties_duplicates_invalid_vectors_and_small_inputs(
    spark, tmp_path, count
):
    vectors = np.random.default_rng(count).integers(-2, 2, (count, 16)) / 4096
    rows = [
        (count - n, vector, n % 3 or None) for n, vector in enumerate(vectors.tolist())
    ]
    rows += [rows[0], (-1, None, 1), (-2, [], 1)]
    rows += [(-3, [invalid] + [0.0] * 15, 1) for invalid in (None, nan, inf, -inf)]
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, rows), tmp_path / "embeddings.parquet"
    )
    expected = brute_force_codes(make_arrow_table(EMBEDDINGS_SCHEMA, rows).to_pylist())
    assert values(queries.embedding_codes(spark, str(tmp_path)), *COLUMNS) == expected


def test_reassign_finds_nearest_centroid_from_any_initial_assignment():
    rng = np.random.default_rng(0)
    for spread in (2, 5, 1000):
        points, centroids = (rng.integers(-spread, spread, (n, 2)) for n in (3000, 40))
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest, errors, _ = vector_codes.reassign(
            points, rng.integers(0, 40, 3000), centroids
        )
        assert (nearest == distances.argmin(1)).all() and (
            errors == distances.min(1)
        ).all()


def test_reassign_skips_stable_region_and_adds_one_comparison_per_annulus():
    centroids = np.array([[0], [10], [-20], [900]])
    points = np.array([[4], [5], [-9], [-11]])
    nearest, _, comparisons = vector_codes.reassign(points, np.zeros(4, int), centroids)
    assert nearest.tolist() == [0, 0, 0, 2] and comparisons.tolist() == [0, 1, 1, 2]


def test_compress_round_trips_matches_encode_and_removes_scratch_dirs(spark):
    vectors = np.random.default_rng(1).normal(size=(40, 7)).tolist()
    rows = [(None if n < 2 else n, vector, n) for n, vector in enumerate(vectors)]
    input_df = table(
        spark, EMBEDDINGS_SCHEMA, [*rows, (0, [1.0, 2.0], 99)]
    ).repartition(3)
    input_df = input_df.withColumns(
        dict.fromkeys(["Code", "row", "vector", "a.b"], lit("x"))
    )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    dirs_before = set(shared_dir.glob("scratch-*"))
    encoded_df, codebooks = vector_codes.compress(
        input_df, parts=3, entries=40, rounds=2
    )

    assert set(shared_dir.glob("scratch-*")) == dirs_before
    assert encoded_df.columns == [
        "vec_id",
        "label",
        "row",
        "vector",
        "a.b",
        *vector_codes.RESULT_COLUMNS,
    ]
    reencoded_df = vector_codes.encode(input_df, codebooks)
    assert values(reencoded_df, "label", "code", "error") == values(
        encoded_df, "label", "code", "error"
    )
    codes_df = encoded_df.select(
        "label", when(col("label") < 39, col("code")).alias("code")
    )
    decoded_df = codes_df.withColumn("x", vector_codes.decode("code", codebooks))
    *restored, decoded_null = (x for _, x in values(decoded_df, "label", "x"))
    assert decoded_null is None and np.allclose(restored, vectors[:39], atol=1 / 4096)


def test_empty_input_returns_no_rows_and_overflow_raises(spark, tmp_path):
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, []), tmp_path / "embeddings.parquet"
    )
    assert values(queries.embedding_codes(spark, str(tmp_path)), *COLUMNS) == []
    with pytest.raises(ValueError, match="overflow"):
        vector_codes.compress(table(spark, EMBEDDINGS_SCHEMA, [(1, [3e38] * 8)]))


def test_saved_codebooks_encode_new_rows_and_raise_on_overflow(spark, tmp_path):
    fitted = vector_codes.Codebooks(Grid(4, 1), np.arange(12).reshape(2, 3, 2))
    vector_codes.write_codebooks(spark, fitted, str(tmp_path / "codebooks"))
    loaded = vector_codes.read_codebooks(spark, str(tmp_path / "codebooks"))
    assert loaded.grid == fitted.grid and np.array_equal(loaded.entries, fitted.entries)

    def encode_vector(vector: list[float]) -> list:
        encoded_df = vector_codes.encode(
            table(spark, EMBEDDINGS_SCHEMA, [(1, vector)]), loaded
        )
        return encoded_df.select(F.hex("code"), "error").collect()

    assert encode_vector([4.0, 5.0, 8.0, 10.0]) == [("0201", 1)]
    with pytest.raises(PythonException, match="overflow"):
        encode_vector([-3e38, 0.0, 0.0, 0.0])
