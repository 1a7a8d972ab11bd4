from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EMBEDDINGS_SCHEMA, make_arrow_table, table
from tests.rows import values
from viewtrail.llm import queries, whitening
from viewtrail.llm.subspace import leading_eigenpairs


def assert_equals_dense_solution(
    actual, rows: list[tuple], components: int = 4
) -> None:
    """Assert that the result matches a full eigendecomposition for the valid (id, vector) rows."""
    x = np.floor(
        256 * np.array([row[1] for row in rows], np.float32).astype(float)
    ).astype(int)
    unique = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(unique.T, bias=True))
    top_k = np.argsort(-variances)[:components]
    expected = (
        (len(unique) * x - unique.sum(0))
        / len(unique)
        @ axes[:, top_k]
        / variances[top_k] ** 0.5
    )
    deviations = ((len(unique) * x - unique.sum(0)) ** 2).sum(1)

    exact_columns = ["component", "vec_id", "n", "deviation"]
    actual = values(actual, *exact_columns, "whitened", "explained", "identity_error")
    assert [row[:4] for row in actual] == [
        (component + 1, row[0], len(unique), deviation)
        for component in range(components)
        for row, deviation in zip(rows, deviations)
    ]
    whitened, explained, error = (
        np.array([row[4:] for row in actual]).reshape(components, -1, 3).T
    )
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(0)) - expected).max() < 1e-9
    )
    assert np.allclose(
        explained, variances[top_k] / variances.sum(), rtol=1e-11, atol=0
    )
    assert error.max() == error.min() < 1e-11


def test_query_matches_dense_eigendecomposition(spark, sample_dir):
    embeddings = (
        pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    )
    rows = [(row["vec_id"], row["embedding"]) for row in embeddings]
    assert_equals_dense_solution(queries.whitened_embeddings(spark, sample_dir), rows)


@pytest.mark.parametrize(
    "count, centre, components", [(60, 0, 4), (60, 30_000, 4), (3, 0, 2)]
)
def test_fit_deduplicates_and_drops_invalid_vectors(
    spark, tmp_path, count, centre, components
):
    vectors = (
        np.random.default_rng(0)
        .normal(centre, 0.7 ** np.arange(32), (count, 32))
        .tolist()
    )
    rows = list(enumerate(vectors + vectors[:1] * 40))
    rows += [rows[-1], (None, vectors[1])]
    invalid_rows = [(-1, None), (-2, []), (-3, [1.0])]
    invalid_rows += [(-4, [invalid] + [0.0] * 31) for invalid in (None, nan, inf)]
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, rows + invalid_rows),
        tmp_path / "embeddings.parquet",
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert_equals_dense_solution(result_df, rows, components)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 1.0]), (2, [0.5, 1.0])]])
def test_zero_variance_returns_no_components(spark, tmp_path, rows):
    pq.write_table(
        make_arrow_table(EMBEDDINGS_SCHEMA, rows), tmp_path / "embeddings.parquet"
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_other_columns_pass_through(spark):
    input_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [0.0, 1.0]), (2, [0.0, 3.0])])
    input_df = input_df.withColumns(
        dict.fromkeys(["Whitened", "vector", "a.b"], lit("x"))
    )
    result_df = whitening.whiten(input_df, whitening.fit_whitening(input_df))
    assert result_df.columns == [*EMBEDDINGS_SCHEMA.names, "vector", "a.b", "whitened"]
    assert values(result_df, "vec_id", "whitened") == [(1, [-1.0]), (2, [1.0])]


@pytest.mark.parametrize(
    "spectrum, most_products",
    [
        # A filter whose damping interval starts at 0 needs 85 matrix products here.
        (np.linspace(1100, 900, 64), 85 // 2),
        (1 / np.arange(1, 301), 20),
        (0.01 ** np.arange(100), 5),
        (np.r_[5, 2, np.zeros(98)], 5),
        (np.r_[np.ones(40), np.zeros(60)], 70),
        (np.r_[1 + 1e-7 * np.arange(60)[::-1], np.linspace(0.5, 0, 90)], 200),
        (np.ones(50), 1),
    ],
    ids=["flat", "falling", "steep", "low rank", "tied", "nearly tied", "isotropic"],
)
def test_subspace_iteration_converges_to_leading_eigenpairs(spectrum, most_products):
    size = len(spectrum)
    rotation = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size))).Q
    covariance = rotation * spectrum @ rotation.T
    pairs = leading_eigenpairs(covariance.__matmul__, size, 4, 20, 6, 1e-13, 0)
    tolerance = 2e-13 * spectrum[0]
    assert np.abs(pairs.values - spectrum[:4]).max() <= tolerance
    assert (
        np.abs(covariance @ pairs.vectors - pairs.vectors * pairs.values).max()
        <= tolerance
    )
    assert np.allclose(pairs.vectors.T @ pairs.vectors, np.eye(4), atol=1e-13)
    assert pairs.products <= most_products


def test_saved_whitening_model_round_trips_and_is_invertible(spark, tmp_path):
    vectors = (np.random.default_rng(3).integers(-900, 900, (20, 3)) + 0.5) / 256
    input_df = table(
        spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist()))
    ).coalesce(1)
    fitted = whitening.fit_whitening(input_df, components=3)
    whitening.write_whitening(spark, fitted, str(tmp_path / "fit"))
    loaded = whitening.read_whitening(spark, str(tmp_path / "fit"))
    np.testing.assert_equal(vars(loaded), vars(fitted))

    invalid_rows = [(20, None), (21, [1.0]), (22, [1.0, None, 1.0])]
    df = whitening.whiten(input_df, loaded).select("vec_id", "whitened")
    df = df.union(
        table(spark, EMBEDDINGS_SCHEMA, invalid_rows).drop("label").coalesce(1)
    )
    df = df.withColumn("x", whitening.unwhiten("whitened", loaded))
    restored = [x for _, x in values(df, "vec_id", "x")]
    assert (
        np.allclose(restored[:20], vectors, rtol=0, atol=1e-12)
        and restored[20:] == [None] * 3
    )
