"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtrail.tables import INPUT_TABLES, STORED_TABLES


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in STORED_TABLES + INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{path}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and with a tolerance for doubles."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows for {expected.num_rows}"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def to_python_values(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    rows = zip(*map(to_python_values, table.columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)
    return one == other
