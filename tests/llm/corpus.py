"""Small corpora for the operator tests. All content is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
PAGES_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
EMBEDDINGS_SCHEMA = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("embedding", pa.list_(pa.float32())),
        ("label", pa.int32()),
    ]
)


def table(spark: SparkSession, schema: pa.Schema, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` and `schema`, filling missing trailing columns with null."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_arrow_table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def words(rng: Random, count: int, letters: str = "abcdefghiklmnoprstu") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: Random, count: int, letters: str = "abcdefghiklmnoprstu") -> str:
    return " ".join(words(rng, count, letters))


def query_documents(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
