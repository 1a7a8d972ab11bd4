"""Shared helpers for corpus operators: document keys, checkpointing, sampling and safe joins."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    get,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from viewtrail.operators.joins import join_aggregate
from viewtrail.session import configure, materialize, scratch_folder

MAX_BROADCAST_BYTES = 32 * 2**20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHUFFLE_CLEANUP_LOCK = Lock()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` from any file system that Spark supports."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Build a composite key of `doc_id` and a `text` hash, to distinguish rows that share an id.

    The key is never null, so rows with a null id or text still match in joins.
    """
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def pack_rows(documents: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct keyed by `document` to avoid name collisions in joins."""
    return documents.select(document_key().alias("document"), struct("*").alias("row"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark otherwise re-evaluates an expression inside an array function for every element.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns, replacing existing columns with the same names.

    Uses `inline` because, with a plain projection, Spark would recompute the struct for
    downstream filters.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = (
        "`" + n.replace("`", "``") + "`"
        for n in df.columns
        if n.lower() not in field_names
    )
    return df.select(*other_columns, fields)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files."""
    conf = configure(df.sparkSession).conf
    # A DataFrame captures this setting on creation, so the session value is restored immediately.
    with _SHUFFLE_CLEANUP_LOCK:
        previous_setting = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df_with_cleanup = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP, previous_setting)
    return materialize(df_with_cleanup)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and add a broadcast hint if it is small. Larger inputs use a shuffle join."""
    df = checkpoint_and_cleanup(df)
    (size_bytes,) = df.agg(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` distinct rows by hash, so the result is independent of partitioning.

    Rows are pre-filtered on a hash threshold to keep the shuffle small for any input size.
    """
    fraction = min(1.0, 4 * size / max(df.count(), 1))
    row_hash = pmod(xxhash64(lit(seed), *df.columns), lit(2**52))
    return (
        df.filter(row_hash < fraction * 2**52).distinct().orderBy(row_hash).limit(size)
    )


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the `documents` whose `document_key` appears in the `document` column of `excluded`."""
    return join_aggregate(
        pack_rows(documents), excluded, "document", "left_anti"
    ).select("row.*")


def batch_by_size(
    items: Iterable, size: int, size_fn: Callable[..., int] = len
) -> Iterator[list]:
    """Batch `items`, flushing each batch once its total reaches `size`, to bound task memory."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
