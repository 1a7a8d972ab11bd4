"""Helpers for joins whose left side is very large or skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length, zeroifnull

from viewtrail.session import materialize

MAX_BROADCAST_BYTES = 128 * 2**20
HASH_ENTRY_BYTES = 64

HOT_KEYS_PER_PARTITION = 4
HOT_SAMPLE_FRACTION = 0.01
MIN_HOT_SAMPLED_ROWS = 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized `df` if its estimated size is within the limit.

    Spark cannot tell at planning time that a micro-batch or change set has few keys, and would
    start shuffling the large side of the join. Above the limit the join falls back to a shuffle,
    where adaptive query execution (AQE) splits skewed partitions.
    """
    size_bytes, _ = _estimate_size_bytes(df)
    return broadcast(df) if size_bytes <= MAX_BROADCAST_BYTES else df


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct `key` values for a semi-join or anti-join, broadcast if small."""
    return broadcast_if_small(materialize(df.select(key).distinct()))


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner join a large `df` to `lookup`, broadcasting where possible to minimize the shuffle.

    `lookup` must be narrow, with one row per key. If it is too large to broadcast in full, only the
    most frequent keys are broadcast and the remaining rows use a shuffle join. A hot key therefore
    stays spread across its input partitions, where a downstream aggregation reduces it map-side.
    """
    size_bytes, max_row_bytes = _estimate_size_bytes(lookup)
    if size_bytes <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(lookup), key)
    if not (max_broadcast_rows := MAX_BROADCAST_BYTES // max_row_bytes):
        return df.join(lookup, key)
    # Fewer than `max_broadcast_rows` keys can exceed this threshold, so they fit in the broadcast.
    hot_keys = (
        df.groupBy(key).count().filter(col("count") > df.count() / max_broadcast_rows)
    )
    hot_lookup = broadcast(materialize(lookup.join(hot_keys, key, "left_semi")))
    return df.join(hot_lookup, key).unionByName(
        df.join(hot_lookup, key, "left_anti").join(lookup, key)
    )


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate over the join key, letting Spark split skewed partitions of `df`.

    AQE splits a skewed partition only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would not be shuffled again, so it is rebalanced first.
    Joins to a plain table do not need this.
    """
    return df.join(aggregated_df.hint("rebalance"), on, how)


def has_hot_key(df: DataFrame, key: str) -> Column:
    """Build a predicate for `key` values whose rows would fill much of a shuffle partition.

    The result is based on a sample, so use it only to route rows. It lists at most
    `HOT_KEYS_PER_PARTITION` keys per partition and can be pushed down to scans. Null keys are
    always treated as hot.
    """
    sampled = df.select(key).sample(HOT_SAMPLE_FRACTION, seed=0)
    key_counts = materialize(sampled.groupBy(key).count())
    (sample_size,) = key_counts.agg(zeroifnull(F.sum("count"))).first()
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(
        sample_size / (num_partitions * HOT_KEYS_PER_PARTITION), MIN_HOT_SAMPLED_ROWS
    )
    hot_keys = key_counts.filter(col("count") >= threshold).dropna().collect()
    return col(key).isNull() | col(key).isin([row[key] for row in hot_keys])


def _estimate_size_bytes(df: DataFrame) -> tuple[int, int]:
    """Estimate the total size and the maximum row size of `df` in a hash table, in bytes."""
    string_cols = (col(name).cast("string") for name in df.columns)
    row_bytes = octet_length(concat_ws("", *string_cols)) + HASH_ENTRY_BYTES
    return tuple(
        df.agg(zeroifnull(F.sum(row_bytes)), zeroifnull(F.max(row_bytes))).first()
    )
