"""Grouped aggregations that reduce data map-side before the shuffle."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from viewtrail.operators.ordered import SortOrder, with_position
from viewtrail.session import materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def last_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row for each key according to `order`."""
    values = struct(*(name for name in df.columns if name not in keys))
    last_row = max_by(values, struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies the rank limit in every task before the shuffle, so large groups stay cheap.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def top(df: DataFrame, order: SortOrder, n: int) -> DataFrame:
    """Return the first `n` rows of the whole DataFrame, with a 1-based `position`."""
    return top_n_per_group(df.orderBy(*order).limit(n), [], order, n)


def compute_group_stats(
    df: DataFrame, keys: Sequence[str], value: Column | str
) -> DataFrame:
    """Compute the `count`, `sum`, `mean` and exact `median` of each group's non-null values.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This
    builds a histogram instead and locates the median with a distributed cumulative sum.
    """
    histogram = materialize(
        df.select(
            *keys, (col(value) if isinstance(value, str) else value).alias("_value")
        )
        .filter(col("_value").isNotNull())
        .groupBy(*keys, "_value")
        .agg(count("*").alias("_times"))
    )
    ranked = with_position(
        histogram, keys, ["_value"], "_last", size="_size", weight="_times"
    )
    value_col, frequency, cumulative_count, group_size = map(
        col, ("_value", "_times", "_last", "_size")
    )
    spans_median = (2 * (cumulative_count - frequency) <= group_size) & (
        group_size <= 2 * cumulative_count
    )
    return ranked.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        F.sum(value_col * frequency).alias("sum"),
        (F.sum(value_col.cast("double") * frequency) / F.sum(frequency)).alias("mean"),
        avg(when(spans_median, value_col)).alias("median"),
    )


def count_by_label(
    df: DataFrame, label: Column | str, labels: Sequence[str]
) -> dict[str, int]:
    """Count the rows for each of a small set of known `labels`, for job reporting."""
    label = col(label) if isinstance(label, str) else label
    return (
        df.agg(*(count_if(label == name).alias(name) for name in labels))
        .first()
        .asDict()
    )


def row_counts(dfs: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows in each of a small set of named DataFrames in a single job."""
    labels = union_all(df.select(lit(name).alias("label")) for name, df in dfs.items())
    return count_by_label(labels, "label", list(dfs))
