"""Checks for the database-style integrity constraints that plain files do not enforce."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from viewtrail.functions.text import null_if_empty
from viewtrail.tables import Field, Table

COUNTER_MAXIMUM = {"int": 2**31 - 1, "bigint": 2**63 - 1}
ROWS_PER_TASK = 500_000
SAMPLED_ROWS_PER_TASK = 40


def find_violations(df: DataFrame, table: Table, row_key: str) -> DataFrame:
    """Return `row_key`, `column_name` and `rule` for each violation of a `table` constraint."""
    violations = [
        when(
            is_violated,
            struct(lit(column).alias("column_name"), lit(rule).alias("rule")),
        )
        for column, rule, is_violated in _iter_table_checks(table, df.columns)
    ]
    return df.filter(coalesce(*violations).isNotNull()).select(
        col(row_key).cast("string").alias("row_key"),
        inline(array_compact(array(*violations))),
    )


def with_validation_errors(
    df: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add `problem`, listing the `table` constraints that `columns` violate, or null if none."""
    checks = _iter_table_checks(table, columns or df.columns)
    errors = (
        when(is_violated, f"{column}: {rule}") for column, rule, is_violated in checks
    )
    return df.withColumn("problem", null_if_empty(concat_ws(", ", *errors)))


def duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate key values with their `row_count`.

    Nearly all keys are unique, so the aggregation needs a hash table entry per row. Spark sizes
    partitions by compressed bytes, which can put millions of narrow keys in one task. To avoid
    that, count the rows first and repartition by key to about `ROWS_PER_TASK` rows per task. Hot
    keys that would fill a task skip the repartition and are aggregated map-side.
    """
    keys = df.select(*key)
    row_count = keys.count()
    if row_count <= ROWS_PER_TASK:
        return _count_duplicate_keys(keys)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot = _is_hot_key(keys)
    repartitioned = keys.filter(~is_hot).repartition(num_partitions, *key)
    return _count_duplicate_keys(repartitioned).unionByName(
        _count_duplicate_keys(keys.filter(is_hot))
    )


def find_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return the rows of `children` whose `key` has no match in `parents`."""
    return children.join(parents, key, "left_anti")


def _count_duplicate_keys(keys: DataFrame) -> DataFrame:
    return (
        keys.groupBy(*keys.columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def _is_hot_key(keys: DataFrame) -> Column:
    """Build a predicate for keys estimated by sampling to have at least half of `ROWS_PER_TASK`.

    Equal keys get the same result, including nulls, so sampling only affects where a key is
    aggregated, never its count. At most about two hashes per task are collected to the driver.
    """
    key_hash = xxhash64(*keys.columns)
    hot_keys = (
        keys.sample(SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .filter(col("count") >= SAMPLED_ROWS_PER_TASK / 2)
        .collect()
    )
    return key_hash.isin([row.digest for row in hot_keys])


def _iter_table_checks(
    table: Table, columns: Sequence[str]
) -> Iterator[tuple[str, str, Column]]:
    """Yield (column, rule, violation condition) for the `columns` that exist in `table`."""
    for field in table.fields:
        if field.name in columns:
            yield from (
                (field.name, rule, is_violated)
                for rule, is_violated in _iter_field_rules(field)
            )


def _iter_field_rules(field: Field) -> Iterator[tuple[str, Column]]:
    value = col(field.name)
    if field.required:
        yield "not_null", value.isNull()
    if field.max_length:
        yield "max_length", length(value) > field.max_length
    if field.counter:
        yield "counter_range", ~value.between(0, COUNTER_MAXIMUM[field.type])
    if field.allowed:
        yield f"allowed_{field.name}", ~value.isin(*field.allowed)
    if field.positive:
        yield "positive_interval", value <= 0
