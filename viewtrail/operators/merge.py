"""Inserts, updates and upserts as pure DataFrame transformations of stored rows and changes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from viewtrail.functions.text import null_if_empty
from viewtrail.functions.times import timestamp_literal
from viewtrail.operators.ordered import SortOrder, with_position
from viewtrail.tables import Field, Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def apply_defaults(df: DataFrame, table: Table, as_of: datetime) -> DataFrame:
    """Select the table's columns, using defaults for missing ones. Explicit nulls are preserved."""

    def default_column(field: Field) -> Column:
        value = (
            timestamp_literal(as_of)
            if field.defaults_to_run_time
            else lit(field.default)
        )
        return value.cast(field.type).alias(field.name)

    input_cols = set(df.columns)
    return df.select(
        *(f.name if f.name in input_cols else default_column(f) for f in table.fields)
    )


def update(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite matching stored rows with the columns in `changes`, including null values.

    `changes` must have at most one row per key.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    change = col("_change")
    is_matched = change.isNotNull()
    return (
        stored.join(
            changes.select(*keys, struct(*update_cols).alias("_change")),
            list(keys),
            "left",
        )
        .withColumns(
            {c: when(is_matched, change[c]).otherwise(col(c)) for c in update_cols}
        )
        .select(*stored.columns)
    )


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    table: Table,
    as_of: datetime,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Update existing keys and insert new ones. Existing rows keep their `insert_only` columns.

    Unlike a single full outer join, this lets Spark broadcast `changes` when it is small.
    """
    inserts = changes.join(stored, list(table.key), "left_anti")
    updated = update(stored, changes.drop(*insert_only), table.key)
    return updated.unionByName(apply_defaults(inserts, table, as_of))


def merged_rows(
    stored: DataFrame,
    changes: DataFrame,
    table: Table,
    as_of: datetime,
    insert_only: Sequence[str] = (),
) -> DataFrame:
    """Return only the upserted rows, reading just the key and preserved columns from `stored`."""
    preserved_cols = [
        name
        for name in table.columns
        if name in insert_only or name not in changes.columns
    ]
    incoming = apply_defaults(changes, table, as_of)
    return with_stored_row(
        incoming, stored.select(*table.key, *preserved_cols), table, preserved_cols
    ).drop("stored")


def with_stored_row(
    df: DataFrame, stored: DataFrame, table: Table, preserved_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the matching stored row as a `stored` struct and copy `preserved_cols` from it.

    For new keys, the struct is null and the input values are unchanged.
    """
    stored_row = col("stored")
    lookup = stored.select(*table.key, struct(*stored.columns).alias("stored"))
    return df.join(lookup, list(table.key), "left").withColumns(
        {
            name: when(stored_row.isNull(), col(name)).otherwise(stored_row[name])
            for name in preserved_cols
        }
    )


def with_merge_action(df: DataFrame, table: Table) -> DataFrame:
    """Add `action` and `changed_columns` from a null-safe comparison with the `stored` struct.

    `changed_columns` is sorted and comma-separated, and is null unless the row is updated.
    """
    stored_row = col("stored")
    diffs = (
        when(~col(name).eqNullSafe(stored_row[name]), name)
        for name in sorted(table.columns)
    )
    changed_cols = when(stored_row.isNotNull(), null_if_empty(concat_ws(",", *diffs)))
    is_unchanged = col("changed_columns").isNull()
    action = (
        when(stored_row.isNull(), INSERTED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return df.withColumn("changed_columns", changed_cols).withColumn("action", action)


def collapse_changes(
    changes: DataFrame, keys: Sequence[str], order: str, insert_only: Sequence[str]
) -> DataFrame:
    """Reduce `changes` to one net change per key, as if applied in sequence by the `order` column.

    The `insert_only` columns come from the first change and all others from the last.
    """
    update_cols = [
        name for name in changes.columns if name not in (*keys, order, *insert_only)
    ]
    return (
        changes.groupBy(*keys)
        .agg(
            min_by(struct(*insert_only), order).alias("_first"),
            max_by(struct(*update_cols), order).alias("_last"),
        )
        .select(*keys, "_first.*", "_last.*")
    )


def assign_ids(
    df: DataFrame, id_col: str, offset: int, order: SortOrder | None = None
) -> DataFrame:
    """Assign each row a unique id greater than `offset`.

    With `order`, ids are consecutive in that order. Without it, no shuffle is needed, but ids have
    gaps and are nondeterministic until the rows are written.
    """
    if order is None:
        return df.withColumn(id_col, monotonically_increasing_id() + (offset + 1))
    return with_position(df, [], order, id_col).withColumn(id_col, col(id_col) + offset)
