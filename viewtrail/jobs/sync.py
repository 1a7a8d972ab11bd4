"""Sync: replicate this tracker's tables to another tracker's database or file-based warehouse."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, shiftright, xxhash64

from viewtrail.jobs.common import JobResult
from viewtrail.operators.grouping import count_by_label, union_all
from viewtrail.operators.joins import broadcast_if_small, get_distinct_keys
from viewtrail.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    with_merge_action,
    with_stored_row,
)
from viewtrail.session import materialize
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.warehouse import Attempt, Warehouse, conform_to_schema
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS, Table

SYNC_ORDER = (CHANNELS, VIDEOS, SNAPSHOTS)
PRESERVED_COLUMNS = ("created_at",)
# Snapshot ids are compared in blocks of 2^16.
BLOCK_BITS = 16

# Entity id, timestamp and view count expressions for each table in the change report.
_REPORT_COLUMNS = {
    CHANNELS: ("channel_id", "processed_at", "total_views"),
    VIDEOS: ("video_id", "next_poll_at", "bigint(NULL)"),
    SNAPSHOTS: ("video_id", "scraped_at", "view_count"),
}

Target = Warehouse | DatabaseTable


def sync_tracker(
    source: Warehouse,
    targets: Mapping[Table, Target],
    keep: Sequence[str] = PRESERVED_COLUMNS,
) -> JobResult:
    """Upsert new and changed source rows into each target.

    Channel and video updates preserve the target's `keep` columns. Snapshots are insert-only.
    No rows are deleted and no constraints are validated. Each table is written atomically, parent
    tables first. Changes are computed against the targets, so a retry resumes where it stopped.

    Returns one row per target row inserted or updated by this call, read back after the write.
    """
    if unknown := set(keep) - {*CHANNELS.columns, *VIDEOS.columns}:
        raise ValueError(f"there is no column {', '.join(sorted(unknown))} to keep")
    # Read child tables first so that a concurrent commit cannot introduce orphan rows.
    source_dfs = {
        table: source.read(table, missing_ok=True) for table in reversed(SYNC_ORDER)
    }
    change_reports, report = [], {}
    for table in SYNC_ORDER:
        read, write = _get_reader_and_writer(source, targets[table], table)
        if table is SNAPSHOTS:
            changes = materialize(find_missing_snapshots(source_dfs[table], read()))
        else:
            changes = materialize(
                get_rows_to_upsert(source_dfs[table], read(), table, keep)
            )
        report[table.name] = count_by_label(changes, "action", [INSERTED, UPDATED])
        if any(report[table.name].values()):
            written = write(changes.select(*table.columns))
            previous_rows = broadcast_if_small(changes.select(*table.key, "stored"))
            changes = with_merge_action(
                written.join(previous_rows, list(table.key)), table
            )
        change_reports.append(_build_change_report(changes, table))
    return JobResult(union_all(change_reports), report)


def get_rows_to_upsert(
    df: DataFrame, existing: DataFrame, table: Table, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the new and changed rows of `df`, preserving the `keep` columns from `existing`."""
    preserved_columns = [name for name in table.columns if name in keep]
    compared = with_merge_action(
        with_stored_row(df, existing, table, preserved_columns), table
    )
    return compared.filter(col("action") != UNCHANGED)


def find_missing_snapshots(snapshots: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the `snapshots` whose id is not in `existing`, without shuffling either full table.

    Both sides are aggregated to a count and checksum per block of ids, and only mismatched blocks
    are compared id by id. Unlike a high-water mark, this also detects old gaps. Ids increase over
    time, so a range filter on the mismatched blocks lets the second scan skip old rows.
    """
    block = shiftright("id", BLOCK_BITS)

    def compute_checksums(df: DataFrame) -> DataFrame:
        return df.groupBy(block.alias("block")).agg(count("*"), bit_xor(xxhash64("id")))

    mismatched = get_distinct_keys(
        compute_checksums(snapshots).subtract(compute_checksums(existing)), "block"
    )
    min_block, max_block = mismatched.agg(F.min("block"), F.max("block")).first()
    in_range = lit(False)
    if min_block is not None:
        in_range = col("id").between(
            min_block << BLOCK_BITS, ((max_block + 1) << BLOCK_BITS) - 1
        )
    candidates, existing_ids = (
        df.withColumn("block", block)
        .join(mismatched, "block", "left_semi")
        .drop("block")
        for df in (snapshots.filter(in_range), existing.select("id").filter(in_range))
    )
    return get_rows_to_upsert(
        candidates.join(existing_ids, "id", "left_anti"), existing.limit(0), SNAPSHOTS
    )


def _get_reader_and_writer(
    source: Warehouse, target: Target, table: Table
) -> tuple[Callable[[], DataFrame], Callable[[DataFrame], DataFrame]]:
    """Return functions to read the current `table` from `target` and to write changes to it.

    The writer returns a DataFrame for reading the rows back: the newly written files for a
    warehouse, or the whole table for a database.
    """
    if isinstance(target, DatabaseTable):

        def read() -> DataFrame:
            return conform_to_schema(target.read_as(source.spark, table), table)

        def upsert(df: DataFrame) -> DataFrame:
            target.upsert(df, table.key, table.columns if table is SNAPSHOTS else ())
            return read()

        return read, upsert
    attempt = Attempt(target, "sync")

    def write(df: DataFrame) -> DataFrame:
        # The target derives its next id from its latest append, so pure backfills must be upserts.
        if table is SNAPSHOTS and df.agg(F.max("id")).first()[0] > attempt.last_id(
            table
        ):
            return attempt.append(table, df)
        return attempt.upsert(table, df)

    return lambda: attempt.read(table, missing_ok=True), write


def _build_change_report(changes: DataFrame, table: Table) -> DataFrame:
    key_expr, time_expr, views_expr = _REPORT_COLUMNS[table]
    return changes.filter(col("action") != UNCHANGED).selectExpr(
        f"'{table.name}' AS table_name",
        f"{key_expr} AS row_key",
        "action",
        "changed_columns",
        f"{time_expr} AS row_time",
        f"{views_expr} AS views",
    )
