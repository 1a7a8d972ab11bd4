"""Channel rotation: archive all tracked data and reseed with a new set of channels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from viewtrail.analytics.snapshots import videos_with_snapshot_counts
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult, admit, observe_row_count, create_input_run
from viewtrail.jobs.seeding import count_records, with_seeds
from viewtrail.operators.grouping import row_counts, top, union_all
from viewtrail.operators.merge import assign_ids
from viewtrail.session import materialize
from viewtrail.sources.seed_csv import clean_seeds
from viewtrail.sources.warehouse import (
    Attempt,
    Warehouse,
    Write,
    conform_to_schema,
    empty,
)
from viewtrail.tables import (
    CHANNELS,
    CHANNELS_ARCHIVE,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    VIDEOS,
    VIDEOS_ARCHIVE,
    VIDEOS_FULL_ARCHIVE,
    Table,
)

LIVE_TABLES = {
    "channel_rows": CHANNELS,
    "video_rows": VIDEOS,
    "snapshot_rows": SNAPSHOTS,
}
ARCHIVE_TABLES = {
    CHANNELS: CHANNELS_ARCHIVE,
    VIDEOS: VIDEOS_ARCHIVE,
    SNAPSHOTS: SNAPSHOTS_ARCHIVE,
}
# SQL expressions for archive columns that differ from the live table.
ARCHIVE_COLUMN_EXPRS = {
    VIDEOS_ARCHIVE: {"current_interval_hours": "round(current_interval_hours)"},
    SNAPSHOTS_ARCHIVE: {"original_id": "id"},
}
PREVIEW_RECORDS = 5


def archive_channels(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Copy the channel table into its archive, and return the archived rows."""
    _archive_table(warehouse, as_of, CHANNELS, CHANNELS_ARCHIVE)
    return _archived(warehouse, as_of, CHANNELS)


def archive_videos(
    warehouse: Warehouse, as_of: datetime, lossless: bool = False
) -> DataFrame:
    """Archive the poll queue, dropping metadata and rounding intervals to whole hours.

    If `lossless` is set, also write the full rows to `videos_full_archive`.
    """
    if lossless:
        _archive_table(warehouse, as_of, VIDEOS, VIDEOS_FULL_ARCHIVE)
    _archive_table(warehouse, as_of, VIDEOS, VIDEOS_ARCHIVE)
    return _archived(warehouse, as_of, VIDEOS)


def archive_timeseries(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Copy every snapshot into the archive, without a shuffle, and return the archived rows."""
    _archive_table(warehouse, as_of, SNAPSHOTS, SNAPSHOTS_ARCHIVE)
    return _archived(warehouse, as_of, SNAPSHOTS)


def rotate_channels(
    warehouse: Warehouse,
    records: DataFrame,
    as_of: datetime,
    dry_run: bool = False,
    strict: bool = False,
    lossless: bool = False,
    allow_empty: bool = False,
) -> JobResult:
    """Archive and truncate the live tables, then reseed the channels from the valid CSV records.

    Records are validated before any write, and all live tables are archived before any is
    truncated. A retry also archives rows that other jobs wrote since the interruption. Rerunning
    the same `as_of` with different records replaces the previous load. Raises ValueError if no
    record is valid, unless `allow_empty` is set.

    Row counts are observed on write; only output from earlier attempts is read back for counting.
    """
    if dry_run:
        return preview_rotation(warehouse, records)
    attempt = Attempt(
        warehouse, create_input_run(warehouse, "rotate", records, as_of).name
    )
    validated = admit(attempt, clean_seeds(records), CHANNELS, strict)
    if not validated.accepted and not allow_empty:
        raise ValueError(
            "no record is valid, so the rotation would leave no channel to track"
        )

    seed_writes, counts = _get_reset_writes(warehouse, as_of, CHANNELS), {}
    if not seed_writes or seed_writes[-1].run != attempt.name:
        live_dfs = [
            attempt.read(table, missing_ok=True) for table in LIVE_TABLES.values()
        ]
        if not all(df.isEmpty() for df in live_dfs):
            if lossless:
                _archive_table(warehouse, as_of, VIDEOS, VIDEOS_FULL_ARCHIVE)
            counts = {
                src.name: _archive_table(warehouse, as_of, src, dst)
                for src, dst in ARCHIVE_TABLES.items()
            }
        for table in (SNAPSHOTS, VIDEOS):
            if not _is_reset(warehouse, as_of, table):
                attempt.replace(table, empty(warehouse.spark, table))
        seeded, get_loaded_count = observe_row_count(
            with_seeds(empty(warehouse.spark, CHANNELS), validated.rows, as_of)
        )
        attempt.replace(CHANNELS, seeded)
        counts["loaded"] = get_loaded_count()

    channels = warehouse.combine(
        CHANNELS, _get_reset_writes(warehouse, as_of, CHANNELS)[-1:]
    )
    uncounted_tables = (
        table for table in ARCHIVE_TABLES if counts.get(table.name) is None
    )
    dfs_to_count = {
        table.name: _archived(warehouse, as_of, table) for table in uncounted_tables
    }
    if "loaded" not in counts:
        dfs_to_count["loaded"] = channels
    if dfs_to_count:
        counts |= row_counts(dfs_to_count)
    report = {
        "channels_loaded": counts.pop("loaded"),
        "rows_archived": counts,
        "invalid_records": validated.rejected,
    }
    return JobResult(channels, report)


def report_to_dataframe(spark: SparkSession, report: dict) -> DataFrame:
    """Convert a rotation report to a DataFrame with one row per live table."""
    seed_counts = {
        CHANNELS.name: (report["channels_loaded"], report["invalid_records"])
    }
    rows = [
        (name, n, *seed_counts.get(name, (0, 0)))
        for name, n in report["rows_archived"].items()
    ]
    schema = "table_name string, rows_archived bigint, rows_loaded bigint, rows_rejected bigint"
    return spark.createDataFrame(rows, schema)


def preview_rotation(warehouse: Warehouse, records: DataFrame) -> JobResult:
    """Return the first valid records and the row counts a rotation would load and archive."""
    seeds = clean_seeds(records)
    totals = count_records(seeds) | {
        name: warehouse.read(table, missing_ok=True).count()
        for name, table in LIVE_TABLES.items()
    }
    first_records = top(
        seeds.filter(col("problem").isNull()), ["line_id"], PREVIEW_RECORDS
    )
    preview = first_records.select(
        "position", "channel_id", "channel_title"
    ).withColumns({name: lit(total).cast("bigint") for name, total in totals.items()})
    return JobResult(preview, totals)


def seed_list_diff(
    records: DataFrame, channels: DataFrame, videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """List the channels a rotation would add, keep or drop, with video and snapshot counts."""
    seed_counts = (
        clean_seeds(records)
        .filter(col("problem").isNull())
        .groupBy("channel_id")
        .agg(count("*").alias("records"))
    )
    history = (
        videos_with_snapshot_counts(videos, snapshots)
        .groupBy("channel_id")
        .agg(count("*").alias("tracked_videos"), F.sum("snapshots").alias("snapshots"))
    )
    change_type = (
        when(col("is_stored").isNull(), "added")
        .when(col("records").isNull(), "dropped")
        .otherwise("kept")
    )
    return (
        channels.select("channel_id", lit(True).alias("is_stored"))
        .join(seed_counts, "channel_id", "full")
        .join(history, "channel_id", "left")
        .select(
            "channel_id",
            change_type.alias("change"),
            "records",
            "tracked_videos",
            "snapshots",
        )
        .fillna(0)
    )


def _archive_table(
    warehouse: Warehouse, as_of: datetime, live_table: Table, archive: Table
) -> int | None:
    """Sync this rotation's rows in `archive` with `live_table`.

    Returns the archived row count if this call wrote all of those rows, otherwise None.
    """
    if _is_reset(warehouse, as_of, live_table):
        return None
    reset_count = len(_get_reset_writes(warehouse, as_of, live_table))
    attempt = _create_archive_attempt(warehouse, as_of, reset_count)
    overrides = {
        name: F.expr(expr)
        for name, expr in ARCHIVE_COLUMN_EXPRS.get(archive, {}).items()
    }
    df = attempt.read(live_table, missing_ok=True)
    df = df.withColumns(overrides | {"archived_at": timestamp_literal(as_of)})
    if existing := attempt.written_so_far(archive):
        key = "original_id" if "original_id" in overrides else live_table.key[0]
        _archive_incremental(attempt, archive, df, existing, key)
        return None
    archive_rows, get_archived_count = observe_row_count(
        assign_ids(df, "archive_id", attempt.last_id(archive))
    )
    attempt.append(archive, archive_rows)
    return None if reset_count else get_archived_count()


def _archive_incremental(
    attempt: Attempt, archive: Table, df: DataFrame, existing: DataFrame, key: str
) -> None:
    """Diff `df` against the `existing` archive rows, then append new rows and upsert changes."""
    current = conform_to_schema(df.withColumn("archive_id", lit(None)), archive).drop(
        "archive_id"
    )
    changes = materialize(
        current.subtract(existing.drop("archive_id")).join(
            existing[key, "archive_id"], key, "left"
        )
    )
    inserts = changes.filter("archive_id IS NULL")
    updates = changes.filter("archive_id IS NOT NULL")
    if not inserts.isEmpty():
        attempt.append(
            archive, assign_ids(inserts, "archive_id", attempt.last_id(archive))
        )
    if not updates.isEmpty():
        attempt.upsert(archive, updates)


def _get_reset_writes(
    warehouse: Warehouse, as_of: datetime, live_table: Table
) -> list[Write]:
    """Return the writes that truncated or reseeded `live_table` in the rotation at `as_of`."""
    return warehouse.run("rotate", as_of).writes_so_far(live_table)


def _is_reset(warehouse: Warehouse, as_of: datetime, live_table: Table) -> bool:
    """Return whether the table contains only this rotation's latest reset write."""
    reset_writes = _get_reset_writes(warehouse, as_of, live_table)
    return bool(reset_writes) and warehouse.live(live_table) == reset_writes[-1:]


def _create_archive_attempt(
    warehouse: Warehouse, as_of: datetime, reset_count: int
) -> Attempt:
    """Create an attempt scoped to `reset_count`, since a key reused after a reset is a new row."""
    return warehouse.attempt(f"archive_{reset_count}", as_of)


def _archived(warehouse: Warehouse, as_of: datetime, live_table: Table) -> DataFrame:
    """Return the rows this rotation archived from `live_table`."""
    archive = ARCHIVE_TABLES[live_table]
    reset_counts = range(len(_get_reset_writes(warehouse, as_of, live_table)) + 1)
    dfs = (
        _create_archive_attempt(warehouse, as_of, n).written_so_far(archive)
        for n in reset_counts
    )
    return union_all(list(filter(None, dfs)) or [empty(warehouse.spark, archive)])
