"""Recovery jobs: import another tracker's tables, restore from archives and repair snapshots."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from viewtrail.analytics.snapshots import get_latest_snapshots, deduplicate_snapshots
from viewtrail.functions.times import EPOCH, timestamp_literal
from viewtrail.jobs.common import (
    JobResult,
    admit,
    append_validated,
    read_quarantined_rows,
)
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.grouping import last_per_key, row_counts, union_all
from viewtrail.operators.merge import apply_defaults, assign_ids
from viewtrail.operators.ordered import with_preceding_maxima
from viewtrail.session import materialize
from viewtrail.sources.warehouse import Attempt, Warehouse
from viewtrail.tables import (
    CHANNELS,
    CHANNELS_ARCHIVE,
    DEFAULT_INTERVAL_HOURS,
    REPAIRED_SNAPSHOTS,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    VIDEO_COUNTERS,
    VIDEO_QUEUE_COLUMNS,
    VIDEOS,
    VIDEOS_ARCHIVE,
    Table,
)

# Maps each live table to the parent it references, in dependency order.
PARENT_TABLES = {CHANNELS: None, VIDEOS: CHANNELS, SNAPSHOTS: VIDEOS}
NO_PARENT = "no_parent"

# Each table's owner id column, timestamp column and views expression for the import summary.
_SUMMARY_COLUMNS = {
    CHANNELS: ("channel_id", "processed_at", "total_views"),
    VIDEOS: ("channel_id", "published_at", "bigint(NULL)"),
    SNAPSHOTS: ("video_id", "scraped_at", "view_count"),
}


def import_history(source: Mapping[Table, DataFrame], target: Warehouse) -> JobResult:
    """Import another tracker's three live tables, unchanged, into an empty `target`.

    Rows that violate table constraints or whose parent was not imported are quarantined. Parent
    tables are written first, and a restart appends only the missing rows. Nothing is added once
    other jobs have written on top of a completed import. Returns counts per table, owner and outcome.
    """
    attempt = Attempt(target, "import")
    is_in_use = any(
        write.run != attempt.name
        for table in PARENT_TABLES
        for write in target.live(table)
    )
    if not is_in_use:
        for table, parent in PARENT_TABLES.items():
            _import_table(attempt, source[table].select(*table.columns), table, parent)
    elif not attempt.has_written(SNAPSHOTS):
        raise ValueError(
            f"{target.output} already holds a tracker; import into an empty folder"
        )

    summary = materialize(
        union_all(_import_summary(attempt, table) for table in PARENT_TABLES)
    )
    report = {table.name: {"imported": 0, "quarantined": 0} for table in PARENT_TABLES}
    for name, outcome, row_count in (
        summary.groupBy("table_name", "outcome").sum("row_count").collect()
    ):
        report[name][
            "imported" if outcome == "imported" else "quarantined"
        ] += row_count
    return JobResult(summary, report)


def import_rejections(target: Warehouse) -> DataFrame:
    """Return the `table_name`, `row_key` and `problem` of each row quarantined by the import."""
    return union_all(
        read_quarantined_rows(Attempt(target, "import"), table).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.key[0]}) AS row_key",
            "problem",
        )
        for table in PARENT_TABLES
    )


def restore_rotation(
    source: Warehouse,
    target: Warehouse,
    as_of: datetime,
    archived_at: datetime | None = None,
) -> JobResult:
    """Restore the live tables into an empty `target` from one rotation, by default the latest.

    Channels and videos are deduplicated, keeping the latest archived row. Snapshots get new ids in
    their original order. Values missing from the archives get defaults. Returns the restored videos.
    """
    archives = [
        source.read(t) for t in (CHANNELS_ARCHIVE, VIDEOS_ARCHIVE, SNAPSHOTS_ARCHIVE)
    ]
    if archived_at is None:
        archive_times = union_all(df.select("archived_at") for df in archives)
        (latest_micros,) = archive_times.agg(
            zeroifnull(F.max(unix_micros("archived_at")))
        ).first()
        archived_at = EPOCH + timedelta(microseconds=latest_micros)
    run = target.run("restore", archived_at)
    if not all(run.read(table, missing_ok=True).isEmpty() for table in PARENT_TABLES):
        raise ValueError(
            f"{target.output} already holds a tracker; restore into an empty folder"
        )

    is_in_rotation = col("archived_at") == timestamp_literal(archived_at)
    channels, videos, snapshots = (df.filter(is_in_rotation) for df in archives)
    hours = col("current_interval_hours")
    interval = when(hours.between(1, 999), hours).otherwise(DEFAULT_INTERVAL_HOURS)
    videos = videos.withColumn("current_interval_hours", interval)

    def restore_table(table: Table, df: DataFrame) -> DataFrame:
        timestamp_cols = (
            field.name for field in table.fields if field.defaults_to_run_time
        )
        df = last_per_key(df, table.key, ["archive_id"])
        df = df.withColumns(
            {name: coalesce(name, timestamp_literal(as_of)) for name in timestamp_cols}
        )
        return run.replace(table, apply_defaults(df, table, as_of))

    channels = restore_table(CHANNELS, channels)
    videos = restore_table(VIDEOS, videos)
    original_order = [col("original_id").isNull(), "original_id", "archive_id"]
    snapshots = run.replace(SNAPSHOTS, assign_ids(snapshots, "id", 0, original_order))
    result_df = (
        videos.select(*VIDEO_QUEUE_COLUMNS)
        .join(channels.select("channel_id", "channel_title"), "channel_id", "left")
        .join(get_latest_snapshots(snapshots), "video_id", "left")
        .select(*VIDEO_QUEUE_COLUMNS, "channel_title", "snapshots", "view_count")
        .fillna(0, "snapshots")
    )
    restored = {CHANNELS.name: channels, VIDEOS.name: videos, SNAPSHOTS.name: snapshots}
    return JobResult(
        result_df, {"archived_at": archived_at, "rows_restored": row_counts(restored)}
    )


def repair_timeseries(warehouse: Warehouse) -> JobResult:
    """Forward-fill omitted counters stored as zero and write to `view_timeseries_repaired`.

    A counter of 0 or less is replaced with the video's previous positive value, or 0 if there is
    none. Returns the deduplicated snapshots, each with its number of `repaired` counters. Analyses
    can read the output as the 'repaired' history.
    """
    snapshots = warehouse.read(SNAPSHOTS)

    def get_reading_if_positive(name: str) -> Column:
        return when(col(name) > 0, struct("scraped_at", col(name).alias("value")))

    def forward_fill(name: str) -> Column:
        return zeroifnull(
            coalesce(get_reading_if_positive(name), f"last_{name}")["value"]
        )

    positive_readings = {
        f"last_{name}": get_reading_if_positive(name) for name in VIDEO_COUNTERS
    }
    df = with_preceding_maxima(
        deduplicate_snapshots(snapshots),
        ["video_id"],
        ["scraped_at"],
        positive_readings,
        sample_from=snapshots,
    )
    repaired_counters = array_compact(
        array(*(when(forward_fill(n) != col(n), n) for n in VIDEO_COUNTERS))
    )
    columns = {name: forward_fill(name) for name in VIDEO_COUNTERS} | {
        "repaired_counters": repaired_counters
    }
    written = warehouse.replace(REPAIRED_SNAPSHOTS, df.withColumns(columns))

    repair_counts = (
        count_if(array_contains("repaired_counters", n)).alias(n)
        for n in VIDEO_COUNTERS
    )
    df = written.select(*SNAPSHOTS.columns, size("repaired_counters").alias("repaired"))
    return JobResult(
        df, {"values_repaired": written.agg(*repair_counts).first().asDict()}
    )


def _import_table(
    attempt: Attempt, df: DataFrame, table: Table, parent: Table | None
) -> None:
    validated = with_validation_errors(df, table)
    if parent:
        parent_keys = attempt.read(parent).select(
            *parent.key, lit(True).alias("has_parent")
        )
        validation_error = coalesce(
            "problem", when(col("has_parent").isNull(), NO_PARENT)
        )
        validated = validated.join(parent_keys, list(parent.key), "left")
        validated = validated.select(*table.columns, validation_error.alias("problem"))
    if not attempt.has_written(table):
        append_validated(attempt, validated, table)
        return
    existing_keys = attempt.read(table).select(col(*table.key).alias("stored_key"))
    is_imported = (col(*table.key) == col("stored_key")) & col("problem").isNull()
    remaining = admit(
        attempt, validated.join(existing_keys, is_imported, "left_anti"), table
    )
    if remaining.accepted:
        attempt.append(table, remaining.rows)


def _import_summary(attempt: Attempt, table: Table) -> DataFrame:
    reason = when(col("problem") == NO_PARENT, NO_PARENT).otherwise("limits")
    rejected = (
        read_quarantined_rows(attempt, table)
        .withColumn("outcome", reason)
        .drop("problem")
    )
    imported = attempt.written_so_far(table).withColumn("outcome", lit("imported"))
    owner_col, timestamp_col, views_expr = _SUMMARY_COLUMNS[table]
    return (
        imported.unionByName(rejected)
        .groupBy(
            lit(table.name).alias("table_name"),
            col(owner_col).alias("owner_id"),
            "outcome",
        )
        .agg(
            count("*").alias("row_count"),
            F.max(timestamp_col).alias("last_at"),
            F.sum(expr(views_expr)).alias("view_sum"),
        )
    )
