"""Trial runs of the jobs that load, rotate and maintain the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.jobs import (
    cycle,
    deletion,
    maintenance,
    recovery,
    retirement,
    rotation,
    seeding,
    sync,
)
from viewtrail.jobs.ingestion import is_trackable
from viewtrail.plans.common import AS_OF, blank, read, create_scratch_warehouse
from viewtrail.sources.seed_csv import parse_records_by_position
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS, CSV_LINES, RESPONSES, SNAPSHOTS, VIDEOS


def read_seed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV record, either cleaned and typed or with its validation error."""
    return seeding.check_seeds(
        *_prepare_warehouse_and_seeds(spark, data_dir), AS_OF
    ).rows


def copy_seed_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Bulk-insert the raw CSV records and return the channel table."""
    return seeding.copy_seeds(
        *_prepare_warehouse_and_seeds(spark, data_dir), as_of
    ).rows


def upsert_channel_seeds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the valid CSV records and return the channel table."""
    return seeding.upsert_seeds(
        *_prepare_warehouse_and_seeds(spark, data_dir), as_of
    ).rows


def seed_list_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that a rotation to the CSV records would add, keep and drop."""
    lines, *live_tables = read(spark, data_dir, CSV_LINES, CHANNELS, VIDEOS, SNAPSHOTS)
    return rotation.seed_list_diff(parse_records_by_position(lines), *live_tables)


def rotate_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive the live tables, load the CSV records and return the channel table."""
    return rotation.rotate_channels(
        *_prepare_warehouse_and_seeds(spark, data_dir), as_of, allow_empty=True
    ).rows


def rotation_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a rotation's archived and loaded row counts per live table, from its write metrics."""
    report = rotation.rotate_channels(
        *_prepare_warehouse_and_seeds(spark, data_dir), as_of, allow_empty=True
    ).report
    return rotation.report_to_dataframe(spark, report)


def rotate_channels_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first channels a rotation would load and the number of rows it would archive."""
    return rotation.rotate_channels(
        *_prepare_warehouse_and_seeds(spark, data_dir), AS_OF, dry_run=True
    ).rows


def archive_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that a rotation appends to the channel archive."""
    return rotation.archive_channels(create_scratch_warehouse(spark, data_dir), as_of)


def archive_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that a rotation appends to the video archive."""
    return rotation.archive_videos(create_scratch_warehouse(spark, data_dir), as_of)


def archive_timeseries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows that a rotation appends to the snapshot archive."""
    return rotation.archive_timeseries(create_scratch_warehouse(spark, data_dir), as_of)


def restore_rotation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rebuild the live tables from the latest rotation and return the restored videos."""
    return recovery.restore_rotation(
        Warehouse(spark, data_dir), blank(spark), as_of
    ).rows


def import_tracker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the live tables into an empty warehouse and report accepted and rejected rows."""
    return recovery.import_history(
        _read_live_tables(spark, data_dir), blank(spark)
    ).rows


def import_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined by import validation, with their rejection reasons."""
    target = blank(spark)
    recovery.import_history(_read_live_tables(spark, data_dir), target)
    return recovery.import_rejections(target)


def repair_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all snapshots, forward-filling omitted counters that were stored as zero."""
    return recovery.repair_timeseries(create_scratch_warehouse(spark, data_dir)).rows


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete the channels without an uploads playlist and report what was removed."""
    return _delete_untrackable(create_scratch_warehouse(spark, data_dir))


def removal_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cascade delete's log of removed channels and videos, with their snapshots."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    _delete_untrackable(warehouse)
    return warehouse.read(deletion.REMOVALS)


def retire_dormant_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return active videos past day 30, archiving any whose views grew <= 1% in the last week."""
    return retirement.retire_dormant_videos(
        create_scratch_warehouse(spark, data_dir), as_of
    ).rows


def sync_tracker_database(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run a tracking cycle, sync it to a copy of the tables and report the inserts and updates."""
    source = create_scratch_warehouse(spark, data_dir)
    target = create_scratch_warehouse(spark, data_dir)
    cycle.run_tracking_cycle(source, source.read(RESPONSES), as_of)
    return sync.sync_tracker(source, dict.fromkeys(sync.SYNC_ORDER, target)).rows


def compact_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot history and report each date's snapshots before and after."""
    return maintenance.compact_timeseries(
        create_scratch_warehouse(spark, data_dir), AS_OF
    ).rows


def incremental_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup per video in two increments, split at the midpoint of the id range."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    min_id, max_id = warehouse.read(SNAPSHOTS).agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        maintenance.roll_up_snapshots(warehouse, up_to_id=(min_id + max_id) // 2)
    return maintenance.roll_up_snapshots(warehouse).rows


def _read_live_tables(spark: SparkSession, data_dir: str) -> dict:
    return dict(
        zip(recovery.PARENT_TABLES, read(spark, data_dir, *recovery.PARENT_TABLES))
    )


def _delete_untrackable(warehouse: Warehouse) -> DataFrame:
    untrackable = warehouse.read(CHANNELS).filter(~is_trackable())
    return deletion.delete_channels(warehouse, untrackable, AS_OF).rows


def _prepare_warehouse_and_seeds(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_scratch_warehouse(spark, data_dir)
    return warehouse, parse_records_by_position(warehouse.read(CSV_LINES))
