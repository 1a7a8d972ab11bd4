"""Queries over live and archived records, optionally filtered by id."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.analytics import history
from viewtrail.jobs import maintenance
from viewtrail.plans.common import AS_OF, read, create_scratch_warehouse
from viewtrail.tables import (
    CHANNELS,
    CHANNELS_ARCHIVE,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    TRENDS,
    VIDEOS,
    VIDEOS_ARCHIVE,
)


def channel_videos(
    spark: SparkSession, data_dir: str, channel_id: str | None = None
) -> DataFrame:
    """Return each channel's videos, newest first."""
    return history.channel_videos(*read(spark, data_dir, VIDEOS), channel_id)


def video_timeseries(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return each video's snapshots, oldest first."""
    return history.video_timeseries(*read(spark, data_dir, SNAPSHOTS), video_id)


def top_video_timeseries(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Compact the snapshot history, then look up the most viewed videos' time series by id."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    maintenance.compact_timeseries(warehouse, AS_OF)
    compacted = warehouse.read(SNAPSHOTS)
    return history.lookup_timeseries(
        compacted, history.get_most_viewed_ids(compacted, count)
    )


def video_trend_history(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return each video's trend captures, newest first."""
    return history.video_trend_history(*read(spark, data_dir, TRENDS), video_id)


def archived_channels(
    spark: SparkSession, data_dir: str, channel_id: str | None = None
) -> DataFrame:
    """Return archived channels, newest rotation first."""
    return history.archived_channels(
        *read(spark, data_dir, CHANNELS_ARCHIVE), channel_id
    )


def archived_video_history(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return each video's queue row per rotation, with channel stats and latest views at that time."""
    archives = read(
        spark, data_dir, CHANNELS_ARCHIVE, VIDEOS_ARCHIVE, SNAPSHOTS_ARCHIVE
    )
    return history.archived_video_history(*archives, video_id)


def archived_channel_videos(
    spark: SparkSession, data_dir: str, channel_id: str | None = None
) -> DataFrame:
    """Return each channel's archived videos across rotations."""
    return history.archived_channel_videos(
        *read(spark, data_dir, VIDEOS_ARCHIVE), channel_id
    )


def archived_timeseries(
    spark: SparkSession, data_dir: str, video_id: str | None = None
) -> DataFrame:
    """Return each archived video's counters, oldest first."""
    return history.archived_timeseries(
        *read(spark, data_dir, SNAPSHOTS_ARCHIVE), video_id
    )


def full_view_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine live and archived snapshots into one deduplicated history per video."""
    tables = read(spark, data_dir, SNAPSHOTS, SNAPSHOTS_ARCHIVE, VIDEOS, VIDEOS_ARCHIVE)
    return history.full_view_history(*tables)


def channel_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each channel's dated versions across rotations, with growth between versions."""
    return history.channel_history(
        *read(spark, data_dir, CHANNELS, CHANNELS_ARCHIVE), as_of
    )
