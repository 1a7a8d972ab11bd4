"""Video performance queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.analytics import content, growth, snapshots, trends
from viewtrail.jobs import exports, maintenance
from viewtrail.plans.common import (
    AS_OF,
    read,
    read_videos_and_snapshots,
    create_scratch_warehouse,
)
from viewtrail.sources.histories import LIVE
from viewtrail.tables import SNAPSHOTS, TRENDS, VIDEOS


def latest_video_stats(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Return each video's latest counters with its like and comment rates."""
    return growth.get_latest_video_stats(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def daily_view_trajectory(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Return each video's cumulative views on days 1 to 30 after publication."""
    return snapshots.cumulative_views_by_day(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def bucketed_view_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's daily views and gains from a bucketed copy, avoiding join shuffles."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    bucketed = maintenance.bucket_timeseries(warehouse).rows
    return snapshots.with_day_gains(
        snapshots.cumulative_views_by_day(warehouse.read(VIDEOS), bucketed)
    )


def snapshot_velocity(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Compute counter deltas and views per hour between consecutive polls."""
    return growth.snapshot_velocity(*read(spark, data_dir, SNAPSHOTS, history=history))


def early_velocity(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Return each video's views at exactly 1, 2 and 24 hours after publication."""
    return growth.early_velocity(*read_videos_and_snapshots(spark, data_dir, history))


def trending_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, history: str = LIVE
) -> DataFrame:
    """Return the top ten active videos per category by views gained in the last 24 hours."""
    return growth.trending_videos(
        *read_videos_and_snapshots(spark, data_dir, history), as_of
    )


def channel_daily_views(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Compute each channel's daily view gain and trailing seven-day total."""
    return growth.channel_daily_views(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def view_spikes(spark: SparkSession, data_dir: str, history: str = LIVE) -> DataFrame:
    """Find the days on which a video's views spiked after its launch."""
    return growth.view_spikes(*read(spark, data_dir, SNAPSHOTS, history=history))


def trajectory_chart_points(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Downsample each video's history to at most 60 points for charting."""
    return growth.downsample_snapshots(
        *read(spark, data_dir, SNAPSHOTS, history=history)
    )


def trajectory_report(
    spark: SparkSession, data_dir: str, zone: str = "+05:30", history: str = LIVE
) -> DataFrame:
    """Export all snapshots for the detail page, with times and views formatted for display."""
    return exports.export_trajectory_report(
        create_scratch_warehouse(spark, data_dir, history), zone
    ).rows


def upload_time_performance(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Aggregate first-week views by weekday and hour of publication."""
    return content.upload_time_performance(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def duration_performance(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Aggregate reach and like rate by category and video duration."""
    return content.duration_performance(
        *read_videos_and_snapshots(spark, data_dir, history)
    )


def tag_performance(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Aggregate usage and video views by tag."""
    return content.tag_performance(*read_videos_and_snapshots(spark, data_dir, history))


def breakout_videos(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> DataFrame:
    """Compare each video's first-week performance with its channel's previous uploads."""
    return content.breakout_videos(*read_videos_and_snapshots(spark, data_dir, history))


def trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view growth per topic between consecutive trend captures."""
    return trends.topic_growth(*read(spark, data_dir, TRENDS))


def trend_metadata_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect title, thumbnail, description and privacy changes between trend captures."""
    return trends.metadata_changes(*read(spark, data_dir, TRENDS))
