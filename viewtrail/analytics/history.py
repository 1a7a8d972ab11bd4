"""History queries over the live and archive tables.

Each listing adds a `position` row number. If an id is given, the result is filtered to that id
and sorted.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lag,
    lead,
    struct,
    when,
    zeroifnull,
)

from viewtrail.functions.times import timestamp_literal
from viewtrail.operators.grouping import last_per_key, top
from viewtrail.operators.joins import has_hot_key, join_aggregate
from viewtrail.operators.ordered import SortOrder, latest_first, with_position
from viewtrail.session import materialize
from viewtrail.tables import VIDEO_COUNTERS, VIDEO_QUEUE_COLUMNS


def channel_videos(videos: DataFrame, channel_id: str | None = None) -> DataFrame:
    """List a channel's videos, newest first."""
    order = [latest_first("published_at"), "video_id"]
    return _filter_and_rank(
        videos.select(*VIDEO_QUEUE_COLUMNS), "channel_id", channel_id, order
    )


def video_timeseries(snapshots: DataFrame, video_id: str | None = None) -> DataFrame:
    """List a video's snapshots, oldest first."""
    return _filter_and_rank(snapshots, "video_id", video_id, ["scraped_at", "id"])


def lookup_timeseries(snapshots: DataFrame, video_ids: Sequence[str]) -> DataFrame:
    """Return `video_timeseries` for the given videos in a single scan.

    The id filter is pushed down to the scan, so row groups are skipped using their min/max
    statistics and their Bloom filter or dictionary.
    """
    return video_timeseries(
        materialize(snapshots.filter(col("video_id").isin(list(video_ids))))
    )


def get_most_viewed_ids(snapshots: DataFrame, limit: int) -> list[str]:
    """Return the ids of the top `limit` videos by peak view count, breaking ties by id."""
    peaks = snapshots.groupBy("video_id").agg(F.max("view_count").alias("peak"))
    return [
        row.video_id for row in top(peaks, [desc("peak"), "video_id"], limit).collect()
    ]


def video_trend_history(trends: DataFrame, video_id: str | None = None) -> DataFrame:
    """List a video's trend captures, newest first."""
    df = trends.select(
        "id", "video_id", "channel_title", "title", "captured_at", *VIDEO_COUNTERS
    )
    return _filter_and_rank(
        df, "video_id", video_id, [latest_first("captured_at"), "id"]
    )


def archived_channels(
    channels_archive: DataFrame, channel_id: str | None = None
) -> DataFrame:
    """List archived rows for all channels or a single channel, newest rotation first."""
    order = [latest_first("archived_at"), "archive_id"]
    if channel_id is None:
        return with_position(channels_archive, [], order)
    return _filter_and_rank(channels_archive, "channel_id", channel_id, order)


def archived_video_history(
    channels_archive: DataFrame,
    videos_archive: DataFrame,
    snapshots_archive: DataFrame,
    video_id: str | None = None,
) -> DataFrame:
    """List a video's queue row per rotation, newest first, with channel details and final views."""
    if video_id is not None:
        snapshots_archive = snapshots_archive.filter(col("video_id") == video_id)
    queue = _filter_and_rank(
        videos_archive,
        "video_id",
        video_id,
        [latest_first("archived_at"), "archive_id"],
    )
    channel_keys = ["channel_id", "archived_at"]
    video_keys = ["video_id", "archived_at"]
    channel_columns = ["channel_title", "subscriber_count"]
    channels = channels_archive.select(*channel_keys, "archive_id", *channel_columns)
    channels = last_per_key(channels, channel_keys, ["archive_id"]).drop("archive_id")
    snapshot_stats = snapshots_archive.groupBy(*video_keys).agg(
        count("*").alias("snapshots"),
        F.max(struct("scraped_at", "archive_id", "view_count")).alias("last"),
    )
    history = (
        join_aggregate(queue, channels, channel_keys, "left")
        .join(snapshot_stats, video_keys, "left")
        .select(
            *queue.columns,
            *channel_columns,
            zeroifnull("snapshots").alias("snapshots"),
            col("last.scraped_at").alias("last_scraped_at"),
            "last.view_count",
        )
    )
    return history if video_id is None else history.orderBy("position")


def archived_channel_videos(
    videos_archive: DataFrame, channel_id: str | None = None
) -> DataFrame:
    """List a channel's archived videos, newest rotation first."""
    order = [latest_first("archived_at"), "archive_id"]
    return _filter_and_rank(videos_archive, "channel_id", channel_id, order)


def archived_timeseries(
    snapshots_archive: DataFrame, video_id: str | None = None
) -> DataFrame:
    """List a video's archived snapshots across rotations, oldest first."""
    df = snapshots_archive.select(
        "archive_id", "video_id", "scraped_at", *VIDEO_COUNTERS
    )
    return _filter_and_rank(df, "video_id", video_id, ["scraped_at", "archive_id"])


def full_view_history(
    snapshots: DataFrame,
    snapshots_archive: DataFrame,
    videos: DataFrame,
    videos_archive: DataFrame,
) -> DataFrame:
    """Union live and archived snapshots, deduplicating by video and time and preferring live rows.

    Each snapshot is shuffled once: partitioning by video serves both the deduplication and the
    channel join. The few hot videos are also partitioned by timestamp and use a broadcast join.
    """
    snapshot_columns = ["video_id", "scraped_at", *VIDEO_COUNTERS]
    combined = snapshots.selectExpr(
        *snapshot_columns, "true AS is_live", "id"
    ).unionByName(
        snapshots_archive.selectExpr(
            *snapshot_columns, "false AS is_live", "archive_id AS id"
        )
    )
    all_videos = videos.selectExpr(
        "video_id", "channel_id", "true AS is_live"
    ).unionByName(
        videos_archive.selectExpr(
            "video_id", "channel_id", "false AS is_live", "archived_at", "archive_id"
        ),
        allowMissingColumns=True,
    )
    latest_videos = last_per_key(
        all_videos, ["video_id"], ["is_live", "archived_at", "archive_id"]
    )
    source = when(col("is_live"), "live").otherwise("archive")
    channel_lookup = latest_videos.select("video_id", "channel_id")
    is_hot = has_hot_key(combined, "video_id")
    regular_snapshots, hot_snapshots = (
        last_per_key(df, ["video_id", "scraped_at"], ["is_live", "id"])
        for df in (
            combined.filter(~is_hot).repartition("video_id"),
            combined.filter(is_hot),
        )
    )
    history = join_aggregate(
        regular_snapshots, channel_lookup, "video_id", "left"
    ).unionByName(
        hot_snapshots.join(broadcast(channel_lookup.filter(is_hot)), "video_id", "left")
    )
    return history.select(
        "video_id", "scraped_at", "channel_id", *VIDEO_COUNTERS, source.alias("source")
    )


def channel_history(
    channels: DataFrame, channels_archive: DataFrame, as_of: datetime
) -> DataFrame:
    """Build SCD Type 2 channel history from archived and live rows, with gains between versions."""
    value_columns = ["channel_title", "subscriber_count", "total_views"]
    live = channels.selectExpr("channel_id", "true AS is_live", *value_columns)
    archived = channels_archive.selectExpr(
        "channel_id",
        "archived_at AS valid_from",
        "false AS is_live",
        "archive_id",
        *value_columns,
    )
    versions = last_per_key(
        archived.unionByName(
            live.withColumn("valid_from", timestamp_literal(as_of)),
            allowMissingColumns=True,
        ),
        ["channel_id", "valid_from"],
        ["is_live", "archive_id"],
    )
    channel_window = Window.partitionBy("channel_id").orderBy("valid_from")
    subscribers = col("subscriber_count")
    views = col("total_views")
    return versions.select(
        "channel_id",
        "valid_from",
        lead("valid_from").over(channel_window).alias("valid_to"),
        "is_live",
        *value_columns,
        (subscribers - lag(subscribers).over(channel_window)).alias("subscriber_gain"),
        (views - lag(views).over(channel_window)).alias("view_gain"),
    )


def _filter_and_rank(
    df: DataFrame, key: str, key_value: str | None, order: SortOrder
) -> DataFrame:
    if key_value is None:
        return with_position(df, [key], order)
    return with_position(df.filter(col(key) == key_value), [key], order).orderBy(
        "position"
    )
