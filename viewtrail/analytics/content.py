"""Video performance by publish time, duration and tag, and relative to earlier uploads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    lit,
    size,
    sort_array,
    when,
)

from viewtrail.analytics.snapshots import get_latest_snapshots, with_first_week_views
from viewtrail.functions.numbers import trunc_div, ratio
from viewtrail.functions.text import empty_if_null, normalize_tags
from viewtrail.functions.times import duration_seconds, utc_hour, utc_weekday
from viewtrail.operators.grouping import compute_group_stats
from viewtrail.operators.ordered import with_preceding_values
from viewtrail.session import materialize

SHORT_SECONDS = 60
MEDIUM_SECONDS = 1200

BREAKOUT_PEERS = 10
BREAKOUT_MIN_PEERS = 3
BREAKOUT_LIFT = 3


def upload_time_performance(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate first-week views by the UTC weekday and hour of publication."""
    keys = ["publish_weekday", "publish_hour"]
    uploads = materialize(
        with_first_week_views(videos, snapshots).select(
            utc_weekday("published_at").alias("publish_weekday"),
            utc_hour("published_at").alias("publish_hour"),
            "channel_id",
            "views_7d",
        )
    )
    view_stats = compute_group_stats(uploads, keys, "views_7d").selectExpr(
        *keys, "median AS median_views", "mean AS mean_views"
    )
    return _count_videos_and_channels(uploads, keys).join(view_stats, keys)


def duration_performance(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate latest views and like rate by category and duration bucket."""
    seconds = col("seconds")
    bucket = (
        when(seconds.isNull(), "unknown")
        .when(seconds <= SHORT_SECONDS, "short")
        .when(seconds <= MEDIUM_SECONDS, "medium")
        .otherwise("long")
    )
    return (
        videos.withColumn("seconds", duration_seconds("duration"))
        .join(get_latest_snapshots(snapshots), "video_id")
        .groupBy(
            empty_if_null("category_id").alias("category_id"),
            bucket.alias("length_band"),
        )
        .agg(
            count("*").alias("videos"),
            avg(seconds).alias("mean_seconds"),
            F.sum("view_count").alias("views"),
            F.sum("like_count").alias("likes"),
        )
        .withColumn("like_rate", ratio(col("likes"), col("views")))
    )


def tag_performance(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count videos and channels per tag, with the total and median of their latest video views."""
    video_tags = materialize(
        videos.join(get_latest_snapshots(snapshots), "video_id", "left").select(
            "channel_id", "view_count", normalize_tags("tags").alias("tags")
        )
    ).withColumn("tag", explode("tags"))
    view_stats = compute_group_stats(video_tags, ["tag"], "view_count").selectExpr(
        "tag", "sum AS views", "median AS median_views"
    )
    return _count_videos_and_channels(video_tags, ["tag"]).join(
        view_stats, "tag", "left"
    )


def breakout_videos(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each video's first-week views to the median of its channel's previous ten uploads."""
    uploads = materialize(
        with_first_week_views(videos, snapshots).select(
            "video_id", "channel_id", "published_at", "views_7d"
        )
    )
    uploads_with_peers = with_preceding_values(
        uploads,
        ["channel_id"],
        ["published_at", "video_id"],
        "views_7d",
        BREAKOUT_PEERS,
        "earlier",
    )
    peer_count = size("earlier")
    sorted_views = sort_array("earlier")
    lower, upper = (
        get(sorted_views, trunc_div(n, 2).cast("int"))
        for n in (peer_count - 1, peer_count)
    )
    baseline = col("usual_views")
    is_breakout = (col("peers") >= BREAKOUT_MIN_PEERS) & (col("lift") >= BREAKOUT_LIFT)
    return (
        uploads_with_peers.select(
            "video_id",
            "channel_id",
            "views_7d",
            peer_count.alias("peers"),
            (lower / 2 + upper / 2).alias("usual_views"),
        )
        .withColumn("lift", when(baseline > 0, col("views_7d") / baseline))
        .withColumn("is_breakout", coalesce(is_breakout, lit(False)))
    )


def _count_videos_and_channels(uploads: DataFrame, keys: list[str]) -> DataFrame:
    return uploads.groupBy(*keys).agg(
        count("*").alias("videos"), count_distinct("channel_id").alias("channels")
    )
