"""Reports with display-ready values, so front ends need no additional formatting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtrail.functions.display import compact_number, slugify, format_time_label
from viewtrail.functions.engagement import size_tier


def channel_report(channels: DataFrame) -> DataFrame:
    """Return each channel's abbreviated counters, size tier and tier badge slug."""
    return channels.select(
        "channel_id",
        "channel_title",
        compact_number(col("subscriber_count")).alias("subscribers"),
        compact_number(col("total_views")).alias("views"),
        compact_number(col("video_count").cast("bigint")).alias("videos"),
        size_tier().alias("size_tier"),
    ).withColumn("tier_slug", slugify("size_tier"))


def trajectory_report(
    videos: DataFrame, snapshots: DataFrame, time_zone: str
) -> DataFrame:
    """Return snapshots of known videos, with video status and times formatted in `time_zone`."""
    labelled = videos.withColumn(
        "published_label", format_time_label("published_at", time_zone)
    )
    return snapshots.join(labelled, "video_id").select(
        "id",
        "video_id",
        "channel_id",
        "status",
        "published_label",
        format_time_label("scraped_at", time_zone).alias("scraped_label"),
        compact_number(col("view_count")).alias("views_label"),
    )
