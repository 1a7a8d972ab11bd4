"""Channel metrics: engagement ratios, size tier and age."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from viewtrail.functions.numbers import trunc_div, ratio, rounded_ratio
from viewtrail.functions.times import DAY, timestamp_literal, micros_between

# Size tiers and their minimum subscriber counts.
SIZE_TIERS = (
    ("Mega (1M+)", 1_000_000),
    ("Large (100K–1M)", 100_000),
    ("Mid (10K–100K)", 10_000),
    ("Small (1K–10K)", 1_000),
)
SMALLEST_TIER = "Micro (<1K)"


def size_tier() -> Column:
    """Map `subscriber_count` to a size tier. A null count maps to the smallest tier."""
    cases = (
        when(col("subscriber_count") >= threshold, tier)
        for tier, threshold in SIZE_TIERS
    )
    return coalesce(*cases, lit(SMALLEST_TIER))


def engagement_metrics() -> dict[str, Column]:
    """Return a channel's three unrounded engagement ratios, for use with `withColumns`."""
    views, subscribers, videos = map(
        col, ("total_views", "subscriber_count", "video_count")
    )
    return {
        "avg_views_per_video": ratio(views, videos),
        "views_per_subscriber": ratio(views, subscribers),
        "engagement_ratio": ratio(subscribers, views, times=100),
    }


def rounded_engagement_metrics() -> dict[str, Column]:
    """Return `engagement_metrics` rounded to the precision used for serving."""
    views, subscribers, videos = map(
        col, ("total_views", "subscriber_count", "video_count")
    )
    return {
        "avg_views_per_video": rounded_ratio(views, videos, places=2),
        "views_per_subscriber": rounded_ratio(views, subscribers, places=4),
        "engagement_ratio": rounded_ratio(subscribers, views, places=6, times=100),
    }


def channel_age_days(as_of: datetime) -> Column:
    """Count the 24-hour periods from `published_at` to `as_of`, truncating toward zero."""
    return trunc_div(
        micros_between("published_at", timestamp_literal(as_of)), DAY
    ).cast("int")
