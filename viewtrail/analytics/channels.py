"""Channel analytics: serving views, leaderboards, segments and growth over time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    percentile_approx,
    size,
    struct,
    when,
)

from viewtrail.functions.engagement import (
    channel_age_days,
    engagement_metrics,
    rounded_engagement_metrics,
    size_tier,
)
from viewtrail.functions.numbers import ratio
from viewtrail.functions.text import empty_if_null
from viewtrail.functions.times import (
    HOUR,
    timestamp_literal,
    micros_between,
    utc_date,
    utc_week,
)
from viewtrail.operators.grouping import (
    compute_group_stats,
    last_per_key,
    top,
    top_n_per_group,
)
from viewtrail.operators.ordered import latest_first, with_position, with_previous_row
from viewtrail.sources.messages import parse_valid_records
from viewtrail.tables import CHANNEL_CORE_COLUMNS, fields

RATIO_COLUMNS = ["avg_views_per_video", "views_per_subscriber", "engagement_ratio"]
METRIC_FIELDS = fields(**dict.fromkeys(RATIO_COLUMNS, "double"), size_tier="string")
ALL = "(all)"


def with_metrics(channels: DataFrame) -> DataFrame:
    """Add unrounded engagement metrics and the size tier to a batch or streaming DataFrame."""
    return channels.withColumns(engagement_metrics() | {"size_tier": size_tier()})


def list_channels(channels: DataFrame, as_of: datetime) -> DataFrame:
    """Return the serving view of all channels, with rounded metrics, size tier and age."""
    tier_and_age = {
        "size_tier": size_tier(),
        "channel_age_days": channel_age_days(as_of),
    }
    return channels.select(*CHANNEL_CORE_COLUMNS).withColumns(
        rounded_engagement_metrics() | tier_and_age
    )


def get_dominant_categories(videos: DataFrame) -> DataFrame:
    """Return each channel's most frequent video category, breaking ties lexicographically."""
    categorised = videos.filter(col("category_id").isNotNull())
    counts = categorised.groupBy("channel_id", "category_id").count()
    top_categories = top_n_per_group(
        counts, ["channel_id"], [desc("count"), "category_id"], 1
    )
    return top_categories.select(
        "channel_id", col("category_id").alias("tier_category")
    )


def list_enriched_channels(
    channels: DataFrame, videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `list_channels` with each channel's dominant category as `tier_category`."""
    return list_channels(channels, as_of).join(
        get_dominant_categories(videos), "channel_id", "left"
    )


def channels_by_country(channels: DataFrame, country: str) -> DataFrame:
    return channels.filter(col("country") == country).select(
        "channel_id",
        "channel_title",
        "country",
        "total_views",
        "subscriber_count",
        "video_count",
    )


def top_by_subscribers(channels: DataFrame, limit: int = 10) -> DataFrame:
    engagement = rounded_engagement_metrics()["engagement_ratio"].alias(
        "engagement_ratio"
    )
    ranked = top(channels, [desc("subscriber_count"), "channel_id"], limit)
    return ranked.select(
        "position", "channel_id", "channel_title", "subscriber_count", engagement
    )


def top_by_views(channels: DataFrame, limit: int = 10) -> DataFrame:
    ranked = top(channels, [desc("total_views"), "channel_id"], limit)
    return ranked.select("position", "channel_id", "channel_title", "total_views")


def freshness(channels: DataFrame, as_of: datetime, max_age: timedelta) -> DataFrame:
    """Rank channels by last extraction, newest first; flag those older than `max_age` as stale."""
    return with_position(
        channels.select("channel_id", "channel_title", "processed_at"),
        [],
        [latest_first("processed_at"), "channel_id"],
    ).withColumn("is_stale", col("processed_at") < timestamp_literal(as_of - max_age))


def country_tier_summary(channels: DataFrame) -> DataFrame:
    """Compute totals and median subscribers by country and tier, by each alone, and overall."""
    country = empty_if_null("country")
    tier = size_tier()
    all_label = lit(ALL)
    grouping_sets = {
        "country_tier": (country, tier),
        "country": (country, all_label),
        "tier": (all_label, tier),
        "all": (all_label, all_label),
    }
    keys = ["level", "country", "size_tier"]
    groups = (
        struct(
            lit(level).alias("level"),
            country_col.alias("country"),
            tier_col.alias("size_tier"),
        )
        for level, (country_col, tier_col) in grouping_sets.items()
    )
    exploded = channels.select(
        inline(array(*groups)), "subscriber_count", "total_views"
    )
    views = exploded.groupBy(*keys).agg(F.sum("total_views").alias("views"))
    return (
        compute_group_stats(exploded, keys, "subscriber_count")
        .join(views, keys)
        .select(
            *keys,
            col("count").alias("channels"),
            col("sum").alias("subscribers"),
            "views",
            col("median").alias("median_subscribers"),
            ratio(col("sum"), col("views"), times=100).alias("engagement_ratio"),
        )
    )


def tier_percentiles(channels: DataFrame) -> DataFrame:
    """Estimate each channel's percentile rank by views per video within its size tier.

    A quantile sketch computes 100 percentile cutoffs per tier, which avoids sorting each tier.
    """
    metrics = with_metrics(channels).select(
        "channel_id", "size_tier", "avg_views_per_video"
    )
    quantiles = [percent / 100 for percent in range(1, 101)]
    cutoffs = metrics.groupBy("size_tier").agg(
        percentile_approx("avg_views_per_video", quantiles).alias("marks")
    )
    percentile = size(
        F.filter("marks", lambda cutoff: cutoff <= col("avg_views_per_video"))
    )
    # Safe to broadcast: there are five size tiers, so `cutoffs` has at most five rows.
    return metrics.join(broadcast(cutoffs), "size_tier").select(
        *metrics.columns, percentile.cast("double").alias("tier_percentile")
    )


def upload_cadence(
    channels: DataFrame, videos: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each channel's upload volume and regularity up to `as_of`."""
    uploads = videos.filter(col("published_at") <= timestamp_literal(as_of)).select(
        "channel_id", "video_id", "published_at"
    )
    is_recent = col("published_at") > timestamp_literal(as_of - timedelta(days=30))
    weekly_uploads = uploads.groupBy(
        "channel_id", utc_week("published_at").alias("week")
    ).agg(
        count("*").alias("uploads"),
        count_if(is_recent).alias("uploads_30d"),
        F.max("published_at").alias("last_upload_at"),
    )
    channel_window = Window.partitionBy("channel_id").orderBy("week")
    is_consecutive = lag("week").over(channel_window).eqNullSafe(col("week") - 1)
    upload_stats = (
        weekly_uploads.withColumn("streak_start", when(~is_consecutive, col("week")))
        .withColumn(
            "streak", col("week") - F.max("streak_start").over(channel_window) + 1
        )
        .groupBy("channel_id")
        .agg(
            F.sum("uploads").alias("uploads"),
            F.sum("uploads_30d").alias("uploads_30d"),
            F.max("last_upload_at").alias("last_upload_at"),
            F.max("streak").cast("int").alias("longest_week_streak"),
        )
    )
    lagged = with_previous_row(
        uploads, ["channel_id"], ["published_at", "video_id"], ["published_at"]
    )
    gap = micros_between("previous.published_at", "published_at")
    median_gaps = compute_group_stats(lagged, ["channel_id"], gap).select(
        "channel_id", (col("median") / HOUR).alias("median_gap_hours")
    )
    return (
        channels.select("channel_id")
        .join(upload_stats, "channel_id", "left")
        .join(median_gaps, "channel_id", "left")
        .fillna(0, ["uploads", "uploads_30d", "longest_week_streak"])
        .select(
            "channel_id",
            "uploads",
            "uploads_30d",
            "last_upload_at",
            "median_gap_hours",
            "longest_week_streak",
        )
    )


def subscriber_growth(messages: DataFrame) -> DataFrame:
    """Return each channel's end-of-day counters and the change since its previous report date."""
    records = (
        parse_valid_records(messages)
        .filter((col("subscriber_count") >= 0) & (col("total_views") >= 0))
        .select(
            "channel_id",
            "processed_at",
            "message_id",
            "subscriber_count",
            "total_views",
        )
        .withColumn("report_date", utc_date("processed_at"))
    )
    daily = last_per_key(
        records, ["channel_id", "report_date"], ["processed_at", "message_id"]
    )
    channel_window = Window.partitionBy("channel_id").orderBy("report_date")
    prev_subscribers = lag("subscriber_count").over(channel_window)
    gain = col("subscriber_count") - prev_subscribers
    return daily.drop("processed_at", "message_id").withColumns(
        {
            "previous_date": lag("report_date").over(channel_window),
            "subscriber_gain": gain,
            "view_gain": col("total_views") - lag("total_views").over(channel_window),
            "growth_percent": when(
                prev_subscribers > 0, 100.0 * gain / prev_subscribers
            ),
        }
    )
