"""Channel analytics queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from viewtrail.analytics import channels, networks
from viewtrail.jobs import exports
from viewtrail.plans.common import AS_OF, read, create_scratch_warehouse
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS, MESSAGES, VIDEOS
from viewtrail.views import register_enriched_view


def channel_stats_enriched(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register and return the same-named SQL view of channel metrics, tier, age and dominant category."""
    return register_enriched_view(Warehouse(spark, data_dir), as_of)


def list_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the channel list for serving, with rounded metrics, size tier and age."""
    return channels.list_channels(*read(spark, data_dir, CHANNELS), as_of)


def engagement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three engagement ratios, unrounded."""
    metrics = channels.with_metrics(*read(spark, data_dir, CHANNELS))
    return metrics.select("channel_id", *channels.RATIO_COLUMNS)


def engagement_metrics_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's three engagement ratios, rounded for serving."""
    return list_channels(spark, data_dir).select("channel_id", *channels.RATIO_COLUMNS)


def size_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's size tier."""
    return list_channels(spark, data_dir).select(
        "channel_id", "subscriber_count", "size_tier"
    )


def channel_age_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each channel's age in whole days."""
    channels_df = list_channels(spark, data_dir, as_of)
    return channels_df.select("channel_id", "published_at", "channel_age_days")


def dominant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent video category for each channel that has one."""
    return channels.get_dominant_categories(*read(spark, data_dir, VIDEOS))


def channels_by_country(
    spark: SparkSession, data_dir: str, country: str = "US"
) -> DataFrame:
    """Return the channels in the given country."""
    return channels.channels_by_country(*read(spark, data_dir, CHANNELS), country)


def top_channels_by_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by subscriber count, with their engagement ratio."""
    return channels.top_by_subscribers(*read(spark, data_dir, CHANNELS))


def top_channels_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by lifetime views."""
    return channels.top_by_views(*read(spark, data_dir, CHANNELS))


def channel_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_age_hours: float = 24,
) -> DataFrame:
    """List all channels by last extraction time and flag stale ones."""
    max_age = timedelta(hours=max_age_hours)
    return channels.freshness(*read(spark, data_dir, CHANNELS), as_of, max_age)


def country_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate channel, subscriber and view counts by country and size tier, with subtotals."""
    return channels.country_tier_summary(*read(spark, data_dir, CHANNELS))


def approx_channel_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's views-per-video percentile within its size tier."""
    return channels.tier_percentiles(*read(spark, data_dir, CHANNELS))


def channel_upload_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each channel's upload frequency and regularity."""
    return channels.upload_cadence(*read(spark, data_dir, CHANNELS, VIDEOS), as_of)


def subscriber_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's daily subscriber and view growth from channel topic messages."""
    return channels.subscriber_growth(*read(spark, data_dir, MESSAGES))


def related_channel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of channels linked by shared rare tags."""
    return networks.find_channel_components(*read(spark, data_dir, CHANNELS, VIDEOS))


def batch_enrich_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analytics table of all channels with unrounded metrics and size tier."""
    return exports.enrich_channels(create_scratch_warehouse(spark, data_dir)).rows


def channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel explorer export, with abbreviated counts and tier badges."""
    return exports.export_channel_report(create_scratch_warehouse(spark, data_dir)).rows
