"""Trial runs of the streaming jobs. Each processes all available input and returns its output."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtrail.jobs import feed
from viewtrail.plans.common import AS_OF, blank, read, create_scratch_warehouse
from viewtrail.sources.warehouse import Warehouse
from viewtrail.streaming import (
    channel_filters,
    channel_metrics,
    channel_upserts,
    mirror,
    responses,
    snapshots,
)
from viewtrail.tables import (
    CHANNEL_RECORD_COLUMNS,
    CHANNELS,
    MESSAGES,
    RESPONSES,
    SNAPSHOTS,
    WATCH_LISTS,
    Table,
)


def read_channel_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the topic into an empty warehouse and return it with hex-encoded keys and values."""
    target = blank(spark)
    mirror.start_mirror(
        _read_input_stream(spark, data_dir, MESSAGES), target, interval=None
    ).awaitTermination()
    hex_columns = {name: F.hex(name) for name in ("message_key", "message_value")}
    return target.read(MESSAGES, missing_ok=True).withColumns(hex_columns)


def stream_channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's first message with its engagement metrics and size tier."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_metrics.start_channel_metrics
    )
    return warehouse.read(channel_metrics.CHANNEL_METRICS, missing_ok=True)


def run_channel_feed(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract the watched channels into an empty topic, stream it and return their metrics."""
    inputs = read(spark, data_dir, WATCH_LISTS, RESPONSES)
    return feed.run_channel_feed(blank(spark), *inputs, as_of).rows.drop(
        "kafka_timestamp"
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's volume, invalid message count and latency per sliding one-hour window."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_metrics.start_feed_health
    )
    return warehouse.read(channel_metrics.FEED_HEALTH, missing_ok=True)


def stream_drop_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid messages, flagging those that arrived at least ten minutes late."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_filters.start_drop_late
    )
    columns = ["message_id", "channel_id", "processed_at"]
    on_time = warehouse.read(channel_filters.ON_TIME_MESSAGES, missing_ok=True)
    late = warehouse.read(channel_filters.LATE_MESSAGES, missing_ok=True)
    return on_time.selectExpr(*columns, "false AS is_late").union(
        late.selectExpr(*columns, "true AS is_late")
    )


def stream_dedup_within_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages by channel within a ten-minute window."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_filters.start_deduplicate
    )
    return warehouse.read(
        channel_filters.DEDUPLICATED_MESSAGES, missing_ok=True
    ).select(
        "message_id",
        "channel_id",
        "processed_at",
        "total_views",
        "subscriber_count",
        "video_count",
    )


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each change in a channel's size tier."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_filters.start_tier_changes
    )
    return warehouse.read(channel_filters.TIER_CHANGES, missing_ok=True)


def stream_upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's records and return the channel table."""
    warehouse = _run_streaming_job(
        spark, data_dir, MESSAGES, channel_upserts.start_channel_upserts
    )
    return warehouse.read(CHANNELS).select(*CHANNEL_RECORD_COLUMNS)


def stream_poll_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one snapshot per video and poll run, with the video's channel and age."""
    warehouse = _run_streaming_job(
        spark, data_dir, RESPONSES, responses.start_poll_snapshots
    )
    return warehouse.read(responses.POLL_SNAPSHOTS, missing_ok=True).drop("landing")


def stream_request_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed request with its successful retry, if any."""
    warehouse = _run_streaming_job(
        spark, data_dir, RESPONSES, responses.start_request_recovery
    )
    return warehouse.read(responses.REQUEST_RECOVERY, missing_ok=True)


def stream_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten videos by views gained for each day."""
    warehouse = _run_streaming_job(spark, data_dir, SNAPSHOTS, snapshots.start_trending)
    return warehouse.read(snapshots.DAILY_TRENDING, missing_ok=True)


def stream_view_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each video first reached 1K, 10K, 100K and 1M views."""
    warehouse = _run_streaming_job(
        spark, data_dir, SNAPSHOTS, snapshots.start_milestones
    )
    return warehouse.read(snapshots.VIEW_MILESTONES, missing_ok=True)


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each video's polls, splitting on gaps longer than one day."""
    warehouse = _run_streaming_job(spark, data_dir, SNAPSHOTS, snapshots.start_sessions)
    return warehouse.read(snapshots.TRACKING_SESSIONS, missing_ok=True)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    source: Table,
    start: Callable[..., StreamingQuery],
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    start(
        _read_input_stream(spark, data_dir, source), warehouse, interval=None
    ).awaitTermination()
    return warehouse


def _read_input_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    source = Warehouse(spark, data_dir)
    if not source.writes(table):
        raise FileNotFoundError(f"no table {table.name} in {data_dir}")
    return source.read_stream(table)
