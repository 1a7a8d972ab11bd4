"""Intermediate job results, for tracing a row from raw input to its target table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from viewtrail.functions.text import playlist_id, strip
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs import backfill, extraction, ingestion, polling, trend_capture
from viewtrail.operators import merge
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.ordered import with_position
from viewtrail.plans.common import AS_OF, read
from viewtrail.sources import messages, seed_csv
from viewtrail.sources.responses import extract_video_metadata
from viewtrail.sources.watch_lists import explode_watch_lists
from viewtrail.tables import (
    CHANNEL_RECORD_COLUMNS,
    CHANNELS,
    CSV_LINES,
    MESSAGES,
    RESPONSES,
    VIDEO_COUNTERS,
    VIDEOS,
    WATCH_LISTS,
)


def parse_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the channel topic into typed columns. Malformed messages yield null fields."""
    decoded = messages.decode(*read(spark, data_dir, MESSAGES))
    return decoded.selectExpr(
        "message_id", "arrived_at AS kafka_timestamp", *CHANNEL_RECORD_COLUMNS
    )


def last_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid message for each channel."""
    records = messages.parse_valid_records(*read(spark, data_dir, MESSAGES))
    return last_per_key(records, ["channel_id"], messages.ARRIVAL_ORDER)


def encode_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored channel as a message key and JSON value, to seed a new topic."""
    encoded = messages.encode(*read(spark, data_dir, CHANNELS))
    return encoded.select(
        col("message_key").cast("string"), col("message_value").cast("string")
    )


def apply_defaults(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Apply column defaults to the valid CSV records, as a bulk insert would."""
    seeds = seed_csv.cast_raw_seeds(
        seed_csv.parse_records_by_position(*read(spark, data_dir, CSV_LINES))
    )
    return merge.apply_defaults(seeds.filter("problem IS NULL"), CHANNELS, as_of)


def explode_channel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all watch lists into one row per entry."""
    return explode_watch_lists(*read(spark, data_dir, WATCH_LISTS))


def flatten_channel_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the extracted channel records with their source request and position."""
    records = extraction.build_channel_records(
        *read(spark, data_dir, WATCH_LISTS, RESPONSES), as_of
    )
    return records.select(
        "landing.request_id", "landing.position", *CHANNEL_RECORD_COLUMNS
    )


def active_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that ingestion looks up, numbered in id order."""
    (channels,) = read(spark, data_dir, CHANNELS)
    active = channels.filter(ingestion.is_trackable()).select(
        "channel_id", "uploads_playlist_id"
    )
    return with_position(active, [], ["channel_id"])


def clean_seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each active channel's id and playlist id, removing padding and any URL parts."""
    (channels,) = read(spark, data_dir, CHANNELS)
    return channels.filter(ingestion.is_trackable()).select(
        strip("channel_id").alias("channel_id"),
        playlist_id("uploads_playlist_id").alias("playlist_id"),
    )


def flatten_channel_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion lookup for each channel, before validation."""
    return ingestion.channel_lookups(*read(spark, data_dir, RESPONSES))


def latest_uploads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the videos among the 50 latest entries of each playlist."""
    return ingestion.parse_playlist_entries(*read(spark, data_dir, RESPONSES), as_of)


def flatten_uploads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each discovered upload with its assigned channel."""
    return ingestion.discover_uploads(
        *read(spark, data_dir, CHANNELS, RESPONSES), as_of
    )


def flatten_video_metadata(
    spark: SparkSession, data_dir: str, job: str = "ingest"
) -> DataFrame:
    """Extract the metadata from a job's latest lookup of each video."""
    return extract_video_metadata(*read(spark, data_dir, RESPONSES), job)


def enrich_uploads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join the discovered uploads to their metadata, before validation."""
    uploads = flatten_uploads(spark, data_dir, as_of)
    return ingestion.with_metadata(uploads, flatten_video_metadata(spark, data_dir))


def due_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the active videos that are due for a poll, most overdue first."""
    return _build_poll_queue(
        *read(spark, data_dir, VIDEOS), as_of, polling.STANDARD_POLICY
    )


def due_videos_any_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the videos of any status that are due for a poll, most overdue first."""
    return _build_poll_queue(
        *read(spark, data_dir, VIDEOS), as_of, polling.TWO_TIER_POLICY
    )


def poll_cadence(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each video's next poll time, assuming a poll at `as_of`."""
    return _schedule_next_polls(
        *read(spark, data_dir, VIDEOS), as_of, polling.STANDARD_POLICY
    )


def poll_cadence_two_tier(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each video's next poll time under the two-tier policy, assuming a poll at `as_of`."""
    return _schedule_next_polls(
        *read(spark, data_dir, VIDEOS), as_of, polling.TWO_TIER_POLICY
    )


def flatten_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters for each video and poll run, including negative values."""
    poll_results = polling.poll_answers(*read(spark, data_dir, RESPONSES))
    return poll_results.filter("outcome != 'deleted'").select(
        "video_id", "run_at", *VIDEO_COUNTERS
    )


def detect_missing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that a poll run requested in successful calls but that none of them returned."""
    poll_results = polling.poll_answers(*read(spark, data_dir, RESPONSES))
    return poll_results.filter("outcome = 'deleted'").select("video_id", "run_at")


def attach_publish_time(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join one run's counters to each due video's publish time, which determines its next poll."""
    due = polling.due_videos(*read(spark, data_dir, VIDEOS), as_of)
    counters = flatten_video_stats(spark, data_dir).filter(
        col("run_at") == timestamp_literal(as_of)
    )
    return counters.join(due.select("video_id", "published_at"), "video_id")


def mark_deleted(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the new state of the videos that one poll run would mark as deleted."""
    outcomes = polling.get_poll_outcomes(
        *read(spark, data_dir, VIDEOS, RESPONSES), as_of
    )
    return outcomes.filter("outcome = 'deleted'").select(
        "video_id", *polling.POLL_STATE
    )


def videos_missing_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that need a metadata backfill, numbered in id order."""
    untitled = backfill.untitled_videos(*read(spark, data_dir, VIDEOS))
    return with_position(untitled.select("video_id"), [], ["video_id"])


def backfill_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a backfill would update, reject or fail each untitled video (read-only)."""
    videos, responses = read(spark, data_dir, VIDEOS, RESPONSES)
    outcomes = backfill.get_lookup_outcomes(backfill.untitled_videos(videos), responses)
    return outcomes.select("video_id", "outcome")


def resolve_channel_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each watch-list entry to the videos that a trend capture records."""
    return trend_capture.get_watched_videos(
        *read(spark, data_dir, WATCH_LISTS, RESPONSES)
    )


def flatten_video_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trend columns from each video's latest lookup, before validation."""
    return trend_capture.extract_video_details(*read(spark, data_dir, RESPONSES))


def _build_poll_queue(
    videos: DataFrame, as_of: datetime, policy: polling.PollPolicy
) -> DataFrame:
    due = polling.due_videos(videos, as_of, policy)
    queue = due.select("video_id", "published_at", "next_poll_at")
    return with_position(queue, [], ["next_poll_at", "video_id"])


def _schedule_next_polls(
    videos: DataFrame, as_of: datetime, policy: polling.PollPolicy
) -> DataFrame:
    state = policy.next_state(
        struct(*polling.POLL_STATE), lit("polled"), timestamp_literal(as_of)
    )
    return videos.withColumn("state", state).select(
        "video_id", "published_at", "state.next_poll_at", "state.current_interval_hours"
    )
