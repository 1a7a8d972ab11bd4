"""Ingestion: refresh the tracked channels, discover their uploads and queue those for polling."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode

from viewtrail.functions.payload import parse_instant
from viewtrail.functions.text import empty_if_null, playlist_id, strip
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult, admit, create_response_run
from viewtrail.jobs.merging import get_overwrites, write_changes
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.merge import merged_rows
from viewtrail.sources import responses as api
from viewtrail.sources.warehouse import Run, Warehouse, Write
from viewtrail.tables import CHANNELS, VIDEOS

FIRST_INTERVAL_HOURS = 1


def is_trackable() -> Column:
    """Check whether a channel has an uploads playlist, which is required to discover its videos."""
    return empty_if_null("uploads_playlist_id") != ""


def channel_lookups(responses: DataFrame) -> DataFrame:
    """Return the latest item for each channel in the ingestion responses."""
    fields = api.channel_fields()
    items = (
        api.explode_response_items(
            api.parse_successful_responses(
                responses, api.CHANNEL_ITEM, "ingest", "channels"
            )
        )
        .withColumns(fields | {"published_at": parse_instant(fields["published_at"])})
        .select(*fields, "landing")
        .filter(col("channel_id") != "")
    )
    return last_per_key(items, ["channel_id"], ["landing"]).drop("landing")


def parse_playlist_entries(responses: DataFrame, as_of: datetime) -> DataFrame:
    """Return the videos in the first 50 items of each playlist's latest response, newest first."""
    first_page = F.slice("items.snippet", 1, api.UPLOADS_PER_CHANNEL)
    successful = api.parse_successful_responses(
        responses, api.PLAYLIST_ITEM, "ingest", "playlistItems"
    )
    added_at = coalesce(
        parse_instant(col("entry.publishedAt")), timestamp_literal(as_of)
    )
    return (
        api.get_latest_results(successful, "playlist_id", first_page.alias("entries"))
        .select("playlist_id", posexplode("entries").alias("index", "entry"))
        .select(
            "playlist_id",
            (col("index") + 1).alias("position"),
            col("entry.resourceId.videoId").alias("video_id"),
            added_at.alias("playlist_added_at"),
        )
        .filter((col("playlist_id") != "") & (col("video_id") != ""))
    )


def discover_uploads(
    channels: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per video in the tracked channels' playlists.

    Videos are deduplicated by highest channel id, then last playlist position. A shared playlist
    can therefore be reduced to its highest channel id first, which prevents join fan-out.
    """
    owners = channels.groupBy(
        playlist_id("uploads_playlist_id").alias("playlist_id")
    ).agg(F.max("channel_id").alias("channel_id"))
    entries = (
        parse_playlist_entries(responses, as_of)
        .join(owners, "playlist_id")
        .drop("playlist_id")
    )
    uploads = last_per_key(entries, ["video_id"], ["channel_id", "position"])
    return uploads.select("video_id", "channel_id", "playlist_added_at")


def with_metadata(uploads: DataFrame, metadata: DataFrame) -> DataFrame:
    """Join metadata onto the uploads. A null `published_at` falls back to `playlist_added_at`."""
    return (
        uploads.join(metadata, "video_id", "left")
        .withColumn("channel_id", strip("channel_id"))
        .withColumn("published_at", coalesce("published_at", "playlist_added_at"))
        .drop("playlist_added_at")
    )


def enqueue(videos: DataFrame, uploads: DataFrame, as_of: datetime) -> DataFrame:
    """Build each upload's merged `videos` row: active and due immediately, even if once deleted."""
    queued = uploads.withColumns(
        {
            "status": lit("active"),
            "last_polled_at": timestamp_literal(as_of),
            "next_poll_at": timestamp_literal(as_of),
            "current_interval_hours": lit(FIRST_INTERVAL_HOURS).cast("decimal(5,2)"),
        }
    )
    return merged_rows(
        videos, queued, VIDEOS, as_of, insert_only=["current_interval_hours"]
    )


def create_ingestion_run(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> Run:
    return create_response_run(warehouse, "ingest", responses, "ingest", as_of)


def refresh_channels(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime, strict: bool = False
) -> JobResult:
    """Upsert the channel lookups into the channel table, including `published_at` and `country`."""
    report = _upsert_channel_lookups(
        create_ingestion_run(warehouse, responses, as_of), responses, as_of, strict
    )
    return JobResult(warehouse.read(CHANNELS), report)


def ingest_channels(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime, strict: bool = False
) -> JobResult:
    """Refresh the channels, then upsert their latest uploads with fresh metadata.

    Only the affected rows are written, merged on top of any concurrently committed poll. A
    concurrent delete or rotation of videos aborts the job, as their channels may no longer exist.
    Returns the full videos table.
    """
    run = create_ingestion_run(warehouse, responses, as_of)
    base_overwrites = get_overwrites(run, VIDEOS)
    channels = warehouse.read(CHANNELS)
    channel_report = _upsert_channel_lookups(run, responses, as_of, strict)
    uploads = with_metadata(
        discover_uploads(channels, responses, as_of),
        api.extract_video_metadata(responses, "ingest"),
    )
    upload_result = _upsert_uploads(run, base_overwrites, uploads, as_of, strict)
    return JobResult(upload_result.rows, channel_report | upload_result.report)


def queue_uploads(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime, strict: bool = False
) -> JobResult:
    """Queue the latest uploads without modifying channels or existing video metadata."""
    run = create_response_run(warehouse, "queue_uploads", responses, "ingest", as_of)
    base_overwrites = get_overwrites(run, VIDEOS)
    uploads = discover_uploads(run.read(CHANNELS), responses, as_of)
    return _upsert_uploads(
        run,
        base_overwrites,
        uploads.withColumnRenamed("playlist_added_at", "published_at"),
        as_of,
        strict,
    )


def _upsert_channel_lookups(
    run: Run, responses: DataFrame, as_of: datetime, strict: bool
) -> dict:
    base_overwrites = get_overwrites(run, CHANNELS)
    validation = admit(
        run,
        with_validation_errors(channel_lookups(responses), CHANNELS),
        CHANNELS,
        strict,
    )
    changes = validation.rows.withColumn("processed_at", timestamp_literal(as_of))
    write_changes(
        run,
        CHANNELS,
        changes,
        partial(merged_rows, table=CHANNELS, as_of=as_of),
        base_overwrites,
    )
    return {
        "channels_refreshed": validation.accepted,
        "channels_rejected": validation.rejected,
    }


def _upsert_uploads(
    run: Run,
    base_overwrites: set[Write],
    uploads: DataFrame,
    as_of: datetime,
    strict: bool,
) -> JobResult:
    validation = admit(run, with_validation_errors(uploads, VIDEOS), VIDEOS, strict)
    merge_retries = write_changes(
        run, VIDEOS, validation.rows, partial(enqueue, as_of=as_of), base_overwrites
    )
    report = {
        "videos_upserted": validation.accepted,
        "videos_rejected": validation.rejected,
        "merges_redone": merge_retries,
    }
    return JobResult(run.warehouse.read(VIDEOS), report)
