"""Trend capture: snapshot watched channels' latest videos into a wide table every few hours."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, get, lit

from viewtrail.functions.payload import parse_instant
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult, admit, append_idempotent
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.joins import join_aggregate
from viewtrail.sources import responses as api
from viewtrail.sources.warehouse import Warehouse
from viewtrail.sources.watch_lists import explode_watch_lists
from viewtrail.tables import TRENDS, WATCH_LISTS

DEFAULT_PROJECT_CATEGORY = "Data Science & AI"

# In order of preference. The first quality present is used, even if it has no URL.
THUMBNAIL_QUALITIES = ("maxres", "high", "default")

# Maps each trend column to its API item field path and default value.
ITEM_FIELDS = {
    "channel_title": ("snippet.channelTitle", ""),
    "title": ("snippet.title", ""),
    "description": ("snippet.description", ""),
    "tags": ("snippet.tags", []),
    "category_id": ("snippet.categoryId", None),
    "live_broadcast_content": ("snippet.liveBroadcastContent", "none"),
    "duration": ("contentDetails.duration", ""),
    "dimension": ("contentDetails.dimension", ""),
    "definition": ("contentDetails.definition", ""),
    "caption": ("contentDetails.caption", ""),
    "licensed_content": ("contentDetails.licensedContent", False),
    "projection": ("contentDetails.projection", ""),
    "topic_categories": ("topicDetails.topicCategories", []),
    "upload_status": ("status.uploadStatus", ""),
    "privacy_status": ("status.privacyStatus", ""),
    "embeddable": ("status.embeddable", True),
    "public_stats_viewable": ("status.publicStatsViewable", True),
}


def get_watched_videos(watch_lists: DataFrame, responses: DataFrame) -> DataFrame:
    """Join each watch-list entry to the first 50 videos of its uploads playlist."""
    uploads = get("items", 0).contentDetails.relatedPlaylists.uploads
    playlists = api.get_latest_results(
        api.parse_successful_responses(
            responses, api.CHANNEL_ITEM, "trends", "channels"
        ),
        "channel_id",
        uploads.alias("playlist_id"),
    )
    video_ids = col("items.contentDetails.videoId")
    pages = api.get_latest_results(
        api.parse_successful_responses(
            responses, api.PLAYLIST_ITEM, "trends", "playlistItems"
        ),
        "playlist_id",
        F.slice(video_ids, 1, api.UPLOADS_PER_CHANNEL).alias("video_ids"),
    )
    return (
        explode_watch_lists(watch_lists)
        .join(join_aggregate(playlists, pages, "playlist_id"), "channel_id")
        .select(
            "list_id",
            "channel_id",
            "playlist_id",
            explode("video_ids").alias("video_id"),
        )
        .filter(col("video_id") != "")
    )


def extract_video_details(responses: DataFrame) -> DataFrame:
    """Extract the trend columns from the latest API item for each video."""
    thumbnail = coalesce(*(f"item.snippet.thumbnails.{q}" for q in THUMBNAIL_QUALITIES))
    columns = {
        "video_id": col("item.id"),
        "published_at": parse_instant(col("item.snippet.publishedAt")),
        "thumbnail_url": coalesce(thumbnail["url"], lit("")),
        **api.video_counters(),
    }
    for name, (path, default) in ITEM_FIELDS.items():
        columns[name] = coalesce(f"item.{path}", lit(default))
    items = (
        api.explode_response_items(
            api.parse_successful_responses(
                responses, api.VIDEO_ITEM, "trends", "videos"
            )
        )
        .withColumns(columns)
        .select(*columns, "landing")
        .filter(col("video_id").isNotNull())
    )
    return last_per_key(items, ["video_id"], ["landing"]).drop("landing")


def capture_video_trends(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    project_category: str = DEFAULT_PROJECT_CATEGORY,
    strict: bool = False,
) -> JobResult:
    """Append one row per watched video, captured at `as_of`, creating the table if missing."""
    attempt = warehouse.attempt("trends", as_of)
    watched = get_watched_videos(attempt.read(WATCH_LISTS), responses).select(
        "video_id"
    )
    captures = join_aggregate(
        watched, extract_video_details(responses), "video_id"
    ).withColumns(
        {
            "project_category": lit(project_category),
            "captured_at": timestamp_literal(as_of),
        }
    )
    validated = admit(attempt, with_validation_errors(captures, TRENDS), TRENDS, strict)
    report = {
        "inserted": validated.accepted,
        "rejected": validated.rejected,
        "captured_at": as_of,
    }
    return JobResult(
        append_idempotent(attempt, TRENDS, validated.rows, "video_id"), report
    )
