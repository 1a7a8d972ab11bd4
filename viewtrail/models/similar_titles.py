"""Estimate a planned upload's performance from tracked videos with similar titles."""

from fractions import Fraction

from pyspark.sql import DataFrame

from viewtrail.analytics.snapshots import with_first_week_views
from viewtrail.functions.text import words
from viewtrail.operators.similarity import find_top_matches
from viewtrail.session import materialize

MATCHES_PER_UPLOAD = 5
MIN_SIMILARITY = Fraction(2, 5)


def find_similar_past_videos(
    planned_uploads: DataFrame, videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the top five title matches for each planned upload, with their first-week views."""
    titled_videos = videos.filter("title IS NOT NULL")
    past_videos = materialize(
        with_first_week_views(titled_videos, snapshots).select(
            "video_id", words("title").alias("words"), "views_7d"
        )
    )
    matches = find_top_matches(
        planned_uploads.select("request_id", words("title")).toDF("id", "words"),
        past_videos.selectExpr("video_id AS id", "words"),
        MATCHES_PER_UPLOAD,
        MIN_SIMILARITY,
    )
    return (
        matches.withColumnsRenamed({"probe": "request_id", "candidate": "video_id"})
        .join(past_videos, "video_id")
        .select("request_id", "video_id", "position", "similarity", "views_7d")
    )
