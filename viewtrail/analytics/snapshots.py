"""Snapshot history aggregations shared by the other analytics modules.

The history is by far the largest table and can be heavily skewed toward one video. Most functions
here pre-aggregate it before any shuffle, to a per-video row count bounded by the number of days or
to one row per timestamp. Age-based aggregations first need the publish time, which `join_videos`
adds with minimal shuffling of the snapshots. When a video has several snapshots with the same
`scraped_at`, the one with the highest id takes precedence.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_subtract,
    when,
    zeroifnull,
)

from viewtrail.functions.numbers import ceil_div, floor_div
from viewtrail.functions.times import DAY, micros_between, utc_date
from viewtrail.operators.joins import join_lookup
from viewtrail.tables import LANE, VIDEO_COUNTERS, fields

FORECAST_DAYS = 30

DAILY_SUMMARY_FIELDS = fields(
    video_id="string",
    scrape_date="date",
    snapshots="bigint",
    max_views="bigint",
    greatest_id="bigint",
    opening="struct<scraped_at timestamp, newness bigint, view_count bigint>",
    closing="struct<scraped_at timestamp, id bigint, "
    "view_count bigint, like_count bigint, comment_count bigint>",
)


def deduplicate_snapshots(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate snapshots on `video_id` and `scraped_at`, keeping the last inserted row.

    `keep` lists extra columns to retain, which must be functionally dependent on that key.
    """
    counters = (max_by(name, "id").alias(name) for name in VIDEO_COUNTERS)
    grouped = snapshots.groupBy("video_id", "scraped_at", *keep)
    return grouped.agg(F.max("id").alias("id"), *counters)


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return each video's latest snapshot, with its snapshot count in `snapshots`."""
    latest = F.max(struct("scraped_at", "id", *VIDEO_COUNTERS))
    return (
        snapshots.groupBy("video_id")
        .agg(count("*").alias("snapshots"), latest.alias("latest"))
        .select("video_id", "snapshots", "latest.*")
        .drop("id")
    )


def videos_with_snapshot_counts(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a `snapshots` column with each video's snapshot count, including duplicates."""
    counts = snapshots.groupBy("video_id").agg(count("*").alias("snapshots"))
    return videos.join(counts, "video_id", "left").fillna(0, "snapshots")


def daily_summary(
    snapshots: DataFrame, counters: Sequence[str] = VIDEO_COUNTERS
) -> DataFrame:
    """Aggregate by video and UTC date, with the day's `opening` views and `closing` `counters`."""
    inverted_id = bitwise_not("id").alias("newness")
    return snapshots.groupBy(
        "video_id", utc_date("scraped_at").alias("scrape_date")
    ).agg(
        count("*").alias("snapshots"),
        F.max("view_count").alias("max_views"),
        F.max("id").alias("greatest_id"),
        F.min(struct("scraped_at", inverted_id, "view_count")).alias("opening"),
        F.max(struct("scraped_at", "id", *counters)).alias("closing"),
    )


def merge_daily_summaries(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge each row of `updates` with its match in `existing`, a summary of disjoint snapshots."""
    join_keys = ["video_id", "scrape_date"]
    existing_rows = existing.select(
        *join_keys, struct(*existing.drop(*join_keys).columns).alias("old")
    )
    old = col("old")
    return (
        updates.join(existing_rows, join_keys, "left")
        .withColumns(
            {
                "snapshots": col("snapshots") + zeroifnull(old["snapshots"]),
                "max_views": greatest("max_views", old["max_views"]),
                "greatest_id": greatest("greatest_id", old["greatest_id"]),
                "opening": least("opening", old["opening"]),
                "closing": greatest("closing", old["closing"]),
            }
        )
        .drop("old")
    )


def join_videos(
    snapshots: DataFrame, videos: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Inner join snapshots to `videos`, adding `published_at` and the `keep` columns.

    Any snapshot could be the last one for a given day since publication, so none can be filtered
    out before the join. The bucketed history is joined bucket by bucket and is never shuffled.
    For unbucketed files, as many videos as fit are broadcast, most frequent join keys first.
    """
    videos = videos.select(*dict.fromkeys(["video_id", "published_at", *keep]))
    if LANE not in snapshots.columns:
        return join_lookup(snapshots, videos, "video_id")
    salted_videos = (
        snapshots.select("video_id", LANE).distinct().join(videos, "video_id")
    )
    return snapshots.join(salted_videos, ["video_id", LANE]).drop(LANE)


def cumulative_views_by_day(
    videos: DataFrame, snapshots: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each video's cumulative `views` at the end of each `day` (1-30) after publication.

    Each day uses the latest snapshot at or before its end, and is included only if that end falls
    between the video's first and last snapshot. `keep` lists columns of `videos` to retain.
    """
    age = micros_between("published_at", "scraped_at")
    first_day = least(greatest(ceil_div(age, DAY), lit(1)), lit(FORECAST_DAYS + 1))
    closing_snapshots = (
        join_videos(snapshots, videos, keep)
        .groupBy("video_id", *keep, first_day.cast("int").alias("first_day"))
        .agg(F.max(struct(age.alias("age"), "id", "view_count")).alias("closing"))
    )
    next_first_day = lead("first_day").over(
        Window.partitionBy("video_id").orderBy("first_day")
    )
    fill_end_day = coalesce(next_first_day - 1, floor_div(col("closing.age"), DAY))
    return (
        closing_snapshots.withColumn(
            "last_day", least(fill_end_day, lit(FORECAST_DAYS)).cast("int")
        )
        .filter(col("first_day") <= col("last_day"))
        .select(
            "video_id",
            *keep,
            explode(sequence("first_day", "last_day")).alias("day"),
            col("closing.view_count").alias("views"),
        )
    )


def with_day_gains(daily_views: DataFrame) -> DataFrame:
    """Add the day-over-day `gain` to `cumulative_views_by_day`; null on a video's first day."""
    window = Window.partitionBy("video_id").orderBy("day")
    return daily_views.withColumn(
        "gain", try_subtract("views", lag("views").over(window))
    )


def views_on_day(day: int) -> Column:
    """Aggregate a video's snapshots to `views_<day>d`: its `cumulative_views_by_day` value or null."""
    age = micros_between("published_at", "scraped_at")
    closing_snapshot = F.max(
        when(age <= day * DAY, struct("scraped_at", "id", "view_count"))
    )
    return when(F.max(age) >= day * DAY, closing_snapshot["view_count"]).alias(
        f"views_{day}d"
    )


def with_first_week_views(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `views_7d`, dropping videos whose day-7 views are unknown."""
    first_week_views = (
        join_videos(snapshots, videos).groupBy("video_id").agg(views_on_day(7))
    )
    return videos.join(first_week_views.filter(col("views_7d").isNotNull()), "video_id")
