"""View growth and velocity metrics for videos and channels."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    least,
    lit,
    struct,
    unix_date,
    unix_micros,
    when,
)

from viewtrail.analytics.snapshots import (
    daily_summary,
    join_videos,
    get_latest_snapshots,
    deduplicate_snapshots,
)
from viewtrail.functions.numbers import ceil_div, trunc_div, ratio
from viewtrail.functions.text import empty_if_null
from viewtrail.functions.times import (
    HOUR,
    hours_between,
    timestamp_literal,
    micros_between,
)
from viewtrail.operators.grouping import top_n_per_group
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.operators.ordered import SharedSlices, with_position, with_previous_row
from viewtrail.session import materialize
from viewtrail.tables import VIDEO_COUNTERS

SPIKE_MIN_GAIN = 100
SPIKE_FACTOR = 3
SPIKE_LOOKBACK = 4


def get_latest_video_stats(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each video's latest counters and like and comment rates (null if no snapshots)."""
    views = col("view_count")
    rates = {
        f"{name}_rate": when(views.isNotNull(), ratio(col(f"{name}_count"), views))
        for name in ("like", "comment")
    }
    return (
        videos.select("video_id", "channel_id", "status")
        .join(get_latest_snapshots(snapshots), "video_id", "left")
        .fillna(0, "snapshots")
        .withColumns(rates)
    )


def with_previous_snapshot(
    snapshots: DataFrame,
    columns: Sequence[str] = (),
    slices: SharedSlices | None = None,
) -> DataFrame:
    """Add a `previous` struct holding the preceding snapshot's timestamp and `columns`.

    Duplicates and each video's first snapshot are dropped. If `slices` (by video and time) is
    given, the result preserves that partitioning and has only timestamps, not counters.
    """
    lagged = with_previous_row(
        _snapshot_timestamps(slices) if slices else deduplicate_snapshots(snapshots),
        ["video_id"],
        ["scraped_at"],
        ["scraped_at", *columns],
        sample_from=snapshots,
        slices=slices,
    )
    is_duplicate = col("previous.scraped_at").eqNullSafe(col("scraped_at"))
    return lagged.filter(col("previous").isNotNull() & ~is_duplicate)


def _snapshot_timestamps(slices: SharedSlices) -> DataFrame:
    """Select snapshot timestamps, deduplicating only the skewed videos.

    The window sort makes duplicates adjacent, so most can be dropped afterwards. Skewed videos are
    deduplicated first because slice boundaries cannot split rows with the same timestamp.
    """
    columns = ["video_id", "scraped_at", "_slice"]
    skewed = deduplicate_snapshots(slices.rows.filter(slices.is_large), keep=["_slice"])
    return (
        slices.rows.filter(~slices.is_large)
        .select(*columns)
        .union(skewed.select(*columns))
    )


def snapshot_velocity(snapshots: DataFrame) -> DataFrame:
    """Compute gains and views per hour between consecutive snapshots; flag counter decreases."""
    gains = {
        name.replace("_count", "_gain"): col(name) - col(f"previous.{name}")
        for name in VIDEO_COUNTERS
    }
    hours = hours_between("previous.scraped_at", "scraped_at")
    return with_previous_snapshot(snapshots, VIDEO_COUNTERS).select(
        "video_id",
        "scraped_at",
        col("previous.scraped_at").alias("previous_at"),
        *(gain.alias(name) for name, gain in gains.items()),
        (gains["view_gain"] / hours).alias("views_per_hour"),
        (least(*gains.values()) < 0).alias("counter_fell"),
    )


def early_velocity(
    videos: DataFrame, snapshots: DataFrame, hours: Sequence[int] = (1, 2, 24)
) -> DataFrame:
    """Linearly interpolate each video's view count at the given hours after publication."""
    age = micros_between("published_at", "scraped_at")
    before_key = struct(age.alias("age"), "id", "view_count")
    after_key = struct(age.alias("age"), bitwise_not("id"), "view_count")

    def interpolate_views(target_age: int) -> Column:
        before = F.max(when(age <= target_age, before_key))
        after = F.min(when(age > target_age, after_key))
        start_views = before["view_count"].cast("double")
        fraction = (target_age - before["age"]) / (after["age"] - before["age"])
        interpolated = start_views + (after["view_count"] - start_views) * fraction
        return when(before["age"] == target_age, start_views).otherwise(interpolated)

    return (
        join_videos(snapshots, videos, ["channel_id"])
        .groupBy("video_id", "channel_id")
        .agg(
            *(interpolate_views(hour * HOUR).alias(f"views_{hour}h") for hour in hours)
        )
    )


def trending_videos(
    videos: DataFrame, snapshots: DataFrame, as_of: datetime, limit: int = 10
) -> DataFrame:
    """Return each category's top active videos by views gained in the 24 hours up to `as_of`.

    The baseline is the last snapshot at or before the start of that period. Without one, newly
    published videos start from 0 and others are excluded. The baseline is nearly always within
    the last two days, so older rows are aggregated only for the remaining videos.
    """
    end, start, lookback_start = (
        timestamp_literal(as_of - timedelta(days=days)) for days in range(3)
    )
    scraped_at = col("scraped_at")
    snapshot = struct("scraped_at", "id", "view_count")
    active = videos.filter(col("status") == "active")
    recent = materialize(
        snapshots.filter((scraped_at > lookback_start) & (scraped_at <= end))
        .groupBy("video_id")
        .agg(
            F.max(snapshot).alias("now"),
            F.max(when(scraped_at <= start, snapshot)).alias("before"),
        )
        .filter(col("now.scraped_at") > start)
        .join(
            active.select("video_id", "channel_id", "category_id", "published_at"),
            "video_id",
        )
    )
    fallback_baselines = (
        snapshots.filter(scraped_at <= lookback_start)
        .join(
            get_distinct_keys(recent.filter("before IS NULL"), "video_id"),
            "video_id",
            "left_semi",
        )
        .groupBy("video_id")
        .agg(F.max(snapshot).alias("older"))
    )
    is_new = col("published_at") > start
    baseline = coalesce("before.view_count", "older.view_count", when(is_new, 0))
    gains = recent.join(fallback_baselines, "video_id", "left").select(
        empty_if_null("category_id").alias("category_id"),
        "video_id",
        "channel_id",
        col("now.view_count").alias("views"),
        (col("now.view_count") - baseline).alias("view_gain"),
    )
    return top_gainers(gains, "category_id", limit)


def top_gainers(gains: DataFrame, group_key: str, limit: int = 10) -> DataFrame:
    """Return the videos with the highest positive `view_gain` in each group."""
    positive_gains = gains.filter(col("view_gain") > 0)
    ranked = top_n_per_group(
        positive_gains, [group_key], [desc("view_gain"), "video_id"], limit
    )
    return ranked.select(group_key, "position", *gains.drop(group_key).columns)


def channel_daily_views(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each channel's view gain per UTC date and its rolling seven-day total.

    A day's gains sum to the difference between consecutive end-of-day counts, so only the daily
    summary is needed.
    """
    video_window = Window.partitionBy("video_id").orderBy("scrape_date")
    closing_views = col("closing.view_count")
    gain = closing_views - coalesce(
        lag(closing_views).over(video_window), "opening.view_count"
    )
    window_7d = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("scrape_date"))
        .rangeBetween(-6, 0)
    )
    return (
        daily_summary(snapshots, ["view_count"])
        .select("video_id", "scrape_date", gain.alias("view_gain"))
        .join(videos, "video_id")
        .groupBy("channel_id", "scrape_date")
        .agg(count("*").alias("videos"), F.sum("view_gain").alias("view_gain"))
        .withColumn("view_gain_7d", F.sum("view_gain").over(window_7d))
    )


def view_spikes(snapshots: DataFrame) -> DataFrame:
    """Find days when a video gained views much faster than on its preceding polled days.

    Rates use the running maximum view count, so recovery from an erroneous drop is not a spike.
    """
    video_window = Window.partitionBy("video_id").orderBy("scrape_date")
    daily_views = daily_summary(snapshots, ["view_count"]).select(
        "video_id",
        "scrape_date",
        "closing.scraped_at",
        unix_micros("closing.scraped_at").alias("moment"),
        F.max("closing.view_count").over(video_window).alias("level"),
    )

    def current_delta(name: str) -> Column:
        return col(name) - lag(name).over(video_window)

    def prior_delta(name: str) -> Column:
        return lag(name).over(video_window) - lag(name, SPIKE_LOOKBACK).over(
            video_window
        )

    def multiply_as_decimal(gain_col: str, span_col: str) -> Column:
        return col(gain_col).cast("decimal(19,0)") * col(span_col)

    deltas = daily_views.withColumns(
        {
            "view_gain": current_delta("level"),
            "span": current_delta("moment"),
            "prior_gain": prior_delta("level"),
            "prior_span": prior_delta("moment"),
        }
    )
    is_rate_spike = multiply_as_decimal(
        "view_gain", "prior_span"
    ) > SPIKE_FACTOR * multiply_as_decimal("prior_gain", "span")
    return deltas.filter((col("view_gain") >= SPIKE_MIN_GAIN) & is_rate_spike).select(
        "video_id",
        "scraped_at",
        "view_gain",
        (col("view_gain") / (col("span") / HOUR)).alias("views_per_hour"),
        (col("prior_gain") / (col("prior_span") / HOUR)).alias("prior_per_hour"),
    )


def downsample_snapshots(snapshots: DataFrame, max_points: int = 60) -> DataFrame:
    """Keep at most `max_points` evenly spaced snapshots per video, including the first and last."""
    if max_points < 2:
        raise ValueError("a chart needs at least its first and last point")
    numbered = with_position(
        deduplicate_snapshots(snapshots),
        ["video_id"],
        ["scraped_at"],
        size="readings",
        sample_from=snapshots,
    )
    index = col("position") - 1
    last_index = greatest(col("readings") - 1, lit(1))
    last_point = least(last_index, lit(max_points - 1))
    # Point p maps to snapshot p * last_index // last_point; only this p can map to `index`.
    point = ceil_div(index * last_point, last_index)
    return numbered.filter(trunc_div(point * last_index, last_point) == index).select(
        "video_id", (point + 1).cast("int").alias("point"), "scraped_at", "view_count"
    )
