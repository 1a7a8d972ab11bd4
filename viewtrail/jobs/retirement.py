"""Retirement job: remove old videos from the poll queue once their views stop growing."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from viewtrail.functions.times import (
    to_utc,
    timestamp_literal,
    to_micros,
    micros_between,
)
from viewtrail.jobs.common import JobResult, create_input_run
from viewtrail.jobs.merging import write_changes
from viewtrail.operators.grouping import row_counts
from viewtrail.session import materialize
from viewtrail.sources.warehouse import Warehouse, empty
from viewtrail.tables import SNAPSHOTS, VIDEOS

JOB = "retire"


@dataclass(frozen=True)
class Dormancy:
    """Thresholds for classifying a video as dormant.

    A dormant video has a snapshot at age `least_age` or older, and its views grew by at most
    `growth_percent` over the last `period`.
    """

    least_age: timedelta = timedelta(days=30)
    period: timedelta = timedelta(days=7)
    growth_percent: float = 1

    def holds(self) -> Column:
        """Return whether view growth is within the threshold, exact for any counter value.

        The result is null if there is no snapshot within the period, or none before it.
        """
        threshold = (Fraction(str(self.growth_percent)) / 100).limit_denominator(10**9)
        views_before, views_now = (
            col(name).cast("decimal(20)") for name in ("views_before", "views_now")
        )
        return (
            views_now - views_before
        ) * threshold.denominator <= views_before * threshold.numerator


def compute_recent_growth(
    videos: DataFrame,
    snapshots: DataFrame,
    as_of: datetime,
    policy: Dormancy = Dormancy(),
) -> DataFrame:
    """Return `views_before` and `views_now` for videos with a snapshot at or past the minimum age.

    For the period ending at `as_of`, these are the maximum view counts up to its start and within
    it, respectively. Snapshots are pre-aggregated to one row per video before the shuffle.
    """
    is_recent = col("scraped_at") > timestamp_literal(to_utc(as_of) - policy.period)
    views = col("view_count")
    view_stats = (
        snapshots.filter(col("scraped_at") <= timestamp_literal(as_of))
        .groupBy("video_id")
        .agg(
            F.max("scraped_at").alias("last_seen_at"),
            F.max(when(~is_recent, views)).alias("views_before"),
            F.max(when(is_recent, views)).alias("views_now"),
        )
    )
    meets_min_age = micros_between("published_at", "last_seen_at") >= to_micros(
        policy.least_age
    )
    candidates = videos.join(view_stats, "video_id").filter(meets_min_age)
    return candidates.select("video_id", "views_before", "views_now")


def retire_dormant_videos(
    warehouse: Warehouse, as_of: datetime, policy: Dormancy = Dormancy()
) -> JobResult:
    """Mark dormant active videos as 'archived' and unschedule their polls to save API quota.

    Only those videos are upserted, and their snapshots are retained. Returns every candidate,
    retired or not, with its stored state. Reruns are idempotent and report on the whole run.
    """

    def read_retired_videos() -> DataFrame:
        return warehouse.run(JOB, as_of).written_so_far(VIDEOS) or empty(
            warehouse.spark, VIDEOS
        )

    queued = _filter_active(warehouse.read(VIDEOS)).unionByName(read_retired_videos())
    queued = queued.select("video_id", "published_at").distinct()
    candidates = materialize(
        compute_recent_growth(queued, warehouse.read(SNAPSHOTS), as_of, policy)
    )
    dormant = candidates.filter(policy.holds()).select("video_id")
    write_changes(
        create_input_run(warehouse, JOB, dormant, as_of), VIDEOS, dormant, _mark_retired
    )

    videos = warehouse.read(VIDEOS)
    result_df = candidates.join(videos, "video_id").select(
        "video_id", "channel_id", "views_before", "views_now", "status", "next_poll_at"
    )
    report = row_counts(
        {
            "videos_retired": read_retired_videos(),
            "videos_active": _filter_active(videos),
        }
    )
    return JobResult(result_df, report)


def _filter_active(videos: DataFrame) -> DataFrame:
    return videos.filter(col("status") == "active")


def _mark_retired(stored: DataFrame, dormant: DataFrame) -> DataFrame:
    """Archive only active videos, so any marked deleted by a concurrent poll stay deleted."""
    null_timestamp = lit(None).cast("timestamp")
    return _filter_active(stored).withColumns(
        {"status": lit("archived"), "next_poll_at": null_timestamp}
    )
