"""Streaming jobs over appended snapshots, processed by event time with no limit on lateness."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit
from pyspark.sql.streaming import StreamingQuery

from viewtrail.analytics.growth import top_gainers
from viewtrail.analytics.snapshots import daily_summary
from viewtrail.functions.cadence import RUNS_PER_DAY
from viewtrail.functions.times import hours_between, to_micros, micros_between
from viewtrail.jobs.maintenance import add_to_daily_summary, daily_summary_table
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.sources.warehouse import Run, Warehouse, collect_partition_dates
from viewtrail.streaming import runner
from viewtrail.tables import VIDEOS, Table, fields

MILESTONES = [1_000, 10_000, 100_000, 1_000_000]

# Must be at least one day, since the input to `merge_tracking_sessions` is aggregated by UTC date.
SESSION_GAP = timedelta(hours=24)

TRENDING_DAYS = daily_summary_table("daily_trending_summary")

DAILY_TRENDING = Table(
    "daily_trending",
    key=("scrape_date", "position"),
    fields=fields(
        scrape_date="date",
        position="int",
        video_id="string",
        views="bigint",
        view_gain="bigint",
    ),
)

VIEW_MILESTONES = Table(
    "view_milestones",
    key=("video_id", "milestone"),
    fields=fields(
        video_id="string",
        milestone="bigint",
        reached_at="timestamp",
        hours_to_reach="double",
    ),
    max_pending_upserts=RUNS_PER_DAY,
)

# Keyed by `video_id` only, because a late-arriving row can merge two of a video's sessions.
TRACKING_SESSIONS = Table(
    "tracking_sessions",
    key=("video_id",),
    fields=fields(
        video_id="string",
        first_at="timestamp",
        last_at="timestamp",
        snapshots="bigint",
        max_views="bigint",
    ),
    sorted_by=("video_id",),
)


def start_trending(
    snapshots: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the top ten videos by view gain for each UTC date in `daily_trending`.

    A correction can reduce a gain, so every date in a batch is re-ranked from a daily summary.
    """

    def write_batch(run: Run, daily_df: DataFrame) -> None:
        dates = collect_partition_dates(daily_df, TRENDING_DAYS)
        add_to_daily_summary(run, TRENDING_DAYS, daily_df, dates)
        gains_df = warehouse.read(TRENDING_DAYS, dates=dates).selectExpr(
            "scrape_date",
            "video_id",
            "closing.view_count AS views",
            "closing.view_count - opening.view_count AS view_gain",
        )
        is_affected = col("scrape_date").isin(dates)
        unaffected_df = run.read(DAILY_TRENDING, missing_ok=True).filter(~is_affected)
        run.replace(
            DAILY_TRENDING,
            top_gainers(gains_df, "scrape_date").unionByName(unaffected_df),
        )

    return runner.start(
        "trending", snapshots, warehouse, write_batch, interval, summarize=daily_summary
    )


def start_milestones(
    snapshots: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Record when each video in the `videos` table first reached each view milestone."""
    reached_df = snapshots.withColumn("milestone", explode(lit(MILESTONES))).filter(
        "view_count >= milestone"
    )
    earliest_df = runner.emit_new_minimums(
        reached_df, ["video_id", "milestone"], ["scraped_at", runner.BATCH_TIME]
    ).withColumnRenamed("scraped_at", "reached_at")

    def write_batch(run: Run, df: DataFrame) -> None:
        videos_df = run.read(VIDEOS).join(
            get_distinct_keys(df, "video_id"), "video_id", "left_semi"
        )
        matched_df = df.join(videos_df, "video_id")
        hours_to_reach = hours_between("published_at", "reached_at")
        run.upsert(
            VIEW_MILESTONES, matched_df.withColumn("hours_to_reach", hours_to_reach)
        )

    return runner.start(
        "milestones", earliest_df, warehouse, write_batch, interval, "update"
    )


def merge_tracking_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each video's polling intervals that overlap or are at most `SESSION_GAP` apart."""
    window = Window.partitionBy("video_id").orderBy("first_at", "last_at")
    prev_max_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = micros_between(prev_max_end, "first_at") > to_micros(SESSION_GAP)
    return (
        intervals_df.withColumn("follows_gap", follows_gap)
        .withColumn("session", count_if("follows_gap").over(window))
        .groupBy("video_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("snapshots").alias("snapshots"),
            F.max("max_views").alias("max_views"),
        )
        .drop("session")
    )


def start_sessions(
    snapshots: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each video's polling sessions, including open ones, in `tracking_sessions`.

    Spark's session windows are not used because they emit a session only after the watermark has
    closed it to late data.
    """

    def write_batch(run: Run, daily_df: DataFrame) -> None:
        intervals_df = daily_df.selectExpr(
            "video_id",
            "opening.scraped_at AS first_at",
            "closing.scraped_at AS last_at",
            "snapshots",
            "max_views",
        )
        keys_df = get_distinct_keys(daily_df, "video_id")
        stored_df = run.read(TRACKING_SESSIONS, missing_ok=True).join(
            keys_df, "video_id", "left_semi"
        )
        run.upsert(
            TRACKING_SESSIONS,
            merge_tracking_sessions(intervals_df.unionByName(stored_df)),
        )

    return runner.start(
        "sessions", snapshots, warehouse, write_batch, interval, summarize=daily_summary
    )
