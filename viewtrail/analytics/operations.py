"""Operational metrics for the tracker: API traffic, quota usage, polling delays and coverage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from viewtrail.analytics.growth import with_previous_snapshot
from viewtrail.functions.cadence import (
    RUN_PERIOD,
    RUNS_PER_DAY,
    THREE_STEP,
    Cadence,
    CadenceStep,
)
from viewtrail.functions.numbers import ceil_div, floor_div
from viewtrail.functions.text import empty_if_null
from viewtrail.functions.times import (
    SECOND,
    timestamp_literal,
    to_micros,
    micros_between,
    add_micros,
    utc_date,
    to_local_timestamp,
)
from viewtrail.operators.ordered import SharedSlices
from viewtrail.sources.responses import IDS_PER_REQUEST, with_items

UNITS_PER_KEY = 10_000
QUOTA_RESET_ZONE = "America/Los_Angeles"
# Error reasons the API returns when a key has exhausted its quota.
QUOTA_REASONS = ("quotaExceeded", "dailyLimitExceeded", "rateLimitExceeded")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def run_summary(responses: DataFrame) -> DataFrame:
    """Count requests, failures, returned items, and requested/missing ids per run and endpoint."""
    keys = ["job", "run_at", "endpoint"]
    missing_count = array_size(array_except(array_compact("requested_ids"), "returned"))
    requests = (
        with_items(responses)
        .withColumn("returned", col("items.id"))
        .select(
            *keys,
            "request_id",
            array_size("requested_ids").alias("asked"),
            array_size("returned").alias("items"),
            missing_count.alias("missing"),
        )
        .distinct()
    )
    is_id_lookup = col("endpoint") != "playlistItems"
    return requests.groupBy(*keys).agg(
        count("*").alias("requests"),
        count_if(col("items").isNull()).alias("failed_requests"),
        F.sum("asked").alias("ids_requested"),
        zeroifnull(F.sum("items")).alias("items_returned"),
        when(is_id_lookup, zeroifnull(F.sum("missing"))).alias("ids_missing"),
    )


def quota_usage(responses: DataFrame) -> DataFrame:
    """Return the units used and the first quota error time per API key and quota day."""
    is_quota_error = (col("http_status") == 403) & col("body").rlike(
        f"(?i){'|'.join(QUOTA_REASONS)}"
    )
    requests = responses.select(
        "request_id",
        empty_if_null("key_label").alias("key_label"),
        to_local_timestamp("fetched_at", QUOTA_RESET_ZONE)
        .cast("date")
        .alias("quota_date"),
        when(is_quota_error, col("fetched_at")).alias("refused_at"),
    ).distinct()
    return requests.groupBy("key_label", "quota_date").agg(
        count("*").alias("units"),
        (count("*") / UNITS_PER_KEY).alias("quota_share"),
        count("refused_at").alias("quota_errors"),
        F.min("refused_at").alias("first_quota_error_at"),
    )


def poll_gap_audit(
    videos: DataFrame, snapshots: DataFrame, cadence: Cadence = THREE_STEP
) -> DataFrame:
    """Aggregate the gaps between polls by date and cadence step.

    A gap is overdue if it exceeds the polling interval by more than one run period. Computing the
    gaps, joining them to videos and counting them all reuse the same snapshot partitioning.
    """
    age = micros_between("published_at", "previous.scraped_at")
    gap = micros_between("previous.scraped_at", "scraped_at")
    slices = SharedSlices(snapshots, ["video_id"], ["scraped_at"])
    gaps = slices.join(
        with_previous_snapshot(snapshots, slices=slices),
        videos.select("video_id", "published_at"),
    ).withColumns(
        {
            "scrape_date": utc_date("scraped_at"),
            "cadence": cadence.step_name(age),
            "gap": gap,
            "overdue": gap > cadence.wait_micros(age) + to_micros(RUN_PERIOD),
        }
    )
    date = col("scrape_date")
    is_overdue = col("overdue")

    def last_overdue_date(step: CadenceStep) -> Column:
        in_step = col("cadence") == step.name
        return when(
            in_step, F.max(when(is_overdue & in_step, date)).over(slices.earlier)
        )

    # Count each video at its first overdue gap per date and step to avoid shuffling video ids.
    # Only skewed videos can span several slices, so only they need a distinct count.
    is_first = is_overdue & ~date.eqNullSafe(
        coalesce(*map(last_overdue_date, cadence.steps))
    )
    regular_video_count = count_if(col("is_first") & ~slices.is_large)
    skewed_video_count = count_distinct(
        when(is_overdue & slices.is_large, col("video_id"))
    )
    return (
        gaps.withColumn("is_first", is_first)
        .groupBy("scrape_date", "cadence")
        .agg(
            count("*").alias("gaps"),
            count_if(is_overdue).alias("overdue_gaps"),
            (regular_video_count + skewed_video_count).alias("overdue_videos"),
            (avg("gap") / SECOND).alias("mean_gap_seconds"),
            (F.max("gap") / SECOND).alias("max_gap_seconds"),
        )
    )


def poll_quota_plan(
    videos: DataFrame, start: datetime, cadence: Cadence = THREE_STEP
) -> DataFrame:
    """Forecast due videos, requests and API keys for each poll run in the 24 hours from `start`."""
    empty_runs = videos.sparkSession.range(RUNS_PER_DAY).selectExpr(
        "id AS run", "0L AS videos"
    )
    # An unpartitioned window is safe here: there is only one row per run.
    cumulative_window = Window.orderBy("run_at")
    return (
        _planned_polls(videos, start, cadence)
        .unionByName(empty_runs)
        .groupBy(
            add_micros(
                timestamp_literal(start), col("run") * to_micros(RUN_PERIOD)
            ).alias("run_at")
        )
        .agg(F.sum("videos").alias("due_videos"))
        .withColumn("requests", ceil_div(col("due_videos"), IDS_PER_REQUEST))
        .withColumn("units_so_far", F.sum("requests").over(cumulative_window))
        .withColumn("keys_needed", ceil_div(col("units_so_far"), UNITS_PER_KEY))
    )


def _planned_polls(videos: DataFrame, start: datetime, cadence: Cadence) -> DataFrame:
    """Return partial counts of the `videos` polled in each `run`, one row per schedule and run.

    A video's schedule is determined by its first due run and its last run in each cadence step.
    Videos are grouped by those values so that each distinct schedule is expanded only once.
    """
    period = to_micros(RUN_PERIOD)
    *bounded_steps, final_step = cadence.steps
    publish_offset = micros_between(timestamp_literal(start), "published_at")
    due_offset = micros_between(timestamp_literal(start), "next_poll_at")
    first_run = greatest(ceil_div(due_offset, period), lit(0))
    last_runs = (
        floor_div(publish_offset + to_micros(step.max_age), period)
        for step in bounded_steps
    )
    step_ends = (least(greatest(run, lit(-1)), lit(RUNS_PER_DAY)) for run in last_runs)
    schedules = (
        videos.filter((col("status") == "active") & col("next_poll_at").isNotNull())
        .filter(first_run < RUNS_PER_DAY)
        .groupBy(first_run.alias("first_run"), array(*step_ends).alias("step_ends"))
        .agg(count("*").alias("videos"))
    )

    def append_if_due(acc: Column, run: Column) -> Column:
        last_poll = element_at(acc, -1)
        waits = (
            when(last_poll <= col("step_ends")[index], to_micros(step.wait))
            for index, step in enumerate(bounded_steps)
        )
        is_due = (run - last_poll) * period >= coalesce(
            *waits, lit(to_micros(final_step.wait))
        )
        return when(is_due, array_append(acc, run)).otherwise(acc)

    runs = sequence("first_run", lit(RUNS_PER_DAY - 1))
    polls = aggregate(runs, array("first_run"), append_if_due)
    return schedules.select(explode(polls).alias("run"), "videos")


def daily_coverage(videos: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Estimate distinct videos and channels polled per day, and distinct videos per trailing week.

    Snapshots are scanned once. Weekly counts come from merging the daily HyperLogLog sketches.
    """
    channel_hash = when(col("channel_id").isNotNull(), xxhash64("channel_id"))
    daily_sketches = (
        snapshots.groupBy("video_id", utc_date("scraped_at").alias("scrape_date"))
        .count()
        .join(videos, "video_id", "left")
        .groupBy("scrape_date")
        .agg(
            F.sum("count").alias("snapshots"),
            hll_sketch_agg(xxhash64("video_id"), SKETCH_BITS).alias("videos"),
            hll_sketch_agg(channel_hash, SKETCH_BITS).alias("channels"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per date.
    window_7d = Window.orderBy(unix_date("scrape_date")).rangeBetween(-6, 0)
    return daily_sketches.select(
        "scrape_date",
        "snapshots",
        hll_sketch_estimate("videos").alias("videos"),
        hll_sketch_estimate(hll_union_agg("videos").over(window_7d)).alias("videos_7d"),
        hll_sketch_estimate("channels").alias("channels"),
    )
