"""Table maintenance jobs: compaction, bucketing, schema upgrades and the daily rollup."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, count_if

from viewtrail.analytics.snapshots import (
    DAILY_SUMMARY_FIELDS,
    daily_summary,
    merge_daily_summaries,
    deduplicate_snapshots,
)
from viewtrail.functions.times import utc_date
from viewtrail.jobs.common import JobResult
from viewtrail.session import materialize
from viewtrail.sources.histories import BUCKETED_FOLDER, write_bucketed
from viewtrail.sources.warehouse import Dates, Run, Warehouse, collect_partition_dates
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEO_COUNTERS, VIDEOS, Table, fields


def daily_summary_table(name: str) -> Table:
    key = ("scrape_date", "video_id")
    return Table(
        name, key, DAILY_SUMMARY_FIELDS, dated_by="scrape_date", sorted_by=("video_id",)
    )


DAILY_ROLLUP = daily_summary_table("video_daily_rollup")
ROLLUP_PROGRESS = Table(
    "video_daily_rollup_progress", key=(), fields=fields(last_id="bigint")
)


def compact_timeseries(warehouse: Warehouse, as_of: datetime) -> JobResult:
    """Deduplicate the snapshot table and rewrite it as one sorted partition per date.

    Returns per-date row counts before and after compaction, with stats from the written table.
    """
    run = warehouse.run("compact", as_of)
    snapshots = run.read(SNAPSHOTS)
    compacted = run.replace(SNAPSHOTS, deduplicate_snapshots(snapshots))

    scrape_date = utc_date("scraped_at").alias("scrape_date")
    stats_before = snapshots.groupBy(scrape_date).agg(count("*").alias("rows_before"))
    stats_after = compacted.groupBy(scrape_date).agg(
        count("*").alias("rows_after"),
        count_distinct("video_id").alias("videos"),
        F.sum("view_count").alias("view_sum"),
    )
    return JobResult(
        stats_before.join(stats_after, "scrape_date"), {"table": SNAPSHOTS.name}
    )


def bucket_timeseries(warehouse: Warehouse, buckets: int | None = None) -> JobResult:
    """Write a bucketed copy of the snapshot table so analyses by video age can avoid a shuffle.

    Those analyses run one task per bucket. `buckets` defaults to the number of shuffle partitions.
    """
    buckets = buckets or int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    result_df = write_bucketed(warehouse, warehouse.read(SNAPSHOTS), buckets)
    return JobResult(result_df, {"table": BUCKETED_FOLDER, "buckets": buckets})


def upgrade_tables(warehouse: Warehouse, as_of: datetime) -> JobResult:
    """Rewrite channels and videos with the current schema, filling in any null channel `title`.

    Tables are read with their declared schema, so columns missing from older files are null.
    Returns the channels, each with a count of videos that still need a metadata backfill.
    """
    run = warehouse.run("upgrade", as_of)
    with_titles = run.read(CHANNELS).withColumn(
        "title", coalesce("title", "channel_title")
    )
    channels = run.replace(CHANNELS, with_titles)
    videos = run.replace(VIDEOS, run.read(VIDEOS))

    counts = videos.groupBy("channel_id").agg(
        count("*").alias("tracked_videos"),
        count_if(col("title").isNull()).alias("untitled_videos"),
    )
    result_df = channels.join(counts, "channel_id", "left").fillna(
        0, counts.columns[1:]
    )
    return JobResult(result_df, {"tables": [CHANNELS.name, VIDEOS.name]})


def add_to_daily_summary(
    run: Run, table: Table, news: DataFrame, dates: Dates
) -> DataFrame:
    """Merge the summary of new snapshots for `dates` into `table` and return the upserted rows.

    Only the affected (date, video) rows are written, even for late-arriving snapshots.
    """
    existing = run.read(table, missing_ok=True, dates=dates)
    return run.upsert(table, merge_daily_summaries(news, existing))


def roll_up_snapshots(warehouse: Warehouse, up_to_id: int | None = None) -> JobResult:
    """Incrementally update `video_daily_rollup` with the snapshots appended since the last run.

    Each run is named after the last processed id and derives its checkpoint from the summary rows
    it wrote. A restart therefore completes the interrupted run before processing newer snapshots.
    """
    snapshots = warehouse.read(SNAPSHOTS)
    if up_to_id is not None:
        snapshots = snapshots.filter(col("id") <= up_to_id)
    checkpoint = warehouse.read(ROLLUP_PROGRESS, missing_ok=True).first()
    while True:
        unprocessed = (
            snapshots.filter(col("id") > checkpoint.last_id)
            if checkpoint
            else snapshots
        )
        if unprocessed.isEmpty():
            break
        run = Run(
            warehouse, f"rollup_after_{checkpoint.last_id if checkpoint else 'start'}"
        )
        updates = materialize(daily_summary(unprocessed))
        upserted = add_to_daily_summary(
            run, DAILY_ROLLUP, updates, collect_partition_dates(updates, DAILY_ROLLUP)
        )
        next_checkpoint = upserted.agg(F.max("greatest_id").alias("last_id"))
        checkpoint = run.replace(ROLLUP_PROGRESS, next_checkpoint).first()

    result_df = warehouse.read(DAILY_ROLLUP, missing_ok=True).select(
        "video_id",
        "scrape_date",
        "snapshots",
        col("closing.scraped_at").alias("last_scraped_at"),
        *(f"closing.{name}" for name in VIDEO_COUNTERS),
    )
    return JobResult(result_df, {"last_id": checkpoint.last_id if checkpoint else None})
