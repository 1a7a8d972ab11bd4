"""The tracking cycle: run ingestion, then poll all videos that are due."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from viewtrail.analytics.snapshots import videos_with_snapshot_counts
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult
from viewtrail.jobs.ingestion import ingest_channels, create_ingestion_run
from viewtrail.jobs.polling import POLL_STATE, STANDARD_POLICY, collect_timeseries
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS


def run_tracking_cycle(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> JobResult:
    """Run ingestion, then run polling against the updated tables.

    Ingestion writes the videos table last, so a restart skips ingestion if that write completed
    for the same responses. Polling then processes the videos that are still due.
    """
    report = {"ingest": "already finished"}
    if not create_ingestion_run(warehouse, responses, as_of).has_written(VIDEOS):
        report["ingest"] = ingest_channels(warehouse, responses, as_of).report
    report["poll"] = collect_timeseries(warehouse, responses, as_of).report
    tables = map(warehouse.read, (CHANNELS, VIDEOS, SNAPSHOTS))
    return JobResult(tracking_status(*tables, as_of), report)


def tracking_status(
    channels: DataFrame, videos: DataFrame, snapshots: DataFrame, as_of: datetime
) -> DataFrame:
    """Count each channel's tracked, deleted and due videos, and its snapshots."""
    is_due = STANDARD_POLICY.is_due(struct(*POLL_STATE), timestamp_literal(as_of))
    counts = (
        videos_with_snapshot_counts(videos, snapshots)
        .groupBy("channel_id")
        .agg(
            count("*").alias("tracked_videos"),
            count_if(col("status") == "deleted").alias("deleted_videos"),
            count_if(is_due).alias("due_videos"),
            F.sum("snapshots").alias("snapshots"),
        )
    )
    subscriber_counts = channels.select("channel_id", "subscriber_count")
    return subscriber_counts.join(counts, "channel_id", "left").fillna(0)
