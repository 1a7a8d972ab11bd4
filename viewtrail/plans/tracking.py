"""Trial runs of the jobs that load landed API responses into tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtrail.functions.payload import parse_instant
from viewtrail.jobs import (
    backfill,
    cycle,
    extraction,
    ingestion,
    polling,
    requests,
    trend_capture,
)
from viewtrail.operators.merge import with_merge_action, with_stored_row
from viewtrail.plans.common import AS_OF, create_scratch_warehouse
from viewtrail.sources.messages import with_raw_record_fields
from viewtrail.sources.warehouse import COMPACTION, Warehouse
from viewtrail.tables import CHANNEL_RECORD_COLUMNS, CHANNELS, RESPONSES, VIDEOS, Table


def request_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the fetcher's work table, batching each job's ids into API requests of up to 50."""
    return requests.plan_requests(create_scratch_warehouse(spark, data_dir), as_of).rows


def read_api_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item in each successful response."""
    return requests.check_responses(
        *_prepare_warehouse_and_responses(spark, data_dir), AS_OF
    ).rows


def extract_channels_to_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Extract the watched channels and return the published messages, decoded."""
    published = extraction.extract_to_messages(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows
    return (
        with_raw_record_fields(published)
        .withColumn("processed_at", parse_instant(col("processed_at")))
        .select(col("message_key").cast("string"), *CHANNEL_RECORD_COLUMNS)
    )


def extract_channels_to_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the watched channels' records directly and return the channel table."""
    return extraction.extract_to_table(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def upsert_channel_records(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the channel rows written by extraction, with merge action and changed columns."""
    return _collect_job_changes(
        extraction.extract_to_table,
        CHANNELS,
        *_prepare_warehouse_and_responses(spark, data_dir),
        as_of
    )


def upsert_channel_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge ingestion's channel lookups and return the channel table."""
    return ingestion.refresh_channels(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def ingest_channels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the latest uploads with their metadata and return the videos table."""
    return ingestion.ingest_channels(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def ingest_channels_queue_only(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Queue the latest uploads, preserving existing metadata, and return the videos table."""
    return ingestion.queue_uploads(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def upsert_videos(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the video rows written by ingestion, with merge action and changed columns."""
    return _collect_job_changes(
        ingestion.ingest_channels,
        VIDEOS,
        *_prepare_warehouse_and_responses(spark, data_dir),
        as_of
    )


def upsert_video_queue(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the video rows written by a queue-only run, with merge action and changed columns."""
    return _collect_job_changes(
        ingestion.queue_uploads,
        VIDEOS,
        *_prepare_warehouse_and_responses(spark, data_dir),
        as_of
    )


def collect_timeseries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one poll and return the outcome for each due video."""
    return polling.collect_timeseries(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def collect_timeseries_two_tier(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the videos polled under the two-tier policy (any status, no deletions)."""
    result = polling.collect_timeseries(
        *_prepare_warehouse_and_responses(spark, data_dir),
        as_of,
        polling.TWO_TIER_POLICY
    )
    return result.rows.filter(col("outcome") == "polled").drop("outcome")


def update_poll_state(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run one poll and return the poll state of every video."""
    warehouse, responses = _prepare_warehouse_and_responses(spark, data_dir)
    polling.collect_timeseries(warehouse, responses, as_of)
    return warehouse.read(VIDEOS).select("video_id", *polling.POLL_STATE)


def append_timeseries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the snapshots appended by one poll run, with their generated ids."""
    return polling.append_timeseries(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def replay_poll_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all landed poll runs in order and return each video's final state."""
    return polling.replay_poll_runs(
        *_prepare_warehouse_and_responses(spark, data_dir)
    ).rows


def run_tracking_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run ingestion followed by a poll, and summarize each channel's videos and snapshots."""
    return cycle.run_tracking_cycle(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows


def capture_video_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the rows appended by one trend capture, without their ids."""
    return trend_capture.capture_video_trends(
        *_prepare_warehouse_and_responses(spark, data_dir), as_of
    ).rows.drop("id")


def backfill_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metadata backfill and return the outcome for each untitled video."""
    return backfill.backfill_metadata(
        *_prepare_warehouse_and_responses(spark, data_dir), AS_OF
    ).rows


def apply_video_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the metadata backfill and return the full videos table."""
    warehouse, responses = _prepare_warehouse_and_responses(spark, data_dir)
    backfill.backfill_metadata(warehouse, responses, AS_OF)
    return warehouse.read(VIDEOS)


def _collect_job_changes(
    job: Callable,
    table: Table,
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Run `job` and diff the rows it writes to `table` against the table's previous state."""
    before = warehouse.read(table)
    prior_writes = warehouse.writes(table)
    job(warehouse, responses, as_of)
    new_writes = [
        w
        for w in warehouse.writes(table)
        if w not in prior_writes and w.run != COMPACTION
    ]
    changes = with_merge_action(
        with_stored_row(warehouse.combine(table, new_writes), before, table), table
    )
    return changes.select(*table.columns, "action", "changed_columns")


def _prepare_warehouse_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_scratch_warehouse(spark, data_dir)
    return warehouse, warehouse.read(RESPONSES)
