"""Data quality and operational monitoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.analytics import operations, quality, thumbnails, trends
from viewtrail.plans.common import AS_OF, read
from viewtrail.tables import (
    CHANNELS,
    MESSAGES,
    PLANNED_UPLOADS,
    RESPONSES,
    SNAPSHOTS,
    THUMBNAIL_IMAGES,
    TRENDS,
    VIDEOS,
)


def row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, length and value constraint violations in stored rows and incoming channel records."""
    return quality.find_constraint_violations(
        *read(spark, data_dir, CHANNELS, VIDEOS, SNAPSHOTS, MESSAGES)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and natural keys."""
    tables = quality.KEYED_TABLES
    return quality.duplicate_keys(dict(zip(tables, read(spark, data_dir, *tables))))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos with no matching channel and snapshots with no matching video."""
    return quality.find_orphan_rows(*read(spark, data_dir, CHANNELS, VIDEOS, SNAPSHOTS))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three live tables."""
    tables = (CHANNELS, VIDEOS, SNAPSHOTS)
    return quality.row_counts(dict(zip(tables, read(spark, data_dir, *tables))))


def reconcile_trends_with_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trend capture to the video's latest snapshot as of the capture time."""
    return trends.reconcile_with_snapshots(*read(spark, data_dir, TRENDS, SNAPSHOTS))


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API traffic per run: requests, failures, and requested, returned and missing ids."""
    return operations.run_summary(*read(spark, data_dir, RESPONSES))


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily quota usage per API key."""
    return operations.quota_usage(*read(spark, data_dir, RESPONSES))


def poll_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collector's adherence to the polling schedule, by day and cadence step."""
    return operations.poll_gap_audit(*read(spark, data_dir, VIDEOS, SNAPSHOTS))


def poll_quota_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the next day's polling load and the number of API keys required."""
    return operations.poll_quota_plan(*read(spark, data_dir, VIDEOS), as_of)


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct videos and channels polled per day and trailing week."""
    return operations.daily_coverage(*read(spark, data_dir, VIDEOS, SNAPSHOTS))


def audit_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report thumbnail validity, image features and reuse for each video and planned upload."""
    tables = read(spark, data_dir, VIDEOS, PLANNED_UPLOADS, THUMBNAIL_IMAGES)
    return thumbnails.audit_thumbnails(*tables)
