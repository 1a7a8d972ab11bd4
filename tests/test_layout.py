"""Tests that Parquet Bloom filters limit lookups to row groups that may contain the ID."""

from dataclasses import replace
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows
from tests.metrics import count_scanned_rows
from tests.rows import NOW, values
from viewtrail.analytics import history
from viewtrail.jobs import rotation
from viewtrail.plans.common import blank
from viewtrail.tables import SNAPSHOTS, SNAPSHOTS_ARCHIVE

DATES, ROWS_PER_DATE = 20, 2_000


def make_scattered_snapshots(spark, polls: int):
    """Generate `polls` snapshots per video on a single date, hashing IDs across the key range."""
    return spark.range(DATES * ROWS_PER_DATE, numPartitions=4).selectExpr(
        "id",
        f"md5(string(id DIV {polls})) AS video_id",
        f"timestamp_seconds(id DIV {ROWS_PER_DATE} * 86400 + id % {polls}) AS scraped_at",
        "id AS view_count",
        "0L AS like_count",
        "0L AS comment_count",
    )


@pytest.mark.parametrize("polls", [1, 10])
def test_lookup_skips_dates_without_requested_videos(spark, polls):
    snapshots_df = make_scattered_snapshots(spark, polls)
    stored_df = blank(spark).replace(SNAPSHOTS, snapshots_df)
    video_ids = values(snapshots_df.filter("id IN (4321, 30000)"), "video_id")
    assert (
        count_scanned_rows(stored_df.filter(col("video_id").isin(video_ids)))
        <= 3 * ROWS_PER_DATE
    )

    timeseries_df = history.video_timeseries(snapshots_df)
    expected_df = timeseries_df.filter(col("video_id").isin(video_ids))
    assert_same_rows(history.lookup_timeseries(stored_df, video_ids), expected_df)
    single_video_df = history.video_timeseries(stored_df, video_ids[0])
    assert_same_rows(
        single_video_df, timeseries_df.filter(col("video_id") == video_ids[0])
    )
    assert history.lookup_timeseries(stored_df, []).isEmpty()


def test_lookup_without_bloom_filters_scans_all_dates(spark):
    snapshots_df = make_scattered_snapshots(spark, 1)
    stored_df = blank(spark).replace(replace(SNAPSHOTS, looked_up_by=()), snapshots_df)
    (video_id,) = values(snapshots_df.filter("id = 4321"), "video_id")
    assert (
        count_scanned_rows(stored_df.filter(col("video_id") == video_id))
        == DATES * ROWS_PER_DATE
    )


def test_snapshot_and_archive_bloom_filters_are_sized_to_id_count(spark):
    warehouse = blank(spark)
    warehouse.replace(SNAPSHOTS, make_scattered_snapshots(spark, 1))
    rotation.archive_timeseries(warehouse, NOW)
    for table in (SNAPSHOTS, SNAPSHOTS_ARCHIVE):
        table_dir = Path(warehouse.output.removeprefix("file:"), table.name)
        bloom_filters = duckdb.execute(
            "SELECT bloom_filter_length, num_values FROM parquet_metadata(?) "
            "WHERE path_in_schema = 'video_id'",
            [f"{table_dir}/**/*.parquet"],
        ).fetchall()
        assert bloom_filters and all(
            num_ids < size < 4 * num_ids for size, num_ids in bloom_filters
        )
