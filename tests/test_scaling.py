"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.rows import NOW
from viewtrail.analytics.snapshots import cumulative_views_by_day
from viewtrail.jobs.polling import due_videos
from viewtrail.operators import joins
from viewtrail.operators.ordered import with_position
from viewtrail.plans import channels, history, videos
from viewtrail.plans.catalog import QUERIES
from viewtrail.plans.common import read
from viewtrail.tables import VIDEOS

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def skewed(spark, settings):
    """Apply the large-table config and return snapshots where one video has a third of the rows."""
    settings(LARGE_TABLE_CONF)
    return spark.range(90_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 'live', string(id % 1000)) AS video_id",
        "timestamp_seconds(id) AS scraped_at",
        "xxhash64(id) AS view_count",
    )


def test_window_spreads_hot_key_across_partitions(skewed):
    numbered_df = with_position(skewed, ["video_id"], ["scraped_at"])
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("position"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < skewed.count() / 8


def test_shuffle_join_to_videos_splits_skewed_partition(
    spark, skewed, plan, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    videos_df = spark.range(1001).selectExpr(
        "if(id = 1000, 'live', string(id)) AS video_id",
        "timestamp_seconds(id) AS published_at",
    )
    result_df = cumulative_views_by_day(videos_df, skewed)
    result_df.collect()
    assert "skew=true" in plan(result_df)


def test_join_to_aggregate_splits_skewed_partition(skewed, plan):
    joined_df = joins.join_aggregate(
        skewed, skewed.groupBy("video_id").count(), "video_id"
    )
    joined_df.collect()
    assert "skew=true" in plan(joined_df)


@pytest.mark.parametrize(
    "room, join", [(100_000, "BroadcastHashJoin"), (10_000, "skew=true")]
)
def test_keys_are_broadcast_only_within_size_limit(
    skewed, plan, monkeypatch, room, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    joined_df = skewed.join(
        joins.get_distinct_keys(skewed, "video_id"), "video_id", "left_semi"
    )
    assert len(joined_df.collect()) == 90_000
    assert join in plan(joined_df)


def test_filters_are_pushed_down_to_file_scan(spark, awkward_dir, plan):
    assert "EqualTo(video_id,v1)" in plan(
        history.video_timeseries(spark, awkward_dir, "v1")
    )
    due_plan = plan(due_videos(*read(spark, awkward_dir, VIDEOS), NOW))
    assert (
        "LessThanOrEqual(next_poll_at" in due_plan
        and "EqualTo(status,active)" in due_plan
    )


def test_enriched_channel_stats_prunes_videos_to_two_columns(spark, awkward_dir, plan):
    enriched_df = channels.channel_stats_enriched(spark, awkward_dir)
    assert "ReadSchema: struct<channel_id:string,category_id:string>" in plan(
        enriched_df
    )


def test_rankings_apply_limit_before_shuffle(spark, awkward_dir, plan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan(videos.trending_videos(spark, awkward_dir))
    )
    assert "TakeOrderedAndProject" in plan(
        channels.top_channels_by_views(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "name, known",
    [
        ("channel_videos", "c0"),
        ("video_timeseries", "v0"),
        ("video_trend_history", "v0"),
        ("archived_channel_videos", "c0"),
        ("archived_timeseries", "v0"),
    ],
)
def test_lookup_by_id_returns_ordered_rows(spark, awkward_dir, name, known):
    positions = [
        row.position for row in QUERIES[name](spark, awkward_dir, known).collect()
    ]
    assert positions == list(range(1, len(positions) + 1)) and len(positions) > 20
    assert QUERIES[name](spark, awkward_dir, "never seen").isEmpty()


@pytest.mark.parametrize(
    "name, key, known",
    [
        ("archived_channels", "channel_id", "c0"),
        ("archived_video_history", "video_id", "unknown"),
    ],
)
def test_archive_lookup_returns_latest_rotation_first(
    spark, awkward_dir, name, key, known
):
    rows = QUERIES[name](spark, awkward_dir, known).collect()
    assert len(rows) > 5 and {row[key] for row in rows} == {known}
    assert rows == sorted(
        rows, key=lambda row: (-row.archived_at.timestamp(), row.archive_id)
    )
    assert QUERIES[name](spark, awkward_dir, "never seen").isEmpty()


def test_trending_aggregates_old_rows_only_for_videos_without_baseline(
    spark, awkward_dir, plan
):
    plan_tree = plan(videos.trending_videos(spark, awkward_dir)).partition("\n\n")[0]
    assert re.search(
        r"Aggregate.*BroadcastHashJoin LeftSemi.*Scan parquet", plan_tree, re.DOTALL
    )
