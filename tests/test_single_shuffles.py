"""Test that analyses shuffle the history once and return the same rows with or without skew."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.metrics import collect_operator_metrics, count_shuffled_rows
from tests.rows import NOW, at, make_df, make_snapshot, values, video
from viewtrail.analytics.history import full_view_history
from viewtrail.analytics.operations import poll_gap_audit
from viewtrail.tables import SNAPSHOTS, SNAPSHOTS_ARCHIVE, VIDEOS, VIDEOS_ARCHIVE

ROWS = 60_000


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def history(spark, hot_predicate: str = "false", hot_time_expr: str = "id * 60"):
    """Generate daily snapshots of 3,000 videos. Rows matching `hot_predicate` belong to video 0."""
    return spark.range(ROWS, numPartitions=4).selectExpr(
        "id",
        f"string(if({hot_predicate}, 0, id % 3000)) AS video_id",
        f"timestamp_seconds(if({hot_predicate}, {hot_time_expr}, id div 3000 * 86400)) AS scraped_at",
        "id AS view_count",
        "0L AS like_count",
        "0L AS comment_count",
    )


def make_videos_df(spark):
    return spark.range(3000).selectExpr(
        "string(id) AS video_id",
        "string(id % 7) AS channel_id",
        "timestamp_seconds(0) AS published_at",
    )


def test_gap_audit_shuffles_each_snapshot_once(spark, tmp_path):
    history(spark).write.parquet(f"{tmp_path}/history")
    audit_df = poll_gap_audit(
        make_videos_df(spark), spark.read.parquet(f"{tmp_path}/history")
    )
    assert count_shuffled_rows(audit_df) < 1.1 * ROWS
    assert set(values(audit_df, "gaps", "overdue_gaps", "overdue_videos")) == {
        (3000, 3000, 3000)
    }


def test_gap_audit_counts_hot_video_once_across_slices(spark):
    snapshots_df = history(spark, "id % 3 = 0", "id * 1500").filter(
        "video_id = '0' OR id % 3 = 1"
    )
    audit_df = poll_gap_audit(
        make_videos_df(spark),
        snapshots_df.filter("scraped_at >= timestamp_seconds(9000)"),
    )
    assert count_shuffled_rows(audit_df) < 1.7 * snapshots_df.count()
    assert set(values(audit_df, "overdue_videos")) == {1, 1001}
    assert sum(values(audit_df, "gaps")) == (20_000 - 3) + 1000 * 18


def test_gap_audit_deduplicates_hot_timestamp_before_shuffle(spark):
    audit_df = poll_gap_audit(make_videos_df(spark), history(spark, "id % 3 = 0", "0"))
    assert (
        max(collect_operator_metrics(audit_df, "Exchange", "shuffleRecordsWritten"))
        < 0.7 * ROWS
    )
    assert set(values(audit_df, "gaps")) == {2000}


@pytest.mark.parametrize("copies", [1, 40])
def test_gap_audit_handles_nulls_and_duplicates(spark, copies):
    times = [None, None, NOW, NOW, at(hours=2), at(hours=4)]
    polls = [
        make_snapshot(1, video_id, scraped_at, 1)
        for video_id in ("twice", "undated", "unknown", None)
        for scraped_at in (
            times if copies > 1 or video_id == "twice" else times[1:3] + times[4:]
        )
    ]
    videos = [
        video("twice", published_at=NOW),
        video("twice", published_at=at(days=-1)),
        video("undated", published_at=None),
        video(None),
    ]
    filler_df = history(spark).limit(0 if copies > 1 else 20_000)
    snapshots_df = make_df(spark, SNAPSHOTS, polls * copies).union(filler_df)
    audit_df = poll_gap_audit(make_df(spark, VIDEOS, videos), snapshots_df)
    assert values(audit_df, *audit_df.columns) == [
        (NOW.date(), "15min", 1, 1, 1, 7200, 7200),
        (NOW.date(), "1h", 7, 4, 2, 7200, 7200),
        (NOW.date(), "5min", 1, 1, 1, 7200, 7200),
    ]
    assert poll_gap_audit(
        make_df(spark, VIDEOS, videos), snapshots_df.limit(0)
    ).isEmpty()


@pytest.mark.parametrize(
    "hot, hot_time, readings",
    [("false", "0", ROWS), ("id % 3 = 0", "id", ROWS), ("id % 3 = 0", "0", 40_001)],
)
def test_full_history_shuffles_each_snapshot_once_without_skew(
    spark, hot, hot_time, readings
):
    snapshots_archive_df = make_df(spark, SNAPSHOTS_ARCHIVE, [])
    videos_archive_df = make_df(spark, VIDEOS_ARCHIVE, [])
    result_df = full_view_history(
        history(spark, hot, hot_time),
        snapshots_archive_df,
        make_videos_df(spark),
        videos_archive_df,
    )
    assert count_shuffled_rows(result_df) < 1.05 * readings + 3 * 3000
    assert (
        result_df.filter("channel_id = string(int(video_id) % 7)").count() == readings
    )
    assert (
        max(values(result_df.groupBy(spark_partition_id()).count(), "count")) < ROWS / 6
    )


@pytest.mark.parametrize("copies", [1, 2_000])
def test_full_history_handles_nulls_and_duplicates(spark, copies):
    live_snapshots = [
        make_snapshot(1, "v", NOW, 1),
        make_snapshot(2, "v", NOW, None),
        make_snapshot(3, "v", None, 3),
        make_snapshot(4, None, NOW, 4),
        make_snapshot(5, "unknown", NOW, 5),
    ]
    archived_snapshots = [
        make_snapshot(0, "v", NOW, 6, archive_id=9),
        make_snapshot(0, None, NOW, 7, archive_id=10),
        make_snapshot(0, "gone", NOW, 8, archive_id=12),
        make_snapshot(0, "gone", NOW, 9, archive_id=11),
    ]
    archived_videos = [
        {
            "archive_id": 2,
            "archived_at": at(days=-2),
            "video_id": "gone",
            "channel_id": "first",
        },
        {
            "archive_id": 1,
            "archived_at": at(days=-1),
            "video_id": "gone",
            "channel_id": "last",
        },
        {"archive_id": 3, "archived_at": NOW, "video_id": "v", "channel_id": "former"},
    ]
    snapshots_df = make_df(spark, SNAPSHOTS, live_snapshots * copies)
    snapshots_archive_df = make_df(
        spark, SNAPSHOTS_ARCHIVE, archived_snapshots * copies
    )
    videos_df = make_df(spark, VIDEOS, [video("v"), video("v"), video(None)])
    video_dfs = videos_df, make_df(spark, VIDEOS_ARCHIVE, archived_videos)
    result_df = full_view_history(snapshots_df, snapshots_archive_df, *video_dfs)
    assert values(
        result_df, "video_id", "scraped_at", "channel_id", "view_count", "source"
    ) == [
        ("gone", NOW, "last", 8, "archive"),
        ("unknown", NOW, None, 5, "live"),
        ("v", NOW, "c", None, "live"),
        ("v", None, "c", 3, "live"),
        (None, NOW, None, 4, "live"),
    ]
    assert full_view_history(
        snapshots_df.limit(0), snapshots_archive_df.limit(0), *video_dfs
    ).isEmpty()
