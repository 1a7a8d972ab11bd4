"""Video-age queries avoid shuffling the history and can read its repaired or bucketed copies."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows, run_sql
from tests.metrics import count_shuffled_rows
from tests.rows import at, make_snapshot, values, video
from tests.test_scaling import LARGE_TABLE_CONF
from viewtrail import cli
from viewtrail.analytics.snapshots import cumulative_views_by_day, join_videos
from viewtrail.jobs import maintenance
from viewtrail.operators import joins
from viewtrail.plans import videos as queries
from viewtrail.plans.definitions import load_sql_definition
from viewtrail.sources import histories
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import SNAPSHOTS, VIDEOS

ROWS = 90_000


@pytest.fixture
def tracker(warehouse_of, settings):
    """Skewed 40-day history of 60 videos: one has a third of the rows, ten share another third."""
    settings(LARGE_TABLE_CONF)
    video_ids = (
        "0" if n % 3 == 0 else str(1 + n // 3 % (10, 59)[n % 3 - 1])
        for n in range(ROWS)
    )
    history = [
        make_snapshot(n, video_id, at(minutes=n // 6 * 4), n % 977)
        for n, video_id in enumerate(video_ids)
    ]
    video_rows = [
        video(str(n), published_at=at(minutes=97 * n - 500)) for n in range(58)
    ]
    return warehouse_of({VIDEOS: video_rows, SNAPSHOTS: history})


@pytest.mark.parametrize(
    "room, most", [(10**6, ROWS // 20), (4_500, ROWS // 3), (500, ROWS * 0.75)]
)
def test_hot_videos_are_aggregated_before_shuffle(
    spark, tracker, monkeypatch, room, most
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    trajectory_df = queries.daily_view_trajectory(spark, tracker.output)
    assert count_shuffled_rows(trajectory_df) < most
    assert_same_rows(
        trajectory_df,
        run_sql(tracker.output, load_sql_definition("daily_view_trajectory")),
    )


def test_bucketed_history_needs_no_broadcast_and_splits_hot_key(
    spark, tracker, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    maintenance.bucket_timeseries(tracker, buckets=16)
    for table in spark.catalog.listTables(pattern=f"{histories.BUCKETED_FOLDER}*"):
        spark.sql(f"DROP TABLE {table.name}")

    videos_df = tracker.read(VIDEOS)
    bucketed_df = histories.read_bucketed(tracker)
    trajectory_df = cumulative_views_by_day(videos_df, bucketed_df)
    assert count_shuffled_rows(trajectory_df) < ROWS // 10
    assert_same_rows(
        trajectory_df,
        run_sql(tracker.output, load_sql_definition("daily_view_trajectory")),
    )
    partition_counts_df = (
        join_videos(bucketed_df, videos_df).groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_counts_df, "count")) < ROWS // 7
    for query_name in ("early_velocity", "breakout_videos"):
        actual_df = getattr(queries, query_name)(
            spark, tracker.output, history="bucketed"
        )
        assert_same_rows(
            actual_df, run_sql(tracker.output, load_sql_definition(query_name))
        )


def test_commands_and_queries_read_selected_history(spark, warehouse_of, tmp_path):
    snapshot_rows = [
        make_snapshot(day, "v", at(days=day - 40), n) for day, n in enumerate([3, 9, 0])
    ]
    warehouse_dir = warehouse_of(
        {VIDEOS: [video("v")], SNAPSHOTS: snapshot_rows}
    ).output

    def read_views(history: str) -> list[int]:
        return values(
            queries.daily_view_trajectory(spark, warehouse_dir, history), "views"
        )

    for history in ("repaired", "bucketed"):
        with pytest.raises(FileNotFoundError, match=history):
            read_views(history)
    cli.main(["bucket", "--input", warehouse_dir])
    assert read_views("bucketed") == read_views("live") == [0, 9]

    uncommitted_dir = tmp_path / histories.BUCKETED_FOLDER / "copy-00000005-8"
    uncommitted_dir.mkdir()
    assert read_views("bucketed") == [0, 9]
    cli.main(["repair", "--input", warehouse_dir])
    cli.main(
        ["bucket", "--input", warehouse_dir, "--history", "repaired", "--buckets", "2"]
    )
    assert read_views("repaired") == read_views("bucketed") == [9, 9]

    cli.main(
        ["export", "trajectories", "--input", warehouse_dir, "--history", "repaired"]
    )
    report_df = spark.read.parquet(
        *Warehouse(spark).files.find(f"{warehouse_dir}/trajectory_report/*")
    )
    assert values(report_df, "views_label") == ["3", "9", "9"]
