"""Deletion counts stay correct after any interruption, even if data arrives before the restart."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOW, at, channel, columns, make_snapshot, values, video
from tests.test_changed_input import make_poll_responses, stop_after, uploads
from viewtrail.jobs import deletion, ingestion, polling
from viewtrail.plans.common import create_scratch_warehouse
from viewtrail.plans.definitions import load_sql_definition
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS

LIVE_TABLES = (CHANNELS, VIDEOS, SNAPSHOTS)


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_restart_matches_uninterrupted_run(spark, awkward_dir, writes):
    def delete_untrackable():
        untrackable_df = warehouse.read(CHANNELS).filter(~ingestion.is_trackable())
        return deletion.delete_channels(warehouse, untrackable_df, NOW)

    warehouse = create_scratch_warehouse(spark, awkward_dir)
    initial_counts = [warehouse.read(table).count() for table in LIVE_TABLES]
    stop_after(writes, delete_untrackable)
    result = delete_untrackable()
    assert_same_rows(
        result.rows, run_sql(awkward_dir, load_sql_definition("cascade_delete"))
    )
    deleted_counts = result.report.values()
    assert [
        warehouse.read(table).count() + n
        for table, n in zip(LIVE_TABLES, deleted_counts)
    ] == initial_counts


@pytest.mark.parametrize("writes", [1, 2])
def test_restart_includes_new_rows_and_completes_pending_deletions(
    spark, warehouse_of, writes
):
    warehouse = warehouse_of(
        {
            CHANNELS: [
                channel("c", uploads_playlist_id="p"),
                channel("later"),
                channel("kept"),
            ],
            VIDEOS: [video("a"), video("unpolled"), video("k", "kept")],
            SNAPSHOTS: [
                make_snapshot(n, video_id, at(days=-1), 1)
                for n, video_id in enumerate("aak")
            ],
        }
    )
    first_ids_df, second_ids_df = (
        columns(spark, channel_id=[channel_id]) for channel_id in ("c", "later")
    )
    stop_after(writes, lambda: deletion.delete_channels(warehouse, first_ids_df, NOW))
    ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
    poll_results = [(video_id, 2, 0) for video_id in ("a", "unpolled", "new")]
    polling.collect_timeseries(
        warehouse, make_poll_responses(spark, *poll_results), NOW
    )

    deleted_df = deletion.delete_channels(warehouse, second_ids_df, NOW).rows
    assert values(deleted_df, *deleted_df.columns) == [("c", 3, 5), ("later", 0, 0)]
    assert [warehouse.read(table).count() for table in LIVE_TABLES] == [1, 1, 1]
