"""Test that jobs restarted between writes or run incrementally match a single uninterrupted run."""

import pytest
from pyspark.sql.functions import col, expr

from tests.awkward import RUNS
from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOW, values
from tests.stops import Stopped, restart_until_done, stopping_after_each_write
from viewtrail.analytics.quality import find_orphan_rows
from viewtrail.jobs import cycle, deletion, maintenance, polling, rotation
from viewtrail.plans import upkeep
from viewtrail.plans.common import create_scratch_warehouse
from viewtrail.plans.definitions import load_sql_definition
from viewtrail.sources.seed_csv import parse_records_by_position
from viewtrail.tables import (
    CHANNELS,
    CHANNELS_ARCHIVE,
    CSV_LINES,
    RESPONSES,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    VIDEOS,
    VIDEOS_ARCHIVE,
)

ARCHIVES = {
    CHANNELS: CHANNELS_ARCHIVE,
    VIDEOS: VIDEOS_ARCHIVE,
    SNAPSHOTS: SNAPSHOTS_ARCHIVE,
}


@pytest.fixture
def warehouse(spark, awkward_dir):
    return create_scratch_warehouse(spark, awkward_dir)


def test_tracking_cycle_recovers_from_interruption_after_every_write(
    warehouse, awkward_dir
):
    responses_df = warehouse.read(RESPONSES)
    result, restarts = restart_until_done(
        lambda: cycle.run_tracking_cycle(warehouse, responses_df, NOW)
    )
    assert restarts == 7
    assert_same_rows(
        result.rows, run_sql(awkward_dir, load_sql_definition("run_tracking_cycle"))
    )


def test_interrupted_rotation_archives_each_row_exactly_once(warehouse, awkward_dir):
    expected_counts = {
        a: warehouse.read(a).count() + warehouse.read(t).count()
        for t, a in ARCHIVES.items()
    }
    records_df = parse_records_by_position(warehouse.read(CSV_LINES))
    result, restarts = restart_until_done(
        lambda: rotation.rotate_channels(warehouse, records_df, NOW)
    )
    assert restarts == 7
    assert_same_rows(
        result.rows, run_sql(awkward_dir, load_sql_definition("rotate_channels"))
    )
    for archive, row_count in expected_counts.items():
        ids = values(warehouse.read(archive), "archive_id")
        assert len(ids) == len(set(ids)) == row_count


@pytest.mark.parametrize(
    "query, live, changed",
    [
        (upkeep.archive_channels, CHANNELS, {}),
        (
            upkeep.archive_videos,
            VIDEOS,
            {"current_interval_hours": "int(current_interval_hours + 0.5)"},
        ),
        (upkeep.archive_timeseries, SNAPSHOTS, {"original_id": "id"}),
    ],
)
def test_archived_rows_match_live_rows(
    spark, warehouse, awkward_dir, query, live, changed
):
    archive = ARCHIVES[live]
    archived_df = query(spark, awkward_dir)
    expected_df = warehouse.read(live).withColumns(
        {name: expr(e) for name, e in changed.items()}
    )
    assert archived_df.columns == archive.columns
    assert_same_rows(
        archived_df.select(archive.columns[2:]), expected_df.select(archive.columns[2:])
    )
    assert set(values(archived_df, "archived_at")) == {NOW}
    assert (
        values(archived_df, "archive_id")[0]
        > values(warehouse.read(archive), "archive_id")[-1]
    )


def test_interrupted_delete_leaves_no_new_orphans(warehouse):
    def collect_orphans() -> set:
        tables = map(warehouse.read, (CHANNELS, VIDEOS, SNAPSHOTS))
        return set(find_orphan_rows(*tables).collect())

    def check_and_delete() -> None:
        assert collect_orphans() == initial_orphans
        deletion.delete_channels(warehouse, to_delete_df, NOW)

    initial_orphans = collect_orphans()
    to_delete_df = warehouse.read(CHANNELS).filter("channel_id < 'c5'")
    assert restart_until_done(check_and_delete)[1] == 4


def test_rollup_does_not_double_count_when_rows_arrive_before_restart(
    warehouse, awkward_dir
):
    for _ in range(2):
        maintenance.roll_up_snapshots(warehouse, up_to_id=500)
    with stopping_after_each_write(), pytest.raises(Stopped):
        maintenance.roll_up_snapshots(warehouse, up_to_id=1500)
    rollup_df = maintenance.roll_up_snapshots(warehouse).rows
    assert_same_rows(
        rollup_df, run_sql(awkward_dir, load_sql_definition("incremental_daily_rollup"))
    )


def test_replay_matches_sequential_runs(spark, warehouse, awkward_dir):
    run_times = RUNS[:4]
    responses_df = warehouse.read(RESPONSES).filter(col("run_at").isin(run_times))
    restart_until_done(lambda: polling.replay_poll_runs(warehouse, responses_df))
    sequential_warehouse = create_scratch_warehouse(spark, awkward_dir)
    for run_at in run_times:
        polling.collect_timeseries(sequential_warehouse, responses_df, run_at)
    for table in (VIDEOS, SNAPSHOTS):
        assert_same_rows(warehouse.read(table), sequential_warehouse.read(table))


def test_compaction_is_idempotent(warehouse, awkward_dir):
    for run_at in RUNS[:2]:
        maintenance.compact_timeseries(warehouse, run_at)
        assert_same_rows(
            warehouse.read(SNAPSHOTS),
            run_sql(awkward_dir, load_sql_definition("parts/readings")),
        )
