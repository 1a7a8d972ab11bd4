"""Incremental jobs process only affected data, and streams read only committed writes."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    NOW,
    make_arrow_table,
    at,
    channel,
    columns,
    make_statistics_item,
    make_df,
    message,
    make_response,
    make_snapshot,
    values,
    video,
)
from tests.stops import restart_until_done
from viewtrail.jobs import deletion, maintenance, polling
from viewtrail.streaming import channel_filters, channel_metrics, runner, snapshots
from viewtrail.tables import CHANNELS, MESSAGES, RESPONSES, SNAPSHOTS, VIDEOS


def last_write(warehouse, table) -> tuple[str, list[int]]:
    """Return the mode of a table's last write and the day of month of each of its partitions."""
    write = warehouse.writes(table)[-1]
    return write.mode, [
        partition_date.day for partition_date in warehouse.date_folders(write)
    ]


def append(warehouse, table, rows: list[dict]) -> None:
    warehouse.attempt("test", NOW).append(table, make_df(warehouse.spark, table, rows))


def corrupt_parquet_files(directory: str) -> None:
    for file in Path(directory.removeprefix("file:")).rglob("*.parquet"):
        file.write_text("made-up damage, which fails any scan that opens this file")


@pytest.fixture
def tracker(warehouse_of):
    """A warehouse with two channels, where `gone` has snapshots only on the 29th and 30th."""
    video_day_offsets = [("a", -3), ("gone", -2), ("a", -1), ("gone", -1)]
    return warehouse_of(
        {
            CHANNELS: [channel("a"), channel("gone")],
            VIDEOS: [video("a", "a"), video("gone", "gone")],
            SNAPSHOTS: [
                make_snapshot(n, video_id, at(days=offset), n)
                for n, (video_id, offset) in enumerate(video_day_offsets)
            ],
        }
    )


def test_poll_writes_only_polled_videos_and_skips_old_partitions(spark, warehouse_of):
    queued_videos = [
        video(str(n), next_poll_at=NOW if n < 10 else at(hours=1))
        for n in range(100_000)
    ]
    warehouse = warehouse_of(
        {VIDEOS: queued_videos, SNAPSHOTS: [make_snapshot(70, "0", at(days=-1), 1)]}
    )
    maintenance.compact_timeseries(warehouse, NOW)
    corrupt_parquet_files(warehouse.writes(SNAPSHOTS)[-1].path)
    video_ids = [str(n) for n in range(10)]
    responses = [
        make_response(
            "r",
            "poll",
            "videos",
            video_ids,
            [make_statistics_item(video_id, 5) for video_id in video_ids],
        )
    ]
    polling.collect_timeseries(warehouse, make_df(spark, RESPONSES, responses), NOW)

    assert spark.read.parquet(warehouse.writes(VIDEOS)[-1].path).count() == 10
    assert (
        warehouse.read(VIDEOS).groupBy("next_poll_at").count().first()["count"]
        == 100_000
    )
    assert values(warehouse.read(SNAPSHOTS, dates=[NOW.date()]), "id") == list(
        range(71, 81)
    )


def test_delete_rewrites_only_affected_partitions(spark, tracker):
    deletion.delete_channels(tracker, columns(spark, channel_id=["unknown"]), NOW)
    assert all(
        len(tracker.writes(table)) == 1 for table in (CHANNELS, VIDEOS, SNAPSHOTS)
    )

    maintenance.compact_timeseries(tracker, NOW)
    deletion.delete_channels(tracker, columns(spark, channel_id=["gone"]), NOW)
    assert last_write(tracker, SNAPSHOTS) == ("dates", [29, 30])
    superseded_paths = tracker.superseded(SNAPSHOTS)
    assert [path[-5:] for path in superseded_paths[1:]] == ["01-29", "01-30"]
    for path in superseded_paths:
        corrupt_parquet_files(path)
    append(tracker, SNAPSHOTS, [make_snapshot(4, "a", at(days=-2), 4)])
    assert values(tracker.read(SNAPSHOTS), "id") == [0, 2, 4]


def test_late_rows_and_compaction_skip_unaffected_rollup_partitions(
    tracker, monkeypatch
):
    rollup = replace(maintenance.DAILY_ROLLUP, max_pending_upserts=1)
    monkeypatch.setattr(maintenance, "DAILY_ROLLUP", rollup)
    maintenance.roll_up_snapshots(tracker)
    corrupt_parquet_files(
        tracker.date_folders(tracker.writes(rollup)[0])[at(days=-2).date()]
    )
    for row_id in (10, 20):
        append(
            tracker,
            SNAPSHOTS,
            [make_snapshot(row_id + n, "a", at(days=-3 * n), 9) for n in (0, 1)],
        )
        maintenance.roll_up_snapshots(tracker)
    _, *incremental_writes = tracker.writes(rollup)
    assert [write.mode for write in incremental_writes] == ["upsert", "dates", "upsert"]
    affected_dates = [at(days=-3).date(), NOW.date()]
    assert all(
        list(tracker.date_folders(write)) == affected_dates
        for write in incremental_writes
    )
    assert values(
        tracker.read(rollup, dates=affected_dates), "scrape_date", "snapshots"
    ) == [*zip(affected_dates, (3, 2))]


def test_small_upserts_are_compacted_without_rewriting_large_table(spark, warehouse_of):
    table = replace(VIDEOS, max_pending_upserts=2)
    warehouse = warehouse_of({VIDEOS: [video(str(n)) for n in range(20_000)]})
    for step, video_ids in enumerate(["01", "12", "23", "3", "4"]):
        updates_df = make_df(
            spark, VIDEOS, [video(video_id, title=str(step)) for video_id in video_ids]
        )
        assert warehouse.run("job", at(hours=step)).upsert(
            table, updates_df
        ).count() == len(video_ids)
    assert [write.mode for write in warehouse.live(VIDEOS)] == [
        "initial",
        "merged",
        "upsert",
    ]
    updated_videos_df = warehouse.read(VIDEOS).dropna(subset="title")
    assert values(updated_videos_df, "video_id", "title") == [(n, n) for n in "01234"]


def test_stream_reads_current_table_state_then_only_committed_appends(spark, tracker):
    def run_sessions_stream() -> list[tuple]:
        runner.tail_table(
            "sessions", SNAPSHOTS, tracker, snapshots.start_sessions, interval=None
        )
        return values(
            tracker.read(snapshots.TRACKING_SESSIONS), "video_id", "snapshots"
        )

    append(
        tracker,
        SNAPSHOTS,
        [make_snapshot(4, "gone", NOW, 1), make_snapshot(5, "a", at(days=-4), 1)],
    )
    deletion.delete_channels(tracker, columns(spark, channel_id=["gone"]), NOW)
    uncommitted_dir = Path(
        tracker.output, SNAPSHOTS.name, "write=00000009-append-stopped"
    )
    uncommitted_dir.mkdir()
    pq.write_table(
        make_arrow_table(SNAPSHOTS, [make_snapshot(6, "uncommitted", NOW, 1)]),
        uncommitted_dir / "0.parquet",
    )
    assert run_sessions_stream() == [("a", 1), ("a", 2)]

    append(tracker, SNAPSHOTS, [make_snapshot(7, "a", at(days=-2), 1)])
    maintenance.compact_timeseries(tracker, NOW)
    assert restart_until_done(run_sessions_stream)[0] == [("a", 4)]

    for path in tracker.superseded(SNAPSHOTS):
        corrupt_parquet_files(path)
    runner.tail_table(
        "trending", SNAPSHOTS, tracker, snapshots.start_trending, interval=None
    )
    assert values(tracker.read(snapshots.TRENDING_DAYS), "snapshots") == [1] * 4


@pytest.mark.parametrize(
    "start, output, expected",
    [
        (channel_filters.start_drop_late, channel_filters.ON_TIME_MESSAGES, range(12)),
        (
            channel_filters.start_deduplicate,
            channel_filters.DEDUPLICATED_MESSAGES,
            range(12),
        ),
        (
            channel_filters.start_tier_changes,
            channel_filters.TIER_CHANGES,
            range(1, 12),
        ),
        (channel_metrics.start_channel_metrics, channel_metrics.CHANNEL_METRICS, [0]),
    ],
)
def test_rate_limit_never_splits_multi_file_write_across_micro_batches(
    spark, warehouse_of, start, output, expected
):
    warehouse = warehouse_of({})
    messages = [
        message(n, "c", at(hours=n), subscriber_count=10 ** (n % 2 * 4))
        for n in range(12)
    ]
    for rows in (messages[:8], messages[8:]):
        warehouse.attempt("test", NOW).append(
            MESSAGES, make_df(spark, MESSAGES, rows).repartition(3)
        )
    runner.tail_table("job", MESSAGES, warehouse, start, interval=None, max_appends=1)
    assert values(warehouse.read(output), "processed_at") == [
        at(hours=n) for n in expected
    ]
