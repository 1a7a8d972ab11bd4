"""Tests for import, restore and feed jobs. Derby runs in the test process and opens no port."""

import json
from pathlib import Path

import pytest

from tests.rows import (
    NOW,
    at,
    channel,
    make_df,
    message,
    make_response,
    make_snapshot,
    values,
    video,
)
from tests.stops import Stopped, restart_until_done
from tests.test_jobs import parse_csv_records
from viewtrail import cli
from viewtrail.jobs import feed, recovery, rotation
from viewtrail.plans.common import blank
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import (
    CHANNELS,
    MESSAGES,
    RESPONSES,
    SNAPSHOTS,
    VIDEOS,
    WATCH_LISTS,
)

TRACKER_TABLES = {
    CHANNELS: [channel("c"), channel("bad", total_views=-1)],
    VIDEOS: [video("v", title="lost in the archive"), video("orphan", "bad")],
    SNAPSHOTS: [
        make_snapshot(9, "v", NOW, 5),
        make_snapshot(4, "v", NOW, -1),
        make_snapshot(7, "orphan", NOW, 1),
    ],
}


@pytest.fixture
def database_url(monkeypatch, tmp_path) -> str:
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    monkeypatch.setenv(cli.DATABASE_URL_VARIABLE, url)
    return url


def test_interrupted_import_writes_each_row_once_and_cascades_rejections(
    spark, warehouse_of
):
    source = {
        table: make_df(spark, table, rows) for table, rows in TRACKER_TABLES.items()
    }
    target = blank(spark)
    result, restarts = restart_until_done(
        lambda: recovery.import_history(source, target)
    )
    assert restarts == 6
    assert [tuple(counts.values()) for counts in result.report.values()] == [
        (1, 1),
        (1, 1),
        (1, 2),
    ]
    assert values(target.read(SNAPSHOTS), "id") == [9]
    assert values(result.rows.filter("outcome = 'no_parent'"), "owner_id") == [
        "bad",
        "orphan",
    ]
    with pytest.raises(ValueError, match="already holds"):
        recovery.import_history(source, warehouse_of(TRACKER_TABLES))


def test_imports_history_from_database(
    spark, warehouse_of, database_url, tmp_path, capsys
):
    source = warehouse_of(
        {table: TRACKER_TABLES[table] for table in (CHANNELS, VIDEOS)}
    )
    history_df = make_df(spark, SNAPSHOTS, TRACKER_TABLES[SNAPSHOTS])
    DatabaseTable(database_url, "history").replace(
        history_df.withColumnRenamed("id", "ID")
    )
    path_args = ["--input", source.output, "--output", str(tmp_path / "new")]
    cli.main(["import", *path_args, "--snapshots-table", "history"])
    assert json.loads(capsys.readouterr().out)[SNAPSHOTS.name] == {
        "imported": 1,
        "quarantined": 2,
    }
    assert values(
        Warehouse(spark, tmp_path / "new").read(SNAPSHOTS), "id", "scraped_at"
    ) == [(9, NOW)]


def test_interrupted_restore_reverts_rotation(spark, warehouse_of):
    warehouse = warehouse_of(TRACKER_TABLES)
    target = blank(spark)
    rotation.rotate_channels(warehouse, parse_csv_records(spark, "x,t,,1,1,"), NOW)
    result, restarts = restart_until_done(
        lambda: recovery.restore_rotation(warehouse, target, NOW)
    )
    assert restarts == 3 and list(result.report["rows_restored"].values()) == [2, 2, 3]
    assert values(target.read(SNAPSHOTS), "id", "view_count") == [
        (1, -1),
        (2, 1),
        (3, 5),
    ]
    assert values(target.read(VIDEOS), "video_id", "title") == [
        ("orphan", None),
        ("v", None),
    ]
    with pytest.raises(ValueError, match="already holds"):
        recovery.restore_rotation(warehouse, warehouse, NOW)


def test_spurious_zeros_are_forward_filled_with_last_positive_value(warehouse_of):
    rows = [
        make_snapshot(9 - n, "v", at(days=n), views)
        for n, views in enumerate([0, 9, 0, -1, 7])
    ]
    result = recovery.repair_timeseries(warehouse_of({SNAPSHOTS: rows}))
    actual = values(result.rows, "scraped_at", "view_count", "repaired")
    assert [row[1:] for row in actual] == [(0, 0), (9, 0), (9, 1), (9, 1), (7, 0)]
    assert list(result.report["values_repaired"].values()) == [2, 0, 0]


def test_replayed_feed_batch_adds_no_database_rows(spark, database_url, monkeypatch):
    warehouse = blank(spark)
    target = DatabaseTable(database_url, "metrics")
    watch_lists_df = make_df(spark, WATCH_LISTS, [{"list_id": 1, "channel_ids": "a"}])
    items = [{"id": "a"}, {"id": "b"}, {"id": "a"}]
    responses_df = make_df(
        spark, RESPONSES, [make_response("r", "extract", "channels", ["a"], items)]
    )
    batches = []
    original_append_new = DatabaseTable.append_new

    def append_and_fail_once(*args) -> None:
        batches.append(original_append_new(*args))
        if len(batches) == 1:
            raise Stopped

    monkeypatch.setattr(DatabaseTable, "append_new", append_and_fail_once)
    result, _ = restart_until_done(
        lambda: feed.run_channel_feed(
            warehouse, watch_lists_df, responses_df, NOW, target=target
        )
    )
    assert len(batches) == 2 and result.report == {
        "messages_published": 3,
        "rows_appended": 0,
    }
    assert values(result.rows, "channel_id", "processed_at") == [("a", NOW), ("b", NOW)]


def test_metrics_stream_writes_to_database_table(spark, warehouse_of, database_url):
    warehouse_dir = warehouse_of({MESSAGES: [message(1, "a", NOW)]}).output
    cli.main(
        ["metrics", "--input", warehouse_dir, "--until-done", "--to-table", "metrics"]
    )
    assert values(DatabaseTable(database_url, "metrics").read(spark), "channel_id") == [
        "a"
    ]
    assert not Path(warehouse_dir, "channel_metrics").exists()
