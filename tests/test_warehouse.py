from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.rows import NOW, at, channel, make_df, make_snapshot, values
from viewtrail.sources import warehouse as storage
from viewtrail.sources.warehouse import ConcurrentWriteError, Warehouse
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS


def channels(spark, *ids, **overrides):
    return make_df(
        spark, CHANNELS, [channel(channel_id, **overrides) for channel_id in ids]
    )


def test_missing_table_raises_unless_missing_ok(warehouse_of):
    warehouse = warehouse_of({})
    with pytest.raises(FileNotFoundError, match="videos"):
        warehouse.read(VIDEOS)
    assert warehouse.read(VIDEOS, missing_ok=True).columns == VIDEOS.columns


def test_run_has_idempotent_writes_and_snapshot_isolated_reads(spark, warehouse_of):
    warehouse = warehouse_of({CHANNELS: [channel("a")]})
    for channel_id in ("b", "ignored"):
        run = warehouse.run("job", NOW)
        assert values(
            run.append(CHANNELS, channels(spark, channel_id)), "channel_id"
        ) == ["b"]
        assert values(run.read(CHANNELS), "channel_id") == ["a"]
    assert values(warehouse.read(CHANNELS), "channel_id") == ["a", "b"]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, warehouse_of):
    warehouse = warehouse_of({CHANNELS: [channel("a")]})
    run = warehouse.run("job", NOW)
    failing_df = warehouse.read(CHANNELS).withColumn("title", raise_error("channel_id"))
    with pytest.raises(PySparkException):
        run.replace(CHANNELS, failing_df)
    assert values(warehouse.read(CHANNELS), "channel_id") == ["a"]
    run.replace(CHANNELS, channels(spark, "b"))
    assert values(warehouse.read(CHANNELS), "channel_id") == ["b"]
    assert [Path(path).name for path in warehouse.superseded(CHANNELS)] == [
        "channel_stats.parquet"
    ]


def test_append_survives_concurrent_overwrite_and_conflicts_with_stale_overwrite(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of({CHANNELS: [channel("a")]})
    original_save = storage._save
    slow_run = warehouse.run("slow", NOW)
    stale_run = warehouse.run("stale", NOW)
    stale_df = stale_run.read(CHANNELS)

    def append_and_save(*args: object) -> None:
        monkeypatch.undo()
        warehouse.run("quick", NOW).append(CHANNELS, channels(spark, "b"))
        original_save(*args)

    monkeypatch.setattr(storage, "_save", append_and_save)
    slow_run.replace(CHANNELS, slow_run.read(CHANNELS))
    with pytest.raises(ConcurrentWriteError):
        stale_run.replace(CHANNELS, stale_df)
    assert values(warehouse.read(CHANNELS), "channel_id") == ["a", "b"]


def test_output_directory_overlays_input_without_modifying_it(
    spark, warehouse_of, tmp_path
):
    base = warehouse_of({CHANNELS: [channel("a")]})
    overlay = Warehouse(spark, base.output, tmp_path / "out put")
    overlay.run("job", NOW).append(CHANNELS, channels(spark, "b"))
    assert values(overlay.read(CHANNELS), "channel_id") == ["a", "b"]
    assert values(base.read(CHANNELS), "channel_id") == ["a"]


def test_last_upsert_wins_before_and_after_compaction(spark, warehouse_of):
    table = replace(CHANNELS, max_pending_upserts=2)
    warehouse = warehouse_of({CHANNELS: [channel("a"), channel("b")]})
    expected = {"a": 100, "b": 100}
    for step, ids in enumerate(["ac", "cd", "a", "d"]):
        warehouse.run("job", at(hours=-step)).upsert(
            table, channels(spark, *ids, total_views=step)
        )
        expected |= dict.fromkeys(ids, step)
        actual = values(warehouse.read(CHANNELS), "channel_id", "total_views")
        assert actual == sorted(expected.items())
    modes = [write.mode for write in warehouse.writes(CHANNELS)]
    assert modes == ["initial", "upsert", "upsert", "replace", "upsert", "upsert"]


def test_ids_are_not_reused_after_rows_are_deleted(spark, warehouse_of):
    warehouse = warehouse_of({SNAPSHOTS: [make_snapshot(7, "v", NOW, 1)]})
    empty_df = make_df(spark, SNAPSHOTS, [])
    warehouse.run("rotate", NOW).replace(SNAPSHOTS, empty_df)
    poll_run = warehouse.run("poll", NOW)
    poll_run.append(
        SNAPSHOTS, make_df(spark, SNAPSHOTS, [make_snapshot(8, "v", NOW, 1)])
    )
    warehouse.run("poll", at(minutes=5)).append(SNAPSHOTS, empty_df)
    assert poll_run.last_id(SNAPSHOTS) == 7
    assert warehouse.run("poll", at(minutes=10)).last_id(SNAPSHOTS) == 8


def test_date_filter_prunes_partitions(spark, warehouse_of):
    warehouse = warehouse_of(
        {
            SNAPSHOTS: [
                make_snapshot(1, "v", NOW, 1),
                make_snapshot(2, "v", at(days=1), 1),
            ]
        }
    )
    late_and_new_rows = [
        make_snapshot(3, "v", at(seconds=-1), 1),
        make_snapshot(4, "v", at(hours=23), 1),
    ]
    warehouse.run("job", NOW).append(
        SNAPSHOTS, make_df(spark, SNAPSHOTS, late_and_new_rows)
    )
    (pruned_file,) = Path(warehouse.output).glob(
        "view_timeseries/*/scrape_date=2024-01-30/*.parquet"
    )
    pruned_file.write_text("made-up damage, which fails any scan that opens this file")
    assert values(warehouse.read(SNAPSHOTS, dates=[NOW.date()]), "id") == [1, 4]
