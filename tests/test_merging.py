"""Tests that jobs write only changed rows and complete despite concurrent commits."""

from collections.abc import Callable
from dataclasses import replace
from itertools import count

import pytest

from tests.rows import NOW, at, channel, columns, make_df, make_response, values, video
from tests.stops import restart_until_done
from tests.test_changed_input import make_poll_responses, uploads
from tests.test_jobs import parse_csv_records
from viewtrail.jobs import backfill, deletion, ingestion, merging, polling, seeding
from viewtrail.sources import warehouse as storage
from viewtrail.sources.warehouse import ConcurrentWriteError
from viewtrail.tables import CHANNELS, RESPONSES, SNAPSHOTS, VIDEOS

BASE_TABLES = {CHANNELS: [channel("c", uploads_playlist_id="p")], SNAPSHOTS: []}


@pytest.fixture
def meanwhile(monkeypatch) -> Callable:
    """Install a pre-commit `hook` that receives the path of each write to `table` by `jobs`."""

    def install_hook(
        hook: Callable[[str], object], jobs=("ingest", "queue_uploads"), table=VIDEOS
    ) -> None:
        original_save = storage._save

        def save_with_hook(write_fn: Callable, path: str, commit_fn: Callable) -> None:
            is_target_write = f"/{table.name}/" in path and any(
                f"-{job}_" in path for job in jobs
            )
            original_save(
                write_fn, path, lambda: (is_target_write and hook(path), commit_fn())
            )

        monkeypatch.setattr(storage, "_save", save_with_hook)

    return install_hook


def touch(warehouse, video_id: str) -> None:
    video_df = make_df(warehouse.spark, VIDEOS, [video(video_id)])
    warehouse.attempt("rival", NOW).upsert(VIDEOS, video_df)


@pytest.mark.parametrize("job", [ingestion.ingest_channels, ingestion.queue_uploads])
def test_ingestion_writes_only_changed_videos_after_concurrent_poll(
    spark, warehouse_of, meanwhile, job
):
    queue = [
        video(str(n), next_poll_at=NOW if n < 2 else at(days=1)) for n in range(100_000)
    ]
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: queue})
    responses_df = make_poll_responses(spark, ("0", 5, 5), ("1", 5, 5))
    meanwhile(
        lambda _: polling.collect_timeseries(warehouse, responses_df, at(minutes=5))
    )
    result = job(warehouse, uploads(spark, *"123456789", "new"), NOW)

    assert result.report.items() >= {("videos_upserted", 10), ("merges_redone", 1)}
    assert spark.read.parquet(warehouse.writes(VIDEOS)[-1].path).count() == 10
    assert result.rows.count() == 100_001
    subset_df = result.rows.filter("video_id IN ('0', '1', '2', 'new')")
    assert values(
        subset_df, "video_id", "next_poll_at", "current_interval_hours", "created_at"
    ) == [
        ("0", at(minutes=65), 1, at(days=-9)),
        ("1", NOW, 1, at(days=-9)),
        ("2", NOW, 6, at(days=-9)),
        ("new", NOW, 1, NOW),
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_merge_splits_into_ranges_after_repeated_conflicts(
    spark, warehouse_of, meanwhile, is_stopped
):
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: []})
    ids = [f"v{n}" for n in range(20)]
    writer_ids = count(1)

    def inject_conflict_on_large_write(path: str) -> None:
        if spark.read.parquet(path).count() > 15:
            next_version = int(path.rpartition("write=")[2][:8]) + 1
            conflict_path = f"{warehouse.output}/videos/write={next_version:08d}-upsert-rival{next(writer_ids)}"
            make_df(spark, VIDEOS, [video("other")]).write.parquet(conflict_path)

    def ingest() -> None:
        ingestion.queue_uploads(warehouse, uploads(spark, *ids), NOW)

    meanwhile(inject_conflict_on_large_write)
    restart_until_done(ingest) if is_stopped else ingest()
    range_paths = [
        write.path for write in warehouse.writes(VIDEOS) if "queue" in write.run
    ]
    assert (
        len(range_paths) == 2
        and sum(spark.read.parquet(path).count() for path in range_paths) == 20
    )
    assert values(warehouse.read(VIDEOS), "video_id") == sorted([*ids, "other"])


def test_merge_succeeds_after_concurrent_compaction(spark, warehouse_of, meanwhile):
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: []})
    pending_dfs = [make_df(spark, VIDEOS, [video("b")])]
    touch(warehouse, "a")
    compacting_table = replace(VIDEOS, max_pending_upserts=1)
    meanwhile(
        lambda _: pending_dfs
        and warehouse.attempt("rival", NOW).upsert(compacting_table, pending_dfs.pop())
    )
    result = ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
    assert values(result.rows, "video_id") == ["a", "b", "new"]


def test_merge_raises_after_max_consecutive_conflicts(
    spark, warehouse_of, meanwhile, monkeypatch
):
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: []})
    monkeypatch.setattr(merging, "MAX_CONFLICTS_IN_A_ROW", 3)
    meanwhile(lambda _: touch(warehouse, "a"))
    with pytest.raises(ConcurrentWriteError):
        ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
    assert values(warehouse.read(VIDEOS), "video_id") == ["a"]


def test_uploads_of_concurrently_deleted_channel_are_not_stored(
    spark, warehouse_of, meanwhile
):
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: [video("a")]})
    meanwhile(
        lambda _: deletion.delete_channels(
            warehouse, columns(spark, channel_id=["c"]), NOW
        )
    )
    with pytest.raises(ConcurrentWriteError):
        ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
    assert ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW).rows.isEmpty()


def make_concurrent_upsert(
    warehouse, table, rows: list[dict]
) -> Callable[[str], object]:
    """Return a hook that upserts `rows` on its first call only."""
    pending_dfs = [make_df(warehouse.spark, table, rows)]
    return lambda _: pending_dfs and warehouse.attempt("rival", NOW).upsert(
        table, pending_dfs.pop()
    )


def test_delete_during_upload_parsing_aborts_ingestion(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(BASE_TABLES | {VIDEOS: [video("a")]})
    original_admit = ingestion.admit

    def delete_and_admit(*args):
        deletion.delete_channels(warehouse, columns(spark, channel_id=["c"]), NOW)
        return original_admit(*args)

    monkeypatch.setattr(ingestion, "admit", delete_and_admit)
    with pytest.raises(ConcurrentWriteError, match="replaced videos"):
        ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
    assert warehouse.read(VIDEOS).isEmpty()


@pytest.mark.parametrize("is_replayed", [False, True])
def test_poll_preserves_concurrent_updates(spark, warehouse_of, meanwhile, is_replayed):
    concurrent_updates = [
        video("ahead", next_poll_at=at(hours=3)),
        video("redated", published_at=at(minutes=-90)),
        video("retired", status="archived", next_poll_at=None),
        video("titled", title="new"),
    ]
    ids = [row["video_id"] for row in concurrent_updates]
    warehouse = warehouse_of({VIDEOS: list(map(video, ids))})
    meanwhile(
        make_concurrent_upsert(warehouse, VIDEOS, concurrent_updates),
        ["poll", "replay_poll"],
    )
    responses_df = make_poll_responses(spark, *((video_id, 7, 0) for video_id in ids))
    if is_replayed:
        polling.replay_poll_runs(warehouse, responses_df)
    else:
        polling.collect_timeseries(warehouse, responses_df, NOW)

    assert values(warehouse.read(SNAPSHOTS), "video_id") == ids
    assert values(
        warehouse.read(VIDEOS), "video_id", "status", "next_poll_at", "title"
    ) == [
        ("ahead", "active", at(hours=3), None),
        ("redated", "active", at(minutes=15), None),
        ("retired", "archived", None, None),
        ("titled", "active", at(hours=1), "new"),
    ]


def make_lookup_responses(spark, ids: list[str]):
    items = [{"id": video_id, "snippet": {"title": "found"}} for video_id in ids]
    return make_df(
        spark, RESPONSES, [make_response("r", "backfill", "videos", ids, items)]
    )


def test_backfill_preserves_concurrent_poll_and_ingestion_updates(
    spark, warehouse_of, meanwhile
):
    warehouse = warehouse_of({VIDEOS: [video("a"), video("b")]})
    concurrent_updates = [
        video("a", next_poll_at=at(hours=1)),
        video("b", title="ingested"),
    ]
    meanwhile(
        make_concurrent_upsert(warehouse, VIDEOS, concurrent_updates), ["backfill"]
    )
    backfill.backfill_metadata(warehouse, make_lookup_responses(spark, ["a", "b"]), NOW)
    stored = values(warehouse.read(VIDEOS), "title", "next_poll_at")
    assert stored == [("found", at(hours=1)), ("ingested", NOW)]


def test_backfill_interrupted_between_ranges_resumes_with_same_candidates(
    spark, warehouse_of, meanwhile
):
    ids = [f"v{n:02}" for n in range(20)]
    warehouse = warehouse_of({VIDEOS: list(map(video, ids))})
    conflicting_ids = ["v18", "v19"]
    meanwhile(
        lambda _: conflicting_ids and touch(warehouse, conflicting_ids.pop()),
        ["backfill"],
    )
    range_paths = []

    def interrupt_before_last_range(path: str) -> None:
        if range_paths and ".to" not in path.rpartition("/")[2]:
            raise InterruptedError(range_paths.pop())
        if path.endswith(".to512"):
            range_paths.append(path)

    meanwhile(interrupt_before_last_range, ["backfill"])
    with pytest.raises(InterruptedError):
        backfill.backfill_metadata(
            warehouse, make_lookup_responses(spark, ids), NOW, limit=12
        )
    assert 0 < warehouse.read(VIDEOS).dropna(subset="title").count() < 12
    result = backfill.backfill_metadata(
        warehouse, make_lookup_responses(spark, ids), NOW, limit=12
    )
    assert values(result.rows, "video_id", "title") == [
        (video_id, "found") for video_id in ids[:12]
    ]
    assert values(warehouse.read(VIDEOS).dropna(subset="title"), "video_id") == ids[:12]


def test_seeding_writes_only_listed_channels(spark, warehouse_of, meanwhile):
    warehouse = warehouse_of({CHANNELS: [channel(str(n)) for n in range(1000)]})
    meanwhile(
        make_concurrent_upsert(warehouse, CHANNELS, [channel("1", video_count=9)]),
        ["upsert_seeds"],
        CHANNELS,
    )
    result = seeding.upsert_seeds(
        warehouse, parse_csv_records(spark, "1,t,,1,1,", "new,t,,1,1,"), NOW
    )
    assert spark.read.parquet(warehouse.writes(CHANNELS)[-1].path).count() == 2
    assert result.rows.count() == 1001
    seeded = values(result.rows.filter("title = 't'"), "channel_id", "video_count")
    assert seeded == [("1", 9), ("new", 0)]
