"""Test that jobs lose no rows when their input changes mid-run or before a restart."""

import pytest

from tests.rows import (
    NOW,
    at,
    channel,
    make_statistics_item,
    make_df,
    make_response,
    make_snapshot,
    values,
    video,
)
from tests.stops import Stopped, stopping_after_each_write
from tests.test_jobs import read_quarantined, parse_csv_records
from viewtrail.jobs import extraction, ingestion, polling, rotation
from viewtrail.tables import (
    CHANNELS,
    CHANNELS_ARCHIVE,
    MESSAGES,
    RESPONSES,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    VIDEOS,
    VIDEOS_ARCHIVE,
    WATCH_LISTS,
)


def make_poll_responses(spark, *polls: tuple):
    """Build one successful response for each (video id, views, minutes after NOW) tuple."""
    rows = [
        make_response(
            f"{v}{minutes}",
            "poll",
            "videos",
            [v],
            [make_statistics_item(v, views)],
            run_at=at(minutes=minutes),
        )
        for v, views, minutes in polls
    ]
    return make_df(spark, RESPONSES, rows)


def stop_after(writes: int, job) -> None:
    for _ in range(writes):
        with stopping_after_each_write(), pytest.raises(Stopped):
            job()


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_restarted_poll_processes_late_responses(spark, warehouse_of, writes):
    warehouse = warehouse_of(
        {VIDEOS: [video(name) for name in ("a", "b", "bad", "worse")]}
    )
    early = [("a", 1, 0), ("bad", -1, 0)]
    late = [("b", 2, 0), ("worse", -2, 0)]
    stop_after(
        writes,
        lambda: polling.collect_timeseries(
            warehouse, make_poll_responses(spark, *early), NOW
        ),
    )
    result = polling.collect_timeseries(
        warehouse, make_poll_responses(spark, *early, *late), NOW
    )

    assert result.report == {"polled": 2, "rejected": 2, "deleted": 0, "pending": 0}
    for df in (warehouse.read(SNAPSHOTS), result.rows.filter("outcome = 'polled'")):
        assert values(df, "video_id", "view_count") == [("a", 1), ("b", 2)]
    assert values(warehouse.read(VIDEOS), "next_poll_at") == [
        NOW,
        NOW,
        at(hours=1),
        at(hours=1),
    ]
    assert [row[0] for row in read_quarantined(warehouse, SNAPSHOTS, "video_id")] == [
        "bad",
        "worse",
    ]


def test_poll_with_different_policy_writes_its_own_snapshots(spark, warehouse_of):
    warehouse = warehouse_of({VIDEOS: [video("a"), video("b", status="archived")]})
    responses_df = make_poll_responses(spark, ("a", 1, 0), ("b", 2, 0))
    for policy in (polling.STANDARD_POLICY, polling.TWO_TIER_POLICY):
        assert (
            polling.collect_timeseries(warehouse, responses_df, NOW, policy).report[
                "polled"
            ]
            == 1
        )
    assert values(warehouse.read(SNAPSHOTS), "id", "video_id") == [(1, "a"), (2, "b")]


def test_replay_applies_late_responses_and_skips_unchanged_runs(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of({VIDEOS: [video(name) for name in ("a", "b", "bad")]})
    initial_polls = [("a", 1, 0), ("bad", -1, 0), ("a", 2, 60), ("bad", -2, 60)]
    polling.replay_poll_runs(warehouse, make_poll_responses(spark, *initial_polls))

    steps = []
    original_replay_step = polling._replay_step
    monkeypatch.setattr(polling, "RUNS_PER_REPLAY_STEP", 1)
    monkeypatch.setattr(
        polling,
        "_replay_step",
        lambda *args: steps.append(args[2]) or original_replay_step(*args),
    )
    result = polling.replay_poll_runs(
        warehouse,
        make_poll_responses(spark, *initial_polls, ("b", 3, 60), ("a", 4, 120)),
    )

    assert steps == [[at(hours=1)], [at(hours=2)]] and result.report["polled"] == 2
    assert values(warehouse.read(SNAPSHOTS), "id", "view_count") == [
        (n, n) for n in range(1, 5)
    ]
    assert [row[0] for row in read_quarantined(warehouse, SNAPSHOTS, "view_count")] == [
        -1,
        -2,
    ]


def test_malformed_body_does_not_mark_video_deleted(spark, warehouse_of):
    warehouse = warehouse_of({VIDEOS: [video("a")]})
    # Synthetic response bodies with trailing text after the first JSON object.
    bodies = ['{"kind":"x"},"items":[{"id":"a"}]', '{},"complete":true} junk']
    responses = [
        make_response(body, "poll", "videos", ["a"], [], body=body) for body in bodies
    ]
    result = polling.collect_timeseries(
        warehouse, make_df(spark, RESPONSES, responses), NOW
    )
    assert values(result.rows, "outcome", "status") == [("pending", "active")]


@pytest.mark.parametrize("writes", [1, 2, 3, 4, 5, 6])
def test_restarted_rotation_archives_intervening_poll_and_loads_corrected_records(
    spark, warehouse_of, writes
):
    warehouse = warehouse_of(
        {
            CHANNELS: [channel("c")],
            VIDEOS: [video("v")],
            SNAPSHOTS: [make_snapshot(1, "v", at(days=-1), 1)],
        }
    )
    stop_after(
        writes,
        lambda: rotation.rotate_channels(
            warehouse, parse_csv_records(spark, "x,t,,1,1,"), NOW
        ),
    )
    poll_result = polling.collect_timeseries(
        warehouse, make_poll_responses(spark, ("v", 2, 5)), at(minutes=5)
    )
    result = rotation.rotate_channels(
        warehouse, parse_csv_records(spark, "y,t,,1,1,"), NOW
    )

    snapshot_count = 1 + poll_result.report["polled"]
    assert snapshot_count == (2 if writes < 5 else 1)
    assert (
        values(warehouse.read(SNAPSHOTS_ARCHIVE), "original_id")
        == [1, 2][:snapshot_count]
    )
    last_polled_at = at(minutes=5) if writes < 5 else None
    assert values(warehouse.read(VIDEOS_ARCHIVE), "last_polled_at") == [last_polled_at]
    assert values(warehouse.read(CHANNELS_ARCHIVE), "channel_id") == ["c"]
    assert values(warehouse.read(CHANNELS), "channel_id") == ["y"]
    assert warehouse.read(VIDEOS).isEmpty() and warehouse.read(SNAPSHOTS).isEmpty()
    assert list(result.report["rows_archived"].values()) == [1, 1, snapshot_count]


def test_rotation_requires_valid_records_and_rerun_preserves_later_writes(
    spark, warehouse_of
):
    warehouse = warehouse_of({CHANNELS: [channel("c")]})
    records = parse_csv_records(spark, "x,t,,1,1,")
    with pytest.raises(ValueError, match="no record is valid"):
        rotation.rotate_channels(warehouse, parse_csv_records(spark, "x;t;;1;1;"), NOW)
    first_result = rotation.rotate_channels(warehouse, records, NOW)
    warehouse.replace(VIDEOS, make_df(spark, VIDEOS, [video("v", "x")]))
    assert (
        rotation.rotate_channels(warehouse, records, NOW).report == first_result.report
    )
    assert values(warehouse.read(VIDEOS), "video_id") == ["v"]


def uploads(spark, *video_ids: str):
    items = [
        {"snippet": {"resourceId": {"videoId": video_id}}} for video_id in video_ids
    ]
    return make_df(
        spark,
        RESPONSES,
        [make_response(video_ids[-1], "ingest", "playlistItems", ["p"], items)],
    )


def test_poll_with_concurrent_ingestion_loses_no_updates(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(
        {CHANNELS: [channel("c", uploads_playlist_id="p")], VIDEOS: [video("a")]}
    )
    responses_df = make_poll_responses(spark, ("a", 1, 0))
    original_store = polling._store_states

    def ingest_and_store(*args) -> None:
        ingestion.queue_uploads(warehouse, uploads(spark, "new"), NOW)
        original_store(*args)

    monkeypatch.setattr(polling, "_store_states", ingest_and_store)
    polling.collect_timeseries(warehouse, responses_df, NOW)
    ingestion.queue_uploads(warehouse, uploads(spark, "new", "late"), NOW)
    queue = values(warehouse.read(VIDEOS), "video_id", "next_poll_at")
    assert queue == [("a", at(hours=1)), ("late", NOW), ("new", NOW)]
    assert values(warehouse.read(SNAPSHOTS), "video_id") == ["a"]


def test_extraction_rerun_publishes_only_new_responses(spark, warehouse_of):
    warehouse = warehouse_of({WATCH_LISTS: [{"list_id": 1, "channel_ids": "a,b"}]})
    for ids in ("a", "ab", "ab"):
        responses = [
            make_response(cid, "extract", "channels", [cid], [{"id": cid}])
            for cid in ids
        ]
        result = extraction.extract_to_messages(
            warehouse, make_df(spark, RESPONSES, responses), NOW
        )
        assert result.report == {"messages_published": len(ids)}
    assert values(warehouse.read(MESSAGES), "message_id", "message_key") == [
        (1, b"a"),
        (2, b"b"),
    ]
