"""Tests for batch job outputs and reports, using small hand-verifiable datasets."""

import json
from decimal import Decimal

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
    make_response,
    make_snapshot,
    values,
    video,
)
from viewtrail.jobs import (
    backfill,
    deletion,
    extraction,
    ingestion,
    maintenance,
    polling,
    requests,
    rotation,
)
from viewtrail.jobs.common import RejectedRowsError
from viewtrail.jobs.seeding import check_seeds, copy_seeds, upsert_seeds
from viewtrail.jobs.trend_capture import capture_video_trends
from viewtrail.sources.seed_csv import parse_records_by_position
from viewtrail.tables import (
    CHANNEL_CORE_COLUMNS,
    CHANNELS,
    CHANNELS_ARCHIVE,
    CSV_LINES,
    RESPONSES,
    SNAPSHOTS,
    SNAPSHOTS_ARCHIVE,
    TRENDS,
    VIDEO_QUEUE_COLUMNS,
    VIDEOS,
    VIDEOS_ARCHIVE,
    VIDEOS_FULL_ARCHIVE,
    WATCH_LISTS,
    build_quarantine_table,
)


def parse_csv_records(spark, *lines):
    rows = [
        {"line_id": n, "file_name": "f", "csv_text": line}
        for n, line in enumerate(lines)
    ]
    return parse_records_by_position(make_df(spark, CSV_LINES, rows))


def read_quarantined(warehouse, table, field):
    rows = values(warehouse.read(build_quarantine_table(table)), "record", "problem")
    return [(json.loads(record)[field], error) for record, error in rows]


def test_extraction_creates_table_and_keeps_first_country(spark, warehouse_of):
    warehouse = warehouse_of({WATCH_LISTS: [{"list_id": 1, "channel_ids": " a ,,"}]})
    items = [
        make_statistics_item("a", 1) | {"snippet": {"country": "LK"}},
        make_statistics_item("a", 2) | {"snippet": {"country": "US"}},
        make_statistics_item("b", -1),
    ]
    responses = [
        make_response("r1", "extract", "channels", ["a", "b"], items),
        make_response(
            "r2",
            "extract",
            "channels",
            ["unwatched"],
            [make_statistics_item("unwatched", 1)],
        ),
    ]
    result = extraction.extract_to_table(
        warehouse, make_df(spark, RESPONSES, responses), NOW
    )
    stored = values(warehouse.read(CHANNELS), "channel_id", "country", "total_views")
    assert stored == [("a", "LK", 2)]
    assert read_quarantined(warehouse, CHANNELS, "channel_id") == [
        ("b", "total_views: counter_range")
    ]
    assert result.report == {"records_upserted": 2, "records_rejected": 1}


@pytest.mark.parametrize(
    "job, title, country",
    [(ingestion.ingest_channels, None, None), (ingestion.queue_uploads, "kept", "LK")],
)
def test_reingesting_deleted_video_reactivates_it(
    spark, warehouse_of, job, title, country
):
    deleted_video = video("v", status="deleted", next_poll_at=None, title="kept")
    warehouse = warehouse_of(
        {
            CHANNELS: [channel("c", uploads_playlist_id="x?list=p ", country="LK")],
            VIDEOS: [deleted_video],
        }
    )
    playlist_items = [
        {"snippet": {"resourceId": {"videoId": video_id}}} for video_id in ("v", "new")
    ]
    responses = [
        make_response("r1", "ingest", "channels", ["c"], [{"id": "c"}]),
        make_response("r2", "ingest", "playlistItems", ["p"], playlist_items),
    ]
    result = job(warehouse, make_df(spark, RESPONSES, responses), NOW)
    state_columns = [
        "video_id",
        "status",
        "next_poll_at",
        "current_interval_hours",
        "title",
    ]
    assert values(warehouse.read(VIDEOS), *state_columns) == [
        ("new", "active", NOW, 1, None),
        ("v", "active", NOW, 6, title),
    ]
    assert values(warehouse.read(CHANNELS), "country") == [country]
    assert result.report["videos_upserted"] == 2


def test_only_valid_responses_mark_videos_deleted(spark, warehouse_of):
    ids = ["young", "again", "negative", "gone", "emptied", "refused", "cut", "unsent"]
    warehouse = warehouse_of(
        {
            VIDEOS: [video(video_id, published_at=at(hours=-1)) for video_id in ids],
            SNAPSHOTS: [make_snapshot(41, "again", NOW, 1)],
        }
    )
    items = [
        make_statistics_item("young", 5),
        make_statistics_item("again", 6),
        make_statistics_item("negative", -1),
        make_statistics_item("unsent", 1),
    ]
    responses = [
        make_response("r1", "poll", "videos", ids[:4], items),
        make_response("r2", "poll", "videos", ["emptied"], [], body="{}"),
        make_response("r3", "poll", "videos", ["refused"], [], http_status=403),
        # Simulate a truncated response body.
        make_response("r4", "poll", "videos", ["cut"], [], body='{"items": []'),
    ]
    result = polling.collect_timeseries(
        warehouse, make_df(spark, RESPONSES, responses), NOW
    )

    assert result.report == {"polled": 2, "rejected": 1, "deleted": 2, "pending": 3}
    assert dict(values(warehouse.read(VIDEOS), "video_id", "next_poll_at")) == {
        **dict.fromkeys(["young", "again"], at(seconds=298.8)),
        **dict.fromkeys(["gone", "emptied"]),
        **dict.fromkeys(["negative", "refused", "cut", "unsent"], NOW),
    }
    stored = values(warehouse.read(SNAPSHOTS), "id", "video_id", "view_count")
    assert stored == [(41, "again", 1), (42, "young", 5)]
    assert read_quarantined(warehouse, SNAPSHOTS, "video_id") == [
        ("negative", "negative_counter")
    ]


def test_backfill_respects_limit_and_records_failures(spark, warehouse_of):
    warehouse = warehouse_of({VIDEOS: [video("0", title=""), *map(video, "abcd")]})
    items = [
        {"id": i, "snippet": {"title": t}}
        for i, t in zip("0abd", ["x", "A", "B" * 256, "D"])
    ]
    responses_df = make_df(
        spark, RESPONSES, [make_response("r", "backfill", "videos", [], items)]
    )
    result = backfill.backfill_metadata(warehouse, responses_df, NOW, limit=3)
    assert values(result.rows, "video_id", "outcome") == [
        ("a", "updated"),
        ("b", "rejected"),
        ("c", "failed"),
    ]
    assert values(warehouse.read(VIDEOS), "title") == ["", "A", None, None, None]
    assert values(warehouse.read(backfill.BACKFILL_FAILURES), "video_id") == ["c"]
    assert read_quarantined(warehouse, VIDEOS, "video_id") == [
        ("b", "title: max_length")
    ]


def test_each_trend_capture_appends_once_with_new_ids(spark, warehouse_of):
    warehouse = warehouse_of({WATCH_LISTS: [{"list_id": 1, "channel_ids": "c,c"}]})
    channel_item = {"contentDetails": {"relatedPlaylists": {"uploads": "p"}}}
    snippet = {
        "publishedAt": "2024-01-01T00:00:00Z",
        "thumbnails": {"maxres": {}, "high": {"url": "h"}},
    }
    responses = [
        make_response("r1", "trends", "channels", ["c"], [channel_item]),
        make_response(
            "r2",
            "trends",
            "playlistItems",
            ["p"],
            [{"contentDetails": {"videoId": "v"}}],
        ),
        make_response(
            "r3", "trends", "videos", ["v"], [{"id": "v", "snippet": snippet}]
        ),
    ]
    for run_time in (NOW, NOW, at(hours=6)):
        result = capture_video_trends(
            warehouse, make_df(spark, RESPONSES, responses), run_time, "Music"
        )
    assert result.report == {"inserted": 2, "rejected": 0, "captured_at": at(hours=6)}
    rows = values(
        warehouse.read(TRENDS), "id", "captured_at", "project_category", "thumbnail_url"
    )
    assert len({row[0] for row in rows}) == 4
    assert [row[1:] for row in rows] == [(NOW, "Music", "")] * 2 + [
        (at(hours=6), "Music", "")
    ] * 2


def test_malformed_responses_are_quarantined_once(spark, warehouse_of):
    warehouse = warehouse_of({})
    html_response = make_response(
        "html", "poll", "videos", [], [], body="<html>made up</html>"
    )
    responses = [
        html_response,
        html_response,
        html_response | {"request_id": "error", "http_status": 502},
    ]
    requests.check_responses(warehouse, make_df(spark, RESPONSES, responses), NOW)
    assert read_quarantined(warehouse, RESPONSES, "body") == [
        (html_response["body"], "unreadable_body")
    ]


def test_only_last_request_batch_is_partial(warehouse_of):
    warehouse = warehouse_of(
        {CHANNELS: [channel(f"{n:03}", uploads_playlist_id="p") for n in range(101)]}
    )
    batches = values(
        requests.plan_requests(warehouse, NOW).rows, "batch_no", "id_count", "ids"
    )
    assert [batch[:2] for batch in batches] == [(1, 50), (2, 50), (3, 1)]
    assert ",".join(batch[2] for batch in batches) == ",".join(
        f"{n:03}" for n in range(101)
    )


@pytest.mark.parametrize("job", [copy_seeds, upsert_seeds, rotation.rotate_channels])
def test_strict_mode_fails_before_any_write(spark, warehouse_of, tmp_path, job):
    warehouse = warehouse_of({CHANNELS: [channel("a")]})
    with pytest.raises(RejectedRowsError, match="bad_counter"):
        job(
            warehouse,
            parse_csv_records(spark, "b,t,,1,1,", "c,t,,1.5,1,"),
            NOW,
            strict=True,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["channel_stats.parquet"]


def test_rejected_records_are_quarantined_verbatim(spark, warehouse_of):
    warehouse = warehouse_of({CHANNELS: [channel("a")]})
    copy_seeds(
        warehouse,
        parse_csv_records(spark, "a,t,,1,1,", "b,,,1,1,", "b,x,,1,1,", "b,y,,1,1,"),
        NOW,
    )
    check_seeds(
        warehouse, parse_csv_records(spark, *["b,t,,1,1,"] * 4, " ,t,,1,1,"), NOW
    )
    assert read_quarantined(warehouse, CHANNELS, "csv_text") == [
        ("a,t,,1,1,", "duplicate_key"),
        ("b,,,1,1,", "channel_title: not_null"),
        ("b,y,,1,1,", "duplicate_key"),
        (" ,t,,1,1,", "empty_id"),
    ]


def test_copy_seeds_loads_new_file_but_skips_retry_at_same_timestamp(
    spark, warehouse_of
):
    warehouse = warehouse_of({})
    for line in ("a,t,,1,1,", "b,t,,1,1,", "a,t,,1,1,"):
        assert (
            copy_seeds(warehouse, parse_csv_records(spark, line), NOW).report[
                "inserted"
            ]
            == 1
        )
    assert values(warehouse.read(CHANNELS), "channel_id") == ["a", "b"]


def test_rotation_archives_all_rows_and_resets_tables(spark, warehouse_of):
    intervals = ["0.08", "0.25", "0.50", "2.50"]
    existing_archive_row = channel("old") | {
        "archive_id": 70,
        "archived_at": at(days=-99),
    }
    warehouse = warehouse_of(
        {
            CHANNELS: [channel("a", channel_description="forgotten")],
            VIDEOS: [
                video(n, current_interval_hours=Decimal(n), title="t")
                for n in intervals
            ],
            SNAPSHOTS: [make_snapshot(5, "unknown", NOW, -1)],
            CHANNELS_ARCHIVE: [existing_archive_row],
        }
    )
    result = rotation.rotate_channels(
        warehouse, parse_csv_records(spark, "a,t,,1,1,"), NOW, lossless=True
    )

    assert result.report["rows_archived"] == {
        "channel_stats": 1,
        "videos": 4,
        "view_timeseries": 1,
    }
    assert values(warehouse.read(CHANNELS), "channel_id", "channel_description") == [
        ("a", None)
    ]
    assert warehouse.read(VIDEOS).isEmpty() and warehouse.read(SNAPSHOTS).isEmpty()
    archived = values(
        warehouse.read(CHANNELS_ARCHIVE), "archive_id", "channel_id", "archived_at"
    )
    assert [row[1:] for row in archived] == [("old", at(days=-99)), ("a", NOW)]
    assert values(warehouse.read(VIDEOS_ARCHIVE), "current_interval_hours") == [
        0,
        0,
        1,
        3,
    ]
    assert values(warehouse.read(VIDEOS_FULL_ARCHIVE), "title") == ["t"] * 4
    assert values(warehouse.read(SNAPSHOTS_ARCHIVE), "original_id", "view_count") == [
        (5, -1)
    ]


def test_dry_run_writes_nothing_and_first_rotation_archives_nothing(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of({})
    seeds_df = parse_csv_records(spark, "a,t,,1,1,")
    assert (
        rotation.rotate_channels(warehouse, seeds_df, NOW, dry_run=True).rows.count()
        == 1
    )
    assert not any(tmp_path.iterdir())
    assert (
        rotation.rotate_channels(warehouse, seeds_df, NOW).report["channels_loaded"]
        == 1
    )
    assert not warehouse.writes(CHANNELS_ARCHIVE)


def test_cascading_channel_delete_preserves_existing_orphans(spark, warehouse_of):
    warehouse = warehouse_of(
        {
            CHANNELS: [channel("gone"), channel("kept")],
            VIDEOS: [
                video(channel_id[0], channel_id)
                for channel_id in ("gone", "kept", "unknown")
            ],
            SNAPSHOTS: [
                make_snapshot(n, video_id, NOW, 1) for n, video_id in enumerate("ggkux")
            ],
        }
    )
    delete_ids_df = columns(spark, channel_id=["gone", "gone", "unknown"])
    assert deletion.delete_channels(warehouse, delete_ids_df, NOW).rows.collect() == [
        ("gone", 1, 2)
    ]
    assert values(warehouse.read(CHANNELS), "channel_id") == ["kept"]
    assert values(warehouse.read(VIDEOS), "video_id") == ["k", "u"]
    assert values(warehouse.read(SNAPSHOTS), "video_id") == ["k", "u", "x"]


def test_upgrade_handles_mixed_legacy_and_current_schemas(warehouse_of, tmp_path):
    cases = (
        (CHANNELS, CHANNEL_CORE_COLUMNS, channel("old"), channel("new", title="given")),
        (
            VIDEOS,
            VIDEO_QUEUE_COLUMNS,
            video("1", "old"),
            video("2", "old", title="t", tags=["a"]),
        ),
    )
    for table, legacy_columns, legacy_row, current_row in cases:
        (table_dir := tmp_path / f"{table.name}.parquet").mkdir()
        pq.write_table(
            make_arrow_table(table, [legacy_row]).select(legacy_columns),
            table_dir / "0.parquet",
        )
        pq.write_table(make_arrow_table(table, [current_row]), table_dir / "1.parquet")
    warehouse = warehouse_of({})
    for run_time in (NOW, at(days=1)):
        result_df = maintenance.upgrade_tables(warehouse, run_time).rows
        assert values(result_df, "title", "tracked_videos", "untitled_videos") == [
            ("given", 0, 0),
            ("title of old", 2, 1),
        ]
    assert values(warehouse.read(VIDEOS), "tags") == [["a"], None]
