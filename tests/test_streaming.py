"""Test that streaming output is independent of micro-batch boundaries and restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    NOW,
    make_arrow_table,
    at,
    channel,
    make_df,
    message,
    make_response,
    make_snapshot,
    values,
)
from tests.stops import restart_until_done
from viewtrail.jobs.extraction import extract_to_messages
from viewtrail.plans.common import create_scratch_warehouse
from viewtrail.plans.definitions import load_sql_definition
from viewtrail.sources.warehouse import stream_files
from viewtrail.streaming import channel_filters as filters
from viewtrail.streaming import channel_metrics as metrics
from viewtrail.streaming import channel_upserts as upserts
from viewtrail.streaming import responses, snapshots
from viewtrail.tables import CHANNELS, MESSAGES, RESPONSES, SNAPSHOTS, WATCH_LISTS

STREAMS = {
    "stream_feed_health": (MESSAGES, metrics.start_feed_health, metrics.FEED_HEALTH),
    "stream_dedup_within_watermark": (
        MESSAGES,
        filters.start_deduplicate,
        filters.DEDUPLICATED_MESSAGES,
    ),
    "stream_tier_changes": (MESSAGES, filters.start_tier_changes, filters.TIER_CHANGES),
    "stream_upsert_channels": (MESSAGES, upserts.start_channel_upserts, CHANNELS),
    "stream_poll_snapshots": (
        RESPONSES,
        responses.start_poll_snapshots,
        responses.POLL_SNAPSHOTS,
    ),
    "stream_request_recovery": (
        RESPONSES,
        responses.start_request_recovery,
        responses.REQUEST_RECOVERY,
    ),
    "stream_trending_videos": (
        SNAPSHOTS,
        snapshots.start_trending,
        snapshots.DAILY_TRENDING,
    ),
    "stream_view_milestones": (
        SNAPSHOTS,
        snapshots.start_milestones,
        snapshots.VIEW_MILESTONES,
    ),
    "stream_tracking_sessions": (
        SNAPSHOTS,
        snapshots.start_sessions,
        snapshots.TRACKING_SESSIONS,
    ),
}


class Feed:
    """A file source that delivers each list of rows to a streaming job as one micro-batch."""

    def __init__(self, base_dir: Path, table, warehouse, start, **options):
        self.folder = base_dir / "landed"
        self.table = table
        self.folder.mkdir()
        source_df = stream_files(warehouse.spark, table, str(self.folder), max_files=1)
        self.run = lambda: start(
            source_df, warehouse, interval=None, **options
        ).awaitTermination()

    def land(self, *batches: list[dict]) -> "Feed":
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            pq.write_table(
                make_arrow_table(self.table, rows),
                path := self.folder / f"{file_index}.parquet",
            )
            os.utime(path, (NOW.timestamp() + file_index,) * 2)
        return self

    def run_in_thirds(self, rows: list[dict]) -> None:
        """Process two batches in one run, then a third with a restart after each write."""
        batch_size = len(rows) // 3
        self.land(rows[:batch_size], rows[batch_size : 2 * batch_size]).run()
        _, restarts = restart_until_done(self.land(rows[2 * batch_size :]).run)
        assert restarts > 0


@pytest.mark.parametrize("name", STREAMS)
def test_batching_and_restarts_do_not_change_result(spark, awkward_dir, tmp_path, name):
    source_table, start_stream, output_table = STREAMS[name]
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    Feed(tmp_path, source_table, warehouse, start_stream).run_in_thirds(
        generate_edge_case_tables()[source_table]
    )
    expected = run_sql(awkward_dir, load_sql_definition(name))
    assert_same_rows(
        warehouse.read(output_table).select(expected.column_names), expected
    )


def test_late_messages_are_stored_separately_and_counted(spark, awkward_dir, tmp_path):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    feed = Feed(tmp_path, MESSAGES, warehouse, filters.start_drop_late)
    feed.run_in_thirds(generate_edge_case_tables()[MESSAGES])
    expected_df = spark.createDataFrame(
        run_sql(awkward_dir, load_sql_definition("stream_drop_late"))
    )
    late_ids, on_time_ids = (
        values(expected_df.filter(c), "message_id") for c in ("is_late", "NOT is_late")
    )
    assert values(warehouse.read(filters.LATE_MESSAGES), "message_id") == late_ids
    assert values(warehouse.read(filters.ON_TIME_MESSAGES), "message_id") == on_time_ids
    totals = values(
        warehouse.read(filters.LATENESS_TOTALS), "messages", "late_messages"
    )
    assert totals == [(len(late_ids + on_time_ids), len(late_ids))]


@pytest.mark.parametrize(
    "refreshes, expected", [(False, [0, 3, 4, 5]), (True, [0, 3, 4, 5, 6])]
)
def test_metrics_reemit_channel_only_with_refreshes_enabled(
    warehouse_of, tmp_path, refreshes, expected
):
    warehouse = warehouse_of({})
    feed = Feed(
        tmp_path,
        MESSAGES,
        warehouse,
        metrics.start_channel_metrics,
        refreshes=refreshes,
    )
    restart_until_done(feed.land([message(0, "a", at(hours=10))]).run)
    feed.land(
        [message(2, "a", at(hours=10, minutes=5)), message(3, "b", at(hours=12))],
        [message(4, "d", at(hours=12, minutes=1))],
        [message(5, "e", at(hours=12, minutes=2))],
        [message(6, "a", at(hours=12, minutes=5)), message(7, "late", at(hours=9))],
    ).run()
    titles = values(warehouse.read(metrics.CHANNEL_METRICS), "channel_title")
    assert titles == [f"message {message_id}" for message_id in expected]


def test_metrics_stream_consumes_published_messages(spark, warehouse_of):
    warehouse = warehouse_of({WATCH_LISTS: [{"list_id": 1, "channel_ids": "a,b"}]})
    for hours, channel_id in enumerate("ab"):
        response_rows = [
            make_response(
                "r", "extract", "channels", [channel_id], [{"id": channel_id}]
            )
        ]
        extract_to_messages(
            warehouse, make_df(spark, RESPONSES, response_rows), at(hours=hours)
        )
        message_stream = warehouse.read_stream(MESSAGES)
        metrics.start_channel_metrics(
            message_stream, warehouse, interval=None
        ).awaitTermination()
    emitted = values(
        warehouse.read(metrics.CHANNEL_METRICS), "channel_id", "processed_at"
    )
    assert emitted == [("a", NOW), ("b", at(hours=1))]


def test_upserts_resolve_ties_and_out_of_order_messages_across_batches(
    warehouse_of, tmp_path
):
    warehouse = warehouse_of(
        {CHANNELS: [channel("stored", processed_at=NOW, country="LK")]}
    )
    # Synthetic payload that is not valid UTF-8.
    malformed = message(9, "x", NOW) | {"message_value": b"\xff\xfe"}
    Feed(tmp_path, MESSAGES, warehouse, upserts.start_channel_upserts).land(
        [message(1, "stored", NOW), message(2, "new", NOW, country="US"), malformed],
        [
            message(3, "stored", NOW),
            message(4, "new", NOW),
            message(5, "new", at(days=-1), country="DE"),
        ],
    ).run()
    assert values(
        warehouse.read(CHANNELS), "channel_id", "channel_title", "country"
    ) == [
        ("new", "message 4", "DE"),
        ("stored", "title of stored", "LK"),
    ]
    rejected = values(
        warehouse.read(upserts.REJECTED_MESSAGES), "message_value", "problem"
    )
    assert rejected == [(b"\xff\xfe", "unusable")]


def test_retry_is_matched_regardless_of_arrival_order(warehouse_of, tmp_path):
    def make_poll_response(request_id: str, minutes: int, status: int) -> dict:
        overrides = {"fetched_at": at(minutes=minutes), "http_status": status}
        return make_response(
            request_id, "poll", "videos", [request_id[0]], [], **overrides
        )

    warehouse = warehouse_of({})
    Feed(tmp_path, RESPONSES, warehouse, responses.start_request_recovery).land(
        [
            make_poll_response("a1", 0, 500),
            make_poll_response("b2", 5, 200),
            make_poll_response("c1", 0, 500),
            make_poll_response("a8", 9, 500),
            make_poll_response("a9", 14, 200),
        ],
        [
            make_poll_response("a2", 5, 200),
            make_poll_response("b1", 0, 500),
            make_poll_response("c2", 6, 200),
        ],
    ).run()
    matched = values(
        warehouse.read(responses.REQUEST_RECOVERY), "request_id", "retry_request_id"
    )
    assert matched == [("a1", "a2"), ("a8", "a9"), ("b1", "b2"), ("c1", None)]


def test_late_row_merges_two_sessions(warehouse_of, tmp_path):
    warehouse = warehouse_of({})
    Feed(tmp_path, SNAPSHOTS, warehouse, snapshots.start_sessions).land(
        [make_snapshot(1, "v", NOW, 1), make_snapshot(2, "v", at(days=2), 2)],
        [make_snapshot(3, "v", at(days=1), 9)],
    ).run()
    sessions_df = warehouse.read(snapshots.TRACKING_SESSIONS)
    assert values(sessions_df, *sessions_df.columns) == [("v", NOW, at(days=2), 3, 9)]
