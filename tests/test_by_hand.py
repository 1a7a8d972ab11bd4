"""Boundary tests for the analytics queries, using small inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from tests.rows import (
    NOW,
    at,
    channel,
    make_response,
    make_snapshot,
    values,
    video,
    write_tables,
)
from viewtrail.plans.catalog import QUERIES
from viewtrail.plans.common import SPLIT_AT
from viewtrail.tables import CHANNELS, RESPONSES, SNAPSHOTS, TRENDS, VIDEOS

TICK = timedelta(microseconds=1)


@pytest.fixture
def query(spark, tmp_path):
    def run(name: str, tables: dict, columns: str) -> list:
        return values(
            QUERIES[name](spark, write_tables(tmp_path, tables)), *columns.split()
        )

    return run


def history(**series_by_video: list[tuple]) -> list[dict]:
    """Build snapshots from each video's (timestamp, views) pairs, assigning ids in input order."""
    rows = [
        (video_id, *point)
        for video_id, series in series_by_video.items()
        for point in series
    ]
    return [make_snapshot(n, *row) for n, row in enumerate(rows)]


def test_daily_trajectory_spans_first_to_last_snapshot(query):
    snapshots = history(
        a=[(at(days=2), 5), (at(days=2), 7), (at(days=3) + TICK, 4), (at(days=5), -1)],
        b=[(at(days=1) + TICK, 1), (at(days=2) - TICK, 2)],
        c=[(at(days=29), 8), (at(days=45), 9)],
        unknown=[(at(days=1), 1)],
    )
    tables = {
        VIDEOS: [video(name, published_at=NOW) for name in "abcd"],
        SNAPSHOTS: snapshots,
    }
    assert query("daily_view_trajectory", tables, "video_id day views") == [
        *[("a", 2, 7), ("a", 3, 7), ("a", 4, 4), ("a", 5, -1)],
        *[("c", 29, 8), ("c", 30, 8)],
    ]


def test_trending_gain_requires_baseline_of_any_age_or_new_video(query):
    start = at(days=-1)
    snapshots = history(
        edge=[(at(days=-9), 1), (start, 10), (NOW, 15), (NOW + TICK, 99)],
        old=[(at(days=-90), 1), (at(days=-2), 2), (start + TICK, 7)],
        new=[(NOW, 30)],
        early=[(at(days=-5), 20), (NOW, 30)],
        baseless=[(NOW, 30)],
        stale=[(at(days=-3), 1), (start, 50)],
        flat=[(start, 5), (NOW, 5)],
        deleted=[(start, 1), (NOW, 50)],
    )
    videos = [video(name) for name in ("edge", "old", "stale", "flat")]
    videos += [
        video(name, published_at=start + TICK, category_id="1")
        for name in ("new", "early")
    ]
    videos += [
        video("baseless", published_at=start),
        video("deleted", status="deleted"),
    ]
    tables = {VIDEOS: videos, SNAPSHOTS: snapshots}
    assert query(
        "trending_videos", tables, "category_id position video_id view_gain"
    ) == [
        ("", 1, "edge", 5),
        ("", 2, "old", 5),
        ("1", 1, "new", 30),
        ("1", 2, "early", 10),
    ]


def test_early_views_are_interpolated_and_never_extrapolated(query):
    snapshots = history(
        a=[(at(hours=1), 10), (at(hours=5), 99), (at(hours=5), 50)],
        b=[(at(hours=1) + TICK, 3), (at(hours=24), 3)],
    )
    tables = {
        VIDEOS: [video(name, published_at=NOW) for name in "abc"],
        SNAPSHOTS: snapshots,
    }
    actual = query("early_velocity", tables, "video_id views_1h views_2h views_24h")
    assert actual == [("a", 10, 20, None), ("b", None, 3, 3)]


def test_spike_requires_gain_of_100_views_at_over_3x_prior_rate(query):
    daily_views = {
        "spike": [0, 48, 0, 144, 289],
        "just_threefold": [0, 48, 96, 144, 288],
        "hundred": [5, 5, 5, 0, 105],
        "ninety_nine": [5, 5, 5, 0, 104],
        "too_early": [0, 0, 0, 999],
    }
    snapshots = history(
        **{
            v: [(at(days=n), x) for n, x in enumerate(xs)]
            for v, xs in daily_views.items()
        }
    )
    actual = query(
        "view_spikes", {SNAPSHOTS: snapshots}, "video_id view_gain prior_per_hour"
    )
    assert actual == [("hundred", 100, 0), ("spike", 145, 2)]


def test_breakout_requires_three_peers_and_3x_peer_median(query):
    day7_views = [10, 30, 60, 90, 134, *[0] * 6, 5]
    videos = [video(f"{n:02}", published_at=NOW) for n in range(len(day7_views))]
    snapshots = history(
        **{f"{n:02}": [(at(days=7), views)] for n, views in enumerate(day7_views)}
    )
    tables = {VIDEOS: videos, SNAPSHOTS: snapshots}
    actual = query(
        "breakout_videos", tables, "video_id peers usual_views lift is_breakout"
    )
    assert actual[:5] + actual[-1:] == [
        ("00", 0, None, None, False),
        ("01", 1, 10, 3, False),
        ("02", 2, 20, 3, False),
        ("03", 3, 30, 3, True),
        ("04", 4, 45, 134 / 45, False),
        ("11", 10, 0, None, False),
    ]


def test_upload_cadence_starts_weeks_on_monday_and_excludes_future_uploads(query):
    monday = at(days=-2)
    timestamps = [
        at(days=-30),
        at(days=-30),
        monday - timedelta(hours=1),
        monday,
        NOW,
        NOW + TICK,
    ]
    tables = {
        CHANNELS: [channel("c"), channel("idle")],
        VIDEOS: [video(str(n), published_at=ts) for n, ts in enumerate(timestamps)],
    }
    columns = "uploads uploads_30d last_upload_at median_gap_hours longest_week_streak"
    actual = query("channel_upload_cadence", tables, columns)
    assert actual == [(0, 0, None, None, 0), (5, 3, NOW, 24.5, 2)]


def test_gap_is_overdue_beyond_poll_interval_plus_one_run(query):
    gaps = {
        "a": (at(hours=1), 598.8),
        "b": (at(hours=1), 598.9),
        "c": (at(hours=2), 1200),
        "d": (at(hours=23), 3901),
    }
    snapshots = history(
        **{
            v: [(t, 1), (t, 1), (t + timedelta(seconds=gap), 1)]
            for v, (t, gap) in gaps.items()
        }
    )
    tables = {
        VIDEOS: [video(name, published_at=NOW) for name in gaps],
        SNAPSHOTS: snapshots,
    }
    actual = query(
        "poll_gap_audit",
        tables,
        "scrape_date cadence gaps overdue_gaps max_gap_seconds",
    )
    assert actual == [
        (date(2024, 1, 31), "15min", 1, 0, 1200),
        (date(2024, 1, 31), "5min", 2, 1, 598.9),
        (date(2024, 2, 1), "1h", 1, 1, 3901),
    ]


def test_quota_plan_adjusts_poll_cadence_as_video_ages(query):
    videos = [video(str(n)) for n in range(50)] + [
        video("young", published_at=at(minutes=-55))
    ]
    videos += [video("never", next_poll_at=None), video("deleted", status="deleted")]
    columns = "run_at due_videos requests units_so_far keys_needed"
    plan = query("poll_quota_plan", {VIDEOS: videos}, columns)
    assert len(plan) == 288 and plan[3] == (at(minutes=15), 0, 0, 4, 1)
    assert [row[:4] for row in plan[:27] if row[1]] == [
        (NOW, 51, 2, 2),
        *(
            (at(minutes=m), 1, 1, units)
            for units, m in enumerate([5, 10, 25, 40, 55], 3)
        ),
        (at(minutes=60), 50, 1, 8),
        (at(minutes=70), 1, 1, 9),
        (at(minutes=120), 50, 1, 10),
        (at(minutes=130), 1, 1, 11),
    ]


def test_quota_resets_at_pacific_midnight(query):
    def make_poll_response(request_id: str, fetched_at, status: int, body: str) -> dict:
        return make_response(
            request_id,
            "poll",
            "videos",
            [],
            [],
            fetched_at=fetched_at,
            http_status=status,
            body=body,
        )

    midnight = at(hours=8)
    responses = [
        *[make_poll_response("copied", midnight - TICK, 403, "RATELIMITEXCEEDED")] * 2,
        make_poll_response("forbidden", midnight, 403, "forbidden"),
        make_poll_response("other status", midnight, 429, "quotaExceeded"),
    ]
    columns = "quota_date key_label units quota_share quota_errors first_quota_error_at"
    assert query("quota_usage", {RESPONSES: responses}, columns) == [
        (date(2024, 1, 30), "", 1, 0.0001, 1, midnight - TICK),
        (date(2024, 1, 31), "", 2, 0.0002, 0, None),
    ]


def test_topic_gain_uses_previous_capture_with_non_null_views(query):
    captures = [(0, 10), (6, 99), (6, None), (12, 7)]
    base_row = {"video_id": "v", "topic_categories": ["x/b", "y/b", "B", "z/", None]}
    trends = [
        base_row | {"id": n, "captured_at": at(hours=hours), "view_count": views}
        for n, (hours, views) in enumerate(captures)
    ]
    actual = query(
        "trend_growth", {TRENDS: trends}, "captured_at position topic videos view_gain"
    )
    assert actual == [
        (NOW, 1, "B", 1, 0),
        (NOW, 2, "b", 1, 0),
        (at(hours=12), 1, "B", 1, -3),
        (at(hours=12), 2, "b", 1, -3),
    ]


def test_backtest_floors_median_and_uses_inclusive_factor_of_two_bounds(query):
    publish_times = [SPLIT_AT - TICK] * 2 + [SPLIT_AT] * 4
    videos = [video(str(n), published_at=ts) for n, ts in enumerate(publish_times)]
    snapshots = [
        make_snapshot(n, str(n), publish_times[n] + timedelta(days=1), views)
        for n, views in enumerate([10, 11, 4, 5, 20, 21])
    ]
    columns = "day forecast_views test_videos"
    columns += " mean_absolute_error median_absolute_error within_factor_two"
    actual = query("forecast_backtest", {VIDEOS: videos, SNAPSHOTS: snapshots}, columns)
    assert actual == [
        (1, 10, 4, 8, 8, 0.5),
        *((day, 10, 0, None, None, None) for day in range(2, 31)),
    ]


def test_category_ties_break_lexicographically(query):
    videos = [
        video(str(n), category_id=category)
        for n, category in enumerate(["2", "10", None, None])
    ]
    tables = {CHANNELS: [channel("c")], VIDEOS: videos}
    assert query("channel_stats_enriched", tables, "tier_category") == ["10"]
