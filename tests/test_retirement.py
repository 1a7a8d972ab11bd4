import json

import pytest

from tests.rows import NOW, at, make_df, make_snapshot, values, video
from tests.stops import restart_until_done
from viewtrail import cli
from viewtrail.jobs import polling, retirement
from viewtrail.tables import SNAPSHOTS, VIDEOS

# View counts per video, keyed by day offset from NOW. All videos were published 40 days ago.
VIEWS = {
    "at the limit": {-7: 1000, 0: 1010, 1: 9999},
    "growing": {-8: 1000, -1: 1011},
    "fallen": {-9: 2**63 - 1, -8: 5, -1: -1},
    "unpolled": {-7: 1000},
    "just tracked": {-1: 1000},
    "seen young": {-11: 1000},
}


@pytest.fixture
def tracker(warehouse_of):
    polls = [
        (v, at(days=day), views)
        for v, views_by_day in VIEWS.items()
        for day, views in views_by_day.items()
    ]
    snapshots = [make_snapshot(n, *poll) for n, poll in enumerate(polls)]
    return warehouse_of({VIDEOS: list(map(video, VIEWS)), SNAPSHOTS: snapshots})


def test_dormant_videos_are_retired_from_polling_once(spark, tracker):
    result, restarts = restart_until_done(
        lambda: retirement.retire_dormant_videos(tracker, NOW)
    )
    assert restarts == 1 and result.report == {"videos_retired": 2, "videos_active": 4}
    assert values(result.rows, "video_id", "views_before", "views_now", "status") == [
        ("at the limit", 1000, 1010, "archived"),
        ("fallen", 2**63 - 1, -1, "archived"),
        ("growing", 1000, 1011, "active"),
        ("just tracked", None, 1000, "active"),
        ("unpolled", 1000, None, "active"),
    ]
    assert spark.read.parquet(tracker.writes(VIDEOS)[-1].path).count() == 2
    assert (
        polling.due_videos(
            tracker.read(VIDEOS), at(days=9), polling.TWO_TIER_POLICY
        ).count()
        == 4
    )


def test_retire_command_accepts_custom_thresholds(tracker, capsys):
    options = "--as-of 2024-01-31 --least-age 39 --period 7.5 --growth 1.1"
    cli.main(["retire", "--input", tracker.output, *options.split()])
    assert json.loads(capsys.readouterr().out)["videos_retired"] == 2
    retired_df = tracker.read(VIDEOS).filter("status = 'archived'")
    assert values(retired_df, "video_id") == ["fallen", "growing"]


def test_concurrently_deleted_video_stays_deleted(spark, tracker, monkeypatch):
    deleted_df = make_df(spark, VIDEOS, [video("fallen", status="deleted")])
    original_write = retirement.write_changes

    def poll_and_write(*args) -> None:
        tracker.attempt("poll", NOW).upsert(VIDEOS, deleted_df)
        original_write(*args)

    monkeypatch.setattr(retirement, "write_changes", poll_and_write)
    result_df = retirement.retire_dormant_videos(tracker, NOW).rows
    assert values(result_df.filter("status != 'active'"), "status") == [
        "archived",
        "deleted",
    ]
