"""Tests that the models recover known patterns in synthetic videos without data leakage."""

from datetime import timedelta
from math import exp

import pytest

from tests.rows import NOW, make_snapshot, values, video, write_tables
from viewtrail.plans import forecasts
from viewtrail.plans.common import SPLIT_AT
from viewtrail.tables import PLANNED_UPLOADS, SNAPSHOTS, VIDEOS

# Maps each series' title keyword to its category and cumulative views by age in days.
SERIES = {
    "news": ("25", lambda days: 1_000 * (1 - exp(-days / 0.2))),
    "පාඩම": ("27", lambda days: 10_000 * (1 - exp(-days / 4))),
    "பாடல்": ("10", lambda days: 10_000 * days),
    "sleeper": ("1", lambda days: 1_000 * days**3),
}
HOURS = [3, 6, 24, 36, *range(48, 745, 24)]
EPISODES = 80


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic series split evenly into train and test, plus a few test-set edge cases."""
    videos, observations = [], []
    for keyword, (category, views_at) in SERIES.items():
        for episode in range(EPISODES):
            published_at = SPLIT_AT + timedelta(days=episode - EPISODES // 2)
            metadata = {
                "title": f"{keyword.upper()}: part {episode}",
                "category_id": category,
            }
            videos.append(
                video(f"{keyword} {episode}", published_at=published_at, **metadata)
            )
            observations += [
                (videos[-1], hours, round(views_at(hours / 24))) for hours in HOURS
            ]

    late_spike_video = video(
        "surprise", published_at=SPLIT_AT, title=" ", tags=[None, " Sleeper "]
    )
    negative_views_video = video("faulty", published_at=SPLIT_AT, title="🔥")
    videos += [
        late_spike_video,
        negative_views_video,
        video("untitled", published_at=SPLIT_AT),
    ]
    news_views = SERIES["news"][1]
    observations += [
        (late_spike_video, h, round(news_views(h / 24)) if h <= 48 else 10**9)
        for h in HOURS[:9]
    ]
    observations += [(negative_views_video, hours, -1) for hours in (-1, 48)]

    titles = {**{keyword: keyword for keyword in SERIES}, "twin": "news", "blank": ""}
    upload_defaults = {"thumbnail_url": "", "scheduled_upload_time": NOW}
    tables = {
        VIDEOS: videos,
        SNAPSHOTS: [
            make_snapshot(
                n, row["video_id"], row["published_at"] + timedelta(hours=hours), views
            )
            for n, (row, hours, views) in enumerate(observations)
        ],
        PLANNED_UPLOADS: [
            upload_defaults | {"request_id": r, "title": t} for r, t in titles.items()
        ],
    }
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


def test_titles_from_more_popular_series_get_higher_forecasts(spark, planted_dir):
    forecast_df = forecasts.forecast_views_learned(spark, planted_dir)
    day30_views = dict(
        values(forecast_df.filter("kind = 'planned' AND day = 30"), "item_id", "views")
    )
    assert (
        day30_views["twin"]
        == day30_views["news"]
        < day30_views["පාඩම"]
        < day30_views["பாடல்"]
        < day30_views["sleeper"]
    )
    assert day30_views["news"] < day30_views["blank"] < day30_views["sleeper"]
    assert forecast_df.filter("kind = 'test'").count() == 30 * (
        len(SERIES) * EPISODES // 2 + 2
    )


def test_day_30_prediction_uses_only_first_two_days(spark, planted_dir):
    predictions = {
        row.video_id: row
        for row in forecasts.predict_day30_views(spark, planted_dir).collect()
    }
    assert predictions.pop("faulty").predicted_views >= 0
    assert (
        predictions.pop("surprise").predicted_views
        == predictions["news 40"].predicted_views
    )
    assert len(predictions) == len(SERIES) * EPISODES // 2
    for row in predictions.values():
        assert row.predicted_views == pytest.approx(row.views_30d, rel=0.05)


def test_category_prediction_uses_keywords_in_any_script_case_or_field(
    spark, planted_dir
):
    predictions_df = forecasts.predict_missing_category(spark, planted_dir)
    assert predictions_df.filter("category_id != predicted_category").isEmpty()
    suggested = dict(
        values(
            predictions_df.filter("kind = 'missing'"), "video_id", "predicted_category"
        )
    )
    assert set(suggested) == {"surprise", "faulty"} and suggested["surprise"] == "1"


def test_each_series_maps_to_one_cluster(spark, planted_dir):
    rows = forecasts.cluster_trajectory_shapes(spark, planted_dir).collect()
    series_clusters = {(row.video_id.split()[0], row.cluster) for row in rows}
    assert sorted(cluster for _, cluster in series_clusters) == [0, 1, 2, 3]
    assert [row.distance for row in rows] == pytest.approx(
        [0] * len(SERIES) * EPISODES, abs=1e-9
    )
