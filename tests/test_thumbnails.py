from datetime import timedelta

import numpy as np
import pytest

from tests.png import encode_png
from tests.rows import NOW, at, make_snapshot, values, video, write_tables
from viewtrail.jobs import forecasting
from viewtrail.plans import audits
from viewtrail.plans.common import SPLIT_AT
from viewtrail.tables import PLANNED_UPLOADS, SNAPSHOTS, THUMBNAIL_IMAGES, VIDEOS


def make_thumbnail_rows(*records: tuple) -> list[dict]:
    return [
        dict(zip(THUMBNAIL_IMAGES.columns, (n, *row))) for n, row in enumerate(records)
    ]


def make_planned_upload(request_id: str, url: str) -> dict:
    return {
        "request_id": request_id,
        "title": "t",
        "thumbnail_url": url,
        "scheduled_upload_time": NOW,
    }


def test_audit_uses_latest_readable_image_per_url(spark, tmp_path):
    noise = np.random.default_rng(0).integers(0, 256, (18, 32, 3))
    red_and_black = np.array([[[255, 0, 0]], [[0, 0, 0]]])
    valid_png = encode_png(noise)
    # Synthetic unreadable images: a flipped bit, truncation, HTML, no data, and interlacing.
    corrupt_images = [
        valid_png[:99] + bytes([valid_png[99] ^ 1]) + valid_png[100:],
        valid_png[:-1],
        b"<html>",
        b"",
        None,
    ]
    images = make_thumbnail_rows(
        ("a", at(days=-1), valid_png),
        ("a", at(days=-2), encode_png(red_and_black)),
        ("a", NOW, corrupt_images[0]),
        ("b", NOW, encode_png(red_and_black)),
        ("b", NOW, encode_png(noise, first_filter=3)),
        ("c", NOW, encode_png(red_and_black)),
        ("", NOW, valid_png),
        *(
            ("bad", NOW, image)
            for image in [*corrupt_images, encode_png(noise, interlace=1)]
        ),
    )
    urls = ["a", "c", "bad", "A", "", None]
    videos = [video(str(n), thumbnail_url=url) for n, url in enumerate(urls)]
    tables = {
        VIDEOS: videos,
        PLANNED_UPLOADS: [make_planned_upload("p", "b")],
        THUMBNAIL_IMAGES: images,
    }
    audit_df = audits.audit_thumbnails(spark, write_tables(tmp_path, tables))

    luma = noise @ (0.299, 0.587, 0.114)
    expected_noise_row = (
        "ok",
        32,
        18,
        pytest.approx(luma.mean()),
        pytest.approx(np.ptp(luma)),
        2,
    )
    assert [row[1:] for row in values(audit_df, *audit_df.columns[1:])] == [
        expected_noise_row,
        ("ok", 1, 2, pytest.approx(38.1225), pytest.approx(76.245), 1),
        *(
            (state, *[None] * 5)
            for state in ("unreadable", "not_fetched", "no_link", "no_link")
        ),
        expected_noise_row,
    ]


def test_forecast_learns_that_bright_thumbnails_get_more_views(warehouse_of):
    videos = [
        video(
            str(n),
            published_at=SPLIT_AT + timedelta(days=n - 70),
            title="t",
            thumbnail_url=url,
        )
        for n, url in enumerate(["dark", "bright"] * 40)
    ]
    snapshots = [
        make_snapshot(
            n,
            row["video_id"],
            row["published_at"] + timedelta(days=1),
            10 ** (2 + n % 2 * 2),
        )
        for n, row in enumerate(videos)
    ]
    gray_levels = {"dark": 10, "bright": 240}
    warehouse = warehouse_of(
        {
            VIDEOS: videos,
            SNAPSHOTS: snapshots,
            PLANNED_UPLOADS: [
                make_planned_upload(url, url) for url in [*gray_levels, "unknown"]
            ],
            THUMBNAIL_IMAGES: make_thumbnail_rows(
                *(
                    (url, NOW, encode_png(np.full((2, 3, 3), level)))
                    for url, level in gray_levels.items()
                )
            ),
        }
    )
    result = forecasting.forecast_from_thumbnails(
        warehouse, warehouse.read(PLANNED_UPLOADS), SPLIT_AT
    )
    views = dict(
        values(result.rows.filter("kind = 'planned' AND day = 1"), "item_id", "views")
    )
    assert 5 * views["dark"] < views["unknown"] < views["bright"] / 5
    assert (
        result.report["mean_log_error"]
        < result.report["median_curve_mean_log_error"] / 5
    )
    assert result.report["converged"] and result.report["prior_videos"] == 2
