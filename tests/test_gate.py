"""Jobs split and count valid and invalid rows during the write, without an extra pass."""

import pytest
from pyspark.sql.functions import col, udf, when

from tests.rows import NOW, channel, make_df, make_snapshot, values, video
from tests.test_jobs import read_quarantined, parse_csv_records
from viewtrail.jobs import common, recovery, rotation
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.plans.common import blank
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS


def with_evaluation_counter(df):
    """Return an instrumented `df` and an accumulator that counts its row evaluations."""
    evaluation_counter = df.sparkSession.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda: evaluation_counter.add(1) or True, "boolean", useArrow=False
    )
    return df.filter(counting_udf.asNondeterministic()()), evaluation_counter


@pytest.mark.parametrize("views", [[], [1, 2], [-1, -2], [1, -1, 2]])
def test_validation_evaluates_input_once(spark, views):
    history = [make_snapshot(n, "v", NOW, count) for n, count in enumerate(views)]
    warehouse, (snapshots_df, evaluation_counter) = blank(
        spark
    ), with_evaluation_counter(make_df(spark, SNAPSHOTS, history))
    result = common.admit(
        warehouse.run("job", NOW),
        with_validation_errors(snapshots_df, SNAPSHOTS),
        SNAPSHOTS,
    )

    valid_views = [count for count in views if count > 0]
    assert values(result.rows, "view_count") == valid_views
    assert result[1:] == (len(valid_views), len(views) - len(valid_views))
    assert result.rows.columns == SNAPSHOTS.columns and evaluation_counter.value == len(
        views
    )


def test_import_reads_history_once_without_intermediate_copy(spark, monkeypatch):
    history = [
        make_snapshot(1, "v", NOW, 1),
        make_snapshot(2, "v", None, 1),
        make_snapshot(3, "unknown", NOW, 1),
    ]
    snapshots_df, evaluation_counter = with_evaluation_counter(
        make_df(spark, SNAPSHOTS, history)
    )
    channels_df = make_df(spark, CHANNELS, [channel("c"), channel("huge")])
    video_count_col = when(col("channel_id") == "huge", 2**40).otherwise(1)
    source = {
        CHANNELS: channels_df.withColumn("video_count", video_count_col),
        VIDEOS: make_df(spark, VIDEOS, [video("v")]),
        SNAPSHOTS: snapshots_df,
    }
    for name in ("materialize", "scratch_folder"):
        monkeypatch.delattr(common, name)
    target = blank(spark)
    recovery.import_history(source, target)

    assert evaluation_counter.value == 3
    assert values(target.read(SNAPSHOTS, dates=[NOW.date()]), "id") == [1]
    assert read_quarantined(target, SNAPSHOTS, "id") == [
        (2, "scraped_at: not_null"),
        (3, "no_parent"),
    ]
    assert read_quarantined(target, CHANNELS, "video_count") == [
        (2**40, "video_count: counter_range")
    ]


def test_uninterrupted_rotation_reports_without_reading_outputs(
    spark, warehouse_of, monkeypatch
):
    history = [make_snapshot(n, "v", NOW, n) for n in range(5)]
    warehouse = warehouse_of({CHANNELS: [channel("c")], VIDEOS: [], SNAPSHOTS: history})
    csv_records = parse_csv_records(spark, "x,t,,1,1,", "y,t,,1,1,", "y,u,,1,1,", "z")
    with monkeypatch.context() as patch:
        patch.delattr(rotation, "row_counts")
        patch.delattr(rotation, "_archived")
        report = rotation.rotate_channels(warehouse, csv_records, NOW).report
    assert report == {
        "channels_loaded": 2,
        "rows_archived": {"channel_stats": 1, "videos": 0, "view_timeseries": 5},
        "invalid_records": 1,
    }
    assert rotation.rotate_channels(warehouse, csv_records, NOW).report == report
