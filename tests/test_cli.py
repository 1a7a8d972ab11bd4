import json

import pytest

from tests.rows import NOW, at, make_statistics_item, make_response, values
from viewtrail.cli import main
from viewtrail.sources.warehouse import Warehouse
from viewtrail.streaming.responses import POLL_SNAPSHOTS
from viewtrail.tables import SNAPSHOTS_ARCHIVE


@pytest.fixture
def cli(spark, capsys):
    def run(*args: object) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_end_to_end_from_empty_warehouse_to_rotation(spark, cli, tmp_path):
    seeds_csv = tmp_path / "seeds.csv"
    landing_dir = tmp_path / "landed"
    warehouse_dir = tmp_path / "tables"
    seeds_csv.write_text(
        "channel_id,channel_title,uploads_playlist_id\nc,A made-up channel,p\n"
    )
    playlist_item = {"snippet": {"resourceId": {"videoId": "v"}}}
    responses = [
        make_response("r1", "ingest", "playlistItems", ["p"], [playlist_item]),
        make_response("r2", "poll", "videos", ["v"], [make_statistics_item("v", 10)]),
        make_response(
            "r3",
            "poll",
            "videos",
            ["v"],
            [make_statistics_item("v", 25)],
            run_at=at(minutes=5),
        ),
    ]
    landing_dir.mkdir()
    lines = (
        json.dumps(response, default=lambda ts: ts.isoformat())
        for response in responses
    )
    (landing_dir / "calls.jsonl").write_text("\n".join(lines))
    input_args = ("--input", warehouse_dir)
    response_args = ("--responses", landing_dir, "--responses-format", "json")

    cli("seed", *input_args, "--csv", seeds_csv, "--as-of", NOW)
    report = json.loads(cli("cycle", *input_args, *response_args, "--as-of", NOW))
    assert report["ingest"]["videos_upserted"] == report["poll"]["polled"] == 1
    cli("poll", *input_args, *response_args, "--as-of", at(minutes=5))
    cli("stream", "poll-snapshots", *input_args, *response_args, "--until-done")
    assert "180.0" in cli("query", "snapshot_velocity", *input_args)
    assert "Micro (<1K)" in cli(
        "sql", "SELECT size_tier FROM channel_stats_enriched", *input_args
    )
    cli("rotate", *input_args, "--csv", seeds_csv, "--as-of", at(days=1))

    warehouse = Warehouse(spark, warehouse_dir)
    for table in (SNAPSHOTS_ARCHIVE, POLL_SNAPSHOTS):
        assert values(warehouse.read(table), "view_count") == [10, 25]


@pytest.mark.parametrize(
    "command, writes",
    [
        ("plan-requests --as-of 2024-01-31", "request_batches"),
        ("check-responses --as-of 2024-01-31", "api_responses_quarantine"),
        ("extract --as-of 2024-01-31", "channel_messages"),
        ("extract --mode table --as-of 2024-01-31", "channel_stats"),
        ("ingest --queue-only --as-of 2024-01-31", "videos"),
        ("replay --two-tier", "view_timeseries"),
        ("capture-trends --as-of 2024-01-31", "video_trends"),
        ("backfill --limit 3 --as-of 2024-01-31", "backfill_failures"),
        ("seed --mode copy --as-of 2024-01-31", "channel_stats"),
        ("upgrade --as-of 2024-01-31", "videos"),
        ("roll-up", "video_daily_rollup"),
        ("export trajectories --zone Asia/Colombo", "trajectory_report"),
        ("forecast", "view_forecasts"),
        ("train category --split-at 2024-01-01", "category_model"),
        ("metrics --mode batch", "channel_analytics"),
        ("metrics --until-done --lateness 5 --intake 1", "channel_metrics"),
    ],
)
def test_command_writes_to_output_dir(cli, awkward_dir, tmp_path, command, writes):
    cli(*command.split(), "--input", awkward_dir, "--output", tmp_path)
    assert list(tmp_path.glob(f"{writes}/*/_SUCCESS"))


def test_query_accepts_parameters_and_saves_result(spark, cli, awkward_dir, tmp_path):
    output_dir = tmp_path / "result"
    cli(
        "query",
        "channels_by_country",
        "country=us",
        "--input",
        awkward_dir,
        "--output",
        output_dir,
    )
    assert set(values(spark.read.parquet(str(output_dir)), "country")) == {"us"}


@pytest.mark.parametrize(
    "command",
    ["query list_channels", "query list_channels colour=red", "stream mirror"],
)
def test_user_error_prints_message_and_exits_nonzero(cli, capsys, tmp_path, command):
    with pytest.raises(SystemExit) as exc_info:
        cli(*command.split(), "--input", tmp_path)
    assert exc_info.value.code == 1 and capsys.readouterr().err.startswith(
        "viewtrail: "
    )
