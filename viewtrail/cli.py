"""Command-line interface: `python -m viewtrail <command> --input FOLDER [--output FOLDER] ...`.

Each job prints its report as one line of JSON. To resume an interrupted job, rerun the command.
"""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs import (
    backfill,
    cycle,
    deletion,
    exports,
    extraction,
    feed,
    forecasting,
    ingestion,
    maintenance,
    polling,
    recovery,
    requests,
    retirement,
    rotation,
    seeding,
    sync,
    trend_capture,
)
from viewtrail.jobs.common import JobResult
from viewtrail.plans.catalog import QUERIES
from viewtrail.session import build_session
from viewtrail.sources import seed_csv
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.histories import HISTORIES, LIVE, WarehouseWithHistory
from viewtrail.sources.messages import KafkaTopic
from viewtrail.sources.responses import read_responses
from viewtrail.sources.warehouse import ConcurrentWriteError, Warehouse, stream_files
from viewtrail.streaming import (
    channel_filters,
    channel_metrics,
    channel_upserts,
    mirror,
    runner,
)
from viewtrail.streaming import responses as response_streams
from viewtrail.streaming import snapshots as snapshot_streams
from viewtrail.tables import (
    CHANNELS,
    CSV_LINES,
    MESSAGES,
    PLANNED_UPLOADS,
    RESPONSES,
    SNAPSHOTS,
    VIDEOS,
    WATCH_LISTS,
    Table,
)
from viewtrail.views import register_views

Options = argparse.Namespace

DATABASE_URL_VARIABLE = "VIEWTRAIL_JDBC_URL"

STREAMS = {
    "mirror": (MESSAGES, mirror.start_mirror),
    "drop-late": (MESSAGES, channel_filters.start_drop_late),
    "deduplicate": (MESSAGES, channel_filters.start_deduplicate),
    "tier-changes": (MESSAGES, channel_filters.start_tier_changes),
    "upsert-channels": (MESSAGES, channel_upserts.start_channel_upserts),
    "feed-health": (MESSAGES, channel_metrics.start_feed_health),
    "poll-snapshots": (RESPONSES, response_streams.start_poll_snapshots),
    "request-recovery": (RESPONSES, response_streams.start_request_recovery),
    "trending": (SNAPSHOTS, snapshot_streams.start_trending),
    "milestones": (SNAPSHOTS, snapshot_streams.start_milestones),
    "sessions": (SNAPSHOTS, snapshot_streams.start_sessions),
}


def _flag_arg(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _timestamp_arg(help_text: str, required: bool = True) -> dict:
    return {
        "type": datetime.fromisoformat,
        "required": required,
        "help": f"{help_text} (ISO-8601)",
    }


def _mode_args(default: str, *other_modes: str) -> dict:
    return {"--mode": {"choices": [default, *other_modes], "default": default}}


FOLDER_ARGS = {
    "--input": {
        "action": "append",
        "required": True,
        "help": "folder of tables; may be repeated",
    },
    "--output": {"help": "folder to write to (default: the last input)"},
    "--show": {
        "type": int,
        "metavar": "ROWS",
        "help": "print this many rows of the result",
    },
}
AS_OF_ARGS = {"--as-of": _timestamp_arg("the run's time, which also names the run")}
STRICT_ARGS = {
    "--strict": _flag_arg("stop at invalid rows instead of quarantining them")
}
RESPONSE_ARGS = {
    "--responses": {"help": "landed responses (default: the table api_responses)"},
    "--responses-format": {"choices": ["parquet", "json"], "default": "parquet"},
}
CSV_ARGS = {
    "--csv": {"help": "CSV file or folder (default: the table channel_csv_lines)"}
}
REQUEST_ARGS = {
    "--requests": {
        "help": "planned uploads in Parquet (default: the table of that name)"
    }
}
TWO_TIER_ARGS = {
    "--two-tier": _flag_arg(
        "poll any status on the two-step cadence and delete nothing"
    )
}
KAFKA_ARGS = {
    "--kafka": {
        "metavar": "SERVERS",
        "help": "use Kafka and not the table channel_messages",
    },
    "--topic": {"default": MESSAGES.name, "help": "the Kafka topic"},
    "--kafka-option": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "client setting, such as group.id, acks or compression.type; may be repeated",
    },
}
TRIGGER_ARGS = {
    "--interval": {
        "default": runner.DEFAULT_INTERVAL,
        "help": "time between micro-batches",
    },
    "--intake": {
        "type": int,
        "help": "most messages, appends or landed files per micro-batch",
    },
    "--lateness": {
        "type": float,
        "default": 10,
        "metavar": "MINUTES",
        "help": "allowed delay",
    },
    "--until-done": _flag_arg("work through what is there, then end"),
}
TO_TABLE_ARGS = {
    "--to-table": {"help": f"write to this table at ${DATABASE_URL_VARIABLE}"}
}
HISTORY_ARGS = {
    "--history": {"choices": HISTORIES, "help": "the snapshots to read (default: live)"}
}
LIVE_TABLE_ARGS = {
    f"--{name}-table": {
        "help": f"the other tracker's {name} are here at ${DATABASE_URL_VARIABLE}"
    }
    for name in ("channels", "videos", "snapshots")
}

COMMANDS: dict[str, tuple[Callable[[Warehouse, Options], JobResult | None], dict]] = {}


def command(name: str, arguments: dict | None = None) -> Callable:
    """Register a `(warehouse, options)` handler as a subcommand, using its docstring as help."""

    def register(handler: Callable) -> Callable:
        COMMANDS[name] = (handler, FOLDER_ARGS | (arguments or {}))
        return handler

    return register


@command("plan-requests", AS_OF_ARGS)
def _plan_requests(warehouse: Warehouse, options: Options) -> JobResult:
    """write the table of API requests for the fetcher"""
    return requests.plan_requests(warehouse, options.as_of)


@command("check-responses", AS_OF_ARGS | RESPONSE_ARGS)
def _check_responses(warehouse: Warehouse, options: Options) -> JobResult:
    """quarantine a run's malformed responses"""
    return requests.check_responses(
        warehouse, _read_responses(warehouse, options), options.as_of
    )


@command(
    "extract",
    AS_OF_ARGS
    | RESPONSE_ARGS
    | STRICT_ARGS
    | KAFKA_ARGS
    | TO_TABLE_ARGS
    | _mode_args("messages", "table"),
)
def _extract(warehouse: Warehouse, options: Options) -> JobResult:
    """write the watched channels' records to the channel topic or table"""
    responses = _read_responses(warehouse, options)
    if options.mode == "table":
        job_args = warehouse, responses, options.as_of, options.strict
        return extraction.extract_to_table(
            *job_args, _get_database_table(options.to_table)
        )
    if options.to_table:
        raise ValueError("--to-table needs --mode table")
    return extraction.extract_to_messages(
        warehouse, responses, options.as_of, _get_kafka_topic(options)
    )


@command(
    "ingest",
    AS_OF_ARGS
    | RESPONSE_ARGS
    | STRICT_ARGS
    | {"--queue-only": _flag_arg("leave channels and metadata untouched")},
)
def _ingest(warehouse: Warehouse, options: Options) -> JobResult:
    """refresh channels and queue their latest uploads"""
    job = ingestion.queue_uploads if options.queue_only else ingestion.ingest_channels
    return job(
        warehouse, _read_responses(warehouse, options), options.as_of, options.strict
    )


@command("poll", AS_OF_ARGS | RESPONSE_ARGS | TWO_TIER_ARGS)
def _poll(warehouse: Warehouse, options: Options) -> JobResult:
    """snapshot the due videos and schedule their next polls"""
    responses = _read_responses(warehouse, options)
    return polling.collect_timeseries(
        warehouse, responses, options.as_of, _get_poll_policy(options)
    )


@command("replay", RESPONSE_ARGS | TWO_TIER_ARGS)
def _replay(warehouse: Warehouse, options: Options) -> JobResult:
    """replay all landed poll runs in order"""
    return polling.replay_poll_runs(
        warehouse, _read_responses(warehouse, options), _get_poll_policy(options)
    )


@command("cycle", AS_OF_ARGS | RESPONSE_ARGS)
def _cycle(warehouse: Warehouse, options: Options) -> JobResult:
    """ingest, then poll"""
    return cycle.run_tracking_cycle(
        warehouse, _read_responses(warehouse, options), options.as_of
    )


@command(
    "capture-trends",
    AS_OF_ARGS
    | RESPONSE_ARGS
    | STRICT_ARGS
    | {"--category": {"default": trend_capture.DEFAULT_PROJECT_CATEGORY}},
)
def _capture_trends(warehouse: Warehouse, options: Options) -> JobResult:
    """append the watched channels' latest videos to the wide trends table"""
    return trend_capture.capture_video_trends(
        warehouse,
        _read_responses(warehouse, options),
        options.as_of,
        options.category,
        options.strict,
    )


@command(
    "backfill",
    AS_OF_ARGS
    | RESPONSE_ARGS
    | {"--limit": {"type": int, "help": "most videos, by id"}},
)
def _backfill(warehouse: Warehouse, options: Options) -> JobResult:
    """backfill metadata for videos with no title"""
    responses = _read_responses(warehouse, options)
    return backfill.backfill_metadata(
        warehouse, responses, options.as_of, options.limit
    )


@command(
    "seed", AS_OF_ARGS | CSV_ARGS | STRICT_ARGS | _mode_args("upsert", "copy", "check")
)
def _seed(warehouse: Warehouse, options: Options) -> JobResult:
    """upsert, bulk-insert or only validate the channels in a CSV file"""
    records = _read_csv_records(warehouse, options, by_header=options.mode != "copy")
    if options.mode == "check":
        return seeding.check_seeds(warehouse, records, options.as_of)
    job = seeding.copy_seeds if options.mode == "copy" else seeding.upsert_seeds
    return job(warehouse, records, options.as_of, options.strict)


@command(
    "rotate",
    AS_OF_ARGS
    | CSV_ARGS
    | STRICT_ARGS
    | {
        "--dry-run": _flag_arg("report what would happen and change nothing"),
        "--lossless": _flag_arg("also archive video metadata"),
        "--allow-empty": _flag_arg(
            "rotate even if no record is valid, leaving nothing tracked"
        ),
    },
)
def _rotate(warehouse: Warehouse, options: Options) -> JobResult:
    """archive the live tables and reseed the channels from a CSV file"""
    records = _read_csv_records(warehouse, options, by_header=True)
    flags = options.dry_run, options.strict, options.lossless, options.allow_empty
    return rotation.rotate_channels(warehouse, records, options.as_of, *flags)


@command(
    "restore",
    AS_OF_ARGS
    | {"--archived-at": _timestamp_arg("the rotation (default: the latest)", False)},
)
def _restore(warehouse: Warehouse, options: Options) -> JobResult:
    """restore the live tables of a rotation into the empty folder --output"""
    source, target = _get_source_and_target(warehouse, options)
    return recovery.restore_rotation(source, target, options.as_of, options.archived_at)


@command("import", LIVE_TABLE_ARGS)
def _import(warehouse: Warehouse, options: Options) -> JobResult:
    """copy a tracker's live tables from --input or a database into the empty folder --output"""
    source, target = _get_source_and_target(warehouse, options)
    source_tables = {
        table: (
            db_table.read_as(warehouse.spark, table) if db_table else source.read(table)
        )
        for table, db_table in _get_live_database_tables(options).items()
    }
    return recovery.import_history(source_tables, target)


@command(
    "sync",
    LIVE_TABLE_ARGS
    | {
        "--keep": {
            "nargs": "*",
            "default": sync.PRESERVED_COLUMNS,
            "help": "columns that updates keep",
        }
    },
)
def _sync(warehouse: Warehouse, options: Options) -> JobResult:
    """sync new and changed rows to a tracker in a database or in the folder --output"""
    targets = _get_live_database_tables(options)
    if not all(targets.values()):
        _, target_warehouse = _get_source_and_target(warehouse, options)
        targets = {
            table: db_table or target_warehouse for table, db_table in targets.items()
        }
    return sync.sync_tracker(
        Warehouse(warehouse.spark, *options.input), targets, options.keep
    )


@command("repair")
def _repair(warehouse: Warehouse, options: Options) -> JobResult:
    """write a copy of the snapshot history without placeholder zeros for missing counters"""
    return recovery.repair_timeseries(warehouse)


@command(
    "delete",
    AS_OF_ARGS | {"--ids": {"required": True, "help": "text file of channel ids"}},
)
def _delete(warehouse: Warehouse, options: Options) -> JobResult:
    """delete channels with their videos and snapshots"""
    channel_ids = warehouse.spark.read.text(options.ids).toDF("channel_id")
    return deletion.delete_channels(warehouse, channel_ids, options.as_of)


@command("compact", AS_OF_ARGS)
def _compact(warehouse: Warehouse, options: Options) -> JobResult:
    """deduplicate the snapshot history and rewrite it by date"""
    return maintenance.compact_timeseries(warehouse, options.as_of)


@command(
    "bucket",
    HISTORY_ARGS | {"--buckets": {"type": int, "help": "default: shuffle partitions"}},
)
def _bucket(warehouse: Warehouse, options: Options) -> JobResult:
    """write a bucketed copy of the snapshot history that joins to videos without a shuffle"""
    return maintenance.bucket_timeseries(warehouse, options.buckets)


@command(
    "retire",
    AS_OF_ARGS
    | HISTORY_ARGS
    | {
        "--least-age": {
            "type": float,
            "default": 30,
            "metavar": "DAYS",
            "help": "spare younger",
        },
        "--period": {
            "type": float,
            "default": 7,
            "metavar": "DAYS",
            "help": "measure growth over",
        },
        "--growth": {
            "type": float,
            "default": 1,
            "metavar": "PERCENT",
            "help": "retire up to",
        },
    },
)
def _retire(warehouse: Warehouse, options: Options) -> JobResult:
    """remove old videos whose views have stopped growing from the poll queue"""
    durations = (timedelta(days=days) for days in (options.least_age, options.period))
    policy = retirement.Dormancy(*durations, options.growth)
    return retirement.retire_dormant_videos(warehouse, options.as_of, policy)


@command("upgrade", AS_OF_ARGS)
def _upgrade(warehouse: Warehouse, options: Options) -> JobResult:
    """migrate channels and videos to the current schema"""
    return maintenance.upgrade_tables(warehouse, options.as_of)


@command("roll-up")
def _roll_up(warehouse: Warehouse, options: Options) -> JobResult:
    """add new snapshots to the daily summary"""
    return maintenance.roll_up_snapshots(warehouse)


@command(
    "export",
    HISTORY_ARGS
    | {
        "report": {"choices": ["channels", "trajectories"]},
        "--zone": {"default": "UTC", "help": "time zone of the labels"},
    },
)
def _export(warehouse: Warehouse, options: Options) -> JobResult:
    """write a display-ready report"""
    if options.report == "channels":
        return exports.export_channel_report(warehouse)
    return exports.export_trajectory_report(warehouse, options.zone)


@command(
    "forecast",
    REQUEST_ARGS
    | HISTORY_ARGS
    | {
        "--curve": {
            "help": "your own 30-day curve in Parquet (default: the baseline curve)"
        },
        "--learned": _flag_arg("use the model that `train titles` saved, and no curve"),
    },
)
def _forecast(warehouse: Warehouse, options: Options) -> JobResult:
    """generate a 30-day forecast for each planned upload"""
    planned_uploads = _read_planned_uploads(warehouse, options)
    if options.learned:
        return forecasting.forecast_with_saved_model(warehouse, planned_uploads)
    curve = warehouse.spark.read.parquet(options.curve) if options.curve else None
    return forecasting.forecast_views(warehouse, planned_uploads, curve)


@command(
    "train",
    REQUEST_ARGS
    | HISTORY_ARGS
    | {
        "model": {"choices": ["titles", "thumbnails", "day30", "category"]},
        "--split-at": _timestamp_arg(
            "learn from videos published before this, and test on the rest"
        ),
    },
)
def _train(warehouse: Warehouse, options: Options) -> JobResult:
    """train and save a model, and report its test error"""
    if options.model == "titles":
        planned_uploads = _read_planned_uploads(warehouse, options)
        return forecasting.forecast_from_titles(
            warehouse, planned_uploads, options.split_at
        )
    if options.model == "thumbnails":
        planned_uploads = _read_planned_uploads(warehouse, options)
        return forecasting.forecast_from_thumbnails(
            warehouse, planned_uploads, options.split_at
        )
    if options.model == "day30":
        return forecasting.predict_day30_views(warehouse, options.split_at)
    return forecasting.suggest_categories(warehouse, options.split_at)


@command("cluster-shapes", HISTORY_ARGS)
def _cluster_shapes(warehouse: Warehouse, options: Options) -> JobResult:
    """cluster growth curves by shape"""
    return forecasting.cluster_shapes(warehouse)


@command(
    "metrics",
    KAFKA_ARGS
    | TRIGGER_ARGS
    | TO_TABLE_ARGS
    | _mode_args("streaming", "batch")
    | {
        "--refreshes": _flag_arg(
            "streaming: emit a channel again once the lateness has passed"
        ),
        "--from-table": {"help": f"batch: read this table at ${DATABASE_URL_VARIABLE}"},
    },
)
def _metrics(warehouse: Warehouse, options: Options) -> JobResult | None:
    """enrich the channel topic or table with engagement metrics and size tier"""
    source = _get_database_table(options.from_table, "created_at")
    target = _get_database_table(options.to_table)
    if options.mode == "batch":
        return exports.enrich_channels(warehouse, source, target)
    if source:
        raise ValueError("--from-table needs --mode batch")
    start_query = partial(
        channel_metrics.start_channel_metrics,
        refreshes=options.refreshes,
        target=target,
    )
    return _run_stream(
        warehouse, options, channel_metrics.CHANNEL_METRICS.name, MESSAGES, start_query
    )


@command(
    "feed",
    AS_OF_ARGS
    | RESPONSE_ARGS
    | KAFKA_ARGS
    | TO_TABLE_ARGS
    | {"--intake": TRIGGER_ARGS["--intake"]},
)
def _feed(warehouse: Warehouse, options: Options) -> JobResult:
    """extract the watched channels, then stream their metrics until the topic is drained"""
    input_args = (
        warehouse.read(WATCH_LISTS),
        _read_responses(warehouse, options),
        options.as_of,
    )
    stream_args = (
        _get_kafka_topic(options),
        _get_database_table(options.to_table),
        options.intake,
    )
    return feed.run_channel_feed(warehouse, *input_args, *stream_args)


@command(
    "stream", {"job": {"choices": STREAMS}} | KAFKA_ARGS | RESPONSE_ARGS | TRIGGER_ARGS
)
def _stream(warehouse: Warehouse, options: Options) -> None:
    """run one of the other streaming jobs"""
    if options.job == "mirror" and not options.kafka:
        raise ValueError("mirror copies from Kafka; give --kafka")
    _run_stream(
        warehouse, options, options.job.replace("-", "_"), *STREAMS[options.job]
    )


@command(
    "query",
    {
        "name": {
            "choices": QUERIES,
            "metavar": "NAME",
            "help": "\n".join(
                f"{name}: {query.__doc__}" for name, query in QUERIES.items()
            ),
        },
        "settings": {
            "nargs": "*",
            "metavar": "PARAMETER=VALUE",
            "help": "such as country=DE",
        },
    },
)
def _query(warehouse: Warehouse, options: Options) -> None:
    """run a predefined query on one input folder; show the result or save Parquet at --output"""
    if len(options.input) > 1:
        raise ValueError("a query reads one folder")
    query = QUERIES[options.name]
    query_params = dict(
        _parse_query_parameter(query, assignment) for assignment in options.settings
    )
    if "as_of" in inspect.signature(query).parameters:
        query_params.setdefault("as_of", datetime.now(UTC))
    _write_or_show(query(warehouse.spark, options.input[0], **query_params), options)


@command(
    "sql",
    HISTORY_ARGS
    | {"statement": {}, "--as-of": _timestamp_arg("ages count up to this", False)},
)
def _sql(warehouse: Warehouse, options: Options) -> None:
    """run SQL on the tables; show the result or save Parquet at --output"""
    register_views(warehouse, options.as_of or datetime.now(UTC))
    _write_or_show(warehouse.spark.sql(options.statement), options)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewtrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arg_specs) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=argparse.RawTextHelpFormatter
        )
        subparser.set_defaults(function=handler)
        for flag, kwargs in arg_specs.items():
            subparser.add_argument(flag, **kwargs)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewtrail").setLevel(logging.INFO)
    folders = dict.fromkeys([*options.input, options.output or options.input[-1]])
    history = getattr(options, "history", None) or LIVE
    try:
        warehouse = WarehouseWithHistory(build_session(), *folders, history=history)
        result = options.function(warehouse, options)
    except (ConcurrentWriteError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"viewtrail: {error}\n")
    if result:
        if options.show:
            result.rows.show(options.show)
        print(json.dumps(result.report, default=str))


def _read_responses(warehouse: Warehouse, options: Options) -> DataFrame:
    """Read the raw API responses, filtered to a single run if the command takes `--as-of`."""
    if options.responses:
        responses = read_responses(
            warehouse.spark, options.responses, options.responses_format
        )
    else:
        responses = warehouse.read(RESPONSES)
    return (
        responses.filter(col("run_at") == timestamp_literal(options.as_of))
        if "as_of" in options
        else responses
    )


def _read_csv_records(
    warehouse: Warehouse, options: Options, by_header: bool
) -> DataFrame:
    if not options.csv:
        return seed_csv.parse_records_by_position(warehouse.read(CSV_LINES))
    lines = seed_csv.read_csv_lines(warehouse.spark, options.csv)
    return (
        seed_csv.parse_records_by_header(lines)
        if by_header
        else seed_csv.parse_records_by_position(lines)
    )


def _read_planned_uploads(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.requests:
        return warehouse.spark.read.schema(PLANNED_UPLOADS.schema).parquet(
            options.requests
        )
    return warehouse.read(PLANNED_UPLOADS)


def _get_poll_policy(options: Options) -> polling.PollPolicy:
    return polling.TWO_TIER_POLICY if options.two_tier else polling.STANDARD_POLICY


def _get_kafka_topic(options: Options) -> KafkaTopic | None:
    if not options.kafka:
        return None
    client_options = dict(
        assignment.split("=", 1) for assignment in options.kafka_option or []
    )
    return KafkaTopic(options.kafka, options.topic, client_options=client_options)


def _get_source_and_target(
    warehouse: Warehouse, options: Options
) -> tuple[Warehouse, Warehouse]:
    """Return independent warehouses for the input folders and the output folder."""
    if not options.output:
        raise ValueError("give --output, the folder of the other tracker")
    return Warehouse(warehouse.spark, *options.input), Warehouse(
        warehouse.spark, options.output
    )


def _get_database_table(
    table: str | None, partition_column: str | None = None
) -> DatabaseTable | None:
    """Return a JDBC table, reading the URL from the environment as it may contain a password."""
    if table is None:
        return None
    if DATABASE_URL_VARIABLE not in os.environ:
        raise ValueError(f"set {DATABASE_URL_VARIABLE} to the database's JDBC URL")
    return DatabaseTable(
        os.environ[DATABASE_URL_VARIABLE], table, split_by=partition_column
    )


def _get_live_database_tables(options: Options) -> dict[Table, DatabaseTable | None]:
    return {
        CHANNELS: _get_database_table(options.channels_table, "created_at"),
        VIDEOS: _get_database_table(options.videos_table, "published_at"),
        SNAPSHOTS: _get_database_table(options.snapshots_table, "id"),
    }


def _run_stream(
    warehouse: Warehouse,
    options: Options,
    name: str,
    table: Table,
    start_query: Callable,
) -> None:
    interval = None if options.until_done else options.interval
    if "lateness" in inspect.signature(start_query).parameters:
        start_query = partial(start_query, lateness=timedelta(minutes=options.lateness))
    if table is MESSAGES and options.kafka:
        source = _get_kafka_topic(options).read_stream(warehouse.spark, options.intake)
    elif table is RESPONSES and options.responses:
        source = stream_files(
            warehouse.spark,
            table,
            options.responses,
            options.intake,
            options.responses_format,
        )
    else:
        return runner.tail_table(
            name, table, warehouse, start_query, interval, options.intake
        )
    start_query(source, warehouse, interval=interval).awaitTermination()


def _parse_query_parameter(query: Callable, assignment: str) -> tuple[str, object]:
    """Parse `parameter=value`, converting the value to the query parameter's annotated type."""
    name, _, value = assignment.partition("=")
    parameters = dict(list(inspect.signature(query).parameters.items())[2:])
    if name not in parameters:
        raise ValueError(
            f"{query.__name__} takes {', '.join(parameters) or 'no parameter'}"
        )
    converters = {datetime: datetime.fromisoformat, float: float, int: int}
    return name, converters.get(parameters[name].annotation, str)(value)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show or 20)
