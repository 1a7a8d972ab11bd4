"""Streaming jobs over the API responses landed by the fetcher.

Responses can arrive arbitrarily late, so these jobs keep their state in tables rather than in a
watermarked state store. Each batch reads only the time range it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    sha2,
    struct,
    timestamp_micros,
    to_json,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewtrail.functions.cadence import RUNS_PER_DAY
from viewtrail.functions.times import hours_between, to_micros, micros_between
from viewtrail.jobs.common import quarantine
from viewtrail.jobs.polling import has_negative_counter
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.operators.ordered import latest_first, with_earlier_min
from viewtrail.session import materialize
from viewtrail.sources import responses as api
from viewtrail.sources.warehouse import Run, Warehouse, collect_partition_dates
from viewtrail.streaming import runner
from viewtrail.tables import VIDEO_COUNTERS, VIDEOS, Table, fields

RETRY_WINDOW = timedelta(minutes=5)

POLL_SNAPSHOTS = Table(
    "poll_snapshots",
    key=("scraped_at", "video_id"),
    fields=fields(
        video_id="string",
        scraped_at="timestamp",
        channel_id="string",
        age_hours="double",
        view_count="bigint",
        like_count="bigint",
        comment_count="bigint",
        landing="struct<fetched_at timestamp, request_id string, position int>",
    ),
    dated_by="scraped_at",
    sorted_by=("scraped_at", "video_id"),
    max_pending_upserts=RUNS_PER_DAY,
)

REQUEST_LOG = Table(
    "request_log",
    key=("request_id",),
    fields=fields(
        request_id="string",
        job="string",
        question="binary",
        http_status="int",
        fetched_at="timestamp",
        is_good="boolean",
    ),
    sorted_by=("fetched_at",),
)

REQUEST_RECOVERY = Table(
    "request_recovery",
    key=("request_id",),
    fields=fields(
        request_id="string",
        job="string",
        http_status="int",
        failed_at="timestamp",
        retry_request_id="string",
        recovered_at="timestamp",
    ),
    max_pending_upserts=RUNS_PER_DAY,
)


def extract_polled_items(responses: DataFrame) -> DataFrame:
    """Extract the counters of each requested poll item from a batch or streaming DataFrame."""
    return (
        api.explode_response_items(
            api.parse_successful_responses(responses, api.STATISTICS_ITEM, "poll")
        )
        .filter(array_contains("requested_ids", col("item.id")))
        .withColumns(api.video_counters())
        .selectExpr(
            "item.id AS video_id", "run_at AS scraped_at", *VIDEO_COUNTERS, "landing"
        )
    )


def start_poll_snapshots(
    responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest item for each known video and poll run into `poll_snapshots`."""
    key_cols = list(POLL_SNAPSHOTS.key)

    def write_batch(run: Run, items: DataFrame) -> None:
        videos = run.read(VIDEOS).select("video_id", "channel_id", "published_at")
        videos = videos.join(
            get_distinct_keys(items, "video_id"), "video_id", "left_semi"
        )
        rejected = items.filter(has_negative_counter()).distinct()
        if not rejected.isEmpty():
            error = lit("negative_counter")
            quarantine(run, rejected.withColumn("problem", error), POLL_SNAPSHOTS)
        incoming = (
            last_per_key(items.filter(~has_negative_counter()), key_cols, ["landing"])
            .join(videos, "video_id")
            .withColumn("age_hours", hours_between("published_at", "scraped_at"))
        )
        existing = (
            run.read(
                POLL_SNAPSHOTS,
                missing_ok=True,
                dates=collect_partition_dates(items, POLL_SNAPSHOTS),
            )
            .filter(
                _is_in_time_range("scraped_at", *_get_time_range(items, "scraped_at"))
            )
            .selectExpr(*key_cols, "landing AS stored_landing")
        )
        updates = incoming.join(existing, key_cols, "left").filter(
            "stored_landing IS NULL OR landing > stored_landing"
        )
        run.upsert(POLL_SNAPSHOTS, updates)

    return runner.start(
        "poll_snapshots",
        extract_polled_items(responses),
        warehouse,
        write_batch,
        interval,
    )


def match_retries(
    requests: DataFrame, retry_window: timedelta = RETRY_WINDOW
) -> DataFrame:
    """Match each failed request to its first successful retry within `retry_window`, if any.

    Requests are scanned from latest to earliest, which avoids a self-join over a retry storm.
    """
    success = when(col("is_good"), struct("fetched_at", "request_id"))
    order_by = [latest_first("fetched_at"), "is_good", "request_id"]
    is_in_window = micros_between("fetched_at", "retry.fetched_at") <= to_micros(
        retry_window
    )
    return (
        with_earlier_min(requests, ["question"], order_by, success, "retry")
        .filter("NOT is_good")
        .withColumn("retry", when(is_in_window, col("retry")))
        .selectExpr(
            "request_id",
            "job",
            "http_status",
            "fetched_at AS failed_at",
            "retry.request_id AS retry_request_id",
            "retry.fetched_at AS recovered_at",
        )
    )


def start_request_recovery(
    responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Record each failed request in `request_recovery` immediately; add its retry on arrival."""
    window_us = to_micros(RETRY_WINDOW)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        start, end = _get_time_range(batch_df, "fetched_at")
        is_in_window = _is_in_time_range(
            "fetched_at", start - window_us, end + window_us
        )
        request_log = run.read(REQUEST_LOG, missing_ok=True).filter(is_in_window)
        related = request_log.join(
            get_distinct_keys(batch_df, "question"), "question", "left_semi"
        )
        failures = match_retries(materialize(batch_df.unionByName(related).distinct()))
        # Skip failures after this batch: it cannot recover them, and not all retries were read.
        run.upsert(
            REQUEST_RECOVERY,
            failures.filter(_is_in_time_range("failed_at", start - window_us, end)),
        )
        run.append(REQUEST_LOG, batch_df)

    request_key = struct("job", unix_micros("run_at"), "endpoint", "requested_ids")
    requests = (
        api.with_items(responses)
        .withColumns(
            {
                "question": unhex(sha2(to_json(request_key), 256)),
                "is_good": api.is_successful_response(),
            }
        )
        .select(*REQUEST_LOG.columns)
    )
    return runner.start("request_recovery", requests, warehouse, write_batch, interval)


def _get_time_range(df: DataFrame, column: str) -> tuple[int, int]:
    """Return the minimum and maximum of a timestamp column, in epoch microseconds."""
    return tuple(df.agg(F.min(unix_micros(column)), F.max(unix_micros(column))).first())


def _is_in_time_range(column: str, start: int, end: int) -> Column:
    return col(column).between(timestamp_micros(lit(start)), timestamp_micros(lit(end)))
