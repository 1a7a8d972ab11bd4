"""Engagement metrics and feed health, computed as messages arrive on the channel topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from viewtrail.analytics.channels import METRIC_FIELDS, with_metrics
from viewtrail.functions.times import SECOND, to_micros, micros_between
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.messages import (
    ARRIVAL_ORDER,
    RECORD_FIELDS,
    decode,
    parse_valid_records,
)
from viewtrail.sources.warehouse import Run, Warehouse, conform_to_schema
from viewtrail.streaming import runner
from viewtrail.tables import CHANNEL_RECORD_COLUMNS, Table, fields

ALLOWED_LATENESS = timedelta(minutes=10)

CHANNEL_METRICS = Table(
    "channel_metrics",
    key=("channel_id",),
    fields=fields(kafka_timestamp="timestamp") + RECORD_FIELDS + METRIC_FIELDS,
)

FEED_HEALTH = Table(
    "feed_health",
    key=("window_start",),
    fields=fields(
        window_start="timestamp",
        messages="bigint",
        unusable="bigint",
        delayed="bigint",
        max_delay_seconds="double",
    ),
)


def start_channel_metrics(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
    refreshes: bool = False,
    target: DatabaseTable | None = None,
) -> StreamingQuery:
    """Append each channel's first valid message, with metrics and tier, to `channel_metrics`.

    Messages behind the extraction time watermark, which has a delay of `lateness`, are dropped.
    If `refreshes` is set, a channel is emitted again once the watermark has passed its last row.
    If `target` is given, the rows are written to that database table instead.
    """
    records = parse_valid_records(messages).withWatermark(
        "processed_at", f"{to_micros(lateness)} microseconds"
    )
    if refreshes:
        deduplicated = records.dropDuplicatesWithinWatermark(["channel_id"])
    else:
        # The first step applies the watermark. The second cannot simply drop duplicates by
        # channel, since that keeps an arbitrary message within a batch rather than the first.
        on_time = records.dropDuplicatesWithinWatermark(["message_id"])
        message_cols = [runner.BATCH_TIME, *ARRIVAL_ORDER, *CHANNEL_RECORD_COLUMNS[1:]]
        deduplicated = runner.emit_new_minimums(on_time, ["channel_id"], message_cols)
    enriched = with_metrics(
        deduplicated.withColumnRenamed("arrived_at", "kafka_timestamp")
    )

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        if target:
            target.append_new(
                conform_to_schema(batch_df, CHANNEL_METRICS),
                ["channel_id"],
                "processed_at",
            )
        else:
            run.append(CHANNEL_METRICS, batch_df)

    return runner.start(
        "channel_metrics", enriched, warehouse, write_batch, interval, "update"
    )


def compute_feed_health(
    messages: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate volume, invalid messages and delivery delay per hour, sliding by 15 minutes."""
    delay = when(col("usable"), micros_between("processed_at", "arrived_at"))
    window = F.window("arrived_at", "1 hour", "15 minutes")
    return (
        decode(messages)
        .groupBy(window["start"].alias("window_start"))
        .agg(
            count("*").alias("messages"),
            count_if(~col("usable")).alias("unusable"),
            count_if(delay > to_micros(lateness)).alias("delayed"),
            (F.max(delay) / SECOND).alias("max_delay_seconds"),
        )
    )


def start_feed_health(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert windowed feed health metrics into `feed_health`.

    No watermark is set because it could hide a lagging partition. State grows by 96 rows a day.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.upsert(FEED_HEALTH, batch_df)

    health_metrics = compute_feed_health(messages, lateness)
    return runner.start(
        "feed_health", health_metrics, warehouse, write_batch, interval, "update"
    )
