"""Stateful streams that filter each channel topic message based on earlier arrivals.

Spark's watermarks advance between batches, and its state functions receive a key's rows unsorted
in a single task. These jobs instead sort each batch across tasks and persist one state row per
channel (or one global row) for the next batch, so results do not depend on batch boundaries.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    greatest,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from viewtrail.functions.engagement import size_tier
from viewtrail.functions.times import to_micros, micros_between
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.operators.ordered import latest_first, with_earlier_max
from viewtrail.operators.spacing import downsample_by_min_gap
from viewtrail.session import materialize
from viewtrail.sources.messages import ARRIVAL_ORDER, RECORD_FIELDS, parse_valid_records
from viewtrail.sources.warehouse import Run, Warehouse
from viewtrail.streaming import runner
from viewtrail.streaming.channel_metrics import ALLOWED_LATENESS
from viewtrail.tables import Table, fields

_ARRIVAL_FIELDS = fields(message_id="bigint", arrived_at="timestamp")
_STATE_FIELDS = _ARRIVAL_FIELDS + fields(channel_id="string", processed_at="timestamp")

ON_TIME_MESSAGES = Table(
    "on_time_messages", key=("message_id",), fields=_ARRIVAL_FIELDS + RECORD_FIELDS
)
LATE_MESSAGES = Table(
    "late_messages", key=("message_id",), fields=_ARRIVAL_FIELDS + RECORD_FIELDS
)
LATENESS_TOTALS = Table(
    "lateness_totals",
    key=(),
    fields=fields(
        latest_processed_at="timestamp", messages="bigint", late_messages="bigint"
    ),
)

DEDUPLICATED_MESSAGES = Table(
    "deduplicated_messages", key=("message_id",), fields=_ARRIVAL_FIELDS + RECORD_FIELDS
)
LAST_EMITTED = Table(
    "deduplicated_messages_last", key=("channel_id",), fields=_STATE_FIELDS
)

CHANNEL_TIERS = Table(
    "channel_tiers", key=("channel_id",), fields=_STATE_FIELDS + fields(tier="string")
)
TIER_CHANGES = Table(
    "tier_changes",
    key=("channel_id", "processed_at"),
    fields=fields(
        channel_id="string",
        processed_at="timestamp",
        subscriber_count="bigint",
        old_tier="string",
        new_tier="string",
    ),
)


def start_drop_late(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Split valid messages into `on_time_messages` and `late_messages`.

    A message is late if its extraction time is at least `lateness` behind that of any earlier
    arrival. Running counts are stored in `lateness_totals`.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        prev_totals = run.read(LATENESS_TOTALS, missing_ok=True)
        max_event_time = greatest(
            "latest", prev_totals.agg(F.max("latest_processed_at")).scalar()
        )
        is_late = micros_between("processed_at", max_event_time) >= to_micros(lateness)
        ordered = with_earlier_max(
            batch_df, [], ARRIVAL_ORDER, col("processed_at"), "latest"
        )
        flagged = materialize(
            ordered.withColumn("is_late", coalesce(is_late, lit(False)))
        )
        run.append(ON_TIME_MESSAGES, flagged.filter("NOT is_late"))
        run.append(LATE_MESSAGES, flagged.filter("is_late"))

        counts = prev_totals.union(
            flagged.selectExpr("processed_at", "1L", "bigint(is_late)")
        )
        totals = counts.agg(
            F.max("latest_processed_at").alias("latest_processed_at"),
            F.sum("messages").alias("messages"),
            F.sum("late_messages").alias("late_messages"),
        )
        totals_row = run.replace(LATENESS_TOTALS, totals).first()
        logging.getLogger(__name__).info(
            "%d of %d messages so far were late",
            totals_row.late_messages,
            totals_row.messages,
        )

    return runner.start(
        "drop_late", parse_valid_records(messages), warehouse, write_batch, interval
    )


def start_deduplicate(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Deduplicate messages per channel and append them to `deduplicated_messages`.

    A message is a duplicate unless it was extracted more than `lateness` after the channel's last
    emitted message.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        candidates = _filter_newer_messages(run, LAST_EMITTED, batch_df).withColumns(
            {
                "moment": unix_micros("processed_at"),
                "previous": unix_micros("previous.processed_at"),
            }
        )
        downsampled = downsample_by_min_gap(
            candidates, "channel_id", to_micros(lateness)
        )
        emitted = candidates.filter("is_new").join(
            downsampled, ["channel_id", "moment"], "left_semi"
        )
        _update_channel_state(
            run, LAST_EMITTED, run.append(DEDUPLICATED_MESSAGES, emitted)
        )

    return runner.start(
        "deduplicate", parse_valid_records(messages), warehouse, write_batch, interval
    )


def start_tier_changes(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append an alert to `tier_changes` when a channel's latest subscriber count changes tier."""

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        updates = _filter_newer_messages(
            run, CHANNEL_TIERS, batch_df, col("tier")
        ).filter("is_new")
        transitions = updates.selectExpr(
            "*", "previous.tier AS old_tier", "tier AS new_tier"
        )
        run.append(TIER_CHANGES, transitions.filter("old_tier != new_tier"))
        _update_channel_state(run, CHANNEL_TIERS, updates)

    tiered_records = (
        parse_valid_records(messages)
        .filter(col("subscriber_count") >= 0)
        .withColumn("tier", size_tier())
        .select(*CHANNEL_TIERS.columns, "subscriber_count")
    )
    return runner.start(
        "tier_changes", tiered_records, warehouse, write_batch, interval
    )


def _filter_newer_messages(
    run: Run, state_table: Table, batch_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return the messages extracted later than every earlier arrival for their channel.

    A channel's row from `state_table` sorts first, with `is_new` false. `previous` holds the
    `processed_at` and `extra_cols` of the channel's preceding retained message.
    """
    channel_ids = get_distinct_keys(batch_df, "channel_id")
    state_df = run.read(state_table, missing_ok=True).join(
        channel_ids, "channel_id", "left_semi"
    )
    combined = batch_df.withColumn("is_new", lit(True)).unionByName(
        state_df.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    arrival_tiebreakers = (
        ~col("is_new"),
        latest_first("arrived_at"),
        bitwise_not("message_id"),
    )
    version = struct("processed_at", *arrival_tiebreakers, *extra_cols)
    order_by = ["is_new", *ARRIVAL_ORDER]
    return materialize(
        with_earlier_max(
            materialize(combined), ["channel_id"], order_by, version, "previous"
        ).filter("previous IS NULL OR processed_at > previous.processed_at")
    )


def _update_channel_state(run: Run, state_table: Table, messages: DataFrame) -> None:
    latest = last_per_key(
        messages.select(*state_table.columns), ["channel_id"], ["processed_at"]
    )
    run.upsert(state_table, latest)
