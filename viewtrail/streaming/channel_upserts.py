"""Streaming upserts from the channel topic into the channel table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when
from pyspark.sql.streaming import StreamingQuery

from viewtrail.jobs.extraction import INSERT_ONLY_COLUMNS
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.session import materialize
from viewtrail.sources.messages import decode
from viewtrail.sources.warehouse import Run, Warehouse
from viewtrail.streaming import runner
from viewtrail.tables import CHANNEL_RECORD_COLUMNS, CHANNELS, MESSAGES, Table, fields

REFRESHED_COLUMNS = [
    name for name in CHANNEL_RECORD_COLUMNS[1:] if name not in INSERT_ONLY_COLUMNS
]

_VERSION_TYPE = "struct<processed_at timestamp, message_id bigint>"

# Tracks which messages supplied each channel's values. `origin` is null for a channel that was
# stored before the stream saw it, since its creation date and country came from another source.
APPLIED_MESSAGES = Table(
    "channel_stats_applied_messages",
    key=("channel_id",),
    fields=fields(channel_id="string", origin=_VERSION_TYPE, refresh=_VERSION_TYPE),
)

REJECTED_MESSAGES = Table(
    "channel_messages_quarantine",
    key=("message_id",),
    fields=MESSAGES.fields + fields(problem="string"),
)


def start_channel_upserts(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert messages into the channel table; late or redelivered ones never overwrite newer data.

    Only changed channels are written. Invalid messages are written to
    `channel_messages_quarantine` with their raw bytes.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.append(REJECTED_MESSAGES, batch_df.filter("problem IS NOT NULL"))
        valid_records = batch_df.filter("problem IS NULL")
        channel_ids = get_distinct_keys(valid_records, "channel_id")
        channels, applied_messages = (
            run.read(table, missing_ok=True).join(
                channel_ids, "channel_id", "left_semi"
            )
            for table in (CHANNELS, APPLIED_MESSAGES)
        )
        updates = materialize(
            compute_channel_updates(channels, applied_messages, valid_records)
        )
        run.upsert(CHANNELS, updates)
        run.upsert(APPLIED_MESSAGES, updates)

    error = when(col("usable"), col("problem")).otherwise("unusable")
    validated = with_validation_errors(decode(messages), CHANNELS).withColumn(
        "problem", error
    )
    return runner.start("channel_upserts", validated, warehouse, write_batch, interval)


def compute_channel_updates(
    channels: DataFrame, applied_messages: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the channel rows that `records` insert or update, with new `origin` and `refresh`.

    Records are ordered by extraction time, then message id. The latest updates a channel if it is
    newer than the stored row. The earliest sets a new channel's creation date and country.
    """
    version = struct("processed_at", "message_id").alias("version")
    first_and_last = records.groupBy("channel_id").agg(
        F.min(struct(version, *INSERT_ONLY_COLUMNS)).alias("first"),
        F.max(struct(version, *REFRESHED_COLUMNS)).alias("last"),
        F.min("arrived_at").alias("first_seen_at"),
    )
    is_new_channel = col("processed_at").isNull()
    wins_tiebreak = (col("refresh.processed_at") == col("processed_at")) & (
        col("last.version") > col("refresh")
    )
    changed_channels = (
        first_and_last.join(channels, "channel_id", "left")
        .join(applied_messages, "channel_id", "left")
        .withColumns(
            {
                "takes_first": is_new_channel | (col("first.version") < col("origin")),
                "takes_last": is_new_channel
                | (col("last.processed_at") > col("processed_at"))
                | wins_tiebreak,
            }
        )
        .filter("takes_first OR takes_last")
    )

    def build_update_exprs(
        struct_col: str, version_col: str, columns: list[str]
    ) -> dict:
        source_fields = {version_col: "version"} | {name: name for name in columns}
        return {
            name: when(col(f"takes_{struct_col}"), col(struct_col)[field]).otherwise(
                col(name)
            )
            for name, field in source_fields.items()
        }

    return changed_channels.withColumns(
        build_update_exprs("first", "origin", INSERT_ONLY_COLUMNS)
        | build_update_exprs("last", "refresh", REFRESHED_COLUMNS)
        | {"created_at": coalesce("created_at", "first_seen_at")}
    ).select(*CHANNELS.columns, "origin", "refresh")
