"""Extract watched channels from lookup responses to the channel topic or directly to the table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, when

from viewtrail.functions.payload import parse_instant
from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import (
    JobResult,
    admit,
    append_idempotent,
    create_response_run,
)
from viewtrail.jobs.merging import write_changes
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.joins import join_aggregate
from viewtrail.operators.merge import apply_defaults, collapse_changes, merged_rows
from viewtrail.session import materialize
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.messages import KafkaTopic, encode
from viewtrail.sources.responses import (
    CHANNEL_ITEM,
    channel_fields,
    explode_response_items,
    with_items,
)
from viewtrail.sources.warehouse import Warehouse
from viewtrail.sources.watch_lists import explode_watch_lists
from viewtrail.tables import (
    CHANNEL_CORE_COLUMNS,
    CHANNEL_RECORD_COLUMNS,
    CHANNELS,
    MESSAGES,
    WATCH_LISTS,
)

# Extraction sets these columns when it inserts a channel and never updates them.
INSERT_ONLY_COLUMNS = ["published_at", "country"]


def build_channel_records(
    watch_lists: DataFrame, responses: DataFrame, as_of: datetime
) -> DataFrame:
    """Build one record per item of lookups that requested a watched channel; null strings become ''.

    Requests are filtered by id before any response body is parsed. That filter and deduplication
    share a single shuffle on `request_id`, and the parsed records are never shuffled.
    """
    lookups = responses.filter(
        (col("job") == "extract") & (col("endpoint") == "channels")
    )
    requested = lookups.select(
        "request_id", explode("requested_ids").alias("channel_id")
    )
    watched = explode_watch_lists(watch_lists).select("channel_id").distinct()
    request_ids = (
        join_aggregate(requested, watched, "channel_id", "left_semi")
        .select("request_id")
        .distinct()
    )
    successful = lookups.filter(col("http_status") == 200)
    requests = successful.join(request_ids, "request_id", "left_semi").dropDuplicates(
        ["request_id"]
    )
    return (
        explode_response_items(with_items(requests, CHANNEL_ITEM))
        .withColumns(channel_fields() | {"processed_at": timestamp_literal(as_of)})
        .select("landing", *CHANNEL_RECORD_COLUMNS)
        .fillna("")
    )


def extract_to_messages(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    topic: KafkaTopic | None = None,
    watch_lists: DataFrame | None = None,
) -> JobResult:
    """Publish every record as is to `topic` if given, otherwise to the warehouse's message table.

    Writes to the message table are idempotent: a rerun appends only unpublished messages.
    """
    attempt = warehouse.attempt("extract", as_of)
    records = build_channel_records(
        watch_lists or attempt.read(WATCH_LISTS), responses, as_of
    )
    messages = materialize(
        encode(records).select("landing", "message_key", "message_value")
    )
    if topic:
        # Send each channel's messages from one task to preserve their order in the Kafka partition.
        ordered = messages.repartition("message_key").sortWithinPartitions("landing")
        published = ordered.drop("landing")
        topic.publish(published)
    else:
        incoming = messages.withColumn("arrived_at", timestamp_literal(as_of))
        published = append_idempotent(
            attempt, MESSAGES, incoming, "message_value", order=["landing"]
        )
    return JobResult(published, {"messages_published": published.count()})


def extract_to_table(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    strict: bool = False,
    target: DatabaseTable | None = None,
) -> JobResult:
    """Upsert the records into the channel table in arrival order, creating it if it is missing.

    Uses the database table `target` if given, otherwise the warehouse. Returns the full table.
    """
    run = create_response_run(warehouse, "extract", responses, "extract", as_of)
    records = build_channel_records(run.read(WATCH_LISTS), responses, as_of).withColumn(
        "published_at", parse_instant(col("published_at"))
    )
    error = when(col("channel_id") == "", "empty_id").otherwise(col("problem"))
    checked = with_validation_errors(records, CHANNELS).withColumn("problem", error)
    validation = admit(run, checked, CHANNELS, strict)
    changes = collapse_changes(
        validation.rows, CHANNELS.key, "landing", INSERT_ONLY_COLUMNS
    )
    report = {
        "records_upserted": validation.accepted,
        "records_rejected": validation.rejected,
    }
    if target:
        rows = apply_defaults(changes, CHANNELS, as_of).select(*CHANNEL_CORE_COLUMNS)
        target.upsert(rows, CHANNELS.key, [*INSERT_ONLY_COLUMNS, "created_at"])
        return JobResult(target.read(warehouse.spark), report)
    merge = partial(
        merged_rows, table=CHANNELS, as_of=as_of, insert_only=INSERT_ONLY_COLUMNS
    )
    write_changes(run, CHANNELS, changes, merge)
    return JobResult(warehouse.read(CHANNELS), report)
