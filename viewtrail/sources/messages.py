"""Read and write the channel topic: one JSON record per extracted channel, keyed by channel id.

Messages use the `tables.MESSAGES` schema, whether they are stored in files or in Kafka.
A message is valid (`usable`) if it is a JSON object with a channel id and a parseable
`processed_at`.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    shiftleft,
    struct,
    to_json,
    try_validate_utf8,
    when,
)

from viewtrail.functions.payload import is_json_object, parse_instant, parse_json
from viewtrail.functions.text import null_if_empty
from viewtrail.tables import CHANNEL_RECORD_COLUMNS, fields

RECORD_FIELDS = fields(
    channel_id="string",
    channel_title="string",
    channel_description="string",
    published_at="timestamp",
    country="string",
    total_views="bigint",
    subscriber_count="bigint",
    video_count="bigint",
    processed_at="timestamp",
)
ARRIVAL_ORDER = ["arrived_at", "message_id"]

_RAW_RECORD_SCHEMA = ", ".join(
    f"{f.name} {f.type.replace('timestamp', 'string')}" for f in RECORD_FIELDS
)
_OFFSET_BITS = 48
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka source and sink for the channel topic. Requires the `spark-sql-kafka` package.

    `client_options` holds additional Kafka client settings, such as `security.protocol`. Kafka
    guarantees ordering only within a partition. A channel's messages share a partition, so jobs
    that rely on per-channel ordering are exact; cross-channel comparisons can depend on batch
    boundaries.
    """

    servers: str
    name: str
    consumer_group: str | None = None
    acknowledgements: str = "all"
    retries: int = 3
    compression: str = "gzip"
    client_options: dict[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, max_messages: int | None = None) -> dict[str, object]:
        options = self._for_client(
            {"group.id": self.consumer_group} if self.consumer_group else {}
        )
        options |= {"subscribe": self.name, "startingOffsets": "earliest"}
        return options | (
            {"maxOffsetsPerTrigger": max_messages} if max_messages else {}
        )

    def writer_options(self) -> dict[str, object]:
        producer_config = {
            "acks": self.acknowledgements,
            "retries": self.retries,
            "compression.type": self.compression,
        }
        return self._for_client(producer_config) | {"topic": self.name}

    def read_stream(
        self, spark: SparkSession, max_messages: int | None = None
    ) -> DataFrame:
        """Stream the topic from the earliest offset, reading up to `max_messages` per trigger."""
        reader = spark.readStream.format("kafka").options(
            **self.reader_options(max_messages)
        )
        return from_kafka(reader.load())

    def publish(self, messages: DataFrame) -> None:
        """Publish `message_key` and `message_value` with at-least-once delivery."""
        records = messages.selectExpr("message_key AS key", "message_value AS value")
        records.write.format("kafka").options(**self.writer_options()).save()

    def _for_client(self, config: dict[str, object]) -> dict[str, object]:
        config = {"bootstrap.servers": self.servers} | config | self.client_options
        return {f"kafka.{name}": value for name, value in config.items()}


def from_kafka(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, deriving the id from the partition and offset."""
    partition_prefix = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return records.select(
        (partition_prefix + col("offset")).alias("message_id"),
        col("key").alias("message_key"),
        col("value").alias("message_value"),
        col("timestamp").alias("arrived_at"),
    )


def encode(records: DataFrame) -> DataFrame:
    """Serialize each channel record, adding UTF-8 `message_key` and `message_value` columns."""
    value = to_json(struct(*CHANNEL_RECORD_COLUMNS), _JSON_OPTIONS)
    key = null_if_empty("channel_id")
    return records.withColumns(
        {"message_key": key.cast("binary"), "message_value": value.cast("binary")}
    )


def with_raw_record_fields(messages: DataFrame) -> DataFrame:
    """Add the record fields parsed from each message value, leaving both timestamps as strings."""
    payload = try_validate_utf8(col("message_value").cast("string"))
    record = when(is_json_object(payload), parse_json(payload, _RAW_RECORD_SCHEMA))
    # The generator blocks predicate pushdown, so downstream filters never parse a value again.
    return messages.select("*", inline(array(record)))


def decode(messages: DataFrame) -> DataFrame:
    """Add the typed record fields and a `usable` flag. Malformed rows are kept with null fields."""
    timestamps = {
        name: parse_instant(col(name)) for name in ("published_at", "processed_at")
    }
    is_valid = null_if_empty("channel_id").isNotNull() & col("processed_at").isNotNull()
    return (
        with_raw_record_fields(messages)
        .withColumns(timestamps)
        .withColumn("usable", is_valid)
    )


def parse_valid_records(messages: DataFrame) -> DataFrame:
    """Return the id, arrival time and record fields of each valid message."""
    decoded = decode(messages).filter("usable")
    return decoded.select("message_id", "arrived_at", *CHANNEL_RECORD_COLUMNS)
