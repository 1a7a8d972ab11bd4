"""Builders for test input rows. All data is synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from viewtrail.tables import Table

NOW = datetime(2024, 1, 31, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<string>": pa.list_(pa.string()),
}


def at(**offset: float) -> datetime:
    return NOW + timedelta(**offset)


def channel(channel_id: str, **values: object) -> dict:
    return {
        "channel_id": channel_id,
        "channel_title": f"title of {channel_id}",
        "total_views": 100,
        "subscriber_count": 10,
        "video_count": 1,
        "processed_at": at(days=-1),
        "created_at": at(days=-9),
    } | values


def video(video_id: str, channel_id: str = "c", **values: object) -> dict:
    return {
        "video_id": video_id,
        "channel_id": channel_id,
        "published_at": at(days=-40),
        "status": "active",
        "next_poll_at": NOW,
        "current_interval_hours": Decimal(6),
        "created_at": at(days=-9),
    } | values


def make_snapshot(
    row_id: int, video_id: str, scraped_at: datetime, views: int, **values: int
) -> dict:
    counters = {"view_count": views, "like_count": 0, "comment_count": 0}
    return (
        {"id": row_id, "video_id": video_id, "scraped_at": scraped_at}
        | counters
        | values
    )


def make_response(
    request_id: str,
    job: str,
    endpoint: str,
    resource_ids: list,
    items: list,
    **values: object,
) -> dict:
    return {
        "request_id": request_id,
        "job": job,
        "run_at": NOW,
        "endpoint": endpoint,
        "requested_ids": resource_ids,
        "http_status": 200,
        "fetched_at": at(seconds=1),
        "body": json.dumps({"items": items}),
    } | values


def make_statistics_item(video_id: str, views: object) -> dict:
    return {"id": video_id, "statistics": {"viewCount": str(views)}}


def message(
    message_id: int, channel_id: str, processed_at: datetime, **overrides: object
) -> dict:
    """Build a channel message row whose arrival time is non-decreasing in `message_id`."""
    payload = {
        "channel_id": channel_id,
        "channel_title": f"message {message_id}",
        "total_views": 100,
        "subscriber_count": 10,
        "video_count": 1,
        "processed_at": processed_at.isoformat(),
    } | overrides
    return {
        "message_id": message_id,
        "message_value": json.dumps(payload).encode(),
        "arrived_at": at(minutes=message_id // 2),
    }


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    schema = pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields)
    return pa.Table.from_pylist(rows, schema)


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def write_tables(output_dir: Path, tables: dict[Table, list[dict]]) -> str:
    for table, rows in tables.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def values(df: DataFrame, *column_names: str) -> list:
    """Collect sorted values for one column, or tuples for several, with timestamps in UTC."""
    rows = zip(
        *(column.to_pylist() for column in df.select(*column_names).toArrow().columns)
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(column_names) == 1 else sorted_rows
