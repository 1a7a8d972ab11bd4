"""Data quality checks for column constraints, key uniqueness and referential integrity."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, unix_micros

from viewtrail.operators.constraints import duplicates, find_orphans, find_violations
from viewtrail.operators.grouping import union_all
from viewtrail.sources.messages import parse_valid_records
from viewtrail.tables import (
    CHANNELS,
    MESSAGES,
    RESPONSES,
    SNAPSHOTS,
    TRENDS,
    VIDEOS,
    Table,
)

# Tables in which a video should appear only once per value of this time column.
TIME_KEY_COLUMNS = {SNAPSHOTS: "scraped_at", TRENDS: "captured_at"}
KEYED_TABLES = (CHANNELS, VIDEOS, SNAPSHOTS, TRENDS, RESPONSES)


def find_constraint_violations(
    channels: DataFrame, videos: DataFrame, snapshots: DataFrame, messages: DataFrame
) -> DataFrame:
    """Find constraint violations in stored rows and in valid messages (checked as channel rows)."""
    violations = {
        CHANNELS: find_violations(channels, CHANNELS, "channel_id"),
        VIDEOS: find_violations(videos, VIDEOS, "video_id"),
        SNAPSHOTS: find_violations(snapshots, SNAPSHOTS, "id"),
        MESSAGES: find_violations(
            parse_valid_records(messages), CHANNELS, "message_id"
        ),
    }
    return union_all(_with_table_name(table, df) for table, df in violations.items())


def duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Find duplicate primary keys and duplicate (video, timestamp) pairs in each table."""
    results = []
    for table, df in tables.items():
        keys = {table.key: concat_ws("@", *table.key)}
        if time_col := TIME_KEY_COLUMNS.get(table):
            keys["video_id", time_col] = concat_ws(
                "@", "video_id", unix_micros(time_col)
            )
        for key, value in keys.items():
            duplicate_keys = duplicates(df, key).select(
                lit(",".join(key)).alias("key_name"),
                value.alias("key_value"),
                "row_count",
            )
            results.append(_with_table_name(table, duplicate_keys))
    return union_all(results)


def find_orphan_rows(
    channels: DataFrame, videos: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Find videos with no matching channel and snapshots with no matching video."""
    foreign_keys = (
        (VIDEOS, videos, channels, "channel_id"),
        (SNAPSHOTS, snapshots, videos, "video_id"),
    )
    return union_all(
        _with_table_name(
            table,
            find_orphans(child_df, parent_df, key).select(
                concat_ws("@", *table.key).alias("row_key"),
                col(key).alias("missing_key"),
            ),
        )
        for table, child_df, parent_df, key in foreign_keys
    )


def row_counts(tables: Mapping[Table, DataFrame]) -> DataFrame:
    return union_all(
        _with_table_name(table, df.agg(count("*").alias("row_count")))
        for table, df in tables.items()
    )


def _with_table_name(table: Table, df: DataFrame) -> DataFrame:
    return df.select(lit(table.name).alias("table_name"), "*")
