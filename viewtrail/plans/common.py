"""Shared defaults and table access helpers for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from viewtrail.session import scratch_folder
from viewtrail.sources.histories import LIVE, WarehouseWithHistory
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import SNAPSHOTS, VIDEOS, Table

# Default as-of timestamp and train/test split cutoff, which callers can override.
# Both are fixed so that results are reproducible for the same input tables.
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
SPLIT_AT = datetime(2023, 12, 10, tzinfo=UTC)


def read(
    spark: SparkSession, data_dir: str, *tables: Table, history: str = LIVE
) -> list[DataFrame]:
    """Read `tables` from `data_dir`, using `history` to select the snapshot source."""
    warehouse = WarehouseWithHistory(spark, data_dir, history=history)
    return [warehouse.read(table) for table in tables]


def read_videos_and_snapshots(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> list[DataFrame]:
    """Read videos and their 'live', 'repaired' or 'bucketed' snapshots, as selected by `history`."""
    return read(spark, data_dir, VIDEOS, SNAPSHOTS, history=history)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, history: str = LIVE
) -> Warehouse:
    """Create a warehouse backed by the tables in `data_dir` that writes to a scratch directory."""
    return WarehouseWithHistory(spark, data_dir, scratch_folder(spark), history=history)


def blank(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, scratch_folder(spark))
