"""Parquet file layout for tables: date partitioning, sort order and Bloom filters.

Sorting lets a lookup skip row groups using min/max id statistics. However, each date partition
spans the full id range, so a lookup across many dates would still read one row group per date. A
Bloom filter on the id prunes row groups that do not contain it. When a row group's ids are fully
dictionary-encoded, Parquet omits the filter and checks the dictionary instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from viewtrail.functions.times import utc_date
from viewtrail.tables import Table

DATE_COLUMN = "scrape_date"

# Each row group gets the smallest of twelve candidate filters (2 KB to 4 MB) with a false positive
# rate of at most 1%. The row count limit maintains that rate even if every id is distinct.
BLOOM_SIZING = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 4 * 2**20,
    "parquet.block.row.count.limit": 3_000_000,
}
BLOOM_COLUMN = {"enabled": True, "fpp": 0.01, "candidates.number": 12}


def partition_date(table: Table) -> Column:
    """Return the partition date expression for a date-partitioned table."""
    return (
        col(DATE_COLUMN) if table.dated_by == DATE_COLUMN else utc_date(table.dated_by)
    )


def build_bloom_filter_options(table: Table) -> dict:
    """Build Parquet writer options that enable a Bloom filter on each lookup column of `table`."""
    column_options = {
        f"parquet.bloom.filter.{setting}#{column}": value
        for column in table.looked_up_by
        for setting, value in BLOOM_COLUMN.items()
    }
    return column_options and BLOOM_SIZING | column_options


def write_files(
    rows: DataFrame,
    table: Table,
    path: str,
    is_laid_out: bool = False,
    split_by: Sequence[str] = (),
) -> None:
    """Append `rows` to `path`, partitioned by `split_by` and then by date where applicable.

    Date-partitioned tables are rebalanced to colocate each date and split skewed ones, unless
    `is_laid_out` indicates that the rows are already distributed by date.
    """
    partition_cols = [*split_by, DATE_COLUMN] if table.dated_by else list(split_by)
    if table.dated_by:
        rows = rows.withColumn(DATE_COLUMN, partition_date(table))
        rows = rows if is_laid_out else rows.hint("rebalance", DATE_COLUMN)
    if table.sorted_by:
        rows = rows.sortWithinPartitions(*partition_cols, *table.sorted_by)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.options(**build_bloom_filter_options(table)).partitionBy(
        partition_cols
    ).parquet(path, mode="append")
