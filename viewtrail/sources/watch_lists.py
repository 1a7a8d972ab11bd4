"""Comma-separated lists of the channels to extract and to capture trends for."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split, transform

from viewtrail.functions.text import filter_non_empty, strip


def explode_watch_lists(watch_lists: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-empty entry with its 1-based `position`. Keeps duplicates."""
    entries = filter_non_empty(transform(split("channel_ids", ","), strip))
    exploded = watch_lists.select(
        "list_id", posexplode(entries).alias("position", "channel_id")
    )
    return exploded.withColumn("position", col("position") + 1)
