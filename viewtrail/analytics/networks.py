"""Creator networks: connected components of channels that share rare tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
)

from viewtrail.functions.text import normalize_tags
from viewtrail.operators.components import connected_components
from viewtrail.operators.grouping import top_n_per_group
from viewtrail.operators.joins import join_aggregate
from viewtrail.session import materialize

MAX_CHANNELS_OF_RARE_TAG = 10
MIN_SHARED_TAGS = 2


def build_channel_edges(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Return an edge (`low`, `high`) for each pair of channels sharing at least two rare tags.

    At most 11 channels are collected per tag, which is enough to identify it as common.
    A rare tag has at most 10 channels and therefore produces at most 45 pairs.
    """
    channel_tags = (
        videos.select("channel_id", explode(normalize_tags("tags")).alias("tag"))
        .join(channels, "channel_id", "left_semi")
        .distinct()
    )
    rare_tags = (
        top_n_per_group(
            channel_tags, ["tag"], ["channel_id"], MAX_CHANNELS_OF_RARE_TAG + 1
        )
        .groupBy("tag")
        .agg(collect_list("channel_id").alias("users"))
        .filter(size("users") <= MAX_CHANNELS_OF_RARE_TAG)
    )
    return (
        rare_tags.select("users", explode("users").alias("low"))
        .select("low", explode("users").alias("high"))
        .filter("low < high")
        .groupBy("low", "high")
        .count()
        .filter(col("count") >= MIN_SHARED_TAGS)
        .drop("count")
    )


def find_channel_components(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Return each channel's component id (the minimum channel id), component size and degree."""
    edges = materialize(build_channel_edges(channels, videos))
    components = connected_components(edges).toDF("channel_id", "group_id")
    sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    degrees = (
        edges.select(explode(array("low", "high")).alias("channel_id"))
        .groupBy("channel_id")
        .agg(count("*").alias("links"))
    )
    connected_channels = join_aggregate(components, sizes, "group_id").join(
        degrees, "channel_id"
    )
    return (
        channels.select("channel_id")
        .join(connected_channels, "channel_id", "left")
        .withColumn("group_id", coalesce("group_id", "channel_id"))
        .fillna({"group_size": 1, "links": 0})
    )
