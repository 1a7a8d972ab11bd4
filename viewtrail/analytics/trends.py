"""Trend capture analytics: topic growth, metadata changes and snapshot reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
    substring_index,
    transform,
    when,
)

from viewtrail.functions.text import filter_non_empty
from viewtrail.operators.grouping import last_per_key
from viewtrail.operators.joins import get_distinct_keys
from viewtrail.operators.ordered import (
    with_earlier_max,
    with_position,
    with_previous_row,
)
from viewtrail.session import materialize

EDITABLE_FIELDS = ["title", "thumbnail_url", "description", "privacy_status"]


def topic_growth(trends: DataFrame) -> DataFrame:
    """Aggregate views and view gain by topic and capture, ranked by gain within each capture."""
    captures = _deduplicate_captures(trends, ["view_count", "topic_categories"]).filter(
        "view_count IS NOT NULL"
    )
    topic_names = transform(
        "topic_categories", lambda url: substring_index(url, "/", -1)
    )
    gain = col("view_count") - coalesce("previous.view_count", "view_count")
    totals = materialize(
        with_previous_row(
            captures, ["video_id"], ["captured_at"], ["view_count"], sample_from=trends
        )
        .withColumn("topic", explode(array_distinct(filter_non_empty(topic_names))))
        .groupBy("topic", "captured_at")
        .agg(
            count("*").alias("videos"),
            F.sum("view_count").alias("views"),
            F.sum(gain).alias("view_gain"),
        )
    )
    ranked = with_position(totals, ["captured_at"], [bitwise_not("view_gain"), "topic"])
    return ranked.withColumn("position", col("position").cast("int"))


def metadata_changes(trends: DataFrame) -> DataFrame:
    """Return one row per change to a video's `EDITABLE_FIELDS` between consecutive captures."""
    capture_pairs = with_previous_row(
        _deduplicate_captures(trends, [*EDITABLE_FIELDS, "view_count"]),
        ["video_id"],
        ["captured_at"],
        ["captured_at", *EDITABLE_FIELDS],
        sample_from=trends,
    ).filter(col("previous").isNotNull())
    comparisons = (
        struct(
            lit(name).alias("field"),
            col("previous.captured_at").alias("previous_at"),
            col(f"previous.{name}").alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in EDITABLE_FIELDS
    )
    return capture_pairs.select(
        "video_id", "captured_at", inline(array(*comparisons)), "view_count"
    ).filter(~col("old_value").eqNullSafe(col("new_value")))


def reconcile_with_snapshots(trends: DataFrame, snapshots: DataFrame) -> DataFrame:
    """As-of join each capture to its video's latest snapshot, to compare the two collectors.

    Both inputs are unioned into one timeline per video, with snapshots first on timestamp ties.
    Each capture matches only the latest preceding snapshot, so the join never fans out.
    """
    captures = trends.selectExpr(
        "video_id", "captured_at AS moment", "true AS is_capture", "id", "view_count"
    )
    matching_snapshots = snapshots.join(
        get_distinct_keys(trends, "video_id"), "video_id", "left_semi"
    ).selectExpr(
        "video_id", "scraped_at AS moment", "false AS is_capture", "id", "view_count"
    )
    snapshot = when(~col("is_capture"), struct("moment", "id", "view_count"))
    timeline = materialize(captures.unionByName(matching_snapshots))
    return (
        with_earlier_max(
            timeline, ["video_id"], ["moment", "is_capture", "id"], snapshot, "poll"
        )
        .filter("is_capture")
        .selectExpr(
            "id AS trend_id",
            "video_id",
            "moment AS captured_at",
            "view_count AS trend_views",
            "poll.moment AS scraped_at",
            "poll.view_count AS snapshot_views",
            "view_count - poll.view_count AS view_difference",
        )
    )


def _deduplicate_captures(trends: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate captures on `video_id` and `captured_at`, keeping the last inserted row."""
    keys = ["video_id", "captured_at"]
    return last_per_key(trends.select(*keys, "id", *columns), keys, ["id"])
