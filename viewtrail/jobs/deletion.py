"""Cascading deletion of channels, their videos and those videos' snapshots.

A deletion manifest is written to `channel_removals` before anything is deleted. Both the deletes
and the job result derive from it, so a restart neither misses partially deleted channels nor counts
from tables that have already lost rows. The manifest is retained as an audit log.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, zeroifnull

from viewtrail.functions.times import timestamp_literal
from viewtrail.jobs.common import JobResult
from viewtrail.operators.joins import broadcast_if_small, get_distinct_keys
from viewtrail.session import materialize
from viewtrail.sources.warehouse import Attempt, Warehouse, empty
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS, Table, fields

# One row per channel (with a null `video_id`) and one per video. A video polled between an
# interruption and the restart gets an extra row for its snapshots after `last_snapshot_id`.
REMOVALS = Table(
    "channel_removals",
    key=(),
    fields=fields(
        removed_at="timestamp",
        channel_id="string",
        video_id="string",
        snapshots="bigint",
        last_snapshot_id="bigint",
    ),
)


def delete_channels(
    warehouse: Warehouse, channel_ids: DataFrame, as_of: datetime
) -> JobResult:
    """Delete the channels in the `channel_id` column, cascading to their videos and snapshots.

    Child rows are deleted before parent rows, so an interruption leaves no new orphans. Only the
    snapshot dates with affected rows are rewritten. A rerun with the same `as_of` completes the
    recorded deletes and includes any rows added since. Returns the deletion counts per channel.
    """
    attempt = warehouse.attempt("delete_channels", as_of)
    manifest = attempt.written_so_far(REMOVALS)
    unrecorded = _find_unrecorded_removals(
        attempt, channel_ids, manifest or empty(warehouse.spark, REMOVALS)
    )
    if manifest is None or not (unrecorded := materialize(unrecorded)).isEmpty():
        attempt.append(
            REMOVALS, unrecorded.withColumn("removed_at", timestamp_literal(as_of))
        )
        manifest = attempt.written_so_far(REMOVALS)

    video_ids = get_distinct_keys(manifest.dropna(subset="video_id"), "video_id")
    attempt.delete(SNAPSHOTS, video_ids)
    attempt.delete(VIDEOS, video_ids)
    attempt.delete(CHANNELS, get_distinct_keys(manifest, "channel_id"))

    rows = manifest.groupBy("channel_id").agg(
        count_distinct("video_id").alias("videos_removed"),
        F.sum("snapshots").alias("snapshots_removed"),
    )
    totals = (zeroifnull(F.sum(name)).alias(name) for name in rows.columns[1:])
    report = rows.agg(count("*").alias("channels_removed"), *totals).first().asDict()
    return JobResult(rows, report)


def _find_unrecorded_removals(
    attempt: Attempt, channel_ids: DataFrame, manifest: DataFrame
) -> DataFrame:
    """Return the missing manifest rows for the stored channels in `channel_ids` or `manifest`."""
    channels, videos, snapshots = map(attempt.read, (CHANNELS, VIDEOS, SNAPSHOTS))
    requested_ids = channel_ids.select("channel_id").union(
        manifest.select("channel_id")
    )
    target_channels = materialize(
        channels.select("channel_id").join(requested_ids, "channel_id", "left_semi")
    )

    channel_videos = videos.join(
        broadcast_if_small(target_channels), "channel_id", "left_semi"
    ).select("video_id", "channel_id")
    recorded = manifest.dropna(subset="video_id").groupBy("video_id", "channel_id")
    recorded = recorded.agg(
        F.max("last_snapshot_id").alias("counted_to"), count("*").alias("rows")
    )
    new_videos = channel_videos.join(recorded, "video_id", "left_anti").distinct()
    target_videos = materialize(
        recorded.unionByName(new_videos, allowMissingColumns=True)
    )
    new_snapshot_counts = (
        snapshots.join(
            broadcast_if_small(target_videos.select("video_id", "counted_to")),
            "video_id",
        )
        .filter("counted_to IS NULL OR id > counted_to")
        .groupBy("video_id")
        .agg(count("*").alias("snapshots"), F.max("id").alias("last_snapshot_id"))
    )
    return (
        target_videos.join(new_snapshot_counts, "video_id", "left")
        .filter("rows IS NULL OR snapshots IS NOT NULL")
        .unionByName(
            target_channels.join(manifest, "channel_id", "left_anti"),
            allowMissingColumns=True,
        )
        .fillna(0, "snapshots")
    )
