"""Backfill metadata for videos that were queued without it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from viewtrail.jobs.common import JobResult, quarantine, create_response_run
from viewtrail.jobs.merging import read_merged_ranges, write_changes
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.grouping import count_by_label
from viewtrail.operators.merge import update
from viewtrail.operators.ordered import with_position
from viewtrail.session import materialize
from viewtrail.sources.responses import extract_video_metadata
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import VIDEO_METADATA_COLUMNS, VIDEOS, Table, fields

BACKFILL_FAILURES = Table(
    "backfill_failures", key=("video_id",), fields=fields(video_id="string")
)


def untitled_videos(videos: DataFrame, limit: int | None = None) -> DataFrame:
    """Return videos of any status with a null title, optionally only the first `limit` by id."""
    untitled = videos.filter(col("title").isNull())
    if limit is None:
        return untitled
    ranked = with_position(untitled, [], ["video_id"])
    return ranked.filter(col("position") <= limit).drop("position")


def get_lookup_outcomes(candidates: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each candidate's fetched metadata, validation error (`problem`) and `outcome`."""
    metadata = with_validation_errors(
        extract_video_metadata(responses, "backfill").select(
            "video_id", *VIDEO_METADATA_COLUMNS
        ),
        VIDEOS,
        VIDEO_METADATA_COLUMNS,
    )
    outcome = when(col("problem").isNull(), "updated").otherwise("rejected")
    return (
        candidates.select("video_id")
        .join(metadata.withColumn("outcome", outcome), "video_id", "left")
        .fillna("failed", "outcome")
    )


def backfill_metadata(
    warehouse: Warehouse,
    responses: DataFrame,
    as_of: datetime,
    limit: int | None = None,
) -> JobResult:
    """Update only the metadata columns of untitled videos from their lookup responses.

    Only the affected rows are written, merged on top of any concurrently committed poll. A video
    whose title was set by a concurrent ingestion keeps the ingested metadata.

    Returns each candidate's outcome and resulting metadata. Ids that no lookup returned are
    written to the `backfill_failures` table.
    """
    job = "backfill" if limit is None else f"backfill_first_{limit}"
    run = create_response_run(warehouse, job, responses, "backfill", as_of)
    videos = run.read(VIDEOS)
    if backfilled := read_merged_ranges(run, VIDEOS):
        videos = update(
            videos,
            backfilled.selectExpr("video_id", "string(NULL) AS title"),
            VIDEOS.key,
        )
    outcomes = materialize(
        get_lookup_outcomes(untitled_videos(videos, limit), responses)
    )
    report = count_by_label(outcomes, "outcome", ["updated", "rejected", "failed"])

    def filter_by_outcome(outcome: str) -> DataFrame:
        return outcomes.filter(col("outcome") == outcome).drop("outcome")

    if report["rejected"]:
        quarantine(run, filter_by_outcome("rejected"), VIDEOS)
    run.replace(BACKFILL_FAILURES, filter_by_outcome("failed"))
    write_changes(
        run, VIDEOS, filter_by_outcome("updated").drop("problem"), _fill_metadata
    )

    rows = outcomes.select("video_id", "outcome").join(
        warehouse.read(VIDEOS).select("video_id", *VIDEO_METADATA_COLUMNS), "video_id"
    )
    return JobResult(rows, report | {"failed_ids_table": BACKFILL_FAILURES.name})


def _fill_metadata(stored: DataFrame, found: DataFrame) -> DataFrame:
    return untitled_videos(stored).drop(*VIDEO_METADATA_COLUMNS).join(found, "video_id")
