"""Export tables for downstream tools: channel analytics and display-ready reports."""

from viewtrail.analytics import reports
from viewtrail.analytics.channels import METRIC_FIELDS, with_metrics
from viewtrail.jobs.common import JobResult
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.warehouse import Warehouse
from viewtrail.tables import CHANNELS, SNAPSHOTS, VIDEOS, Table, fields

CHANNEL_ANALYTICS = Table(
    "channel_analytics", key=CHANNELS.key, fields=CHANNELS.fields + METRIC_FIELDS
)

CHANNEL_REPORT = Table(
    "channel_report",
    key=CHANNELS.key,
    fields=fields(
        channel_id="string",
        channel_title="string",
        subscribers="string",
        views="string",
        videos="string",
        size_tier="string",
        tier_slug="string",
    ),
)

TRAJECTORY_REPORT = Table(
    "trajectory_report",
    key=SNAPSHOTS.key,
    fields=fields(
        id="bigint",
        video_id="string",
        channel_id="string",
        status="string",
        published_label="string",
        scraped_label="string",
        views_label="string",
    ),
)


def enrich_channels(
    warehouse: Warehouse,
    source: DatabaseTable | None = None,
    target: DatabaseTable | None = None,
) -> JobResult:
    """Overwrite the analytics table with every channel, its unrounded metrics and its size tier.

    Reads channels from the database table `source` if given, otherwise from the warehouse. Writes
    to the database table `target` if given, otherwise to the warehouse's `channel_analytics`.
    """
    if (
        source
        and target
        and (source.url, source.name.lower()) == (target.url, target.name.lower())
    ):
        raise ValueError(
            f"{target.name} would be emptied before it is read; choose another target"
        )
    channels = source.read(warehouse.spark) if source else warehouse.read(CHANNELS)
    enriched = with_metrics(channels.select(*CHANNELS.columns))
    if target:
        target.replace(enriched)
        return JobResult(target.read(warehouse.spark), {"table": target.name})
    written = warehouse.replace(CHANNEL_ANALYTICS, enriched)
    return JobResult(written, {"table": CHANNEL_ANALYTICS.name})


def export_channel_report(warehouse: Warehouse) -> JobResult:
    """Write the report table for the channel explorer."""
    rows = reports.channel_report(warehouse.read(CHANNELS))
    written = warehouse.replace(CHANNEL_REPORT, rows)
    return JobResult(written, {"table": CHANNEL_REPORT.name})


def export_trajectory_report(warehouse: Warehouse, time_zone: str = "UTC") -> JobResult:
    """Write every snapshot formatted for the video detail page, with times in `time_zone`."""
    rows = reports.trajectory_report(
        warehouse.read(VIDEOS), warehouse.read(SNAPSHOTS), time_zone
    )
    written = warehouse.replace(TRAJECTORY_REPORT, rows)
    return JobResult(written, {"table": TRAJECTORY_REPORT.name})
