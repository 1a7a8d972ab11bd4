"""Table definitions for the tracker: schemas, keys, constraints and defaults."""

from dataclasses import dataclass, replace

VIDEO_STATUSES = ("active", "archived", "deleted")
DEFAULT_INTERVAL_HOURS = 6


@dataclass(frozen=True)
class Field:
    """A column definition with the constraints enforced on ingested values."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    counter: bool = False
    positive: bool = False
    allowed: tuple[str, ...] = ()
    default: int | str | None = None
    defaults_to_run_time: bool = False


@dataclass(frozen=True)
class Table:
    """The schema and storage layout of a warehouse table.

    If `dated_by` is set, files are partitioned by that column's UTC date. Pending upserts are
    compacted once there are `max_pending_upserts`. If `has_running_ids` is set, jobs assign new
    rows keys greater than any previously used. Each column in `looked_up_by` gets a Bloom filter.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    dated_by: str | None = None
    sorted_by: tuple[str, ...] = ()
    looked_up_by: tuple[str, ...] = ()
    max_pending_upserts: int = 24
    has_running_ids: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


def fields(**column_types: str) -> tuple[Field, ...]:
    """Build fields with no constraints or defaults."""
    return tuple(Field(name, data_type) for name, data_type in column_types.items())


def _text_field(
    name: str, max_length: int | None = None, required: bool = False
) -> Field:
    return Field(name, "string", required=required, max_length=max_length)


def _counter_field(
    name: str, data_type: str = "bigint", required: bool = True
) -> Field:
    return Field(name, data_type, required=required, counter=True, default=0)


def _run_time_field(name: str) -> Field:
    return Field(name, "timestamp", required=True, defaults_to_run_time=True)


CHANNELS = Table(
    "channel_stats",
    key=("channel_id",),
    fields=(
        _text_field("channel_id", 64, required=True),
        _text_field("channel_title", 255, required=True),
        _text_field("channel_description"),
        Field("published_at", "timestamp"),
        _text_field("country", 10),
        _counter_field("total_views"),
        _counter_field("subscriber_count"),
        _counter_field("video_count", "int"),
        _run_time_field("processed_at"),
        _run_time_field("created_at"),
        _text_field("title", 255),
        _text_field("tier_category", 64),
        _text_field("uploads_playlist_id", 64),
        Field("last_checked_at", "timestamp"),
    ),
    sorted_by=("channel_id",),
)
CHANNEL_RECORD_COLUMNS = CHANNELS.columns[:9]
CHANNEL_CORE_COLUMNS = CHANNELS.columns[:10]

VIDEOS = Table(
    "videos",
    key=("video_id",),
    fields=(
        _text_field("video_id", 64, required=True),
        _text_field("channel_id", 64, required=True),
        Field("published_at", "timestamp", required=True),
        replace(
            _text_field("status", 16, required=True),
            allowed=VIDEO_STATUSES,
            default="active",
        ),
        Field("last_polled_at", "timestamp"),
        Field("next_poll_at", "timestamp"),
        Field(
            "current_interval_hours",
            "decimal(5,2)",
            required=True,
            positive=True,
            default=DEFAULT_INTERVAL_HOURS,
        ),
        _run_time_field("created_at"),
        _text_field("title", 255),
        _text_field("description"),
        _text_field("thumbnail_url"),
        Field("tags", "array<string>"),
        _text_field("category_id", 16),
        _text_field("duration", 32),
    ),
    sorted_by=("channel_id",),
)
VIDEO_QUEUE_COLUMNS = VIDEOS.columns[:8]
VIDEO_METADATA_COLUMNS = VIDEOS.columns[8:]

VIDEO_COUNTERS = ["view_count", "like_count", "comment_count"]

SNAPSHOTS = Table(
    "view_timeseries",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        _text_field("video_id", 64, required=True),
        _run_time_field("scraped_at"),
        *(_counter_field(name) for name in VIDEO_COUNTERS),
    ),
    dated_by="scraped_at",
    sorted_by=("video_id", "scraped_at"),
    looked_up_by=("video_id",),
    has_running_ids=True,
)

REPAIRED_SNAPSHOTS = replace(
    SNAPSHOTS,
    name="view_timeseries_repaired",
    fields=SNAPSHOTS.fields + fields(repaired_counters="array<string>"),
)

# Salt column that spreads a high-volume video across buckets in the bucketed snapshots table.
LANE = "lane"

TRENDS = Table(
    "video_trends",
    key=("id",),
    fields=(
        Field("id", "bigint", required=True),
        _text_field("video_id", 64, required=True),
        _text_field("channel_title", 255, required=True),
        _text_field("project_category", 100),
        _text_field("title", required=True),
        _text_field("description"),
        Field("published_at", "timestamp", required=True),
        _text_field("thumbnail_url"),
        Field("tags", "array<string>"),
        _text_field("category_id", 10),
        _text_field("live_broadcast_content", 50),
        *(_counter_field(name, required=False) for name in VIDEO_COUNTERS),
        _text_field("duration", 50),
        _text_field("dimension", 10),
        _text_field("definition", 10),
        _text_field("caption", 10),
        Field("licensed_content", "boolean"),
        _text_field("projection", 20),
        Field("topic_categories", "array<string>"),
        _text_field("upload_status", 50),
        _text_field("privacy_status", 50),
        Field("embeddable", "boolean"),
        Field("public_stats_viewable", "boolean"),
        _run_time_field("captured_at"),
    ),
    sorted_by=("video_id",),
    looked_up_by=("video_id",),
    has_running_ids=True,
)

_ARCHIVE_AUDIT_FIELDS = (
    Field("archive_id", "bigint", required=True),
    _run_time_field("archived_at"),
)

CHANNELS_ARCHIVE = Table(
    "channel_stats_archive",
    key=("archive_id",),
    fields=(*_ARCHIVE_AUDIT_FIELDS, *CHANNELS.fields),
    looked_up_by=("channel_id",),
)

VIDEOS_ARCHIVE = Table(
    "videos_archive",
    key=("archive_id",),
    fields=_ARCHIVE_AUDIT_FIELDS
    + fields(
        video_id="string",
        channel_id="string",
        published_at="timestamp",
        status="string",
        last_polled_at="timestamp",
        next_poll_at="timestamp",
        current_interval_hours="int",
        created_at="timestamp",
    ),
    looked_up_by=("video_id", "channel_id"),
)

VIDEOS_FULL_ARCHIVE = Table(
    "videos_full_archive",
    key=("archive_id",),
    fields=(*_ARCHIVE_AUDIT_FIELDS, *VIDEOS.fields),
)

SNAPSHOTS_ARCHIVE = Table(
    "view_timeseries_archive",
    key=("archive_id",),
    fields=(
        *_ARCHIVE_AUDIT_FIELDS,
        Field("original_id", "bigint"),
        *SNAPSHOTS.fields[1:],
    ),
    looked_up_by=("video_id",),
)

RESPONSES = Table(
    "api_responses",
    key=("request_id",),
    fields=fields(
        request_id="string",
        job="string",
        run_at="timestamp",
        endpoint="string",
        requested_ids="array<string>",
        key_label="string",
        http_status="int",
        fetched_at="timestamp",
        body="string",
    ),
)

MESSAGES = Table(
    "channel_messages",
    key=("message_id",),
    fields=fields(
        message_id="bigint",
        message_key="binary",
        message_value="binary",
        arrived_at="timestamp",
    ),
)

CSV_LINES = Table(
    "channel_csv_lines",
    key=("line_id",),
    fields=fields(line_id="bigint", file_name="string", csv_text="string"),
)

WATCH_LISTS = Table(
    "watch_lists",
    key=("list_id",),
    fields=fields(list_id="bigint", channel_ids="string"),
)

PLANNED_UPLOADS = Table(
    "planned_uploads",
    key=("request_id",),
    fields=fields(
        request_id="string",
        title="string",
        thumbnail_url="string",
        scheduled_upload_time="timestamp",
    ),
)

THUMBNAIL_IMAGES = Table(
    "thumbnail_images",
    key=("fetch_id",),
    fields=fields(
        fetch_id="bigint",
        thumbnail_url="string",
        fetched_at="timestamp",
        image="binary",
    ),
)

STORED_TABLES = (
    CHANNELS,
    VIDEOS,
    SNAPSHOTS,
    TRENDS,
    CHANNELS_ARCHIVE,
    VIDEOS_ARCHIVE,
    SNAPSHOTS_ARCHIVE,
)
INPUT_TABLES = (
    RESPONSES,
    MESSAGES,
    CSV_LINES,
    WATCH_LISTS,
    PLANNED_UPLOADS,
    THUMBNAIL_IMAGES,
)


def build_quarantine_table(table: Table) -> Table:
    """Define the quarantine table for `table`, holding each rejected row as JSON and the reason."""
    return Table(
        f"{table.name}_quarantine",
        key=(),
        fields=fields(run="string", problem="string", record="string"),
    )
