"""Jobs that interface with the fetcher: plan its API requests and validate its landed responses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    unix_micros,
)

from viewtrail.functions.numbers import ceil_div
from viewtrail.jobs.backfill import untitled_videos
from viewtrail.jobs.common import JobResult, quarantine
from viewtrail.jobs.ingestion import is_trackable
from viewtrail.jobs.polling import due_videos
from viewtrail.operators.grouping import union_all
from viewtrail.operators.ordered import with_position
from viewtrail.session import materialize
from viewtrail.sources.responses import (
    IDS_PER_REQUEST,
    parse_request_item_ids,
    explode_item_ids,
)
from viewtrail.sources.warehouse import Warehouse
from viewtrail.sources.watch_lists import explode_watch_lists
from viewtrail.tables import CHANNELS, RESPONSES, VIDEOS, WATCH_LISTS, Table, fields

REQUEST_BATCHES = Table(
    "request_batches",
    key=("job", "batch_no"),
    fields=fields(job="string", batch_no="bigint", id_count="int", ids="string"),
    sorted_by=("job", "batch_no"),
)


def get_ids_to_request(
    channels: DataFrame, videos: DataFrame, watch_lists: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the ids to fetch for each job. Request order is `priority`, `place`, then `id`."""

    def select_ids(
        job: str, df: DataFrame, id_col: str, priority: Column, position: Column
    ) -> DataFrame:
        return df.select(
            lit(job).alias("job"),
            priority.cast("bigint").alias("priority"),
            position.alias("place"),
            col(id_col).alias("id"),
        )

    default_rank = lit(0)
    entries = explode_watch_lists(watch_lists)
    return union_all(
        [
            select_ids(
                "poll",
                due_videos(videos, as_of),
                "video_id",
                unix_micros("next_poll_at"),
                default_rank,
            ),
            select_ids(
                "backfill",
                untitled_videos(videos),
                "video_id",
                default_rank,
                default_rank,
            ),
            select_ids(
                "ingest",
                channels.filter(is_trackable()),
                "channel_id",
                default_rank,
                default_rank,
            ),
            select_ids(
                "extract", entries, "channel_id", col("list_id"), col("position")
            ),
        ]
    )


def batch_ids(ids_df: DataFrame, batch_size: int = IDS_PER_REQUEST) -> DataFrame:
    """Split each job's ordered ids into consecutive, comma-separated batches of up to `batch_size`."""
    sorted_entries = sort_array(collect_list(struct("position", "id")))
    return (
        with_position(ids_df, ["job"], ["priority", "place", "id"])
        .groupBy("job", ceil_div(col("position"), batch_size).alias("batch_no"))
        .agg(
            count("*").cast("int").alias("id_count"),
            array_join(sorted_entries["id"], ",").alias("ids"),
        )
    )


def plan_requests(warehouse: Warehouse, as_of: datetime) -> JobResult:
    """Write the `request_batches` table for the fetcher, with one row per API request."""
    tables = (warehouse.read(table, missing_ok=True) for table in (VIDEOS, WATCH_LISTS))
    ids_df = get_ids_to_request(warehouse.read(CHANNELS), *tables, as_of)
    batches = warehouse.replace(REQUEST_BATCHES, batch_ids(ids_df))
    return JobResult(batches, {"requests": batches.count()})


def check_responses(
    warehouse: Warehouse, responses: DataFrame, as_of: datetime
) -> JobResult:
    """List the items in all successful responses and quarantine those with malformed bodies."""
    requests = materialize(parse_request_item_ids(responses))
    malformed = requests.filter(col("item_ids").isNull()).drop("item_ids")
    malformed = malformed.withColumn("problem", lit("unreadable_body"))
    quarantine(warehouse.attempt("check_responses", as_of), malformed, RESPONSES)
    return JobResult(
        explode_item_ids(requests), {"unreadable_responses": malformed.count()}
    )
