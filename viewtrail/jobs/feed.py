"""End-to-end channel feed pipeline: from watch lists through the topic to the metrics table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from viewtrail.jobs.common import JobResult
from viewtrail.jobs.extraction import extract_to_messages
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.messages import KafkaTopic
from viewtrail.sources.warehouse import Warehouse, empty
from viewtrail.streaming import runner
from viewtrail.streaming.channel_metrics import CHANNEL_METRICS, start_channel_metrics
from viewtrail.tables import MESSAGES


def run_channel_feed(
    warehouse: Warehouse,
    watch_lists: DataFrame,
    responses: DataFrame,
    as_of: datetime,
    topic: KafkaTopic | None = None,
    target: DatabaseTable | None = None,
    max_per_trigger: int | None = None,
) -> JobResult:
    """Publish the watched channels' records, drain the topic and return the target table.

    `topic` and `target` default to the warehouse's `channel_messages` and `channel_metrics` tables.
    Both steps resume after an interruption, and rerunning the feed appends no rows.
    """
    spark = warehouse.spark

    def read_target() -> DataFrame:
        return (
            target.read(spark)
            if target
            else warehouse.read(CHANNEL_METRICS, missing_ok=True)
        )

    if target:
        target.append(empty(spark, CHANNEL_METRICS))
    count_before = read_target().count()
    published = extract_to_messages(warehouse, responses, as_of, topic, watch_lists)
    start_query = partial(start_channel_metrics, target=target)
    if topic:
        start_query(
            topic.read_stream(spark, max_per_trigger), warehouse, interval=None
        ).awaitTermination()
    else:
        runner.tail_table(
            CHANNEL_METRICS.name,
            MESSAGES,
            warehouse,
            start_query,
            None,
            max_per_trigger,
        )
    rows = read_target()
    return JobResult(
        rows, published.report | {"rows_appended": rows.count() - count_before}
    )
