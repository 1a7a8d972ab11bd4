"""Helpers for running streaming queries with exactly-once writes to the warehouse."""

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from viewtrail.session import materialize
from viewtrail.sources.warehouse import APPEND, Run, Warehouse, Write
from viewtrail.tables import Table, fields

DEFAULT_INTERVAL = "30 seconds"
BATCH_TIME = "batch_time"


def start(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[Run, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
    summarize: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` on each non-empty micro-batch.

    The checkpoint is stored in the warehouse. Each micro-batch is a `Run` identified by its
    checkpoint ID and batch ID, so a batch replayed after a restart resumes the same run without
    data loss or duplicates. Batches are aggregated with `summarize`, if given, and materialized so
    the source and any state are read only once. If `interval` is None, the query processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checkpoint_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        materialized_df = materialize(summarize(batch_df) if summarize else batch_df)
        if not materialized_df.isEmpty():
            write_batch(
                Run(warehouse, f"{name}_{checkpoint_id}_{batch_id}"), materialized_df
            )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.output}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def tail_table(
    name: str,
    table: Table,
    warehouse: Warehouse,
    start_job: Callable[..., StreamingQuery],
    interval: str | None = DEFAULT_INTERVAL,
    max_appends: int | None = None,
) -> None:
    """Run a streaming job on a table's current contents, then on each committed append.

    Spark's file source would read partially written files, reprocess compacted ones and split a
    write across batches. Instead, it is given complete writes, at most `max_appends` at a time, and
    the job runs from its checkpoint until it has consumed them. The selected paths are persisted
    under `name` first and replayed after a restart. If `interval` is None, return once the job has
    caught up.
    """
    offsets_table = Table(
        f"{name}_stream_offer", key=(), fields=fields(paths="array<string>")
    )
    saved_offset = warehouse.read(offsets_table, missing_ok=True).first()
    selected_paths = saved_offset.paths if saved_offset else []
    writes = [
        write for write in warehouse.listed(table) if write.path in selected_paths
    ]
    while True:
        if writes:
            stream_df = warehouse.read_stream(table, writes)
            start_job(stream_df, warehouse, interval=None).awaitTermination()
        if writes := _get_next_appends(warehouse, table, selected_paths, max_appends):
            selected_paths = [write.path for write in writes]
            one_row_df = warehouse.spark.range(1, numPartitions=1)
            warehouse.replace(
                offsets_table, one_row_df.select(lit(selected_paths).alias("paths"))
            )
        elif interval:
            time.sleep(pd.Timedelta(interval).total_seconds())
        else:
            return


def _get_next_appends(
    warehouse: Warehouse, table: Table, last_paths: list[str], limit: int | None
) -> list[Write]:
    if not last_paths:
        live_writes = warehouse.live(table)
        base_end = max(
            (i + 1 for i, w in enumerate(live_writes) if w.mode != APPEND), default=0
        )
        return live_writes[: base_end or limit] if limit else live_writes

    folders = [warehouse.files.qualified(folder) for folder in warehouse.folders]

    def sort_key(path: str) -> tuple[int, str]:
        """Order writes by path alone, since the last processed write may have been expired."""
        for index, folder in enumerate(folders):
            if path.startswith(
                (f"{folder}/{table.name}.parquet", f"{folder}/{table.name}/")
            ):
                return index, path
        raise ValueError(
            f"this stream has read {path}, which is not in its input folders"
        )

    new_writes = (
        w
        for w in warehouse.listed(table)
        if sort_key(w.path) > sort_key(last_paths[-1])
    )
    return [w for w in new_writes if w.mode == APPEND and warehouse.is_finished(w)][
        :limit
    ]


def emit_new_minimums(
    stream_df: DataFrame, key_cols: list[str], order_by: list[str]
) -> DataFrame:
    """Emit each key's running minimum row by `order_by`, only in the batch where it arrives.

    `order_by` must include `BATCH_TIME`, which is stable when Spark replays a batch. Listing it
    first makes the result from a key's first batch final. Rows are partially aggregated before
    the shuffle, and the state holds one row per key. Requires the 'update' output mode.
    """
    return (
        stream_df.withColumn(BATCH_TIME, current_timestamp())
        .groupBy(*key_cols)
        .agg(F.min(struct(*order_by)).alias("least"))
        .select(*key_cols, "least.*")
        .where(col(BATCH_TIME) == current_timestamp())
        .drop(BATCH_TIME)
    )
