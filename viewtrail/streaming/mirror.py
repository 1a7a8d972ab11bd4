"""Mirror the channel topic to the warehouse to keep messages beyond the broker's retention."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewtrail.sources.warehouse import Run, Warehouse
from viewtrail.streaming import runner
from viewtrail.tables import MESSAGES


def start_mirror(
    messages: DataFrame,
    warehouse: Warehouse,
    interval: str | None = runner.DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append every raw message, unmodified, to `channel_messages` for batch queries to read.

    `messages` must not be read from that table, or the stream would consume its own output.
    """

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.append(MESSAGES, batch_df)

    return runner.start("mirror", messages, warehouse, write_batch, interval)
