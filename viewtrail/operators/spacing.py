"""Downsampling of event times to enforce a minimum gap between retained events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when

from viewtrail.operators.ordered import with_earlier_min
from viewtrail.session import materialize


def downsample_by_min_gap(events: DataFrame, key: str, gap: int) -> DataFrame:
    """Keep each key's first event, then each event more than `gap` after the last retained one.

    `events` has the columns `key`, `moment` (an integer event time, unique per key) and `previous`
    (the key's preceding event time, or null). The result has only `key` and `moment`.

    Each selection depends on the previous one, but no key is scanned sequentially in a single task.
    An event more than `gap` after its predecessor is always retained and starts a session. Within a
    session, each event links to the one that would be retained next. Pointer jumping doubles the
    link length on each iteration, reaching the first 2, 4, 8, ... events of each chain.
    """
    is_session_start = coalesce(col("moment") - col("previous") > gap, lit(True))
    retained = events.filter(is_session_start).select(key, "moment")
    links = materialize(
        _build_successor_links(
            events.withColumn("opens_burst", is_session_start), key, gap
        )
    )
    while not links.isEmpty():
        successors = retained.join(links, [key, "moment"]).selectExpr(
            key, "target AS moment"
        )
        retained = materialize(retained.unionByName(successors))
        next_hops = links.selectExpr(key, "moment AS target", "target AS beyond")
        links = materialize(
            links.join(next_hops, [key, "target"]).selectExpr(
                key, "moment", "beyond AS target"
            )
        )
    return retained


def _build_successor_links(events: DataFrame, key: str, gap: int) -> DataFrame:
    """Link each event to `target`, the first event more than `gap` later, if in the same session."""
    timeline = events.select(
        key, "moment", "opens_burst", explode(lit([False, True])).alias("is_target")
    )
    is_target = col("is_target")
    sort_key = when(is_target, col("moment")).otherwise(col("moment") + gap)
    target = when(is_target, struct("moment", "opens_burst"))
    return (
        with_earlier_min(timeline, [key], [-sort_key, "is_target"], target, "next")
        .filter(~is_target & ~col("next.opens_burst"))
        .selectExpr(key, "moment", "next.moment AS target")
    )
