"""Helpers for reading Spark SQL metrics from a query's executed plan."""

from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame


def collect_operator_metrics(df: DataFrame, prefix: str, metric: str) -> list[int]:
    """Execute `df` and return `metric` for each physical operator whose name starts with `prefix`."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    return [
        n.metrics().apply(metric).value()
        for n in nodes
        if n.nodeName().startswith(prefix)
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten"))


def count_scanned_rows(df: DataFrame) -> int:
    return sum(collect_operator_metrics(df, "Scan parquet", "numOutputRows"))


def _walk_plan(node: JavaObject) -> Iterator[JavaObject]:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))
