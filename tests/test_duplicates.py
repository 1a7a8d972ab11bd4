"""Tests for duplicate key detection on tables that are too large for a single task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparison import assert_same_rows, run_sql
from tests.metrics import count_shuffled_rows
from tests.rows import columns, values
from viewtrail.operators import constraints
from viewtrail.plans import audits
from viewtrail.plans.definitions import load_sql_definition


@pytest.fixture
def small_tasks(monkeypatch) -> None:
    monkeypatch.setattr(constraints, "ROWS_PER_TASK", 200)


def test_rows_per_task_are_bounded(spark, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    input_df = spark.range(6_000_000).selectExpr("id div 2 AS id")
    duplicates_df = constraints.duplicates(input_df, ["id"])
    partition_counts_df = duplicates_df.groupBy(spark_partition_id()).agg(
        F.sum("row_count").alias("rows")
    )
    rows_per_task = values(partition_counts_df, "rows")
    assert sum(rows_per_task) == 6_000_000
    assert max(rows_per_task) < 550_000


@pytest.mark.parametrize("hot", ["live", None])
def test_hot_key_is_aggregated_before_shuffle(spark, small_tasks, hot):
    input_df = columns(
        spark, video_id=[hot] * 5000 + [f"v{n}" for n in range(1000)] + ["v7"]
    )
    duplicates_df = constraints.duplicates(input_df, ["video_id"])
    assert count_shuffled_rows(duplicates_df) < 1500
    assert Counter(map(tuple, duplicates_df.collect())) == Counter(
        [(hot, 5000), ("v7", 2)]
    )


def test_rare_and_hot_keys_are_reported_once_with_exact_counts(spark, small_tasks):
    key_counts = Counter({(f"v{n}", "x"): n for n in range(1, 140)})
    key_counts |= Counter({("a", None): 600, (None, "a"): 1, (None, None): 3})
    key_counts |= Counter({("a", "b"): 2, ("A", "b"): 1, ("a ", "b"): 1, ("ab", ""): 1})
    first, second = zip(*key_counts.elements())
    input_df = columns(
        spark, first=list(first), second=list(second), other=list(range(len(first)))
    )
    duplicate_rows = constraints.duplicates(input_df, ["first", "second"]).collect()
    assert Counter(map(tuple, duplicate_rows)) == Counter(
        (*key, n) for key, n in key_counts.items() if n > 1
    )


def test_audit_matches_sql_definition_across_many_tasks(
    spark, awkward_dir, small_tasks
):
    expected = run_sql(awkward_dir, load_sql_definition("duplicate_keys"))
    assert_same_rows(audits.duplicate_keys(spark, awkward_dir), expected)
