"""Tests for every catalog query, against its SQL definition and on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_same_rows, run_sql
from viewtrail.plans.catalog import QUERIES
from viewtrail.plans.definitions import load_sql_definition, has_sql_definition

FIXED_ROW_COUNTS = {
    "baseline_view_curve": 30,
    "forecast_backtest": 30,
    "poll_quota_plan": 288,
    "rotation_counts": 3,
    "table_row_counts": 3,
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=spark.sparkContext.defaultParallelism)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_definition(results, request, name, tables):
    expected = run_sql(request.getfixturevalue(tables), load_sql_definition(name))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == FIXED_ROW_COUNTS.get(name, 0)
