"""Extraction parses only the requests it needs and does not shuffle the parsed records."""

import pytest

from tests.metrics import collect_operator_metrics, count_shuffled_rows
from tests.rows import NOW, make_response, values, write_tables
from viewtrail.jobs.extraction import build_channel_records
from viewtrail.plans.common import read
from viewtrail.tables import RESPONSES, WATCH_LISTS

ITEMS = [{"id": f"channel {n:03}"} for n in range(200)]


@pytest.fixture
def records(spark, tmp_path, settings):
    """Channel records from three copies of one matching response, among others that yield none."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    responses = 3 * [
        make_response("wanted", "extract", "channels", ["other", "watched"], ITEMS)
    ] + [
        make_response("unwatched", "extract", "channels", ["other"], ITEMS),
        make_response(
            "refused", "extract", "channels", ["watched"], ITEMS, http_status=403
        ),
        # Synthetic response body, deliberately truncated.
        make_response(
            "cut off",
            "extract",
            "channels",
            ["watched"],
            [],
            body='{"items": [{"id": "a"}',
        ),
        make_response("other job", "ingest", "channels", ["watched"], ITEMS),
    ]
    watch_lists = [{"list_id": 1, "channel_ids": " watched ,,watched"}]
    input_dir = write_tables(tmp_path, {WATCH_LISTS: watch_lists, RESPONSES: responses})
    return build_channel_records(*read(spark, input_dir, WATCH_LISTS, RESPONSES), NOW)


def test_matching_request_yields_one_record_per_item(records):
    assert values(records, "landing.request_id", "channel_id") == [
        ("wanted", item["id"]) for item in ITEMS
    ]


def test_duplicate_and_unwatched_requests_are_not_exploded(records):
    assert max(collect_operator_metrics(records, "Generate", "numOutputRows")) == len(
        ITEMS
    )


def test_requests_are_shuffled_but_not_their_records(records):
    assert count_shuffled_rows(records) < len(ITEMS) / 4
