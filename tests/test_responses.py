"""Test that a valid body is one complete JSON object and is parsed once. Bodies are synthetic."""

import json
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import NOW, make_df, make_response, values
from viewtrail.analytics.operations import run_summary
from viewtrail.jobs import ingestion, polling
from viewtrail.plans.common import read
from viewtrail.sources import responses as api
from viewtrail.tables import RESPONSES

FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    " ",
    '"',
    '"a":',
    "1",
    "{}",
    '{"items":[]}',
    '{"a":1',
    "x",
]


def get_validity_flags(spark, bodies: list) -> list[bool]:
    responses = [
        make_response(f"{n:05}", "poll", "videos", [], [], body=b)
        for n, b in enumerate(bodies)
    ]
    parsed_df = api.with_items(make_df(spark, RESPONSES, responses)).withColumn(
        "good", api.is_successful_response()
    )
    return [is_valid for _, is_valid in values(parsed_df, "request_id", "good")]


def is_one_object(body: str) -> bool:
    try:
        return isinstance(json.loads(body), dict)
    except json.JSONDecodeError:
        return False


def test_only_single_complete_json_object_is_valid(spark):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}', '{"a": 1e999}']
    invalid = [
        '{"a": 1} x',
        "{}{}",
        "{}}",
        "{}]",
        "{},1]",
        '{},1,"x',
        '{"a": {"b": 1}',
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 1}, "b": [2]',
        "{}, {}",
        '{"a": 1,}',
        "[{}]",
        "null",
        "",
        None,
    ]
    invalid += [
        '{"items": [{"id": x}]}',
        '{"items": [{"id": "\\q"}]}',
        '{},{"seal":1}],"parts":[{}',
    ]
    assert get_validity_flags(spark, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_body_validation_matches_python_json_parser(spark, random):
    bodies = [
        "".join(random.choices(FRAGMENTS, k=random.randint(1, 5))) for _ in range(2000)
    ]
    assert get_validity_flags(spark, bodies) == list(map(is_one_object, bodies))


def test_schema_mismatch_does_not_affect_other_fields_or_items(spark):
    items = [
        {"id": "a", "statistics": 7},
        "x",
        {"id": 5, "statistics": {"viewCount": 12}},
    ]
    responses = [
        make_response("r", "poll", "videos", [], items),
        make_response("s", "poll", "videos", [], {}),
    ]
    successful_df = api.parse_successful_responses(
        make_df(spark, RESPONSES, responses), api.STATISTICS_ITEM, "poll"
    )
    items_df = api.explode_response_items(successful_df).withColumns(
        api.video_counters()
    )
    assert successful_df.count() == 2
    assert values(items_df, "position", "item.id", "view_count") == [
        (1, "a", 0),
        (2, None, 0),
        (3, "5", 12),
    ]


@pytest.mark.parametrize(
    "reader",
    [
        api.item_index,
        run_summary,
        polling.poll_answers,
        ingestion.channel_lookups,
        lambda responses: ingestion.parse_playlist_entries(responses, NOW),
        lambda responses: api.extract_video_metadata(responses, "ingest"),
    ],
)
def test_valid_body_is_parsed_once(spark, awkward_dir, capsys, reader):
    reader(*read(spark, awkward_dir, RESPONSES)).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert re.search(r"\.error\) THEN [^=]*? ELSE [^=]*?parseJson", plan)
