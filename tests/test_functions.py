from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.rows import NOW, at, columns
from viewtrail.functions import (
    cadence,
    display,
    engagement,
    numbers,
    payload,
    text,
    times,
)

INT64 = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, cases: dict, column_name: str = "value") -> None:
        result_df = columns(spark, **{column_name: list(cases)}).select(
            column_fn(col(column_name))
        )
        assert dict(zip(cases, result_df.toArrow()[0].to_pylist())) == cases

    return assert_cases


def test_strip_removes_only_surrounding_unicode_whitespace(check):
    check(
        text.strip,
        {"\t a b\u00a0\u3000\n": "a b", "\u200bx": "\u200bx", " ": "", None: None},
    )


def test_words_lowercases_deduplicates_and_preserves_combining_marks(check):
    check(
        text.words,
        {"One, ONE two_2!": ["one", "two", "2"], "தமிழ் 🔥": ["தமிழ்"], None: []},
    )


def test_playlist_id_is_extracted_from_url(check):
    check(
        text.playlist_id,
        {" UU1\t": "UU1", "https://v.example/?a=1&list=UU2 ": "UU2", "a=": ""},
    )


def test_size_tier_lower_bounds_are_inclusive(check):
    cases = {
        None: "Micro (<1K)",
        999: "Micro (<1K)",
        1_000: "Small (1K–10K)",
        10_000: "Mid (10K–100K)",
        999_999: "Large (100K–1M)",
        1_000_000: "Mega (1M+)",
    }
    check(lambda _: engagement.size_tier(), cases, "subscriber_count")


def test_channel_age_counts_elapsed_days_not_calendar_days(check):
    cases = {at(hours=-2): 0, at(hours=-24): 1, at(hours=36): -1, None: None}
    check(lambda _: engagement.channel_age_days(NOW), cases, "published_at")


def test_metrics_handle_zero_denominator_and_propagate_null_numerator(spark):
    channels_df = columns(
        spark,
        total_views=[201, 0, None],
        subscriber_count=[3, 0, 10],
        video_count=[200, 0, 5],
    )
    rounded_df = channels_df.select(*engagement.rounded_engagement_metrics().values())
    assert rounded_df.collect() == [(1.01, 67.0, 1.492537), (0, 0, 0), (None, None, 0)]
    unrounded_df = channels_df.select(*engagement.engagement_metrics().values())
    assert unrounded_df.collect() == [
        (1.005, 67.0, 300 / 201),
        (0, 0, 0),
        (None, None, 0),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(INT64, INT64), min_size=30, max_size=30))
def test_rounded_ratio_is_exact_for_any_int64_inputs(spark, pairs):
    def compute_expected_ratio(numerator: int, denominator: int) -> float:
        if denominator <= 0:
            return 0.0
        millionths = int(Fraction(abs(numerator) * 10**8, denominator) + Fraction(1, 2))
        return (millionths if numerator >= 0 else -millionths) / 10**6

    input_df = columns(spark, n=[n for n, _ in pairs], d=[d for _, d in pairs])
    ratios_df = input_df.select(
        numbers.rounded_ratio(col("n"), col("d"), places=6, times=100)
    )
    assert [row[0] for row in ratios_df.collect()] == [
        compute_expected_ratio(*pair) for pair in pairs
    ]


def test_floor_div_rounds_down_and_ceil_div_rounds_up(check):
    check(
        lambda n: numbers.floor_div(n, 3),
        {7: 2, 6: 2, -7: -3, 2**62 + 1: (2**62 + 1) // 3},
    )
    check(lambda n: numbers.ceil_div(n, 3), {7: 3, 6: 2, -7: -2, 0: 0})


def test_cadences_differ_at_two_hour_boundary(check):
    hour = times.HOUR
    wait_seconds_by_age = {
        -hour: 298.8,
        hour: 298.8,
        hour + 1: 900,
        2 * hour: 900,
        2 * hour + 1: 3600,
    }
    check(
        lambda age: cadence.THREE_STEP.wait_micros(age) / times.SECOND,
        wait_seconds_by_age,
    )
    check(cadence.THREE_STEP.interval_hours, {0: Decimal("0.08")})
    check(
        cadence.TWO_STEP.interval_hours,
        {2 * hour - 1: Decimal("0.25"), 2 * hour: Decimal(1)},
    )


def test_compact_numbers_round_half_up_into_the_next_unit(check):
    cases = {
        0: "0",
        -999: "-999",
        1_000: "1K",
        1_250: "1.3K",
        -1_250: "-1.3K",
        999_949: "999.9K",
        999_950: "1M",
        21_300_456_789: "21.3B",
        10**15: "1000T",
        -(2**63): "-9223372T",
        None: "—",
    }
    check(display.compact_number, cases)


def test_time_labels_use_given_timezone(check):
    cases = {
        at(days=-26, hours=9, minutes=34, seconds=59): "Jan 5, 2024, 03:04 PM",
        None: "—",
    }
    check(lambda timestamp: display.format_time_label(timestamp, "+05:30"), cases)


def test_date_parts_use_utc_before_and_after_epoch(check):
    pre_epoch_week_end = times.EPOCH.replace(
        year=1969, month=12, day=28, hour=23, minute=59, second=59
    )
    check(times.utc_hour, {pre_epoch_week_end: 23, NOW: 0})
    check(times.utc_weekday, {pre_epoch_week_end: 7, NOW: 3})
    check(times.utc_week, {pre_epoch_week_end: -1, times.EPOCH: 0})


def test_parses_iso_durations_to_seconds(check):
    valid_cases = {"PT4M13S": 253, "P1DT2H3M": 93_780, "P2D": 172_800}
    invalid_cases = dict.fromkeys(
        ["P0D", "P", "", "pt5s", "PT1.5S", "P1W", "PT5S\n", None]
    )
    check(times.duration_seconds, valid_cases | invalid_cases)


def test_is_json_object_accepts_only_a_single_complete_object(check):
    # The malformed inputs are synthetic.
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    malformed = [
        '{"a": 1} x',
        "{}{}",
        "{}}",
        '{"a": {"b": 1}',
        '{"a": "x',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    malformed += [
        '{"a": 1}, "b": [2]',
        '{}, "complete": true} x',
        "{}, {}",
        '{}, {"seal": "1"}] x',
    ]
    valid += ['{"seal": {"a": [1]}}']
    other_invalid = ['{"a": 1,}', "[{}]", "null", "3", "", None]
    check(
        payload.is_json_object,
        dict.fromkeys(valid, True) | dict.fromkeys(malformed + other_invalid, False),
    )


def test_parse_instant_requires_timezone(check):
    valid = [
        "2024-01-31T00:00:00Z",
        "2024-01-31T05:30+05:30",
        "2024-01-30T16:00:00.000-0800",
    ]
    invalid = [
        "2024-01-31T00:00:00",
        "2024-01-31",
        "2024-02-30T00:00:00Z",
        "now",
        "",
        None,
    ]
    check(payload.parse_instant, dict.fromkeys(valid, NOW) | dict.fromkeys(invalid))


def test_unparseable_counter_defaults_to_zero(check):
    check(
        payload.parse_counter,
        {"12": 12, "-3": -3, "1.5": 0, "n/a": 0, "9" * 20: 0, None: 0},
    )


def test_naive_datetime_is_treated_as_utc(spark):
    result_df = spark.range(1).select(times.timestamp_literal(NOW.replace(tzinfo=None)))
    assert result_df.toArrow()[0].cast(pa.int64()).to_pylist() == [
        NOW.timestamp() * times.SECOND
    ]
