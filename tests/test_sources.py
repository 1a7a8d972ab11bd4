import csv
import io
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.rows import (
    NOW,
    at,
    channel,
    columns,
    make_df,
    message,
    make_response,
    values,
)
from viewtrail.jobs.exports import enrich_channels
from viewtrail.sources import messages, seed_csv
from viewtrail.sources.database import DatabaseTable
from viewtrail.sources.responses import item_index, read_responses
from viewtrail.tables import (
    CHANNEL_RECORD_COLUMNS,
    CHANNELS,
    CSV_LINES,
    MESSAGES,
    RESPONSES,
)

CSV_FIELD = st.text(' ,"\n\r\\aé', max_size=6)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.tuples(*[CSV_FIELD] * 6), min_size=20, max_size=20))
def test_csv_fields_round_trip(spark, records):
    def to_csv_line(record: tuple) -> str:
        csv.writer(buffer := io.StringIO()).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        {"line_id": n, "csv_text": to_csv_line(record)}
        for n, record in enumerate(records)
    ]
    parsed_df = seed_csv.parse_records_by_position(make_df(spark, CSV_LINES, lines))
    assert values(parsed_df.filter("complete"), *seed_csv.SEED_COLUMNS) == sorted(
        records
    )


def test_unclosed_quote_marks_record_incomplete(spark):
    texts = ['a,t,US,1,2,p,"seventh', 'a,t,US,1,2,"p', 'a,t,US,1,2,"p"']
    lines = [{"line_id": n, "csv_text": text} for n, text in enumerate(texts)]
    seeds_df = seed_csv.clean_seeds(
        seed_csv.parse_records_by_position(make_df(spark, CSV_LINES, lines))
    )
    assert values(seeds_df, "line_id", "problem") == [
        (0, "field_count"),
        (1, "field_count"),
        (2, None),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffchannel_title,note,channel_id\r\n"සිංහල, ""x""\ny",n, a \r\n\r\nshort,b\r\n'.encode()
    )
    (tmp_path / "b.csv").write_text(
        f'{seed_csv.HEADER}\nc,5" disk,LK,7,,p\nalone\nd,t,,1.2M,1,'
    )
    records_df = seed_csv.parse_records_by_header(
        seed_csv.read_csv_lines(spark, str(tmp_path))
    )
    seeds_df = seed_csv.clean_seeds(records_df)
    assert values(
        seeds_df.filter("problem IS NULL"), "line_id", *seed_csv.SEED_COLUMNS
    ) == [
        (2, "a", 'සිංහල, "x"\ny', None, 0, 0, None),
        (5, "c", '5" disk', "LK", 7, 0, "p"),
    ]
    assert values(
        seeds_df.filter("problem IS NOT NULL"), "line_id", "csv_text", "problem"
    ) == [
        (3, "short,b", "field_count"),
        (6, "alone", "field_count"),
        (7, "d,t,,1.2M,1,", "bad_counter"),
    ]


def test_large_csv_files_and_long_records_are_read_intact(spark, tmp_path):
    lines = [
        f'id{n},"{"é" * (5000 if n % 50 == 0 else n % 90)}\n{n}"' for n in range(12_000)
    ]
    (tmp_path / "long.csv").write_text("\n".join(lines), encoding="utf-8")
    actual = values(
        seed_csv.read_csv_lines(spark, str(tmp_path)), "line_id", "csv_text"
    )
    assert actual == list(enumerate(lines, 1))


def test_csv_file_requires_id_and_title_columns(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("channel_id,country\na,LK\n")
    with pytest.raises(ValueError, match="ids.csv needs"):
        seed_csv.parse_records_by_header(seed_csv.read_csv_lines(spark, str(tmp_path)))


def test_responses_are_read_from_json_lines(spark, tmp_path):
    # The malformed items and the truncated line are synthetic.
    response = make_response(
        "r", "poll", "videos", ["a"], [{"id": "a"}, 3, None, {"id": ""}]
    )
    line = json.dumps(response, default=lambda timestamp: timestamp.isoformat())
    (tmp_path / "landed.jsonl").write_text("\n".join([line, line, line[:30]]))
    responses_df = read_responses(spark, str(tmp_path), "json")
    assert responses_df.columns == RESPONSES.columns
    actual = values(item_index(responses_df), "position", "item_id")
    assert actual == [(1, "a"), (2, None), (3, None), (4, "")]


def test_message_encoding_round_trips(spark):
    channels = [
        channel(
            "ç😀", channel_description='line\n"two"', published_at=at(microseconds=7)
        ),
        channel("", total_views=2**63 - 1),
    ]
    records_df = make_df(spark, CHANNELS, channels).select(*CHANNEL_RECORD_COLUMNS)
    encoded_df = messages.encode(records_df).select("message_key", "message_value")
    decoded_df = messages.decode(encoded_df)
    assert values(decoded_df, *CHANNEL_RECORD_COLUMNS) == values(
        records_df, *CHANNEL_RECORD_COLUMNS
    )
    assert values(decoded_df, "message_key", "usable") == [
        ("ç😀".encode(), True),
        (None, False),
    ]


def test_kafka_message_ids_are_unique_across_partitions(spark):
    payload = message(0, "a", NOW)["message_value"]
    partition_offsets = {"partition": [0, 0, 1], "offset": [5, 6, 5]}
    records_df = columns(
        spark,
        key=[b"a"] * 3,
        value=[payload] * 3,
        timestamp=[NOW] * 3,
        **partition_offsets,
    )
    messages_df = messages.from_kafka(records_df)
    assert messages_df.columns == MESSAGES.columns
    assert values(messages.parse_valid_records(messages_df), "message_id") == [
        5,
        6,
        2**48 + 5,
    ]


def test_kafka_options_merge_defaults_and_overrides():
    topic = messages.KafkaTopic(
        "broker:9092", "t", "metrics", client_options={"retries": "9"}
    )
    assert topic.reader_options(50).items() >= {
        ("kafka.group.id", "metrics"),
        ("subscribe", "t"),
    }
    assert topic.writer_options() == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.acks": "all",
        "kafka.retries": "9",
        "kafka.compression.type": "gzip",
        "topic": "t",
    }


def test_channel_enrichment_reads_and_writes_database_tables(spark, warehouse_of):
    """Derby is embedded in the test's own process; nothing listens on a port."""
    url = "jdbc:derby:memory:viewtrail;create=true"
    warehouse = warehouse_of(
        {CHANNELS: [channel(f"c{n}", created_at=at(days=-n)) for n in range(9)]}
    )
    source = DatabaseTable(url, "channels", split_by='"created_at"', connections=3)
    target = DatabaseTable(url, "analytics")
    source.replace(warehouse.read(CHANNELS))
    assert source.read(spark).selectExpr("spark_partition_id()").distinct().count() == 3

    for _ in range(2):
        result = enrich_channels(warehouse, source, target)
    assert_same_rows(result.rows, enrich_channels(warehouse).rows)
    with pytest.raises(ValueError, match="emptied"):
        enrich_channels(warehouse, source, source)
