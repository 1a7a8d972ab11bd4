import base64
import hashlib
import struct
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.llm.corpus import PAGES_SCHEMA, random_text, table
from tests.rows import NOW, values
from viewtrail.llm import queries, warc

EDGE_CASE_PAGES = [
    (7, "http://example.com/copy", "<p>same é</p>"),
    (3, "http://example.com/first", "<p>same é</p>"),
    (3, "http://example.com/first", "<p>same é</p>"),
    (None, "http://example.com/no-id", "<p>same é</p>"),
    (2, None, None),
    (1, "", ""),
    # Synthetic URL and HTML that mimic WARC record syntax.
    (
        4,
        "http://example.com/ü %41\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
    (5, "http://example.com/long", random_text(Random(1), 300_000)),
]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archives(spark, base_dir: Path, rows: list[tuple], **options):
    pages_df = table(spark, PAGES_SCHEMA, rows).withColumns(
        dict.fromkeys(["payload", "page"], lit(1))
    )
    warc.write_archives(pages_df, str(base_dir / "archives"), NOW, **options)
    return warc.read_archives(spark, str(base_dir / "archives"))


def make_templated_pages(count: int) -> list[tuple]:
    rng = Random(2)
    template = random_text(rng, 300)
    return [
        (n, f"http://example.com/{n}", f"{template} {random_text(rng, 9)}")
        for n in range(count)
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    records_df = round_trip_archives(spark, tmp_path, EDGE_CASE_PAGES)
    expected_df = table(spark, PAGES_SCHEMA, EDGE_CASE_PAGES).fillna("", "html")
    assert values(warc.restore_pages(records_df), *PAGES_SCHEMA.names) == values(
        expected_df, *PAGES_SCHEMA.names
    )
    revisits_df = records_df.filter("record_type = 'revisit'")
    actual = values(
        revisits_df,
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert actual == [
        (2, 1, 0, digest(""), None),
        (7, 3, 14, digest("<p>same é</p>"), None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    records_df = round_trip_archives(
        spark, tmp_path, EDGE_CASE_PAGES[:6], min_revisit_bytes=14
    )
    assert values(records_df.filter("record_type = 'revisit'"), "page_id") == [7]


def test_standard_zstd_decodes_record_or_whole_file_with_embedded_dictionary(
    spark, tmp_path
):
    pages = make_templated_pages(300)
    records_df = round_trip_archives(
        spark,
        tmp_path,
        pages,
        archive_bytes=sum(len(page[2]) for page in pages) // 3 + 1,
    )
    locations = values(records_df, "page_id", "file", "offset", "compressed_bytes")
    assert len({location[1] for location in locations}) == 3
    assert (
        sum(location[3] for location in locations)
        < len(pages) * len(zstandard.compress(pages[0][2].encode())) / 4
    )

    page_id, file, offset, size = locations[123]
    content = Path(file.removeprefix("file:")).read_bytes()
    magic, length = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    record = decoder.decompress(content[offset : offset + size])
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert record.endswith(pages[page_id][2].encode() + b"\r\n\r\n")
    decompressed = decoder.stream_reader(content, read_across_frames=True).read()
    assert decompressed.count(b"WARC/1.1\r\n") == sum(
        location[1] == file for location in locations
    )


def test_uncommitted_or_truncated_archive_raises(spark, tmp_path):
    round_trip_archives(spark, tmp_path, make_templated_pages(3))
    (part_file,) = tmp_path.glob("archives/part-*")
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / part_file.name).write_bytes(part_file.read_bytes()[:-20])
    with pytest.raises(FileNotFoundError, match="no finished archives"):
        warc.read_archives(spark, str(tmp_path / "cut"))
    (tmp_path / "cut" / warc.SUCCESS_MARKER).touch()
    with pytest.raises(PySparkException, match="ends inside"):
        warc.read_archives(spark, str(tmp_path / "cut")).collect()


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_handles_empty_input_and_all_null_page(spark, tmp_path, rows):
    assert values(round_trip_archives(spark, tmp_path, rows), "payload_bytes") == [
        0
    ] * len(rows)


def test_query_returns_every_sample_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    expected, first_ids = [], {}
    for page_id, html in sorted((page["page_id"], page["html"]) for page in pages):
        type_and_ref = (
            ("revisit", first_ids[html]) if html in first_ids else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest(html), *type_and_ref))
        first_ids.setdefault(html, page_id)
    records_df = queries.archived_pages(spark, sample_dir)
    assert values(records_df, *records_df.columns[:5]) == expected
