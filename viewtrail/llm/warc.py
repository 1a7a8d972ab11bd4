"""Read and write WARC 1.1 archives with per-record Zstandard dictionary compression.

The layout follows the IIPC's "Zstandard Compression for WARC Files 1.0". Each file starts with a
skippable frame containing a dictionary trained on that file's first records. Every record is a
separate frame, so it can be read from its offset using only that dictionary.

The output files are valid `.warc.zst` archives but keep the `.txt` names that Spark commits them
under. Renaming them would require a second commit and, on an object store, a copy of every file.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime
from itertools import chain
from math import ceil
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    unhex,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from viewtrail.functions.times import to_utc
from viewtrail.llm.common import batch_by_size, checkpoint_and_cleanup
from viewtrail.operators.joins import join_aggregate
from viewtrail.sources.files import HadoopFileSystem

SUCCESS_MARKER = "_SUCCESS"
FRAME_HEADER_FORMAT = "<II"
DICTIONARY_MAGIC = 0x184D2A5D
# An empty skippable frame. Readers ignore it, so it can serve as the line separator for Spark's
# text writer, which commits each file exactly once on any file system, even when tasks are retried.
EMPTY_FRAME = "P*M\x18\0\0\0\0"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="

TRAINING_BYTES_PER_DICTIONARY_BYTE = 32
MIN_TRAINING_RECORDS = 16
MIN_DICTIONARY_BYTES = 2**10
BATCH_BYTES = 4 * 2**20
READ_BYTES = 2**13

# Used as both the output partition key and the revisit join key, so payloads are shuffled once.
PAGE_COLUMNS = ["page_id", "content"]

RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("compressed_bytes", pa.int64()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
    level: int = 3,
) -> None:
    """Write `pages` (page_id, url, html) as WARC archives to a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest id is stored
    as a response and the others as revisits of it. Rows that repeat that id or have a null id are
    also stored as responses. Each file holds up to roughly `archive_bytes` of payload, and empty
    input produces no archive. Null html is treated as empty, and other columns are ignored.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    # The WARC payload digest is SHA-1, but its collisions can be crafted, so deduplicate on SHA-256.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    page_metadata = checkpoint_and_cleanup(
        pages.select(*PAGE_COLUMNS, octet_length("payload").alias("size"))
    )
    (total_bytes,) = page_metadata.agg(zeroifnull(F.sum("size"))).first()
    parallelism = min(
        ceil(total_bytes / BATCH_BYTES), spark.sparkContext.defaultParallelism
    )
    n_files = max(ceil(total_bytes / archive_bytes), parallelism, 1)
    date = f"{to_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            _build_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for frames in batch_by_size(
            _compress_frames(records, dictionary_bytes, level), BATCH_BYTES
        ):
            yield pa.record_batch(
                [pa.array([b"".join(frames)], pa.binary())], names=["frames"]
            )

    (
        pages.repartition(n_files, *PAGE_COLUMNS)
        .join(
            _find_revisits(page_metadata, min_revisit_bytes).repartition(
                n_files, *PAGE_COLUMNS
            ),
            PAGE_COLUMNS,
            "left",
        )
        .select("page_id", "url", "payload", "original_id")
        .mapInArrow(serialize_partition, "frames binary")
        .select(col("frames").cast("string"))
        .write.options(lineSep=EMPTY_FRAME, compression="none", maxRecordsPerFile=0)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .text(folder)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_archives` from `folder`, one `RECORD_SCHEMA` row per record.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. For a revisit,
    `payload` is null and `refers_to` is the page id of the original response. A corrupt frame or
    payload raises an error, as does a folder left by an incomplete write.
    """

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        )
        records = (
            record
            for path, data in files
            for record in _read_records(path.as_py(), data.as_py())
        )
        for chunk in batch_by_size(
            records, BATCH_BYTES, lambda record: 256 + len(record["payload"] or b"")
        ):
            yield pa.RecordBatch.from_pylist(chunk, RECORD_SCHEMA)

    if not HadoopFileSystem(spark).exists(f"{folder}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder} holds no finished archives")
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages (page_id, url, html) from `records`, resolving revisits to their payloads."""
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "page_id AS refers_to", "payload_digest", "payload"
    )
    join_keys = ["refers_to", "payload_digest"]
    revisits = records.where("record_type = 'revisit'").drop("payload")
    pages = responses.unionByName(
        join_aggregate(revisits, originals.dropDuplicates(join_keys), join_keys)
    )
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _find_revisits(page_metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `original_id` for each page that duplicates the payload of one with a lower id."""
    eligible = page_metadata.where(col("size") >= min_bytes)
    originals = eligible.groupBy("content").agg(F.min("page_id").alias("original_id"))
    return (
        join_aggregate(eligible, originals, "content")
        .where("page_id > original_id")
        .select(*PAGE_COLUMNS, "original_id")
        .distinct()
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    """Serialize a WARC record. Its id is derived from its content, so retries are idempotent."""
    digest = _digest(payload)
    is_revisit = original_id is not None

    def build_record_id(page_key: int | str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_key} {digest}').urn}>"

    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d\r\n\r\n%b" % (
        len(payload),
        b"" if is_revisit else payload,
    )
    target_uri = quote(url or "about:blank", safe=URI_CHARACTERS)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(original_id) if is_revisit else None,
        "Page-ID": page_id,
        "Page-URL": None if url is None else quote(url, safe="/:?#&="),
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _compress_frames(
    records: Iterator[bytes], dictionary_bytes: int, level: int
) -> Iterator[bytes]:
    """Yield the dictionary frame and then one frame per record, or nothing for empty input."""
    training_records = next(
        batch_by_size(records, dictionary_bytes * TRAINING_BYTES_PER_DICTIONARY_BYTE),
        [],
    )
    if not training_records:
        return
    dictionary = _train_dictionary(training_records, dictionary_bytes, level)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    yield struct.pack(
        FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed_dict)
    ) + compressed_dict
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(training_records, records))


def _train_dictionary(
    records: list[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:size] for record in records]
    size = max(MIN_DICTIONARY_BYTES, min(size, sum(map(len, samples)) // 8))
    samples *= ceil(MIN_TRAINING_RECORDS / len(samples))
    return zstandard.train_dictionary(size, samples, k=256, d=8, level=level)


def _read_records(path: str, content: bytes) -> Iterator[dict]:
    magic, size = struct.unpack_from(FRAME_HEADER_FORMAT, content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError(f"{path} does not start with a dictionary")
    offset = struct.calcsize(FRAME_HEADER_FORMAT) + size
    dictionary = zstandard.decompress(content[offset - size : offset])
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    while offset < len(content):
        frame = decompressor.decompressobj()
        record = io.BytesIO()
        end = offset
        while not frame.eof:
            if end == len(content):
                raise ValueError(f"{path} ends inside the record at byte {offset}")
            record.write(frame.decompress(content[end : end + READ_BYTES]))
            end = min(end + READ_BYTES, len(content))
        end -= len(frame.unused_data)
        if record.tell():
            location = {
                "file": path,
                "offset": offset,
                "compressed_bytes": end - offset,
            }
            yield _parse_record(record.getvalue()) | location
        offset = end


def _parse_record(record: bytes) -> dict:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and _digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": unquote(headers["Page-URL"]) if "Page-URL" in headers else None,
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": digest,
        "payload_bytes": (
            int(http_headers["Content-Length"]) if is_revisit else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its parsed headers and body."""
    raw_headers, _, body = message.partition(b"\r\n\r\n")
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )
