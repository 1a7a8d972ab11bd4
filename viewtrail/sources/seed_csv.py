"""Read and validate the seed CSV files that list the channels to track.

Files are read as *lines* (the `tables.CSV_LINES` schema), parsed into *records* of six string
fields, then cast to typed *seeds* with any validation error in `problem`. Each row retains its raw
text so that rejected records can be reported verbatim.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from viewtrail.functions.text import empty_if_null, null_if_empty, strip
from viewtrail.operators.constraints import with_validation_errors
from viewtrail.operators.joins import join_aggregate
from viewtrail.operators.ordered import with_position
from viewtrail.session import materialize
from viewtrail.tables import CHANNELS, CSV_LINES

SEED_COLUMNS = [
    "channel_id",
    "channel_title",
    "country",
    "subscriber_count",
    "total_views",
    "uploads_playlist_id",
]
REQUIRED_COLUMNS = ["channel_id", "channel_title"]
COUNTER_COLUMNS = ["subscriber_count", "total_views"]
HEADER = ",".join(SEED_COLUMNS)

_QUOTED = r'"((?:[^"]++|"")*+)"([^,]*+)'
_FIELD_AND_COMMA = rf'\G({_QUOTED}|(?!")[^,]*+),'


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of UTF-8 CSV files, numbered by file name and position within the file.

    Each line is a complete CSV record, including any quoted line breaks. Spark's reader detects
    record boundaries and returns the raw text in the corrupt record column, because the records do
    not match the single-column schema.
    """
    records = spark.read.csv(
        path,
        schema="sole_field string, raw string",
        columnNameOfCorruptRecord="raw",
        multiLine=True,
        escape='"',
    )
    text = regexp_replace(
        coalesce("raw", "sole_field", lit("")), r"^\uFEFF|[\r\n]+\z", ""
    )
    lines = materialize(
        records.select(
            col("_metadata.file_path").alias("file_name"),
            monotonically_increasing_id().alias("place"),
            text.alias("csv_text"),
        )
    )
    return with_position(lines, [], ["file_name", "place"], "line_id").select(
        *CSV_LINES.columns
    )


def parse_records_by_position(lines: DataFrame) -> DataFrame:
    """Parse fields in `SEED_COLUMNS` order, skipping lines that match the standard header."""
    records = lines.filter(col("csv_text") != HEADER).withColumn(
        "_fields", _split_csv_fields("csv_text")
    )
    return records.select(
        *CSV_LINES.columns,
        (size("_fields") == len(SEED_COLUMNS)).alias("complete"),
        *(get("_fields", index).alias(name) for index, name in enumerate(SEED_COLUMNS)),
    )


def parse_records_by_header(lines: DataFrame) -> DataFrame:
    """Parse fields by column name, treating each file's first line as its header.

    Missing optional columns become empty strings. Raises ValueError if a file has no id or title
    column.
    """
    first_lines = lines.groupBy("file_name").agg(
        F.min("line_id").alias("_header_id"),
        min_by("csv_text", "line_id").alias("_header"),
    )
    headers = first_lines.withColumn(
        "_names", transform(_split_csv_fields("_header"), strip)
    )
    invalid_header = headers.filter(
        size(array_except(lit(REQUIRED_COLUMNS), "_names")) > 0
    ).first()
    if invalid_header:
        raise ValueError(
            f"{invalid_header.file_name} needs the columns {', '.join(REQUIRED_COLUMNS)}"
        )

    def get_field(name: str) -> Column:
        index = array_position("_names", name).cast("int") - 1
        return empty_if_null(get("_fields", index)).alias(name)

    return (
        join_aggregate(lines, headers, "file_name")
        .filter(col("line_id") != col("_header_id"))
        .withColumn("_fields", _split_csv_fields("csv_text"))
        .select(
            *CSV_LINES.columns,
            (size("_fields") == size("_names")).alias("complete"),
            *map(get_field, SEED_COLUMNS),
        )
    )


def clean_seeds(records: DataFrame) -> DataFrame:
    """Trim, cast and validate records. All seed fields are null where `problem` is set.

    An empty country or playlist becomes null, and an empty counter becomes 0.
    """
    typed = records.withColumns(
        {name: strip(name) for name in SEED_COLUMNS}
    ).withColumns(
        {name: null_if_empty(name) for name in ("country", "uploads_playlist_id")}
        | {
            c: coalesce(null_if_empty(c), lit("0")).try_cast("bigint")
            for c in COUNTER_COLUMNS
        }
    )
    invalid_counters = [coalesce(col(name) < 0, lit(True)) for name in COUNTER_COLUMNS]
    length_violations = [
        length(field.name) > field.max_length
        for field in CHANNELS.fields
        if field.name in SEED_COLUMNS and field.max_length
    ]
    validation_error = (
        when(~col("complete"), "field_count")
        .when(col("channel_id") == "", "empty_id")
        .when(greatest(*invalid_counters), "bad_counter")
        .when(greatest(*length_violations), "too_long")
    )
    is_valid = col("problem").isNull()
    return (
        typed.withColumn("problem", validation_error)
        .withColumns({name: when(is_valid, col(name)) for name in SEED_COLUMNS})
        .drop("complete")
    )


def cast_raw_seeds(records: DataFrame) -> DataFrame:
    """Cast and validate records for a bulk load. Text is not trimmed; empty fields become null."""
    normalized = records.withColumns(
        {name: null_if_empty(name) for name in SEED_COLUMNS}
    )
    counters = {name: col(name).try_cast("bigint") for name in COUNTER_COLUMNS}
    cast_failures = [
        col(name).isNotNull() & value.isNull() for name, value in counters.items()
    ]
    parse_error = when(~col("complete"), "field_count").when(
        greatest(*cast_failures), "bad_counter"
    )
    return (
        with_validation_errors(
            normalized.withColumn("_malformed", parse_error).withColumns(counters),
            CHANNELS,
        )
        .withColumn("problem", coalesce("_malformed", "problem"))
        .drop("complete", "_malformed")
    )


def _split_csv_fields(line_col: str) -> Column:
    """Split a CSV line into an array of fields.

    An unclosed quote yields an empty array, which marks the record as incomplete. `from_csv` is not
    used because it needs the field count in advance.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(regexp_extract(field, _QUOTED, 1), lit('""'), lit('"'))
        suffix = regexp_extract(field, _QUOTED, 2)
        return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(line_col, lit(",")), lit(_FIELD_AND_COMMA), 1
    )
    is_full_match = array_join(raw_fields, ",") == col(line_col)
    return when(is_full_match, transform(raw_fields, unquote)).otherwise(array())
