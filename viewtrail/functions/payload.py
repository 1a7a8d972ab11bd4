"""Strict JSON parsing. Malformed values yield null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
_TIME_WITHOUT_SECONDS = r"(T\d\d:\d\d)([Z+-])"


def parse_json(text: Column, schema: str) -> Column:
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Check whether `text` is exactly one well-formed JSON object. Never returns null.

    `from_json` alone is not enough: it partially parses truncated input and ignores trailing text.
    The text is therefore wrapped in an array, followed by a sentinel holding its hash, which the
    input cannot forge. The sentinel parses as the second element only after one well-formed value.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"seal":"'), checksum, lit('"}]'))
    parsed_checksum = get(parse_json(wrapped, "array<struct<seal string>>"), 1)["seal"]
    return coalesce(text.rlike(r"^\s*\{") & (parsed_checksum == checksum), lit(False))


def parse_json_array_field(text: Column, field_name: str, element_type: str) -> Column:
    """Parse the array `field_name` from `text`: empty if missing, null if `text` is not an object.

    Valid input is parsed and validated in one `from_json` pass, using sentinels as in
    `is_json_object`. Only corrupt records fall back to VARIANT parsing, which takes twice as long
    but nulls out only the values with a type mismatch.
    """
    checksum = xxhash64(text)
    sentinel = concat(lit('{"seal":'), checksum.cast("string"), lit("}"))
    wrapped = concat(
        lit('{"parts":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )
    parts_schema = f"array<struct<seal bigint, {field_name} array<{element_type}>>>"

    def get_parts_with_fallback(parsed: Column) -> Column:
        fallback = try_variant_get(try_parse_json(wrapped), "$.parts", parts_schema)
        return when(parsed["error"].isNull(), parsed["parts"]).otherwise(fallback)

    def extract_field(parts: Column) -> Column:
        header, payload, trailer = (get(parts, index) for index in range(3))
        is_valid = (header["seal"] == checksum) & (trailer["seal"] == header["seal"])
        return when(is_valid, coalesce(payload[field_name], array()))

    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "error"}
    parsed = from_json(wrapped, f"parts {parts_schema}, error string", options)
    # Transform a one-element array so each step's input is evaluated once, not once per reference.
    result = get(
        transform(transform(array(parsed), get_parts_with_fallback), extract_field), 0
    )
    return when(ltrim(text, lit(" \t\r\n")).startswith("{"), result)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with Z or an offset; otherwise null, to avoid guessing a zone."""
    with_seconds = regexp_replace(text, _TIME_WITHOUT_SECONDS, "$1:00$2")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp"))


def parse_counter(text: Column) -> Column:
    """Parse an API counter string, defaulting to 0 if it is missing or not a 64-bit integer."""
    return coalesce(text.try_cast("bigint"), lit(0))
