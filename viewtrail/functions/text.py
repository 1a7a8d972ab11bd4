"""Unicode-aware text normalization and tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring_index,
    transform,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def filter_non_empty(texts: Column | str) -> Column:
    """Remove nulls and empty strings from an array."""
    return F.filter(texts, lambda text: text != "")


def words(text: Column | str) -> Column:
    """Extract distinct lowercase tokens of letters, marks and digits; null gives an empty array."""
    lowercased = lower(empty_if_null(text))
    return array_distinct(regexp_extract_all(lowercased, lit(WORD_PATTERN), 0))


def normalize_tags(tags: Column | str) -> Column:
    """Strip, lowercase and deduplicate tags, dropping null and empty ones."""
    return array_distinct(
        filter_non_empty(transform(tags, lambda tag: lower(strip(tag))))
    )


def playlist_id(text: Column | str) -> Column:
    """Extract the playlist id from a possibly padded id or a URL ending in `list=<id>`."""
    return substring_index(strip(text), "=", -1)
