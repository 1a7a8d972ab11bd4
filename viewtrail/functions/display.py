"""Display formatting: compact numbers, slugs and local timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    lower,
    regexp_replace,
    when,
)

from viewtrail.functions.numbers import trunc_div
from viewtrail.functions.text import strip
from viewtrail.functions.times import to_local_timestamp

NO_VALUE = "—"
UNITS = (("K", 10**3), ("M", 10**6), ("B", 10**9), ("T", 10**12))
TIME_LABEL_FORMAT = "MMM d, yyyy, hh:mm a"


def compact_number(number: Column) -> Column:
    """Abbreviate an integer to at most one decimal place: 1,250 as '1.3K', 999,950 as '1M'."""
    label = when(number.isNull(), NO_VALUE).when(
        number.between(-999, 999), number.cast("string")
    )
    *smaller_units, largest_unit = UNITS
    for suffix, unit in smaller_units:
        upper_bound = 1000 * unit - unit // 20 - 1
        label = label.when(
            number.between(-upper_bound, upper_bound),
            _format_in_unit(number, suffix, unit),
        )
    return label.otherwise(_format_in_unit(number, *largest_unit))


def _format_in_unit(number: Column, suffix: str, unit: int) -> Column:
    tenths = trunc_div(F.abs(trunc_div(number, unit // 20)) + 1, 2)
    return concat_ws(
        "",
        when(number < 0, "-"),
        trunc_div(tenths, 10),
        when(tenths % 10 > 0, concat(lit("."), tenths % 10)),
        lit(suffix),
    )


def slugify(text: Column | str) -> Column:
    """Lowercase the text, remove punctuation and join the words with hyphens."""
    normalized = strip(regexp_replace(lower(text), r"[^\w\s-]", ""))
    return regexp_replace(normalized, r"[\s_-]+", "-")


def format_time_label(timestamp: Column | str, time_zone: str) -> Column:
    """A time such as 'Jan 5, 2024, 03:04 PM', as seen in `zone`."""
    return coalesce(
        date_format(to_local_timestamp(timestamp, time_zone), TIME_LABEL_FORMAT),
        lit(NO_VALUE),
    )
