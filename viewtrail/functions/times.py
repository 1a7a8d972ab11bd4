"""Time arithmetic in exact microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    nullifzero,
    pmod,
    regexp_extract,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"
_SECONDS_PER_DURATION_PART = (86400, 3600, 60, 1)


def to_micros(delta: timedelta) -> int:
    return delta // timedelta(microseconds=1)


def to_utc(moment: datetime) -> datetime:
    """Convert `moment` to UTC. Naive datetimes are assumed to be in UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    """Return `moment` as a timestamp literal."""
    return lit(to_utc(moment))


def add_micros(moment: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(moment) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / HOUR


def utc_date(moment: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(moment) / 86400).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    return pmod(floor(unix_seconds(moment) / 3600), 24).cast("int")


def utc_weekday(moment: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(moment)) + 1


def utc_week(moment: Column | str) -> Column:
    """Return the Monday-based week index since the epoch. 1970-01-01 is three days into week 0."""
    return floor((unix_date(utc_date(moment)) + 3) / 7)


def to_local_timestamp(moment: Column | str, time_zone: str) -> Column:
    """Convert `moment` to local time in `time_zone`, as a `timestamp_ntz`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(moment), epoch)
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)


def duration_seconds(duration: Column | str) -> Column:
    """Parse an ISO-8601 duration such as 'PT4M13S' into seconds; null if invalid or zero."""
    seconds = sum(
        coalesce(regexp_extract(duration, _DURATION, part).try_cast("double"), lit(0))
        * unit
        for part, unit in enumerate(_SECONDS_PER_DURATION_PART, start=1)
    )
    return nullifzero(seconds)
