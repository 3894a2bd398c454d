"""Date and time functions for position reports. Arithmetic is in UTC with microsecond precision."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from tidelex.functions.text import WHITE_SPACE

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_TIME = _DATE + r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"


def written_date(timestamp: Column) -> Column:
    """Extract the leading date of a timestamp string, ignoring its offset; null if invalid."""
    return regexp_extract(timestamp, rf"\A\s*+({_DATE})(?:[ T]|\s*+\z)", 1).try_cast(
        "date"
    )


def instant(timestamp: Column) -> Column:
    """Parse a full timestamp string, assuming UTC if it has no offset; null if invalid."""
    utc_string = concat(btrim(timestamp, lit(WHITE_SPACE)), lit("Z"))
    return (
        when(timestamp.rlike(rf"\A\s*+{_DATE_TIME}\s*+\z"), utc_string)
        .when(timestamp.rlike(rf"\A\s*+{_DATE_TIME}{_OFFSET}\s*+\z"), timestamp)
        .try_cast("timestamp")
    )


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def gap_exceeds(start: Column, end: Column, limit: timedelta) -> Column:
    """Check whether ``end`` is strictly more than ``limit`` after ``start``."""
    return unix_micros(end) - unix_micros(start) > micros(limit)


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(interval))))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = unix_seconds(floor_time(timestamp, DAY)) / DAY.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))
