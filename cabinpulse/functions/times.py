"""Arithmetic and formatting for UTC timestamps stored as TIMESTAMP_NTZ.

Spark's `date_format`, `date_trunc` and `unix_seconds` convert TIMESTAMP_NTZ values using the session time zone,
which shifts values that fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    timestamp_seconds,
    try_add,
    unix_micros,
    when,
)

# 'yyyy-MM-dd HH:mm:ss' with optional fractional seconds. Year 0000 is not a valid calendar year.
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?\z"
_LENGTH_WITH_MILLIS = len("yyyy-MM-dd HH:mm:ss.SSS")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def epoch() -> Column:
    """1970-01-01 00:00:00, which is also the time of a comment whose time is unknown."""
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_epoch(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, flooring fractional seconds. Return null if out of range."""
    return try_add(epoch(), floor(seconds).cast("long").try_cast("interval second"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in milliseconds, rounded down."""
    return floor(_seconds_between(start, end) * 1000).cast("long")


def check_bucket_width(seconds: int) -> None:
    """Raise ValueError unless the bucket width is a positive integer number of seconds."""
    if not isinstance(seconds, int) or seconds < 1:
        raise ValueError(
            f"the bucket width must be a whole number of seconds, at least 1, not {seconds!r}"
        )


def time_bucket(time: Column | str, seconds: int = 5) -> Column:
    """Floor a timestamp to a multiple of `seconds` since the epoch."""
    check_bucket_width(seconds)
    epoch_seconds = floor(_seconds_between(epoch(), time)).cast("long")
    return epoch() + (epoch_seconds - pmod(epoch_seconds, lit(seconds))).cast(
        "interval second"
    )


def format_time(time: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss', dropping fractional seconds."""
    return substring_index(_to_column(time).cast("string"), ".", 1)


def format_epoch(seconds: Column | str) -> Column:
    """Format epoch seconds as 'yyyy-MM-dd HH:mm:ss' in UTC, flooring fractional seconds."""
    return from_epoch(seconds).cast("string")


def time_label(time: Column | str) -> Column:
    """Format a timestamp as 24-hour 'HH:mm:ss'."""
    return substring(format_time(time), -8, 8)


def truncate_to_millis(time: Column | str) -> Column:
    """Truncate a timestamp or timestamp string to millisecond precision."""
    return substring(_to_column(time).cast("string"), 1, _LENGTH_WITH_MILLIS).try_cast(
        "timestamp_ntz"
    )


def parse_time(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]', truncating to milliseconds. Return null for invalid timestamps."""
    return when(_to_column(text).rlike(_TIME_PATTERN), truncate_to_millis(text))


def to_instant(time: Column | str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP type required by watermarks."""
    return timestamp_seconds(_seconds_between(epoch(), time))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return epoch() + unix_micros(instant) * expr("INTERVAL '0.000001' SECOND")
