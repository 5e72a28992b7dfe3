"""Timestamp arithmetic in integer microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    rint,
    substring,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Epoch seconds of 10000-01-01 00:00:00 UTC.
_EPOCH_SECONDS_LIMIT = 253_402_300_800


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def floor_time(time: Column | str, interval: timedelta) -> Column:
    """Round `time` down to a multiple of `interval` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_time(time: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to `time`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the integer microseconds from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end` as a double."""
    return micros_between(start, end) / 1e3


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end` as a double."""
    return micros_between(start, end) / 1e6


def _split_seconds(seconds: Column) -> tuple[Column, Column]:
    """Split into whole seconds and rounded microseconds. Scaling the unsplit value would round it twice."""
    fraction = pmod(seconds, lit(1.0))
    return seconds - fraction, rint(fraction * 1e6)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp rounded to the microsecond, or null outside the years 1970 to 9999."""
    whole_seconds, micros = _split_seconds(seconds)
    timestamp = timestamp_micros(
        whole_seconds.try_cast("bigint") * 1_000_000 + micros.try_cast("bigint")
    )
    return when((seconds >= 0) & (seconds < _EPOCH_SECONDS_LIMIT), timestamp)


def millis_since(epoch_seconds: Column, time: Column | str) -> Column:
    """Return the milliseconds from any finite `epoch_seconds`, even outside the timestamp range, to `time`."""
    whole_seconds, micros = _split_seconds(epoch_seconds)
    return (unix_micros(time) - whole_seconds * 1e6 - micros) / 1e3


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds as a double."""
    return unix_micros(time) / 1e6


def to_exact_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp to epoch seconds as a decimal that prints with exactly six fractional digits."""
    return (unix_micros(time).cast("decimal(19,0)") / 1_000_000).cast("decimal(19,6)")


def _to_utc_ntz(time: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND", unix_micros(time), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def format_utc_timestamp(time: Column | str) -> Column:
    """Format a timestamp in UTC, e.g. '2025-06-09 07:05:01.25'."""
    return _to_utc_ntz(time).cast("string")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse a UTC timestamp string produced by `format_utc_timestamp`."""
    return concat(text, lit("Z")).cast("timestamp")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(time).cast("date")


def utc_hour_label(time: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. '2025-06-09 07'."""
    return substring_index(format_utc_timestamp(time), ":", 1)


def utc_minute_label(time: Column | str) -> Column:
    """Format a timestamp as its UTC hour and minute, e.g. '07:05'."""
    return substring(substring_index(format_utc_timestamp(time), " ", -1), 1, 5)
