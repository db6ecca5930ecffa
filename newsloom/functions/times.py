"""Timestamp parsing, formatting and date arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    find_in_set,
    from_utc_timestamp,
    lit,
    lower,
    next_day,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    upper,
    weekday,
    when,
)

# English month abbreviations used in RFC 822 dates.
MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"

RFC_822 = r"(?i)\A(?:\p{L}+\s*,\s*)?(\d{1,2})\s+([a-z]{3})\s+(\d{4})\s+(\d\d:\d\d:\d\d)\s+(GMT|[+-]\d{4})\z"
ISO_8601 = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"

MICROSECOND = timedelta(microseconds=1)


def parse_iso_8601(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with Z or a UTC offset; null for any other input."""
    with_seconds = regexp_replace(
        regexp_extract(text, ISO_8601, 0), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return with_seconds.try_cast("timestamp_ltz")


def parse_rfc_822(text: Column | str) -> Column:
    """Parse an RFC 822 timestamp, ignoring the weekday; null if the date is invalid or in another format."""
    day, month, year, time_of_day, tz = (
        regexp_extract(text, RFC_822, group) for group in range(1, 6)
    )
    date = concat_ws("-", year, find_in_set(lower(month), lit(MONTHS)), day)
    return concat(date, lit("T"), time_of_day, upper(tz)).try_cast("timestamp_ltz")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2024-01-31T10:00:00Z."""
    return to_csv(
        struct(timestamp),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'"},
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval would be affected by DST in the session time zone."""
    return timestamp_micros(unix_micros(timestamp) + duration // MICROSECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6


def period_index(micros: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``micros``, using floor division."""
    period_micros = lit(period // MICROSECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def _date_from_micros(micros: Column) -> Column:
    return date_from_unix_date(period_index(micros, timedelta(days=1)).cast("int"))


def local_date(timestamp: Column | str, tz: str = "UTC") -> Column:
    return _date_from_micros(unix_micros(from_utc_timestamp(timestamp, tz)))


def week_start(timestamp: Column | str, tz: str) -> Column:
    """Return the Monday of the week containing ``timestamp`` in time zone ``tz``."""
    return trunc(local_date(timestamp, tz), "week")


def slot_date(timestamp: Column | str, tz: str, hour: int) -> Column:
    """Return the local date of the first publishing slot at or after ``timestamp``.

    Slots are Monday to Friday at ``hour``:00 in time zone ``tz``.
    """
    local_micros = unix_micros(from_utc_timestamp(timestamp, tz))
    last_cutoff_date = _date_from_micros(
        local_micros - (timedelta(hours=hour) // MICROSECOND + 1)
    )
    is_before_friday = weekday(last_cutoff_date) < 4
    return when(is_before_friday, date_add(last_cutoff_date, 1)).otherwise(
        next_day(last_cutoff_date, "Mon")
    )


def publishing_slot(timestamp: Column | str, tz: str, hour: int) -> Column:
    """Return the timestamp of the publishing slot selected by `slot_date`."""
    local_seconds = (
        unix_date(slot_date(timestamp, tz, hour)).cast("long") * 86_400 + hour * 3_600
    )
    return to_utc_timestamp(timestamp_seconds(local_seconds), tz)
