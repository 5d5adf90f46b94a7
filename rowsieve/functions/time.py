"""Date and time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROSECOND = timedelta(microseconds=1)
_ISO_MILLIS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def parse_instant(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 15m, 24h or 7d."""
    if text[-1:] not in _DURATION_UNITS:
        raise ValueError(f"{text!r} must end in one of {', '.join(_DURATION_UNITS)}")
    return timedelta(**{_DURATION_UNITS[text[-1]]: float(text[:-1])})


def to_micros(duration: timedelta) -> int:
    return duration // _MICROSECOND


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    quotient = F.call_function("div", dividend, F.lit(divisor))
    return quotient - (dividend % divisor < 0).cast("long")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / 3600)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from `start` to `end`, rounded down even when negative."""
    return floor_div(micros_between(start, end), 1_000_000)


def follows_within(
    start: Column | str, end: Column | str, max_gap: timedelta
) -> Column:
    """Return whether `end` is between `start` and `start + max_gap`, inclusive. Never null."""
    return F.coalesce(
        micros_between(start, end).between(0, to_micros(max_gap)), F.lit(False)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """The instant in a stamp like 2024-01-31T06:00:00.000Z; null for any other text."""
    return F.when(text.rlike(_ISO_MILLIS_PATTERN), text.try_cast("timestamp"))
