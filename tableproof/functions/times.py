"""Timestamp arithmetic that is independent of the session time zone for `timestamp_ntz` values.

`date_trunc` and `timestampdiff` first convert these values to the session time zone, which shifts
those that fall in a daylight-saving gap. Interval arithmetic and casts to date do not.
"""

from datetime import UTC, datetime, timedelta

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp all rows in a run."""
    return datetime.now(UTC).replace(tzinfo=None)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: str, end: str) -> str:
    """Return `end` minus `start` in microseconds."""
    return f"((({end}) - ({start})) div {MICROSECOND})"


def periods_between(start: str, end: str, period: timedelta) -> str:
    """Return `end` minus `start` in whole periods, rounded toward negative infinity."""
    elapsed_micros = micros_between(start, end)
    period_micros = to_micros(period)
    return f"(({elapsed_micros} - pmod({elapsed_micros}, {period_micros}L)) div {period_micros}L)"


def seconds_between(start: str, end: str) -> str:
    """Return `end` minus `start` in whole seconds, rounded down."""
    return periods_between(start, end, timedelta(seconds=1))


def add_micros(timestamp: str, micros: str) -> str:
    """Add an integer number of microseconds to a timestamp."""
    return f"({timestamp} + ({micros}) * {MICROSECOND})"


def month_of(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'MONTH')"
