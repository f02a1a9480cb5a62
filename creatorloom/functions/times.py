"""Timestamp parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from creatorloom.functions.expressions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"


def iso_instant(written: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with seconds and a UTC offset; anything else yields null."""
    return _parse_timestamp(
        written, rf"{_DATE}[T ]{_TIME}(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)"
    )


def zulu_instant(written: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format '2025-01-31T23:59:59Z'; anything else yields null."""
    return _parse_timestamp(written, f"{_DATE}T{_TIME}Z")


def add_duration(instant: ColumnOrName, duration: timedelta) -> Column:
    """Add a fixed duration. Unlike a day interval, it is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(instant) + duration // MICROSECOND)


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in fractional ``unit``s."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (unit // MICROSECOND)


def is_recent(instant: ColumnOrName, now: ColumnOrName, days: int) -> Column:
    """Check whether ``instant`` is at most ``days`` before ``now`` (inclusive)."""
    return as_column(instant) >= add_duration(now, -days * DAY)


def period_number(instant: ColumnOrName, period: timedelta) -> Column:
    """Return the number of whole ``period``s between the Unix epoch and ``instant``."""
    return F.floor(F.unix_seconds(instant) / period.total_seconds())


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(period_number(instant, HOUR) * 3600)


def utc_hour_of_day(instant: ColumnOrName) -> Column:
    return F.pmod(period_number(instant, HOUR), 24).cast("int")


def utc_day(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(instant, DAY))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of the UTC month."""
    return F.trunc(utc_day(instant), "month")


def _parse_timestamp(written: ColumnOrName, pattern: str) -> Column:
    written = as_column(written)
    return F.when(written.rlike(rf"^{pattern}\z"), written.try_cast("timestamp"))
