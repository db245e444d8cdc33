"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    regexp_replace,
    unix_micros,
    weekday,
    when,
)

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_MINUTE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"
_INSTANT_PATTERN = rf"^{_MINUTE_PATTERN}(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def day_name(date_col: Column) -> Column:
    """Return the full English weekday name for a date."""
    return get(lit(DAY_NAMES), weekday(date_col))


def is_weekend(date_col: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return weekday(date_col) >= DAY_NAMES.index("Saturday")


def within_dates(date_col: Column, start: date | None, end: date | None) -> Column:
    """Return whether a date is between ``start`` and ``end`` inclusive; ``None`` is unbounded."""
    start_filter = lit(True) if start is None else date_col >= lit(start)
    return start_filter if end is None else start_filter & (date_col <= lit(end))


def utc_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal. A naive ``timestamp`` is assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC; null for any other input."""
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    timestamp = when(text.rlike(_INSTANT_PATTERN), with_seconds.try_cast("timestamp"))
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return utc_literal(datetime(1970, 1, 1)) + since_epoch


def parse_minute(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM`` timestamp; null for other formats and invalid values."""
    return when(text.rlike(rf"^{_MINUTE_PATTERN}\z"), text.try_cast("timestamp_ntz"))
