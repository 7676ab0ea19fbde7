"""Timestamp, UTC date and audit timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    isnotnull,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

# Time zone used for load and run log timestamps.
AUDIT_TIMEZONE = "Europe/Paris"

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = SECONDS_PER_DAY * 1000

_API_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


def parse_timestamp(column: str) -> Column:
    """The instant that text like ``2024-10-27T02:30:00.000+02:00`` names, else null.

    Offsets are mixed within a source, so times are always compared as instants, never as text.
    """
    return F.expr(parse_timestamp_sql(f"`{column}`"))


def parse_timestamp_sql(expr: str) -> str:
    """Return the SQL equivalent of :func:`parse_timestamp` for an arbitrary expression."""
    return f"CASE WHEN {expr} RLIKE r'{_API_TIMESTAMP_PATTERN}' THEN try_cast({expr} AS timestamp_ltz) END"


def utc_date(timestamp: Column | str, unit: str | None = None) -> Column:
    """Return a timestamp's UTC date, optionally truncated to ``week``, ``month`` or ``quarter``."""
    day = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return trunc(day, unit) if unit else day


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    seconds = int(duration.total_seconds())
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return unix_millis(timestamp_micros(unix_micros(end) - unix_micros(start)))


def format_audit_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as local time in the audit time zone, truncated to milliseconds."""
    return _format_in_timezone(timestamp, AUDIT_TIMEZONE, "yyyy-MM-dd HH:mm:ss.SSS")


def format_audit_datetime(timestamp: datetime) -> str:
    """Format a timezone-aware Python datetime like :func:`format_audit_timestamp`."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone, so it names no instant")
    local_time = timestamp.astimezone(ZoneInfo(AUDIT_TIMEZONE)).replace(tzinfo=None)
    return local_time.isoformat(sep=" ", timespec="milliseconds")


def format_api_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in the API's format; the inverse of :func:`parse_timestamp`."""
    return _format_in_timezone(timestamp, "UTC", "yyyy-MM-dd'T'HH:mm:ss.SSSxxx")


def _format_in_timezone(
    timestamp: Column | str, time_zone: str, pattern: str
) -> Column:
    # date_format always uses the session time zone, whereas to_csv accepts an explicit one.
    formatted = to_csv(
        struct(timestamp), {"timeZone": time_zone, "timestampFormat": pattern}
    )
    return when(isnotnull(timestamp), formatted)
