"""Helpers for ``timestamp_ntz`` values in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastesync.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A timezone-aware value is converted to UTC."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return F.trunc(as_column(timestamp).cast("date"), "week")


def to_instant(timestamp: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timezone-aware timestamp."""
    return F.timestamp_seconds(seconds_between(timestamp_ntz_lit(EPOCH), timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a timezone-aware timestamp to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_ntz_lit(EPOCH)
    )


def parse_iso_8601(text: Column) -> Column:
    """Parse ISO-8601 text with an optional offset to a UTC ``timestamp_ntz``; null if invalid."""
    has_offset = text.rlike(r"\d:\d\d(\.\d+)? ?(Z|[+-]\d\d(:?\d\d)?)$")
    utc_time = F.when(has_offset, from_instant(text.try_cast("timestamp")))
    return F.when(
        text.rlike(r"^\d{4}-\d\d-\d\d"),
        utc_time.otherwise(text.try_cast("timestamp_ntz")),
    )


def format_iso_8601(timestamp: ColumnOrName) -> Column:
    """``2025-01-02T03:04:05``, followed by six fraction digits unless they are all zero."""
    text = F.replace(as_column(timestamp).cast("string"), F.lit(" "), F.lit("T"))
    full_length = len("2025-01-02T03:04:05.000000")
    return F.when(text.contains("."), F.rpad(text, full_length, "0")).otherwise(text)
