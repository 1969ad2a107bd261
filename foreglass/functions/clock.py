"""Timestamp helpers that are independent of the session time zone.

All timestamps are ``timestamp_ntz``, so every day has 24 hours. Spark's ``date_trunc``, ``date_format``
and ``timestampdiff`` convert these values through the session time zone, which shifts times that fall
in a daylight saving gap. These helpers avoid that conversion, so results are the same in any session.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"

_MINUTE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"
_FORMAT_PATTERNS = {
    MINUTE_FORMAT: _MINUTE_PATTERN,
    SECOND_FORMAT: _MINUTE_PATTERN + r":[0-9]{2}",
}


def parse_time(text: Column, *formats: str) -> Column:
    """Parse a valid timestamp that exactly matches one of the given formats; otherwise return null."""
    pattern = "|".join(_FORMAT_PATTERNS[fmt] for fmt in formats)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast("timestamp_ntz"))


def time_literal(text: str | None) -> Column:
    """Convert an ISO date or timestamp string to a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def day_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the day."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return add_hours(day_start(timestamp), F.hour(timestamp))


def add_hours(timestamp: Column | str, hours: Column | str) -> Column:
    """Add a number of hours to a timestamp."""
    return F.timestamp_add("HOUR", hours, timestamp)


def hours_between(start_col: str, end_col: str) -> Column:
    """Return the whole hours between two timestamp columns; negative if ``end_col`` is earlier."""
    return F.expr(f"({end_col} - {start_col}) div INTERVAL 1 HOUR")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the minutes between two timestamp columns, rounded towards negative infinity."""
    micros = f"(({end_col} - {start_col}) div INTERVAL 1 MICROSECOND)"
    return F.expr(f"({micros} - pmod({micros}, 60000000)) div 60000000")


def format_time(timestamp: Column, fmt: str) -> Column:
    """Format a timestamp using ``MINUTE_FORMAT`` or ``SECOND_FORMAT``."""
    return F.substring(timestamp.cast("string"), 1, len(fmt))


def format_hour(timestamp: Column) -> Column:
    """Format a timestamp as the hour label used in forecast documents."""
    return format_time(timestamp, MINUTE_FORMAT)
