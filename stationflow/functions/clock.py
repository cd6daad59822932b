"""UTC time arithmetic that does not depend on the session's time zone.

Epoch hours and days are counted from 1970-01-01, which makes them cheap keys for joins and windows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    make_dt_interval,
    pmod,
    timestamp_seconds,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"


def epoch_hour(time: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(time) / SECONDS_PER_HOUR)


def epoch_day(time: Column | str) -> Column:
    """Convert a timestamp to days since the Unix epoch, rounded down."""
    return floor(unix_seconds(time) / SECONDS_PER_DAY)


def epoch_hour_to_day(hour: Column) -> Column:
    """Convert an epoch hour to its epoch day."""
    return floor(hour / HOURS_PER_DAY)


def hour_of_day(hour: Column) -> Column:
    """Return the UTC hour of day (0 to 23) for an epoch hour."""
    return pmod(hour, HOURS_PER_DAY)


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Return the timestamp at the start of an epoch hour."""
    return timestamp_seconds(hour * SECONDS_PER_HOUR)


def epoch_day_to_date(day: Column) -> Column:
    """Convert an epoch day to a date."""
    return date_from_unix_date(day.cast("int"))


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(epoch_day(time))


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        time.astimezone(timezone.utc)
        if time.tzinfo
        else time.replace(tzinfo=timezone.utc)
    )


def current_hour() -> datetime:
    """Return the current UTC time truncated to the hour."""
    return datetime.now(timezone.utc).replace(minute=0, second=0, microsecond=0)


def timestamp_literal(time: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return lit(as_utc(time))


def parse_time(text: Column) -> Column:
    """Parse a UTC timestamp in strict `yyyy-MM-dd HH:mm:ss` format; return null if invalid."""
    utc_text = concat(text, lit("Z"))
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), utc_text.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format; return null if invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def to_utc_ntz(time: Column | str) -> Column:
    """Convert a timestamp to a `timestamp_ntz` in UTC, truncated to whole seconds."""
    since_midnight = make_dt_interval(secs=pmod(unix_seconds(time), SECONDS_PER_DAY))
    return utc_date(time).cast("timestamp_ntz") + since_midnight


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a `timestamp_ntz` in UTC to a timestamp, truncated to whole seconds."""
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("bigint"))


def format_time(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, dropping fractional seconds."""
    return to_utc_ntz(time).cast("string")
