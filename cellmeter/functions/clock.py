"""Time arithmetic in UTC.

All calculations use offsets from the Unix epoch, so results do not depend on the Spark session
or system time zone.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
_SECONDS_PATTERN = r":\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"Z|[+-]\d{2}(?::?\d{2})?"
_FULL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}(?:{_TIMEZONE_PATTERN})\z"
)
_PARTIAL_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_HOUR_MINUTE_PATTERN})({_SECONDS_PATTERN})?({_TIMEZONE_PATTERN})?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as a Spark interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, UTC)


def datetime_literal(value: date | datetime) -> Column:
    """Build a literal from a date or aware datetime. ``F.lit`` corrupts early years like 0001."""
    return lit(value.isoformat()).cast(
        "timestamp" if isinstance(value, datetime) else "date"
    )


def window_index(timestamp: Column | str, size: timedelta) -> Column:
    """Return the epoch-aligned window index of ``timestamp``. ``size`` must be whole seconds."""
    if size < SECOND or size % SECOND:
        raise ValueError(
            f"a period must be a positive number of whole seconds, got {size}"
        )
    return floor(unix_seconds(timestamp) / (size // SECOND))


def floor_timestamp(timestamp: Column | str, size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned window."""
    return timestamp_seconds(window_index(timestamp, size) * (size // SECOND))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift ``timestamp`` by an exact duration."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of ``timestamp``."""
    return date_from_unix_date(window_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(window_index(timestamp, HOUR), lit(24))


def week_start(day: Column | str) -> Column:
    """Truncate the date ``day`` to the Monday of its week."""
    return trunc(day, "week")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date and time, defaulting to UTC. Return null for any other input.

    A plain cast would also accept year-only or time-only strings, and would use the session
    time zone when the input has no offset.
    """

    def extract_or_default(group: int, default: str) -> Column:
        extracted = regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, group)
        return when(extracted == "", default).otherwise(extracted)

    normalised = concat(
        regexp_extract(text, _PARTIAL_TIMESTAMP_PATTERN, 1),
        extract_or_default(2, ":00"),
        extract_or_default(3, "Z"),
    )
    return (
        when(text.rlike(_FULL_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_PARTIAL_TIMESTAMP_PATTERN), normalised)
        .try_cast("timestamp")
    )
