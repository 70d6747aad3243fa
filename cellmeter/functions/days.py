"""UTC date types and helpers shared by the jobs.

A misconfigured clock can give a valid event a year outside the ``datetime.date`` range, such as 0
or 10000. Spark supports these dates, so they must be read and overwritten like any other.
"""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_from_unix_date, lit, timestamp_seconds, unix_date

# The Gregorian calendar repeats itself after this many years and days.
_CYCLE_YEARS, _CYCLE_DAYS = 400, 146_097
_EPOCH = date(1970, 1, 1)


class OutOfRangeDay(NamedTuple):
    """A day outside the years 1 to 9999."""

    year: int
    month: int
    day: int

    def __str__(self) -> str:
        year = f"{self.year:+05}" if self.year else "0000"
        return f"{year}-{self.month:02}-{self.day:02}"


Day = date | OutOfRangeDay

# A None entry represents rows with a null date.
Days = Collection[Day | None]


def make_day(year: int, month: int, day: int) -> Day:
    """Return a ``date`` if the year is in range, otherwise an ``OutOfRangeDay``."""
    return (date if date.min.year <= year <= date.max.year else OutOfRangeDay)(
        year, month, day
    )


def parse_iso_day(text: str) -> Day:
    """Parse an ISO-8601 date, as produced by ``str(day)``."""
    return make_day(*map(int, text.rsplit("-", 2)))


def from_number(number: int) -> Day:
    """Convert a count of days since 1970-01-01 to a ``Day``."""
    cycles, remainder = divmod(number, _CYCLE_DAYS)
    base_date = _EPOCH + timedelta(remainder)
    return make_day(
        base_date.year + cycles * _CYCLE_YEARS, base_date.month, base_date.day
    )


def day_number(day: Day) -> int:
    """Return the number of days since 1970-01-01. Inverse of ``from_number``."""
    cycles, years = divmod(day.year - _EPOCH.year, _CYCLE_YEARS)
    return (
        cycles * _CYCLE_DAYS
        + (date(_EPOCH.year + years, day.month, day.day) - _EPOCH).days
    )


def sort_distinct_days(days: Iterable[Day | None]) -> list[Day]:
    """Return the distinct non-null days in ascending order."""
    return sorted(set(days) - {None}, key=day_number)


def merge_day_ranges(days: Days) -> list[tuple[Day, Day]]:
    """Merge consecutive non-null days into inclusive ``(first, last)`` ranges."""
    ranges: list[tuple[Day, Day]] = []
    for day in sort_distinct_days(days):
        is_consecutive = ranges and day_number(day) - day_number(ranges[-1][1]) == 1
        ranges.append((ranges.pop()[0] if is_consecutive else day, day))
    return ranges


def collect_distinct_days(df: DataFrame, day: Column) -> list[Day | None]:
    """Collect a date column's distinct values. The result is bounded at one entry per day."""
    numbers = [number for (number,) in df.select(unix_date(day)).distinct().collect()]
    non_null_numbers = sorted(number for number in numbers if number is not None)
    return [*map(from_number, non_null_numbers), *[None] * numbers.count(None)]


def date_literal(day: Day) -> Column:
    """Build a date literal from ``day``."""
    return date_from_unix_date(lit(day_number(day)))


def is_in_days(column: Column, days: Days, is_date: bool = True) -> Column:
    """Match a date or timestamp column against ``days``, using ranges for predicate pushdown."""

    def day_start(number: int) -> Column:
        if is_date:
            return date_from_unix_date(lit(number))
        return timestamp_seconds(lit(timedelta(number) // timedelta(seconds=1)))

    range_predicates = [
        (column >= day_start(day_number(first)))
        & (column < day_start(day_number(last) + 1))
        for first, last in merge_day_ranges(days)
    ]
    return reduce(
        or_, range_predicates, column.isNull() if None in days else lit(False)
    )


class Month(NamedTuple):
    """A calendar month."""

    year: int
    number: int

    @classmethod
    def of(cls, day: Day) -> "Month":
        return cls(day.year, day.month)

    @property
    def start(self) -> Day:
        return make_day(self.year, self.number, 1)

    @property
    def end(self) -> Day:
        """The first day of the next month."""
        return make_day(self.year + self.number // 12, self.number % 12 + 1, 1)

    def partition_of(self, table_name: str) -> str:
        """Return the table's partition name for this month."""
        return f"{table_name}_{self.year:04}_{self.number:02}"
