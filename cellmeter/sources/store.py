"""Storage interfaces that jobs use to read and write tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cellmeter.functions.clock import datetime_literal
from cellmeter.functions.days import (
    Day,
    Days,
    collect_distinct_days,
    sort_distinct_days,
)
from cellmeter.tables import Table


class StoreError(Exception):
    """Raised when table state prevents a job from continuing. The tables are left unchanged."""


@dataclass(frozen=True)
class Change:
    """Rows to write to a table, overwriting the date partitions listed in ``replaces``.

    Attributes:
        replaces: The dates to overwrite, or ``None`` for the whole table.
        seen: The state of those partitions at read time; see ``Snapshot``.
    """

    table: Table
    rows: DataFrame
    replaces: Days | None = ()
    seen: Mapping[Day | None, Any] | None = None


@dataclass(frozen=True)
class Snapshot:
    """Rows read for a rewrite, with store-specific metadata for each date partition read.

    Replacing a snapshot never removes concurrently appended rows: either they are preserved or
    the commit fails with a ``StoreError``.
    """

    table: Table
    rows: DataFrame
    seen: Mapping[Day | None, Any]

    def replaced_by(self, rows: DataFrame, days: Days | None = None) -> Change:
        """Return a change that replaces this snapshot, or only the given days, with ``rows``."""
        return Change(
            self.table, rows, list(self.seen) if days is None else days, self.seen
        )


class Source(ABC):
    """Read-only access to tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""

    @abstractmethod
    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, scanning only the partitions in ``days`` if given."""

    def require(self, table: Table) -> None:
        """Raise if an input table is missing. Treating it as empty would wipe the job's output."""
        if not self.has(table):
            raise StoreError(f"there is no table {table.name} to read")

    def read_input(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a required table, raising ``StoreError`` if it does not exist."""
        self.require(table)
        return self.read(table, days)

    def read_since(self, table: Table, since: datetime) -> DataFrame:
        """Read rows whose write timestamp (``table.stamped_by``) is at or after ``since``."""
        return self.read(table).filter(col(table.stamped_by) >= datetime_literal(since))

    def days(self, table: Table) -> list[Day]:
        """Return the sorted dates for which the table has data."""
        return sort_distinct_days(collect_distinct_days(self.read(table), table.day()))

    def _no_rows(self, table: Table) -> DataFrame:
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in table.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)


class Store(Source):
    """Read and write access to tables. A table that was never written reads as empty.

    Any number of jobs may append to a date partition while a single job overwrites it.
    """

    @abstractmethod
    def commit(self, *changes: Change, key: str | None = None) -> None:
        """Apply all changes or none of them. Each change must target a different table.

        Commits are idempotent by ``key``: an already applied key is a no-op, so a batch can be
        retried safely. The new rows may be derived from the tables they overwrite.
        """

    @abstractmethod
    def has_applied(self, key: str) -> bool:
        """Return whether a commit with this key has completed."""

    @abstractmethod
    def snapshot(self, table: Table, days: Days | None = None) -> Snapshot:
        """Read a table, or only the given days, as a snapshot for a subsequent overwrite."""

    def append(self, table: Table, rows: DataFrame, key: str | None = None) -> None:
        """Append rows to a table."""
        self.commit(Change(table, rows), key=key)

    def replace(
        self, table: Table, rows: DataFrame, days: Days, key: str | None = None
    ) -> None:
        """Overwrite the given date partitions. Those with no data in ``rows`` become empty."""
        self.commit(Change(table, rows, days), key=key)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.commit(Change(table, rows, replaces=None))

    def rewrite(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        days: Days | None = None,
        key: str | None = None,
    ) -> None:
        """Apply ``transform`` to the given date partitions (default: all) and overwrite them."""
        snapshot = self.snapshot(table, days)
        self.commit(snapshot.replaced_by(transform(snapshot.rows)), key=key)
