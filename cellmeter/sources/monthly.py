"""Monthly range partitioning for a store without native support for it."""

import re
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from cellmeter.functions.days import (
    Days,
    Month,
    collect_distinct_days,
    sort_distinct_days,
)
from cellmeter.sources.parquet_store import ParquetStore
from cellmeter.sources.scratch import materialize
from cellmeter.sources.store import Change, Snapshot, Store, StoreError
from cellmeter.tables import Table


class MonthlyStore(Store):
    """A Parquet store that partitions one table into monthly tables named ``<name>_YYYY_MM``.

    Each month can be exported or expired independently. Partitions are created on demand, before
    any rows are written, and are never dropped. Other tables pass through to the underlying store.
    """

    def __init__(self, store: ParquetStore, table: Table):
        super().__init__(store.spark)
        self._store, self._table = store, table

    def months(self) -> list[Month]:
        """Return the months that have a partition, in ascending order."""
        pattern = re.compile(rf"{self._table.name}_(-?\d+)_(\d\d)")
        matches = filter(None, map(pattern.fullmatch, self._store.table_names()))
        return sorted(Month(*map(int, match.groups())) for match in matches)

    def partition(self, month: Month) -> Table:
        """Return the partition table for ``month``."""
        return replace(self._table, name=month.partition_of(self._table.name))

    def create_partition(self, month: Month) -> None:
        """Create an empty partition for ``month``."""
        self._store.create(self.partition(month))

    def has(self, table: Table) -> bool:
        return any(map(self._store.has, self._parts(table)))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        dfs = [
            self._store.read(partition, days) for partition in self._parts(table, days)
        ]
        return reduce(DataFrame.unionByName, dfs, self._no_rows(table))

    def snapshot(self, table: Table, days: Days | None = None) -> Snapshot:
        snapshots = [
            self._store.snapshot(partition, days)
            for partition in self._parts(table, days)
        ]
        df = reduce(
            DataFrame.unionByName,
            [snap.rows for snap in snapshots],
            self._no_rows(table),
        )
        return Snapshot(
            table, df, {day: snap.seen[day] for snap in snapshots for day in snap.seen}
        )

    def commit(self, *changes: Change, key: str | None = None) -> None:
        routed_changes = [
            routed for change in changes for routed in self._routed(change)
        ]
        self._store.commit(*routed_changes, key=key)

    def has_applied(self, key: str) -> bool:
        return self._store.has_applied(key)

    def _parts(self, table: Table, days: Days | None = None) -> list[Table]:
        """Return the existing partitions for ``days``, or the table itself if not partitioned."""
        if table != self._table:
            return [table]
        return list(map(self.partition, self._months_among(days)))

    def _months_among(self, days: Days | None) -> set[Month]:
        existing = set(self.months())
        return (
            existing
            if days is None
            else existing & set(map(Month.of, sort_distinct_days(days)))
        )

    def _routed(self, change: Change) -> list[Change]:
        """Split a change into one change per affected partition, creating missing partitions."""
        if change.table != self._table:
            return [change]
        df = materialize(self._table.conform(change.rows))
        days = collect_distinct_days(df, self._table.day())
        if None in days:
            raise StoreError(
                f"no partition of {self._table.name} can hold rows without a date"
            )
        required_months = set(map(Month.of, days))
        for month in sorted(required_months - set(self.months())):
            self.create_partition(month)
        return [
            Change(
                self.partition(month),
                df.filter(self._table.is_on(_days_in_month(month, days))),
                change.replaces and _days_in_month(month, change.replaces),
                change.seen,
            )
            for month in sorted(required_months | self._months_among(change.replaces))
        ]


def _days_in_month(month: Month, days: Days) -> Days:
    return [day for day in sort_distinct_days(days) if Month.of(day) == month]
