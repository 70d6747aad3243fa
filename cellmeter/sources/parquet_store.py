"""Table store backed by plain date-partitioned Parquet directories."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime
from itertools import chain
from math import inf
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4
from zlib import crc32

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.types import DateType, StructType

from cellmeter.functions.clock import EPOCH, datetime_literal, to_micros
from cellmeter.functions.days import Day, Days, parse_iso_day, sort_distinct_days
from cellmeter.schemas import build_schema
from cellmeter.sources.files import Files, ManagedFolder
from cellmeter.sources.store import Change, Snapshot, Store, StoreError
from cellmeter.tables import WriteDistribution, Table

_MANIFEST_FILE = "moves.json"
_STAMP_SEPARATOR = "-until-"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Summary tables are small, so additional write tasks would be empty.
_MAX_SUMMARY_WRITERS = 32


class _CommitManifest(NamedTuple):
    """The moves needed to publish a staged commit, with paths relative to the store root."""

    key: str
    tables: list[str]
    moves: list[tuple[str, str]]


class ParquetStore(Store):
    """Stores tables as plain Parquet under ``<root>/<table>/<partition>=<date>/<batch>/``.

    A commit writes its data once to ``<root>/_staging``, along with a manifest of directory moves.
    Each partition's new batch is then moved into place as a unit, and the batches it replaces are
    archived in ``<root>/_superseded``: committed data is never deleted. An interrupted commit is
    recovered from its manifest, either on retry or by the next job that overwrites data in the
    table. A marker file under ``<root>/_applied`` records completion. Readers may see a partially
    applied commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self._files = Files(spark, root)

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        return self._files.names(self.root)

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._files.make_folder(self._path(table.name))

    def has(self, table: Table) -> bool:
        return self._files.exists(self._path(table.name))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        paths = (
            {table.name}
            if days is None
            else {_partition_path(table, day) for day in days}
        )
        return self._scan(
            table, [path for path in paths if self._files.exists(self._path(path))]
        )

    def read_since(self, table: Table, since: datetime) -> DataFrame:
        """Read rows written at or after ``since``, pruning batches by their timestamp suffix."""

        def parse_max_timestamp(batch: str) -> float:
            return (
                int(batch.rpartition(_STAMP_SEPARATOR)[2])
                if _STAMP_SEPARATOR in batch
                else inf
            )

        batches = chain(*self._batches(table).values())
        recent = [
            batch
            for batch in batches
            if parse_max_timestamp(batch) >= to_micros(since - EPOCH)
        ]
        return self._scan(table, recent).filter(
            col(table.stamped_by) >= datetime_literal(since)
        )

    def stream(self, table: Table, **options: object) -> DataFrame:
        """Read an append-only table as a stream. Rewritten partitions would be emitted again."""
        self.create(table)
        reader = self.spark.readStream.schema(_stored_schema(table)).options(**options)
        return reader.parquet(self._path(table.name)).select(*table.columns)

    def days(self, table: Table) -> list[Day]:
        return sort_distinct_days(self._batches(table))

    def snapshot(self, table: Table, days: Days | None = None) -> Snapshot:
        batches = self._settled_batches(table, days)
        return Snapshot(
            table, self._scan(table, list(chain(*batches.values()))), batches
        )

    def commit(self, *changes: Change, key: str | None = None) -> None:
        key = key or uuid4().hex
        for manifest in self._open_notes():
            if manifest.key == key:
                self._publish(manifest)
        if self.has_applied(key):
            return
        staging = ManagedFolder(self.spark, self._path("_staging"), "commit")
        try:
            superseded = [
                batch for change in changes for batch in self._outdated(change)
            ]
            moves = [
                move for change in changes for move in self._stage(change, staging.name)
            ]
            if not all(self._files.exists(self._path(batch)) for batch in superseded):
                raise StoreError(
                    "another job has replaced the same rows in the meantime"
                )
        except Exception:
            staging.remove()
            raise
        moves += [(batch, f"_superseded/{batch}") for batch in superseded]
        manifest = _CommitManifest(
            key, [change.table.name for change in changes], moves
        )
        self._files.write_json(f"{staging.path}/{_MANIFEST_FILE}", manifest._asdict())
        self._publish(manifest)
        staging.remove()

    def has_applied(self, key: str) -> bool:
        return self._files.exists(self._receipt(key))

    def repack(self, table: Table, days: Days | None = None) -> None:
        """Compact the given date partitions (default: all) into fewer files."""
        self.rewrite(
            replace(table, spread=WriteDistribution.BALANCED), lambda df: df, days
        )

    def _outdated(self, change: Change) -> list[str]:
        """Return the paths of the batches that a change supersedes."""
        if change.seen is not None:
            return [
                batch
                for day in set(change.replaces)
                for batch in change.seen.get(day, ())
            ]
        if change.replaces is None or change.replaces:
            return list(
                chain(*self._settled_batches(change.table, change.replaces).values())
            )
        return []

    def _stage(self, change: Change, commit_id: str) -> list[tuple[str, str]]:
        """Write a change to staging and return the (source, target) moves that publish it."""
        table = change.table
        staging_path = f"_staging/{commit_id}/{change.table.name}"
        _partitioned_writer(table, change.rows).parquet(self._path(staging_path))
        partitions, batch = self._files.names(self._path(staging_path)), commit_id
        if table.stamped_by and partitions:
            staged_df = self.spark.read.schema(table.schema).parquet(
                self._path(staging_path)
            )
            max_timestamp = staged_df.agg(unix_micros(F.max(table.stamped_by))).first()[
                0
            ]
            batch += (
                "" if max_timestamp is None else f"{_STAMP_SEPARATOR}{max_timestamp}"
            )
        return [
            (f"{staging_path}/{name}", f"{table.name}/{name}/{batch}")
            for name in partitions
        ]

    def _publish(self, manifest: _CommitManifest) -> None:
        """Apply a manifest. Every step is idempotent and safe for two jobs to run concurrently."""
        for name in manifest.tables:
            self._files.make_folder(self._path(name))
        for move in manifest.moves:
            source, target = map(self._path, move)
            try:
                self._files.make_folder(target.rpartition("/")[0])
                self._files.move(source, target)
            except (OSError, Py4JJavaError):
                if self._files.exists(source):
                    raise
        self._files.touch(self._receipt(manifest.key))

    def _settled_batches(
        self, table: Table, days: Days | None
    ) -> dict[Day | None, list[str]]:
        """Complete any pending commits on the table, then return its batches by date."""
        for manifest in self._open_notes():
            if table.name in manifest.tables:
                self._publish(manifest)
        return self._batches(table, days)

    def _batches(
        self, table: Table, days: Days | None = None
    ) -> dict[Day | None, list[str]]:
        """List the batch directories and externally written files in each non-empty partition."""
        if days is None:
            values = [
                name.partition("=")[2]
                for name in self._files.names(self._path(table.name))
            ]
            days = [
                None if value == _NULL_PARTITION else parse_iso_day(value)
                for value in values
            ]
        batches_by_day = {}
        for day in days:
            partition_dir = _partition_path(table, day)
            if names := self._files.names(self._path(partition_dir)):
                batches_by_day[day] = [f"{partition_dir}/{name}" for name in names]
        return batches_by_day

    def _open_notes(self) -> Iterator[_CommitManifest]:
        """Yield the manifests of pending commits, which have no completion marker yet."""
        for name in self._files.names(self._path("_staging")):
            manifest = self._files.read_json(
                self._path(f"_staging/{name}/{_MANIFEST_FILE}")
            )
            if manifest and not self.has_applied(manifest["key"]):
                yield _CommitManifest(**manifest)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return self._no_rows(table)
        reader = self.spark.read.schema(_stored_schema(table))
        reader = reader.option("basePath", self._path(table.name))
        return reader.parquet(*map(self._path, sorted(paths))).to(table.schema)

    def _path(self, relative_path: str) -> str:
        return f"{self.root}/{relative_path}"

    def _receipt(self, key: str) -> str:
        # Shard by hash: a stream writes a million markers a year, exceeding HDFS's directory limit.
        return self._path(
            f"_applied/{crc32(key.encode()) % 256:02x}/{quote(key, safe='')}"
        )


def _partition_path(table: Table, day: Day | None) -> str:
    return f"{table.name}/{table.partition}={day or _NULL_PARTITION}"


def _stored_schema(table: Table) -> StructType:
    data_schema = StructType(
        [field for field in table.schema if field.name != table.partition]
    )
    return build_schema(data_schema, **{table.partition: DateType()})


def _partitioned_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    df = table.conform(df).withColumn(table.partition, table.day())
    if table.spread == WriteDistribution.BALANCED:
        df = df.hint("rebalance", table.partition)
    elif table.spread == WriteDistribution.BY_DAY:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        df = df.repartition(min(parallelism, _MAX_SUMMARY_WRITERS), table.partition)
    return df.write.partitionBy(table.partition)
