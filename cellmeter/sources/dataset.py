"""Read-only source backed by a directory of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter.functions.days import Days
from cellmeter.sources.files import Files
from cellmeter.sources.parquet_store import ParquetStore
from cellmeter.sources.store import Source
from cellmeter.tables import Table

# Default micro-batch size limit, independent of the total dataset size.
BATCH_BYTES = 4 << 30

# Minimum amount of compressed JSON whose parsing cost justifies a separate task.
_MIN_TASK_BYTES = 256 << 10


class Dataset(Source):
    """Tables stored as ``<directory>/<name>.parquet``, each a Parquet file or directory.

    The directory may also be the root of a ``ParquetStore``.
    """

    def __init__(self, spark: SparkSession, directory: str):
        super().__init__(spark)
        self.folder = directory.rstrip("/")
        self._files = Files(spark, directory)
        self._store = ParquetStore(spark, directory)

    def has(self, table: Table) -> bool:
        return self._files.exists(self._path(table))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        if self._store.has(table):
            return self._store.read(table, days)
        df = self.spark.read.schema(table.schema).parquet(self._path(table))
        return df if days is None else df.filter(table.is_on(days))

    def read_since(self, table: Table, since: datetime) -> DataFrame:
        if self._store.has(table):
            return self._store.read_since(table, since)
        return super().read_since(table, since)

    def stream(self, table: Table, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the table in place, in micro-batches of whole files."""
        if self._store.has(table):
            return self._store.stream(table, maxBytesPerTrigger=batch_bytes)
        # The file source requires a directory unless the path is a glob, hence the braces.
        return (
            self.spark.readStream.schema(table.schema)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(f"{self.folder}/{{{table.name}.parquet}}")
        )

    def spread(self, table: Table, df: DataFrame) -> DataFrame:
        """Repartition a table's rows for expensive per-row work, such as JSON parsing.

        Only tables with too few input splits to use the available cores are repartitioned.
        """
        size_bytes = self._files.size(self._path(table))
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
        )
        too_few_splits = (
            num_tasks > 1 and 2 * self.read(table).rdd.getNumPartitions() <= num_tasks
        )
        return df.repartition(num_tasks) if too_few_splits else df

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}" + (
            "" if self._store.has(table) else ".parquet"
        )
