"""Helpers for running Arrow functions in Spark tasks on batches of bounded size."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellmeter.llm.arrays import chunk_by_size
from cellmeter.sources.files import Files
from cellmeter.sources.scratch import scratch_folder

Batches = Iterable[pa.RecordBatch]

_CONTEXTS_WITH_PACKAGE: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    _ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    num_groups: int,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each of roughly ``num_groups`` groups. The caller must bound their size.

    The groups are small but compute-heavy, so Spark must not coalesce their partitions by size.
    """
    spark = df.sparkSession
    _ship_package(spark)
    num_partitions = max(
        1, min(num_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    return (
        df.repartition(num_partitions, *keys).groupBy(*keys).applyInArrow(func, schema)
    )


def slice_batches(
    batches: Batches, max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``. An oversized row is yielded alone."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(start, end - start)


def _release_unused_memory() -> None:
    """Return unused Arrow and malloc memory to the OS so reused workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it need not be installed."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE or not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
    Files(spark, path).write_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)
