"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cellmeter.sources.files import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cellmeter-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new, empty shared directory that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_shared_folder(spark), f"cellmeter-{label}")
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back, to survive executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark accurate size statistics
    for choosing a join strategy.
    """
    path = f"{scratch_folder(rows.sparkSession, 'rows')}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse by actions within the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
