"""Shared helpers for reading query inputs and creating working tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.operators import quality
from cellmeter.operators.messages import decode
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.parquet_store import ParquetStore
from cellmeter.sources.scratch import scratch_folder
from cellmeter.tables import WriteDistribution, Table


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a full table from the data directory."""
    return Dataset(spark, data_dir).read(table)


def read_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived events that pass the data quality rules."""
    return quality.filter_valid(read(spark, data_dir, tables.EVENTS))


def read_for_json(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a full table, partitioned for per-row JSON parsing or serialization."""
    dataset = Dataset(spark, data_dir)
    return dataset.spread(table, dataset.read(table))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded messages, partitioned for decoding."""
    return read_for_json(spark, data_dir, tables.MESSAGES)


def read_valid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and decode the recorded messages, keeping those that pass the data quality rules."""
    return quality.filter_valid(decode(read_messages(spark, data_dir)))


def create_empty_store(spark: SparkSession) -> ParquetStore:
    """Create an empty scratch store for one query's working tables."""
    return ParquetStore(spark, scratch_folder(spark, "tables"))


def create_working_copy(
    spark: SparkSession, data_dir: str, table: Table
) -> ParquetStore:
    """Create a scratch store with a copy of ``table`` that a job can modify."""
    store = create_empty_store(spark)
    # Exports are roughly in time order, so large tables are copied without a shuffle.
    target_table = (
        replace(table, spread=WriteDistribution.AS_READ)
        if table.spread == WriteDistribution.BALANCED
        else table
    )
    store.overwrite(target_table, read(spark, data_dir, table))
    return store
