"""Kafka and file-backed message topics. Both return rows with the ``schemas.MESSAGE`` schema."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from cellmeter.schemas import MESSAGE
from cellmeter.sources.files import Files
from cellmeter.sources.scratch import scratch_folder
from cellmeter.tables import MESSAGES
from cellmeter.vocabulary import DEFAULT_TOPIC

LATEST = "latest"
EARLIEST = "earliest"
STARTING_POSITIONS = (LATEST, EARLIEST)

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_POSITION_BITS = 33

# Broadcast threshold: offsets for about a million topic partitions. Above it, use a shuffle join.
_BROADCAST_BYTES = 16 << 20


class Topic(ABC):
    """A partitioned log of messages without keys."""

    @abstractmethod
    def stream(self, checkpoint: str, starting_position: str = LATEST) -> DataFrame:
        """Read the topic as a stream for the job that tracks its progress in ``checkpoint``.

        ``starting_position`` applies only to the first run: ``latest`` skips existing messages and
        ``earliest`` starts at the oldest. Restarts always resume from the checkpoint.
        """

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def publish(self, messages: DataFrame) -> None:
        """Publish the ``payload`` of each row as one message."""


class KafkaTopic(Topic):
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` to limit batch
    size or ``minPartitions`` to split a skewed topic partition across several tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def stream(self, checkpoint: str, starting_position: str = LATEST) -> DataFrame:
        options = {
            **self._options,
            "subscribe": self.name,
            "startingOffsets": _validate_starting_position(starting_position),
        }
        return _from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def read(self) -> DataFrame:
        options = {**self._options, "subscribe": self.name}
        return _from_kafka(self.spark.read.format("kafka").options(**options).load())

    def publish(self, messages: DataFrame) -> None:
        """Publish payloads with at-least-once delivery: a retried task resends its messages."""
        values = messages.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self._options, topic=self.name).save()


class FolderTopic(Topic):
    """A topic backed by a directory of Parquet files, for replays and running without a broker."""

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self._options = dict(options or {})
        Files(spark, folder).make_folder(folder)

    def stream(self, checkpoint: str, starting_position: str = LATEST) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE).options(**self._options)
        return apply_starting_position(
            reader.parquet(self.folder), self.read(), checkpoint, starting_position
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE).parquet(self.folder)

    def publish(self, messages: DataFrame) -> None:
        """Append each Spark partition to the end of the topic partition with the same ID."""
        records = messages.select(
            spark_partition_id().alias("partition_id"),
            (monotonically_increasing_id() % (1 << _POSITION_BITS)).alias(
                "message_offset"
            ),
            current_timestamp().alias("broker_time"),
            "payload",
        )
        existing_df = self.read()
        if existing_df.inputFiles():
            last_offsets = _load_or_save_last_offsets(
                existing_df, scratch_folder(self.spark, "offsets")
            )
            next_offset = coalesce(col("last_offset") + 1, lit(0))
            records = records.join(last_offsets, "partition_id", "left").withColumn(
                "message_offset", next_offset + col("message_offset")
            )
        self.append(records)

    def append(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        MESSAGES.conform(messages).write.mode("append").parquet(self.folder)


def apply_starting_position(
    stream: DataFrame, existing_df: DataFrame, checkpoint: str, starting_position: str
) -> DataFrame:
    """Emulate Kafka's ``startingOffsets`` for a file-based message stream.

    On the first run, ``latest`` skips each partition up to and including its last offset in
    ``existing_df``. These offsets are saved with the checkpoint and reused on every restart.
    """
    backlog_df = (
        existing_df
        if _validate_starting_position(starting_position) == LATEST
        else existing_df.limit(0)
    )
    last_offsets = _load_or_save_last_offsets(backlog_df, f"{checkpoint}/backlog")
    is_backlog = (stream.partition_id == last_offsets.partition_id) & (
        stream.message_offset <= last_offsets.last_offset
    )
    return stream.join(last_offsets, is_backlog, "left_anti")


def _load_or_save_last_offsets(messages: DataFrame, folder: str) -> DataFrame:
    """Load each topic partition's ``last_offset`` from ``folder``, saving them first if absent."""
    fs = Files(messages.sparkSession, folder)
    offsets_df = messages.groupBy("partition_id").agg(
        F.max("message_offset").alias("last_offset")
    )
    if not fs.names(folder):
        # There is only one row per topic partition, and a single file makes the write atomic.
        offsets_df.repartition(1).write.mode("append").parquet(folder)
    saved_df = messages.sparkSession.read.schema(offsets_df.schema).parquet(folder)
    return broadcast(saved_df) if fs.size(folder) <= _BROADCAST_BYTES else saved_df


def _from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("message_offset"),
        col("timestamp").alias("broker_time"),
        col("value").alias("payload"),
    )


def _validate_starting_position(position: str) -> str:
    if position not in STARTING_POSITIONS:
        raise ValueError(
            f"the starting position must be one of {STARTING_POSITIONS}: {position!r}"
        )
    return position
