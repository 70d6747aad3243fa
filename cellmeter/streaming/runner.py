"""Start streaming queries and await their termination."""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.clock import to_interval_string

log = logging.getLogger(__name__)

DEFAULT_INTERVAL = timedelta(seconds=30)

# Keep state that grows with subscribers or events off-heap in RocksDB. Changelog checkpointing
# uploads only each batch's changes, and disabling row count tracking avoids an extra lookup.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 0.1

# Queries started from different threads must not pick up each other's config overrides.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. ``key`` is unique across queries and stable across retries."""

    rows: DataFrame
    number: int
    key: str
    changes_state: bool = False


Sink = Callable[[Batch], None]


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: A durable, shared directory for progress and state. The job resumes from it.
        drain: Process all available data and stop, instead of using a processing-time trigger.
        every: A trigger interval that overrides the interval of every query in the job.
        after_batch: Called after a batch is written, before it is committed to the checkpoint.
    """

    checkpoint: str
    drain: bool = False
    every: timedelta | None = None
    after_batch: Sink | None = None

    def start(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        trigger_interval: timedelta = DEFAULT_INTERVAL,
        output_mode: str = "append",
        state: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start one of the job's queries, using ``name`` as its checkpoint subdirectory.

        Stateful queries must pass their config as ``state``, for example ``LARGE_STATE_CONF``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint never reuses old keys.
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "batches cannot be identified unless PYSPARK_PIN_THREAD is on"
                )
            batch = Batch(
                batch_df, batch_id, f"{name}-{query_id}-{batch_id}", state is not None
            )
            sink(batch)
            log.info("stored batch %d of %s", batch_id, name)
            if self.after_batch:
                self.after_batch(batch)

        interval = to_interval_string(
            trigger_interval if self.every is None else self.every
        )
        trigger = {"availableNow": True} if self.drain else {"processingTime": interval}
        with _QUERY_START_LOCK, _temporary_conf(df.sparkSession, state or {}):
            return (
                df.writeStream.outputMode(output_mode)
                .option("checkpointLocation", f"{self.checkpoint}/{name}")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )


def small_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for queries that keep one state row per window and key.

    Events are pre-aggregated before reaching the state store, and each state partition writes a
    checkpoint file per batch, so this uses a small fraction of the session's shuffle partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    return {conf_key: str(max(4, int(spark.conf.get(conf_key)) // 32))}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()


@contextmanager
def _temporary_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, so that a query can copy it on startup."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
