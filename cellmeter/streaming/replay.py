"""Replay recorded input through a streaming job, for backfills and recovery testing."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from cellmeter.functions.clock import datetime_literal
from cellmeter.sources.dataset import BATCH_BYTES, Dataset
from cellmeter.sources.deliveries import split_by_arrival
from cellmeter.sources.scratch import scratch_folder
from cellmeter.sources.store import Store
from cellmeter.sources.topics import LATEST, apply_starting_position
from cellmeter.streaming.runner import Batch, StreamRun, await_all
from cellmeter.tables import MESSAGES, Table

Job = Callable[[DataFrame, Store, StreamRun], Sequence[StreamingQuery]]


class PlannedCrash(Exception):
    """A simulated query failure, raised after a batch is written but before it is checkpointed."""


@dataclass(frozen=True)
class Playback:
    """Configuration for replaying a recorded table through a streaming job.

    Attributes:
        deliveries: Replay rows in arrival order in at least this many chunks, restarting the job
            from its checkpoint for each. By default, files are read in no particular order.
        crash_after: Inject a crash on this delivery (1-based), after the output is written but
            before the checkpoint is committed, so the restart reprocesses the same batch.
        batch_bytes: Input bytes per micro-batch. Larger datasets produce more batches.
    """

    deliveries: int | None = None
    crash_after: int | None = None
    batch_bytes: int = BATCH_BYTES

    def feed(
        self,
        job: Job,
        dataset: Dataset,
        store: Store,
        table: Table = MESSAGES,
        arrival_col: str = "broker_time",
    ) -> None:
        """Run a job from a new checkpoint until it has processed every row of ``table``."""
        run = _create_initial_run(store)
        if self.deliveries is None:
            stream = dataset.stream(table, self.batch_bytes)
            await_all(job(dataset.spread(table, stream), store, run))
            return
        streams = split_by_arrival(
            dataset, table, arrival_col, self.deliveries, self.batch_bytes
        )
        for delivery_number, stream in enumerate(streams, start=1):
            if delivery_number == self.crash_after:
                _await_crashes(job(stream, store, replace(run, after_batch=_crash)))
            if delivery_number != self.crash_after or delivery_number == len(streams):
                await_all(job(stream, store, run))


def replay_from_start_time(
    job: Job,
    dataset: Dataset,
    store: Store,
    start_time: datetime,
    starting_position: str = LATEST,
) -> None:
    """Run a job over a recorded topic as if it had first been started at ``start_time``."""
    run = _create_initial_run(store)
    existing_df = dataset.read(MESSAGES).filter(
        col("broker_time") < datetime_literal(start_time)
    )
    stream = dataset.stream(MESSAGES)
    stream = apply_starting_position(
        stream, existing_df, run.checkpoint, starting_position
    )
    await_all(job(dataset.spread(MESSAGES, stream), store, run))


def _create_initial_run(store: Store) -> StreamRun:
    return StreamRun(scratch_folder(store.spark, "checkpoint"), drain=True)


def _crash(batch: Batch) -> None:
    raise PlannedCrash(f"rehearsing a crash after batch {batch.key}")


def _await_crashes(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        with suppress(StreamingQueryException):
            query.awaitTermination()
    for error in (query.exception() for query in queries):
        if error and PlannedCrash.__name__ not in str(error):
            raise error
