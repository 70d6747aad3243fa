"""Idempotent micro-batch sinks. A retried batch is applied only once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from cellmeter.functions.days import collect_distinct_days
from cellmeter.sources.scratch import cached
from cellmeter.sources.store import Change, Source, Store
from cellmeter.streaming.runner import Batch, Sink
from cellmeter.tables import Table

Transform = Callable[[DataFrame], DataFrame]


def make_append_sink(
    store: Store, table: Table, transform: Transform = lambda df: df
) -> Sink:
    """Return a sink that applies ``transform`` to each batch and appends the result."""

    def write_batch(batch: Batch) -> None:
        commit_once(store, batch, Change(table, transform(batch.rows)))

    return write_batch


def make_merge_sink(
    store: Store, table: Table, aggregate: Transform, combine: Transform
) -> Sink:
    """Return a sink that merges each batch's aggregates, rewriting only affected date partitions.

    State is kept in the table rather than on executors, so late events are never dropped.
    """

    def write_batch(batch: Batch) -> None:
        with cached(aggregate(batch.rows)) as agg_df:
            days = collect_distinct_days(agg_df, table.day())
            store.rewrite(
                table, lambda df: combine(df.unionByName(agg_df)), days, batch.key
            )

    return write_batch


def make_periodic_merge_sink(
    store: Store,
    table: Table,
    aggregate: Transform,
    combine: Transform,
    merge_every: int = 120,
) -> Sink:
    """Like ``make_merge_sink``, for date partitions too large to rewrite on every batch.

    The first batch and every ``merge_every``-th batch after it are merged. The others only append
    their partial aggregates, so readers must apply ``combine`` on read.
    """
    merge = make_merge_sink(store, table, aggregate, combine)
    append = make_append_sink(store, table, aggregate)
    return lambda batch: append(batch) if batch.number % merge_every else merge(batch)


def make_upsert_sink(store: Store, table: Table) -> Sink:
    """Return a sink that upserts the output of an update-mode query by the table's key.

    Each batch appends its changed rows as a new revision without reading the table, and
    ``read_current_rows`` selects the latest. Revisions are batch IDs, so the table is tied to a
    single checkpoint.
    """

    def write_batch(batch: Batch) -> None:
        updates_df = batch.rows.withColumn("revision", lit(batch.number))
        commit_once(store, batch, Change(table, updates_df))

    return write_batch


def read_current_rows(source: Source, table: Table) -> DataFrame:
    """Return the latest row per key from a table written by ``make_upsert_sink``."""
    return _get_latest_revisions(source.read(table), table).drop("revision")


def compact_revisions(store: Store, table: Table) -> None:
    """Drop superseded revisions from an upsert table. Runs separately, alongside the stream."""
    store.rewrite(table, lambda df: _get_latest_revisions(df, table))


def commit_once(store: Store, batch: Batch, *changes: Change) -> None:
    """Commit a batch's changes unless a previous attempt already committed them."""
    if batch.changes_state and store.has_applied(batch.key):
        # Force evaluation: Spark commits state only when computing the batch, and fails without it.
        batch.rows.write.format("noop").mode("append").save()
    store.commit(*changes, key=batch.key)


def _get_latest_revisions(df: DataFrame, table: Table) -> DataFrame:
    value_cols = [name for name in table.columns if name not in table.key]
    latest_values = [max_by(name, "revision").alias(name) for name in value_cols]
    return df.groupBy(*table.key).agg(*latest_values).select(*table.columns)
