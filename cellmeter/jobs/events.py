"""Batch jobs for the event archive."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellmeter import tables
from cellmeter.functions.days import Days, collect_distinct_days
from cellmeter.functions.rules import ValidationRules
from cellmeter.operators import archive, metrics, quality, sketches
from cellmeter.operators.messages import decode, encode
from cellmeter.operators.metrics import with_created_at
from cellmeter.schemas import EVENT, MESSAGE_ID
from cellmeter.sources.scratch import materialize
from cellmeter.sources.store import Change, Source, Store
from cellmeter.sources.topics import Topic


class _MergePlan(NamedTuple):
    """A topic's deduplicated events, the archived rows they supersede, and changes to commit."""

    updates: DataFrame
    superseded: DataFrame
    changes: list[Change]


def publish(events: DataFrame, topic: Topic) -> None:
    """Publish each event, valid or not, to a topic as a JSON message."""
    topic.publish(encode(events))


def split(
    events: DataFrame, store: Store, rules: ValidationRules | None = None
) -> None:
    """Write valid events to one table and quarantine records for invalid events to another."""
    rejected_df = quality.with_anomaly(quality.filter_invalid(events, rules), rules)
    quarantine_df = with_created_at(rejected_df.select("anomaly.*", *EVENT.names))
    store.commit(
        Change(tables.VALID_EVENTS, quality.filter_valid(events, rules), replaces=None),
        Change(tables.REJECTED_EVENTS, quarantine_df, replaces=None),
    )


def dedupe(events: DataFrame, store: Store) -> None:
    """Deduplicate resent and corrected events and write the current version of each."""
    store.overwrite(tables.UNIQUE_EVENTS, archive.dedupe(events))


def merge_messages(messages: DataFrame, store: Store) -> None:
    """Upsert a topic's new and corrected events into the store's archive, by event id.

    Only date partitions with superseded rows are rewritten; new events are appended to the rest.
    Messages that are invalid or have no id are quarantined, once each, in a separate table.
    """
    store.commit(*_prepare_merge(messages, store).changes)


def correct_metrics(messages: DataFrame, store: Store) -> DataFrame:
    """Upsert like ``merge_messages`` and keep the metrics derived from the archive in sync.

    The same commit appends the net deltas between new and superseded versions, so a rerun appends
    nothing. Use this for topics that the metering job does not count. Returns the added and
    retracted contributions per window and key.
    """
    plan = _prepare_merge(messages, store)
    retracted_df = quality.filter_valid(plan.superseded)
    contributions = materialize(
        metrics.to_signed_contributions(plan.updates, retracted_df)
    )
    store.commit(
        *plan.changes,
        Change(
            tables.METRICS, with_created_at(metrics.compute_net_deltas(contributions))
        )
    )
    return metrics.summarise_contributions(contributions)


def fill_regions(store: Store) -> None:
    """Fill missing regions in the archive with the cell tower's majority region, if it has one.

    Only the affected date partitions are rewritten.
    """
    table = tables.AMENDED_ARCHIVE
    events = store.read_input(table)
    majority_regions = materialize(archive.get_majority_regions(events))
    fillable_df = events.filter(archive.is_region_missing()).join(
        majority_regions, "cell_tower_id", "left_semi"
    )
    days = collect_distinct_days(fillable_df, table.day())
    store.rewrite(table, lambda df: archive.fill_regions(df, majority_regions), days)


def write_subscriber_sketches(
    source: Source, store: Store, days: Days | None = None
) -> None:
    """Overwrite the daily subscriber sketches for ``days``, or for all days by default."""
    sketches_df = sketches.build_daily_sketches(
        quality.filter_valid(source.read_input(tables.EVENTS, days))
    )
    store.commit(Change(tables.SUBSCRIBER_SKETCHES, sketches_df, replaces=days))


def _prepare_merge(messages: DataFrame, store: Store) -> _MergePlan:
    table = tables.AMENDED_ARCHIVE
    events = store.read_input(table)
    flagged_df = quality.with_anomaly(decode(messages), archive.merge_rules())
    updates, rejected_df = quality.split_valid_and_anomalies(
        materialize(archive.get_latest_arrivals(flagged_df, "anomaly"))
    )

    matches = materialize(archive.find_matching_event_dates(events, updates))
    snapshot = store.snapshot(table, collect_distinct_days(matches, col("event_date")))
    merged_df = archive.upsert(snapshot.rows, updates, matches).withColumn(
        "event_date", table.day()
    )
    new_rejected_df = rejected_df.join(
        store.read(tables.UNMERGED_MESSAGES), MESSAGE_ID.names, "left_anti"
    )
    return _MergePlan(
        updates,
        archive.filter_by_event_ids(snapshot.rows, matches),
        [
            snapshot.replaced_by(merged_df),
            Change(tables.UNMERGED_MESSAGES, with_created_at(new_rejected_df)),
        ],
    )
