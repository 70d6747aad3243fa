"""Maintenance jobs for the metrics table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cellmeter import tables
from cellmeter.functions.days import Days, day_number, collect_distinct_days
from cellmeter.functions.rules import ValidationRules, message_rules
from cellmeter.operators import metrics, quality
from cellmeter.sources.scratch import cached
from cellmeter.sources.store import Change, Store


def rebuild(
    events: DataFrame,
    store: Store,
    days: Days | None = None,
    rules: ValidationRules | None = None,
) -> None:
    """Recompute metrics from archived events, overwriting the given days or the whole table."""
    metrics_df = metrics.with_created_at(
        metrics.window_metrics(quality.filter_valid(events, rules))
    )
    if days is None:
        store.overwrite(tables.METRICS, metrics_df)
    else:
        store.replace(
            tables.METRICS, metrics_df.filter(tables.METRICS.is_on(days)), days
        )


def compact(store: Store, days: Days | None = None) -> None:
    """Merge the per-batch metric rows into one per window and key."""
    store.rewrite(tables.COMPACTED_METRICS, metrics.compact, days)


def downsample_before(store: Store, cutoff: date) -> None:
    """Downsample metrics before ``cutoff`` to hourly windows, leaving other days unchanged."""
    old_days = [
        day
        for day in store.days(tables.METRICS)
        if day_number(day) < day_number(cutoff)
    ]
    store.rewrite(tables.COMPACTED_METRICS, metrics.coarsen, old_days)


def replay_anomalies(store: Store, days: Days | None = None) -> None:
    """Replay quarantined events into the metrics if repairing the event type makes them valid.

    A single commit appends their metrics and removes them from quarantine to avoid double counting.
    Only the quarantine date partitions containing these events are rewritten.
    """
    quarantine = store.snapshot(tables.ANOMALIES, days)
    repaired_df = quality.repair_event_type(
        quality.decode_quarantined_events(quarantine.rows)
    )
    is_recoverable = col("recoverable")
    with cached(
        repaired_df.withColumn("recoverable", ~message_rules().broken)
    ) as flagged_df:
        affected_days = collect_distinct_days(
            flagged_df.filter(is_recoverable), tables.ANOMALIES.day()
        )
        if not affected_days:
            return
        recovered_metrics = metrics.with_created_at(
            metrics.window_metrics(flagged_df.filter(is_recoverable))
        )
        remaining_df = flagged_df.filter(
            ~is_recoverable & tables.ANOMALIES.is_on(affected_days)
        )
        store.commit(
            Change(tables.METRICS, recovered_metrics),
            quarantine.replaced_by(remaining_df, affected_days),
        )
