"""Aggregate tables updated incrementally by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cellmeter import tables
from cellmeter.operators import daily, metrics, quality
from cellmeter.operators.messages import decode
from cellmeter.sources.store import Store
from cellmeter.streaming.runner import StreamRun
from cellmeter.streaming.sinks import make_merge_sink


def seed_metric_totals(history: DataFrame, store: Store) -> None:
    """Seed the totals table from historical metrics before the stream's first run. Idempotent."""
    store.append(
        tables.METRIC_TOTALS, metrics.totals(history), key="seed-metric-totals"
    )


def start_metric_totals(
    messages: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Add each batch to the stored totals, keeping exactly one row per metric window and key."""
    sink = make_merge_sink(
        store, tables.METRIC_TOTALS, metrics.window_metrics, metrics.totals
    )
    return [run.start("metric_totals", quality.filter_valid(decode(messages)), sink)]


def start_daily_stats(
    metric_rows: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Update daily statistics from a stream of metric rows, as an alternative to the daily job."""
    sink = make_merge_sink(store, tables.DAILY_STATS, daily.daily_stats, daily.add_up)
    return [run.start("daily_stats", metric_rows, sink)]
