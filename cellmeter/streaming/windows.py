"""Windowed aggregations backed by Spark's state store."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, window
from pyspark.sql.streaming import StreamingQuery

from cellmeter import tables
from cellmeter.functions import measures
from cellmeter.functions.clock import HOUR, to_interval_string
from cellmeter.operators import feed, metrics, quality
from cellmeter.operators.messages import decode
from cellmeter.schemas import EVENT
from cellmeter.sources.store import Source, Store
from cellmeter.streaming.runner import LARGE_STATE_CONF, StreamRun, small_state_conf
from cellmeter.streaming.sinks import make_append_sink, make_upsert_sink
from cellmeter.tables import Table

WATERMARK_DELAY = timedelta(minutes=1)


def start_running_metrics(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    delay: timedelta = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Maintain a running total per metric window until the watermark passes the window's end.

    The window's state is then evicted and its late events are dropped. Totals are cumulative, so
    they have their own table: storing them with the additive metrics would double-count them.
    """
    events = _watermarked_events(messages, delay)
    # Copy the watermark metadata to window_end so Spark evicts each window by its own end time.
    # A single aggregation can then handle both window durations, and messages are decoded once.
    contributions = metrics.to_metric_contributions(events).withMetadata(
        "window_end", events.schema["event_time"].metadata
    )
    return _start_totals(
        metrics.totals(contributions), tables.RUNNING_METRICS, store, run
    )


def start_closed_windows(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    delay: timedelta = WATERMARK_DELAY,
) -> list[StreamingQuery]:
    """Append the final event count per region once the watermark passes the window's end."""
    counts = (
        _watermarked_events(messages, delay)
        .groupBy(
            window("event_time", to_interval_string(metrics.REGION_WINDOW)), "region"
        )
        .agg(count("*").alias("event_count"))
    )
    sink = make_append_sink(store, tables.CLOSED_WINDOWS)
    return [
        run.start(
            "closed_windows",
            _flatten_window(counts),
            sink,
            state=small_state_conf(store.spark),
        )
    ]


def start_region_load(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    length: timedelta = HOUR,
    slide: timedelta = metrics.REGION_WINDOW,
) -> list[StreamingQuery]:
    """Maintain each region's event count and data volume over sliding windows.

    There is no watermark, so all late events are counted. State grows by a row per region and slide.
    """
    region_load = (
        quality.filter_valid(decode(messages))
        .groupBy(
            window("event_time", to_interval_string(length), to_interval_string(slide)),
            "region",
        )
        .agg(count("*").alias("event_count"), measures.data_gb().alias("data_gb"))
    )
    return _start_totals(_flatten_window(region_load), tables.REGION_LOAD, store, run)


def start_feed_health(
    messages: DataFrame, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Count valid, invalid, malformed and delayed messages per arrival-time window."""
    return _start_totals(feed.health(decode(messages)), tables.FEED_HEALTH, store, run)


def start_unique_counts(
    messages: DataFrame,
    store: Store,
    run: StreamRun,
    forget_after: timedelta | None = None,
) -> list[StreamingQuery]:
    """Count deduplicated events per region and window.

    Events are duplicates if all ten fields are equal. By default, deduplication state is kept
    indefinitely. ``forget_after`` sets a watermark delay that bounds the state, at the cost of
    dropping events that arrive later than that.
    """
    if forget_after is None:
        events = quality.filter_valid(decode(messages))
    else:
        events = _watermarked_events(messages, forget_after)
    # An event is new if it has only appeared in the current batch. dropDuplicates would shuffle
    # all duplicates to one task, whereas partial aggregation combines them before the shuffle.
    new_events = (
        events.withColumn("batch_time", current_timestamp())
        .groupBy(*EVENT.names)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("event_time", "region")
    )
    sink = make_append_sink(
        store, tables.UNIQUE_REGION_COUNTS, metrics.events_by_region
    )
    return [
        run.start(
            "unique_counts",
            new_events,
            sink,
            output_mode="update",
            state=LARGE_STATE_CONF,
        )
    ]


def unique_counts(source: Source) -> DataFrame:
    """Sum the counts written by ``start_unique_counts`` into one row per window and region."""
    return (
        source.read(tables.UNIQUE_REGION_COUNTS)
        .groupBy("window_start", "window_end", "region")
        .agg(F.sum("event_count").alias("event_count"))
    )


def _start_totals(
    totals: DataFrame, table: Table, store: Store, run: StreamRun
) -> list[StreamingQuery]:
    """Start an update-mode query that upserts the totals changed by each batch."""
    sink = make_upsert_sink(store, table)
    state_conf = small_state_conf(store.spark)
    return [run.start(table.name, totals, sink, output_mode="update", state=state_conf)]


def _watermarked_events(messages: DataFrame, delay: timedelta) -> DataFrame:
    """Decode and watermark events, filtering first so invalid ones cannot advance the watermark."""
    return quality.filter_valid(decode(messages)).withWatermark(
        "event_time", to_interval_string(delay)
    )


def _flatten_window(df: DataFrame) -> DataFrame:
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return df.withColumns(bounds).drop("window")
