"""Sessionization of subscriber events by idle timeout.

Events in a time bucket the size of the idle timeout always belong to the same session, so they
are pre-aggregated into a partial session (span) before any shuffle. Each subscriber then has at
most one partial session per bucket regardless of event volume, and only those rows are sorted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
)

from cellmeter.functions import measures
from cellmeter.functions.clock import to_micros, micros_between, window_index, utc_date

IDLE_TIMEOUT = timedelta(minutes=30)


def spans(
    events: DataFrame, *extra_aggs: Column, idle: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Build one partial session per subscriber and time bucket, including any ``extra_aggs``."""
    return (
        events.groupBy("msisdn", window_index("event_time", idle).alias("period"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("event_count"),
            *extra_aggs,
        )
        .drop("period")
    )


def merge_partial_sessions(
    parts: DataFrame, idle: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``idle`` apart."""
    return _merge_spans(parts, ["msisdn"], idle)


def join_spans_within_days(
    parts: DataFrame, idle: timedelta = IDLE_TIMEOUT
) -> DataFrame:
    """Like ``merge_partial_sessions``, but per UTC day, so each day can be stored separately."""
    return _merge_spans(
        parts.withColumn("day", utc_date("session_start")), ["msisdn", "day"], idle
    )


def sessionize(events: DataFrame, idle: timedelta = IDLE_TIMEOUT) -> DataFrame:
    """Return one row per session with its event count, distinct tower count and data volume."""
    parts = spans(
        events,
        collect_set("cell_tower_id").alias("towers"),
        measures.data_mb().alias("data_mb"),
        idle=idle,
    )
    # Exploding repeats a partial session per tower. Sum only the first row to avoid overcounting.
    is_first_row = coalesce("position", lit(0)) == 0
    return (
        _assign_session_numbers(parts, ["msisdn"], idle)
        .select("*", posexplode_outer("towers").alias("position", "tower"))
        .groupBy("msisdn", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            measures.sum_where(is_first_row, "event_count").alias("event_count"),
            count_distinct("tower").alias("tower_count"),
            measures.sum_where(is_first_row, "data_mb").alias("data_mb"),
        )
        .drop("session")
    )


def _assign_session_numbers(
    parts: DataFrame, keys: list[str], idle: timedelta
) -> DataFrame:
    """Add a ``session`` number that increments after each gap longer than ``idle``."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return parts.withColumn(
        "after_pause",
        micros_between(max_previous_end, "session_start") > to_micros(idle),
    ).withColumn("session", count_if("after_pause").over(window))


def _merge_spans(parts: DataFrame, keys: list[str], idle: timedelta) -> DataFrame:
    return (
        _assign_session_numbers(parts, keys, idle)
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .select("msisdn", "session_start", "session_end", "event_count")
    )
