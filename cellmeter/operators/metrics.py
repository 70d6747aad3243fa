"""Window metrics: usage per event type and event counts per region, in long format.

Metric rows are additive: the value for a window and key is the sum of its rows. Each micro-batch
can therefore append its own rows, and events are counted no matter how late they arrive.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    desc,
    lag,
    lit,
    stack,
    struct,
    to_json,
    when,
    xxhash64,
)

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    micros_between,
    shift_timestamp,
    utc_date,
)
from cellmeter.functions.measures import MB_PER_GB, is_event_type, sum_where
from cellmeter.vocabulary import (
    CALL,
    DATA_SESSION,
    RECHARGE,
    REGION_METRIC,
    SMS,
    USAGE_METRIC,
)

USAGE_WINDOW = timedelta(minutes=5)
REGION_WINDOW = timedelta(minutes=10)
METRIC_KEY_COLUMNS = ("window_start", "window_end", "metric_type", "metric_key")


def window_bounds(timestamp_col: str, size: timedelta) -> tuple[Column, Column]:
    """Return ``window_start`` and ``window_end`` of a timestamp's epoch-aligned window."""
    start = floor_timestamp(timestamp_col, size)
    return start.alias("window_start"), shift_timestamp(start, size).alias("window_end")


def usage_by_type(events: DataFrame, size: timedelta = USAGE_WINDOW) -> DataFrame:
    """Aggregate event count, data volume and amount per window, event type and subtype."""
    return events.groupBy(
        *window_bounds("event_time", size), "event_type", "event_subtype"
    ).agg(
        F.count("*").alias("event_count"),
        F.sum("data_mb").alias("total_data_mb"),
        F.sum("amount").alias("total_amount"),
    )


def events_by_region(events: DataFrame, size: timedelta = REGION_WINDOW) -> DataFrame:
    """Count events per window and region."""
    return events.groupBy(*window_bounds("event_time", size), "region").agg(
        F.count("*").alias("event_count")
    )


def usage_key() -> Column:
    """Return an event's usage metric key: ``<type>_<subtype>``, or the type if it has no subtype."""
    return concat_ws("_", "event_type", "event_subtype")


def usage_value(event_count: Column) -> Column:
    """Return the usage value: GB for data sessions, amount for recharges, else the event count."""
    return (
        when(is_event_type(DATA_SESSION), col("data_mb") / MB_PER_GB)
        .when(is_event_type(RECHARGE), col("amount"))
        .otherwise(event_count)
    )


def pre_aggregate_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate events that contribute to the same metrics into one row with an ``event_count``.

    The result yields the same standard metrics. ``extra_keys`` are additional columns to group by.
    """
    window_start = floor_timestamp("event_time", USAGE_WINDOW).alias("event_time")
    return events.groupBy(
        window_start, "event_type", "event_subtype", "region", *extra_keys
    ).agg(
        F.count("*").alias("event_count"),
        F.sum("data_mb").alias("data_mb"),
        F.sum("amount").alias("amount"),
    )


def to_metric_contributions(
    events: DataFrame,
    usage_window: timedelta = USAGE_WINDOW,
    region_window: timedelta = REGION_WINDOW,
) -> DataFrame:
    """Expand each raw or pre-aggregated event into a usage metric row and a region metric row."""
    count = (col("event_count") if "event_count" in events.columns else lit(1)).cast(
        "double"
    )

    def build_metric(
        size: timedelta, metric_type: str, key: Column, value: Column
    ) -> list[Column]:
        return [*window_bounds("event_time", size), lit(metric_type), key, value]

    usage = build_metric(usage_window, USAGE_METRIC, usage_key(), usage_value(count))
    region = build_metric(region_window, REGION_METRIC, col("region"), count)
    return events.select(
        stack(lit(2), *usage, *region).alias(*METRIC_KEY_COLUMNS, "metric_value")
    )


def totals(metrics: DataFrame) -> DataFrame:
    """Sum metric values per window and key. The sum is null if all values are null."""
    return metrics.groupBy(*METRIC_KEY_COLUMNS).agg(
        F.sum("metric_value").alias("metric_value")
    )


def window_metrics(
    events: DataFrame,
    usage_window: timedelta = USAGE_WINDOW,
    region_window: timedelta = REGION_WINDOW,
) -> DataFrame:
    """Compute usage and region metrics from valid events with one scan and one shuffle."""
    return totals(to_metric_contributions(events, usage_window, region_window))


def to_signed_contributions(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Count ``added_events`` and ``withdrawn_events`` per window, key and metric value.

    Grouping by value lets an unchanged event cancel out without floating-point rounding error.
    """

    def tag_contributions(events: DataFrame, is_added: bool) -> DataFrame:
        return to_metric_contributions(events).withColumn("is_added", lit(is_added))

    return (
        tag_contributions(added, True)
        .unionByName(tag_contributions(withdrawn, False))
        .groupBy(*METRIC_KEY_COLUMNS, "metric_value")
        .agg(
            count_if("is_added").alias("added_events"),
            count_if(~col("is_added")).alias("withdrawn_events"),
        )
    )


def compute_net_deltas(contributions: DataFrame) -> DataFrame:
    """Convert ``to_signed_contributions`` rows to additive deltas, skipping those that cancel."""
    net_count = col("added_events") - col("withdrawn_events")
    changed = contributions.filter(net_count != 0)
    return totals(changed.withColumn("metric_value", col("metric_value") * net_count))


def summarise_contributions(contributions: DataFrame) -> DataFrame:
    """Sum the added and withdrawn event counts and values from ``to_signed_contributions``."""
    sides = ("added", "withdrawn")
    value = coalesce("metric_value", lit(0.0))
    return contributions.groupBy(*METRIC_KEY_COLUMNS).agg(
        *[F.sum(f"{side}_events").alias(f"{side}_events") for side in sides],
        *[
            F.sum(value * col(f"{side}_events")).alias(f"{side}_value")
            for side in sides
        ],
    )


def with_created_at(df: DataFrame) -> DataFrame:
    """Add a ``created_at`` column with the write timestamp."""
    return df.withColumn("created_at", current_timestamp())


def filter_by_metric_type(metrics: DataFrame, metric_type: str) -> DataFrame:
    """Return the rows with the given ``metric_type``."""
    return metrics.filter(col("metric_type") == metric_type)


def compact(metrics: DataFrame) -> DataFrame:
    """Aggregate like ``totals``, keeping the latest ``created_at`` and counting the merged rows.

    Previously compacted rows contribute their existing ``delta_rows``, so compaction is idempotent.
    """
    prior_delta_rows = (
        col("delta_rows") if "delta_rows" in metrics.columns else lit(None)
    )
    return metrics.groupBy(*METRIC_KEY_COLUMNS).agg(
        F.sum("metric_value").alias("metric_value"),
        F.max("created_at").alias("created_at"),
        F.sum(coalesce(prior_delta_rows, lit(1))).alias("delta_rows"),
    )


def coarsen(metrics: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Roll up metrics into longer windows, assigning each row by its ``window_start``."""
    start, end = window_bounds("window_start", size)
    return compact(metrics.withColumns({"window_start": start, "window_end": end}))


def row_count(metrics: DataFrame) -> DataFrame:
    """Return the number of stored rows as a single-row DataFrame."""
    return metrics.agg(F.count("*").alias("row_count"))


def rows_per_day(metrics: DataFrame) -> DataFrame:
    """Count all metric rows and region metric rows per day of ``window_start``."""
    return metrics.groupBy(utc_date("window_start").alias("stat_date")).agg(
        F.count("*").alias("metric_rows"),
        count_if(col("metric_type") == REGION_METRIC).alias("region_rows"),
    )


def get_latest_metrics(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently written rows, breaking ties by window and key for determinism."""
    order = [desc("created_at"), desc("window_start"), "metric_type", "metric_key"]
    return metrics.orderBy(*order, "window_end", "metric_value").limit(limit)


def control_totals(metrics: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Compute totals per metric key and quarantine reason, for auditing a streaming job run.

    The region and quarantine totals add up to the number of messages processed.
    """
    metric_totals = metrics.groupBy(
        col("metric_type").alias("output_name"), "metric_key"
    ).agg(F.sum("metric_value").alias("total"))
    quarantine_totals = anomalies.groupBy(
        lit("anomalies").alias("output_name"), col("reason").alias("metric_key")
    ).agg(F.count("*").cast("double").alias("total"))
    return metric_totals.unionByName(quarantine_totals)


def hourly_dashboard(metrics: DataFrame) -> DataFrame:
    """Pivot metrics to one row per hour: events, data, revenue, and calls and SMS by direction."""
    key = col("metric_key")

    def is_usage_metric(event_type: str) -> Column:
        matches_type = (key == event_type) | key.startswith(f"{event_type}_")
        return (col("metric_type") == USAGE_METRIC) & matches_type

    conditions = {
        "event_count": col("metric_type") == REGION_METRIC,
        "data_gb": is_usage_metric(DATA_SESSION),
        "recharge_amount": is_usage_metric(RECHARGE),
    }
    for label, event_type in (("calls", CALL), ("sms", SMS)):
        incoming = f"{event_type}_incoming"
        outgoing = f"{event_type}_outgoing"
        conditions[f"{label}_incoming"] = is_usage_metric(event_type) & (
            key == incoming
        )
        conditions[f"{label}_outgoing"] = is_usage_metric(event_type) & (
            key == outgoing
        )
        conditions[f"{label}_other"] = is_usage_metric(event_type) & ~key.isin(
            incoming, outgoing
        )
    return metrics.groupBy(
        floor_timestamp("window_start", HOUR).alias("hour_start")
    ).agg(
        *[
            sum_where(condition, "metric_value").alias(name)
            for name, condition in conditions.items()
        ]
    )


def reconcile(
    events: DataFrame, metrics: DataFrame, size: timedelta = REGION_WINDOW
) -> DataFrame:
    """Return the region windows whose stored count differs from a recount of the valid events."""
    recounted = events.select(
        floor_timestamp("event_time", size).alias("window_start"),
        "region",
        lit(1).alias("event_count"),
        lit(0.0).alias("stored_value"),
    )
    stored = filter_by_metric_type(metrics, REGION_METRIC).select(
        "window_start",
        col("metric_key").alias("region"),
        lit(0).alias("event_count"),
        coalesce("metric_value", lit(0.0)).alias("stored_value"),
    )
    return (
        recounted.unionByName(stored)
        .groupBy("window_start", "region")
        .agg(*[F.sum(name).alias(name) for name in ("event_count", "stored_value")])
        .withColumn("difference", col("stored_value") - col("event_count"))
        .filter(col("difference") != 0)
    )


def repeated_batches(
    metrics: DataFrame, max_retry_gap: timedelta = 2 * MINUTE
) -> DataFrame:
    """Find confirmed and suspected duplicate batch writes, and count the affected events.

    A batch is the set of rows sharing a ``created_at``. It contains each window and key once, so
    ``copies`` above one confirms a duplicate write that overcounts by ``excess_events``. If a batch
    is identical to one written at most ``max_retry_gap`` earlier, ``repeats`` identifies that batch
    and ``gap_seconds`` is the time between them. Very small batches can match by chance, so these
    events are only reported as ``suspected_events``. Identical batches further apart are not
    treated as retries.
    """
    event_count = when(col("metric_type") == REGION_METRIC, col("metric_value"))
    row_json = to_json(struct(*METRIC_KEY_COLUMNS, "metric_value"))
    fingerprint_window = Window.partitionBy("fingerprint", "batch_rows").orderBy(
        "created_at"
    )
    prev_created_at = lag("created_at").over(fingerprint_window)
    is_retry = col("repeats").isNotNull()
    return (
        metrics.groupBy("created_at", *METRIC_KEY_COLUMNS, "metric_value")
        .count()
        .groupBy("created_at")
        .agg(
            F.count("*").alias("batch_rows"),
            F.min("count").alias("copies"),
            coalesce(F.sum(event_count), lit(0)).alias("events"),
            bit_xor(xxhash64(row_json)).alias("fingerprint"),
        )
        .withColumn(
            "repeats",
            when(
                col("created_at") <= shift_timestamp(prev_created_at, max_retry_gap),
                prev_created_at,
            ),
        )
        .filter((col("copies") > 1) | is_retry)
        .select(
            "created_at",
            "batch_rows",
            "copies",
            (col("events") * (col("copies") - 1)).alias("excess_events"),
            "repeats",
            (micros_between("repeats", "created_at") / 1e6).alias("gap_seconds"),
            when(is_retry, col("events")).otherwise(0).alias("suspected_events"),
        )
    )
