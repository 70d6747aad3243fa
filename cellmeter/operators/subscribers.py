"""Subscriber usage and retention from valid events. Subscribers are identified by MSISDN."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    least,
    mode,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from cellmeter.functions import measures
from cellmeter.functions.clock import utc_date, week_start


def build_usage_profiles(events: DataFrame) -> DataFrame:
    """Aggregate each subscriber's activity range, usage and most used tower (lowest ID on ties).

    Every measure is partially aggregated before the shuffle, in buffers bounded by the number of
    days and towers.
    """
    return events.groupBy("msisdn").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        size(collect_set(utc_date("event_time"))).cast("long").alias("active_days"),
        measures.call_count().alias("call_count"),
        measures.call_seconds().alias("call_seconds"),
        measures.sms_count().alias("sms_count"),
        measures.data_mb().alias("data_mb"),
        measures.recharge_amount().alias("recharge_amount"),
        mode("cell_tower_id", deterministic=True).alias("home_tower"),
    )


def compute_current_state(messages: DataFrame) -> DataFrame:
    """Compute each subscriber's last known location and running totals from valid decoded messages.

    The latest event is chosen by event time, so late-arriving data never overwrites newer state.
    """
    latest_event = F.max(
        struct(
            "event_time", "partition_id", "message_offset", "region", "cell_tower_id"
        )
    )
    return messages.groupBy("msisdn").agg(
        latest_event["event_time"].alias("last_seen"),
        latest_event["region"].alias("last_region"),
        latest_event["cell_tower_id"].alias("last_tower"),
        count("*").alias("event_count"),
        measures.data_mb().alias("data_mb"),
        measures.recharge_amount().alias("recharge_amount"),
    )


def count_rolling_actives(events: DataFrame) -> DataFrame:
    """Compute exact counts of daily active, rolling 7-day active and new subscribers per day.

    Each active day contributes to the 7-day count until the subscriber's next active day, for at
    most seven days. These intervals never overlap, so no second deduplication is needed.
    """
    next_active_day = get("days", col("position") + 1)
    interval_end = least(date_add("day", 6), date_sub(next_active_day, 1))
    is_active = col("stat_date") == col("day")
    return (
        _collect_active_periods(events, utc_date("event_time"), "days")
        .select("days", posexplode("days").alias("position", "day"))
        .select(
            "position", "day", explode(sequence("day", interval_end)).alias("stat_date")
        )
        .groupBy("stat_date")
        .agg(
            count_if(is_active).alias("active_1_day"),
            count("*").alias("active_7_days"),
            count_if(is_active & (col("position") == 0)).alias("new_subscribers"),
        )
        .filter(col("active_1_day") > 0)
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of subscribers grouped by their first active week."""
    cohort_window = Window.partitionBy("cohort_week")
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        _collect_active_periods(events, week_start(utc_date("event_time")), "weeks")
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(count("*").alias("active_subscribers"))
        # Every member is active in the first week, so the maximum equals the cohort size.
        .withColumn("cohort_size", F.max("active_subscribers").over(cohort_window))
        .select("cohort_week", "week_offset", "cohort_size", "active_subscribers")
        .withColumn("retention", col("active_subscribers") / col("cohort_size"))
    )


def _collect_active_periods(
    events: DataFrame, period: Column, output_col: str
) -> DataFrame:
    """Collect each subscriber's active periods into a sorted array, bounded by the date range.

    Rows are deduplicated first, because array aggregation costs several times as much per row.
    """
    return (
        events.select("msisdn", period.alias(output_col))
        .distinct()
        .groupBy("msisdn")
        .agg(sort_array(collect_list(output_col)).alias(output_col))
    )
