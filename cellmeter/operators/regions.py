"""Regional traffic reports computed from the stored region metrics.

Every report first aggregates the metrics by region and period. Window partition sizes therefore
depend on the time range rather than on a region's traffic volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lead,
    max_by,
    percentile,
    struct,
    trunc,
    try_divide,
    unix_date,
    unix_micros,
)

from cellmeter.functions import clock
from cellmeter.functions.clock import DAY, HOUR, MINUTE
from cellmeter.functions.measures import is_finite
from cellmeter.operators.metrics import REGION_WINDOW, filter_by_metric_type
from cellmeter.vocabulary import REGION_METRIC


def aggregate_traffic(metrics: DataFrame, period: Column) -> DataFrame:
    """Compute ``event_count`` per region and period, ignoring null and non-finite values."""
    return (
        filter_by_metric_type(metrics, REGION_METRIC)
        .filter(is_finite("metric_value"))
        .groupBy(col("metric_key").alias("region"), period)
        .agg(F.sum("metric_value").alias("event_count"))
    )


def aggregate_hourly_traffic(metrics: DataFrame) -> DataFrame:
    """Compute ``event_count`` per region and ``hour_start``."""
    return aggregate_traffic(
        metrics, clock.floor_timestamp("window_start", HOUR).alias("hour_start")
    )


def compute_daily_trend(metrics: DataFrame) -> DataFrame:
    """Compute day-over-day, week-over-week, 7-day average and month-to-date traffic per region."""
    daily_window = Window.partitionBy("region").orderBy(unix_date("stat_date"))
    month_window = Window.partitionBy("region", trunc("stat_date", "month")).orderBy(
        "stat_date"
    )

    def ratio_to(days_ago: int) -> Column:
        prior_count = F.max("event_count").over(
            daily_window.rangeBetween(-days_ago, -days_ago)
        )
        return try_divide("event_count", prior_count)

    return (
        aggregate_traffic(metrics, clock.utc_date("window_start").alias("stat_date"))
        .withColumns(
            {
                "day_ratio": ratio_to(1),
                "week_ratio": ratio_to(7),
                "mean_7_days": avg("event_count").over(
                    daily_window.rangeBetween(-6, 0)
                ),
            }
        )
        .withColumn("month_to_date", F.sum("event_count").over(month_window))
    )


def find_busy_hours(metrics: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Find the busiest sliding window per region and day, breaking ties by earliest start."""
    forward_window = (
        Window.partitionBy("region", "stat_date")
        .orderBy(unix_micros("window_start"))
        .rangeBetween(0, clock.to_micros(duration) - 1)
    )
    ranking_key = struct("load", -unix_micros("window_start"))
    return (
        aggregate_traffic(metrics, col("window_start"))
        .withColumn("stat_date", clock.utc_date("window_start"))
        .withColumn("load", F.sum("event_count").over(forward_window))
        .groupBy("region", "stat_date")
        .agg(
            max_by("window_start", ranking_key).alias("busy_start"),
            F.max("load").alias("busy_events"),
            F.sum("event_count").alias("day_events"),
        )
        .withColumn("busy_share", try_divide("busy_events", "day_events"))
    )


def detect_spikes(
    metrics: DataFrame,
    factor: float = 3.0,
    lookback_days: int = 7,
    min_history_days: int = 3,
) -> DataFrame:
    """Find hours with traffic above ``factor`` times the region's trailing same-hour median."""
    lookback_window = (
        Window.partitionBy("region", clock.utc_hour("hour_start"))
        .orderBy(clock.window_index("hour_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        aggregate_hourly_traffic(metrics)
        .withColumns(
            {
                "baseline": percentile("event_count", 0.5).over(lookback_window),
                "history_days": count("*").over(lookback_window).cast("int"),
            }
        )
        .filter(col("history_days") >= min_history_days)
        .filter(col("event_count") > factor * col("baseline"))
    )


def find_window_gaps(
    metrics: DataFrame,
    min_gap: timedelta = HOUR,
    window_size: timedelta = REGION_WINDOW,
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between a region's consecutive metric windows."""
    region_window = Window.partitionBy("region").orderBy("window_start")
    gap_micros = clock.micros_between("gap_start", "gap_end")
    return (
        filter_by_metric_type(metrics, REGION_METRIC)
        .select(col("metric_key").alias("region"), "window_start")
        .distinct()
        .select(
            "region",
            clock.shift_timestamp("window_start", window_size).alias("gap_start"),
            lead("window_start").over(region_window).alias("gap_end"),
        )
        .filter(gap_micros >= clock.to_micros(min_gap))
        .withColumn("gap_minutes", floor(gap_micros / clock.to_micros(MINUTE)))
    )
