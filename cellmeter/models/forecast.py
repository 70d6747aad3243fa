"""Hourly traffic forecasts per region."""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from cellmeter.functions.clock import HOUR, WEEK, utc_midnight, utc_date, utc_hour
from cellmeter.functions.measures import sum_where
from cellmeter.operators.regions import aggregate_hourly_traffic
from cellmeter.sources.scratch import materialize


def forecast_week(
    metrics: DataFrame, first_day: date, training_weeks: int = 3
) -> DataFrame:
    """Forecast the 168 hours from ``first_day`` for each region seen in the training weeks.

    The forecast is the region's mean hourly traffic (``baseline``) times seasonal factors for the
    weekday and the hour of day. Weekday factors are network-wide. Hourly factors blend the regional
    and network profiles, weighted by the region's share of all traffic, so small, noisy regions
    shrink towards the network profile. ``actual`` is the observed traffic for that hour and is not
    used in the forecast.
    """
    start = utc_midnight(first_day)
    window_start = col("window_start")
    hour = utc_hour("hour_start")
    in_range = (window_start >= lit(start - training_weeks * WEEK)) & (
        window_start < lit(start + WEEK)
    )
    traffic = materialize(aggregate_hourly_traffic(metrics.filter(in_range)))
    training = traffic.filter(col("hour_start") < lit(start))

    network_profile = _build_weekly_profile(training)
    regions = training.groupBy("region").agg(
        F.sum("event_count").alias("total"),
        array(*[sum_where(hour == h, "event_count") for h in range(24)]).alias(
            "by_hour"
        ),
    )
    total = col("total")
    baseline = total / (training_weeks * WEEK / HOUR)
    region_weight = try_divide(total, lit(float(network_profile.sum())))
    region_factor = try_divide(24 * col("by_hour")[hour], total)
    hour_factor = (
        region_weight * region_factor
        + (1 - region_weight) * _normalise_by_mean(network_profile.sum(axis=0))[hour]
    )
    weekday_factor = _normalise_by_mean(network_profile.sum(axis=1))[
        F.weekday(utc_date("hour_start"))
    ]

    hours = sequence(lit(start), lit(start + WEEK - HOUR), lit(HOUR))
    forecasts = regions.withColumn("hour_start", explode(hours)).select(
        "region",
        "hour_start",
        baseline.alias("baseline"),
        greatest(baseline * hour_factor * weekday_factor, lit(0.0)).alias("forecast"),
    )
    actuals = traffic.toDF("actual_region", "actual_hour", "actual")
    same_region = col("region").eqNullSafe(col("actual_region"))
    return (
        forecasts.join(
            actuals, same_region & (col("hour_start") == col("actual_hour")), "left"
        )
        .fillna({"actual": 0.0})
        .select("region", "hour_start", "actual", "baseline", "forecast")
    )


def _build_weekly_profile(training: DataFrame) -> np.ndarray:
    """Sum traffic across all regions into a matrix of 7 weekdays by 24 hours."""
    grouped = training.groupBy(
        F.weekday(utc_date("hour_start")), utc_hour("hour_start")
    )
    profile = np.zeros((7, 24))
    for weekday, hour, event_count in grouped.sum("event_count").collect():
        profile[weekday, hour] = event_count
    return profile


def _normalise_by_mean(sums: np.ndarray) -> Column:
    """Return an array column of ``sums`` divided by their mean, or ones if it is not positive."""
    return lit((sums / sums.mean() if sums.mean() > 0 else np.ones_like(sums)).tolist())
