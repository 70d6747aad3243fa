"""Detect days on which a subscriber's valid events suggest fraud or a faulty device."""

from math import log
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    count,
    count_if,
    lit,
    log1p,
    percentile_approx,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from cellmeter.functions import measures
from cellmeter.functions.clock import DAY, utc_date
from cellmeter.operators.mobility import MAX_MOVE_INTERVAL, region_hops
from cellmeter.sources.scratch import materialize
from cellmeter.vocabulary import CALL

_UPPER_QUANTILE = 0.9

# Without this floor, counts that are almost always 1 would have zero spread.
_MIN_SPREAD = log(1.5)

# Each subscriber's mean is smoothed with this many pseudo-observations at the global median.
_PRIOR_DAYS = 3

# Heavy usage alone is almost always legitimate, so it needs twice the deviation to score the same.
_USAGE_WEIGHT = 0.5

# Dates more than this many days before the 5th percentile date are flagged as clock skew.
_CLOCK_SKEW_THRESHOLD_DAYS = 365


def unusual_days(events: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each subscriber-day by its largest upward deviation or its rarest anomaly flag.

    Each measure's baseline is the median and a robust spread of ``ln(1 + x)`` over the days on
    which it is positive. A day is compared with the midpoint of that median and the smoothed mean
    of the subscriber's other days, so a sudden spike scores higher than consistently high usage.

    The flags are ``region_hops`` (a cloned SIM card in use elsewhere), ``stuck_timer`` and
    ``lost_clock``. Each flag's score is the log of its inverse frequency across all days.

    ``anomaly_score`` is the highest deviation (in spreads) or flag score, ``reason`` names that
    measure or flag, and ``is_unusual`` marks scores above ``threshold``.
    """
    features = {
        "event_count": count("*"),
        "call_count": measures.call_count(),
        "call_seconds": measures.call_seconds(),
        "sms_count": measures.sms_count(),
        "data_mb": measures.data_mb(),
        "recharge_amount": measures.recharge_amount(),
        "tower_count": size(collect_set("cell_tower_id")),
    }
    hops = region_hops(events, MAX_MOVE_INTERVAL).withColumnRenamed(
        "alert_date", "stat_date"
    )
    longest_call = F.max(when(measures.is_event_type(CALL), col("duration_seconds")))
    daily_stats = materialize(
        events.groupBy("msisdn", utc_date("event_time").alias("stat_date"))
        .agg(
            *[measure.alias(name) for name, measure in features.items()],
            longest_call.alias("longest_call"),
        )
        .join(
            hops.select("msisdn", "stat_date", "hop_count"),
            ["msisdn", "stat_date"],
            "left",
        )
        .fillna({"hop_count": 0})
    )
    p05_date, *feature_quantiles = daily_stats.agg(
        percentile_approx(unix_date("stat_date"), 0.05),
        *[
            percentile_approx(_log_usage(name), [0.5, _UPPER_QUANTILE])
            for name in features
        ],
    ).first()
    flags = {
        "region_hops": col("hop_count") > 0,
        "stuck_timer": col("longest_call") > DAY.total_seconds(),
        "lost_clock": unix_date("stat_date") + _CLOCK_SKEW_THRESHOLD_DAYS
        < lit(p05_date),
    }
    inverse_freq_exprs = [
        try_divide(count("*"), count_if(flag)) for flag in flags.values()
    ]
    inverse_freqs = daily_stats.agg(*inverse_freq_exprs).first()

    candidates = [
        _anomaly_struct(
            _deviation_score(name, *quantiles)
            * (1 if name == "tower_count" else _USAGE_WEIGHT),
            name,
        )
        for name, quantiles in zip(features, feature_quantiles)
        if quantiles
    ]
    candidates += [
        _anomaly_struct(when(flags[name], log(inverse_freq)), name)
        for name, inverse_freq in zip(flags, inverse_freqs)
        if inverse_freq
    ]
    top_anomaly = array_max(array(_anomaly_struct(lit(0.0), None), *candidates))
    return (
        daily_stats.withColumn("worst", top_anomaly)
        .select(*daily_stats.columns, "worst.*")
        .withColumn("is_unusual", col("anomaly_score") > threshold)
    )


def _log_usage(name: str) -> Column:
    return when(col(name) > 0, log1p(name))


def _deviation_score(name: str, median: float, upper_quantile: float) -> Column:
    spread = max(
        (upper_quantile - median) / NormalDist().inv_cdf(_UPPER_QUANTILE), _MIN_SPREAD
    )
    log_usage = _log_usage(name)
    window = Window.partitionBy("msisdn")
    other_days_sum = F.sum(log_usage).over(window) - log_usage
    other_days_count = count(log_usage).over(window) - 1
    subscriber_mean = (other_days_sum + _PRIOR_DAYS * median) / (
        other_days_count + _PRIOR_DAYS
    )
    return (log_usage - (median + subscriber_mean) / 2) / spread


def _anomaly_struct(score: Column, reason: str | None) -> Column:
    reason_col = when(score > 0, lit(reason).cast("string"))
    return struct(score.alias("anomaly_score"), reason_col.alias("reason"))
