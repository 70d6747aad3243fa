"""Usage and revenue KPIs computed from valid events."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from cellmeter.functions import measures
from cellmeter.functions.clock import utc_date
from cellmeter.vocabulary import CALL, DATA_SESSION, RECHARGE

_CUBE_DIMENSIONS = ("stat_date", "region", "event_type")
_MEASURE_BY_EVENT_TYPE = {
    CALL: "duration_seconds",
    DATA_SESSION: "data_mb",
    RECHARGE: "amount",
}


def aggregate_daily_by_region(events: DataFrame) -> DataFrame:
    """Aggregate subscribers, calls, call minutes, SMS, data and revenue per day and region."""
    return (
        events.groupBy(utc_date("event_time").alias("stat_date"), "region")
        .agg(
            count_distinct("msisdn").alias("active_subscribers"),
            measures.call_count().alias("call_count"),
            (measures.call_seconds() / 60).alias("call_minutes"),
            measures.sms_count().alias("sms_count"),
            measures.data_gb().alias("data_gb"),
            measures.recharge_amount().alias("recharge_amount"),
        )
        .withColumn(
            "revenue_per_subscriber", col("recharge_amount") / col("active_subscribers")
        )
    )


def build_cube(events: DataFrame) -> DataFrame:
    """Build a cube of events, subscribers, data and revenue by day, region and event type.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (day = 4, region = 2, event type = 1),
    which distinguishes a subtotal from a null region.

    The built-in cube with a distinct count would shuffle every event eight times. Instead, events
    are pre-aggregated and partitioned by subscriber, and the eight grouping sets are expanded
    within each partition.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("event_count", "data_gb", "recharge_amount")
    ]
    grouping_keys = [
        _grouping_set_key(level, rollup_flags)
        for level, rollup_flags in enumerate(
            product((False, True), repeat=len(_CUBE_DIMENSIONS))
        )
    ]
    return (
        events.groupBy(
            "msisdn", utc_date("event_time").alias("stat_date"), "region", "event_type"
        )
        .agg(
            count("*").alias("event_count"),
            measures.data_gb().alias("data_gb"),
            measures.recharge_amount().alias("recharge_amount"),
        )
        .repartition("msisdn")
        .select(
            "msisdn",
            inline(array(*grouping_keys)),
            "event_count",
            "data_gb",
            "recharge_amount",
        )
        .groupBy("msisdn", "rollup_level", *_CUBE_DIMENSIONS)
        .agg(*sum_exprs)
        .groupBy("rollup_level", *_CUBE_DIMENSIONS)
        .agg(sum_exprs[0], count("*").alias("subscriber_count"), *sum_exprs[1:])
    )


def _grouping_set_key(level: int, rollup_flags: tuple[bool, ...]) -> Column:
    dimensions = [
        when(lit(not is_rolled_up), col(name)).alias(name)
        for name, is_rolled_up in zip(_CUBE_DIMENSIONS, rollup_flags)
    ]
    return struct(lit(level).alias("rollup_level"), *dimensions)


def estimate_quantiles(events: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 of call duration, session volume and recharge amount per region.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    names, values = zip(
        *[
            (
                when(measures.is_event_type(event_type), name),
                when(measures.is_event_type(event_type), col(name)),
            )
            for event_type, name in _MEASURE_BY_EVENT_TYPE.items()
        ]
    )
    quantiles = percentile_approx("value", list(probabilities.values()), accuracy)
    return (
        events.select(
            "region",
            coalesce(*names).alias("measure_name"),
            coalesce(*values).cast("double").alias("value"),
        )
        .filter(col("value").isNotNull())
        .groupBy("region", "measure_name")
        .agg(
            count("*").alias("value_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
            F.max("value").alias("max_value"),
        )
    )
