"""Subscriber counts using bounded-size sketches to avoid shuffling all subscribers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from cellmeter.functions.clock import utc_date, week_start

# A single task merges every partition's frequent-items summary, so cap the partition count.
_MAX_SUMMARIES = 10_000


def build_daily_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of subscribers per day and region.

    A sketch takes at most ``2 ** precision`` bytes. The default has a standard error of 0.8%.
    """
    return events.groupBy(utc_date("event_time").alias("stat_date"), "region").agg(
        hll_sketch_agg("msisdn", precision).alias("sketch")
    )


def estimate_active_subscribers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and weekly distinct subscribers per region and overall from daily sketches."""

    def grouping_key(grain: str, period: Column, region: Column) -> Column:
        return struct(
            lit(grain).alias("grain"),
            period.alias("period_start"),
            region.alias("region"),
        )

    scopes = {"region": col("region"), "all": lit(None).cast("string")}
    periods = {"day": col("stat_date"), "week": week_start("stat_date")}
    grouping_keys = [
        grouping_key(f"{scope}_{period_name}", period, region)
        for scope, region in scopes.items()
        for period_name, period in periods.items()
    ]
    return (
        sketches.select(inline(array(*grouping_keys)), "sketch")
        .groupBy("grain", "period_start", "region")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("subscriber_estimate"))
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the subscribers with at least ``min_share`` of all events, and their event counts.

    A frequent-items summary (Karp, Shenker and Papadimitriou, 2003) yields at most
    ``2 / min_share`` candidates, with no false negatives regardless of row order. A second pass
    counts each candidate and puts all other subscribers in one group, giving exact counts without
    a large shuffle.
    """
    freq_items = events.coalesce(_MAX_SUMMARIES).freqItems(
        ["msisdn"], support=min_share / 2
    )
    candidates = broadcast(
        freq_items.select(explode("msisdn_freqItems").alias("candidate"))
    )
    return (
        events.join(candidates, col("msisdn") == col("candidate"), "left")
        .groupBy(col("candidate").alias("msisdn"))
        .agg(count("*").alias("event_estimate"))
        .withColumn("total_events", F.sum("event_estimate").over(Window.partitionBy()))
        .filter(col("msisdn").isNotNull())
        .filter(col("event_estimate") / col("total_events") >= min_share)
    )
