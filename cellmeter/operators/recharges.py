"""Subscriber usage following a balance recharge."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from cellmeter.functions import measures
from cellmeter.functions.clock import MINUTE, shift_timestamp, window_index
from cellmeter.schemas import MESSAGE_ID
from cellmeter.sources.scratch import materialize
from cellmeter.vocabulary import DATA_SESSION, RECHARGE

FOLLOW_UP_WINDOW = timedelta(minutes=30)

_CYCLE_SUM_COLUMNS = ("recharge_amount", "call_count", "sms_count", "data_mb")


def compute_recharge_cycles(
    events: DataFrame, bucket_size: timedelta = 10 * MINUTE
) -> DataFrame:
    """Aggregate subscriber usage from each recharge to the next, dropping usage before the first.

    Events are first attributed to recharges within time buckets of ``bucket_size``. Only boundary
    rows are then sorted per subscriber: the usage before a bucket's first recharge, and its first
    and last cycles. This spreads a hot key across many tasks.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _CYCLE_SUM_COLUMNS]
    usage_by_timestamp = events.groupBy("msisdn", "event_time").agg(
        F.max(when(measures.is_event_type(RECHARGE), col("event_time"))).alias(
            "recharge_time"
        ),
        measures.recharge_amount().alias("recharge_amount"),
        measures.call_count().alias("call_count"),
        measures.sms_count().alias("sms_count"),
        measures.data_mb().alias("data_mb"),
    )

    bucket_window = Window.partitionBy("msisdn", "block").orderBy("event_time")
    is_interior_cycle = lag("recharge_time").over(
        bucket_window
    ).isNotNull() & isnotnull("next_in_block")
    partial_cycles = (
        usage_by_timestamp.withColumn("block", window_index("event_time", bucket_size))
        .withColumn("recharge_time", F.max("recharge_time").over(bucket_window))
        .groupBy("msisdn", "block", "recharge_time")
        .agg(F.min("event_time").alias("event_time"), *sum_exprs)
        .withColumn("next_in_block", lead("recharge_time").over(bucket_window))
        .withColumn("lane", when(is_interior_cycle, col("block")))
    )

    merge_window = Window.partitionBy("msisdn", "lane").orderBy("event_time")
    next_recharge = coalesce("next_in_block", lead("recharge_time").over(merge_window))
    return (
        partial_cycles.withColumn(
            "recharge_time", F.max("recharge_time").over(merge_window)
        )
        .filter(col("recharge_time").isNotNull())
        .groupBy("msisdn", "lane", "recharge_time")
        .agg(
            *[F.min(name).alias(name) for name in ("event_time", "next_in_block")],
            *sum_exprs
        )
        .select(
            "msisdn",
            "recharge_time",
            "recharge_amount",
            next_recharge.alias("next_recharge_time"),
            "call_count",
            "sms_count",
            "data_mb",
        )
    )


def bucket_recharges_and_sessions(
    messages: DataFrame, bucket_size: timedelta = 2 * MINUTE
) -> DataFrame:
    """Collect data ``sessions`` and candidate ``recharges`` per subscriber and time bucket.

    Each recharge is replicated to every bucket its follow-up window overlaps. Buckets are short
    to keep groups small even for hot keys such as gateways. Each recharge message also gets its
    own row with a null ``period``, so one streaming aggregation yields both the recharges and
    their matches.
    """
    is_recharge = measures.is_event_type(RECHARGE)
    bucket = window_index("event_time", bucket_size)
    recharge_buckets = array_append(
        sequence(bucket, bucket + ceil(FOLLOW_UP_WINDOW / bucket_size)), lit(None)
    )
    message_id = when(isnull("period"), struct(*MESSAGE_ID.names))
    return (
        messages.filter(is_recharge | measures.is_event_type(DATA_SESSION))
        .withColumn(
            "period",
            explode(when(is_recharge, recharge_buckets).otherwise(array(bucket))),
        )
        .groupBy("msisdn", "period", message_id.alias("message"))
        .agg(
            collect_set(when(is_recharge, col("event_time"))).alias("recharges"),
            collect_set(when(~is_recharge, col("event_time"))).alias("sessions"),
            F.max("amount").alias("amount"),
        )
        .filter(isnull("period") | (least(size("recharges"), size("sessions")) > 0))
    )


def extract_recharges(buckets: DataFrame) -> DataFrame:
    """Extract the recharge messages from the output of ``bucket_recharges_and_sessions``."""
    recharge_time = array_min("recharges").alias("recharge_time")
    return buckets.filter(isnull("period")).select(
        "message.*", "msisdn", recharge_time, "amount"
    )


def match_follow_up_sessions(buckets: DataFrame) -> DataFrame:
    """Find the first follow-up data session (``first_data_time``) per recharge and bucket.

    A session matches if it starts 0 to 30 minutes after the recharge, inclusive. Recharges and
    sessions are sorted into a single timeline to avoid a pairwise join.
    """
    event_time = col("recharge_time")
    is_recharge = col("is_recharge")
    descending_window = Window.partitionBy("msisdn", "period").orderBy(
        event_time.desc()
    )
    exploded_times = posexplode(concat("recharges", "sessions")).alias(
        "position", "recharge_time"
    )
    return (
        buckets.filter(col("period").isNotNull())
        .select(
            "msisdn",
            "period",
            size("recharges").alias("recharge_count"),
            exploded_times,
        )
        .withColumn("is_recharge", col("position") < col("recharge_count"))
        .withColumn(
            "first_data_time",
            F.min(when(~is_recharge, event_time)).over(descending_window),
        )
        .filter(
            is_recharge
            & (col("first_data_time") <= shift_timestamp(event_time, FOLLOW_UP_WINDOW))
        )
        .select("msisdn", "recharge_time", "first_data_time")
    )


def with_earliest_match(recharges: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the earliest ``first_data_time`` in ``matches`` to each recharge, or null if none."""
    join_keys = ["msisdn", "recharge_time"]
    # A heavily duplicated recharge skews the join. Spark only splits the skewed partition if the
    # other side is a plain scan, so materialize that side first.
    earliest_matches = materialize(
        matches.groupBy(*join_keys).agg(F.min("first_data_time").alias("earliest"))
    )
    return recharges.join(earliest_matches, join_keys, "left").select(
        *recharges.columns, col("earliest").alias("first_data_time")
    )
