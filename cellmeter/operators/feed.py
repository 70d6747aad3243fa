"""Message feed monitoring: offset gaps, schema drift and late arrivals."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode_outer,
    floor,
    greatest,
    inline,
    lit,
    map_keys,
    map_values,
    octet_length,
    percentile_approx,
    reverse,
    shiftright,
    struct,
    transform,
    try_divide,
)
from pyspark.sql.types import MapType, StringType

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    floor_timestamp,
    to_micros,
    micros_between,
    window_index,
)
from cellmeter.functions.measures import sum_where
from cellmeter.functions.payloads import (
    parse_json_object,
    json_type,
    prefix_json_strings,
    strip_string_prefix,
    decode_json_text,
)
from cellmeter.operators.quality import validate
from cellmeter.operators.sequences import find_consecutive_pairs
from cellmeter.schemas import EVENT, PAYLOAD
from cellmeter.sources.scratch import materialize


def offset_gaps(messages: DataFrame, block_bits: Sequence[int] = (8, 22)) -> DataFrame:
    """Find the offset ranges missing between consecutive messages of a topic partition.

    Offsets are compared within blocks of ``2 ** bits`` to avoid sorting an entire partition.
    """
    previous = col("previous")
    current = col("current")
    return find_consecutive_pairs(
        messages,
        "partition_id",
        ["message_offset", "broker_time"],
        blocks=[shiftright("message_offset", bits) for bits in block_bits],
        keep=lambda prev, curr: curr.message_offset - prev.message_offset > 1,
    ).select(
        "partition_id",
        (previous.message_offset + 1).alias("first_missing"),
        (current.message_offset - 1).alias("last_missing"),
        (current.message_offset - previous.message_offset - 1).alias("missing_count"),
        previous.broker_time.alias("time_before"),
        current.broker_time.alias("time_after"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per arrival hour and topic partition.

    ``load_ratio`` measures skew relative to the mean of all partitions the topic has ever used,
    including idle ones. A batch takes as long as its largest partition, so a partition with a high
    ratio should be split.
    """
    loads = materialize(
        messages.groupBy(
            floor_timestamp("broker_time", HOUR).alias("hour_start"), "partition_id"
        ).agg(
            count("*").alias("message_count"),
            coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        )
    )
    num_partitions = loads.select(count_distinct("partition_id")).scalar()
    share = col("message_count") / F.sum("message_count").over(
        Window.partitionBy("hour_start")
    )
    return loads.withColumn("load_ratio", share * num_partitions)


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report the top-level keys and JSON types observed in payloads, and when each was seen.

    Payloads that are not JSON objects are skipped. For duplicate keys, the last value is used.
    Messages are grouped by schema first, so only distinct schemas are exploded.
    """
    fields = parse_json_object(
        prefix_json_strings(decode_json_text("payload")),
        MapType(StringType(), StringType()),
    )
    schemas = (
        messages.select("broker_time", fields.alias("members"))
        .groupBy(
            map_keys("members").alias("keys"),
            transform(map_values("members"), json_type).alias("types"),
        )
        .agg(
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    reverse_index = array_position(reverse("keys"), col("key")).cast("int")
    return (
        # An inner explode would add a filter on the keys, which would parse every payload again.
        schemas.withColumn("key", explode_outer(array_distinct("keys")))
        .filter(col("key").isNotNull())
        .groupBy(
            strip_string_prefix(col("key")).alias("field_name"),
            element_at("types", -reverse_index).alias("json_type"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("in_schema", col("field_name").isin(PAYLOAD.names))
    )


def health(
    messages: DataFrame, size: timedelta = 10 * MINUTE, max_delay: timedelta = MINUTE
) -> DataFrame:
    """Count valid, invalid, malformed and delayed decoded messages per arrival window."""
    is_valid = col("is_valid")
    is_delayed = micros_between("event_time", "broker_time") > to_micros(max_delay)
    return (
        validate(messages)
        .groupBy(floor_timestamp("broker_time", size).alias("window_start"))
        .agg(
            count("*").alias("message_count"),
            count_if(is_valid).alias("valid_count"),
            count_if(~is_valid).alias("invalid_count"),
            count_if("malformed").alias("malformed_count"),
            count_if(is_valid & is_delayed).alias("delayed_count"),
        )
        .withColumn("invalid_share", col("invalid_count") / col("message_count"))
    )


def to_progress_records(messages: DataFrame) -> DataFrame:
    """Convert each decoded message into a progress record for its topic partition."""
    return validate(messages).select(
        "partition_id",
        col("message_offset").alias("first_offset"),
        col("message_offset").alias("last_offset"),
        col("is_valid").cast("long").alias("valid_count"),
        (~col("is_valid")).cast("long").alias("invalid_count"),
    )


def aggregate_progress(progress: DataFrame) -> DataFrame:
    """Return the processed offset range and the valid and invalid counts per topic partition."""
    return progress.groupBy("partition_id").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("valid_count").alias("valid_count"),
        F.sum("invalid_count").alias("invalid_count"),
    )


def arrival_delays(messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute the p50, p95 and p99 arrival delay of valid events, in seconds, per arrival hour.

    Each quantile's rank error is at most ``1 / accuracy`` of the hour's message count.
    """
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    delay_seconds = micros_between("event_time", "broker_time") / 1e6
    quantiles = percentile_approx(delay_seconds, list(percentiles.values()), accuracy)
    return messages.groupBy(
        floor_timestamp("broker_time", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("message_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(percentiles)],
    )


def resends(messages: DataFrame) -> DataFrame:
    """Report event counts, resend counts and the longest resend delay per hour of first arrival.

    Decoded messages are duplicates if all ten event fields are equal.
    """
    return (
        messages.groupBy(*EVENT.names)
        .agg(
            (count("*") - 1).alias("extra"),
            F.min("broker_time").alias("first"),
            F.max("broker_time").alias("last"),
        )
        .groupBy(floor_timestamp("first", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(col("extra") > 0).alias("resent_events"),
            F.sum("extra").alias("extra_messages"),
            (F.max(micros_between("first", "last")) / 1e6).alias(
                "longest_resend_seconds"
            ),
        )
    )


def watermark_loss(
    messages: DataFrame,
    window_minutes: Sequence[int] = (5, 10),
    delay_minutes: Sequence[int] = (1, 5, 15, 60),
) -> DataFrame:
    """Count the valid messages that each combination of window and watermark delay could drop.

    A message is at risk if its window end plus the delay is at or before the maximum event time
    of all messages that arrived earlier or at the same time (the ``front`` column).
    """

    def build_scenario(window: int, delay: int) -> Column:
        window_end = (floor(col("event_minute") / window) + 1) * window
        return struct(
            lit(window).alias("window_minutes"),
            lit(delay).alias("delay_minutes"),
            coalesce(F.sum("messages"), lit(0)).alias("valid_count"),
            sum_where(window_end + delay <= col("front"), "messages").alias(
                "at_risk_count"
            ),
        )

    scenarios = [
        build_scenario(window, delay)
        for window in window_minutes
        for delay in delay_minutes
    ]
    return (
        _count_by_max_event_time(messages, grain=gcd(*window_minutes))
        .agg(array(*scenarios).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("at_risk_share", try_divide("at_risk_count", "valid_count"))
    )


def _count_by_max_event_time(messages: DataFrame, grain: int) -> DataFrame:
    """Count messages by event time (floored to ``grain``) and ``front``, both in epoch minutes.

    ``front`` is the running maximum event time over the whole feed. It is computed within each
    arrival minute and then combined with the maximum of all earlier minutes, so the unpartitioned
    window only processes one row per minute.
    """
    minute = window_index("event_time", MINUTE)
    running_window = Window.partitionBy("arrival_minute").orderBy("broker_time")
    counts = materialize(
        messages.groupBy(
            "broker_time", (floor(minute / grain) * grain).alias("event_minute")
        )
        .agg(count("*").alias("messages"), F.max(minute).alias("newest"))
        .withColumn("arrival_minute", window_index("broker_time", MINUTE))
        .withColumn("front", F.max("newest").over(running_window))
        .groupBy("arrival_minute", "event_minute", "front")
        .agg(F.sum("messages").alias("messages"))
    )
    prior_window = Window.orderBy("arrival_minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_max = (
        counts.groupBy("arrival_minute")
        .agg(F.max("front").alias("front"))
        .select(
            "arrival_minute", F.max("front").over(prior_window).alias("earlier_front")
        )
    )
    return counts.join(prior_max, "arrival_minute").select(
        "event_minute", greatest("front", "earlier_front").alias("front"), "messages"
    )
