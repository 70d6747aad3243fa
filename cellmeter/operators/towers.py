"""Cell tower load, computed from valid events. Events with a null tower are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lead,
    lit,
    row_number,
    stack,
    timestamp_micros,
    unix_micros,
    when,
)

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    floor_timestamp,
    to_micros,
    shift_timestamp,
    utc_date,
)
from cellmeter.functions.measures import is_event_type
from cellmeter.sources.scratch import materialize
from cellmeter.vocabulary import CALL

# Must divide an hour evenly so that no bucket crosses an hour boundary.
_SWEEP_BLOCK = 5 * MINUTE


def find_busiest_towers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` towers by event count per region and day, breaking ties by lowest ID."""
    region_day_window = Window.partitionBy("stat_date", "region")
    rank_window = region_day_window.orderBy(desc("event_count"), "cell_tower_id")
    return (
        events.filter(col("cell_tower_id").isNotNull())
        .groupBy(utc_date("event_time").alias("stat_date"), "region", "cell_tower_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("msisdn").alias("subscriber_count"),
        )
        .select(
            "stat_date",
            "region",
            row_number().over(rank_window).alias("tower_rank"),
            "cell_tower_id",
            "event_count",
            "subscriber_count",
            (col("event_count") / F.sum("event_count").over(region_day_window)).alias(
                "region_share"
            ),
        )
        .filter(col("tower_rank") <= top_n)
    )


def compute_call_load(events: DataFrame) -> DataFrame:
    """Compute call count, erlangs and peak concurrent calls per tower and call start hour.

    Uses a sweep line: each call adds +1 at its start and -1 at its end. Running sums are computed
    within short time buckets and then offset by the calls still active from earlier buckets. This
    avoids sorting all of a busy tower's calls in one task.
    """
    start = col("event_time")
    seconds = col("duration_seconds").cast("long")
    end = timestamp_micros(unix_micros(start) + seconds * to_micros(SECOND))
    deltas = stack(lit(2), start, lit(1), seconds, end, lit(-1), lit(None))
    bucket_window = Window.partitionBy("cell_tower_id", "block").orderBy("instant")
    sum_exprs = [F.sum(name).alias(name) for name in ("step", "calls", "seconds")]
    bucket_totals = (
        events.filter(
            is_event_type(CALL) & col("cell_tower_id").isNotNull() & (seconds > 0)
        )
        .select("cell_tower_id", deltas.alias("instant", "step", "seconds"))
        .withColumn("calls", greatest("step", lit(0)))
        .groupBy("cell_tower_id", "instant")
        .agg(*sum_exprs)
        .withColumn("block", floor_timestamp("instant", _SWEEP_BLOCK))
        .withColumn("level", F.sum("step").over(bucket_window))
        .groupBy("cell_tower_id", "block")
        .agg(*sum_exprs, F.max(when(col("calls") > 0, col("level"))).alias("rise"))
    )
    tower_window = Window.partitionBy("cell_tower_id").orderBy("block")
    carryover_calls = F.sum("step").over(tower_window) - col("step")
    return (
        bucket_totals.withColumn("peak", carryover_calls + col("rise"))
        .filter(col("calls") > 0)
        .groupBy("cell_tower_id", floor_timestamp("block", HOUR).alias("hour_start"))
        .agg(
            F.sum("calls").alias("call_count"),
            (F.sum("seconds") / HOUR.total_seconds()).alias("erlangs"),
            F.max("peak").alias("peak_concurrent"),
        )
    )


def detect_outages(events: DataFrame, min_missed_events: int = 10) -> DataFrame:
    """Find each tower's runs of inactive hours with at least ``min_missed_events`` expected events.

    ``missed_events`` is the tower's overall traffic share times the network traffic during the
    gap. Low overnight traffic and feed-wide gaps therefore raise no alert, but a tower whose few
    users are away can be a false positive. An ``ongoing`` outage extends to the end of the
    network's last active hour. Only hourly counts are sorted.
    """
    tower_hourly = materialize(
        events.filter(col("cell_tower_id").isNotNull())
        .groupBy(
            "cell_tower_id", floor_timestamp("event_time", HOUR).alias("hour_start")
        )
        .count()
    )
    running_total = F.sum("in_hour").over(Window.orderBy("hour_start"))
    network_hourly = (
        tower_hourly.groupBy("hour_start")
        .agg(F.sum("count").alias("in_hour"))
        .withColumn("until_end", running_total)
        .withColumn("in_all", F.sum("in_hour").over(Window.partitionBy()))
        .withColumn("last_hour", F.max("hour_start").over(Window.partitionBy()))
    )
    tower_window = Window.partitionBy("cell_tower_id")
    ordered_window = tower_window.orderBy("hour_start")
    next_active_hour = lead("hour_start").over(ordered_window)
    total_at_recovery = lead(col("until_end") - col("in_hour")).over(ordered_window)
    network_gap_events = coalesce(total_at_recovery, "in_all") - col("until_end")
    missed_events = (
        network_gap_events.cast("double")
        * F.sum("count").over(tower_window)
        / col("in_all")
    )
    return (
        tower_hourly.join(network_hourly, "hour_start")
        .select(
            "cell_tower_id",
            shift_timestamp("hour_start", HOUR).alias("silent_from"),
            coalesce(next_active_hour, shift_timestamp("last_hour", HOUR)).alias(
                "silent_until"
            ),
            next_active_hour.isNull().alias("ongoing"),
            missed_events.alias("missed_events"),
        )
        .filter(col("missed_events") >= min_missed_events)
    )
