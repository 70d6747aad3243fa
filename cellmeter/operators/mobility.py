"""Subscriber mobility between towers and regions, computed from valid events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lower, trim

from cellmeter.functions.clock import (
    MINUTE,
    to_micros,
    micros_between,
    window_index,
    utc_date,
)
from cellmeter.operators import graphs
from cellmeter.operators.sequences import find_consecutive_pairs

MAX_MOVE_INTERVAL = timedelta(minutes=30)
MAX_HOP_INTERVAL = timedelta(minutes=5)

_TIME_BUCKET_SIZE = 10 * MINUTE


def find_location_changes(
    events: DataFrame, location: Column, max_interval: timedelta
) -> DataFrame:
    """Find location changes between a subscriber's consecutive events within ``max_interval``.

    ``location`` must be non-null for every event. It also breaks ties on event time.
    """

    def is_location_change(previous: Column, current: Column) -> Column:
        within_interval = micros_between(
            previous.event_time, current.event_time
        ) <= to_micros(max_interval)
        return within_interval & (previous.place != current.place)

    # Duplicates do not affect the result, so deduplicate early to reduce the sort input.
    locations = events.select(
        "msisdn", "event_time", location.alias("place")
    ).distinct()
    return find_consecutive_pairs(
        locations,
        "msisdn",
        ["event_time", "place"],
        [window_index("event_time", _TIME_BUCKET_SIZE)],
        is_location_change,
    ).select(
        "msisdn",
        col("previous.place").alias("source"),
        col("current.place").alias("target"),
        col("current.event_time").alias("arrival_time"),
    )


def region_hops(
    events: DataFrame, max_interval: timedelta = MAX_HOP_INTERVAL
) -> DataFrame:
    """Count region changes too fast for a single SIM (impossible travel) per subscriber and day.

    Regions are trimmed and compared case-insensitively.
    """
    region = trim("region")
    return (
        find_location_changes(events.filter(region != ""), lower(region), max_interval)
        .groupBy("msisdn", utc_date("arrival_time").alias("alert_date"))
        .agg(
            count("*").alias("hop_count"),
            F.min("arrival_time").alias("first_hop"),
            F.max("arrival_time").alias("last_hop"),
        )
    )


def tower_moves(
    events: DataFrame, max_interval: timedelta = MAX_MOVE_INTERVAL
) -> DataFrame:
    """Return each subscriber's tower changes, skipping events with a null tower."""
    tower = col("cell_tower_id")
    return find_location_changes(events.filter(tower.isNotNull()), tower, max_interval)


def transitions(
    events: DataFrame, max_interval: timedelta = MAX_MOVE_INTERVAL
) -> DataFrame:
    """Count moves and distinct subscribers per tower pair, with the pair's share of departures."""
    departures = F.sum("move_count").over(Window.partitionBy("from_tower"))
    return (
        tower_moves(events, max_interval)
        .groupBy(col("source").alias("from_tower"), col("target").alias("to_tower"))
        .agg(
            count("*").alias("move_count"),
            count_distinct("msisdn").alias("subscriber_count"),
        )
        .withColumn("move_share", col("move_count") / departures)
    )


def tower_graph(
    events: DataFrame, max_interval: timedelta = MAX_MOVE_INTERVAL
) -> DataFrame:
    """Build directed edges between towers, weighted by the number of moves."""
    return (
        tower_moves(events, max_interval)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def tower_rank(
    events: DataFrame, max_interval: timedelta = MAX_MOVE_INTERVAL
) -> DataFrame:
    """Compute each tower's PageRank centrality in the mobility graph."""
    return graphs.pagerank(tower_graph(events, max_interval)).withColumnRenamed(
        "node", "cell_tower_id"
    )


def tower_clusters(
    events: DataFrame, max_interval: timedelta = MAX_MOVE_INTERVAL
) -> DataFrame:
    """Cluster towers by their highest-weight edges in the mobility graph."""
    clusters = graphs.strongest_link_clusters(tower_graph(events, max_interval))
    return clusters.withColumnRenamed("node", "cell_tower_id")
