"""Cell tower analytics: load and subscriber mobility."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import mobility, towers
from cellmeter.plans.inputs import read_valid_events
from cellmeter.plans.shared_sql import WITH_EVENTS


def top_towers_per_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` towers by event count for each region and day."""
    return towers.find_busiest_towers(read_valid_events(spark, data_dir), count)


TOP_TOWERS_PER_REGION_SQL = f"""{WITH_EVENTS},
loads AS (
    SELECT event_time::DATE AS stat_date, region, cell_tower_id, count(*) AS event_count,
        count(DISTINCT msisdn) AS subscriber_count
    FROM valid WHERE cell_tower_id IS NOT NULL GROUP BY ALL)
SELECT stat_date, region,
    row_number() OVER (w ORDER BY event_count DESC, cell_tower_id)::INT AS tower_rank,
    cell_tower_id, event_count, subscriber_count,
    event_count / sum(event_count) OVER w AS region_share
FROM loads WINDOW w AS (PARTITION BY stat_date, region) QUALIFY tower_rank <= 10"""


def tower_call_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly voice load and peak concurrent calls per tower for channel sizing."""
    return towers.compute_call_load(read_valid_events(spark, data_dir))


TOWER_CALL_LOAD_SQL = f"""{WITH_EVENTS},
calls AS (
    SELECT cell_tower_id, event_time, duration_seconds FROM valid
    WHERE event_type = 'call' AND cell_tower_id IS NOT NULL AND duration_seconds > 0),
steps AS (
    SELECT *, 1 AS step FROM calls
    UNION ALL
    SELECT cell_tower_id, event_time + to_seconds(duration_seconds), NULL, -1 FROM calls),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY cell_tower_id ORDER BY event_time) AS in_progress
    FROM steps)
SELECT cell_tower_id, date_trunc('hour', event_time) AS hour_start, count(*) AS call_count,
    sum(duration_seconds) / 3600 AS erlangs, max(in_progress)::BIGINT AS peak_concurrent
FROM levels WHERE step = 1 GROUP BY 1, 2"""


def tower_outages(
    spark: SparkSession, data_dir: str, min_missed_events: int = 10
) -> DataFrame:
    """Detect hours in which a tower had no events while the rest of the network was active."""
    return towers.detect_outages(read_valid_events(spark, data_dir), min_missed_events)


TOWER_OUTAGES_SQL = f"""{WITH_EVENTS},
served AS (
    SELECT cell_tower_id, date_trunc('hour', event_time) AS hour_start FROM valid
    WHERE cell_tower_id IS NOT NULL),
silences AS (
    SELECT cell_tower_id, count(*) OVER w AS tower_events,
        hour_start + INTERVAL 1 HOUR AS silent_from,
        lead(hour_start) OVER (w ORDER BY hour_start) AS back_at,
        coalesce(back_at, max(hour_start) OVER () + INTERVAL 1 HOUR) AS silent_until
    FROM served WINDOW w AS (PARTITION BY cell_tower_id))
SELECT cell_tower_id, silent_from, silent_until, back_at IS NULL AS ongoing,
    sum(carried) * tower_events / (SELECT count(*) FROM served) AS missed_events
FROM silences JOIN (SELECT hour_start, count(*) AS carried FROM served GROUP BY 1)
    ON hour_start >= silent_from AND hour_start < silent_until
GROUP BY 1, 2, 3, 4, tower_events HAVING missed_events >= 10"""


def tower_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition matrix of subscriber moves between towers."""
    return mobility.transitions(read_valid_events(spark, data_dir))


_WITH_TRANSITIONS = f"""{WITH_EVENTS},
moves AS (
    SELECT msisdn, lag(cell_tower_id) OVER w AS from_tower, cell_tower_id AS to_tower
    FROM valid WHERE cell_tower_id IS NOT NULL
    WINDOW w AS (PARTITION BY msisdn ORDER BY event_time, cell_tower_id)
    QUALIFY from_tower <> to_tower AND event_time <= lag(event_time) OVER w + INTERVAL 30 MINUTE)"""

TOWER_TRANSITIONS_SQL = f"""{_WITH_TRANSITIONS}
SELECT from_tower, to_tower, count(*) AS move_count, count(DISTINCT msisdn) AS subscriber_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_tower) AS move_share
FROM moves GROUP BY 1, 2"""


def tower_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tower's centrality in the mobility graph using weighted PageRank."""
    return mobility.tower_rank(read_valid_events(spark, data_dir))


def tower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster towers by their strongest subscriber flows to identify candidate paging areas."""
    return mobility.tower_clusters(read_valid_events(spark, data_dir))


TOWER_CLUSTERS_SQL = f"""{_WITH_TRANSITIONS},
flows (tower, partner) AS (
    SELECT from_tower, to_tower FROM moves UNION ALL SELECT to_tower, from_tower FROM moves),
strongest AS (
    SELECT tower, partner FROM flows GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (PARTITION BY tower ORDER BY count(*) DESC, partner)),
links AS MATERIALIZED (SELECT * FROM strongest UNION ALL SELECT partner, tower FROM strongest),
reachable (cell_tower_id, tower) AS (
    SELECT tower, tower FROM strongest
    UNION SELECT cell_tower_id, partner FROM reachable JOIN links USING (tower))
SELECT cell_tower_id, min(tower) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY 1"""
