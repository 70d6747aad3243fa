"""Subscriber analytics: usage, sessions, retention and anomaly detection."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.events import write_subscriber_sketches
from cellmeter.models.churn import churn_scores
from cellmeter.models.outliers import unusual_days
from cellmeter.models.segments import assign_segments
from cellmeter.operators import mobility, recharges, sessions, sketches, subscribers
from cellmeter.plans.inputs import create_empty_store, read_valid_events
from cellmeter.plans.shared_sql import (
    CALL_SECONDS,
    CALL_COUNT,
    DATA_MB,
    RECHARGE_AMOUNT,
    SMS_COUNT,
    WITH_EVENTS,
)
from cellmeter.sources.dataset import Dataset

CHURN_CUTOFF = datetime(2025, 11, 24, tzinfo=UTC)


def subscriber_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per subscriber with activity period, usage totals and most used tower."""
    return subscribers.build_usage_profiles(read_valid_events(spark, data_dir))


SUBSCRIBER_USAGE_PROFILE_SQL = f"""{WITH_EVENTS},
homes AS (
    SELECT msisdn, cell_tower_id AS home_tower FROM valid WHERE cell_tower_id IS NOT NULL
    GROUP BY 1, 2
    QUALIFY 1 = row_number() OVER (PARTITION BY msisdn ORDER BY count(*) DESC, cell_tower_id))
SELECT msisdn, min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT event_time::DATE) AS active_days, {CALL_COUNT} AS call_count,
    {CALL_SECONDS} AS call_seconds, {SMS_COUNT} AS sms_count, {DATA_MB} AS data_mb,
    {RECHARGE_AMOUNT} AS recharge_amount, home_tower
FROM valid LEFT JOIN homes USING (msisdn) GROUP BY msisdn, home_tower"""


def subscriber_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's events, splitting on inactivity gaps over 30 minutes."""
    return sessions.sessionize(read_valid_events(spark, data_dir))


# Assigns a per-subscriber session number to each event in ``valid``.
NUMBERED_SESSIONS = """
paused AS (
    SELECT *, event_time > INTERVAL 30 MINUTE
        + lag(event_time) OVER (PARTITION BY msisdn ORDER BY event_time) AS after_pause
    FROM valid),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msisdn ORDER BY event_time) AS spell
    FROM paused)"""

SUBSCRIBER_SESSIONS_SQL = f"""{WITH_EVENTS}, {NUMBERED_SESSIONS}
SELECT msisdn, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, count(DISTINCT cell_tower_id) AS tower_count, {DATA_MB} AS data_mb
FROM numbered GROUP BY msisdn, spell"""


def rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily active, seven-day active and new subscribers."""
    return subscribers.count_rolling_actives(read_valid_events(spark, data_dir))


ROLLING_ACTIVE_SUBSCRIBERS_SQL = f"""{WITH_EVENTS},
activity AS (
    SELECT DISTINCT msisdn, event_time::DATE AS seen,
        min(event_time) OVER (PARTITION BY msisdn)::DATE AS first_seen
    FROM valid),
days AS (SELECT DISTINCT seen AS stat_date FROM activity)
SELECT stat_date, count(*) FILTER (seen = stat_date) AS active_1_day,
    count(DISTINCT msisdn) AS active_7_days,
    count(*) FILTER (first_seen = stat_date) AS new_subscribers
FROM days JOIN activity ON seen BETWEEN stat_date - 6 AND stat_date GROUP BY 1"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new subscribers active in each later week."""
    return subscribers.compute_weekly_retention(read_valid_events(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""{WITH_EVENTS},
members AS (
    SELECT msisdn, date_trunc('week', min(event_time))::DATE AS cohort_week FROM valid GROUP BY 1),
cohorts AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY 1)
SELECT cohort_week, ((event_time::DATE - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT msisdn) AS active_subscribers, active_subscribers / cohort_size AS retention
FROM valid JOIN members USING (msisdn) JOIN cohorts USING (cohort_week) GROUP BY 1, 2, 3"""


def recharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each subscriber's calls, SMS and data usage to the most recent recharge."""
    return recharges.compute_recharge_cycles(read_valid_events(spark, data_dir))


RECHARGE_CYCLES_SQL = f"""{WITH_EVENTS},
attributed AS (
    SELECT *, max(event_time) FILTER (event_type = 'balance_recharge')
        OVER (PARTITION BY msisdn ORDER BY event_time) AS recharge_time
    FROM valid)
SELECT msisdn, recharge_time, {RECHARGE_AMOUNT} AS recharge_amount,
    lead(recharge_time) OVER (PARTITION BY msisdn ORDER BY recharge_time) AS next_recharge_time,
    {CALL_COUNT} AS call_count, {SMS_COUNT} AS sms_count, {DATA_MB} AS data_mb
FROM attributed WHERE recharge_time IS NOT NULL GROUP BY 1, 2"""


def region_hop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag MSISDNs seen in different regions within five minutes, a sign of SIM cloning."""
    return mobility.region_hops(read_valid_events(spark, data_dir))


REGION_HOP_ALERTS_SQL = f"""{WITH_EVENTS},
placed AS (SELECT msisdn, event_time, lower(trim(region, ' ')) AS place FROM valid),
hops AS (
    SELECT * FROM placed WHERE place <> ''
    WINDOW w AS (PARTITION BY msisdn ORDER BY event_time, place)
    QUALIFY place <> lag(place) OVER w AND event_time <= lag(event_time) OVER w + INTERVAL 5 MINUTE)
SELECT msisdn, event_time::DATE AS alert_date, count(*) AS hop_count,
    min(event_time) AS first_hop, max(event_time) AS last_hop
FROM hops GROUP BY 1, 2"""


def approx_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and weekly active subscribers per region and overall from stored sketches."""
    store = create_empty_store(spark)
    write_subscriber_sketches(Dataset(spark, data_dir), store)
    return sketches.estimate_active_subscribers(store.read(tables.SUBSCRIBER_SKETCHES))


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: MSISDNs with at least 0.1% of all events, e.g. gateways and spammers."""
    return sketches.find_heavy_hitters(read_valid_events(spark, data_dir))


HEAVY_SUBSCRIBERS_SQL = f"""{WITH_EVENTS}
SELECT msisdn, count(*) AS event_estimate, (SELECT count(*) FROM valid) AS total_events
FROM valid GROUP BY 1 HAVING 1000 * event_estimate >= total_events"""


def subscriber_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into four usage segments and return each one's totals and segment."""
    return assign_segments(read_valid_events(spark, data_dir))


def subscriber_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = CHURN_CUTOFF
) -> DataFrame:
    """Return each subscriber's churn probability and observed outcome.

    Churn is defined as having no activity in the week starting at ``cutoff``.
    """
    return churn_scores(read_valid_events(spark, data_dir), cutoff)


def unusual_subscriber_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an outlier score for each subscriber-day and the feature that drives it."""
    return unusual_days(read_valid_events(spark, data_dir))
