"""Streaming jobs that replay the recorded topic until all input is consumed.

``playback`` controls how the recording is split into batches. It only affects the results of
watermarked jobs, which require batches in arrival order.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.daily import roll_up
from cellmeter.operators import feed, metrics
from cellmeter.plans.inputs import create_empty_store, read
from cellmeter.plans.shared_sql import (
    DATA_MB,
    EVENT_COLUMNS,
    VALID_EVENT_METRICS,
    RECHARGE_AMOUNT,
    WITH_MESSAGES,
    WITH_METRICS,
)
from cellmeter.plans.subscribers import NUMBERED_SESSIONS
from cellmeter.schemas import MESSAGE_ID
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.jdbc_store import scratch_database
from cellmeter.sources.scratch import materialize
from cellmeter.sources.store import Store
from cellmeter.streaming import ingest, subscribers, totals, windows
from cellmeter.streaming.replay import Job, Playback, replay_from_start_time
from cellmeter.streaming.sinks import read_current_rows

FIRST_START_TIME = datetime(2025, 12, 1, tzinfo=UTC)

DEFAULT_PLAYBACK = Playback()
ORDERED_PLAYBACK = Playback(deliveries=2)
CRASH_PLAYBACK = Playback(deliveries=2, crash_after=1)


def _replay_into_store(
    job: Job, spark: SparkSession, data_dir: str, playback: Playback
) -> Store:
    store = create_empty_store(spark)
    playback.feed(job, Dataset(spark, data_dir), store)
    return store


def stream_metrics_job(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Run the main streaming job and sum the appended metrics per window and key."""
    store = _replay_into_store(ingest.start_metering, spark, data_dir, playback)
    return metrics.totals(store.read(tables.METRICS))


def stream_metrics_database(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Run the main streaming job with a JDBC sink and sum the stored metrics."""
    with scratch_database(spark) as database:
        playback.feed(
            ingest.start_metering_in_one_pass, Dataset(spark, data_dir), database
        )
        return materialize(metrics.totals(database.read(tables.METRICS)))


STREAM_METRICS_SQL = f"{WITH_MESSAGES} {VALID_EVENT_METRICS}"


def stream_quarantine_job(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Run the quarantine query and return each quarantined message with its failed rules."""
    store = _replay_into_store(ingest.start_quarantine, spark, data_dir, playback)
    anomalies_df = store.read(tables.ANOMALIES)
    return anomalies_df.select(
        *MESSAGE_ID.names, "event_data", "reason", "failed_rules"
    )


# Excludes event_data because equivalent JSON can be serialized in different ways.
QUARANTINED_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT partition_id, message_offset, 'invalid_data' AS reason, failed_rules
FROM checked WHERE failed_rules <> ''"""


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, playback: Playback = CRASH_PLAYBACK
) -> DataFrame:
    """Crash the main job mid-stream, restart it and return control totals for its outputs."""
    store = _replay_into_store(ingest.start_metering, spark, data_dir, playback)
    return metrics.control_totals(
        store.read(tables.METRICS), store.read(tables.ANOMALIES)
    )


CONTROL_TOTALS_SQL = f"""{WITH_MESSAGES}
SELECT metric_type AS output_name, metric_key, sum(metric_value) AS total
FROM ({VALID_EVENT_METRICS}) GROUP BY ALL
UNION ALL
SELECT 'anomalies', 'invalid_data', count(*) FROM checked WHERE failed_rules <> ''
HAVING count(*) > 0"""


def stream_from_latest_offsets(
    spark: SparkSession, data_dir: str, start_time: datetime = FIRST_START_TIME
) -> DataFrame:
    """Consume from the latest offsets as of ``start_time`` and return progress per partition."""
    store = create_empty_store(spark)
    replay_from_start_time(
        ingest.start_progress_log, Dataset(spark, data_dir), store, start_time
    )
    return feed.aggregate_progress(store.read(tables.PARTITION_PROGRESS))


PROGRESS_AFTER_BACKLOG_SQL = f"""{WITH_MESSAGES},
backlog AS (
    SELECT partition_id, max(message_offset) AS skipped FROM raw
    WHERE broker_time < '{FIRST_START_TIME:%Y-%m-%d %H:%M:%S}' GROUP BY 1)
SELECT partition_id, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
    count(*) FILTER (failed_rules = '') AS valid_count,
    count(*) FILTER (failed_rules <> '') AS invalid_count
FROM checked LEFT JOIN backlog USING (partition_id)
WHERE skipped IS NULL OR message_offset > skipped GROUP BY 1"""


def messages_to_daily_stats(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Run the full pipeline: the streaming job, then the daily rollup for each day with metrics."""
    store = _replay_into_store(
        ingest.start_metering_in_one_pass, spark, data_dir, playback
    )
    roll_up(store, store, store.days(tables.METRICS))
    return store.read(tables.DAILY_STATS)


MESSAGES_TO_DAILY_STATS_SQL = f"""{WITH_MESSAGES}
SELECT event_time::DATE AS stat_date, 'total_events_count' AS metric_type,
    'all_regions' AS metric_key, count(*)::DOUBLE AS metric_value
FROM valid GROUP BY 1
UNION ALL
SELECT event_time::DATE, 'region_total_events', region, count(*) FROM valid GROUP BY 1, 3"""


def stream_archive_events(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Stream valid events into the date-partitioned archive and return its contents."""
    store = _replay_into_store(ingest.start_archiving, spark, data_dir, playback)
    return store.read(tables.ARCHIVE)


ARCHIVED_MESSAGES_SQL = f"""{WITH_MESSAGES}
SELECT partition_id, message_offset, {EVENT_COLUMNS}, event_time::DATE AS event_date FROM valid"""


def stream_watermarked_metrics(
    spark: SparkSession, data_dir: str, playback: Playback = ORDERED_PLAYBACK
) -> DataFrame:
    """Return running metric totals, accepting late events only within a one-minute watermark."""
    store = _replay_into_store(windows.start_running_metrics, spark, data_dir, playback)
    return read_current_rows(store, tables.RUNNING_METRICS)


def stream_closed_windows(
    spark: SparkSession, data_dir: str, playback: Playback = ORDERED_PLAYBACK
) -> DataFrame:
    """Return final counts per region for windows closed by a one-minute watermark."""
    store = _replay_into_store(windows.start_closed_windows, spark, data_dir, playback)
    return store.read(tables.CLOSED_WINDOWS)


def stream_sliding_region_load(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Return event count and data volume per region in 1-hour windows sliding every 10 minutes."""
    store = _replay_into_store(windows.start_region_load, spark, data_dir, playback)
    return read_current_rows(store, tables.REGION_LOAD)


SLIDING_REGION_LOAD_SQL = f"""{WITH_MESSAGES},
spread AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, event_time) - to_minutes(unnest(range(0, 60, 10)))
        AS window_start
    FROM valid)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, region,
    count(*) AS event_count, {DATA_MB} / 1024 AS data_gb
FROM spread GROUP BY ALL"""


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Count total, valid, invalid, malformed and delayed messages per 10-minute arrival window."""
    store = _replay_into_store(windows.start_feed_health, spark, data_dir, playback)
    return read_current_rows(store, tables.FEED_HEALTH)


FEED_HEALTH_SQL = f"""{WITH_MESSAGES}
SELECT time_bucket(INTERVAL 10 MINUTE, broker_time) AS window_start, count(*) AS message_count,
    count(*) FILTER (failed_rules = '') AS valid_count,
    count(*) FILTER (failed_rules <> '') AS invalid_count,
    count(*) FILTER (malformed) AS malformed_count,
    count(*) FILTER (failed_rules = '' AND broker_time > event_time + INTERVAL 1 MINUTE)
        AS delayed_count,
    invalid_count / message_count AS invalid_share
FROM checked GROUP BY 1"""


def stream_dedup_region_counts(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Count events per region and 10-minute window, deduplicating resent events."""
    store = _replay_into_store(windows.start_unique_counts, spark, data_dir, playback)
    return windows.unique_counts(store)


UNIQUE_REGION_COUNTS_SQL = f"""{WITH_MESSAGES}
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, region, count(*) AS event_count
FROM (SELECT DISTINCT {EVENT_COLUMNS} FROM valid) GROUP BY ALL"""


def stream_metrics_upsert(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Seed totals per window and key from the stored metrics, then upsert each micro-batch."""
    store = create_empty_store(spark)
    totals.seed_metric_totals(read(spark, data_dir, tables.METRICS), store)
    playback.feed(totals.start_metric_totals, Dataset(spark, data_dir), store)
    return store.read(tables.METRIC_TOTALS)


METRIC_TOTALS_SQL = f"""
SELECT window_start, window_end, metric_type, metric_key, sum(metric_value) AS metric_value
FROM (({WITH_METRICS} SELECT * EXCLUDE (created_at) FROM metrics) UNION ALL ({STREAM_METRICS_SQL}))
GROUP BY ALL"""


def stream_daily_stats(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Update daily statistics incrementally from a stream of metric rows."""
    store = create_empty_store(spark)
    dataset = Dataset(spark, data_dir)
    playback.feed(
        totals.start_daily_stats, dataset, store, tables.METRICS, "created_at"
    )
    return store.read(tables.DAILY_STATS)


def stream_subscriber_state(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Return each subscriber's current state: last known location and running usage totals."""
    store = _replay_into_store(
        subscribers.start_subscriber_state, spark, data_dir, playback
    )
    return read_current_rows(store, tables.SUBSCRIBER_STATE)


SUBSCRIBER_STATE_SQL = f"""{WITH_MESSAGES},
latest AS (
    SELECT msisdn, event_time AS last_seen, region AS last_region, cell_tower_id AS last_tower
    FROM valid QUALIFY 1 = row_number() OVER (
        PARTITION BY msisdn ORDER BY event_time DESC, partition_id DESC, message_offset DESC)),
sums AS (
    SELECT msisdn, count(*) AS event_count, {DATA_MB} AS data_mb, {RECHARGE_AMOUNT} AS recharge_amount
    FROM valid GROUP BY 1)
SELECT * FROM latest JOIN sums USING (msisdn)"""


def stream_subscriber_sessions(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Sessionize the stream by subscriber, allowing late events to extend or merge sessions."""
    store = _replay_into_store(subscribers.start_sessions, spark, data_dir, playback)
    return subscribers.current_sessions(store)


MESSAGE_SESSIONS_SQL = f"""{WITH_MESSAGES}, {NUMBERED_SESSIONS}
SELECT msisdn, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count
FROM numbered GROUP BY msisdn, spell"""


def stream_recharge_followup(
    spark: SparkSession, data_dir: str, playback: Playback = DEFAULT_PLAYBACK
) -> DataFrame:
    """Match each recharge to the first data session in the following 30 minutes, if any."""
    store = _replay_into_store(
        subscribers.start_recharge_followups, spark, data_dir, playback
    )
    return subscribers.current_followups(store)


RECHARGE_FOLLOWUP_SQL = f"""{WITH_MESSAGES},
recharges AS (SELECT * FROM valid WHERE event_type = 'balance_recharge'),
sessions AS (SELECT msisdn, event_time FROM valid WHERE event_type = 'data_session')
SELECT partition_id, message_offset, r.msisdn, r.event_time AS recharge_time, amount,
    if(s.event_time <= r.event_time + INTERVAL 30 MINUTE, s.event_time, NULL) AS first_data_time
FROM recharges r
ASOF LEFT JOIN sessions s ON s.msisdn = r.msisdn AND r.event_time <= s.event_time"""
