"""Queries that compute, inspect and maintain the window metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs import metrics as jobs
from cellmeter.jobs.events import correct_metrics
from cellmeter.operators import metrics
from cellmeter.plans.inputs import (
    create_empty_store,
    read,
    read_messages,
    read_valid_events,
    create_working_copy,
)
from cellmeter.plans.shared_sql import (
    VALID_EVENT_METRICS,
    DEDUPLICATED_MESSAGES,
    WITH_EVENTS,
    WITH_METRICS,
)

RETENTION_CUTOFF = date(2025, 11, 24)


def usage_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count, data volume and amount per 5-minute window, event type and subtype."""
    return metrics.usage_by_type(read_valid_events(spark, data_dir))


USAGE_BY_TYPE_SQL = f"""{WITH_EVENTS}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, event_type, event_subtype,
    count(*) AS event_count, sum(data_mb) AS total_data_mb, sum(amount) AS total_amount
FROM valid GROUP BY ALL"""


def events_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events per 10-minute window and region."""
    return metrics.events_by_region(read_valid_events(spark, data_dir))


EVENTS_BY_REGION_SQL = f"""{WITH_EVENTS}
SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, region, count(*) AS event_count
FROM valid GROUP BY ALL"""


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and region metrics from the archived events without storing them."""
    return metrics.window_metrics(read_valid_events(spark, data_dir))


def window_metrics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the metrics table from the archive, e.g. after an outage or a rule change."""
    store = create_empty_store(spark)
    jobs.rebuild(read(spark, data_dir, tables.EVENTS), store)
    return store.read(tables.METRICS).drop("created_at")


WINDOW_METRICS_SQL = f"{WITH_EVENTS} {VALID_EVENT_METRICS}"


def metric_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric additions and retractions for new and corrected events, avoiding a rebuild."""
    store = create_working_copy(spark, data_dir, tables.EVENTS)
    return correct_metrics(read_messages(spark, data_dir), store)


METRIC_CORRECTIONS_SQL = f"""
WITH winners AS ({DEDUPLICATED_MESSAGES}),
stored AS ({WITH_EVENTS} SELECT * FROM valid),
versions AS (
    SELECT *, true AS added FROM winners
    UNION ALL SELECT *, false FROM stored SEMI JOIN winners USING (event_id)),
parts (size, metric_type, metric_key, value, event_time, added) AS (
    SELECT INTERVAL 5 MINUTE, 'event_type_agg', concat_ws('_', event_type, event_subtype),
        CASE event_type WHEN 'data_session' THEN data_mb / 1024
            WHEN 'balance_recharge' THEN amount ELSE 1 END, event_time, added
    FROM versions
    UNION ALL SELECT INTERVAL 10 MINUTE, 'region_agg', region, 1, event_time, added FROM versions)
SELECT time_bucket(size, event_time) AS window_start, window_start + size AS window_end,
    metric_type, metric_key,
    count(*) FILTER (added) AS added_events, count(*) FILTER (NOT added) AS withdrawn_events,
    coalesce(sum(value) FILTER (added), 0) AS added_value,
    coalesce(sum(value) FILTER (NOT added), 0) AS withdrawn_value
FROM parts GROUP BY ALL"""


def count_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the metrics table as a health check."""
    return metrics.row_count(read(spark, data_dir, tables.METRICS))


COUNT_METRICS_SQL = "SELECT count(*) AS row_count FROM real_time_metrics"


def metric_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count metric rows per date to show which dates have input for the daily job."""
    return metrics.rows_per_day(read(spark, data_dir, tables.METRICS))


METRIC_ROWS_PER_DAY_SQL = f"""{WITH_METRICS}
SELECT window_start::DATE AS stat_date, count(*) AS metric_rows,
    count(*) FILTER (metric_type = 'region_agg') AS region_rows
FROM metrics GROUP BY 1"""


def latest_metrics(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most recently written metric rows."""
    return metrics.get_latest_metrics(read(spark, data_dir, tables.METRICS), count)


LATEST_METRICS_SQL = f"""{WITH_METRICS}
SELECT * FROM metrics
ORDER BY created_at DESC, window_start DESC, metric_type, metric_key NULLS FIRST, window_end,
    metric_value NULLS FIRST
LIMIT 10"""


def hourly_usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the metrics into one row per hour with events, data volume, revenue, calls and SMS."""
    return metrics.hourly_dashboard(read(spark, data_dir, tables.METRICS))


HOURLY_USAGE_DASHBOARD_SQL = f"""{WITH_METRICS},
labelled AS (
    SELECT date_trunc('hour', window_start) AS hour_start, coalesce(metric_value, 0) AS value,
        CASE WHEN metric_type = 'region_agg' THEN 'events'
            WHEN metric_type <> 'event_type_agg' THEN NULL
            WHEN regexp_full_match(metric_key, '(call|sms)_(incoming|outgoing)') THEN metric_key
            ELSE regexp_extract(metric_key, '^(call|sms|data_session|balance_recharge)(_|$)', 1)
        END AS label
    FROM metrics)
SELECT hour_start,
    sum(if(label = 'events', value, 0)) AS event_count,
    sum(if(label = 'data_session', value, 0)) AS data_gb,
    sum(if(label = 'balance_recharge', value, 0)) AS recharge_amount,
    sum(if(label = 'call_incoming', value, 0)) AS calls_incoming,
    sum(if(label = 'call_outgoing', value, 0)) AS calls_outgoing,
    sum(if(label = 'call', value, 0)) AS calls_other,
    sum(if(label = 'sms_incoming', value, 0)) AS sms_incoming,
    sum(if(label = 'sms_outgoing', value, 0)) AS sms_outgoing,
    sum(if(label = 'sms', value, 0)) AS sms_other
FROM labelled GROUP BY 1"""


def compact_metric_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the per-batch metric deltas into one row per window and metric key."""
    store = create_working_copy(spark, data_dir, tables.METRICS)
    jobs.compact(store)
    return store.read(tables.COMPACTED_METRICS)


COMPACT_METRIC_DELTAS_SQL = f"""{WITH_METRICS}
SELECT window_start, window_end, metric_type, metric_key, sum(metric_value) AS metric_value,
    max(created_at) AS created_at, count(*) AS delta_rows
FROM metrics GROUP BY ALL"""


def metrics_retention_rollup(
    spark: SparkSession, data_dir: str, cutoff: date = RETENTION_CUTOFF
) -> DataFrame:
    """Return the metrics table with days before ``cutoff`` downsampled to hourly windows."""
    store = create_working_copy(spark, data_dir, tables.METRICS)
    jobs.downsample_before(store, cutoff)
    return store.read(tables.METRICS)


METRICS_RETENTION_ROLLUP_SQL = f"""{WITH_METRICS}
SELECT * FROM metrics WHERE window_start >= '{RETENTION_CUTOFF}'
UNION ALL
SELECT date_trunc('hour', window_start), date_trunc('hour', window_start) + INTERVAL 1 HOUR,
    metric_type, metric_key, sum(metric_value), max(created_at)
FROM metrics WHERE window_start < '{RETENTION_CUTOFF}' GROUP BY ALL"""


def metrics_event_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored region metrics with archived event counts and return mismatched windows."""
    stored_metrics_df = read(spark, data_dir, tables.METRICS)
    return metrics.reconcile(read_valid_events(spark, data_dir), stored_metrics_df)


METRICS_EVENT_RECONCILIATION_SQL = f"""
WITH counted AS ({WITH_EVENTS}
    SELECT time_bucket(INTERVAL 10 MINUTE, event_time) AS bucket, region AS place, count(*) AS n
    FROM valid GROUP BY ALL),
stored AS ({WITH_METRICS}
    SELECT window_start AS bucket, metric_key AS place, sum(metric_value) AS n
    FROM region_rows GROUP BY ALL)
SELECT coalesce(c.bucket, s.bucket) AS window_start, coalesce(c.place, s.place) AS region,
    coalesce(c.n, 0) AS event_count, coalesce(s.n, 0) AS stored_value,
    stored_value - event_count AS difference
FROM counted c FULL JOIN stored s ON c.bucket = s.bucket AND c.place IS NOT DISTINCT FROM s.place
WHERE difference <> 0"""


def repeated_metric_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate batches written by a non-idempotent sink, which inflate the daily counts."""
    return metrics.repeated_batches(read(spark, data_dir, tables.METRICS))


REPEATED_METRIC_BATCHES_SQL = f"""{WITH_METRICS},
batches AS (
    SELECT created_at, count(*) AS batch_rows, min(n) AS copies,
        coalesce(sum(metric_value) FILTER (metric_type = 'region_agg'), 0) AS events,
        list_sort(list((window_start, window_end, metric_type, metric_key, metric_value))) AS rows
    FROM (SELECT *, count(*) AS n FROM metrics GROUP BY ALL) GROUP BY 1),
compared AS (
    SELECT *, lag(created_at) OVER (PARTITION BY batches.rows ORDER BY created_at) AS earlier
    FROM batches)
SELECT created_at, batch_rows, copies, events * (copies - 1) AS excess_events,
    if(created_at <= earlier + INTERVAL 2 MINUTE, earlier, NULL) AS repeats,
    epoch(created_at - repeats) AS gap_seconds, if(repeats IS NULL, 0, events) AS suspected_events
FROM compared WHERE copies > 1 OR repeats IS NOT NULL"""
