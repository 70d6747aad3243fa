"""Queries that audit the recorded message feed."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.preflight import get_column_widths
from cellmeter.operators import feed
from cellmeter.operators.messages import decode
from cellmeter.operators.widths import DEFAULT_COLUMN_WIDTHS, build_width_report
from cellmeter.plans.inputs import read, read_messages, read_valid_messages
from cellmeter.plans.shared_sql import EVENT_COLUMNS, WITH_MESSAGES
from cellmeter.sources.database import Database
from cellmeter.sources.jdbc_store import JdbcStore


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition, which suggest message loss."""
    return feed.offset_gaps(read(spark, data_dir, tables.MESSAGES))


OFFSET_GAP_AUDIT_SQL = f"""{WITH_MESSAGES}
SELECT partition_id, lag(message_offset) OVER w + 1 AS first_missing,
    message_offset - 1 AS last_missing,
    message_offset - lag(message_offset) OVER w - 1 AS missing_count,
    lag(broker_time) OVER w AS time_before, broker_time AS time_after
FROM raw WINDOW w AS (PARTITION BY partition_id ORDER BY message_offset)
QUALIFY missing_count > 0"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure hourly message skew across the topic's partitions."""
    return feed.partition_load(read(spark, data_dir, tables.MESSAGES))


TOPIC_PARTITION_LOAD_SQL = """
SELECT date_trunc('hour', make_timestamp(epoch_us(broker_time))) AS hour_start, partition_id,
    count(*) AS message_count, coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) / sum(count(*)) OVER (PARTITION BY hour_start)
        * (SELECT count(DISTINCT partition_id) FROM topic_messages) AS load_ratio
FROM topic_messages GROUP BY 1, 2"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload JSON keys and types to detect misspelled or new fields and type changes."""
    return feed.schema_drift(read_messages(spark, data_dir))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""{WITH_MESSAGES}
SELECT member.key AS field_name,
    CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
    count(*) AS message_count, min(broker_time) AS first_seen, max(broker_time) AS last_seen,
    field_name IN ('event_id', 'msisdn', 'event_type', 'event_subtype', 'duration_seconds',
        'data_mb', 'amount', 'region', 'cell_tower_id', 'timestamp') AS in_schema
FROM documents, LATERAL json_each(doc) AS member GROUP BY 1, 2"""


def resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overcounting from resent events and how long deduplication state must be retained."""
    return feed.resends(read_valid_messages(spark, data_dir))


RESEND_AUDIT_SQL = f"""{WITH_MESSAGES},
arrivals AS (
    SELECT broker_time, min(broker_time) OVER w AS first_arrival, row_number() OVER w AS attempt
    FROM valid WINDOW w AS (PARTITION BY {EVENT_COLUMNS} ORDER BY broker_time))
SELECT date_trunc('hour', first_arrival) AS hour_start,
    count(*) FILTER (attempt = 1) AS event_count, count(*) FILTER (attempt = 2) AS resent_events,
    count(*) FILTER (attempt > 1) AS extra_messages,
    max(epoch(broker_time - first_arrival)) AS longest_resend_seconds
FROM arrivals GROUP BY 1"""


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that watermarks of 1, 5, 15 and 60 minutes could drop, to tune the delay."""
    return feed.watermark_loss(read_valid_messages(spark, data_dir))


WATERMARK_LOSS_AUDIT_SQL = f"""{WITH_MESSAGES},
fronts AS MATERIALIZED (
    SELECT event_time, max(event_time) OVER (ORDER BY broker_time) AS front FROM valid)
""" + "\nUNION ALL\n".join(
    f"""SELECT {window} AS window_minutes, {delay} AS delay_minutes, count(*) AS valid_count,
        count(*) FILTER (time_bucket(INTERVAL {window} MINUTE, event_time)
            + INTERVAL {window + delay} MINUTE <= front) AS at_risk_count,
        at_risk_count / nullif(valid_count, 0) AS at_risk_share
    FROM fronts"""
    for window in (5, 10)
    for delay in (1, 5, 15, 60)
)


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly quantiles of the latency between event time and arrival at the topic."""
    return feed.arrival_delays(read_valid_messages(spark, data_dir))


def database_width_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the database's text columns are wide enough for the topic's messages.

    Widths come from the configured database, falling back to the defaults for missing tables.
    """
    database = Database.configured(spark)
    declared_widths = get_column_widths(JdbcStore(spark, database)) if database else {}
    return build_width_report(
        decode(read_messages(spark, data_dir)), DEFAULT_COLUMN_WIDTHS | declared_widths
    )


DATABASE_WIDTH_CHECK_SQL = f"""{WITH_MESSAGES},
limits (table_name, column_name, column_width) AS (VALUES
    ('real_time_metrics', 'metric_type', 50), ('real_time_metrics', 'metric_key', 100),
    ('daily_stats', 'metric_type', 50), ('daily_stats', 'metric_key', 100),
    ('anomalies', 'reason', 255)),
fed (table_name, column_name, value) AS (
    SELECT 'real_time_metrics', 'metric_type',
        unnest(['event_type_agg', 'region_agg']), * FROM valid
    UNION ALL SELECT 'real_time_metrics', 'metric_key',
        unnest([concat_ws('_', event_type, event_subtype), region]), * FROM valid
    UNION ALL SELECT 'daily_stats', 'metric_type',
        unnest(['total_events_count', 'region_total_events']), * FROM valid
    UNION ALL SELECT 'daily_stats', 'metric_key', unnest(['all_regions', region]), * FROM valid
    UNION ALL SELECT 'anomalies', 'reason', 'invalid_data', *
    FROM checked WHERE failed_rules <> ''),
measured AS (
    SELECT *, length(value) > column_width AS overlong
    FROM limits LEFT JOIN fed USING (table_name, column_name))
SELECT table_name, column_name, column_width, coalesce(max(length(value)), 0)::INT AS needed_width,
    count(DISTINCT value) FILTER (overlong) AS overlong_values,
    count(DISTINCT (partition_id, message_offset)) FILTER (overlong) AS blocked_messages,
    min(broker_time) FILTER (overlong) AS first_blocked, blocked_messages = 0 AS fits
FROM measured GROUP BY 1, 2, 3"""
