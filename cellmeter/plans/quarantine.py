"""Queries that inspect and replay quarantined events."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.metrics import replay_anomalies
from cellmeter.operators import quality
from cellmeter.plans.inputs import read, read_for_json, create_working_copy
from cellmeter.plans.shared_sql import VALID_EVENT_METRICS, WITH_ANOMALIES


def sample_anomalies(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return up to ``count`` arbitrary quarantined events for inspection."""
    return quality.sample(read(spark, data_dir, tables.ANOMALIES), count)


def anomaly_rule_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined events per day and failed rule."""
    return quality.count_failures_by_rule(
        read_for_json(spark, data_dir, tables.ANOMALIES)
    )


ANOMALY_RULE_BREAKDOWN_SQL = f"""{WITH_ANOMALIES},
dated AS (
    SELECT created_at::DATE AS quarantine_date, failed_rules,
        count(*) OVER (PARTITION BY created_at::DATE) AS day_rows
    FROM checked),
faults AS (
    SELECT *, unnest(string_split(if(failed_rules = '', 'none', failed_rules), ',')) AS rule_name
    FROM dated)
SELECT quarantine_date, rule_name, count(*) AS anomaly_count, count(*) / day_rows AS day_share
FROM faults GROUP BY quarantine_date, rule_name, day_rows"""


def anomaly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics from replaying quarantined events that are valid with a normalized type."""
    store = create_working_copy(spark, data_dir, tables.ANOMALIES)
    replay_anomalies(store)
    return store.read(tables.METRICS).drop("created_at")


ANOMALY_REPLAY_SQL = f"""
WITH repaired AS ({WITH_ANOMALIES}
    SELECT * REPLACE (translate(trim(event_type, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type)
    FROM checked WHERE failed_rules IN ('', 'unknown_event_type')),
valid AS (
    SELECT * FROM repaired WHERE event_type IN ('call', 'sms', 'data_session', 'balance_recharge'))
{VALID_EVENT_METRICS}"""
