"""Queries for regional traffic and business metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.models.forecast import forecast_week
from cellmeter.operators import regions, usage
from cellmeter.plans.inputs import read, read_valid_events
from cellmeter.plans.shared_sql import (
    CALL_SECONDS,
    CALL_COUNT,
    DATA_MB,
    RECHARGE_AMOUNT,
    SMS_COUNT,
    WITH_EVENTS,
    WITH_METRICS,
)

FORECAST_START = date(2025, 11, 24)


def daily_region_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate subscribers, calls, call minutes, SMS, data and revenue per day and region."""
    return usage.aggregate_daily_by_region(read_valid_events(spark, data_dir))


DAILY_REGION_USAGE_SQL = f"""{WITH_EVENTS}
SELECT event_time::DATE AS stat_date, region, count(DISTINCT msisdn) AS active_subscribers,
    {CALL_COUNT} AS call_count, {CALL_SECONDS} / 60 AS call_minutes, {SMS_COUNT} AS sms_count,
    {DATA_MB} / 1024 AS data_gb, {RECHARGE_AMOUNT} AS recharge_amount,
    recharge_amount / active_subscribers AS revenue_per_subscriber
FROM valid GROUP BY 1, 2"""


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of events, subscribers, data and revenue by day, region and event type."""
    return usage.build_cube(read_valid_events(spark, data_dir))


USAGE_CUBE_SQL = f"""{WITH_EVENTS}
SELECT grouping(stat_date, region, event_type)::INT AS rollup_level, stat_date, region, event_type,
    count(*) AS event_count, count(DISTINCT msisdn) AS subscriber_count,
    {DATA_MB} / 1024 AS data_gb, {RECHARGE_AMOUNT} AS recharge_amount
FROM (SELECT *, event_time::DATE AS stat_date FROM valid)
GROUP BY CUBE (stat_date, region, event_type) HAVING count(*) > 0"""


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate regional median and tail call duration, session volume and recharge amount."""
    return usage.estimate_quantiles(read_valid_events(spark, data_dir))


def region_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day, week-over-week and 7-day rolling average traffic per region."""
    return regions.compute_daily_trend(read(spark, data_dir, tables.METRICS))


REGION_DAILY_TREND_SQL = f"""{WITH_METRICS},
days AS (
    SELECT region, window_start::DATE AS stat_date, sum(metric_value) AS event_count
    FROM traffic GROUP BY ALL)
SELECT d.*,
    d.event_count / nullif(max(p.event_count) FILTER (p.stat_date = d.stat_date - 1), 0)
        AS day_ratio,
    d.event_count / nullif(max(p.event_count) FILTER (p.stat_date = d.stat_date - 7), 0)
        AS week_ratio,
    avg(p.event_count) FILTER (p.stat_date > d.stat_date - 7) AS mean_7_days,
    sum(p.event_count) FILTER (p.stat_date >= date_trunc('month', d.stat_date)) AS month_to_date
FROM days d JOIN days p ON p.region IS NOT DISTINCT FROM d.region AND p.stat_date <= d.stat_date
GROUP BY d.region, d.stat_date, d.event_count"""


def region_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-minute window per region and day, used for capacity planning."""
    return regions.find_busy_hours(read(spark, data_dir, tables.METRICS))


REGION_BUSY_HOUR_SQL = f"""{WITH_METRICS},
loads AS (
    SELECT region, window_start::DATE AS stat_date, window_start AS busy_start,
        sum(metric_value) OVER (w ORDER BY epoch_us(window_start)
            RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS busy_events,
        sum(metric_value) OVER w AS day_events
    FROM traffic WINDOW w AS (PARTITION BY region, window_start::DATE))
SELECT *, busy_events / nullif(day_events, 0) AS busy_share FROM loads
QUALIFY 1 = row_number() OVER (
    PARTITION BY region, stat_date ORDER BY busy_events DESC, busy_start)"""


def region_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a region's event count far exceeds its baseline for that hour of day."""
    return regions.detect_spikes(read(spark, data_dir, tables.METRICS))


REGION_TRAFFIC_SPIKES_SQL = f"""{WITH_METRICS},
hours AS (
    SELECT region, date_trunc('hour', window_start) AS hour_start, sum(metric_value) AS event_count
    FROM traffic GROUP BY ALL)
SELECT h.*, median(p.event_count) AS baseline, count(*)::INT AS history_days
FROM hours h JOIN hours p ON p.region IS NOT DISTINCT FROM h.region
    AND hour(p.hour_start) = hour(h.hour_start)
    AND h.hour_start::DATE - p.hour_start::DATE BETWEEN 1 AND 7
GROUP BY h.region, h.hour_start, h.event_count
HAVING history_days >= 3 AND h.event_count > 3 * baseline"""


def metric_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of an hour or more in a region's metrics, indicating outages or job downtime."""
    return regions.find_window_gaps(read(spark, data_dir, tables.METRICS))


METRIC_WINDOW_GAPS_SQL = f"""{WITH_METRICS},
gaps AS (
    SELECT metric_key AS region, window_start + INTERVAL 10 MINUTE AS gap_start,
        lead(window_start) OVER (PARTITION BY metric_key ORDER BY window_start) AS gap_end
    FROM region_rows)
SELECT *, date_sub('minute', gap_start, gap_end) AS gap_minutes FROM gaps WHERE gap_minutes >= 60"""


def region_traffic_forecast(
    spark: SparkSession, data_dir: str, start_date: date = FORECAST_START
) -> DataFrame:
    """Forecast a week of hourly traffic per region from ``start_date``, using the prior 3 weeks."""
    return forecast_week(read(spark, data_dir, tables.METRICS), start_date)
